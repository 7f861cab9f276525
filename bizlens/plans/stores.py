"""Jobs that move all six typed tables at once: to an external store and back,
and into a catalog that may already hold them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.plans.loaders import typed_tables
from bizlens.sources.append_store import AppendStore
from bizlens.sources.connectors import as_flat_columns, connector_append, connector_view, from_flat_columns
from bizlens.sources.raw import read_raw
from bizlens.sources.tables import create_table, drop_table, overwrite_table
from bizlens.specs import ENTITIES
from bizlens.workspace import Workspace


def _count(df: DataFrame, kind: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(kind).alias("kind"), "n")


def _report(counts: Mapping[str, list[DataFrame]], kinds: Sequence[str]) -> DataFrame:
    """One row for each table with its counts (kind, n) as columns ``rows_<kind>``."""
    rows = reduce(DataFrame.unionByName, [count.withColumn("table_name", F.lit(name)) for name, own in counts.items() for count in own])
    return rows.groupBy("table_name").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(f"rows_{kind}") for kind in kinds])


def connector_round_trip(spark: SparkSession, tables: Mapping[str, DataFrame], fmt: str,
                         options: Callable[[str], Mapping[str, str]], nested: bool = True) -> DataFrame:
    """Append each table to the store, read it back and report what came back.

    ``fmt`` names the data source and ``options(name)`` its options for a table;
    ``nested`` tells whether the store can hold lists and nested fields, which
    otherwise go there as JSON text.  Rows already in the store stay.  Each external
    table is left as a view named ``external_<name>``.  ``rows_lost`` counts written
    rows, with their repeats, that aren't among the rows read.
    """
    counts = {}
    for name, df in tables.items():
        connector_append(df if nested else as_flat_columns(df), fmt, options(name))
        back = connector_view(spark, f"external_{name}", fmt, options(name))
        back = back.select(*df.columns) if nested else from_flat_columns(back, df.schema)
        counts[name] = [_count(df, "written"), _count(back, "read"), _count(df.exceptAll(back), "lost")]
    return _report(counts, ("written", "read", "lost"))


BROKEN_OFF = "the append is broken off here"


def break_off(df: DataFrame) -> DataFrame:
    """``df``, but the task with the most rows fails when it has given half of them."""
    most = df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return df.where(F.when(place >= most // 2, F.raise_error(F.lit(BROKEN_OFF)).cast("boolean")).otherwise(True))


def _compare(df: DataFrame, times: int, back: DataFrame) -> DataFrame:
    """The rows of ``back``, and how many rows it has too many or too few beside ``times`` copies of ``df``, as counts (kind, n).

    Copies of a row are added up over both, so each is read and shuffled once.
    """
    sides = [rows.select(F.struct("*").alias("row"), F.lit(due).alias("due"), F.lit(read).alias("read"))
             for rows, due, read in ((df, times, 0), (back, -1, 1))]
    rows = reduce(DataFrame.union, sides).groupBy("row").agg(F.sum("due").alias("due"), F.sum("read").alias("read"))
    found = rows.agg(F.sum("read").alias("after_repeat"), F.sum(F.abs("due")).alias("wrong"))
    return found.na.fill(0).unpivot([], ["after_repeat", "wrong"], "kind", "n")


def interrupted_store_append(spark: SparkSession, tables: Mapping[str, DataFrame], fmt: str,
                             options: Callable[[str], Mapping[str, str]]) -> DataFrame:
    """Rehearse a broken append: append each table, append it again but break off midway, then repeat that append.

    One row for each table with the rows that a reader finds after each step, beyond those that the store
    held before, and ``rows_wrong``: how many rows, repeats included, the store then has too many or too few.
    A store fit for unattended loads gives n, n, 2n and 0.  Each external table is left as a view named
    ``external_<name>``.
    """
    counts = {}
    for name, df in tables.items():
        def view() -> DataFrame:
            return connector_view(spark, f"external_{name}", fmt, options(name))

        connector_append(df, fmt, options(name))
        steps = _count(view(), "first").collect()
        try:
            connector_append(break_off(df), fmt, options(name))
        except Exception as error:
            if BROKEN_OFF not in str(error):
                raise
        steps += _count(view(), "after_break").collect()
        connector_append(df, fmt, options(name))
        steps += _compare(df, 2, view().select(*df.columns)).collect()
        counts[name] = [spark.createDataFrame(steps, "kind string, n long")]
    return _report(counts, ("first", "after_break", "after_repeat", "wrong"))


def run_connector_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The round trip through a Parquet store in the shared scratch folder, empty at first."""
    ws = Workspace.fresh(spark)
    tables = dict(zip(ENTITIES, typed_tables(spark, folder, *ENTITIES), strict=True))
    return connector_round_trip(spark, tables, "parquet", lambda name: {"path": ws.path("store", name)})


def run_interrupted_store_append(spark: SparkSession, folder: str) -> DataFrame:
    """The rehearsal with the six raw tables in stores of the shared scratch folder, empty at first."""
    spark.dataSource.register(AppendStore)
    ws = Workspace.fresh(spark)
    return interrupted_store_append(spark, {name: read_raw(spark, folder, name) for name in ENTITIES}, AppendStore.name(), lambda name: {"path": ws.path("store", name)})


def reload_catalog(spark: SparkSession, tables: Mapping[str, DataFrame], table_name: Callable[[str], str]) -> DataFrame:
    """Drop, recreate and fill each entity's catalog table, whatever it held before;
    report the rows and columns that the catalog holds afterwards."""
    counts = []
    for name, df in tables.items():
        target, spec = table_name(name), ENTITIES[name]
        drop_table(spark, target)
        create_table(spark, target, spec.typed_schema, spec.description)
        overwrite_table(df, target)
        loaded = spark.table(target)
        counts.append(loaded.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.lit(len(loaded.columns)).alias("column_count")))
    found = counts[0]
    for count in counts[1:]:
        found = found.unionByName(count)
    return found


def run_reload_catalog(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace.fresh(spark)
    return reload_catalog(spark, dict(zip(ENTITIES, typed_tables(spark, folder, *ENTITIES), strict=True)), ws.table)
