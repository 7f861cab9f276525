"""Typed tables sent to a store and back, and into a catalog that holds other tables."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from bizlens.plans import stores
from bizlens.plans.loaders import typed_tables
from bizlens.sources.append_store import AppendStore
from bizlens.sources.connectors import connector_append, connector_view
from bizlens.sources.raw import read_raw
from bizlens.specs import ENTITIES
from bizlens.workspace import Workspace


def typed(spark, folder):
    return dict(zip(ENTITIES, typed_tables(spark, folder, *ENTITIES), strict=True))


def test_a_second_append_doubles_the_store(spark, sf0001, scratch):
    tables, options = typed(spark, sf0001), lambda name: {"path": f"{scratch}/{name}"}
    for times in (1, 2):
        rows = stores.connector_round_trip(spark, tables, "parquet", options).collect()
        assert {r.table_name: (r.rows_written, r.rows_read, r.rows_lost) for r in rows} == {
            name: (n, times * n, 0) for name, n in ((name, df.count()) for name, df in tables.items())}
    assert spark.table("external_tip").count() == 2 * tables["tip"].count()


def test_reload_replaces_outdated_tables_only(spark, sf0001):
    ws, tables = Workspace.fresh(spark), typed(spark, sf0001)
    for name in ("photo", "other"):
        spark.range(3).write.saveAsTable(ws.table(name))
    first, second = (sorted(map(tuple, stores.reload_catalog(spark, tables, ws.table).collect())) for _ in range(2))
    assert first == second == sorted((name, df.count(), len(df.columns)) for name, df in tables.items())
    assert spark.table(ws.table("other")).count() == 3


CSV = {"header": "true", "multiLine": "true", "escape": '"'}


def test_a_store_without_lists_loses_nothing(spark, sf0001, scratch):
    tables = typed(spark, sf0001)
    # Made-up users: no list, an empty one, one with a null, and texts that text files often spoil.
    odd = spark.createDataFrame([("", None, None), (None, "", []), (" a\r\n,\"\\", "\t", [2012, None]), ("é🙂" * 70_000, '"', [2012])], "user_id string, name string, elite array<int>")
    tables["odd"] = odd
    rows = stores.connector_round_trip(spark, tables, "csv", lambda name: {"path": f"{scratch}/{name}", **CSV}, nested=False).collect()
    assert {r.table_name: (r.rows_written, r.rows_read, r.rows_lost) for r in rows} == {name: (n, n, 0) for name, n in ((name, df.count()) for name, df in tables.items())}


def test_broken_appends_leave_nothing(spark, sf0001, scratch):
    spark.dataSource.register(AppendStore)
    tables = {name: read_raw(spark, sf0001, name) for name in ENTITIES}
    rows = stores.interrupted_store_append(spark, tables, "append_store", lambda name: {"path": f"{scratch}/{name}"}).collect()
    assert {tuple(r) for r in rows} == {(name, n, n, 2 * n, 0) for name, n in ((name, df.count()) for name, df in tables.items())}


def test_parts_of_a_broken_append_are_removed(spark, scratch):
    spark.dataSource.register(AppendStore)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "10")
    try:
        with pytest.raises(Exception, match=stores.BROKEN_OFF):
            connector_append(stores.break_off(spark.range(0, 1000, 1, 2)), "append_store", {"path": scratch})
    finally:
        spark.conf.set(size, before)
    assert not glob.glob(f"{scratch}/appends/*")


def test_an_append_with_a_name_counts_once(spark, scratch):
    spark.dataSource.register(AppendStore)
    rows = spark.range(5).select("id", F.array("id").alias("ids"), F.struct(F.lit(None).cast("double").alias("x")).alias("s"))
    for append_id in ("monday", "monday", "tuesday"):
        connector_append(rows, "append_store", {"path": scratch, "append_id": append_id})
    back = connector_view(spark, "appended", "append_store", {"path": scratch})
    assert back.schema == rows.schema and back.count() == 10
    connector_append(rows.limit(0), "append_store", {"path": f"{scratch}/empty"})
    assert connector_view(spark, "appended", "append_store", {"path": f"{scratch}/empty"}).count() == 0


def test_stored_rows_are_compared_in_one_reading(spark, scratch):
    # Made-up rows: repeats, nulls beside empty texts, NaN, lists and nested fields.
    schema = "name string, x double, ids array<int>, at struct<day: string>"
    good, odd, bare = ("a", float("nan"), [1, None], ("mon",)), ("", 0.0, [], (None,)), (None, None, None, None)
    table = spark.createDataFrame([good, good, odd, bare], schema)
    whole = [good] * 4 + [odd] * 2 + [bare] * 2
    for stored, wrong in ((whole, 0), (whole[1:], 1), ([*whole, odd, odd, ("b", 1.0, [], None)], 3), ([*whole[:-1], ("", None, None, None)], 2), ([], 8)):
        spark.createDataFrame(stored, schema).write.parquet(path := f"{scratch}/{len(stored)}-{wrong}")
        found = stores._compare(table, 2, spark.read.parquet(path))
        assert {(r.kind, r.n) for r in found.collect()} == {("after_repeat", len(stored)), ("wrong", wrong)}
        assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    none = stores._compare(table.limit(0), 2, table.limit(0))
    assert {(r.kind, r.n) for r in none.collect()} == {("after_repeat", 0), ("wrong", 0)}
