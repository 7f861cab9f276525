"""Table lifecycle jobs: truncate, named views, JSON export and partitioned export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import day_of
from bizlens.plans.loaders import CONVERTERS, load_entity, typed_business, typed_review
from bizlens.sources.raw import json_scan_with_schema, read_raw
from bizlens.sources.tables import register_views, sql_query, truncate_table
from bizlens.specs import ATTRIBUTES, BUSINESS, DAYS, ENTITIES, REVIEW
from bizlens.workspace import Workspace


def truncate_entity_table(spark: SparkSession, table: str) -> DataFrame:
    """Empty ``table``, keeping it and its schema; return the (empty) table."""
    truncate_table(spark, table)
    return spark.table(table)


def run_truncate_entity_table(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace.fresh(spark)
    load_entity(read_raw(spark, folder, "review"), REVIEW, ws.table("review"))
    truncate_entity_table(spark, ws.table("review"))
    return truncate_entity_table(spark, ws.table("review"))


def register_entity_views(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Bind each frame to its name for SQL, then count each through SQL."""
    register_views(frames)
    parts = [
        sql_query(spark, f"SELECT '{name}' AS view_name, count(*) AS row_count, "
                         f"{len(df.columns)} AS column_count FROM {name}")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", "row_count", F.col("column_count").cast("int"))


def run_register_entity_views(spark: SparkSession, folder: str) -> DataFrame:
    frames = {name: CONVERTERS[name](read_raw(spark, folder, name)) for name in ENTITIES}
    return register_entity_views(spark, frames)


def nested_business(business: DataFrame) -> DataFrame:
    """Typed businesses back in the raw nested shape: days in ``hours``, the 18
    attributes in ``attributes`` (each group NULL when all its fields are),
    review_count and the decimals as numbers."""
    def group(names: tuple[str, ...]) -> F.Column:
        any_set = F.lit(False)
        for n in names:
            any_set = any_set | F.col(n).isNotNull()
        return F.when(any_set, F.struct(*[F.col(n) for n in names]))

    return business.select(
        "business_id", "name", "address", "city", "state", "postal_code",
        "latitude", "longitude", "stars",
        F.col("review_count").try_cast("bigint").alias("review_count"), "is_open",
        group(ATTRIBUTES).alias("attributes"), "categories", group(DAYS).alias("hours"),
    )


def export_business_json(business: DataFrame, folder: str) -> DataFrame:
    """Write typed businesses as nested JSON lines to ``folder`` (replacing it),
    read the folder back with the declared raw schema and convert it again."""
    nested_business(business).write.mode("overwrite").json(folder)
    back = json_scan_with_schema(business.sparkSession, folder, BUSINESS.raw_schema.json())
    return typed_business(back)


def run_export_business_json(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace.fresh(spark)
    return export_business_json(typed_business(read_raw(spark, folder, "business")), ws.path("business_json"))


def partitioned_review_export(review: DataFrame, folder: str) -> DataFrame:
    """Write typed reviews, one per review_id, to ``folder`` partitioned by the
    year and month of their day (NULL partition when there is none); read it
    back and count rows per partition.  Overwriting twice leaves the same rows."""
    day = day_of("date")
    typed = typed_review(review.dropDuplicates(["review_id"]))
    out = typed.withColumn("year", F.year(day)).withColumn("month", F.month(day))
    # Rebalancing splits a month that holds a large share of reviews by size, and
    # gives small months one file.
    out.hint("rebalance", "year", "month").write.mode("overwrite").partitionBy("year", "month").parquet(folder)
    back = review.sparkSession.read.parquet(folder)
    return back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def run_partitioned_review_export(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace.fresh(spark)
    return partitioned_review_export(read_raw(spark, folder, "review"), ws.path("reviews_by_month"))
