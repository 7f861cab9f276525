"""Validation of the entity tables: null keys, duplicate keys, orphan
references and malformed dates, counted per table and check.

Each table is scanned twice: once for a per-key count (duplicates), once
for a single aggregate over the rows flagged by left joins against the
distinct key sets of the tables it refers to.  Every check is reported,
including those with no violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import strict_time_of
from bizlens.plans.loaders import typed_tables
from bizlens.sources.tables import create_table, overwrite_table
from bizlens.workspace import Workspace

RESULT_SCHEMA = "table_name string, check_name string, violations bigint"

# (table, key checked for NULL and duplicates, references to business, references to users, dated)
_CHECKS = (
    ("business", "business_id", False, False, False),
    ("users", "user_id", False, False, False),
    ("review", "review_id", True, True, True),
    ("tip", None, True, True, True),
    ("photo", "photo_id", True, False, False),
    ("checkin", None, True, False, False),
)


def _orphans(df: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """The number of rows whose ``key`` isn't NULL and isn't in ``known``; rows are counted per key first."""
    rows = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return rows.join(known.select(key), key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))


def _rows(table: str, checks: list[tuple[str, F.Column]]) -> list[F.Column]:
    return [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                     value.cast("bigint").alias("violations")) for name, value in checks]


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Sixteen (table_name, check_name, violations) rows over the six tables."""
    parts = []

    def add(table: str, check: str, count: DataFrame) -> None:
        parts.append(count.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                                  F.col("v").cast("bigint").alias("violations")))

    for table, key, refs_b, refs_u, dated in _CHECKS:
        df = tables[table]
        checks: list[tuple[str, F.Column]] = []
        if key:
            checks.append(("null_key", F.count_if(F.col(key).isNull())))
        if dated:
            checks.append(("malformed_date",
                           F.count_if(F.col("date").isNotNull() & strict_time_of("date").isNull())))
        if checks:
            parts.append(df.agg(F.array(*_rows(table, checks)).alias("r")).select(F.inline("r")))
        if refs_b:
            add(table, "orphan_business", _orphans(df, "business_id", tables["business"]))
        if refs_u:
            add(table, "orphan_user", _orphans(df, "user_id", tables["users"]))
        if key:
            add(table, "duplicate_key", df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def save_validation(result: DataFrame, table_name: str) -> DataFrame:
    spark = result.sparkSession
    create_table(spark, table_name, spark.createDataFrame([], RESULT_SCHEMA).schema,
                 "Violation counts per entity table and check")
    overwrite_table(result, table_name)
    return spark.table(table_name)


def run_validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    names = ("business", "users", "review", "tip", "photo", "checkin")
    tables = dict(zip(names, typed_tables(spark, folder, *names)))
    ws = Workspace.fresh(spark)
    return save_validation(validate_tables(tables), ws.table("validation"))
