"""Turn the six tables into clean ones, and set aside every row left out with its reason.

The clean tables and the quarantine are written to a folder of their own and
published together: readers find them through a log, to which the finished folder
is added as a single file.  A run that breaks off is never seen, and the tables of
earlier runs stay as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import strict_time_of
from bizlens.sources.raw import read_raw
from bizlens.specs import ENTITIES
from bizlens.workspace import Workspace, cut_lineage

REASONS = ("duplicates", "orphan_business", "orphan_user", "malformed_date")
#: What makes two rows copies; tables not listed here have copies where all columns agree.
KEYS = {"business": "business_id", "users": "user_id", "review": "review_id", "photo": "photo_id"}
OF_BUSINESSES, OF_USERS, DATED = ("review", "tip", "photo", "checkin"), ("review", "tip"), ("review", "tip")
QUARANTINE = "quarantine"


def plain_time(date: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` as ``YYYY-MM-DD HH:MM:SS``; other text as it is."""
    return F.regexp_replace(date, r"\A(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z\z", "$1 $2")


def judge_rows(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """The rows of a table as (row, reason): the first reason to leave them out, or null.

    Of copies one goes on to the other checks.  Copies are told apart by a number, so however often a
    row repeats, no task gets all of its copies.  The checks look at ids alone and name rows by that number, so
    whole rows are shuffled once, to meet their reasons.
    """
    df = tables[name].withColumn("date", plain_time(F.col("date"))) if name in DATED else tables[name]
    columns = [KEYS[name]] if name in KEYS else df.columns
    rows = cut_lineage(df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    firsts = rows.select("row.*", "number").groupBy(*columns).agg(F.min("number").alias("number")).select("number", F.lit(True).alias("first"))
    judged = rows.join(firsts, "number", "left")
    reasons = [F.when(F.col("first").isNull(), "duplicates")]
    checks = [check for check, names in ((("business", "business_id", "orphan_business"), OF_BUSINESSES), (("users", "user_id", "orphan_user"), OF_USERS)) if name in names]
    if checks:
        ids = rows.select("number", *[f"row.{key}" for _, key, _ in checks])
        for known, key, _ in checks:
            ids = ids.join(tables[known].select(key).distinct().withColumn(f"has_{known}", F.lit(True)), key, "left")
        orphan = F.coalesce(*[F.when(F.col(f"has_{known}").isNull(), reason) for known, _, reason in checks])
        judged = judged.join(ids.select("number", orphan.alias("orphan")).where("orphan is not null"), "number", "left")
        reasons.append(F.col("orphan"))
    if name in DATED:
        reasons.append(F.when(F.col("row.date").isNotNull() & strict_time_of(F.col("row.date")).isNull(), "malformed_date"))
    return judged.select("row", F.coalesce(*reasons).alias("reason"))


def build_clean_tables(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Publish clean tables below ``root`` and count each table's rows kept and left out by reason."""
    spark = next(iter(tables.values())).sparkSession
    version = uuid.uuid4().hex
    folder, counts = f"{root}/{version}", []
    for name in tables:
        judged = cut_lineage(judge_rows(tables, name))
        judged.where("reason is null").select("row.*").write.parquet(f"{folder}/{name}")
        judged.where("reason is not null").select(F.lit(name).alias("table_name"), "reason", F.to_json("row").alias("row")).write.mode("append").parquet(f"{folder}/{QUARANTINE}")
        counts.append(judged.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_in"), F.count_if(F.col("reason").isNull()).alias("kept"), *[
            F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS]))
    report = cut_lineage(reduce(DataFrame.unionByName, counts))
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published")).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return report


def read_clean_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table, or ``quarantine``, as the last finished run below ``root`` published it."""
    last = spark.read.parquet(f"{root}/published").agg(F.max_by("version", "published")).first()[0]
    return spark.read.parquet(f"{root}/{last}/{name}")


def run_build_clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    return build_clean_tables({name: read_raw(spark, folder, name) for name in ENTITIES}, Workspace.fresh(spark).path("clean"))
