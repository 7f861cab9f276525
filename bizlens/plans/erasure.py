"""Erase users from the stored tables: their records, reviews and tips, and their ids in friend lists.

The tables are partitioned by a hash of the user id.  Erasing rewrites only the
partitions that hold something to erase, each in one step, so a run that stops
midway can be repeated, and one with nothing left to erase writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.categories import trim_unicode
from bizlens.sources.landing import is_blank
from bizlens.sources.raw import read_raw
from bizlens.sources.tables import overwrite_partitions
from bizlens.workspace import Workspace, cut_lineage

#: Partitions of each table.
PARTS = 64
TABLES = ("users", "review", "tip")
NO_FRIENDS = "None"


def part_of(user_id: Column, parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(parts)).cast("int")


def store_by_user(df: DataFrame, name: str, parts: int = PARTS) -> None:
    """Write ``df`` as the table ``name``, partitioned by a hash of its user ids."""
    df.withColumn("user_part", part_of(F.col("user_id"), parts)).repartition("user_part").write.partitionBy("user_part").saveAsTable(name)


def users_without_name(users: DataFrame) -> DataFrame:
    """The ids of users whose name is empty or white space."""
    return users.where(is_blank(F.col("name"))).select("user_id").distinct()


def _entries(friends: Column) -> Column:
    return F.transform(F.split(friends, ","), trim_unicode)


def _replace_parts(rows: DataFrame, name: str, parts: list[int]) -> None:
    """Replace the partitions ``parts`` by ``rows``; those without rows go."""
    overwrite_partitions(rows, name)
    spark = rows.sparkSession
    left = {r.user_part for r in rows.select("user_part").distinct().collect()}
    for part in set(parts) - left:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (user_part = {part})")


def erase_users(spark: SparkSession, table: Callable[[str], str], erased: DataFrame) -> DataFrame:
    """Remove the users ``erased`` (user_id) from the tables ``users``, ``review`` and ``tip`` that ``store_by_user`` wrote.

    Friend lists lose the erased ids and keep the others in order; a list of which none is left becomes ``None``.
    Returns for each table its rows removed, changed and left.
    """
    erased = cut_lineage(erased.where("user_id is not null").select("user_id").distinct())
    report = []
    for name in TABLES:
        stored = spark.table(table(name))
        before, changed = stored.count(), 0
        own = stored.select("user_id", "user_part").join(erased, "user_id", "left_semi").select("user_part")
        if name == "users":
            listed = stored.select("user_id", "user_part", F.xxhash64("friends").alias("list"), F.explode(F.array_distinct(_entries(F.col("friends")))).alias("friend"))
            named = cut_lineage(listed.join(erased.withColumnRenamed("user_id", "friend"), "friend").groupBy("user_id", "user_part", "list").agg(F.collect_set("friend").alias("gone")))
            own = own.unionByName(named.select("user_part"))
        parts = [r.user_part for r in own.distinct().collect()]
        if parts:
            rows = stored.where(F.col("user_part").isin(parts)).join(erased, "user_id", "left_anti")
            if name == "users":
                rows = rows.withColumn("list", F.xxhash64("friends")).join(named.drop("user_part"), ["user_id", "list"], "left")
                changed = rows.where("gone is not null").count()
                others = F.filter(_entries(F.col("friends")), lambda x: (x != "") & ~F.array_contains("gone", x))
                rows = rows.withColumn("friends", F.when(F.col("gone").isNull(), F.col("friends")).when(
                    F.size(others) == 0, NO_FRIENDS).otherwise(F.array_join(others, ", ")))
            _replace_parts(cut_lineage(rows.select(*stored.columns)), table(name), parts)
        left = spark.table(table(name)).count()
        report.append((name, before - left, changed, left))
    return spark.createDataFrame(report, "table_name string, rows_removed long, rows_changed long, rows_left long")


def store_tables(tables: Mapping[str, DataFrame], table: Callable[[str], str]) -> None:
    for name, df in tables.items():
        store_by_user(df, table(name))


def run_erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store the users, reviews and tips of a folder, then erase the users without a name."""
    ws, tables = Workspace.fresh(spark), {name: read_raw(spark, folder, name) for name in TABLES}
    store_tables(tables, ws.table)
    return erase_users(spark, ws.table, users_without_name(tables["users"]))
