"""Pick rows of a table by key and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a null key, which is smaller than any other.
NO_KEY = -(1 << 63)


def key_of(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY))


def text_hash(text: str) -> Column:
    """Null and empty texts have the same hash."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def pick_rows(docs: DataFrame, chosen: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``chosen`` (key, text_hash) names.

    Of rows that repeat both key and text, one is taken.
    """
    whole = docs.select(F.struct("*").alias("doc"), key_of(key).alias("key"), text_hash(text).alias("text_hash"))
    repeat = F.row_number().over(Window.partitionBy("key", "text_hash").orderBy("key"))
    named = whole.join(chosen.select("key", "text_hash"), ["key", "text_hash"])
    return named.withColumn("repeat", repeat).where("repeat = 1").select("doc.*")


def join_unique(rows: DataFrame, known: DataFrame, key: str, uses: str) -> DataFrame:
    """``rows`` joined to the one row of ``known`` with their ``key``; ``uses`` is how many rows have it.

    Keys that more than a thousandth of all rows share, fewer than 1,000, are broadcast, so that their
    rows stay where they are.  The others meet in a shuffle in which no key is large.
    """
    limit = rows.count() // 1_000
    common = F.broadcast(known.where(F.col(uses) > limit).drop(uses))
    others = rows.join(common.select(key), key, "left_anti").join(known.where(F.col(uses) <= limit).drop(uses), key)
    return rows.join(common, key).unionByName(others)
