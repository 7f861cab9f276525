"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """About ``limit`` of ``rows`` at most, chosen by a hash of ``key``; all rows if there are fewer.

    The choice depends on the keys alone, so reruns and retried tasks agree.
    """
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(STEPS)) < int(STEPS * limit / total))


def bounded_sample_of_each(rows: DataFrame, key: Column, group: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most of each value of ``group``, chosen by a hash of ``key``; all rows of a value that has fewer."""
    totals = rows.groupBy(F.col(group).alias("sampled_group")).agg(F.count("*").alias("sampled_total"))
    step = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(STEPS))
    chosen = rows.join(F.broadcast(totals), F.col(group).eqNullSafe(F.col("sampled_group")))
    return chosen.where((F.col("sampled_total") <= limit) | (step < F.lit(float(STEPS * limit)) / F.col("sampled_total"))).select(*rows.columns)


def text_fold(key: Column, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, of a row: the CRC-32 of its key written as text."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))
