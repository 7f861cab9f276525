"""Ordered scans over each key's timeline that never gather a whole key.

A window ``partitionBy(user)`` sorts each user's entire history in one
task, so a user holding a third of all rows would stall a job.  Here each
key's rows are cut into time buckets (for instance calendar months): the
window runs per (key, bucket), and what a row needs from earlier buckets
(how many rows came before, running sums and maxima, the previous row) is
read from one small summary row per (key, bucket), combined across buckets
by a window over the summaries, whose size is the number of buckets.

The results are exact: for each row, in (key, order) order,

* ``position``: its 1-based rank within the key;
* ``prev_<c>``: column ``c`` of the previous row of the key;
* ``<c>_cum``: the running sum of ``c`` up to and including the row;
* ``<c>_cummax``: the running maximum of ``c`` up to and including the row.

The bucket column must be non-decreasing in the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def timeline_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    sums: Sequence[str] = (),
    maxes: Sequence[str] = (),
    lags: Sequence[str] = (),
) -> DataFrame:
    kb = [*keys, bucket]
    w_local = Window.partitionBy(*kb).orderBy(*order)
    w_run = w_local.rowsBetween(Window.unboundedPreceding, 0)
    local = df.select(
        "*",
        F.row_number().over(w_local).alias("__rn"),
        *[F.sum(c).over(w_run).alias(f"__rs_{c}") for c in sums],
        *[F.max(c).over(w_run).alias(f"__rm_{c}") for c in maxes],
        *[F.lag(c).over(w_local).alias(f"__rl_{c}") for c in lags],
    )
    last_key = F.struct(*[F.col(o) for o in order])
    summary = df.groupBy(*kb).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(c).alias(f"__bs_{c}") for c in sums],
        *[F.max(c).alias(f"__bm_{c}") for c in maxes],
        *[F.max_by(F.col(c), last_key).alias(f"__bl_{c}") for c in lags],
    )
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    by_bucket = Window.partitionBy(*keys).orderBy(bucket)
    carried = summary.select(
        *kb,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
        *[F.sum(f"__bs_{c}").over(before).alias(f"__ps_{c}") for c in sums],
        *[F.max(f"__bm_{c}").over(before).alias(f"__pm_{c}") for c in maxes],
        *[F.lag(f"__bl_{c}").over(by_bucket).alias(f"__pl_{c}") for c in lags],
    )
    j = local.join(carried, kb)
    out = j.select(
        *df.columns,
        (F.col("__off") + F.col("__rn")).alias("position"),
        *[(F.coalesce(F.col(f"__ps_{c}"), F.lit(0)) + F.col(f"__rs_{c}")).alias(f"{c}_cum") for c in sums],
        *[F.greatest(F.col(f"__pm_{c}"), F.col(f"__rm_{c}")).alias(f"{c}_cummax") for c in maxes],
        *[F.when(F.col("__rn") == 1, F.col(f"__pl_{c}")).otherwise(F.col(f"__rl_{c}")).alias(f"prev_{c}")
          for c in lags],
    )
    return out


def month_bucket(ts: F.Column) -> F.Column:
    """Months since year 0: a bucket that never decreases as time grows."""
    return F.year(ts) * 12 + F.month(ts)
