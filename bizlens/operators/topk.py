"""Top-k rows per group.

``row_number() <= k`` over a window is planned by Spark with a partial
group limit (WindowGroupLimit) before the shuffle: every map task keeps
only its own top k per group, so even a group holding a third of the table
sends at most k rows per task to the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
