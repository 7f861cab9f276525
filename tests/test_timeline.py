"""The bucketed timeline scan equals a plain window over each whole key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from bizlens.operators.timeline import timeline_scan


def test_matches_whole_key_window(spark):
    # Made-up events: one hot key spread over many buckets, ties, empty buckets and a lone key.
    rows = [("hot", t, t % 3, (t * 7) % 5) for t in range(0, 400, 3)] + [("hot", 30, 9, 1), ("cold", 5, 1, 2)]
    df = spark.createDataFrame(rows, "k string, t int, tie int, v int").withColumn("b", F.floor(F.col("t") / 50))
    got = timeline_scan(df, ["k"], ["t", "tie"], "b", sums=["v"], maxes=["v"], lags=["v", "t"])
    w = Window.partitionBy("k").orderBy("t", "tie")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "*", F.row_number().over(w).alias("position"), F.sum("v").over(run).alias("v_cum"),
        F.max("v").over(run).alias("v_cummax"), F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"))
    cols = ["k", "t", "tie", "v", "position", "v_cum", "v_cummax", "prev_v", "prev_t"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
