"""Forecast the monthly check-ins of each business for a year from those before it.

One linear model serves all businesses.  It weighs a business's mean monthly
check-ins over the last one, two and three years, each multiplied by how busy
the month usually is among all businesses, and its count in the same month of the
last year.  The weights are learned from the year before the forecast in the
same way, so nothing of the forecast year is ever seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.plans.checkins import checkin_events
from bizlens.sources.raw import read_raw
from bizlens.workspace import cut_lineage

YEARS_BACK = (1, 2, 3)
FEATURES = ["same_month", *[f"mean_{n}" for n in YEARS_BACK]]


def monthly_checkins(checkin: DataFrame) -> DataFrame:
    """(business_id, year, month, checkins): each month with a check-in."""
    return checkin_events(checkin).groupBy("business_id", F.year("checkin_ts").alias("year"), F.month("checkin_ts").alias("month")).agg(F.count("*").alias("checkins"))


def history(monthly: DataFrame, year: int) -> DataFrame:
    """Twelve rows with the model's features for each business with a check-in before ``year``, and the true ``checkins``."""
    past = monthly.where(F.col("year") < year)
    recent = [F.coalesce(F.sum(F.when(F.col("year") >= year - n, F.col("checkins"))), F.lit(0)) / (12 * n) for n in YEARS_BACK]
    level = past.groupBy("business_id").agg(*[mean.alias(f"level_{n}") for n, mean in zip(YEARS_BACK, recent, strict=True)])
    busy = past.where(F.col("year") >= year - max(YEARS_BACK)).groupBy("month").agg(F.sum("checkins").alias("n"))
    busy = busy.select("month", (12 * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("season"))
    months = level.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).join(F.broadcast(busy), "month", "left")
    last = past.where(F.col("year") == year - 1).select("business_id", "month", F.col("checkins").alias("same_month"))
    own = monthly.where(F.col("year") == year).select("business_id", "month", "checkins")
    rows = months.join(last, ["business_id", "month"], "left").join(own, ["business_id", "month"], "left").fillna(0, ["same_month", "checkins", "season"])
    return rows.select("business_id", "month", "checkins", F.col("same_month").cast("double").alias("same_month"), *[
        (F.col(f"level_{n}") * F.col("season")).alias(f"mean_{n}") for n in YEARS_BACK])


def checkin_forecast(checkin: DataFrame, year: int = 2022) -> DataFrame:
    """Each month of ``year`` with the true and forecast check-ins, for businesses with check-ins before it.

    Without check-ins two years before, there is nothing to learn from; the forecast is then last year's mean by season.
    """
    monthly = cut_lineage(monthly_checkins(checkin))
    rows = history(monthly, year)
    known = history(monthly, year - 1)
    if known.isEmpty():
        forecast = F.col("mean_1")
    else:
        model = LinearRegression(featuresCol="features", labelCol="checkins", regParam=0.01).fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known))
        forecast = reduce(lambda total, x: total + x, [F.lit(float(w)) * F.col(name) for w, name in zip(model.coefficients, FEATURES, strict=True)], F.lit(float(model.intercept)))
    return rows.select("business_id", F.format_string(f"{year}-%02d", "month").alias("month"), F.col("checkins").cast("long").alias("checkins"), F.greatest(F.lit(0.0), forecast).alias("forecast"))


def run_checkin_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return checkin_forecast(read_raw(spark, folder, "checkin"))
