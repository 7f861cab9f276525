"""Check-in reports: one row per check-in, hourly heatmaps, peak hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.categories import trim_unicode
from bizlens.functions.dates import strict_time_of
from bizlens.functions.hours import close_minute, open_minute
from bizlens.plans.loaders import typed_tables
from bizlens.sources.raw import read_raw
from bizlens.specs import DAYS


def checkin_events(checkin: DataFrame) -> DataFrame:
    """Each entry of each check-in list as a clock time; unparseable entries dropped."""
    entries = checkin.select("business_id", F.explode(F.split("date", ",")).alias("e"))
    return entries.select("business_id", strict_time_of(trim_unicode(F.col("e"))).alias("checkin_ts")) \
        .where(F.col("checkin_ts").isNotNull())


def run_checkin_events(spark: SparkSession, folder: str) -> DataFrame:
    return checkin_events(read_raw(spark, folder, "checkin"))


def _weekday_hour(events: DataFrame) -> DataFrame:
    return events.select(
        "business_id",
        (F.weekday("checkin_ts") + 1).cast("int").alias("weekday"),
        F.hour("checkin_ts").cast("int").alias("hour"),
    )


def checkin_hour_heatmap(checkin: DataFrame) -> DataFrame:
    """Check-ins per business, weekday (1 = Monday) and hour of day."""
    return _weekday_hour(checkin_events(checkin)).groupBy("business_id", "weekday", "hour") \
        .agg(F.count(F.lit(1)).alias("checkins"))


def run_checkin_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return checkin_hour_heatmap(read_raw(spark, folder, "checkin"))


def checkin_peak_hour(checkin: DataFrame) -> DataFrame:
    """Each business's busiest hour of day (ties to the earliest) and its totals."""
    hourly = (
        checkin_events(checkin)
        .select("business_id", F.hour("checkin_ts").cast("int").alias("hour"))
        .groupBy("business_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return hourly.groupBy("business_id").agg(best.alias("best"), F.sum("n").alias("total_checkins")) \
        .select("business_id", (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
                F.col("best.n").alias("peak_checkins"), "total_checkins")


def run_checkin_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    return checkin_peak_hour(read_raw(spark, folder, "checkin"))


def checkins_while_closed(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Per known business, its check-ins while open, while closed and at unknown hours.

    A check-in is open if the hours of its weekday, or those of the day before that run past midnight, cover its minute.
    It is closed if they don't and its weekday's hours are known.  A high ``closed_share`` points at wrong hours.
    Check-ins are counted per business and minute of the week first, so the join sees at most 10,080 rows of a business.
    """
    minute = F.hour("checkin_ts") * 60 + F.minute("checkin_ts")
    counted = checkin_events(checkin).groupBy("business_id", F.weekday("checkin_ts").alias("weekday"), minute.alias("minute")) \
        .agg(F.count(F.lit(1)).alias("n"))
    hours = F.array(*[F.struct(open_minute(d).alias("open"), close_minute(d).alias("close")) for d in DAYS])
    stated = business.select("business_id", *DAYS).dropDuplicates(["business_id"]).select("business_id", hours.alias("hours"))
    same = F.element_at("hours", F.col("weekday") + 1)
    before = F.element_at("hours", (F.col("weekday") + 6) % 7 + 1)
    opened, closes, now = same["open"], same["close"], F.col("minute")
    covered = (opened == closes) | (opened <= now) & ((now < closes) | (closes < opened))
    carried = (before["close"] < before["open"]) & (now < before["close"])
    state = F.when(covered | carried, "open").when(opened.isNotNull(), "closed").otherwise("unknown")
    found = counted.join(stated, "business_id").select("business_id", "n", state.alias("state"))
    totals = found.groupBy("business_id").agg(*[
        F.sum(F.when(F.col("state") == s, F.col("n")).otherwise(0)).alias(f"checkins_{s}") for s in ("open", "closed", "unknown")])
    known = F.col("checkins_open") + F.col("checkins_closed")
    return totals.withColumn("closed_share", F.try_divide(F.col("checkins_closed"), known))


def run_checkins_while_closed(spark: SparkSession, folder: str) -> DataFrame:
    (business,) = typed_tables(spark, folder, "business")
    return checkins_while_closed(business, read_raw(spark, folder, "checkin"))
