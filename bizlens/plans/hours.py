"""Opening hours and attributes of businesses, parsed into typed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.attributes import as_boolean, as_flag_map, as_price_level, as_word
from bizlens.functions.hours import clock_to_seconds, close_minute, hours_between, open_minute, work_hours
from bizlens.plans.loaders import typed_tables
from bizlens.specs import (
    ATTRIBUTES, BOOLEAN_ATTRIBUTES, DAYS, MAP_ATTRIBUTES, PRICE_ATTRIBUTE, WORD_ATTRIBUTES,
)

# Minute of the week the open-now check looks at: Saturday 01:30.
SATURDAY_0130 = 90


def _one_per_business(business: DataFrame) -> DataFrame:
    """Repeated business rows are identical copies; keep one per id."""
    return business.dropDuplicates(["business_id"])


def hours_intervals(business: DataFrame) -> DataFrame:
    """One row per business and day whose hours text parses: open and close minutes,
    whether the day is round the clock or runs past midnight, and its hours."""
    days = F.array(*[F.struct(F.lit(d).alias("day"), F.col(d).alias("txt")) for d in DAYS])
    per_day = (
        _one_per_business(business.select("business_id", *DAYS))
        .select("business_id", F.inline(days))
        .select("business_id", "day", open_minute("txt").alias("open_minute"),
                close_minute("txt").alias("close_minute"))
        .where(F.col("open_minute").isNotNull())
    )
    return per_day.select(
        "business_id", "day", "open_minute", "close_minute",
        (F.col("open_minute") == F.col("close_minute")).alias("all_day"),
        (F.col("close_minute") < F.col("open_minute")).alias("overnight"),
        hours_between(F.col("open_minute"), F.col("close_minute")).alias("hours"),
    )


def run_hours_intervals(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = typed_tables(spark, folder, "business")
    return hours_intervals(b)


def _covers(open_min: F.Column, close_min: F.Column, minute: int, same_day: bool) -> F.Column:
    """Whether a day's interval covers ``minute`` of that day (same_day) or of the next."""
    if same_day:
        return (open_min == close_min) | ((open_min < close_min) & (open_min <= minute) & (minute < close_min)) \
            | ((close_min < open_min) & (open_min <= minute))
    return (close_min < open_min) & (F.lit(minute) < close_min)


def open_at_time(business: DataFrame, day: str = "Saturday", minute: int = SATURDAY_0130) -> DataFrame:
    """Open businesses serving at ``minute`` of ``day``, counting the previous day's
    hours that run past midnight."""
    prev = DAYS[(DAYS.index(day) - 1) % 7]
    b = _one_per_business(business.where(F.col("is_open") == 1).select("business_id", "name", "city", day, prev))
    same = _covers(open_minute(day), close_minute(day), minute, True)
    carried = _covers(open_minute(prev), close_minute(prev), minute, False)
    return b.where(F.coalesce(same, F.lit(False)) | F.coalesce(carried, F.lit(False))).select(
        "business_id", "name", "city",
        F.when(F.coalesce(same, F.lit(False)), F.lit("same_day")).otherwise(F.lit("previous_day")).alias("via"),
    )


def run_open_at_time(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = typed_tables(spark, folder, "business")
    return open_at_time(b)


def weekly_open_hours(business: DataFrame) -> DataFrame:
    """Days with usable hours and their total per open business (0 when none)."""
    hrs = [work_hours(d) for d in DAYS]
    b = _one_per_business(business.where(F.col("is_open") == 1).select("business_id", *DAYS))
    return b.select(
        "business_id",
        sum((h.isNotNull().cast("int") for h in hrs), F.lit(0)).alias("days_open"),
        sum((F.coalesce(h, F.lit(0.0)) for h in hrs), F.lit(0.0)).alias("weekly_hours"),
    )


def run_weekly_open_hours(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = typed_tables(spark, folder, "business")
    return weekly_open_hours(b)


def decode_attributes(business: DataFrame) -> DataFrame:
    """The 18 attribute texts of each business row as typed values."""
    def typed(a: str) -> F.Column:
        c = F.col(a)
        if a in BOOLEAN_ATTRIBUTES:
            return as_boolean(c)
        if a in WORD_ATTRIBUTES:
            return as_word(c)
        if a in MAP_ATTRIBUTES:
            return as_flag_map(c)
        if a == PRICE_ATTRIBUTE:
            return as_price_level(c)
        raise ValueError(a)

    return business.select("business_id", *[typed(a).alias(a) for a in ATTRIBUTES])


def run_decode_attributes(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = typed_tables(spark, folder, "business")
    return decode_attributes(b)


def hours_clock_seconds(business: DataFrame) -> DataFrame:
    """Per open business and day with parseable hours: the opening and closing
    clock times as seconds after midnight and the signed difference (negative
    when the day closes after midnight).

    Built from the text pieces before and after the dash, completed with
    ``:00`` seconds and parsed as clock times.
    """
    days = F.array(*[F.struct(F.lit(d).alias("day"), F.col(d).alias("txt")) for d in DAYS])
    per_day = (
        _one_per_business(business.where(F.col("is_open") == 1).select("business_id", *DAYS))
        .select("business_id", F.inline(days))
        .where(open_minute("txt").isNotNull())
    )
    open_clock = F.concat(F.substring_index("txt", "-", 1), F.lit(":00"))
    close_clock = F.concat(F.substring_index("txt", "-", -1), F.lit(":00"))
    return per_day.select(
        "business_id", "day",
        clock_to_seconds(open_clock, "H:m:ss").alias("open_seconds"),
        clock_to_seconds(close_clock, "H:m:ss").alias("close_seconds"),
    ).withColumn("span_seconds", F.col("close_seconds") - F.col("open_seconds"))


def run_hours_clock_seconds(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = typed_tables(spark, folder, "business")
    return hours_clock_seconds(b)
