"""User reports: elite and cohort statistics, review gaps, sessions, overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import day_of, epoch_seconds, from_epoch_seconds, seconds_between, time_of
from bizlens.functions.users import elite_years
from bizlens.operators.timeline import month_bucket, timeline_scan
from bizlens.plans.ratings import distinct_reviews
from bizlens.sources.raw import read_raw


def elite_status_stats(users: DataFrame, review: DataFrame) -> DataFrame:
    """Per elite year: elite users, and review volume and stars of that year's
    elite users against everyone else (unknown users included)."""
    elite = (
        users.select("user_id", "elite").dropDuplicates(["user_id"])
        .select("user_id", F.explode(elite_years("elite")).alias("year"))
    )
    years = elite.groupBy("year").agg(F.count(F.lit(1)).alias("elite_users"))
    r = (
        distinct_reviews(review, "user_id", "stars", "date")
        .withColumn("year", F.year(day_of("date")))
        .where(F.col("year").isNotNull())
        .join(elite.withColumn("is_elite", F.lit(True)), ["user_id", "year"], "left")
    )
    is_elite = F.coalesce(F.col("is_elite"), F.lit(False))
    per_year = r.groupBy("year").agg(
        F.count_if(is_elite).alias("elite_reviews"),
        F.avg(F.when(is_elite, F.col("stars"))).alias("elite_avg_stars"),
        F.count_if(~is_elite).alias("other_reviews"),
        F.avg(F.when(~is_elite, F.col("stars"))).alias("other_avg_stars"),
    )
    return years.join(per_year, "year", "left").select(
        F.col("year").cast("int"), "elite_users",
        F.coalesce("elite_reviews", F.lit(0)).alias("elite_reviews"), "elite_avg_stars",
        F.coalesce("other_reviews", F.lit(0)).alias("other_reviews"), "other_avg_stars",
    )


def run_elite_status_stats(spark: SparkSession, folder: str) -> DataFrame:
    return elite_status_stats(read_raw(spark, folder, "users"), read_raw(spark, folder, "review"))


def user_cohort_activity(users: DataFrame, review: DataFrame) -> DataFrame:
    """Per joining-year cohort and review year: cohort size and active users."""
    cohorts = (
        users.select("user_id", "member_since").dropDuplicates(["user_id"])
        .select("user_id", F.year(day_of("member_since")).alias("cohort_year"))
        .where(F.col("cohort_year").isNotNull())
    )
    sizes = cohorts.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        distinct_reviews(review, "user_id", "date")
        .select("user_id", F.year(day_of("date")).alias("activity_year"))
        .where(F.col("user_id").isNotNull() & F.col("activity_year").isNotNull())
        .distinct()
    )
    return (
        active.join(cohorts, "user_id")
        .groupBy("cohort_year", "activity_year").agg(F.count(F.lit(1)).alias("active_users"))
        .join(sizes, "cohort_year")
        .select(F.col("cohort_year").cast("int"), F.col("activity_year").cast("int"),
                "cohort_size", "active_users")
    )


def run_user_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return user_cohort_activity(read_raw(spark, folder, "users"), read_raw(spark, folder, "review"))


def review_gaps_by_user(review: DataFrame) -> DataFrame:
    """Each timed review with its position in the user's history and the gap, in
    days, since the user's previous review (bucketed by month, see
    ``timeline_scan``, so a prolific user is never sorted by one task)."""
    r = (
        distinct_reviews(review, "user_id", "date")
        .select("user_id", "review_id", time_of("date").alias("ts"))
        .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        .withColumn("bucket", month_bucket(F.col("ts")))
    )
    s = timeline_scan(r, ["user_id"], ["ts", "review_id"], "bucket", lags=["review_id", "ts"])
    return s.select(
        "user_id", "review_id", "ts",
        F.col("position").cast("int").alias("review_number"),
        F.col("prev_review_id"),
        (seconds_between(F.col("ts"), F.col("prev_ts")) / 86400.0).alias("gap_days"),
    )


def run_review_gaps_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return review_gaps_by_user(read_raw(spark, folder, "review"))


def user_activity_sessions(review: DataFrame, tip: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user's reviews and tips, split where the silence between
    consecutive events exceeds ``gap_minutes`` (exactly the gap continues).

    The previous event and the running count of session starts come from a
    month-bucketed timeline scan, so no user's history is sorted whole.
    """
    reviews = (
        distinct_reviews(review, "user_id", "date")
        .select("user_id", time_of("date").alias("ts"), F.lit(1).alias("is_review"))
    )
    tips = tip.distinct().select("user_id", time_of("date").alias("ts"), F.lit(0).alias("is_review"))
    # One row per user and second: no ties are left, so both scans see one order.
    ev = (
        reviews.unionByName(tips).where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "ts").agg(F.sum("is_review").alias("reviews"), F.sum(1 - F.col("is_review")).alias("tips"))
        .withColumn("bucket", month_bucket(F.col("ts")))
    )
    prev = timeline_scan(ev, ["user_id"], ["ts"], "bucket", lags=["ts"])
    gap = seconds_between(F.col("ts"), F.col("prev_ts"))
    starts = prev.withColumn("new", F.when(gap.isNull() | (gap > gap_minutes * 60), 1).otherwise(0)) \
        .select("user_id", "ts", "bucket", "reviews", "tips", "new")
    numbered = timeline_scan(starts, ["user_id"], ["ts"], "bucket", sums=["new"])
    return numbered.groupBy("user_id", F.col("new_cum").alias("session")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.sum(F.col("reviews") + F.col("tips")).cast("bigint").alias("events"),
        F.sum("reviews").cast("bigint").alias("reviews"),
        F.sum("tips").cast("bigint").alias("tips"),
    ).drop("session")


def run_user_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return user_activity_sessions(read_raw(spark, folder, "review"), read_raw(spark, folder, "tip"))


def users_without_activity(users: DataFrame, review: DataFrame, tip: DataFrame) -> DataFrame:
    """Users who wrote neither a review nor a tip."""
    u = users.select("user_id", "name").dropDuplicates(["user_id"])
    return (
        u.join(review.select("user_id"), "user_id", "left_anti")
        .join(tip.select("user_id"), "user_id", "left_anti")
    )


def run_users_without_activity(spark: SparkSession, folder: str) -> DataFrame:
    return users_without_activity(
        read_raw(spark, folder, "users"), read_raw(spark, folder, "review"), read_raw(spark, folder, "tip"))


def reviewers_who_tip(review: DataFrame, tip: DataFrame) -> DataFrame:
    """User ids found in both review and tip, with distinct reviews and distinct tips."""
    r = (distinct_reviews(review, "user_id").where(F.col("user_id").isNotNull())
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews")))
    t = (tip.distinct().where(F.col("user_id").isNotNull())
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("tips")))
    return r.join(t, "user_id")


def run_reviewers_who_tip(spark: SparkSession, folder: str) -> DataFrame:
    return reviewers_who_tip(read_raw(spark, folder, "review"), read_raw(spark, folder, "tip"))


def tip_then_review(review: DataFrame, tip: DataFrame) -> DataFrame:
    """Per timed review, the author's latest tip at the same business at or before it.

    An as-of join written as one ordered scan: tips and reviews of a
    (user, business) pair are merged in time order (tips first on ties), and
    each review reads the running tip count and latest tip time, from a
    month-bucketed timeline scan so no pair is ever sorted whole.
    """
    keys_ok = F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & F.col("ts").isNotNull()
    reviews = (
        distinct_reviews(review, "user_id", "business_id", "date")
        .select("review_id", "user_id", "business_id", time_of("date").alias("ts"),
                F.lit(1).alias("kind"))
        .where(keys_ok)
    )
    tips = (
        tip.distinct()
        .select(F.lit(None).cast("string").alias("review_id"), "user_id", "business_id",
                time_of("date").alias("ts"), F.lit(0).alias("kind"))
        .where(keys_ok)
    )
    ev = (
        reviews.unionByName(tips)
        .withColumn("is_tip", 1 - F.col("kind"))
        .withColumn("tip_ts", F.when(F.col("kind") == 0, F.col("ts")))
        .withColumn("eid", F.xxhash64("review_id", "ts"))
        .withColumn("bucket", month_bucket(F.col("ts")))
    )
    merged = timeline_scan(ev, ["user_id", "business_id"], ["ts", "kind", "eid"], "bucket",
                           sums=["is_tip"], maxes=["tip_ts"])
    return merged.where(F.col("kind") == 1).select(
        "review_id", "user_id", "business_id", F.col("ts").alias("review_ts"),
        F.col("tip_ts_cummax").alias("last_tip_ts"),
        F.col("is_tip_cum").cast("bigint").alias("tips_before"),
        (seconds_between(F.col("ts"), F.col("tip_ts_cummax")) / 3600.0).alias("hours_between"),
    )


def run_tip_then_review(spark: SparkSession, folder: str) -> DataFrame:
    return tip_then_review(read_raw(spark, folder, "review"), read_raw(spark, folder, "tip"))


def review_response_time(review: DataFrame, tip: DataFrame) -> DataFrame:
    """Per distinct timed tip: the business's next review at or after it, by any
    user, and the hours until then (NULL when no later review exists).

    A forward as-of join written as a reverse-time scan per business: events
    are ordered latest first (reviews before tips on ties), and each tip reads
    the running minimum of review times seen so far, from a month-bucketed
    timeline scan so a busy business is never sorted whole.
    """
    reviews = (
        distinct_reviews(review, "business_id", "date")
        .select("business_id", F.lit(None).cast("string").alias("user_id"), time_of("date").alias("ts"),
                F.lit(None).cast("string").alias("text"), F.lit(0).alias("kind"))
    )
    tips = tip.select("business_id", "user_id", time_of("date").alias("ts"), "text", F.lit(1).alias("kind")) \
        .distinct()
    ev = (
        reviews.unionByName(tips)
        .where(F.col("business_id").isNotNull() & F.col("ts").isNotNull())
        .withColumn("neg_sec", -epoch_seconds(F.col("ts")))
        .withColumn("neg_review_sec", F.when(F.col("kind") == 0, F.col("neg_sec")))
        .withColumn("eid", F.xxhash64("user_id", "ts", "text", "kind"))
        .withColumn("bucket", -month_bucket(F.col("ts")))
    )
    scanned = timeline_scan(ev, ["business_id"], ["neg_sec", "kind", "eid"], "bucket", maxes=["neg_review_sec"])
    next_sec = -F.col("neg_review_sec_cummax")
    return scanned.where(F.col("kind") == 1).select(
        "business_id", "user_id", F.col("ts").alias("tip_ts"), "text",
        from_epoch_seconds(next_sec).alias("next_review_ts"),
        ((next_sec + F.col("neg_sec")) / 3600.0).alias("hours_until_review"),
    )


def run_review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    return review_response_time(read_raw(spark, folder, "review"), read_raw(spark, folder, "tip"))
