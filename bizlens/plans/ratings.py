"""Review-based reports per business: summaries, trends, windows and rankings.

Reviews whose rows repeat a review_id are copies, so every report first
keeps one row per review_id, projecting only the columns it needs so the
shuffle that removes copies carries as little as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.categories import trim_unicode
from bizlens.functions.dates import day_of, epoch_seconds, time_of
from bizlens.operators.timeline import month_bucket, timeline_scan
from bizlens.operators.topk import top_k_per_group
from bizlens.sources.raw import read_raw

DAY_SECONDS = 86400
STAR_LEVELS = (1.0, 2.0, 3.0, 4.0, 5.0)


def distinct_reviews(review: DataFrame, *cols: str) -> DataFrame:
    """One row per review_id with ``cols`` (review_id included).

    Rows sharing a review_id are identical copies, so removing identical
    projected rows leaves one per review_id; ``distinct`` on the projection
    plans as a hash aggregate with a map-side step, where dropping by key
    with text payloads would need a sort-based aggregate.
    """
    keep = ["review_id"] + [c for c in cols if c != "review_id"]
    return review.select(*keep).distinct()


def _mean_stars(c: str = "stars") -> Column:
    return F.avg(F.col(c))


# --- dedupe_reviews -----------------------------------------------------------

def dedupe_reviews(review: DataFrame) -> DataFrame:
    """One row per review_id; repeated review_ids are identical copies."""
    return review.distinct()


def run_dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_reviews(read_raw(spark, folder, "review"))


# --- business_rating_summary ----------------------------------------------------

def business_rating_summary(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per known business: reviews, distinct reviewers, mean stars, first and last day."""
    r = distinct_reviews(review, "business_id", "user_id", "stars", "date").withColumn("day", day_of("date"))
    per = r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
        _mean_stars().alias("avg_stars"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    ids = business.select("business_id").distinct()
    return ids.join(per, "business_id", "left").select(
        "business_id",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        F.coalesce("reviewers", F.lit(0)).alias("reviewers"),
        "avg_stars", "first_day", "last_day",
    )


def run_business_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return business_rating_summary(read_raw(spark, folder, "business"), read_raw(spark, folder, "review"))


# --- rating_drift ---------------------------------------------------------------

def rating_drift(business: DataFrame, review: DataFrame) -> DataFrame:
    """Declared stars and review count against what the reviews show, full outer."""
    per = distinct_reviews(review, "business_id", "stars").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("counted_reviews"), _mean_stars().alias("observed_avg_stars"))
    declared = business.select(
        "business_id", F.col("stars").alias("declared_stars"),
        F.col("review_count").alias("declared_review_count"),
    ).dropDuplicates(["business_id"]).withColumn("in_business", F.lit(True))
    j = declared.join(per, "business_id", "full")
    return j.select(
        "business_id",
        F.coalesce("in_business", F.lit(False)).alias("in_business"),
        "declared_stars", "declared_review_count",
        F.coalesce("counted_reviews", F.lit(0)).alias("counted_reviews"),
        "observed_avg_stars",
        (F.col("declared_stars") - F.col("observed_avg_stars")).alias("stars_gap"),
        (F.coalesce("counted_reviews", F.lit(0)) - F.col("declared_review_count")).alias("count_gap"),
    )


def run_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    return rating_drift(read_raw(spark, folder, "business"), read_raw(spark, folder, "review"))


# --- star_distribution ------------------------------------------------------------

def star_distribution(review: DataFrame) -> DataFrame:
    """Per business, reviews at each whole star level and all others."""
    r = distinct_reviews(review, "business_id", "stars")
    levels = [F.count_if(F.col("stars") == s).alias(f"stars_{int(s)}") for s in STAR_LEVELS]
    other = F.count_if(F.col("stars").isNull() | ~F.col("stars").isin(*STAR_LEVELS)).alias("stars_other")
    return r.groupBy("business_id").agg(*levels, other)


def run_star_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return star_distribution(read_raw(spark, folder, "review"))


# --- monthly_review_trend ----------------------------------------------------------

def monthly_review_trend(review: DataFrame) -> DataFrame:
    """Per business and month: reviews, mean stars and the running total of reviews.

    The running total is a window over the monthly aggregate, so each window
    partition holds one row per month of a business, however busy it is.
    """
    r = distinct_reviews(review, "business_id", "stars", "date").withColumn("day", day_of("date"))
    monthly = (
        r.where(F.col("day").isNotNull())
        .groupBy("business_id", F.date_format("day", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"), _mean_stars().alias("avg_stars"))
    )
    w = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_reviews", F.sum("reviews").over(w))


def run_monthly_review_trend(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_review_trend(read_raw(spark, folder, "review"))


# --- rolling_rating_90d ------------------------------------------------------------

def rolling_rating_90d(review: DataFrame, days: int = 90) -> DataFrame:
    """Per review: the business's review count and mean stars over the ``days`` days
    ending at it (both ends included, same-time reviews included).

    Time is cut into ``days``-long buckets; each review is placed in its own
    bucket and, as context, in the next one, so that a hot business's history
    is never sorted whole and a review's look-back is always complete.  Within
    a bucket the window is a difference of two running totals: the one at the
    review, and the one at a marker placed where its look-back begins.  The
    work so grows with the rows, not with the rows in each window.
    """
    span = days * DAY_SECONDS
    r = (
        distinct_reviews(review, "business_id", "stars", "date")
        .withColumn("ts", time_of("date"))
        .where(F.col("ts").isNotNull() & F.col("stars").isNotNull())
        .withColumn("sec", epoch_seconds(F.col("ts")))
        .withColumn("bucket", F.floor(F.col("sec") / span))
    )
    places = F.array(*[
        F.struct((F.col("bucket") + ahead).alias("bucket"), (F.col("sec") - back).alias("at"), F.lit(role).alias("role"))
        for ahead, back, role in ((0, 0, "review"), (1, 0, "context"), (0, span, "start"))])
    rows = r.select("review_id", "business_id", "ts", "stars", F.inline(places))
    counted = F.col("role") != "start"
    upto = Window.partitionBy("business_id", "bucket").orderBy("at", counted).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (
        rows.withColumn("n", F.sum(counted.cast("long")).over(upto))
        .withColumn("total", F.sum(F.when(counted, F.col("stars").cast("decimal(18,6)")).otherwise(0)).over(upto))
        .where("role != 'context'")
    )
    sign = F.when(F.col("role") == "review", 1).otherwise(-1)
    # Markers sort before reviews of the same second, which the window includes.
    return totals.groupBy("business_id", "bucket", "review_id", "ts").agg(
        F.sum(F.col("n") * sign).alias("window_reviews"), F.sum(F.col("total") * sign).cast("double").alias("total"),
    ).select("review_id", "business_id", "ts", "window_reviews", (F.col("total") / F.col("window_reviews")).alias("window_avg_stars"))


def run_rolling_rating_90d(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_rating_90d(read_raw(spark, folder, "review"))


# --- rating_turning_points -----------------------------------------------------------

def rating_turning_points(review: DataFrame, least: int = 10) -> DataFrame:
    """Per business, the time at which its stars changed most, with the reviews and mean stars before and from then on.

    Any review's time parts the earlier reviews from the others; both sides need ``least`` reviews.  The
    strength of a split is the variance it explains: the squared difference of the means times
    the harmonic weight of the sides.  The strongest split counts, the earliest of equals.
    Reviews of one second are summed first, and running totals are taken month by month, so no task sorts a whole business.
    """
    rated = (
        distinct_reviews(review, "business_id", "stars", "date").where(F.col("stars").between(1, 5))
        .select("business_id", time_of("date").alias("ts"), F.col("stars").cast("decimal(20,15)").alias("stars")).where(F.col("ts").isNotNull())
        .groupBy("business_id", "ts").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
        .withColumn("month", month_bucket(F.col("ts")))
    )
    whole = rated.groupBy("business_id").agg(F.sum("n").alias("reviews"), F.sum("total").alias("stars")).where(F.col("reviews") >= 2 * least)
    splits = timeline_scan(rated.join(whole, "business_id"), ["business_id"], ["ts"], "month", sums=["n", "total"])
    before = F.col("n_cum") - F.col("n")
    after = F.col("reviews") - before
    stars_before = (F.col("total_cum") - F.col("total")).cast("double") / before
    stars_after = (F.col("stars") - F.col("total_cum") + F.col("total")).cast("double") / after
    sides = splits.where((before >= least) & (after >= least)).select(
        "business_id", F.col("ts").alias("turned_at"), before.alias("reviews_before"), after.alias("reviews_after"),
        stars_before.alias("stars_before"), stars_after.alias("stars_after"))
    gap = F.col("stars_after") - F.col("stars_before")
    weight = F.col("reviews_before") * F.col("reviews_after") / (F.col("reviews_before") + F.col("reviews_after"))
    split = F.struct(*sides.columns[1:], F.round(gap * gap * weight, 6).alias("strength"))
    order = F.struct(split["strength"], -epoch_seconds(F.col("turned_at")))
    return sides.groupBy("business_id").agg(F.max_by(split, order).alias("best")).select("business_id", "best.*")


def run_rating_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    return rating_turning_points(read_raw(spark, folder, "review"))


# --- user_rating_bias ----------------------------------------------------------------

def user_rating_bias(review: DataFrame) -> DataFrame:
    """Per user, how far the user's stars lie above (lenient) or below (harsh) the
    mean stars of the businesses reviewed, on average over the user's reviews.

    Stars are summed per user and business before the join with business means.
    """
    pairs = (
        distinct_reviews(review, "user_id", "business_id", "stars").where(F.col("stars").isNotNull())
        .groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    )
    means = pairs.groupBy(F.col("business_id").alias("rated")).agg((F.sum("total") / F.sum("n")).alias("mean_stars"))
    per_user = (
        pairs.where(F.col("user_id").isNotNull()).join(means, F.col("business_id").eqNullSafe(F.col("rated")))
        .groupBy("user_id").agg(F.sum("n").alias("reviews"), (F.sum("total") / F.sum("n")).alias("avg_stars"),
                                (F.sum(F.col("mean_stars") * F.col("n")) / F.sum("n")).alias("expected_stars"))
    )
    bias = F.col("avg_stars") - F.col("expected_stars")
    return per_user.withColumn("bias", F.when(F.abs(bias) < 1e-9, 0.0).otherwise(bias))


def run_user_rating_bias(spark: SparkSession, folder: str) -> DataFrame:
    return user_rating_bias(read_raw(spark, folder, "review"))


# --- city_top_businesses -----------------------------------------------------------

def city_top_businesses(business: DataFrame, review: DataFrame, k: int = 10, min_reviews: int = 5) -> DataFrame:
    """Top ``k`` businesses by mean review stars within each (state, normalised city)."""
    per = (
        distinct_reviews(review, "business_id", "stars")
        .where(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("reviews"), _mean_stars().alias("avg_stars"))
        .where(F.col("reviews") >= min_reviews)
    )
    places = (
        business.select("business_id", "state", F.lower(trim_unicode(F.col("city"))).alias("city"))
        .dropDuplicates(["business_id"])
        .where(F.col("state").isNotNull() & F.col("city").isNotNull())
    )
    j = places.join(per, "business_id")
    ranked = top_k_per_group(
        j, ["state", "city"],
        [F.col("avg_stars").desc(), F.col("reviews").desc(), F.col("business_id").asc()],
        k,
    )
    return ranked.select("state", "city", F.col("rank").cast("int"), "business_id", "reviews", "avg_stars")


def run_city_top_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return city_top_businesses(read_raw(spark, folder, "business"), read_raw(spark, folder, "review"))


# --- top_useful_reviews ------------------------------------------------------------

def top_useful_reviews(review: DataFrame, k: int = 3) -> DataFrame:
    """Per business, the ``k`` reviews with the most useful votes (ties by review_id)."""
    r = distinct_reviews(review, "business_id", "useful").where(F.col("useful").isNotNull())
    ranked = top_k_per_group(
        r, ["business_id"], [F.col("useful").desc(), F.col("review_id").asc()], k
    )
    return ranked.select("business_id", F.col("rank").cast("int"), "review_id", "useful")


def run_top_useful_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return top_useful_reviews(read_raw(spark, folder, "review"))


# --- burst_days --------------------------------------------------------------------

def burst_days(review: DataFrame, min_reviews: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Business days with at least ``min_reviews`` reviews and more than
    mean + ``sigmas`` * population sd of that business's active days."""
    daily = (
        distinct_reviews(review, "business_id", "date")
        .withColumn("day", day_of("date"))
        .where(F.col("day").isNotNull())
        .groupBy("business_id", "day")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    stats = daily.groupBy("business_id").agg(
        F.avg("reviews").alias("mean_daily"), F.stddev_pop("reviews").alias("sd_daily"))
    return (
        daily.join(stats, "business_id")
        .where((F.col("reviews") >= min_reviews)
               & (F.col("reviews") > F.col("mean_daily") + sigmas * F.col("sd_daily")))
        .select("business_id", "day", "reviews", "mean_daily", "sd_daily")
    )


def run_burst_days(spark: SparkSession, folder: str) -> DataFrame:
    return burst_days(read_raw(spark, folder, "review"))


# --- suspicious_reviewers -----------------------------------------------------------

def suspicious_reviewers(review: DataFrame, min_five_star: int = 5, min_businesses: int = 3) -> DataFrame:
    """Users with many five-star reviews for several businesses on one day."""
    r = (
        distinct_reviews(review, "user_id", "business_id", "stars", "date")
        .withColumn("day", day_of("date"))
        .where(F.col("day").isNotNull() & F.col("user_id").isNotNull() & (F.col("stars") == 5.0))
    )
    return (
        r.groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("five_star_reviews"), F.count_distinct("business_id").alias("businesses"))
        .where((F.col("five_star_reviews") >= min_five_star) & (F.col("businesses") >= min_businesses))
    )


def run_suspicious_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return suspicious_reviewers(read_raw(spark, folder, "review"))


# --- latest_reviews_preview ------------------------------------------------------------

def latest_reviews_preview(review: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent reviews, ties by review_id, with full text.

    The ordered limit runs over the narrow (review_id, ts) pairs; only the
    ``n`` winners are joined back to fetch their text, through a broadcast of
    at most ``n`` rows.
    """
    stamped = review.select("review_id", time_of("date").alias("ts")).where(F.col("ts").isNotNull())
    order = [F.col("ts").desc(), F.col("review_id").asc()]
    top = stamped.distinct().orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    full = review.select("review_id", "business_id", "stars", "text").join(F.broadcast(ranked), "review_id")
    return full.dropDuplicates(["review_id"]).select("rank", "review_id", "business_id", "stars", "ts", "text")


def run_latest_reviews_preview(spark: SparkSession, folder: str) -> DataFrame:
    return latest_reviews_preview(read_raw(spark, folder, "review"))


# --- stratified_review_sample ------------------------------------------------------------

def stratified_review_sample(review: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each review with whole-number stars kept independently with probability ``fraction``.

    The draw is a hash of (seed, review_id), so copies of a review are kept or
    dropped together and the sample is repeatable; sampling before removing
    copies shrinks the shuffle a hundredfold.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("review_id")), F.lit(scale))
    kept = review.select("review_id", "stars").where(
        F.col("stars").isin(*STAR_LEVELS) & (draw < F.lit(int(fraction * scale))))
    return kept.dropDuplicates(["review_id"])


def run_stratified_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_review_sample(read_raw(spark, folder, "review"))
