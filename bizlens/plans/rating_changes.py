"""How each landing batch changes the review counts and average stars of businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.plans.landing import ORDER, valid_updates
from bizlens.sources.landing import batch_date
from bizlens.specs import REVIEW

#: Averages that differ by less are equal.
TOLERANCE = 1e-9
TOTALS = ("reviews", "rated", "stars")


def signed_changes(review: DataFrame, lines: DataFrame) -> DataFrame:
    """(batch_date, business_id, reviews, rated, stars): what each batch adds to and takes from a business.

    An edit takes the review's former values from the business that had them and adds the new ones.  Only
    stored reviews that the feed edits are looked up.
    """
    value = F.struct("business_id", "stars")
    updates = valid_updates(lines, REVIEW).withColumn("batch_date", batch_date(F.col("file_name"))).where("batch_date is not null")
    updates = updates.groupBy("review_id", "batch_date").agg(F.max_by(value, F.struct(*ORDER)).alias("value"))
    stored = review.join(updates.select("review_id"), "review_id", "left_semi").groupBy("review_id").agg(F.first(value).alias("value"))
    versions = updates.unionByName(stored.withColumn("batch_date", F.lit(None).cast("date")))
    former = F.lag("value").over(Window.partitionBy("review_id").orderBy(F.col("batch_date").asc_nulls_first()))
    signed = versions.withColumn("former", former).where("batch_date is not null").select("batch_date", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("value")), F.struct(F.lit(-1).alias("sign"), F.col("former").alias("value")))).alias("change"))
    signed = signed.select("batch_date", "change.sign", "change.value.*").where("business_id is not null")
    return signed.groupBy("batch_date", "business_id").agg(
        F.sum("sign").alias("reviews"), F.sum(F.when(F.col("stars").isNotNull(), F.col("sign")).otherwise(0)).alias("rated"),
        F.sum(F.coalesce(F.col("sign") * F.col("stars"), F.lit(0.0))).alias("stars"))


def batch_rating_changes(review: DataFrame, lines: DataFrame) -> DataFrame:
    """One row for each batch date and business whose review count or average stars the batch changed.

    Counts and sums are carried from batch to batch by what changes, so no batch reads all reviews again.
    Stored reviews are counted once however often they repeat; of a batch's lines for one review the last
    counts.
    """
    changes = signed_changes(review, lines)
    stored = review.where("business_id is not null").select("review_id", "business_id", "stars").dropDuplicates(["review_id"]).groupBy("business_id").agg(
        F.count("*").alias("reviews"), F.count("stars").alias("rated"), F.coalesce(F.sum("stars"), F.lit(0.0)).alias("stars"))
    stored = stored.join(changes.select("business_id"), "business_id", "left_semi").withColumn("batch_date", F.lit(None).cast("date"))
    order = Window.partitionBy("business_id").orderBy(F.col("batch_date").asc_nulls_first())
    frames = {"before": order.rowsBetween(Window.unboundedPreceding, -1), "after": order.rowsBetween(Window.unboundedPreceding, 0)}
    running = changes.unionByName(stored).select("batch_date", "business_id", *[
        F.coalesce(F.sum(total).over(frame), F.lit(0)).alias(f"{total}_{when}") for when, frame in frames.items() for total in TOTALS])
    values = running.where("batch_date is not null").select("batch_date", "business_id", "reviews_before", "reviews_after", *[
        F.when(F.col(f"rated_{when}") > 0, F.col(f"stars_{when}") / F.col(f"rated_{when}")).alias(f"stars_{when}") for when in frames])
    same_stars = F.coalesce(F.abs(F.col("stars_after") - F.col("stars_before")) < TOLERANCE, F.col("stars_after").isNull() & F.col("stars_before").isNull())
    return values.where((F.col("reviews_before") != F.col("reviews_after")) | ~same_stars)
