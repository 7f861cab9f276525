"""Who leads whom to a business: friends' earlier reviews, and businesses with the same reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import epoch_seconds, time_of
from bizlens.operators.shared import best_by_shared_partners, number_ids, with_ids
from bizlens.plans.friends import friend_edges
from bizlens.sources.raw import read_raw
from bizlens.workspace import cut_lineage


def shared_places(edges: DataFrame, visits: DataFrame) -> DataFrame:
    """(user_id, teller, business_id): what each user and each friend both visited, for ``edges`` (user_a, user_b).

    Of two friends, the one with fewer businesses names them and the other's are looked up.  So a
    user with many friends and many reviews doesn't send every review to every friend.
    """
    places = visits.where("user_id is not null").select("user_id", "business_id").distinct()
    known = places.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = (known.select(F.col("user_id").alias(f"user_{x}"), F.struct("n", "user_id").alias(x)) for x in "ab")
    pairs = edges.join(a, "user_a").join(b, "user_b").select(F.least("a", "b")["user_id"].alias("user_id"), F.greatest("a", "b")["user_id"].alias("teller"))
    theirs = places.select(F.col("user_id").alias("owner"), F.col("business_id").alias("place"))
    both = pairs.join(places, "user_id").join(theirs, (F.col("owner") == F.col("teller")) & F.col("place").eqNullSafe(F.col("business_id")), "left_semi")
    return both.select(F.inline(F.array(F.struct("user_id", "teller", "business_id"), F.struct(F.col("teller").alias("user_id"), F.col("user_id").alias("teller"), "business_id"))))


def friend_led_reviews(users: DataFrame, review: DataFrame) -> DataFrame:
    """Each timed review with the author's friends who had reviewed the business before, and their mean stars.

    Only friends' reviews of businesses that the author reviewed too are brought to the author.  Running sums
    in order of time then give each review what came strictly before it, so no two reviews are paired.
    """
    timed = review.dropDuplicates(["review_id"]).withColumn("ts", time_of("date")).where("ts is not null")
    timed = cut_lineage(timed.select("review_id", "user_id", "business_id", "ts", "stars", epoch_seconds(F.col("ts")).alias("second")))
    # A friend counts once, with the first of several reviews of one business.
    visit = Window.partitionBy("user_id", "business_id").orderBy("ts", "review_id")
    tellers = timed.select(F.col("user_id").alias("friend"), F.col("business_id").alias("place"), "second", F.col("stars").alias("told_stars"),
                           (F.row_number().over(visit) == 1).cast("int").alias("first"))
    told = shared_places(friend_edges(users), timed).join(tellers, (F.col("friend") == F.col("teller")) & F.col("place").eqNullSafe(F.col("business_id"))) \
        .select("user_id", "business_id", "second", "first", "told_stars")
    events = timed.unionByName(told, allowMissingColumns=True)
    before = Window.partitionBy("user_id", "business_id").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    return events.select(
        "review_id", "user_id", "business_id", "ts", "stars", F.coalesce(F.sum("first").over(before), F.lit(0)).cast("long").alias("friends_before"),
        F.avg("told_stars").over(before).alias("friend_avg_stars")).where("review_id is not null")


def run_friend_led_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return friend_led_reviews(read_raw(spark, folder, "users"), read_raw(spark, folder, "review"))


def also_reviewed_businesses(review: DataFrame, k: int = 10, least_shared: int = 2) -> DataFrame:
    """For each business, the ``k`` others whose reviewers are most alike by Jaccard similarity.

    Only businesses with enough reviewers to matter are compared: one with fewer than
    ``least_shared`` can't add to any result.  Lists of businesses, not pairs, are shuffled (see ``bizlens.operators.shared``).
    """
    visits = review.where("user_id is not null and business_id is not null").select("user_id", "business_id").distinct()
    sizes = visits.groupBy("business_id").agg(F.count("*").alias("reviewers")).where(F.col("reviewers") >= least_shared)
    businesses, reviewers = number_ids(sizes.select(F.col("business_id").alias("id"))), number_ids(visits.select(F.col("user_id").alias("id")))
    links = visits.join(businesses.select(F.col("id").alias("business_id"), F.col("number").alias("item")), "business_id") \
        .join(reviewers.select(F.col("id").alias("user_id"), F.col("number").alias("partner")), "user_id").select("item", "partner")
    best = best_by_shared_partners(cut_lineage(links), k, least_shared)
    return with_ids(best, businesses, "business_id", "similar_business_id").select(
        "business_id", "rank", "similar_business_id", F.col("shared").alias("shared_reviewers"), F.col("score").alias("similarity"))


def run_also_reviewed_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return also_reviewed_businesses(read_raw(spark, folder, "review"))
