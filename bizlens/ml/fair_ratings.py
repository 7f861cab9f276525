"""Ratings of businesses that allow for lenient and harsh reviewers, and for few reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.plans.ratings import distinct_reviews
from bizlens.sources.raw import read_raw
from bizlens.workspace import cut_lineage


def fair_business_ratings(review: DataFrame, pull: float = 5.0, error: float = 1e-5, sweeps: int = 4, most_jobs: int = 500) -> DataFrame:
    """Per business, its reviews, their mean stars, and the stars that an average reviewer would give it.

    Stars are explained as overall mean + quality of the business + leniency of the user, by least squares with both pulled
    towards 0 as if by ``pull`` average reviews.  Qualities and leniencies are fitted in turn, over one
    row per user and business.  With n reviews, a fit passes on at most n / (n + pull) of any change, so the
    distance to the exact solution has a known bound; fitting stops once that bound is below ``error`` stars.
    Reviews without stars from 1 to 5 don't count.
    """
    rated = distinct_reviews(review, "user_id", "business_id", "stars").where(F.col("stars").between(1, 5))
    pairs = cut_lineage(rated.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total")))
    mean = pairs.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]
    businesses = cut_lineage(pairs.groupBy("business_id").agg(F.sum("n").alias("reviews"), F.try_divide(F.sum("total"), F.sum("n")).alias("avg_stars")))
    if mean is None:
        return businesses.withColumn("fair_stars", F.lit(None).cast("double"))

    def fit(of: str, given: DataFrame, by: str) -> DataFrame:
        rest = F.col("total") - F.col("n") * (F.lit(mean) + F.col("value"))
        return pairs.join(given, by).groupBy(of).agg((F.sum(rest) / (F.sum("n") + pull)).alias("value"))

    passed_on = 1.0
    for side in ("business_id", "user_id"):
        most = pairs.groupBy(side).agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0]
        passed_on *= most / (most + pull)
    left = passed_on ** sweeps
    quality = businesses.select("business_id", F.lit(0.0).alias("value"))
    for _ in range(most_jobs):
        new = quality
        for _ in range(sweeps):
            new = fit("business_id", fit("user_id", new, "business_id"), "user_id")
        new = cut_lineage(new)
        change = new.join(quality.withColumnRenamed("value", "old"), "business_id").agg(F.max(F.abs(F.col("value") - F.col("old")))).first()[0]
        quality = new
        if change * left / (1 - left) < error:
            return businesses.join(quality, "business_id").select("business_id", "reviews", "avg_stars", (F.lit(mean) + F.col("value")).alias("fair_stars"))
    raise RuntimeError(f"ratings still change after {most_jobs * sweeps} fits")


def run_fair_business_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return fair_business_ratings(read_raw(spark, folder, "review"))
