"""Category reports: co-occurrence, per-category ratings and a place rollup.

A business's categories are its comma-separated text split, trimmed,
emptied pieces dropped and repeats removed, compared exactly.  Businesses
are counted once per business_id; reviews are first reduced to one row per
business (count, star sum, star count) so a busy business never ships its
reviews through the category shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.categories import category_set
from bizlens.plans.ratings import distinct_reviews
from bizlens.sources.raw import read_raw


def _businesses(business: DataFrame, *cols: str) -> DataFrame:
    return business.select("business_id", *cols).dropDuplicates(["business_id"]) \
        .withColumn("cats", category_set("categories"))


def _review_totals(review: DataFrame) -> DataFrame:
    return distinct_reviews(review, "business_id", "stars").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("stars").alias("star_sum"),
        F.count("stars").alias("star_n"),
    )


def category_cooccurrence(business: DataFrame) -> DataFrame:
    """Businesses holding each unordered pair of different categories.

    Pairs are formed within one business's own list, whose length does not
    grow with the data; the pair counts are then a plain aggregate.
    """
    b = _businesses(business, "categories").select("business_id", F.array_sort("cats").alias("cats"))
    pairs = F.flatten(F.transform(
        F.col("cats"),
        lambda a, i: F.transform(F.slice(F.col("cats"), i + 2, F.greatest(F.size("cats"), F.lit(1))),
                                 lambda c: F.struct(a.alias("category_a"), c.alias("category_b"))),
    ))
    return (
        b.select("business_id", F.explode(pairs).alias("p"))
        .groupBy("p.category_a", "p.category_b")
        .agg(F.count(F.lit(1)).alias("businesses"))
    )


def run_category_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return category_cooccurrence(read_raw(spark, folder, "business"))


def category_rating_stats(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per category: businesses, open businesses, reviews and mean review stars."""
    b = _businesses(business, "categories", "is_open")
    per = b.join(_review_totals(review), "business_id", "left")
    return (
        per.select(F.explode("cats").alias("category"), "is_open", "n_reviews", "star_sum", "star_n")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("businesses"),
            F.count_if(F.col("is_open") == 1).alias("open_businesses"),
            F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("reviews"),
            F.try_divide(F.sum("star_sum"), F.sum("star_n")).alias("avg_stars"),
        )
    )


def run_category_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return category_rating_stats(read_raw(spark, folder, "business"), read_raw(spark, folder, "review"))


def category_rollup(business: DataFrame, review: DataFrame) -> DataFrame:
    """Businesses and reviews by (state, city, category), with subtotals per city,
    per state and overall.  Level 3 counts a business once per category; the
    coarser levels count it once, including businesses without categories."""
    per = _businesses(business, "categories", "state", "city").join(
        _review_totals(review).select("business_id", "n_reviews"), "business_id", "left"
    ).withColumn("n_reviews", F.coalesce("n_reviews", F.lit(0)))
    fine = (
        per.select("state", "city", F.explode("cats").alias("category"), "n_reviews")
        .groupBy("state", "city", "category")
        .agg(F.count(F.lit(1)).alias("businesses"), F.sum("n_reviews").alias("reviews"))
        .select(F.lit(3).alias("level"), "state", "city", "category", "businesses", "reviews")
    )
    coarse = (
        per.rollup("state", "city")
        .agg(F.count(F.lit(1)).alias("businesses"), F.sum("n_reviews").alias("reviews"),
             F.grouping_id().alias("gid"))
        .select(
            (F.lit(2) - F.bit_count(F.col("gid"))).cast("int").alias("level"),
            "state", "city", F.lit(None).cast("string").alias("category"), "businesses", "reviews",
        )
    )
    return fine.unionByName(coarse).withColumn("reviews", F.col("reviews").cast("bigint"))


def run_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return category_rollup(read_raw(spark, folder, "business"), read_raw(spark, folder, "review"))


def category_trend_by_year(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per category and review year: businesses reviewed that year, reviews and
    mean stars, to follow how categories rise and fall.

    Reviews are first reduced to one row per (business, year); only those
    rows are joined to the businesses' category sets and exploded.
    """
    from bizlens.functions.dates import day_of

    per_year = (
        distinct_reviews(review, "business_id", "stars", "date")
        .select("business_id", F.year(day_of("date")).alias("year"), "stars")
        .where(F.col("year").isNotNull())
        .groupBy("business_id", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("k"))
    )
    cats = _businesses(business, "categories").select("business_id", "cats")
    return (
        per_year.join(cats, "business_id")
        .select(F.explode("cats").alias("category"), F.col("year").cast("int").alias("year"), "n", "s", "k")
        .groupBy("category", "year")
        .agg(F.count(F.lit(1)).alias("businesses"), F.sum("n").alias("reviews"),
             F.try_divide(F.sum("s"), F.sum("k")).alias("avg_stars"))
    )


def run_category_trend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return category_trend_by_year(read_raw(spark, folder, "business"), read_raw(spark, folder, "review"))
