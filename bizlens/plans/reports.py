"""The nine reports over the typed tables, and six reports they describe.

Every function takes DataFrames and returns a DataFrame; ``run_*`` wrappers
read raw collections from a folder and convert them as the loaders do.

Where a report multiplies rows by repeated keys (joins on keys that the
tables do not enforce), counts are aggregated per key *before* the join and
the repetition is restored with ``explode(sequence(1, n))``; this keeps the
shuffle linear in the input even when one business or user is very hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.categories import category_set
from bizlens.functions.dates import day_of
from bizlens.functions.hours import work_hours
from bizlens.operators.conform import qualified_star
from bizlens.plans.loaders import typed_tables
from bizlens.sources.raw import read_raw
from bizlens.specs import COMPLIMENTS, DAYS


def _repeat(df: DataFrame, count_col: str) -> DataFrame:
    """Each row ``count_col`` times (once when the count is NULL)."""
    n = F.coalesce(F.col(count_col), F.lit(1))
    return df.withColumn("__rep", F.explode(F.sequence(F.lit(1), n))).drop("__rep", count_col)


def _key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


# --- business_activity ------------------------------------------------------

def business_activity(
    business: DataFrame, photo: DataFrame, tip: DataFrame, checkin: DataFrame, review: DataFrame
) -> DataFrame:
    """Every review with all photo x tip x check-in combinations of its business.

    The chained right joins on the first table's key reduce to: a review whose
    business has at least one business, photo, tip and check-in row gets every
    (photo, tip, checkin) combination, each repeated once per business row;
    any other review gets one row with all photo, tip and checkin columns NULL.
    The output grows as a product at busy businesses; no plan can avoid that.
    """
    p, t, c, r = photo.alias("photo"), tip.alias("tip"), checkin.alias("checkin"), review.alias("review")
    b = _key_counts(business, "business_id", "__b").withColumnRenamed("business_id", "__bid")
    combos = (
        p.join(t, F.col("photo.business_id") == F.col("tip.business_id"))
        .join(c, F.col("photo.business_id") == F.col("checkin.business_id"))
        .join(b, F.col("photo.business_id") == F.col("__bid"))
        .select(*qualified_star({"photo": photo, "tip": tip, "checkin": checkin}), "__bid", "__b")
    )
    joined = r.join(combos, F.col("review.business_id") == F.col("__bid"), "left")
    out = joined.select(
        *[F.col(f"{a}_{col}") for a, df in (("photo", photo), ("tip", tip), ("checkin", checkin))
          for col in df.columns],
        *[F.col(f"review.`{col}`").alias(f"review_{col}") for col in review.columns],
        "__b",
    )
    return _repeat(out, "__b")


def run_business_activity(spark: SparkSession, folder: str) -> DataFrame:
    b, p, t, c, r = typed_tables(spark, folder, "business", "photo", "tip", "checkin", "review")
    return business_activity(b, p, t, c, r)


# --- review_authors ---------------------------------------------------------

def review_authors(users: DataFrame, review: DataFrame, business: DataFrame) -> DataFrame:
    """Each review with its author's profile; repeated user or business rows multiply it."""
    u = users.alias("u")
    b = business.select(F.col("business_id").alias("__bid"))
    joined = (
        review.alias("r")
        .join(u, F.col("r.user_id") == F.col("u.user_id"), "left")
        .join(b, F.col("r.business_id") == F.col("__bid"), "left")
    )
    return joined.select(
        F.col("u.name").alias("name"),
        *[F.col(f"r.{c}").alias(c) for c in ("stars", "date", "text", "useful", "funny", "cool")],
        F.col("u.friends").alias("friends"),
        F.array_join(F.col("u.elite").cast("array<string>"), ",").alias("elite"),
        F.col("u.average_stars").alias("average_stars"),
        *[F.col(f"u.{c}").alias(c) for c in COMPLIMENTS],
    )


def run_review_authors(spark: SparkSession, folder: str) -> DataFrame:
    u, r, b = typed_tables(spark, folder, "users", "review", "business")
    return review_authors(u, r, b)


# --- business_photos --------------------------------------------------------

def business_photos(photo: DataFrame, business: DataFrame) -> DataFrame:
    """Each business row with each of its photos; businesses without photos kept."""
    j = business.alias("b").join(photo.alias("p"), F.col("b.business_id") == F.col("p.business_id"), "left")
    return j.select(
        F.col("p.photo_id"), F.col("p.caption"), F.col("p.label"), F.col("b.categories"),
        F.col("b.RestaurantsTableService"), F.col("b.review_count"), F.col("b.GoodForKids"),
    )


def run_business_photos(spark: SparkSession, folder: str) -> DataFrame:
    p, b = typed_tables(spark, folder, "photo", "business")
    return business_photos(p, b)


# --- category_lists ---------------------------------------------------------

def category_lists(business: DataFrame) -> DataFrame:
    """Distinct whole category texts (order, case and separators significant)."""
    return business.select(F.col("categories").alias("categories_list")).distinct()


def run_category_lists(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = typed_tables(spark, folder, "business")
    return category_lists(b)


# --- weekend_reviews --------------------------------------------------------

def weekend_reviews(business: DataFrame, review: DataFrame) -> DataFrame:
    """Every review with its business's review count, stars, weekend hours and place."""
    j = review.alias("r").join(business.alias("b"), F.col("r.business_id") == F.col("b.business_id"), "left")
    return j.select(
        F.col("b.review_count"), F.col("b.stars"), F.col("b.Sunday"), F.col("b.Saturday"),
        F.col("r.text"), F.col("b.state"), F.col("b.city"),
    )


def run_weekend_reviews(spark: SparkSession, folder: str) -> DataFrame:
    b, r = typed_tables(spark, folder, "business", "review")
    return weekend_reviews(b, r)


# --- elite_years --------------------------------------------------------------

def elite_years(users: DataFrame) -> DataFrame:
    """One row per user and elite year; users never elite once with a NULL year."""
    return users.select(F.explode_outer("elite").alias("elite_user_year"), "user_id", "name")


def run_elite_years(spark: SparkSession, folder: str) -> DataFrame:
    (u,) = typed_tables(spark, folder, "users")
    return elite_years(u)


# --- user_tip_rows ------------------------------------------------------------

def user_tip_rows(users: DataFrame, tip: DataFrame) -> DataFrame:
    """Rows of users LEFT JOIN tip per user id: u users rows times max(1, t) tips.

    Computed from per-id counts on both sides, so a user with a million tips
    costs one row in the shuffle, not a million.  A NULL id counts 0.
    """
    u = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("u"))
    t = _key_counts(tip, "user_id", "t")
    j = u.join(t, "user_id", "left")
    return j.select(
        F.when(F.col("user_id").isNull(), F.lit(0).cast("long"))
        .otherwise(F.col("u") * F.coalesce(F.col("t"), F.lit(1)))
        .alias("user_count")
    )


def run_user_tip_rows(spark: SparkSession, folder: str) -> DataFrame:
    u, t = typed_tables(spark, folder, "users", "tip")
    return user_tip_rows(u, t)


# --- working_hours ------------------------------------------------------------

def working_hours(business: DataFrame) -> DataFrame:
    """Hours worked each day by open businesses (NULL where the text does not parse)."""
    return business.where(F.col("is_open") == 1).select(
        "business_id", *[work_hours(d).alias(f"{d}_work_hours") for d in DAYS]
    )


def run_working_hours(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = typed_tables(spark, folder, "business")
    return working_hours(b)


# --- user_max_reviews ---------------------------------------------------------

def user_max_reviews(users: DataFrame) -> DataFrame:
    """Largest declared review count per user id; no single winner is picked."""
    return users.groupBy("user_id").agg(F.max("review_count").alias("max_reviews")).select(
        "max_reviews", "user_id"
    )


def run_user_max_reviews(spark: SparkSession, folder: str) -> DataFrame:
    (u,) = typed_tables(spark, folder, "users")
    return user_max_reviews(u)


# --- activity_feed ------------------------------------------------------------

def activity_feed(
    business: DataFrame, photo: DataFrame, tip: DataFrame, checkin: DataFrame,
    review: DataFrame, users: DataFrame,
) -> DataFrame:
    """One linear feed of reviews, photos, tips and check-ins of known businesses.

    Unlike the chained join, this is linear in its input: each source row
    appears once, and repeated business or users rows never multiply it.
    """
    null = F.lit(None).cast("string")
    names = users.select("user_id", F.col("name").alias("user_name")).dropDuplicates(["user_id"])
    written = (
        review.select("business_id", F.lit("review").alias("kind"), F.col("review_id").alias("item_id"),
                      "user_id", "date", "text")
        .unionByName(tip.select("business_id", F.lit("tip").alias("kind"), null.alias("item_id"),
                                "user_id", "date", "text"))
        .join(names, "user_id", "left")
    )
    # Photos and check-ins have no user; they stay out of the join with names.
    items = (
        written
        .unionByName(photo.select("business_id", F.lit("photo").alias("kind"),
                                  F.col("photo_id").alias("item_id"), null.alias("user_id"), null.alias("user_name"),
                                  null.alias("date"), F.col("caption").alias("text")))
        .unionByName(checkin.select("business_id", F.lit("checkin").alias("kind"), null.alias("item_id"),
                                    null.alias("user_id"), null.alias("user_name"), "date", null.alias("text")))
    )
    return items.join(business.select("business_id"), "business_id", "left_semi") \
        .select("business_id", "kind", "item_id", "user_id", "user_name", "date", "text")


def run_activity_feed(spark: SparkSession, folder: str) -> DataFrame:
    b, p, t, c, r, u = (read_raw(spark, folder, n)
                        for n in ("business", "photo", "tip", "checkin", "review", "users"))
    return activity_feed(b, p, t, c, r, u)


# --- distinct_categories ------------------------------------------------------

def distinct_categories(business: DataFrame) -> DataFrame:
    """Individual categories with the number of business rows carrying each."""
    return (
        business.select(F.explode(category_set("categories")).alias("category"))
        .groupBy("category").agg(F.count(F.lit(1)).alias("business_count"))
    )


def run_distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_categories(read_raw(spark, folder, "business"))


# --- weekend_peaks ------------------------------------------------------------

def weekend_peaks(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per state and city: weekend reviews, the largest business review count
    (as a number, so '128' beats '9') and the largest review stars.

    Reviews are reduced to one row per business before the join, so a hot
    business ships a single row through the shuffle.
    """
    dow = F.dayofweek(day_of("date"))
    per_business = (
        review.where(dow.isin(1, 7))
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("stars").alias("max_stars"))
    )
    j = business.join(per_business, "business_id")
    return j.groupBy("state", "city").agg(
        F.sum("n").alias("weekend_reviews"),
        F.max(F.col("review_count").try_cast("bigint")).alias("max_review_count"),
        F.max("max_stars").alias("max_review_stars"),
    )


def run_weekend_peaks(spark: SparkSession, folder: str) -> DataFrame:
    b, r = typed_tables(spark, folder, "business", "review")
    return weekend_peaks(b, r)


# --- tip_authors --------------------------------------------------------------

def tip_authors(users: DataFrame, tip: DataFrame) -> DataFrame:
    """Known users with at least one tip, and their tip count."""
    counts = _key_counts(tip, "user_id", "tip_count")
    names = users.select("user_id", "name").dropDuplicates(["user_id"])
    return names.join(counts, "user_id").select("user_id", "name", "tip_count")


def run_tip_authors(spark: SparkSession, folder: str) -> DataFrame:
    return tip_authors(read_raw(spark, folder, "users"), read_raw(spark, folder, "tip"))


# --- top_reviewers ------------------------------------------------------------

def top_reviewers(users: DataFrame) -> DataFrame:
    """All users tied for the highest declared review count.

    The maximum is a one-row aggregate, joined back on equality, so the join
    side that is broadcast has a fixed size of one row.
    """
    top = users.agg(F.max("review_count").alias("__top"))
    return (
        users.join(F.broadcast(top), F.col("review_count") == F.col("__top"))
        .select("user_id", "name", "review_count")
        .dropDuplicates(["user_id"])
    )


def run_top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return top_reviewers(read_raw(spark, folder, "users"))


def run_working_hours_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """The end-to-end path: load raw businesses into a typed catalog table, scan
    the table, and report open businesses' daily hours from it."""
    from bizlens.plans.loaders import run_load_business

    return working_hours(run_load_business(spark, folder))
