"""Text analytics over review texts: word counts, TF-IDF keywords, sketches,
length quantiles and near-duplicate detection.

Tokens are computed in the JVM (``bizlens.functions.text``); counts are
aggregated per (group, term) with map-side partial aggregation, so a
business or star level holding a large share of reviews never gathers its
texts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.text import tokens
from bizlens.operators.topk import top_k_per_group
from bizlens.plans.ratings import STAR_LEVELS, distinct_reviews
from bizlens.sources.raw import read_raw
from bizlens.workspace import cut_lineage


#: Reviews whose words one task counts by business, so that its counts fit in little memory.
REVIEWS_PER_TASK = 10_000


def word_counts_by_stars(review: DataFrame) -> DataFrame:
    """Per whole star level and term: occurrences and reviews containing it."""
    r = distinct_reviews(review, "stars", "text").where(F.col("stars").isin(*STAR_LEVELS))
    # Sorted, a review's equal words are neighbours: the first of them counts the review, without a row kept for each review and word.
    words = r.select(F.col("stars").cast("int").alias("stars"), F.array_sort(tokens("text")).alias("words"))
    marked = F.transform("words", lambda word, i: F.struct(word.alias("term"), ((i == 0) | (F.get("words", i - 1) != word)).alias("first")))
    return words.select("stars", F.inline(marked)).groupBy("stars", "term").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("documents"))


def run_word_counts_by_stars(spark: SparkSession, folder: str) -> DataFrame:
    return word_counts_by_stars(read_raw(spark, folder, "review"))


def business_keywords_tfidf(review: DataFrame, k: int = 10) -> DataFrame:
    """Each business's top ``k`` review terms by tf * ln(N / df), score > 0.

    More reviews are dealt to more tasks, not to larger ones.  Without copies, they are dealt again in order of business,
    so that a business's repeated words are added up before they are shuffled; a busy business takes several tasks.
    """
    tasks = review.count() // REVIEWS_PER_TASK + 1
    dealt = review.repartition(tasks, "review_id")
    terms = (
        distinct_reviews(dealt, "business_id", "text").repartitionByRange(tasks, "business_id", "review_id")
        .select("business_id", F.explode(tokens("text")).alias("term"))
        .groupBy("business_id", "term").agg(F.count(F.lit(1)).alias("occ"))
    )
    # All uses of the counts need the same columns and rows of them, so Spark makes and shuffles them once.
    lengths = terms.groupBy("business_id").agg(F.sum("occ").alias("len"))
    df = terms.groupBy("term").agg(F.count_if(F.col("occ") > 0).alias("df"))
    n_docs = lengths.agg(F.count_if(F.col("len") > 0).alias("n"))
    score = (F.col("occ") / F.col("len")) * F.log(F.col("n") / F.col("df"))
    scored = (
        # Lengths are added up last, where the words of a business meet to be ranked.
        terms.join(df, "term").crossJoin(F.broadcast(n_docs))
        .withColumn("len", F.sum("occ").over(Window.partitionBy("business_id")))
        # Reviews of no business count as a document, but get no keywords.
        .select("business_id", "term", F.when(F.col("business_id").isNotNull(), score).alias("score"))
        .where(F.col("score") > 0)
    )
    ranked = top_k_per_group(
        scored,
        ["business_id"], [F.col("score").desc(), F.col("term").asc()], k,
    )
    return ranked.select("business_id", F.col("rank").cast("int"), "term", "score")


def run_business_keywords_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return business_keywords_tfidf(read_raw(spark, folder, "review"))


def approx_distinct_reviewers(review: DataFrame) -> DataFrame:
    """Per business, its number of distinct reviewers.

    Most businesses have far fewer reviewers than a sketch of 1% error has
    registers, so distinct (business, user) pairs are counted: exact, and less to shuffle.
    """
    pairs = review.select("business_id", "user_id").distinct()
    return pairs.groupBy("business_id").agg(F.count("user_id").alias("approx_reviewers"))


def run_approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_reviewers(read_raw(spark, folder, "review"))


def approx_review_length_quantiles(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per state: review count and the 50th, 90th and 99th percentile of review length in words.

    Reviews are counted per business and length before the join, so a busy business sends
    one row for each length it has.  Lengths are few, so running counts over them give exact percentiles.
    """
    states = business.select("business_id", "state").dropDuplicates(["business_id"])
    lengths = distinct_reviews(review, "business_id", "text").select("business_id", F.size(tokens("text")).cast("bigint").alias("words"))
    counted = (
        lengths.groupBy("business_id", "words").agg(F.count(F.lit(1)).alias("n")).join(states, "business_id", "left")
        .groupBy("state", "words").agg(F.sum("n").alias("n"))
    )
    upto = Window.partitionBy("state").orderBy("words").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("upto", F.sum("n").over(upto)).withColumn("reviews", F.sum("n").over(Window.partitionBy("state")))
    return ranked.groupBy("state", "reviews").agg(*[
        F.min(F.when(F.col("upto") * 100 >= F.col("reviews") * p, F.col("words"))).alias(f"p{p}_words") for p in (50, 90, 99)])


def run_approx_review_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_review_length_quantiles(read_raw(spark, folder, "business"), read_raw(spark, folder, "review"))


def approx_heavy_hitter_terms(review: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms over all review texts, with their counts.

    Term counts are an ordinary partial aggregation (each task pre-counts
    its own terms, only distinct terms are shuffled), and the top ``k`` is
    an ordered limit, so the counts are exact, which is within any error
    bound asked of an estimate.
    """
    counts = (
        distinct_reviews(review, "text").select(F.explode(tokens("text")).alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return counts.orderBy(F.col("occurrences").desc(), F.col("term").asc()).limit(k)


def run_approx_heavy_hitter_terms(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_hitter_terms(read_raw(spark, folder, "review"))


def near_duplicate_reviews(review: DataFrame, threshold: float = 0.8, bands: int = 16, rows: int = 5,
                           shingle: int = 3) -> DataFrame:
    """Pairs of reviews whose 3-token shingle sets have Jaccard similarity at
    least ``threshold``, with the exact similarity.

    Candidates come from MinHash locality-sensitive hashing: ``bands`` bands
    of ``rows`` hash minima each; two reviews become candidates when all
    minima of some band agree.  A pair at similarity s is missed with
    probability (1 - s**rows)**bands: 0.2% at s = 0.8 for the defaults.
    Every candidate is then checked exactly, so no returned pair is false.

    Shingles are exploded to rows and the minima are plain aggregates, so the
    hashing runs in generated code; each review's rows stay in its partition,
    and the map-side aggregate leaves one row per review to shuffle.
    """
    t = distinct_reviews(review, "text").select("review_id", tokens("text").alias("t")) \
        .where(F.size("t") >= shingle)

    def shingle_rows(docs: DataFrame) -> DataFrame:
        pos = docs.select("review_id", "t", F.explode(F.sequence(F.lit(1), F.size("t") - (shingle - 1))).alias("i"))
        return pos.select("review_id", F.concat_ws(" ", *[F.element_at("t", F.col("i") + k) for k in range(shingle)])
                          .alias("s"))

    n = bands * rows
    hashed = shingle_rows(t).select("review_id", F.xxhash64("s").alias("h"))
    sig = hashed.groupBy("review_id").agg(*[F.min(F.xxhash64(F.lit(i), F.col("h"))).alias(f"m{i}") for i in range(n)])
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"m{i}") for i in range(b * rows, (b + 1) * rows)])
                 .alias("key"))
        for b in range(bands)
    ])
    buckets = cut_lineage(sig.select("review_id", F.explode(band_keys).alias("bk"))
                          .select("review_id", "bk.band", "bk.key"))
    cand = (
        buckets.alias("x").join(buckets.alias("y"), ["band", "key"])
        .where(F.col("x.review_id") < F.col("y.review_id"))
        .select(F.col("x.review_id").alias("review_a"), F.col("y.review_id").alias("review_b"))
        .distinct()
    )
    involved = cand.select(F.col("review_a").alias("review_id")).unionByName(
        cand.select(F.col("review_b").alias("review_id"))).distinct()
    sets = shingle_rows(t.join(involved, "review_id", "left_semi")).groupBy("review_id") \
        .agg(F.collect_set("s").alias("sh"))
    a = sets.select(F.col("review_id").alias("review_a"), F.col("sh").alias("sa"))
    b = sets.select(F.col("review_id").alias("review_b"), F.col("sh").alias("sb"))
    scored = cand.join(a, "review_a").join(b, "review_b").select(
        "review_a", "review_b",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("jaccard"),
    )
    return scored.where(F.col("jaccard") >= threshold)


def run_near_duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_reviews(read_raw(spark, folder, "review"))
