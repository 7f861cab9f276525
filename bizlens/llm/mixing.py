"""Mix sources to target shares of words by Pareto order sampling.

Every source gets a target number of words.  A document first gets the whole
copies that its expected number of copies makes certain; the rest is an
inclusion probability.  Documents are then ranked by their random odds
divided by their inclusion odds, ``u / (1 - u) * (1 - p) / p``, and the first
ones are taken once more until the words of the source reach its target.  The
sample so has a fixed size in words, and the taken words of a source miss the
target by at most half of one document wherever its documents suffice.

Random numbers are hashes of a document's key and text, so reruns agree.  Null
and empty texts have size 0 and are never taken.  A null source is a source of
its own.  Rows that are equal in key and text are taken equally often.  An empty table gives an empty result.

All work is done by DataFrame functions; no source is gathered in one task:
running totals are taken over rank bins first, and over rows only in the bin
that holds the end of the sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.workspace import cut_lineage

#: Relative weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
RANK_BINS = 4096


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, size).

    The targets share the sum of all sizes by weight.  None exceeds ``max_copies``
    times its source's size; what is above goes to the others by weight.  Sources
    are filled in order of cap per weight: all below some level are at their caps.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_copies)
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    filled = ranked.withColumn("level", left / open_weight)
    full = F.col("cap") <= F.col("level") * F.col("weight")
    # The level at the first source that isn't full holds for all after it.
    final = F.min(F.when(~full, F.struct(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return filled.withColumn("final", final).select(
        "source", "source_size", F.when(full, F.col("cap").cast("double")).otherwise(F.col("final") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0,
        weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per document: (key, text_hash, source, size, source_size, target, copies)."""
    sized = cut_lineage(docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    goals = targets(sized, weights, max_copies).withColumn(
        "expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    goals = cut_lineage(goals.withColumn("certain", F.floor("expected")).withColumn("p", F.col("expected") - F.col("certain")))

    u = (F.pmod(F.xxhash64(F.lit(seed), "key", "text_hash"), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    odds = F.when((F.col("p") > 0) & (F.col("size") > 0), u / (1 - u) * (1 - F.col("p")) / F.col("p"))
    ranked = sized.join(goals, sized["source"].eqNullSafe(goals["source"]), "left").drop(goals["source"]).withColumn("rank", odds)
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BINS))

    same_source = Window.partitionBy("source")
    before = F.sum("bin_size").over(same_source.orderBy("bin")) - F.col("bin_size")
    bins = (
        ranked.where("rank is not null").groupBy("source", "bin")
        .agg(F.sum("size").alias("bin_size"), F.first("target").alias("target"), F.first("source_size").alias("source_size"), F.first("certain").alias("certain"))
        .withColumn("missing", F.col("target") - F.col("certain") * F.col("source_size") - before)
        .where("missing > 0").groupBy("source").agg(F.max(F.struct("bin", "missing")).alias("last"))
    )
    bins = bins.select(F.col("source").alias("of"), F.col("last.bin").alias("last_bin"), "last.missing")
    placed = ranked.join(bins, F.col("source").eqNullSafe(F.col("of")), "left")
    columns = ["key", "text_hash", "source", "size", "source_size", "target"]
    within = F.coalesce(F.col("bin") < F.col("last_bin"), F.lit(False)).cast("int")
    clear = placed.where("not coalesce(bin = last_bin, false)").select(*columns, (F.col("certain") + within).alias("copies"))
    order = same_source.orderBy("rank", "key", "text_hash").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.sum("size").over(order) - F.col("size") / 2
    edge = placed.where("bin = last_bin").select(*columns, (F.col("certain") + (reached <= F.col("missing")).cast("int")).alias("copies"))
    return clear.unionByName(edge).withColumn("copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(0).cast("int"))


def repeat_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns kept."""
    copies = mix(docs, key, text, source, **options).where("copies > 0").groupBy("key", "text_hash").agg(F.max("copies").alias("copies"))
    whole = docs.select(F.struct("*").alias("doc"), F.col(key).alias("own_key"), F.xxhash64(text).alias("own_hash"))
    taken = whole.join(copies, F.col("own_key").eqNullSafe(F.col("key")) & (F.col("own_hash") == F.col("text_hash")))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def run_mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix(docs).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
