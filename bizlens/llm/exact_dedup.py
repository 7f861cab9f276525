"""Exact deduplication against an index of texts seen before.

Texts are equal when they are identical after lower-casing A to Z only; null
counts as the empty text.  Of equal texts the row with the largest key stays.

The texts seen before are kept as an index: their distinct SHA-256 digests are
split by hash into buckets of bounded size, and in every bucket a minimal
perfect hash function gives each digest a slot of its own.  The slot holds the
whole digest, the key of the text that stays and the number of copies.  A new
digest is looked up in its slot and compared byte by byte: those found add to
the slot's group, the others form groups among themselves.  The index is a
table, so that a later batch can use it again.

Copies are counted before they are shuffled, so a text that a third of all
rows share costs a task no more than any other.  A null key is smaller than
any other and is handled as the least 64-bit integer.  Rows that repeat both key and text count as copies, and one
of them stays.  Empty tables give empty results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.rows import NO_KEY, key_of, pick_rows, text_hash
from bizlens.workspace import cut_lineage

#: Digests in a bucket, on average.
BUCKET_SIZE = 20_000
#: Digests that share a displacement, on average.
CELL_SIZE = 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
INDEX = "bucket long, displacements binary, digests binary, winners array<long>, counts array<long>"


def digest(text: Column) -> Column:
    """The SHA-256 digest, 32 bytes, of the normalised text."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER).cast("binary"), 256))


def _parts(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three independent 64-bit numbers of every digest (rows of 32 bytes)."""
    words = np.ascontiguousarray(digests).view("<u8").reshape(len(digests), 4)
    return words[:, 1], words[:, 2], words[:, 3] | np.uint64(1)


def _slots(a: np.ndarray, b: np.ndarray, displacement: np.ndarray, size: int) -> np.ndarray:
    mixed = a + b * displacement.astype(np.uint64)
    mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(size)).astype(np.int64)


def build_perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements of a minimal perfect hash of distinct digests, and each digest's slot.

    Digests are dealt to cells; from the fullest cell on, each cell takes the first
    displacement that puts its digests in free slots.
    """
    cell, a, b = _parts(digests)
    size, cells = len(digests), len(digests) // CELL_SIZE + 1
    cell = (cell % np.uint64(cells)).astype(np.int64)
    members = np.argsort(cell, kind="stable")
    counts = np.bincount(cell, minlength=cells)
    firsts = np.cumsum(counts) - counts
    displacements, slots, taken = np.zeros(cells, np.uint32), np.zeros(size, np.int64), np.zeros(size, bool)
    for c in np.argsort(-counts, kind="stable"):
        n = counts[c]
        if not n:
            break
        own = members[firsts[c]:firsts[c] + n]
        start, width = 0, 64
        while True:
            tries = np.arange(start, start + width, dtype=np.uint32)
            places = _slots(a[own][:, None], b[own][:, None], tries, size)
            fits = ~taken[places].any(0)
            if n > 1:
                fits &= (np.diff(np.sort(places, 0), axis=0) > 0).all(0)
            if fits.any():
                k = fits.argmax()
                displacements[c], slots[own] = tries[k], places[:, k]
                taken[places[:, k]] = True
                break
            start, width = start + width, min(2 * width, 1 << 16)
    return displacements, slots


def find_slots(digests: np.ndarray, displacements: np.ndarray, size: int) -> np.ndarray:
    """The slot where each digest is, if it is in the index at all."""
    cell, a, b = _parts(digests)
    return _slots(a, b, displacements[(cell % np.uint64(len(displacements))).astype(np.int64)], size)


def _rows(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(len(digests), 32)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def count_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(digest, key, text_hash, rows): how many rows have the text and the key, and one of their spellings."""
    keyed = docs.select(digest(F.col(text)).alias("digest"), key_of(key).alias("key"), text_hash(text).alias("text_hash"))
    return keyed.groupBy("digest", "key").agg(F.min("text_hash").alias("text_hash"), F.count("*").alias("rows"))


def group_copies(copies: DataFrame) -> DataFrame:
    """(digest, winner, copies) of counted copies: the largest key of each text, and its rows."""
    return copies.groupBy("digest").agg(F.max("key").alias("winner"), F.sum("rows").alias("copies"))


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """The index of groups with distinct digests (digest, winner, copies): a row for each bucket."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        digests = _rows(group["digest"])
        displacements, slots = build_perfect_hash(digests)
        order = np.argsort(slots)
        return pd.DataFrame({
            "bucket": [group["bucket"].iat[0]], "displacements": [displacements.tobytes()], "digests": [digests[order].tobytes()],
            "winners": [group["winner"].to_numpy()[order]], "counts": [group["copies"].to_numpy()[order]]})

    return groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInPandas(build, INDEX)


def look_up(groups: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """The groups of the index joined by new ``groups``: (digest, winner, copies), a row for each digest.

    ``buckets`` is the number with which the index was built.
    """

    def merge(seen: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        if seen.empty:
            return new[["digest", "winner", "copies"]]
        digests = np.frombuffer(seen["digests"].iat[0], np.uint8).reshape(-1, 32)
        winners, counts = np.array(seen["winners"].iat[0]), np.array(seen["counts"].iat[0])
        others = new.iloc[:0]
        if len(new):
            mine = _rows(new["digest"])
            slots = find_slots(mine, np.frombuffer(seen["displacements"].iat[0], np.uint32), len(digests))
            found = (digests[slots] == mine).all(1)
            at, added, others = slots[found], new[found], new[~found]
            winners[at] = np.maximum(winners[at], added["winner"].to_numpy())
            counts[at] += added["copies"].to_numpy()
        known = pd.DataFrame({"digest": [x.tobytes() for x in digests], "winner": winners, "copies": counts})
        return pd.concat([known, others[["digest", "winner", "copies"]]])

    keyed = groups.withColumn("bucket", _bucket(buckets))
    return index.groupBy("bucket").cogroup(keyed.groupBy("bucket")).applyInPandas(merge, "digest binary, winner long, copies long")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(digest, key, text_hash, rows, winner, copies) for every distinct text and key of ``docs``.

    The rows up to the median key are the texts seen before; the later ones are looked up in their index.
    """
    copies = cut_lineage(count_copies(docs, key, text))
    middle, distinct = copies.agg(F.percentile_approx("key", 0.5), F.count("*")).first()
    buckets = max(1, distinct // BUCKET_SIZE)
    earlier = F.col("key") <= F.lit(middle)
    index = build_index(group_copies(copies.where(earlier)), buckets)
    groups = look_up(group_copies(copies.where(~earlier)), index, buckets)
    return copies.join(groups, "digest")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text stays, with all their columns."""
    winners = find_copies(docs, key, text).where("key = winner")
    return pick_rows(docs, winners, key, text)


def run_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    found = find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("*", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("repeat")).select(
        F.nullif("key", F.lit(NO_KEY)).alias("doc_id"), F.nullif("winner", F.lit(NO_KEY)).alias("keep_id"), F.col("copies").alias("group_size"),
        ((F.col("key") == F.col("winner")) & (F.col("repeat") == 1)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
