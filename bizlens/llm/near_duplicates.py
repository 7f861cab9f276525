"""Join texts whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

Words are what white space separates, in lower case.  A text of fewer than
five words has one shingle, the whole text; a text without words is similar
to nothing.  Texts with the same set of shingles are handled as one from then
on, so copies cost nothing more.

Candidates come from a MinHash LSH forest.  Each of its trees sorts all texts
by a signature of their smallest shingle hashes, so that similar texts share
long prefixes and stand together.  For each text, the longest matched prefix is
tried first and then shortened, down to the depth at which a pair at the
threshold meets in some tree with the target recall.  On every level a text is
held against the first text of the subtree, and on the deepest also against its
neighbour, by a bit sketch that lets through all but very unlike texts.  A
tree so makes at most two pairs a text, however many texts share a prefix.

The pairs join into candidate groups.  Within a group all texts are compared
exactly, block by block, which counts every text's links without writing them
out and gives the final classes: texts connected by links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.rows import NO_KEY, key_of, pick_rows, text_hash
from bizlens.plans.friends import connected_components
from bizlens.workspace import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES = 20
#: 16-bit hashes in the signature by which a tree sorts.
DEPTH = 8
#: Bits of the sketch, one for each MinHash; an estimate of similarity is off by 0.05 or less, mostly.
SKETCH_BITS = 256
#: Texts less similar than the threshold by this much aren't candidates.
SKETCH_MARGIN = 0.3
#: Texts that are compared with each other in one step.
BLOCK = 400

_random = np.random.default_rng(5)
FACTORS = _random.integers(1, 1 << 32, SKETCH_BITS, np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, SKETCH_BITS, np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def shortest_prefix(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The greatest depth at which a pair of this similarity shares a prefix in some tree with this probability."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word, in order."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), F.lit(0))
    return F.transform(words, lambda word: F.xxhash64(word))


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct hashes of all runs of five words, ascending."""
    if not len(words):
        return np.zeros(0, np.uint64)
    words = words.astype(np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    hashes = np.full(n, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ words[i:i + n]) * _MIX
        hashes ^= hashes >> np.uint64(29)
    return np.unique(hashes)


def signature(hashes: np.ndarray) -> tuple[bytes, bytes]:
    """The labels of all trees, and the bit sketch, of a set of shingles."""
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(SKETCH_BITS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(small), 2048):
        np.minimum(least, (small[start:start + 2048, None] * FACTORS + SHIFTS).min(0), out=least)
    least = least * np.uint32(0x9E3779B1)
    labels = (least[:TREES * DEPTH] >> np.uint32(16)).astype(">u2")
    return labels.tobytes(), np.packbits((least >> np.uint32(15)) & np.uint32(1)).tobytes()


def _lists(column: pa.Array) -> list[np.ndarray]:
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _describe(words: pa.Array) -> pa.Array:
    """Of each list of word hashes: a 128-bit name of its set of shingles, their number, labels and sketch."""
    rows = []
    for own in _lists(words):
        found = shingles(own)
        if not len(found):
            rows.append((None, None, None))
            continue
        name = np.array([(found * _MIX ^ found >> np.uint64(31)).sum(), (found ^ found >> np.uint64(17)).sum()], np.uint64)
        rows.append((name.tobytes(), *signature(found)))
    names = ["content", "labels", "sketch"]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(list(x), pa.binary()) for x in columns], names)


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity estimated from sketches: unlike sets agree in half of the bits."""
    return 1 - 2 * _BITS[a ^ b].sum(1) / SKETCH_BITS


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def forest_pairs(contents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Candidate pairs (a, b) of ``contents`` (content, labels, sketch)."""
    least_depth, least_likeness = shortest_prefix(similarity), similarity - SKETCH_MARGIN

    def walk(batches):
        """Batches are sorted by tree and label; what leads to the last row is kept for the next batch."""
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            tree = np.asarray(batch.column(0))
            labels = _matrix(batch.column(1)).view(">u2")
            names, sketches = _matrix(batch.column(2)), _matrix(batch.column(3))
            old = 0
            if kept is not None:
                old = len(kept[0])
                tree, labels, names, sketches = (np.concatenate(x) for x in zip(kept, (tree, labels, names, sketches), strict=True))
            same = (labels[1:] == labels[:-1]) & (tree[1:] == tree[:-1])[:, None]
            matched = np.concatenate([[0], np.cumprod(same, 1).sum(1)])
            at = np.arange(len(matched))
            pairs = [np.flatnonzero(matched >= least_depth)]
            others = [pairs[0] - 1]
            open_rows = at[matched >= 0]
            leaders = {len(at) - 1}
            for depth in range(DEPTH, least_depth - 1, -1):
                first = np.maximum.accumulate(np.where(matched < depth, at, 0))
                leaders.add(first[-1])
                mine = open_rows[first[open_rows] < open_rows]
                like = _likeness(sketches[mine], sketches[first[mine]]) >= least_likeness
                pairs.append(mine[like])
                others.append(first[mine[like]])
                open_rows = np.setdiff1d(open_rows, mine[like], assume_unique=True)
            a, b = np.concatenate(pairs), np.concatenate(others)
            good = (a >= old) & (_likeness(sketches[a], sketches[b]) >= least_likeness)
            a, b = names[a[good]], names[b[good]]
            yield pa.record_batch([pa.array([x.tobytes() for x in a], pa.binary()), pa.array([x.tobytes() for x in b], pa.binary())], ["a", "b"])
            last = sorted(leaders)
            kept = tree[last], labels[last], names[last], sketches[last]

    trees = contents.select("content", "labels", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    label = F.expr(f"substring(labels, tree * {2 * DEPTH} + 1, {2 * DEPTH})")
    rows = trees.select("tree", label.alias("label"), "content", "sketch")
    return (
        rows.repartitionByRange("tree", "label", "content").sortWithinPartitions("tree", "label", "content")
        .mapInArrow(walk, "a binary, b binary").distinct()
    )


def _common(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many members each of the sets ``left`` shares with each of the sets ``right``."""
    sizes = np.array([len(x) for x in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, column = np.repeat(np.arange(len(sets)), sizes), np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part[left] @ part[right].T
    return shared


def exact_links(members: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links of ``members`` (part, content, documents, shingles), compared within each candidate group ``part``.

    The result has a row (content, links, peer) for each block of its group that a text was held
    against: the documents there that are similar to it, and a text to which links connect it.
    """

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(x) for x in cell["shingles"]]
        sizes, documents = np.array([len(x) for x in sets]), cell["documents"].to_numpy()
        if cell["low"].iat[0] == cell["high"].iat[0]:
            left = right = np.arange(len(cell))
        else:
            own = (cell["own"] == cell["low"]).to_numpy()
            left, right = np.flatnonzero(own), np.flatnonzero(~own)
        shared = _common(sets, left, right).astype(np.float64)
        near = np.zeros((len(cell), len(cell)), bool)
        near[np.ix_(left, right)] = shared >= similarity * (sizes[left][:, None] + sizes[right] - shared) - 1e-6
        near |= near.T
        np.fill_diagonal(near, False)
        label = np.arange(len(cell))
        while True:
            new = np.minimum(label, np.where(near, label, len(cell)).min(1))
            new = new[new]
            if (new == label).all():
                break
            label = new
        return pd.DataFrame({"content": cell["content"], "links": near @ documents, "peer": cell["content"].to_numpy()[label]})

    parts = members.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("content"), F.col("blocks"))
    cells = (
        members.join(parts, "part").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    )
    columns = ["part", "low", "high", "own", "content", "documents", "shingles"]
    return cells.select(*columns).groupBy("part", "low", "high").applyInPandas(compare, "content binary, links long, peer binary")


def find_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row (key, text_hash, class_id, links) for each row of ``docs``.

    ``class_id`` is the smallest key among the texts that links connect, and ``links``
    the number of other rows whose text is similar to the row's own.  A null key
    counts as the least 64-bit integer.
    """
    described = docs.select(key_of(key).alias("key"), text_hash(text).alias("text_hash"), F.arrow_udf(
        _describe, "content binary, labels binary, sketch binary")(word_hashes(F.col(text))).alias("text"))
    described = cut_lineage(described.select("key", "text_hash", "text.*"))
    contents = cut_lineage(described.where("content is not null").groupBy("content").agg(
        F.first("labels").alias("labels"), F.first("sketch").alias("sketch"), F.min("text_hash").alias("text_hash"),
        F.count("*").alias("documents"), F.min("key").alias("first_key")))

    pairs = cut_lineage(forest_pairs(contents, similarity))
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    parts = connected_components(paired, pairs)
    grouped = cut_lineage(contents.join(parts.withColumnRenamed("component_id", "part"), F.col("content") == F.col("id")).select(
        "content", "part", "documents", "text_hash"))
    # Copies are dropped where they are read, so that none of them meet in one task.
    texts = docs.select(text_hash(text).alias("text_hash"), F.col(text).alias("text")).groupBy("text_hash").agg(F.first("text").alias("text"))
    listed = F.arrow_udf(lambda words: pa.array([shingles(own).astype(np.int64) for own in _lists(words)], pa.list_(pa.int64())), "array<long>")
    members = grouped.join(texts, "text_hash").select("part", "content", "documents", listed(word_hashes(F.col("text"))).alias("shingles"))
    links = cut_lineage(exact_links(members, similarity))

    edges = links.where("content != peer").select(F.col("content").alias("a"), F.col("peer").alias("b"))
    classes = connected_components(grouped.select(F.col("content").alias("id")), edges)
    counted = links.groupBy("content").agg(F.sum("links").alias("links"))
    known = contents.join(classes, F.col("content") == F.col("id"), "left").join(counted, "content", "left").select(
        "content", "first_key", "documents", F.coalesce("component_id", "content").alias("class"), F.coalesce("links", F.lit(0)).alias("links"))
    first = known.groupBy("class").agg(F.min("first_key").alias("class_id"))
    known = known.join(first, "class").select("content", "class_id", (F.col("links") + F.col("documents") - 1).alias("links"))
    return described.select("key", "text_hash", "content").join(known, "content", "left").select(
        "key", "text_hash", F.coalesce("class_id", "key").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"),
        F.col("content").isNotNull().alias("has_words"))


def keep_one_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the first row of each class of near duplicates, and every row without words."""
    found = cut_lineage(find_classes(docs, key, text, similarity))
    first = found.where("has_words").groupBy("class_id").agg(F.min(F.struct("key", "text_hash")).alias("first")).select("first.*")
    return pick_rows(docs, first.unionByName(found.where("not has_words").select("key", "text_hash").distinct()), key, text)


def run_near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    found = find_classes(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        F.nullif("key", F.lit(NO_KEY)).alias("doc_id"), F.nullif("class_id", F.lit(NO_KEY)).alias("class_id"), F.col("links").alias("n_links"))
