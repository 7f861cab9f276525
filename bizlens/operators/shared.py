"""Most similar items by the partners they share: friends in common, reviewers in common.

Two items that share a partner stand together in that partner's list of items.  Writing out every such
pair, to count it elsewhere, takes room with the square of the lists.  Here items are dealt to blocks instead, and
a list is sent once to each block that has one of its items.  All pairs of an item are then counted in
its block, and only its best partners leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.workspace import cut_lineage

#: Pairs counted at once; pairs counted in one block where few or many blocks are enough; and blocks up to which the lesser number holds.
CHUNK, FEW_PAIRS, MANY_PAIRS, FEW_BLOCKS = 4_000_000, 2_000_000, 100_000_000, 128


def number_ids(ids: DataFrame) -> DataFrame:
    """(id, number): the distinct ``ids`` (id) numbered from 0 in code point order."""
    ordered = cut_lineage(ids.select("id").distinct().repartitionByRange("id").sortWithinPartitions("id").select(
        "id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")))
    starts, total = [], 0
    for part in ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).orderBy("part").collect():
        starts.append((part.part, total - part.first))
        total += part.n
    shifts = ids.sparkSession.createDataFrame(starts, "part int, shift long")
    return ordered.join(F.broadcast(shifts), "part").select("id", (F.col("place") + F.col("shift")).cast("int").alias("number"))


def _chunks(sizes: np.ndarray, items: np.ndarray) -> Iterator[slice]:
    """Slices of the sorted ``items`` with about ``CHUNK`` pairs each; the rows of one item stay together."""
    firsts = np.flatnonzero(np.diff(items, prepend=-1))
    before = np.concatenate(([0], np.cumsum(sizes)))[firsts]
    cuts = firsts[np.flatnonzero(np.diff(before // CHUNK, prepend=-1))]
    return map(slice, cuts, [*cuts[1:], len(items)])


def best_by_shared_partners(links: DataFrame, k: int, least_shared: int, friends: bool = False) -> DataFrame:
    """(item, rank, other, shared, score) of the ``k`` best others of each item, from distinct links (item int, partner int).

    Only others with at least ``least_shared`` partners in common count.  The score is the number of common partners
    when items and partners are ``friends`` of one kind, and friends themselves are then left out; otherwise it is the share
    of all partners of the two that they have in common.  Equal scores go by number.
    """
    sizes = links.groupBy("item").agg(F.count(F.lit(1)).cast("int").alias("size"))
    members = links if friends else links.join(sizes, "item")
    listed = [F.collect_list("item").alias("items")] if friends else [F.collect_list(F.struct("item", "size")).alias("both")]
    lists = members.groupBy("partner").agg(*listed)
    lists = lists if friends else lists.select("partner", F.col("both.item").alias("items"), F.col("both.size").alias("sizes"))
    lists = cut_lineage(lists.where(F.size("items") > 1) if not friends else lists)
    pairs = lists.agg(F.sum(F.size("items").cast("long") * F.size("items"))).first()[0] or 0
    blocks = max(min(pairs // FEW_PAIRS + 1, FEW_BLOCKS), pairs // MANY_PAIRS)
    dealt = lists.select("*", F.explode(F.array_distinct(F.transform("items", lambda item: item % F.lit(blocks).cast("int")))).alias("block"))

    def best(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, lists = key[0].as_py(), table["items"].combine_chunks()
        flat, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        starts, partners = np.cumsum(lengths) - lengths, table["partner"].to_numpy()
        own = np.flatnonzero(flat % blocks == block)
        own = own[np.argsort(flat[own], kind="stable")]
        items, rows = flat[own].astype(np.int64), np.searchsorted(starts + lengths, own, side="right")
        if not friends:
            known, first = np.unique(flat, return_index=True)
            sizes = table["sizes"].combine_chunks().flatten().to_numpy()[first]
        found = []
        for part in _chunks(lengths[rows], items):
            item, row = items[part], rows[part]
            size = lengths[row]
            others = flat[np.arange(size.sum()) + np.repeat(starts[row] - np.cumsum(size) + size, size)]
            pair = np.sort(np.repeat(item << 32, size) | others)
            first = np.flatnonzero(np.diff(pair, prepend=-1))
            shared, pair = np.diff(first, append=len(pair)), pair[first]
            a, b = pair >> 32, pair & 0xFFFFFFFF
            keep = (shared >= least_shared) & (a != b)
            if friends:
                keep[keep] = ~np.isin(pair[keep], item << 32 | partners[row])
            a, b, shared = a[keep], b[keep], shared[keep]
            score = shared.astype(float)
            if not friends:
                score /= sizes[np.searchsorted(known, a)] + sizes[np.searchsorted(known, b)] - shared
            order = np.lexsort((b, -score, a))
            a = a[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a) + 1
            top = rank <= k
            found.append([x[top] for x in (a, rank, b[order], shared[order], score[order])])
        columns = [np.concatenate(x) for x in zip(*found)]
        return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.float64()))],
                        names=["item", "rank", "other", "shared", "score"])

    return dealt.groupBy("block").applyInArrow(best, "item int, rank int, other int, shared long, score double")


def with_ids(found: DataFrame, numbered: DataFrame, item: str, other: str) -> DataFrame:
    """``found`` with the ids of its items and others, named ``item`` and ``other``, in place of their numbers."""
    return found.join(numbered.select(F.col("number").alias("item"), F.col("id").alias(item)), "item") \
        .join(numbered.select(F.col("number").alias("other"), F.col("id").alias(other)), "other").drop("item", "other")
