"""Share the common beginnings of conversations: a trie of their turns.

A node stands for a distinct sequence of first turns, and its members are the
conversations that begin with it.  The root, of no turns, has them all.

Conversations are cut into blocks of a fixed number of turns, and each block is
known by hashes of all turns up to its end.  Conversations are grouped by whole
blocks first.  Only where blocks that follow the same turns differ are they
opened, and the turns before the difference counted together; a block without
siblings gives its turns' nodes as it is.

Sums over subtrees take no walk through the levels.  Each node belongs to its
smallest member.  What a conversation shares with smaller ones ends where its
own nodes begin, so the bytes saved in a subtree are a sum over its members,
and so are its leaves.  A conversation of thousands of turns takes as many
steps as a short one.

Turns are ordered by ``turn``, null first, and turns of equal number by a hash of
their content.  Null roles and texts count as empty; repeated rows are turns of
their own.  Conversations without turns are members of the root.  Rows without a
conversation are left out.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.rows import join_unique
from bizlens.workspace import cut_lineage

#: Turns in a block.
BLOCK = 4
#: Ids that are joined to one text before it is hashed.
IDS = 1 << 16


def _xor(x: Column, y: Column) -> Column:
    return F.struct(*[x[part].bitwiseXOR(y[part]).alias(part) for part in "ab"])


def conversation_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, above, path, total, last): the blocks of each conversation.

    ``path`` lists the block's nodes in order: node, depth, bytes of the last turn's text and bytes of
    all turns before it.  ``above`` is the node before the block, ``total`` the conversation's bytes
    and ``last`` tells whether it ends there.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    real = turns.select("conv_id", F.lit(1).alias("is_turn"), "turn", content.alias("content"), F.octet_length(text).cast("long").alias("bytes"))
    start = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast(real.schema["turn"].dataType).alias("turn"), F.lit(None).cast("binary").alias("content"), F.lit(0).cast("long").alias("bytes"))
    conversation = Window.partitionBy("conv_id")
    depth = F.row_number().over(conversation.orderBy("is_turn", F.col("turn").asc_nulls_first(), "content")) - 1
    steps = real.unionByName(start).where("conv_id is not null").withColumn("depth", depth)
    blocks = steps.groupBy("conv_id", F.floor(F.col("depth") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "content", "bytes"))).alias("turns"), F.sum("bytes").alias("bytes"))
    names = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda i: F.struct(*[
        F.xxhash64(F.lit(part), F.col("block"), F.slice("turns.content", F.lit(1), i)).alias(part) for part in "ab"]))
    blocks = blocks.withColumn("names", names).withColumn("name", F.element_at("names", -1))
    order = conversation.orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "conv_id", "turns", "names", F.struct(*[F.coalesce(F.bit_xor(f"name.{part}").over(before), F.lit(0)).alias(part) for part in "ab"]).alias("above"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("earlier"), F.sum("bytes").over(conversation).alias("total"), F.lead("block").over(order).isNull().alias("last"))
    path = F.transform("turns", lambda turn, i: F.struct(
        _xor(F.col("above"), F.get("names", i)).alias("node"), F.when(i == 0, F.col("above")).otherwise(_xor(F.col("above"), F.get("names", i - 1))).alias("parent"),
        turn["depth"].alias("depth"), turn["bytes"].alias("bytes"),
        F.aggregate(F.slice("turns.bytes", F.lit(1), i), F.col("earlier"), lambda total, x: total + x).alias("earlier")))
    return blocks.select("conv_id", "above", path.alias("path"), "total", "last")


def count_members(blocks: DataFrame) -> DataFrame:
    """The nodes of ``blocks`` with sums over their members.

    ``blocks`` has, beside its own columns, the bytes ``shared`` and the ``leaves`` of its conversation.  ``first`` is
    the smallest member with its shared bytes, and ``ended`` counts the members that have no further turn.
    """
    groups = blocks.groupBy("above", "path").agg(
        F.count("*").alias("n_convs"), F.min(F.struct("conv_id", "shared")).alias("first"), F.sum("shared").alias("shared"),
        F.sum("leaves").alias("leaves"), F.count_if("last").alias("ended"))
    end = F.element_at("path.node", -1)
    alone = groups.groupBy("above").agg(F.count("*").alias("siblings"), F.min(end).alias("end")).where("siblings = 1").select("end", F.lit(True).alias("alone"))
    groups = groups.withColumn("end", end).join(alone, "end", "left")
    turns = groups.select("alone", "end", F.inline("path"), "n_convs", "first", "shared", "leaves", F.col("ended").alias("ended_here")).withColumn(
        "ended", F.when(F.col("node") == F.col("end"), F.col("ended_here")).otherwise(0)).drop("ended_here", "end")
    facts = ["node", "parent", "depth", "bytes", "earlier"]
    opened = turns.where("alone is null").groupBy(*facts).agg(
        F.sum("n_convs").alias("n_convs"), F.min("first").alias("first"), F.sum("shared").alias("shared"), F.sum("leaves").alias("leaves"), F.sum("ended").alias("ended"))
    return turns.where("alone").drop("alone").unionByName(opened)


def hash_members(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of ``ends`` (node, conv_id): the digest of each node's ids, ascending and joined by commas.

    Ids are joined to texts of bounded length by all tasks; a node's texts are then hashed one after another.
    """
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches):
        node, digest = None, None
        for batch in batches:
            found = []
            for own, ids in zip(batch["node"].to_pylist(), batch["ids"], strict=True):
                if own == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        found.append((node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256()
                digest.update(ids.as_py().encode())
            yield _digests(found)
        if node is not None:
            yield _digests([(node, digest.hexdigest())])

    hashed = texts.repartition("node").sortWithinPartitions("node", "part")
    return hashed.select("node", "ids").mapInArrow(digest, "node struct<a: bigint, b: bigint>, ends_sha256 string")


def _digests(rows: list) -> pa.RecordBatch:
    node = pa.array([x for x, _ in rows], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    return pa.record_batch([node, pa.array([x for _, x in rows], pa.string())], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) also lists those without turns.  A row has the node's smallest
    member ``conv_id``, its ``depth``, the smallest member of its parent, its numbers of members,
    children and leaves below it, the bytes that sharing saves in its subtree, and a digest of the
    conversations that end there.
    """
    blocks = cut_lineage(conversation_blocks(turns, conversations if conversations is not None else turns))
    owned = count_members(blocks.withColumns({"shared": F.lit(0).cast("long"), "leaves": F.lit(0)})).groupBy(F.col("first.conv_id").alias("conv_id")).agg(
        F.min("earlier").alias("shared"), F.max(F.when(F.col("ended") == F.col("n_convs"), 1).otherwise(0)).alias("leaves"))
    known = blocks.join(owned, "conv_id", "left").withColumns({"shared": F.coalesce("shared", "total"), "leaves": F.coalesce("leaves", F.lit(0))})
    nodes = cut_lineage(count_members(known))

    ends = blocks.where("last").select(F.element_at("path.node", -1).alias("node"), "conv_id")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    whole = cut_lineage(nodes.join(children, "node", "left").join(hash_members(ends), "node", "left").select(
        "node", "parent", "depth", F.col("first.conv_id").alias("conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("earlier")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
    parents = whole.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("uses"))
    root = whole.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    below = join_unique(whole.where("depth > 0"), parents, "parent", "uses")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return root.select(*columns).unionByName(below.select(*columns))
