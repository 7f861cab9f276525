"""Rewrite texts so that a model learns to fill in a missing middle.

A text is cut twice, into a prefix, a middle and a suffix.  Its parts are put in
another order, each behind a mark of its own, so that the middle comes last:
``psm`` has the order prefix, suffix, middle and ``spm`` suffix, prefix, middle.
Some texts stay plain.  The cuts and the form depend on the key and the seed
alone, so reruns and retried tasks agree.

The parts change places within one buffer of bytes: the marks are inserted at
the cuts, and neighbouring blocks are exchanged by three reversals.  The same
exchange, undone, gives back the exact text.

Lengths and cuts are in code points.  Null and empty texts, and texts that hold
a mark themselves, stay plain.  A null key counts as empty text; rows that repeat
a key are cut by the same numbers.  An empty table gives an empty result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of 100 texts this many stay plain, and of 100 others this many put the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def exchange(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the blocks before and after ``middle`` within ``start`` to ``end``."""
    for low, high in ((start, middle), (middle, end), (start, end)):
        data[low:high] = data[low:high][::-1]


def rearrange(text: str, prefix: int, middle: int, form: str) -> str:
    """``text`` with its parts, of which the first two have ``prefix`` and ``middle`` code points, in the order of ``form``."""
    data = bytearray(text, "utf-8")
    first = len(text[:prefix].encode())
    second = first + len(text[prefix:prefix + middle].encode())
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = mark
    middle_at, suffix_at = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(data, middle_at if form == "psm" else 0, suffix_at, len(data))
    return data.decode()


def restore(output: str, form: str) -> str:
    """The text that ``rearrange`` made ``output`` of."""
    if form == "plain":
        return output
    data = bytearray(output, "utf-8")
    start = data.index(SUFFIX)
    exchange(data, start, data.index(MIDDLE if form == "psm" else PREFIX, start), len(data))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        at = data.index(mark)
        del data[at:at + len(mark)]
    return data.decode()


def _rearranged(texts: pa.Array, prefixes: pa.Array, middles: pa.Array, forms: pa.Array) -> pa.Array:
    rows = zip(texts, prefixes.to_pylist(), middles.to_pylist(), forms.to_pylist(), strict=True)
    return pa.array((text.as_py() if form == "plain" else rearrange(text.as_py(), prefix, middle, form) for text, prefix, middle, form in rows), pa.string())


def _restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    return pa.array((restore(output.as_py(), form) for output, form in zip(outputs, forms.to_pylist(), strict=True)), pa.string())


def restored(output: Column, form: Column) -> Column:
    """The texts from which ``fill_in_middle`` made ``output``."""
    return F.arrow_udf(_restored, "string")(output, form)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output) for each row of ``docs``.

    ``n`` is the length of the text; the lengths of the parts are null where the form is plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), digest.alias("digest"))
    rows = rows.select("key", "text", F.char_length("text").cast("long").alias("n"), *[
        F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)])
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark.decode()))
    form = (F.when((F.col("n") == 0) | marked | (F.col("h3") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    rows = rows.select("key", "text", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    parts = [F.when(F.col("form") != "plain", x) for x in (F.col("first"), F.col("second") - F.col("first"))]
    rows = rows.select("key", "text", "n", "form", parts[0].alias("prefix_chars"), parts[1].alias("middle_chars"))
    # Spark repeats a deterministic function for every use of its result.
    output = F.arrow_udf(_rearranged, "string").asNondeterministic()("text", "prefix_chars", "middle_chars", "form")
    return rows.select(F.col("key").alias(key), "n", "form", "prefix_chars", "middle_chars", output.alias("output"))


def run_fill_in_middle_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The form and parts of every document, with digests of the rewritten and of the restored text."""
    docs = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", sha256(F.col("output")).alias("output_sha256"),
                       sha256(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
