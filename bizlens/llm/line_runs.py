"""Remove lines that many documents repeat.

Lines are compared without the white space around them and with A to Z in lower
case.  Lines of fewer than 40 characters, or found in fewer than 5 documents, stay.
Of the others one document keeps its lines, and all others lose them.

Documents come in batches.  What earlier batches held is a set of sorted runs of
line hashes.  A new batch is merged against the runs: lines that are in none of them
belong to the batch, and its document with the largest key keeps them; for known
lines only the number of documents is added.  The batch then becomes a run itself.
Runs of one level are merged into one of the next level whenever there are
``FAN_IN`` of them, so a batch meets few runs, and a line is rewritten once a level.
Runs are stored in buckets of the hash and are merged without a shuffle.

``drop_repeated_lines`` takes the documents with the largest keys first, so that the
document with the largest key of all keeps a line.

Null texts count as empty, and an empty text is one empty line.  Rows that repeat a
key count as documents of their own, and keep or lose a line together.  A null key is
smaller than any other.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.exact_dedup import LOWER, UPPER
from bizlens.llm.rows import join_unique, key_of
from bizlens.workspace import Workspace, cut_lineage

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
#: Batches into which a table is dealt, and runs of a level that are merged into one.
BATCHES = 6
FAN_IN = 3
WHITE_SPACE = " \t\n\x0b\f\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hash(line: Column, least_chars: int = LEAST_CHARS) -> Column:
    """The 128-bit hash of a line, or null if it is too short to be compared."""
    bare = F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)
    return F.when(F.char_length(bare) >= least_chars, F.unhex(F.md5(bare.cast("binary"))))


class LineRuns:
    """Levels of runs: the partitions ``run`` of one table (hash, holder, documents) in buckets of ``hash``.

    ``holder`` is the document that keeps the line, or null in runs of later batches.
    """

    def __init__(self, spark: SparkSession, table: str, fan_in: int = FAN_IN):
        self.spark, self.table, self.fan_in = spark, table, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[int]] = [[]]
        self.written = 0

    def _read(self, runs: list[int]) -> DataFrame:
        """The lines of several runs together, one row for each."""
        return self.spark.table(self.table).where(F.col("run").isin(runs)).groupBy("hash").agg(
            F.max("holder").alias("holder"), F.sum("documents").alias("documents"))

    def _write(self, rows: DataFrame, level: int) -> None:
        self.written += 1
        rows.repartition(self.buckets, "hash").select("hash", "holder", "documents", F.lit(self.written).alias("run")).write.mode(
            "append").partitionBy("run").bucketBy(self.buckets, "hash").sortBy("hash").saveAsTable(self.table)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(self.written)

    def lines(self) -> DataFrame:
        """(hash, holder, documents) of all lines so far."""
        return self._read([run for level in self.levels for run in level])

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``lines`` (hash, key), a row for each document that has the line."""
        own = lines.groupBy("hash").agg(F.max("key").alias("holder"), F.count("*").alias("documents"))
        if self.written:
            known = self.lines().select("hash", F.lit(True).alias("known"))
            own = own.join(known, "hash", "left").select("hash", F.when(F.col("known").isNull(), F.col("holder")).alias("holder"), "documents")
        self._write(own, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._write(self._read(full), level + 1)
            level += 1


def lines_to_drop(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """(key, dropped): the hashes of the lines that each document loses, for documents that lose any."""
    spark = docs.sparkSession
    hashes = F.array_distinct(F.filter(F.transform(lines_of(F.col(text)), lambda line: line_hash(line, least_chars)), lambda x: x.isNotNull()))
    lines = cut_lineage(docs.select(key_of(key).alias("key"), F.explode(hashes).alias("hash")))
    bounds = lines.agg(F.percentile_approx("key", [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(bounds)), None]
    runs = LineRuns(spark, Workspace.fresh(spark, "lines").table("runs"))
    for low, high in reversed(list(zip(edges[:-1], edges[1:], strict=True))):
        own = lines
        if low is not None:
            own = own.where(F.col("key") > low)
        if high is not None:
            own = own.where(F.col("key") <= high)
        runs.add(own)
    repeated = cut_lineage(runs.lines().where(F.col("documents") >= least_documents))
    found = join_unique(lines, repeated, "hash", "documents").where("key != holder")
    return found.groupBy("key").agg(F.collect_set("hash").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """(key, text, n_lines, n_dropped) for each row of ``docs``: the text without its repeated lines.

    The lines that stay are joined by line breaks; a document that loses them all has the empty text.
    """
    dropped = lines_to_drop(docs, key, text, least_chars, least_documents, batches).withColumnRenamed("key", "own_key")
    rows = docs.select(F.col(key).alias("key"), key_of(key).alias("own_key"), F.coalesce(text, F.lit("")).alias("text")).join(dropped, "own_key", "left")
    stays = lambda line: ~F.coalesce(F.array_contains("dropped", line_hash(line, least_chars)), F.lit(False))
    kept = F.when(F.col("dropped").isNull(), lines_of(F.col("text"))).otherwise(F.filter(lines_of(F.col("text")), stays))
    rows = rows.select("key", kept.alias("kept"), F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"))
    return rows.select(F.col("key").alias(key), F.array_join("kept", "\n").alias(text), "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"))


def run_line_dedup_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines and of dropped ones, and a digest of what is left."""
    docs = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
