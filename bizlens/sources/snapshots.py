"""Tables that keep their earlier states readable, and tables that grow by many small batches.

Rows lie in *pieces*, the partitions of a catalog table.  A piece is written once and
never changed.  A *snapshot* is a list of pieces, written as one row of a log table
after its pieces are complete.  So a reader sees a whole snapshot or none of it, a
run that stops before that row leaves the table as it was, and the next run
writes the same pieces again.

Removed snapshots can't be read.  Their pieces are dropped, except those that a
snapshot still readable shares.  One writer at a time; any number of readers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.sources.tables import append_table, create_partitioned_table, create_table, overwrite_partitions

_COUNTS = ("rows_added", "rows_changed", "row_count", "rows_written")
LOG = T.StructType([
    T.StructField("snapshot", T.IntegerType()), T.StructField("batch", T.StringType()), T.StructField("pieces", T.ArrayType(T.StringType())),
    *[T.StructField(c, T.LongType()) for c in _COUNTS], T.StructField("oldest", T.IntegerType()),
])


def replacing(snapshot: int, level: int, key: str) -> str:
    """The name of a piece whose rows replace earlier ones with the same ``key``, or join them."""
    return f"{snapshot}-{level}-by-{key}"


@dataclass(frozen=True)
class Snapshot:
    """One state of a table: the batch that made it, where its rows lie, and what was written for it."""

    snapshot: int
    batch: str | None
    pieces: list[str]
    rows_added: int
    rows_changed: int
    row_count: int
    rows_written: int
    oldest: int


class SnapshotTable:
    """The catalog tables ``name`` (rows) and ``log`` (one row per snapshot), made if they don't exist."""

    def __init__(self, spark: SparkSession, name: str, log: str, schema: T.StructType):
        self.spark, self.name, self.log, self.schema = spark, name, log, schema
        create_partitioned_table(spark, name, schema, "piece")
        create_table(spark, log, LOG, f"Snapshots of {name}")

    def snapshots(self) -> list[Snapshot]:
        """Every snapshot ever made, oldest first; those before the last one's ``oldest`` are removed."""
        rows = self.spark.table(self.log).orderBy("snapshot", "oldest").collect()
        return list({r.snapshot: Snapshot(*r) for r in rows}.values())

    def read(self, snapshot: int | None = None) -> DataFrame:
        """The rows of a snapshot, the last one by default.  A removed or unknown one raises ``LookupError``."""
        made = self.snapshots()
        if snapshot is None:
            return self.read_pieces(made[-1].pieces if made else [])
        if not made or not made[-1].oldest <= snapshot <= made[-1].snapshot:
            raise LookupError(f"{self.name} has no snapshot {snapshot}")
        return self.read_pieces(next(s.pieces for s in made if s.snapshot == snapshot))

    def read_pieces(self, pieces: Sequence[str]) -> DataFrame:
        """The rows of some pieces, oldest first.  Their files are fixed here, so a reader whose pieces are dropped fails instead of missing rows.

        A piece made by ``replacing`` stands for the rows of all earlier pieces with the same keys.
        """
        if not pieces:
            return self.spark.createDataFrame([], self.schema)
        root = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location' and data_type like '%/%'").first().data_type
        later = [p for p in pieces if "-by-" in p]
        files = lambda names: [f"{root}/piece={p}" for p in names]
        plain = self.spark.read.schema(self.schema).parquet(*files(p for p in pieces if p not in later)) if len(later) < len(pieces) else None
        if not later:
            return plain
        key, fields = later[0].split("-by-")[1], self.schema.fieldNames()
        edits = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("piece", T.StringType())])).option("basePath", root).parquet(*files(later))
        edits = edits.groupBy(F.col(key).alias("edited")).agg(F.max_by(F.struct(*fields), F.split("piece", "-")[0].cast("int")).alias("row")).select("row.*")
        return edits if plain is None else plain.join(edits.select(key), key, "left_anti").select(*fields).unionByName(edits)

    def write_pieces(self, rows: DataFrame) -> None:
        """Write ``rows`` as the pieces that their column ``piece`` names, replacing what a stopped run left there."""
        overwrite_partitions(rows, self.name)

    def commit(self, made: Snapshot) -> None:
        """Make ``made`` the last snapshot."""
        row = [F.lit(getattr(made, f.name)).cast(f.dataType).alias(f.name) for f in LOG.fields]
        append_table(self.spark.range(1, numPartitions=1).select(*row), self.log)

    def keep_last(self, count: int) -> None:
        """Remove all but the last ``count`` snapshots, and the pieces that no other snapshot holds."""
        if count < 1:
            raise ValueError("at least one snapshot must stay")
        made = self.snapshots()
        if not made:
            return
        last = made[-1]
        oldest = max(last.oldest, last.snapshot - count + 1)
        if oldest > last.oldest:
            self.commit(Snapshot(**{**vars(last), "oldest": oldest}))
        held = {p for s in made if s.snapshot >= oldest for p in s.pieces}
        stored = {r.partition.split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        for piece in sorted(stored - held):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (piece = '{piece}')")


def append_batch(table: SnapshotTable, batch: str, rows: DataFrame,
                 combine: Callable[[DataFrame], DataFrame] | None = None, keep: int = 1) -> None:
    """Add ``rows`` to a growing table, unless its log already names ``batch``.

    Pieces merge as digits carry in a binary counter: a new piece takes in every last piece of
    its own level and goes up one level each time.  After n batches a reader opens at most
    1 + log2(n) pieces, and no row was written more than 1 + log2(n) times.
    ``combine`` may shrink the merged rows, for instance to the latest per key.
    A reader may finish on any of the last ``keep`` snapshots.  A batch without rows is logged and adds no piece.
    """
    made = table.snapshots()
    if any(s.batch == batch for s in made):
        table.keep_last(keep)
        return
    last = made[-1] if made else Snapshot(-1, None, [], 0, 0, 0, 0, 0)
    pieces, merged, level, written = list(last.pieces), [], 0, 0
    if not rows.isEmpty():
        while pieces and int(pieces[-1].split("-")[1]) == level:
            merged.append(pieces.pop())
            level += 1
        pieces.append(f"{last.snapshot + 1}-{level}")
        whole = rows.select(*table.schema.fieldNames())
        whole = whole.unionByName(table.read_pieces(merged)) if merged else whole
        table.write_pieces((combine(whole) if combine else whole).withColumn("piece", F.lit(pieces[-1])))
        written = table.read_pieces(pieces[-1:]).count()
    count = table.read_pieces(pieces).count()
    number = last.snapshot + 1
    table.commit(Snapshot(number, batch, pieces, count - last.row_count, 0, count, last.rows_written + written, max(last.oldest, number - keep + 1)))
    table.keep_last(keep)
