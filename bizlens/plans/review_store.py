"""Two ways to store reviews: with their earlier versions, and as a table that grows by one batch a year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import day_of
from bizlens.plans.landing import ORDER, valid_updates
from bizlens.sources.landing import batch_date
from bizlens.sources.raw import read_raw
from bizlens.sources.snapshots import Snapshot, SnapshotTable, append_batch, replacing
from bizlens.specs import RAW_REVIEW, REVIEW
from bizlens.workspace import Workspace, cut_lineage

#: Parts in which the whole of a versioned table is written.  A new version writes only its changed and new reviews.
PARTS = 64
VERSIONS_KEPT = 2


def _write(table: SnapshotTable, version: int, rows: DataFrame, parts: int) -> list[str]:
    """Write ``rows`` as pieces of ``version``, in files of even size however few parts there are; returns the pieces' names."""
    part = F.pmod(F.xxhash64("review_id"), F.lit(parts)).cast("string")
    table.write_pieces(rows.withColumn("piece", F.concat(F.lit(f"{version}-"), part)).repartitionByRange("piece", "review_id"))
    return sorted(f"{version}-{r.part}" for r in rows.select(part.alias("part")).distinct().collect())


def _digest(fields: list[str]) -> Column:
    """128 bits that tell rows with different values apart, nulls included."""
    values = [*fields, *[F.col(f).isNull() for f in fields]]
    return F.struct(F.xxhash64(F.lit(0), *values), F.xxhash64(F.lit(1), *values))


def changes_by_batch(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The rows of ``updates`` (one per batch and review_id) that differ from the one before, with ``added`` where there is none.

    All batches are compared at once, and of ``stored`` only ids and digests are shuffled.
    """
    digest = _digest(RAW_REVIEW.fieldNames())
    old = stored.select("review_id", digest.alias("old"))
    before = F.coalesce(F.lag("new").over(Window.partitionBy("review_id").orderBy("batch")), F.col("old"))
    rows = updates.withColumn("new", digest).join(old, "review_id", "left").withColumn("before", before)
    return rows.where(~F.col("new").eqNullSafe(F.col("before"))).withColumn("added", F.col("before").isNull()).drop("new", "old", "before")


def add_version(table: SnapshotTable, batch: str, changes: DataFrame, parts: int = PARTS) -> None:
    """Make the next version of a review table: ``changes`` (one row per review_id, with ``added``) replace or join its rows.

    They are stored as a piece of their own.  Such pieces merge as digits carry in a binary counter, so that n versions
    leave at most 1 + log2(n) of them, and once they hold more rows than the table did, the table is written whole.
    """
    made = table.snapshots()
    last, fields = made[-1], RAW_REVIEW.fieldNames()
    version, pieces = last.snapshot + 1, list(last.pieces)
    added, count = changes.agg(F.count_if("added"), F.count("*")).first()
    written = 0
    if count:
        merged, level, rows = [], 0, changes.select(*fields)
        while pieces and "-by-" in pieces[-1] and int(pieces[-1].split("-")[1]) == level:
            merged.insert(0, pieces.pop())
            level += 1
        if merged:
            rows = table.read_pieces(merged).join(changes.select("review_id"), "review_id", "left_anti").select(*fields).unionByName(rows)
        whole = max([int(p.split("-")[0]) for p in pieces if "-by-" not in p], default=-1)
        if sum(s.rows_added + s.rows_changed for s in made if s.snapshot > whole) + count > sum(s.row_count for s in made if s.snapshot == whole):
            kept = table.read_pieces([*pieces, *merged]).join(changes.select("review_id"), "review_id", "left_anti")
            pieces = new = _write(table, version, kept.select(*fields).unionByName(changes.select(*fields)), parts)
        else:
            new = [replacing(version, level, "review_id")]
            table.write_pieces(rows.withColumn("piece", F.lit(new[0])))
            pieces += new
        written = table.read_pieces(new).count()
    table.commit(Snapshot(version, batch, pieces, added, count - added, last.row_count + added, last.rows_written + written, last.oldest))


def keep_review_versions(table: SnapshotTable, review: DataFrame, lines: DataFrame, keep: int = VERSIONS_KEPT, parts: int = PARTS) -> DataFrame:
    """Store ``review`` as version 0 and each landing date's merged review lines as the next; keep the last ``keep``.

    Versions that the table has already are not made again.  Landing dates must come in order: one before
    the last version's raises ``ValueError``, since its edits would undo later ones.
    Returns one row per version made, with the rows and mean stars that the stored version holds.
    """
    spark = table.spark
    if not table.snapshots():
        pieces = _write(table, 0, review.select(*RAW_REVIEW.fieldNames()).dropDuplicates(["review_id"]), parts)
        count = table.read_pieces(pieces).count()
        table.commit(Snapshot(0, None, pieces, count, 0, count, count, 0))
    updates = valid_updates(lines, REVIEW).withColumn("batch", batch_date(F.col("file_name"))).where("batch is not null")
    last = F.max_by(F.struct(*RAW_REVIEW.fieldNames()), F.struct(*ORDER)).alias("last")
    updates = cut_lineage(updates.groupBy("batch", F.col("review_id").alias("id")).agg(last).select("batch", "last.*"))
    done = {s.batch for s in table.snapshots()}
    latest = max((b for b in done if b), default="")
    coming = sorted({str(r.batch) for r in updates.select("batch").distinct().collect()} - done)
    if coming and coming[0] < latest:
        raise ValueError(f"landing date {coming[0]} comes after {latest} was merged")
    if coming:
        changes = cut_lineage(changes_by_batch(table.read(), updates.where(F.col("batch") >= F.lit(coming[0]).cast("date"))))
        for batch in coming:
            add_version(table, batch, changes.where(F.col("batch") == F.lit(batch).cast("date")), parts)
    table.keep_last(keep)
    report = []
    for made in (versions := table.snapshots()):
        readable, held = made.snapshot >= versions[-1].oldest, (None, None)
        if readable:
            held = table.read(made.snapshot).agg(F.count("*"), F.avg("stars")).first()
        report.append((made.snapshot, made.batch, made.rows_added, made.rows_changed, readable, *held))
    made = spark.createDataFrame(report, "version int, batch_date string, added long, changed long, readable boolean, row_count long, avg_stars double")
    return made.withColumn("batch_date", F.col("batch_date").cast("date"))


def grow_by_year(table: SnapshotTable, review: DataFrame) -> DataFrame:
    """Append the reviews of each calendar year to ``table`` as one batch, those without a day last.

    Years that the table has already are passed over.  Returns for each batch the rows added and held,
    the pieces a reader then opens and all rows written so far, merges included.
    """
    fields = RAW_REVIEW.fieldNames()
    dated = cut_lineage(review.select(*fields).dropDuplicates(["review_id"]).withColumn("year", F.year(day_of("date"))))
    years = [r.year for r in dated.select("year").distinct().orderBy(F.col("year").asc_nulls_last()).collect()]
    for year in years:
        append_batch(table, str(year), dated.where(F.col("year").eqNullSafe(F.lit(year))).select(*fields))
    report = [(s.snapshot + 1, None if s.batch == "None" else int(s.batch), s.rows_added, s.row_count, len(s.pieces), s.rows_written)
              for s in table.snapshots()]
    return table.spark.createDataFrame(report, "batch_no int, year int, rows_added long, row_count long, stored_batches int, rows_written long")


def run_compact_growing_table(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace.fresh(spark)
    return grow_by_year(SnapshotTable(spark, ws.table("reviews"), ws.table("reviews_log"), RAW_REVIEW), read_raw(spark, folder, "review"))
