"""Tables with readable earlier states and tables that grow by batches, against plain Python."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.plans.landing import upsert_reviews
from bizlens.plans.review_store import grow_by_year, keep_review_versions
from bizlens.sources.snapshots import SnapshotTable, append_batch
from bizlens.specs import RAW_REVIEW
from bizlens.workspace import Workspace

ROW = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


def fresh(spark, schema=ROW):
    ws = Workspace.fresh(spark)
    return SnapshotTable(spark, ws.table("rows"), ws.table("log"), schema)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def partitions(table):
    return {r.partition.split("=")[1] for r in table.spark.sql(f"SHOW PARTITIONS {table.name}").collect()}


def test_growing_table_holds_every_batch_once_in_few_pieces(spark):
    table, want = fresh(spark), []
    for n in range(1, 9):
        new = [(n, f"{n}-{i}") for i in range(n % 3 + 1)]
        want += new
        append_batch(table, str(n), spark.createDataFrame(new, ROW))
        if n == 3:
            append_batch(table, str(n), spark.createDataFrame(new, ROW))
        last = table.snapshots()[-1]
        assert rows(table.read()) == sorted(want, key=str)
        assert (last.snapshot, last.row_count, last.rows_added) == (n - 1, len(want), len(new))
        assert len(last.pieces) <= 1 + math.log2(n) and last.rows_written <= len(want) * (1 + math.log2(n))
        assert partitions(table) == set(last.pieces)


def test_batch_without_rows_and_combined_rows(spark):
    table = fresh(spark)
    latest = lambda df: df.groupBy("k").agg(F.max("v").alias("v"))
    append_batch(table, "none", spark.createDataFrame([], ROW), latest)
    assert rows(table.read()) == []
    for n in range(4):
        append_batch(table, str(n), spark.createDataFrame([(1, f"v{n}"), (2, None)], ROW), latest)
    assert rows(table.read()) == [(1, "v3"), (2, None)] and len(table.snapshots()) == 5


def test_append_stopped_before_its_log_row_is_repeated(spark, monkeypatch):
    table = fresh(spark)
    for n in range(3):
        append_batch(table, str(n), spark.createDataFrame([(n, "a")], ROW))

    def stop(self, made):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(SnapshotTable, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            append_batch(table, "3", spark.createDataFrame([(3, "a")], ROW))
    assert rows(table.read()) == [(n, "a") for n in range(3)]
    append_batch(table, "3", spark.createDataFrame([(3, "a")], ROW))
    assert rows(table.read()) == [(n, "a") for n in range(4)]


def test_readers_of_removed_snapshots_fail(spark):
    table = fresh(spark)
    for n in range(4):
        append_batch(table, str(n), spark.createDataFrame([(n, "a")], ROW), keep=4)
    early = table.read(0)
    assert [table.read(n).count() for n in range(4)] == [1, 2, 3, 4]
    table.keep_last(2)
    assert [table.read(n).count() for n in (2, 3)] == [3, 4]
    for gone in (-1, 0, 1, 4):
        with pytest.raises(LookupError):
            table.read(gone)
    with pytest.raises(Exception, match="(?i)not.exist"):
        early.collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reviews_by_year(spark, data_dir, scale):
    review = spark.read.parquet(os.path.join(data_dir, scale, "review.parquet"))
    table = fresh(spark, RAW_REVIEW)
    report = grow_by_year(table, review).orderBy("batch_no").collect()
    want = review.distinct().groupBy(F.expr("year(try_cast(substr(date, 1, 10) as date))").alias("y")).count()
    assert {r.year: r.rows_added for r in report} == {r.y: r["count"] for r in want.collect()}
    held = 0
    for r in report:
        held += r.rows_added
        assert r.row_count == held and r.stored_batches <= 1 + math.log2(r.batch_no)
        assert r.rows_written <= held * (1 + math.log2(r.batch_no))
    assert rows(table.read()) == rows(review.distinct().select(*RAW_REVIEW.fieldNames()))
    assert grow_by_year(table, review).orderBy("batch_no").collect() == report


def landing(edits):
    return [(f"landing/{day}/x/review.json", i, json.dumps(row)) for i, (day, row) in enumerate(edits)]


def test_review_versions(spark):
    # Made-up reviews and edits: one edit changes nothing, one date only repeats what is stored.
    row = lambda r, stars: {"review_id": r, "user_id": "u", "business_id": "b", "stars": stars, "date": None, "text": "t", "useful": 0, "funny": 0, "cool": 0}
    review = spark.createDataFrame([tuple(row(r, s).values()) for r, s in [("a", 1.0), ("a", 1.0), ("b", 2.0), ("c", None)]], RAW_REVIEW)
    edits = [("2021-01-01", row("a", 5.0)), ("2021-01-01", row("b", 2.0)), ("2021-01-01", row("d", 4.0)), ("2021-01-02", row("d", 4.0)),
             ("2021-01-03", row("d", 1.0)), ("2021-01-03", row("d", 3.0)), ("2021-01-03", {"stars": 1})]
    lines = spark.createDataFrame(landing(edits), "file_name string, line_no long, line string")
    table = fresh(spark, RAW_REVIEW)
    first = keep_review_versions(table, review, lines.where("line_no < 4"), parts=3)
    assert [(str(r.batch_date), *r[2:]) for r in first.orderBy("version").collect()] == [
        ("None", 3, 0, False, None, None), ("2021-01-01", 1, 1, True, 4, 11 / 3), ("2021-01-02", 0, 0, True, 4, 11 / 3)]
    again = keep_review_versions(table, review, lines, parts=3).orderBy("version").collect()
    assert [tuple(r)[2:] for r in again] == [(3, 0, False, None, None), (1, 1, False, None, None), (0, 0, True, 4, 11 / 3), (0, 1, True, 4, 10 / 3)]
    assert keep_review_versions(table, review, lines, parts=3).orderBy("version").collect() == again
    assert rows(table.read()) == rows(upsert_reviews(review, lines))
    assert {(r.review_id, r.stars) for r in table.read(2).collect()} == {("a", 5.0), ("b", 2.0), ("c", None), ("d", 4.0)}
    late = spark.createDataFrame(landing([("2020-12-31", row("a", 1.0))]), lines.schema)
    with pytest.raises(ValueError):
        keep_review_versions(table, review, late)


def test_versions_store_only_their_changes(spark):
    """Made-up reviews: 16 dates that each change a few of 1,000 reviews write less than the table once more."""
    row = lambda r, stars: {"review_id": str(r), "user_id": "u", "business_id": "b", "stars": stars, "date": None, "text": "t", "useful": 0, "funny": 0, "cool": 0}
    review = spark.createDataFrame([tuple(row(i, 1.0).values()) for i in range(1_000)], RAW_REVIEW)
    edits = [(f"2021-01-{day:02}", row(37 * i * day % 1_010, float(day))) for day in range(1, 17) for i in range(8)]
    table = fresh(spark, RAW_REVIEW)
    lines = spark.createDataFrame(landing(edits), "file_name string, line_no long, line string")
    keep_review_versions(table, review, lines, keep=9, parts=3)
    assert table.snapshots()[-1].rows_written < 2_000
    for version, days in ((8, 8), (13, 13), (16, 16)):
        assert rows(table.read(version)) == rows(upsert_reviews(review, lines.where(f"line_no < {8 * days}")))
    many = spark.createDataFrame(landing([("2021-02-01", row(i, 9.0)) for i in range(1_005)]), lines.schema)
    keep_review_versions(table, review, many, keep=2, parts=3)
    assert rows(table.read()) == rows(upsert_reviews(review, lines.unionByName(many))) and len(table.snapshots()[-1].pieces) == 3
    assert rows(table.read(16)) == rows(upsert_reviews(review, lines))
