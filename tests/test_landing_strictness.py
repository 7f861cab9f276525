"""Landing lines that look almost right, and reruns after files change.

All lines here are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bizlens.plans import landing as L
from bizlens.sources.landing import read_lines
from bizlens.specs import ENTITIES, REVIEW
from bizlens.workspace import Workspace


def write(root, path, text):
    path = os.path.join(root, "landing", path)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


GOOD = '{"review_id": "r1", "stars": 4}'
LINES = [
    GOOD, '{"review_id": "r2"} trailing', '{"review_id": "r3"}{"review_id": "r4"}', '{"review_id": "r5"}, {"review_id": "r6"}',
    '{"review_id": "r7", "stars": "NaN", "useful": "3", "text": 5}', "bad\rline", ' {"review_id": "r8"} ', '["r9"]', '{"review_id": "r10", "stars": 1.5}\r']


def test_one_object_a_line_with_values_of_the_right_kind(spark, scratch):
    write(scratch, "2021-01-01/a/review.json", "\n".join(LINES) + "\n")
    lines = read_lines(spark, scratch)
    assert [r.line for r in lines.orderBy("line_no").collect()] == LINES
    found = {r.line_no: r for r in L.parse_landing_reviews(lines).collect()}
    assert {n for n, r in found.items() if r.corrupt_record is None} == {1, 5, 7, 9}
    assert (found[5].stars, found[5].useful, found[5].text) == (None, None, None)
    assert (found[1].stars, found[9].stars) == (4.0, 1.5)
    reasons = {r.line_no: r.reason for r in L.quarantine_lines(lines).collect()}
    assert reasons == dict.fromkeys((2, 3, 4, 6, 8), "malformed")


def test_quarantine_job_loads_only_good_lines(spark, scratch):
    write(scratch, "2021-01-01/a/review.json", "\n".join(LINES) + "\n")
    ws = Workspace.fresh(spark)
    assert L.quarantine_job(spark, scratch, ws.table).count() == 5
    assert sorted(r.review_id for r in spark.table(ws.table(REVIEW.table)).collect()) == ["r1", "r10", "r7", "r8"]
    assert all(spark.catalog.tableExists(ws.table(name)) for name in ENTITIES)


def test_a_corrected_file_leaves_no_old_rows(spark, scratch):
    ws = Workspace.fresh(spark)
    for text, bad, tips in (("oops\n" + '{"user_id": "u", "business_id": "b"}\n', 1, 1), ("\n", 1, 0), ("", 0, 0)):
        write(scratch, "2021-01-01/o'hara/tip.json", text)
        write(scratch, "2021-01-01/a/tip.json", '{"user_id": "v", "business_id": "b"}\n')
        lines = read_lines(spark, scratch)
        if text:
            L.save_quarantine(lines, ws.table("quarantine"))
            assert spark.table(ws.table("quarantine")).count() == bad
            L.create_tip_store(spark, spark.createDataFrame([], ENTITIES["tip"].raw_schema), ws.table("tip"))
            assert L.append_tips_job(spark, scratch, ws.table("tip")).count() == tips + 1


def test_tables_that_no_file_fills_become_empty(spark, scratch):
    ws = Workspace.fresh(spark)
    write(scratch, "2021-01-01/a/photo.json", '{"photo_id": "p", "business_id": "b"}\n')
    L.ingest_landing_folder(spark, scratch, ws.table)
    assert spark.table(ws.table("photo")).count() == 1
    os.rename(os.path.join(scratch, "landing"), os.path.join(scratch, "earlier"))
    write(scratch, "2021-01-02/a/review.json", GOOD + "\n")
    L.ingest_landing_folder(spark, scratch, ws.table)
    assert (spark.table(ws.table("photo")).count(), spark.table(ws.table("review")).count()) == (0, 1)


def test_a_failing_report_does_not_stop_the_others(spark, scratch):
    ws = Workspace.fresh(spark)
    write(scratch, "2021-01-01/a/review.json", GOOD + "\n")
    L.ingest_landing_folder(spark, scratch, ws.table)
    reports = {"broken": lambda t: t["review"].select("no_such_column"), "ids": lambda t: t["review"].select(F.upper("review_id").alias("id"))}
    assert [tuple(r) for r in L.run_reports(spark, ws.table, reports).collect()] == [("broken", "failed", None), ("ids", "ok", 1)]


@pytest.mark.parametrize("step", [1, 1_000])
def test_ledger_counts(spark, scratch, step):
    ws = Workspace.fresh(spark)
    from bizlens.plans.loaders import load_entity
    from bizlens.sources.tables import create_table

    create_table(spark, ws.table("review"), REVIEW.raw_schema, "reviews")
    for name in ("business", "users"):
        load_entity(spark.createDataFrame([], ENTITIES[name].raw_schema), ENTITIES[name], ws.table(name))
    L.create_tip_store(spark, spark.createDataFrame([], ENTITIES["tip"].raw_schema), ws.table("tip"))
    write(scratch, "2021-01-01/a/review.json", "\n".join(LINES) + "\n")
    write(scratch, "2021-01-01/a/user.json", '{"user_id": "u1", "name": "Ann", "review_count": 3}\n{"user_id": "u1", "name": "Anna", "review_count": 4}\n{"name": "x"}\n')
    write(scratch, "2021-01-01/a/notes.json", "text\n")
    ledger = L.resume_landing_ingest(spark, scratch, ws.table, ws.path("v"), files_per_step=step)
    assert {(r.file_name.rsplit("/", 1)[-1], r.target_table, r.lines_applied, r.lines_quarantined) for r in ledger.collect()} == {
        ("review.json", "review", 4, 5), ("user.json", "users", 2, 1), ("notes.json", None, 0, 0)}
    assert [(r.user_id, r.name, r.review_count) for r in spark.table(ws.table("users")).collect()] == [("u1", "Anna", 4)]
