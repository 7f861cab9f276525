"""Landing-folder jobs on small folders the tests write themselves."""

from __future__ import annotations

import json
import os

from bizlens.plans import landing as L
from bizlens.plans.loaders import typed_business
from bizlens.sources.landing import landing_manifest, read_lines
from bizlens.specs import RAW_BUSINESS


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + "\n")


def _biz(bid, name, stars=4.0, **extra):
    rec = {"business_id": bid, "name": name, "city": "Northby", "state": "S1", "stars": stars,
           "review_count": 3, "is_open": 1, "categories": "Cafes"}
    rec.update(extra)
    return json.dumps(rec)


def test_manifest_and_line_numbers(spark, scratch):
    # Made-up landing files, including names the ingest must not list.
    _write(scratch, "landing/2021-01-01/s/review.json", ['{"review_id": "r1"}', "", '{"review_id": "r2"}'])
    _write(scratch, "landing/2021-01-01/s/review.json.bak", ['{"review_id": "x"}'])
    _write(scratch, "landing/2021-01-01/s/Tip.JSON", ['{"user_id": "u"}'])
    _write(scratch, "landing/2021-01-01/s/notes.txt", ["hello"])
    _write(scratch, "landing/2021-01-01/s/deeper/tip.json", ['{"user_id": "u"}'])
    m = {r.path: (r.name, r.stem, r.length) for r in landing_manifest(spark, scratch).collect()}
    assert m == {
        "landing/2021-01-01/s/review.json": ("review.json", "review", 41),
        "landing/2021-01-01/s/review.json.bak": ("review.json.bak", "review.json", 19),
    }
    lines = sorted(tuple(r) for r in read_lines(spark, scratch).collect())
    assert [(r[1], r[2]) for r in lines if r[0].endswith("review.json")] == [
        (1, '{"review_id": "r1"}'), (2, ""), (3, '{"review_id": "r2"}')]


def test_infer_schemas_kinds(spark, scratch):
    # Made-up lines mixing number forms, kinds, nulls and a broken line.
    _write(scratch, "landing/2021-01-01/s/review.json", [
        '{"a": 4, "b": 4.0, "c": "x", "d": null, "e": true, "f": {"k": 1}, "g": [1], "h": 1}',
        '{"a": 5, "b": 4, "c": 3, "d": null, "e": false, "f": {}, "g": [], "h": 1e3}',
        '{"a": 6',
        "   ",
    ])
    got = {(r.field): (r.json_type, r.lines) for r in L.infer_landing_schemas(read_lines(spark, scratch)).collect()}
    assert got == {
        "a": ("integer", 2), "b": ("number", 2), "c": ("string", 2), "d": ("null", 2), "e": ("boolean", 2),
        "f": ("object", 2), "g": ("array", 2), "h": ("number", 2), "_corrupt_record": ("string", 1),
    }


def test_upsert_businesses_last_line_wins(spark, scratch):
    # Made-up feed: two batches, an edit of b1 in each, a new b3, a bad line and a line without an id.
    _write(scratch, "landing/2021-01-01/s/business.json", [
        _biz("b1", "First", hours={"Monday": "8:0-17:0"}), '{"business_id" = "b9"}', '{"name": "no id"}'])
    _write(scratch, "landing/2021-02-01/s/business.json", [
        _biz("b1", "Second", attributes={"WiFi": "u'free'", "Unknown": "x"}), _biz("b3", "New", stars=5)])
    base = spark.createDataFrame(
        [("b1", "Old", None, "Northby", "S1", None, 1.0, 2.0, 3.0, 9, 1, None, "X", None),
         ("b2", "Kept", None, "Eastwick", "S2", None, None, None, 2.5, 4, 0, None, None, None)] * 2,
        RAW_BUSINESS)
    out = {r.business_id: r for r in L.upsert_businesses(typed_business(base), read_lines(spark, scratch)).collect()}
    assert sorted(out) == ["b1", "b2", "b3"]
    assert out["b1"].name == "Second" and out["b1"].WiFi == "u'free'" and out["b1"].Monday is None
    assert out["b2"].name == "Kept" and out["b3"].stars == 5


def test_history_versions(spark, scratch):
    # Made-up feed: an unchanged update, a change, two lines on one day, and an id only in the feed.
    _write(scratch, "landing/2021-01-01/s/business.json", [_biz("b1", "Old"), _biz("b2", "Fresh")])
    _write(scratch, "landing/2021-02-01/s/business.json", [_biz("b1", "Mid"), _biz("b1", "New")])
    base = spark.createDataFrame([("b1", "Old", None, "Northby", "S1", None, None, None, 4.0, 3, 1, None, "Cafes", None)],
                                 RAW_BUSINESS)
    rows = L.business_history(base, read_lines(spark, scratch)).orderBy("business_id", "version").collect()
    got = [(r.business_id, r.version, str(r.valid_from), str(r.valid_to), r.is_current, r.name) for r in rows]
    assert got == [
        ("b1", 1, "None", "2021-02-01", False, "Old"),
        ("b1", 2, "2021-02-01", "None", True, "New"),
        ("b2", 1, "2021-01-01", "None", True, "Fresh"),
    ]


def test_quarantine_reasons(spark, scratch):
    # Made-up lines, one per reason, plus a good one.
    _write(scratch, "landing/2021-01-01/s/tip.jsonl", [
        '{"user_id": "u", "business_id": "b"}', "", " \t", '{"user_id": "u"', '{"user_id": 5, "business_id": "b"}',
        '[1, 2]'])
    got = sorted((r.line_no, r.reason) for r in L.quarantine_lines(read_lines(spark, scratch)).collect())
    assert got == [(2, "blank"), (3, "blank"), (4, "malformed"), (5, "missing_key"), (6, "malformed")]


def test_parse_reviews_wrong_kinds(spark, scratch):
    # Made-up review lines with kinds that do not fit the schema.
    _write(scratch, "landing/2021-01-01/s/review.json", [
        '{"review_id": "r1", "stars": "4", "useful": 2.5, "cool": 3, "text": "  keep  ", "source_app": "x"}',
        '{"review_id": 7, "stars": 4, "funny": 4.0}',
        'not json'])
    rows = {r.line_no: r for r in L.parse_landing_reviews(read_lines(spark, scratch)).collect()}
    assert rows[1].stars is None and rows[1].useful is None and rows[1].cool == 3 and rows[1].text == "  keep  "
    assert rows[1].corrupt_record is None
    assert rows[2].review_id is None and rows[2].stars == 4.0 and rows[2].funny is None
    assert rows[3].corrupt_record == "not json" and rows[3].review_id is None


def test_history_job_rerun_changes_nothing(spark, scratch):
    from bizlens.workspace import Workspace

    # Made-up feed with one change.
    _write(scratch, "landing/2021-01-01/s/business.json", [_biz("b1", "New")])
    base = spark.createDataFrame([("b1", "Old", None, "Northby", "S1", None, None, None, 4.0, 3, 1, None, "Cafes", None)],
                                 RAW_BUSINESS)
    ws = Workspace.fresh(spark)
    first = sorted(map(tuple, L.business_history_job(spark, scratch, base, ws.table("h"), ws.path("v")).collect()))
    second = sorted(map(tuple, L.business_history_job(spark, scratch, base, ws.table("h"), ws.path("v")).collect()))
    assert first == second and len(first) == 2


def test_ingest_of_an_empty_folder(spark, scratch):
    from bizlens.workspace import Workspace

    ws = Workspace.fresh(spark)
    report = L.ingest_landing_folder(spark, scratch, ws.table)
    assert report.count() == 0
    for t in ("business", "users", "review", "tip", "photo", "checkin"):
        assert spark.table(ws.table(t)).count() == 0
    assert L.ingest_landing_folder(spark, scratch, ws.table).count() == 0


def test_hours_changes_per_batch(spark, scratch):
    # Made-up feed: Monday changes in the first batch, nothing in the second, and a feed-only id.
    _write(scratch, "landing/2021-01-01/s/business.json", [
        _biz("b1", "Old", hours={"Monday": "9:0-17:0", "Tuesday": "9:0-17:0"}),
        _biz("b2", "Fresh", hours={"Monday": "8:0-9:0"})])
    _write(scratch, "landing/2021-02-01/s/business.json", [
        _biz("b1", "Old", hours={"Monday": "9:0-17:0", "Tuesday": "9:0-17:0"}), "not json"])
    base = spark.createDataFrame(
        [("b1", "Old", None, "Northby", "S1", None, None, None, 4.0, 3, 1, None, "Cafes",
          ("8:0-17:0", "9:0-17:0", None, None, None, None, None))], RAW_BUSINESS)
    got = [(r.business_id, str(r.batch_date), r.day, r.old_hours, r.new_hours)
           for r in L.hours_change_history(base, read_lines(spark, scratch)).collect()]
    assert got == [("b1", "2021-01-01", "Monday", "8:0-17:0", "9:0-17:0")]


def test_review_edit_log(spark, scratch):
    # Made-up edits: two edits of r1 (the later wins), an edit of an unknown id, a broken line.
    _write(scratch, "landing/2021-01-01/s/review.json", [
        '{"review_id": "r1", "stars": 2.0, "text": "meh"}', '{"review_id": "r9", "stars": 5.0, "text": "new"}'])
    _write(scratch, "landing/2021-02-01/s/review.json", ['{"review_id": "r1", "stars": 5.0, "text": "great now"}', "{oops"])
    stored = spark.createDataFrame([("r1", 3.0, "fine"), ("r1", 3.0, "fine"), ("r2", 4.0, "good")],
                                   "review_id string, stars double, text string")
    rows = [tuple(r) for r in L.review_edit_log(stored, read_lines(spark, scratch)).collect()]
    assert rows == [("r1", 3.0, 5.0, 2.0, 4, 9, 2)]
