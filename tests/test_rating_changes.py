"""What landing batches change in businesses' ratings, against replaying every batch."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from bizlens.plans.rating_changes import batch_rating_changes

REVIEW = "review_id string, user_id string, business_id string, stars double, date string, text string, useful long, funny long, cool long"


def replay(reviews, lines):
    stored = {r: (b, s) for r, b, s in reviews}
    batches = defaultdict(dict)
    for file_name, _, line in sorted(lines):
        try:
            row = json.loads(line)
        except ValueError:
            continue
        if file_name.endswith("/review.json") and isinstance(row, dict) and isinstance(row.get("review_id"), str):
            stars = row.get("stars")
            batches[file_name.split("/")[1]][row["review_id"]] = (row.get("business_id"), stars if isinstance(stars, (int, float)) else None)

    def ratings():
        found = defaultdict(list)
        for b, s in stored.values():
            found[b].append(s)
        return {b: (len(x), math.fsum(rated) / len(rated) if (rated := [s for s in x if s is not None]) else None) for b, x in found.items()}

    rows = {}
    for day in sorted(batches):
        before = ratings()
        stored.update(batches[day])
        after = ratings()
        for b in before.keys() | after.keys():
            (n, x), (m, y) = before.get(b, (0, None)), after.get(b, (0, None))
            if b is not None and (n != m or (x is None) != (y is None) or x is not None and abs(x - y) > 1e-9):
                rows[day, b] = n, m, x, y
    return rows


def check(found, want):
    rows = {(str(r.batch_date), r.business_id): tuple(r)[2:] for r in found.collect()}
    assert rows.keys() == want.keys()
    for key, row in rows.items():
        assert row[:2] == want[key][:2]
        assert all(a == b or abs(a - b) < 1e-9 for a, b in zip(row[2:], want[key][2:], strict=True))


def test_against_replayed_batches(spark, sf001):
    review = spark.read.parquet(os.path.join(sf001, "review.parquet"))
    lines = spark.read.parquet(os.path.join(sf001, "landing_lines.parquet")).where(F.col("file_name").endswith("/review.json"))
    want = replay([tuple(r) for r in review.select("review_id", "business_id", "stars").collect()], [tuple(r) for r in lines.select("file_name", "line_no", "line").collect()])
    assert len({day for day, _ in want}) > 1
    check(batch_rating_changes(review, lines), want)


def test_moved_reviews_and_edits_without_effect(spark):
    # Made-up reviews: one moves to another business, one is edited back and forth, one loses its stars.
    stored = [("r1", "u", "b1", 4.0, None, "t", 0, 0, 0), ("r1", "u", "b1", 4.0, None, "t", 0, 0, 0), ("r2", "u", "b1", 2.0, None, "t", 0, 0, 0), ("r3", "u", "b3", 5.0, None, "t", 0, 0, 0)]
    edits = [("2021-01-01", {"review_id": "r1", "business_id": "b2", "stars": 4}), ("2021-01-01", {"review_id": "r2", "business_id": "b1", "stars": 2}),
             ("2021-01-02", {"review_id": "r3", "business_id": "b3"}), ("2021-01-02", {"review_id": "r2", "stars": 2}),
             ("2021-01-03", {"review_id": "r3", "business_id": "b3", "stars": 1}), ("2021-01-03", {"review_id": "r3", "business_id": "b3"}), ("2021-01-03", {"review_id": "new", "business_id": "b2", "stars": 4})]
    lines = [(f"landing/{day}/x/review.json", i, json.dumps(row)) for i, (day, row) in enumerate(edits)]
    found = batch_rating_changes(spark.createDataFrame(stored, REVIEW), spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    want = replay([(r[0], r[2], r[3]) for r in stored], lines)
    assert set(want) == {("2021-01-01", "b1"), ("2021-01-01", "b2"), ("2021-01-02", "b1"), ("2021-01-02", "b3"), ("2021-01-03", "b2")}
    check(found, want)
