"""Fair ratings against the exact solution of their linear system."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from bizlens.ml.fair_ratings import fair_business_ratings
from bizlens.specs import RAW_REVIEW


def exact(rows, pull=5.0):
    rated = [(b, u, s) for _, b, u, s in set(rows) if s is not None and 1 <= s <= 5]
    mean = np.mean([s for _, _, s in rated])
    at = {key: i for i, key in enumerate(sorted({("b", b) for b, _, _ in rated} | {("u", u) for _, u, _ in rated}))}
    left, right, stars = np.eye(len(at)) * pull, np.zeros(len(at)), defaultdict(list)
    for b, u, s in rated:
        i, j = at["b", b], at["u", u]
        left[i, i] += 1
        left[j, j] += 1
        left[i, j] += 1
        left[j, i] += 1
        right[[i, j]] += s - mean
        stars[b].append(s)
    found = np.linalg.solve(left, right)
    return {b: (len(x), np.mean(x), mean + found[at["b", b]]) for b, x in stars.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_exact_solution(spark, data_dir, scale):
    review = spark.read.parquet(os.path.join(data_dir, scale, "review.parquet"))
    want = exact([tuple(r) for r in review.select("review_id", "business_id", "user_id", "stars").collect()])
    found = {r.business_id: tuple(r)[1:] for r in fair_business_ratings(review).collect()}
    assert found.keys() == want.keys()
    for b, (n, avg, fair) in found.items():
        assert n == want[b][0] and abs(avg - want[b][1]) < 1e-9 and abs(fair - want[b][2]) < 1e-4


def test_equal_stars_and_no_stars(spark):
    row = lambda r, b, u, s: (r, u, b, s, None, "t", 0, 0, 0)
    rows = [row("1", "a", "u", 4.0), row("2", "a", "v", 4.0), row("2", "a", "v", 4.0), row("3", "b", "u", 4.0), row("4", "c", "u", None), row("5", "c", "u", float("nan")), row("6", "c", "u", 0.0)]
    found = fair_business_ratings(spark.createDataFrame(rows, RAW_REVIEW)).orderBy("business_id").collect()
    assert [tuple(r) for r in found] == [("a", 2, 4.0, 4.0), ("b", 1, 4.0, 4.0)]
    assert fair_business_ratings(spark.createDataFrame(rows[4:], RAW_REVIEW)).collect() == []
