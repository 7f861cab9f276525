"""Approximate and probabilistic text jobs against exact brute-force answers."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest
import regex

from bizlens.plans.text import word_counts_by_stars
from bizlens.plans import ratings, text
from bizlens.sources.raw import read_raw

NOT_WORD = regex.compile(r"[^\p{L}\p{Nd}]+")


def toks(s):
    return [t for t in NOT_WORD.split((s or "").lower()) if t]


def _reviews(spark, folder):
    r = read_raw(spark, folder, "review")
    return r, {x.review_id: x for x in ratings.distinct_reviews(r, "business_id", "user_id", "text").collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_reviewers_within_bound(spark, data_dir, scale):
    r, rows = _reviews(spark, os.path.join(data_dir, scale))
    exact = defaultdict(set)
    for x in rows.values():
        exact[x.business_id]
        if x.user_id is not None:
            exact[x.business_id].add(x.user_id)
    got = {x.business_id: x.approx_reviewers for x in text.approx_distinct_reviewers(r).collect()}
    assert set(got) == set(exact)
    for b, users in exact.items():
        assert abs(got[b] - len(users)) <= max(1, 0.05 * len(users)), b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_bound(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    r, rows = _reviews(spark, folder)
    state = {}
    for b in read_raw(spark, folder, "business").select("business_id", "state").collect():
        state.setdefault(b.business_id, b.state)
    groups = defaultdict(list)
    for x in rows.values():
        groups[state.get(x.business_id)].append(len(toks(x.text)))
    out = {x.state: x for x in text.approx_review_length_quantiles(read_raw(spark, folder, "business"), r).collect()}
    assert set(out) == set(groups)
    for s, words in groups.items():
        words.sort()
        n = len(words)
        assert out[s].reviews == n
        for q, v in ((0.5, out[s].p50_words), (0.9, out[s].p90_words), (0.99, out[s].p99_words)):
            target = math.ceil(q * n)
            ok = [words[k - 1] for k in range(1, n + 1) if abs(k - target) <= 0.01 * n]
            assert v in ok, (s, q, v)


def _near_pairs(rows, threshold=0.8):
    sh = {}
    for rid, x in rows.items():
        t = toks(x.text)
        if len(t) >= 3:
            sh[rid] = {" ".join(t[i:i + 3]) for i in range(len(t) - 2)}
    index = defaultdict(list)
    for rid, s in sh.items():
        for g in s:
            index[g].append(rid)
    seen, out = set(), {}
    for ids in index.values():
        for i in range(len(ids)):
            for j in range(i + 1, len(ids)):
                a, b = sorted((ids[i], ids[j]))
                if (a, b) in seen:
                    continue
                seen.add((a, b))
                jac = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
                if jac >= threshold:
                    out[(a, b)] = jac
    return out


def test_near_duplicates_precise_and_complete(spark):
    # Made-up review texts: near copies, an exact copy under another id, and unrelated text.
    base = "the noodles were rich and the broth was deep with a long slow finish every single time"
    rows = [
        ("r1", base), ("r2", base + " again"), ("r3", base), ("r4", "a completely different review of a taco stand"),
        ("r5", base.replace("deep", "dark")), ("r6", "short"), ("r1", base),
    ]
    df = spark.createDataFrame([(i, "b", "u", 5.0, None, t, 0, 0, 0) for i, t in rows],
                               "review_id string, business_id string, user_id string, stars double, date string, "
                               "text string, useful bigint, funny bigint, cool bigint")
    want = _near_pairs({i: type("R", (), {"text": t}) for i, t in rows})
    got = {(r.review_a, r.review_b): r.jaccard for r in text.near_duplicate_reviews(df).collect()}
    assert got.keys() <= want.keys()
    assert len(got) >= 0.95 * len(want)
    for k, v in got.items():
        assert abs(v - want[k]) < 1e-12
    assert got[("r1", "r3")] == 1.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicates_on_tables(spark, data_dir, scale):
    r, rows = _reviews(spark, os.path.join(data_dir, scale))
    want = _near_pairs(rows)
    got = {(x.review_a, x.review_b): x.jaccard for x in text.near_duplicate_reviews(r).collect()}
    assert got.keys() <= want.keys()
    assert len(got) >= 0.95 * len(want)


def test_stratified_sample_laws(spark, data_dir):
    r = read_raw(spark, os.path.join(data_dir, "sf0.01"), "review")
    a = ratings.stratified_review_sample(r, seed=11).collect()
    b = ratings.stratified_review_sample(r, seed=11).collect()
    assert sorted(a) == sorted(b)
    stars = {x.review_id: x.stars for x in r.select("review_id", "stars").collect()}
    assert len({x.review_id for x in a}) == len(a)
    assert all(stars[x.review_id] == x.stars for x in a)
    sizes = Counter(v for v in {k: s for k, s in stars.items()}.values() if v in (1.0, 2.0, 3.0, 4.0, 5.0))
    kept = Counter(x.stars for x in a)
    for s, n in sizes.items():
        assert abs(kept[s] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_word_counts_keep_no_row_per_review_and_word(spark):
    rows = [("a", 5.0, "Good good food. GOOD"), ("a", 5.0, "Good good food. GOOD"), ("b", 5.0, "food"), ("c", 1.0, "bad, bad food"), ("d", None, "food"), ("e", 1.0, "")]
    counted = word_counts_by_stars(spark.createDataFrame(rows, "review_id string, stars double, text string"))
    assert {tuple(r) for r in counted.collect()} == {(5, "good", 3, 1), (5, "food", 2, 2), (1, "bad", 2, 1), (1, "food", 1, 1)}
    aggregates = [line for line in counted._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert not any("review_id" in line and "term" in line for line in aggregates)


def test_keyword_counts_are_dealt_to_more_tasks_as_reviews_grow(spark, monkeypatch):
    monkeypatch.setattr(text, "REVIEWS_PER_TASK", 1)
    review = spark.createDataFrame([("r1", "x", "warm soup"), ("r2", "x", "warm tea"), ("r3", "y", "warm bread"), ("r3", "y", "warm bread")],
                                   "review_id string, business_id string, text string")
    found = text.business_keywords_tfidf(review)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [review_id" in plan and "], 5" in plan
    assert [(r.business_id, r["rank"], r.term, round(r.score, 6)) for r in found.orderBy("business_id", "rank").collect()] == [
        ("x", 1, "soup", round(math.log(2) / 4, 6)), ("x", 2, "tea", round(math.log(2) / 4, 6)), ("y", 1, "bread", round(math.log(2) / 2, 6))]


def test_keyword_counts_are_made_and_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(text, "REVIEWS_PER_TASK", 2)
    # Made-up reviews: a copy, reviews of no business, and texts without words.
    rows = [("r1", "x", "Warm soup, warm tea"), ("r1", "x", "Warm soup, warm tea"), ("r2", "x", "soup"), ("r3", "y", "warm bread"), ("r4", None, "bread cake"),
            ("r5", None, "cake"), ("r6", "z", "?!"), ("r7", "w", None)]
    found = text.business_keywords_tfidf(spark.createDataFrame(rows, "review_id string, business_id string, text string").repartition(2))
    got = {(r.business_id, r["rank"], r.term, round(r.score, 9)) for r in found.collect()}
    score = lambda occ, length, df: round(occ / length * math.log(3 / df), 9)
    assert got == {("x", 1, "soup", score(2, 5, 1)), ("x", 2, "tea", score(1, 5, 1)), ("x", 3, "warm", score(2, 5, 2)),
                   ("y", 1, "bread", score(1, 2, 2)), ("y", 2, "warm", score(1, 2, 2))}
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in final.splitlines() if re.search(r"Exchange hashpartitioning\(business_id#\d+, term#\d+", line)]
    assert len([line for line in shuffles if "ReusedExchange" not in line]) == 1
