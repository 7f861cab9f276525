"""Best others by shared partners: against counting every pair, with one block and with many."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from bizlens.operators import shared


def links_of(seed: int, items: int, partners: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    # Partner 0 has every item.
    return {(rng.randrange(items), rng.randrange(partners)) for _ in range(6 * items)} | {(i, 0) for i in range(items)}


def expected(links: set[tuple[int, int]], k: int, least: int, friends: bool) -> set[tuple]:
    of = defaultdict(set)
    for item, partner in links:
        of[item].add(partner)
    rows = set()
    for a in of:
        near = []
        for b in of:
            n = len(of[a] & of[b])
            if a != b and n >= least and not (friends and b in of[a]):
                near.append((-(float(n) if friends else n / len(of[a] | of[b])), b, n))
        rows |= {(a, rank, b, n, -score) for rank, (score, b, n) in enumerate(sorted(near)[:k], 1)}
    return rows


@pytest.mark.parametrize("pairs", [50, 10_000_000])
def test_best_by_shared_partners(spark, monkeypatch, pairs):
    monkeypatch.setattr(shared, "FEW_PAIRS", pairs)
    links = links_of(1, 70, 30)
    found = shared.best_by_shared_partners(spark.createDataFrame(sorted(links), "item int, partner int"), 4, 2)
    assert {tuple(r) for r in found.collect()} == expected(links, 4, 2, False)
    graph = {(a, b) for x, y in links_of(2, 60, 60) if x != y for a, b in ((x, y), (y, x))}
    found = shared.best_by_shared_partners(spark.createDataFrame(sorted(graph), "item int, partner int"), 5, 2, friends=True)
    assert {tuple(r) for r in found.collect()} == expected(graph, 5, 2, True)


def test_no_links(spark):
    none = spark.createDataFrame([], "item int, partner int")
    assert shared.best_by_shared_partners(none, 5, 2).isEmpty()
    assert shared.best_by_shared_partners(none, 5, 2, friends=True).isEmpty()


def test_numbers_follow_code_points(spark):
    ids = ["b", "a", "Z", "é", "\U0001F600", "a", "-", "_"]
    numbered = shared.number_ids(spark.createDataFrame([(x,) for x in ids], "id string"))
    assert {r.id: r.number for r in numbered.collect()} == {x: i for i, x in enumerate(sorted(set(ids)))}
