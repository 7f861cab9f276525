"""Friend-graph algorithms against brute-force versions on the test tables and
on small graphs built here."""

from __future__ import annotations

import numpy as np
import pytest

from bizlens.plans import friends


def _graph(spark, folder):
    from bizlens.sources.raw import read_raw

    users = read_raw(spark, folder, "users")
    ids = sorted(r.id for r in friends.vertices(users).collect())
    edges = [(r.a, r.b) for r in friends.graph_edges(users).collect()]
    directed = [(r.src, r.dst) for r in friends.listings(users).collect()]
    return users, ids, edges, directed


def _components(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_dir, scale):
    import os

    users, ids, edges, _ = _graph(spark, os.path.join(data_dir, scale))
    want = _components(ids, edges)
    got = {r.user_id: (r.component_id, r.component_size) for r in friends.friend_components(users).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # A path graph needs many label-propagation rounds; star contraction needs few.
    n = 200
    rows = [(f"u{i:03d}", f"u{i + 1:03d}" if i + 1 < n else None) for i in range(n)]
    users = spark.createDataFrame(rows, "user_id string, friends string")
    got = {r.user_id: (r.component_id, r.component_size) for r in friends.friend_components(users).collect()}
    assert set(got.values()) == {("u000", n)}


@pytest.mark.parametrize("few", [0, friends.FEW_EDGES])
def test_components_of_few_edges_stay_in_one_task(spark, monkeypatch, few):
    """A made-up chain and star: both ways of joining edges agree, and few edges aren't dealt to many tasks again."""
    monkeypatch.setattr(friends, "FEW_EDGES", few)
    cut, partitions = friends.cut_lineage, []

    def watched(rows):
        partitions.append(rows.rdd.getNumPartitions())
        return cut(rows)

    monkeypatch.setattr(friends, "cut_lineage", watched)
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 1_500)]
    ids = [i for i in range(1_700) if i < 31 or i >= 100]
    found = friends.connected_components(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "a long, b long").repartition(20))
    assert {r.id: r.component_id for r in found.collect()} == {i: least for i, (least, _) in _components(ids, edges).items()}
    assert not few or set(partitions[1:]) == {1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pagerank_matches_exact_solution(spark, data_dir, scale):
    import os

    users, ids, _, directed = _graph(spark, os.path.join(data_dir, scale))
    idx = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    out = {}
    for s, d in directed:
        if d in idx:
            out.setdefault(s, []).append(d)
    m = np.zeros((n, n))
    for s, ds in out.items():
        for d in ds:
            m[idx[d], idx[s]] += 1.0 / len(ds)
    dangling = np.array([0.0 if u in out else 1.0 for u in ids])
    g = 0.85 * (m + np.outer(np.ones(n), dangling) / n) + 0.15 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n), np.full(n, 0.15 / n))
    r = r / r.sum()
    assert np.allclose(g @ r, r)
    got = {row.user_id: row.rank for row in friends.friend_pagerank(users).collect()}
    for u, i in idx.items():
        assert abs(got[u] - r[i]) <= 1e-4 * r[i], u
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_friend_lists_ignore_self_none_and_repeats(spark):
    # Made-up ids for the test.
    rows = [("a", "b, b, a, None, ,c"), ("b", "a"), ("c", None), ("a", "b, b, a, None, ,c")]
    users = spark.createDataFrame(rows, "user_id string, friends string")
    got = sorted(tuple(r) for r in friends.friend_edges(users).collect())
    assert got == [("a", "b", True, True), ("a", "c", False, True)]
