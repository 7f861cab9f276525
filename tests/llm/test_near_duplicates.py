"""The near-duplicate join against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import pytest

from bizlens.llm import near_duplicates
from bizlens.llm.rows import NO_KEY

from . import made


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(NO_KEY if i is None else i, shingles(text)) for i, text, *_ in rows]
    parent, links = list(range(len(sets))), [0] * len(sets)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (a, (_, x)), (b, (_, y)) in itertools.combinations(enumerate(sets), 2):
        if x and 5 * len(x & y) >= 4 * len(x | y):
            links[a] += 1
            links[b] += 1
            parent[root(b)] = root(a)
    least = {}
    for i, (key, _) in enumerate(sets):
        least[root(i)] = min(key, least.get(root(i), key))
    return sorted((key, least[root(i)], links[i]) for i, (key, _) in enumerate(sets))


def edited(seed, edits):
    own = random.Random(edits)
    words = made.text(seed, 20).split()
    for _ in range(edits):
        words[own.randrange(len(words))] = f"new{own.random()}"
    return " ".join(words)


ROWS = [
    *made.ODD, *((100 + i, made.text(i), "en", "a") for i in range(20)), *((200 + i, edited(1, i % 9), "en", "a") for i in range(60)),
    *((300 + i, edited(2, i), "en", "b") for i in range(30)), (400, "four words are few", "en", "a"), (401, "Four words  are FEW", "en", "a")]


def test_classes_and_links_match_all_pairs(spark):
    found = near_duplicates.find_classes(made.documents(spark, ROWS)).collect()
    assert sorted((r.key, r.class_id, r.links) for r in found) == brute_force(ROWS)


def test_blocks_of_a_large_group_give_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    found = near_duplicates.find_classes(made.documents(spark, ROWS)).collect()
    assert sorted((r.key, r.class_id, r.links) for r in found) == brute_force(ROWS)


def test_one_row_of_each_class_stays(spark):
    docs = made.documents(spark, ROWS)
    kept = near_duplicates.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    without_words = {i for i, text, *_ in ROWS if not shingles(text)}
    want = {cls for _, cls, _ in brute_force(ROWS)} | without_words
    assert sorted(NO_KEY if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted(want)


def test_empty_table(spark):
    assert near_duplicates.find_classes(made.documents(spark, [])).count() == 0


def test_prefix_depth_follows_the_target_recall():
    assert near_duplicates.shortest_prefix(0.8, 0.999) == 5
    assert near_duplicates.shortest_prefix(0.8, 0.9) > 5
    assert near_duplicates.shortest_prefix(0.5, 0.999) < 5


@pytest.mark.parametrize("edits", [0, 3])
def test_signatures_of_similar_texts_agree_mostly(edits):
    import numpy as np

    sets = [near_duplicates.shingles(np.array([hash(w) & 0xFFFFFFFFFFFF for w in edited(5, n).split()])) for n in (0, edits)]
    a, b = (np.frombuffer(near_duplicates.signature(x)[0], np.uint16) for x in sets)
    assert (a == b).mean() > 0.7
