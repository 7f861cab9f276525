"""Source targets and the taken words of a mix."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from bizlens.llm import mixing

from . import made


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, and share again what is above a cap, until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = {}
    while True:
        rest = [s for s in order if s not in full]
        left = sum(sizes.values()) - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if share[s] > most * sizes[s]]
        if not above:
            return full | share
        full |= {s: most * sizes[s] for s in above}


ROWS = [*made.ODD, *((100 + i, made.text(i, 1 + i % 9), "en", f"s{i % 5}" if i % 11 else "tiny" if i % 2 else None) for i in range(600))]


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_targets_and_taken_words(spark):
    rows = mixing.mix(made.documents(spark, ROWS)).collect()
    assert len(rows) == len(ROWS)
    sizes, taken, largest = defaultdict(int), Counter(), Counter()
    for _, text, _, source in ROWS:
        sizes[source] += size(text)
        largest[source] = max(largest[source], size(text))
    want = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for source in sizes:
        assert abs(taken[source] - want[source]) <= largest[source] / 2 + 1


def test_reruns_agree_whatever_the_partitions(spark):
    docs = made.documents(spark, ROWS)
    first, second = (sorted(map(str, mixing.mix(d).select("key", "size", "copies").collect())) for d in (docs, docs.repartition(7)))
    assert first == second


def test_rows_are_repeated_as_often_as_taken(spark):
    docs = made.documents(spark, ROWS)
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    want = Counter({r.key: r.copies for r in mixing.mix(docs).where("copies > 0 and key > 99").collect()})
    assert Counter(r.doc_id for r in mixed.where("doc_id > 99").collect()) == want


def test_nothing_to_mix(spark):
    assert mixing.mix(made.documents(spark, [])).count() == 0
    assert [r.copies for r in mixing.mix(made.documents(spark, [(1, None, None, None), (2, "", None, "a")])).collect()] == [0, 0]
