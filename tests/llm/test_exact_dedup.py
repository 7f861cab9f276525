"""Exact deduplication against a plain grouping in Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from bizlens.llm import exact_dedup
from bizlens.llm.rows import NO_KEY

from . import made


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[fold(text)].append(NO_KEY if i is None else i)
    return groups


ROWS = [*made.ODD, *((i, made.text(i % 7), "en", "a") for i in range(40)), (60, "ÄB", "de", "a"), (61, "Äb", "de", "a"), (62, "äb", "de", "a")]


def test_groups_match_a_plain_grouping(spark):
    found = exact_dedup.find_copies(made.documents(spark, ROWS)).collect()
    want = expected(ROWS)
    assert sum(r.rows for r in found) == len(ROWS)
    assert len({r.digest for r in found}) == len(want)
    got = defaultdict(list)
    for r in found:
        got[r.digest] += [r.key] * r.rows
        assert r.copies == len(want[next(t for t, keys in want.items() if r.key in keys and max(keys) == r.winner)])
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_kept_rows_have_all_columns_and_each_text_once(spark):
    docs = made.documents(spark, ROWS)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    want = expected(ROWS)
    assert sorted(NO_KEY if r.doc_id is None else r.doc_id for r in rows) == sorted(max(keys) for keys in want.values())
    assert len({fold(r.text) for r in rows}) == len(rows) == len(want)


def test_empty_table(spark):
    docs = made.documents(spark, [])
    assert exact_dedup.find_copies(docs).count() == 0
    assert exact_dedup.drop_copies(docs).columns == docs.columns


def test_perfect_hash_gives_each_digest_a_slot_and_rejects_others():
    random = np.random.default_rng(0)
    for size in (1, 2, 5, 3_000):
        digests = random.integers(0, 256, (size, 32), np.uint8)
        displacements, slots = exact_dedup.build_perfect_hash(digests)
        assert sorted(slots) == list(range(size))
        assert (exact_dedup.find_slots(digests, displacements, size) == slots).all()
        table = np.empty_like(digests)
        table[slots] = digests
        others = random.integers(0, 256, (500, 32), np.uint8)
        assert not (table[exact_dedup.find_slots(others, displacements, size)] == others).all(1).any()


def test_index_is_used_again_for_a_later_batch(spark):
    copies = lambda rows: exact_dedup.group_copies(exact_dedup.count_copies(made.documents(spark, rows)))
    index = exact_dedup.build_index(copies([(1, "one", "en", "a"), (2, "two", "en", "a")]), 3)
    found = exact_dedup.look_up(copies([(9, "TWO", "en", "a"), (10, "three", "en", "a")]), index, 3).collect()
    assert sorted((r.winner, r.copies) for r in found) == [(1, 1), (9, 2), (10, 1)]
