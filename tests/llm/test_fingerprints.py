"""Multiset fingerprints: equality, order, insertion, deletion and likeness."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bizlens.llm import fingerprints as fp

from . import made


def test_equal_texts_and_order(spark):
    lines = [made.sentence(random.Random(i)) + "\n" for i in range(30)]
    rows = [(1, "".join(lines), "en", "a"), (2, "".join(reversed(lines)), "en", "a"), (3, "".join(lines[:20]), "en", "a"), (4, "".join(lines[20:]), "en", "a"),
            (5, "".join(lines[:22]) + made.text(77), "en", "a"), (6, made.text(78, 30), "en", "a"), *((i, t, *x) for i, t, *x in made.ODD if i != 55)]
    found = fp.fingerprints(made.documents(spark, rows), ["doc_id"])
    by_id = {r.doc_id: r.fingerprint for r in found.collect()}
    assert len(by_id) == len(rows) and all(len(x) == fp.WIDTH for x in by_id.values())
    assert by_id[1] == by_id[2] != by_id[3]
    assert by_id[50] == by_id[51] != by_id[52]  # null and empty

    wide = found.where("doc_id < 10").groupBy().pivot("doc_id", [1, 2, 3, 4, 5, 6]).agg(F.first("fingerprint"))
    c = [None, *(F.col(str(i)) for i in range(1, 7))]
    row = wide.select(
        (fp.add(c[3], c[4]) == c[1]).alias("added"), (fp.subtract(c[1], c[4]) == c[3]).alias("removed"), fp.likeness(c[1], c[2]).alias("same"),
        fp.likeness(c[1], c[5]).alias("edited"), fp.likeness(c[1], c[6]).alias("other"), F.length(fp.as_text(c[1])).alias("digits")).first()
    assert row.added and row.removed and row.same == 1 and row.digits == 8 * fp.WIDTH
    assert row.edited > 0.4 > 0.25 > row.other >= 0


def test_one_clause_repeated_very_often(spark):
    rows = [(1, "0, " * 40_000, "en", "a"), (2, "0, " * 30_000 + made.text(5), "en", "a"), (3, "0, " * 65_536, "en", "a"), (4, "", "en", "a")]
    found = fp.fingerprints(made.documents(spark, rows), ["doc_id"]).groupBy().pivot("doc_id", [1, 2, 3, 4]).agg(F.first("fingerprint"))
    row = found.select(fp.likeness(F.col("1"), F.col("2")).alias("near"), (F.col("3") == F.col("4")).alias("as_empty")).first()
    assert row.near > 0.7 and not row.as_empty


def test_empty_table(spark):
    assert fp.fingerprints(made.documents(spark, []), ["doc_id"]).count() == 0
