"""Filling in the middle: cuts and forms against plain slicing, and exact restoring."""

from __future__ import annotations

import hashlib

import pytest

from bizlens.llm import fill_middle
from tests.llm import made


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_forms_and_restored_texts(spark):
    texts = ["naïve 日本語 text 🙂 " * (i % 4) + made.text(i, i % 5) for i in range(120)]
    rows = [(i, text, "en", "a") for i, text in enumerate(texts)] + made.ODD + [
        (70, "holds a <S> mark", "en", "a"), (71, "<P", "en", "a"), (72, "S><<M<P", "en", "a"), (73, "🙂" * 50_000, "en", "a")]
    docs = made.documents(spark, rows)
    found = fill_middle.fill_in_middle(docs)
    found = found.withColumn("restored", fill_middle.restored(found.output, found.form)).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[-1])
    want = sorted(((i, *expected(i, text), text or "") for i, text, *_ in rows), key=key)
    assert sorted((tuple(row) for row in found), key=key) == want
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_middle.fill_in_middle(made.documents(spark, [])).collect() == []


@pytest.mark.parametrize("form", ["psm", "spm"])
@pytest.mark.parametrize("text", ["<", "<<", "S>M>P>", "<S<M<P", "a<P b S> c"])
def test_cuts_beside_parts_of_marks(form, text):
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            assert fill_middle.restore(fill_middle.rearrange(text, first, second - first, form), form) == text
