"""Pseudonyms of personal data that is made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from bizlens.llm import pseudonyms

from . import made

KEY = b"made up for the test"


@pytest.mark.parametrize(("size", "tweak"), [(1, "a"), (2, "a"), (10, "a"), (1000, "b"), (4097, "c")])
def test_permutation(size, tweak):
    assert sorted(pseudonyms.permute(i, size, KEY, tweak) for i in range(size)) == list(range(size))


@pytest.mark.parametrize(("value", "shape"), [
    ("4111 1111 1111 1111", r"4\d{3} \d{4} \d{4} \d{4}"), ("+1 (212) 555-0123", r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}"), ("+49 30 1234567", r"\+49 \d\d \d{7}"),
    ("10.20.30.40", r"\d+\.\d+\.\d+\.\d+"), ("1987-02-28", r"\d{4}-\d\d-\d\d"), ("28.02.1987", r"\d\d\.\d\d\.\d{4}"), ("123-45-6789", r"\d{3}-\d\d-\d{4}"),
    ("jane.doe42@example.com", r"[a-z]{4}\.[a-z]{3}\d\d@example\.com"),
])
def test_format_is_kept_and_equal_values_stay_equal(value, shape):
    text, found = pseudonyms.pseudonymise(f"It was {value}, then ({value}).", KEY)
    new = re.fullmatch(r"It was (.*), then \((.*)\)\.", text)
    assert new[1] == new[2] != value and re.fullmatch(shape, new[1]) and len(found) == 2
    assert pseudonyms.pseudonymise(value, b"another key")[0] != new[1]
    assert pseudonyms.pseudonymise(new[1], KEY)[1] == found[:1]


@pytest.mark.parametrize("length", [60, 100, 128, 129, 1_000, 5_000])
def test_long_names_change_wholly_and_stay_linked(length):
    name = "ab" * (length // 2) + "c" * (length % 2)
    new, last, first = (pseudonyms.pseudonymise(f"{x}@example.com", KEY)[0].removesuffix("@example.com") for x in (name, name[:-1] + "z", "z" + name[1:]))
    assert pseudonyms.pseudonymise(f"to {name}@example.com", KEY)[0] == f"to {new}@example.com"
    for other in (name, last, first):
        assert len(new) == len(other) and sum(a == b for a, b in zip(new[:60], other, strict=False)) < 15
    assert len({new, last, first}) == 3


@pytest.mark.parametrize("text", ["", "plain", "4111 1111 1111 1112", "2023-02-30", "300.1.1.1", "version 1.2.3", "000-12-3456", "order 12345", "a@b"])
def test_other_text_stays(text):
    assert pseudonyms.pseudonymise(text, KEY) == (text, [])


@pytest.mark.parametrize(("text", "kept", "kinds"), [
    ("+1 (017) 555-7713", r"\+1 \([01]\d\d\) [2-9]\d\d-\d{4}", ["phone"]), ("212-155-7713", r"[2-9]\d\d-[01]\d\d-\d{4}", ["phone"]),
    ("4111 1111 1111 1111 123", r"4\d{3} \d{4} \d{4} \d{4} 123", ["card"]), ("4111 1111 1111 1111 12/27", r"4\d{3} \d{4} \d{4} \d{4} 12/27", ["card"]),
    ("4111-1111-1111-1111-123", r"4\d{3}-\d{4}-\d{4}-\d{4}-123", ["card"]), ("12 10 4111 1111 1111 1111", r"12 10 4\d{3} \d{4} \d{4} \d{4}", ["card"]),
    ("212-555-7713 2024", r"[2-9]\d\d-[2-9]\d\d-\d{4} 2024", ["phone"]), ("2223 0031 2200 3222", r"2[2-7]\d\d \d{4} \d{4} \d{4}", ["card"]),
])
def test_numbers_beside_others_and_rare_ones(text, kept, kinds):
    # Numbers made up for the test, or published for testing payments.
    new, found = pseudonyms.pseudonymise(text, KEY)
    assert found == kinds and new != text and re.fullmatch(kept, new)
    assert pseudonyms.pseudonymise(new, KEY)[1] == kinds


def test_dates_stay_dates():
    for day in range(0, 40_000, 997):
        old = (dt.date(1900, 1, 1) + dt.timedelta(day)).isoformat()
        dt.date.fromisoformat(pseudonyms.pseudonymise(old, KEY)[0])


def test_column(spark):
    rows = [*made.ODD, (1, "Call +1 (212) 555-0123", "en", "a"), (2, "Or +1 (212) 555-0123", "en", "a")]
    docs = made.documents(spark, rows)
    found = pseudonyms.with_pseudonyms(docs, KEY)
    assert found.columns == [*docs.columns, "found"]
    new = {r.doc_id: r for r in found.collect()}
    assert new[1].text[5:] == new[2].text[3:] and new[1].found == ["phone"]
    assert all(new[i].text == text and not new[i].found for i, text, *_ in made.ODD)
