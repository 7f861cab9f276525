"""Typed readings of the business attribute texts.

Attributes arrive as text in four encodings: ``True``/``False``; a quoted
word (``u'quiet'`` or ``'quiet'``); a price-level digit; and a dict literal
such as ``{'lot': True, 'valet': None}``.  ``None`` and anything else that
does not fit its encoding read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"^u?'([^']*)'\z"
_PAIR = r"u?'([^']*)'\s*:\s*(True|False|None)"
_DICT = r"^\{\s*(u?'[^']*'\s*:\s*(True|False|None)\s*(,\s*u?'[^']*'\s*:\s*(True|False|None)\s*)*)?\}\z"


def as_boolean(text: Column) -> Column:
    return F.when(text == "True", F.lit(True)).when(text == "False", F.lit(False))


def as_word(text: Column) -> Column:
    return F.when(text.rlike(_WORD), F.regexp_extract(text, _WORD, 1))


def as_price_level(text: Column) -> Column:
    return F.when(text.rlike(r"^\d\z"), text.cast("int"))


def as_flag_map(text: Column) -> Column:
    """map<string, boolean> from a dict literal; a repeated key keeps its last value."""
    keys = F.regexp_extract_all(text, F.lit(_PAIR), 1)
    values = F.regexp_extract_all(text, F.lit(_PAIR), 2)
    n = F.size(keys)
    last_of_each = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n) & (i == n - F.array_position(F.reverse(keys), F.element_at(keys, i)) + 1),
    )
    return F.when(
        text.rlike(_DICT),
        F.map_from_arrays(
            F.transform(last_of_each, lambda i: F.element_at(keys, i)),
            F.transform(last_of_each, lambda i: as_boolean(F.element_at(values, i))),
        ),
    )
