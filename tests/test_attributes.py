"""decode_attributes against a plain Python reading of each attribute text."""

from __future__ import annotations

import ast
import os
import re

import pytest

from bizlens.plans import hours
from bizlens.sources.raw import read_raw
from bizlens.specs import ATTRIBUTES, BOOLEAN_ATTRIBUTES, MAP_ATTRIBUTES, WORD_ATTRIBUTES

FLAG = {"True": True, "False": False, "None": None}


def expected(name, text):
    if text is None:
        return None
    if name in BOOLEAN_ATTRIBUTES:
        return {"True": True, "False": False}.get(text)
    if name in WORD_ATTRIBUTES:
        m = re.fullmatch(r"u?'([^']*)'", text)
        return m.group(1) if m else None
    if name in MAP_ATTRIBUTES:
        if not re.fullmatch(r"\{\s*(u?'[^']*'\s*:\s*(True|False|None)\s*(,\s*u?'[^']*'\s*:\s*(True|False|None)\s*)*)?\}", text):
            return None
        return dict(ast.literal_eval(text))
    m = re.fullmatch(r"\d", text)
    return int(text) if m else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python(spark, data_dir, scale):
    raw = read_raw(spark, os.path.join(data_dir, scale), "business")
    from bizlens.plans.loaders import typed_business

    typed = typed_business(raw)
    texts = typed.select("business_id", *ATTRIBUTES).collect()
    decoded = hours.decode_attributes(typed).collect()
    assert len(texts) == len(decoded)
    def canon(v):
        return repr(sorted(v.items())) if isinstance(v, dict) else repr(v)

    want = sorted((r.business_id, tuple(canon(expected(a, r[a])) for a in ATTRIBUTES)) for r in texts)
    got = sorted((r.business_id, tuple(canon(r[a]) for a in ATTRIBUTES)) for r in decoded)
    assert got == want
