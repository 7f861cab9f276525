"""The quality classifier on made-up good texts and shouted, broken ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from bizlens.llm import quality

from . import made


def bad(i):
    return " ".join(word.upper() + "!!" for word in made.text(i).split()) if i % 2 else "again " * 60


def test_held_out_texts(spark):
    rows = [(i, made.text(i) if i % 3 else bad(i), "en", "a", int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame([*rows, (999, None, "en", "a", 1), (998, "no label", "en", "a", None)], "doc_id long, text string, lang string, source string, label int")
    model = quality.train(docs, "text", "label", "doc_id")
    unseen = [made.text(i) for i in range(1000, 1040)], [bad(i) for i in range(1000, 1040)]
    good, poor = (quality.score_texts(model, pa.array(texts)) for texts in unseen)
    assert good.min() > poor.max()
    odd = made.documents(spark, made.ODD).select(quality.scorer(model)("text").alias("score")).collect()
    assert len(odd) == len(made.ODD) and all(0 <= r.score <= 1 for r in odd)
    alone = quality.score_texts(model, pa.array([unseen[0][0]]))
    assert alone[0] == pytest.approx(good[0])


@pytest.mark.parametrize(("rows", "score"), [([(1, "text", 1)], 2 / 3), ([(1, "text", 0), (2, "other text", 0)], 1 / 4), ([], 1 / 2)])
def test_without_both_labels_all_texts_score_alike(spark, rows, score):
    model = quality.train(spark.createDataFrame(rows, "doc_id long, text string, label int"), "text", "label", "doc_id")
    assert quality.score_texts(model, pa.array(["good", "", None])) == pytest.approx([score] * 3)


def test_features_do_not_reach_into_the_next_text():
    joined = quality._describe(pa.array(["one two", "", None, "three", "one two"])).to_pylist()
    assert joined[0] == joined[4] == quality._describe(pa.array(["one two"])).to_pylist()[0]
    assert joined[1] == joined[2] == {"buckets": [], "shares": []}
    assert np.isclose(sum(joined[3]["shares"]), 1)
