"""Language identification on made-up texts."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from bizlens.llm import language

from . import made


def trained(spark):
    rows = [(i, made.text(i, lang=lang), lang, "a") for i, lang in enumerate(list(made.WORDS) * 15)]
    return language.train(made.documents(spark, [*rows, (99, None, "en", "a"), (98, "no language", None, "a")]), "text", "lang", F.col("doc_id"))


def test_languages_and_spans(spark):
    model = trained(spark)
    assert model.languages == ("de", "en", "ru")
    mixed = f"{made.text(900, 3)} {made.text(901, 5, 'de')} {made.text(902, 2, 'ru')}"
    rows = [*((i, made.text(500 + i, lang=lang), lang, "a") for i, lang in enumerate(made.WORDS)), (10, mixed, None, "a"), *made.ODD]
    found = language.with_language(made.documents(spark, rows), model).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None and r.doc_id < 10:
            assert r.language.lang == r.lang and r.language.score > 0.9 and len(r.language.spans) == 1
        if r.text is None or not any(c.isalpha() for c in r.text):
            assert (r.language.lang, r.language.score, r.language.spans) == ("und", 0, [])
        else:
            assert r.language.lang in model.languages and 0 < r.language.score <= 1
    spans = next(r for r in found if r.doc_id == 10).language.spans
    assert [(s.lang, s.first_word, s.words) for s in spans] == [("en", 0, 36), ("de", 36, 60), ("ru", 96, 24)]
    assert language.with_language(made.documents(spark, []), model).count() == 0


def test_texts_without_a_letter_have_no_language(spark):
    model = trained(spark)
    texts = ["\u2764\ufe0f 1\ufe0f\u20e3", "\u0301", "\u0301 \u0301\u0302", "", "12 !", "\u2764\ufe0f"]
    found = language.with_language(spark.createDataFrame([(x,) for x in texts], "text string"), model).collect()
    assert [(r.language.lang, r.language.score, r.language.spans) for r in found] == [("und", 0, [])] * len(texts)
    marked = "\u2764\ufe0f " + " \u2764\ufe0f ".join(made.text(3, lang="de").split())
    assert language.with_language(spark.createDataFrame([(marked,)], "text string"), model).first().language.lang == "de"


def test_without_labelled_texts_every_text_is_undetermined(spark):
    model = language.train(made.documents(spark, [(1, "text", None, "a"), (2, None, "en", "a")]), "text", "lang", F.col("doc_id"))
    found = language.with_language(made.documents(spark, made.ODD), model).collect()
    assert len(found) == len(made.ODD) and {r.language.lang for r in found} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [*((i, made.text(i, 1), "en", "a") for i in range(2_000)), (5_000, made.text(1, lang="de"), "de", "a"), (5_001, made.text(2, lang="ru"), "ru", "a")]
    model = language.train(made.documents(spark, rows), "text", "lang", F.col("doc_id"), max_docs=20)
    assert model.languages == ("de", "en", "ru")


def test_labels_are_those_of_the_best_path():
    random = np.random.default_rng(2)
    lengths = np.array([0, 1, 6, 4, 0, 7])
    scores = random.normal(0, 2, (lengths.sum(), 3)).astype(np.float32)
    firsts = np.cumsum(lengths) - lengths
    for penalty in (0.0, 1.5, 4.0, 50.0):
        labels = language.likeliest_labels(scores, firsts, lengths, penalty)
        worth = lambda own, path, p=penalty: sum(own[i, k] for i, k in enumerate(path)) - p * sum(a != b for a, b in itertools.pairwise(path))
        for first, n in zip(firsts, lengths, strict=True):
            own = scores[first:first + n]
            best = max((worth(own, path) for path in itertools.product(range(3), repeat=int(n))), default=0)
            assert abs(worth(own, labels[first:first + n]) - best) < 1e-3
