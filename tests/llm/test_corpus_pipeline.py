"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline

from . import made


def test_stages_on_odd_rows(spark, tmp_path):
    rows = [*made.ODD, *((100 + i, made.text(i % 25, lang=lang), lang, f"s{i % 3}") for i, lang in enumerate(list(made.WORDS) * 20))]
    docs = made.documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs.count()
        assert docs.columns[:len(columns)] == columns
    assert seen["language"] == sum(any(c.isalpha() for c in t or "") for _, t, *_ in rows)
    assert seen["exact_dedup"] < seen["language"] and seen["near_duplicates"] <= seen["exact_dedup"]
    assert docs.columns == [*columns, "ids"] and docs.where("size(ids) = 0").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_empty_table(spark, tmp_path):
    made.documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_texts_of_several_languages_are_kept(spark):
    mixed = " ".join(made.text(900 + i, 6, lang) for i, lang in enumerate(made.WORDS))
    rows = [*((i, made.text(i, lang=lang), lang, "a") for i, lang in enumerate(list(made.WORDS) * 15)), (100, mixed, "en", "a"), (101, "12 !", "en", "a")]
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, made.documents(spark, rows), "").collect()}
    assert 100 in kept and 101 not in kept
