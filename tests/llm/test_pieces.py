"""SentencePiece ids against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random
from array import array

import pytest
import sentencepiece
from pyspark.sql import functions as F

from bizlens.llm import pieces

from . import made


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def encode(vocabulary, text):
    ids = array("i")
    vocabulary.encode(text, ids)
    return list(ids)


def test_ids_equal_the_librarys(vocabulary, library):
    own = random.Random(3)
    parts = ["a", "b", "e", " ", "  ", "\n", "th", "ing", "é", "日本", "1", "22", "😀", "\t", "the", "tion", " " * 20, "=", "\0", ".", "▁"]
    for _ in range(1_500):
        text = "".join(own.choice(parts) for _ in range(own.choice([1, 3, 10, 40, 150])))
        assert encode(vocabulary, text) == library.encode(text), text


def test_a_long_word_is_encoded_within_the_window(vocabulary, library):
    own = random.Random(4)
    text = "".join(own.choice("abcdefgé") for _ in range(20_000))
    assert encode(vocabulary, text) == library.encode(text)


def test_texts_come_back(spark, vocabulary):
    rows = [*made.ODD, *((i, made.text(i, lang=lang), lang, "a") for i, lang in enumerate(made.WORDS))]
    docs = pieces.with_pieces(made.documents(spark, rows), vocabulary)
    found = docs.select("text", "ids", pieces.decoder(vocabulary)(F.col("ids")).alias("again")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.again == r.text
        assert (r.ids is None) == (r.text is None)
    assert pieces.with_pieces(made.documents(spark, []), vocabulary).count() == 0
