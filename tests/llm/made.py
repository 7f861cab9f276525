"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, key string, rank int, words string"
WORDS = {
    "en": "the and of that with this was from have they which their would there about river stone walking nothing".split(),
    "de": "der und die nicht ist sich auch werden nach einer über wurde zwischen straße häuser können möchte schön".split(),
    "ru": "и не что он на как это она также было только между дорога время человек".split(),
}


def sentence(random: random.Random, lang: str = "en", words: int = 12) -> str:
    return " ".join(random.choice(WORDS[lang]) for _ in range(words)).capitalize() + "."


def text(seed: int, sentences: int = 8, lang: str = "en") -> str:
    own = random.Random(seed)
    return " ".join(sentence(own, lang) for _ in range(sentences))


def documents(spark, rows):
    """A table of (doc_id, text, lang, source) with columns whose names clash with inner ones."""
    return spark.createDataFrame(
        [(i, t, lang, source, None if t is None else len(t), "x", "y", 7, None) for i, t, lang, source in rows], SCHEMA)


ODD = [
    (None, "text without an id " * 3, "en", None), (50, None, "en", "a"), (51, "", None, "a"), (52, " \n\t ", "de", "b"), (53, "1234 !!", None, None),
    (54, "word " * 30_000, "en", "b"), (55, "same row", "en", "a"), (55, "same row", "en", "a"), (56, "x", "de", "c"),
]
