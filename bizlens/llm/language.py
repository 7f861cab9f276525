"""Language identification that labels the spans of mixed-language texts.

A text is cut into words (runs of letters).  The script of a word, found from
code-point ranges, narrows the candidate languages to those seen in that
script in training.  Hashed character n-grams give each word a score for each
candidate, and a Viterbi pass over the words, with a penalty for every switch,
labels the text with the likeliest sequence of languages.

Null and empty texts, and texts without a letter, have no spans; their
language is ``und`` and their score 0.  Texts of any length are read whole.
A word of a script that no learned language uses speaks for no language.
Of languages that cover equally many letters, the first in code-point order wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.ngrams import gram_hashes, slices, text_bytes
from bizlens.llm.sampling import bounded_sample_of_each, text_fold

UNDETERMINED = "und"
GRAM_SIZES = (2, 3, 4)
BUCKETS = 1 << 17
#: Bytes of text that are scored at once, if no text is longer.
BLOCK = 1 << 21

#: First code point of each script's letters, ascending; up to the next entry.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0700, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"),
    (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"),
)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_NUMBERS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

RESULT = "lang string, score double, spans array<struct<lang: string, first_word: int, words: int>>"


@dataclass(frozen=True)
class LanguageModel:
    """What ``train`` has learned.

    ``evidence[b, l]`` is the weight of n-gram bucket ``b`` for language ``l``, with a last row of zeros;
    ``scripts[s, l]`` tells whether language ``l`` is written in script ``s``.
    """

    languages: tuple[str, ...]
    evidence: np.ndarray
    scripts: np.ndarray


def letters_only(text: Column) -> Column:
    """Lower-case words of ``text``, with spaces before, between and after them.

    A word begins with a letter; marks that belong to none, such as those of emoji, are dropped.
    """
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), r"[^\p{L}\p{M}]+\p{M}*", " ")


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the space before each word is, and the length of the word with that space."""
    spaces = np.flatnonzero(data == 32)
    lengths = np.diff(spaces)
    full = lengths > 1
    return spaces[:-1][full], lengths[full]


def _grams(data: np.ndarray):
    """For each n-gram size, the bucket of the n-gram that begins at each byte.

    An n-gram takes in the spaces around a word but doesn't reach into the next
    word; where it would, the bucket is BUCKETS.
    """
    inner = data[1:] == 32
    for size in GRAM_SIZES:
        buckets = (gram_hashes(data, size) & np.uint32(BUCKETS - 1)).astype(np.int32)
        for i in range(size - 2):
            buckets[inner[i:i + len(buckets)]] = BUCKETS
        yield buckets


def _word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number in SCRIPT_NAMES of each word's first letter."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int64)
    a, b, c, d = (padded[starts + i] for i in (1, 2, 3, 4))
    points = np.select(
        [a < 0x80, a < 0xE0, a < 0xF0],
        [a, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63],
        (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63)
    return _NUMBERS[np.searchsorted(_STARTS, points, side="right") - 1]


def _blocks(data: np.ndarray):
    """Parts of ``data`` of about BLOCK bytes, cut at spaces, each with the space after it."""
    start = 0
    while start < len(data) - 1:
        end = min(start + BLOCK, len(data) - 1)
        while data[end] != 32:
            end += 1
        yield start, data[start:end + 1]
        start = end


def train(docs: DataFrame, text: str, lang: str, sample_key: Column, max_docs: int = 20_000) -> LanguageModel:
    """Learn every language named in column ``lang`` from at most about ``max_docs`` texts of each.

    The sample is drawn for each language, so that rare ones are learned from tables of any size.
    Rows without a text or language teach nothing.  If no row has both, the model knows no
    language, and every text is undetermined.
    """
    rows = docs.select(sample_key.alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = bounded_sample_of_each(rows.where("text is not null and lang is not null"), F.col("key"), "lang", max_docs)

    def count(batches):
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            data, offsets = text_bytes(batch.column(0))
            for name in sorted(set(names)):
                grams, scripts = np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPT_NAMES), np.int64)
                for i in np.flatnonzero(names == name):
                    for _, part in _blocks(data[offsets[i]:offsets[i + 1]]):
                        scripts += np.bincount(_word_scripts(part, _words(part)[0]), minlength=len(scripts))
                        for buckets in _grams(part):
                            grams += np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
                counts = np.concatenate([grams, scripts])
                found = np.flatnonzero(counts)
                yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(counts[found])], ["lang", "feature", "n"])

    counts = (
        rows.select(letters_only(F.col("text")).alias("words"), "lang")
        .mapInArrow(count, "lang string, feature long, n long")
        .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    lang = np.array(counts["lang"].to_pylist(), object)
    languages = tuple(sorted(set(lang)))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS + 1, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    table[counts["feature"].to_numpy(), np.searchsorted(languages, lang.astype(str))] = counts["n"].to_numpy()
    grams, scripts = table[:BUCKETS], table[BUCKETS:]
    shares = grams / grams.sum(0) + 1e-6
    evidence = np.log(shares) - np.log(shares).mean(1, keepdims=True)
    evidence = np.vstack([evidence / len(GRAM_SIZES), np.zeros(len(languages))])
    return LanguageModel(languages, evidence.astype(np.float32), scripts / scripts.sum(0) >= 0.01)


def _word_scores(data: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's place, length in bytes and score for every language."""
    places, sizes, scores = [], [], []
    for at, part in _blocks(data):
        starts, lengths = _words(part)
        if not len(starts):
            continue
        evidence = np.zeros((len(part), len(model.languages)), np.float32)
        for buckets in _grams(part):
            evidence[:len(buckets)] += np.take(model.evidence, buckets, axis=0)
        total = np.add.reduceat(evidence, starts)
        candidates = model.scripts[_word_scripts(part, starts)]
        known = candidates.any(1, keepdims=True)
        total = np.where(known, np.where(candidates, total, total.min(1, keepdims=True) - 20), 0)
        places.append(starts + at)
        sizes.append(lengths - 1)
        scores.append(total.astype(np.float32))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, len(model.languages)), np.float32)
    return np.concatenate(places), np.concatenate(sizes), np.concatenate(scores)


def _settled(scores: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Each text's best single label, and whether no path with a switch can beat it.

    A switch to another label and back can pay only if, over some run of words,
    that label outscores the single one by more than the penalty.
    """
    doc = np.repeat(np.arange(len(lengths)), lengths)
    sums = np.zeros((len(lengths), scores.shape[1]))
    some = np.flatnonzero(lengths)
    if not len(some):
        return np.zeros(len(lengths), np.int16), np.ones(len(lengths), bool)
    sums[some] = np.add.reduceat(scores, firsts[some], dtype=np.float64)
    label = sums.argmax(1)
    mine = scores[np.arange(len(scores)), label[doc]]
    settled = np.ones(len(lengths), bool)
    for k in range(scores.shape[1]):
        ahead = np.cumsum(scores[:, k] - mine, dtype=np.float64)
        before = np.concatenate([[0.0], ahead[:-1]])
        apart = (np.ptp(ahead) + 1) * doc  # keeps the least of one text from the next text
        gain = ahead - apart - np.minimum.accumulate(before - apart)
        settled[some] &= np.maximum.reduceat(gain, firsts[some]) <= penalty
    return label.astype(np.int16), settled


def likeliest_labels(scores: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The label of every word on the best path of its text.

    ``scores`` has a row for each word; text ``i`` has ``lengths[i]`` rows from ``firsts[i]`` on.
    The Viterbi steps run over all texts side by side that a single label doesn't settle.
    """
    single, settled = _settled(scores, firsts, lengths, penalty)
    labels = np.repeat(single, lengths)
    order = np.flatnonzero(~settled)
    order = order[np.argsort(-lengths[order], kind="stable")]
    firsts, lengths = firsts[order], lengths[order]
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), side="right")
    best = scores[firsts]
    back = []
    for t, n in enumerate(active[1:], 1):
        past = best[:n]
        switched = past.max(1, keepdims=True) - np.float32(penalty)
        back.append((past.argmax(1).astype(np.int16), past < switched))
        best[:n] = np.maximum(past, switched) + scores[firsts[:n] + t]
    now = best.argmax(1).astype(np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        labels[firsts[:n] + t] = now[:n]
        if t:
            top, switched = back[t - 1]
            now[:n] = np.where(switched[np.arange(n), now[:n]], top, now[:n])
    return labels


def identify(model: LanguageModel, penalty: float = 8.0):
    """A column function from the result of ``letters_only`` to the text's language, score and spans.

    ``lang`` covers the most letters.  ``score`` is the share of letters that it
    covers times the probability that its words are not the next best language.
    ``spans`` number the words of the text from 0.
    """
    if not model.languages:
        return lambda words: F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.array().cast("array<struct<lang: string, first_word: int, words: int>>").alias("spans"))
    languages = [*model.languages, UNDETERMINED]

    def label(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        places, sizes, scores = _word_scores(data, model)
        bounds = np.searchsorted(places, offsets)
        firsts, lengths = bounds[:-1], np.diff(bounds)
        labels = likeliest_labels(scores, firsts, lengths, penalty)

        doc = np.repeat(np.arange(len(lengths)), lengths)
        shape = len(lengths), len(model.languages)
        covered = np.bincount(doc * shape[1] + labels, sizes, shape[0] * shape[1]).reshape(shape)
        top = covered.argmax(1)
        chosen = labels == top[doc]
        mine = scores[np.arange(len(scores)), labels]
        totals = np.zeros(shape)
        for k in range(covered.shape[1]):
            totals[:, k] = np.bincount(doc[chosen], (mine - scores[:, k])[chosen], minlength=len(lengths))
        totals[np.arange(len(top)), top] = np.inf
        margin = np.clip(totals.min(1), 0, 50)
        some = lengths > 0
        score = np.where(some, covered.max(1) / np.maximum(covered.sum(1), 1) / (1 + np.exp(-margin)), 0)

        new = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
        spans = pa.StructArray.from_arrays(
            [pa.array(np.array(languages, object)[labels[new]], pa.string()), pa.array((new - firsts[doc[new]]).astype(np.int32)),
             pa.array(np.diff(new, append=len(labels)).astype(np.int32))], ["lang", "first_word", "words"])
        return pa.StructArray.from_arrays(
            [pa.array(np.array(languages, object)[np.where(some, top, len(model.languages))], pa.string()), pa.array(score),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(new, bounds).astype(np.int32)), spans)], ["lang", "score", "spans"])

    return F.arrow_udf(lambda texts: pa.concat_arrays([label(part) for part in slices(texts, BLOCK)] or [label(texts)]), RESULT)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` of (lang, score, spans), in place of any column of that name."""
    return docs.withColumn(into, identify(model)(letters_only(F.col(text))))


def run_language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learned from three of four folds of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = text_fold(F.col("doc_id"), 4) == 2
    model = train(docs.where(~held_out), "text", "lang", F.col("doc_id"))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
        F.col("language.spans").alias("spans"))
