"""Score the quality of texts with supervised subword embeddings.

Words, pairs of neighbouring words and runs of 2 and 4 bytes are hashed to
buckets, each with a learned vector.  A text is the average of its features'
vectors; a softmax layer over it gives the probability of good quality.
Vectors and layer are trained by stochastic gradient descent in NumPy.

The hash of a word pair is the exclusive or of its words' hashes, so that a
word that repeats itself gives the same feature whichever word it is.  As the
layer is linear, a trained model folds into one weight for each bucket, and
scoring is a sum of looked-up weights over the whole text.

Null and empty texts have no features and get the score of a text about which
nothing is known.  Texts over ``BLOCK`` bytes are read in parts of that size;
features across two parts aren't seen.

Each row is handled by itself, so repeated rows get the same result; an empty table gives an
empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.ngrams import MIXER, gram_hashes, text_bytes
from bizlens.llm.sampling import bounded_sample, text_fold

BUCKETS = 1 << 16
GRAM_SIZES = (2, 4)
BLOCK = 1 << 21
GOOD_FROM = 0.3
_PLACES = np.random.default_rng(1).integers(1, 1 << 32, 64, np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class QualityModel:
    """``weights[b]``: how much bucket ``b`` speaks for good quality, with a last zero; ``bias``: what holds without features."""

    weights: np.ndarray
    bias: float


def _parts(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts, or parts of long texts, in blocks: (text number, start, end)."""
    block, size = [], 0
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for at in range(start, end, BLOCK):
            part = min(BLOCK, end - at)
            if size + part > BLOCK:
                yield tuple(np.array(block).T)
                block, size = [], 0
            block.append((i, at, at + part))
            size += part
    if block:
        yield tuple(np.array(block).T)


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of each kind of feature of adjoining texts, with where each text's begin and end.

    The bucket of what isn't a feature of one text is BUCKETS.
    """
    for size in GRAM_SIZES:
        buckets = np.full(len(data), BUCKETS, np.int32)
        hashes = gram_hashes(data, size)
        buckets[:len(hashes)] = hashes & np.uint32(BUCKETS - 1)
        for i in range(1, size):
            across = ends - i
            buckets[across[across >= starts]] = BUCKETS
        yield buckets, starts, ends
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    begins = ~blank
    begins[1:] &= blank[:-1]
    begins[starts] = ~blank[starts]
    words = np.flatnonzero(begins)
    if not len(words):
        return
    place = np.arange(words[0], len(data)) - np.repeat(words, np.diff(words, append=len(data)))
    codes = np.where(blank, np.uint32(0), data.astype(np.uint32) + np.uint32(1))[words[0]:] * _PLACES[place & 63]
    hashes = np.add.reduceat(codes, words - words[0], dtype=np.uint32)
    firsts, lasts = np.searchsorted(words, starts), np.searchsorted(words, ends)
    mix = lambda x: ((x * MIXER) >> np.uint32(16)).astype(np.int32)
    yield mix(hashes ^ np.uint32(7)), firsts, lasts
    pairs = np.full(len(words), BUCKETS, np.int32)
    pairs[:-1] = mix(hashes[1:] ^ hashes[:-1])
    pairs[lasts[lasts > firsts] - 1] = BUCKETS
    yield pairs, firsts, lasts


def _describe(texts: pa.Array) -> pa.Array:
    """The distinct buckets of each text, and their shares of its features."""
    data, offsets = text_bytes(texts)
    found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for numbers, starts, ends in _parts(offsets):
        for buckets, firsts, lasts in _features(data[starts[0]:ends[-1]], starts - starts[0], ends - starts[0]):
            for i, a, b in zip(numbers, firsts, lasts, strict=True):
                found[i].append(buckets[a:b])
    buckets, shares = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
    for own in found:
        distinct, counts = np.unique(np.concatenate(own) if own else buckets[0], return_counts=True)
        counts = counts[distinct < BUCKETS]
        buckets.append(distinct[distinct < BUCKETS])
        shares.append((counts / max(1, counts.sum())).astype(np.float32))
    ends = pa.array(np.cumsum([len(x) for x in buckets]).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (buckets, shares)], ["buckets", "shares"])


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int = 16, epochs: int = 4, rate: float = 2.0, vector_rate: float = 40.0, seed: int = 0) -> QualityModel:
    """Train on (buckets, shares, label 0 or 1) by stochastic gradient descent with falling rates.

    ``vector_rate`` is larger than ``rate`` since a vector gets only its feature's small share of an error.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            buckets, shares, label = rows[i]
            left = np.float32(1 - step / steps)
            step += 1
            mean = shares @ vectors[buckets]
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= np.float32(rate) * left * np.outer(mean, error)
            bias -= np.float32(rate / 50) * left * error
            vectors[buckets] -= np.float32(vector_rate) * left * np.outer(shares, back)
    weights = np.append(vectors @ (layer[:, 1] - layer[:, 0]), 0)
    return QualityModel(weights.astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, text: str, label: str, sample_key: str, max_docs: int = 8_000) -> QualityModel:
    """Learn from at most about ``max_docs`` texts with a label of 0 or 1.

    Where all have the same label, or there are none, every text has the same score: the share of good ones,
    counted with one more text of each label.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(sample_key, F.col(text).alias("text"), F.col(label).alias("label"))
    sample = bounded_sample(rows, F.col(sample_key), max_docs).orderBy(sample_key)
    described = F.arrow_udf(_describe, "buckets array<int>, shares array<float>")
    table = sample.select(described(F.col("text")).alias("text"), F.col("label").cast("int").alias("label")).select("text.*", "label").toArrow()
    rows = [
        (buckets.values.to_numpy(), shares.values.to_numpy(), label)
        for buckets, shares, label in zip(table["buckets"], table["shares"], table["label"].to_pylist(), strict=True) if len(buckets)]
    good = sum(label for *_, label in rows)
    if good in (0, len(rows)):
        return QualityModel(np.zeros(BUCKETS + 1, np.float32), float(np.log((good + 1) / (len(rows) - good + 1))))
    return fit(rows)


def score_texts(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Each text's probability of good quality."""
    data, offsets = text_bytes(texts)
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for numbers, starts, ends in _parts(offsets):
        for buckets, firsts, lasts in _features(data[starts[0]:ends[-1]], starts - starts[0], ends - starts[0]):
            sums = np.concatenate([[0], np.cumsum(np.take(model.weights, buckets), dtype=np.float64)])
            real = np.concatenate([[0], np.cumsum(buckets < BUCKETS)])
            np.add.at(total, numbers, sums[lasts] - sums[firsts])
            np.add.at(count, numbers, real[lasts] - real[firsts])
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -50, 50)))


def scorer(model: QualityModel):
    """A column function from a text to the probability of good quality."""
    return F.arrow_udf(lambda texts: pa.array(score_texts(model, texts)), "double")


def run_quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learned from the labels of four of five folds of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    held_out = text_fold(F.col("doc_id"), 5) == 0
    model = train(docs.where(~held_out).join(labels, "doc_id"), "text", "quality", "doc_id")
    score = docs.select("doc_id", held_out.alias("held_out"), scorer(model)(F.col("text")).alias("score"))
    return score.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
