"""Encode texts into SentencePiece ids, and decode them, within a bounded window.

The model file of a public byte-pair vocabulary gives the pieces and their
merge order.  A text is read from left to right.  For each position a Viterbi
step keeps the one surviving last piece: the piece that ends there and may
follow the survivor of the position where it begins.  Two pieces may follow
each other if the merges of their joined text would give just these two;
byte-pair encoding has exactly one such path to every position.  No piece is
longer than the longest of the vocabulary, so only that many back pointers are
held.  Once all paths to them lead over one boundary, the ids before it are
final and are written out.

Null texts give null ids and null texts again; empty texts give no ids.
Characters without a piece are written as their UTF-8 bytes.  The ids equal
those of the SentencePiece library for the same model.

Each row is handled by itself, so repeated rows get the same result; an empty table gives an
empty one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "\u2581"
MODEL_FILE = "piece_bpe_32k.model"
#: Words, and pairs of pieces, that a task remembers before it starts anew.
REMEMBERED = 250_000
#: No piece has more characters.
LONGEST = 16
#: Characters between two looks for a common boundary.
STRIDE = 64
#: Characters of a text that are cut into words at once.
PART = 1 << 20
#: A run of spaces belongs to the word after it: no piece holds a space after another character.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BOUNDARY = re.compile(f"(?<!{SPACE}){SPACE}")


class Vocabulary:
    """The pieces of a byte-pair model: their text, merge score and id."""

    def __init__(self, pieces: dict[str, int], scores: list[float], texts: list[bytes], byte_ids: list[int]):
        self.pieces, self.scores, self.texts, self.byte_ids = pieces, scores, texts, byte_ids
        self._names = {i: piece for piece, i in self.pieces.items()} | {-1: ""}
        self._follows: dict[int, bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._endings: dict = {}
        for piece, i in self.pieces.items():
            node = self._endings
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[0] = i

    def __reduce__(self):
        return Vocabulary, (self.pieces, self.scores, self.texts, self.byte_ids)

    def _merge(self, text: str) -> list[str]:
        """``text`` after all merges, best score first, leftmost of equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                joined = self.pieces.get(parts[i] + parts[i + 1])
                if joined is not None and (best is None or self.scores[joined] > best):
                    best, at = self.scores[joined], i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether the merges of two pieces' joined text give just these two; ``before`` is -1 at a start."""
        first, second = self._names[before], self._names[piece]
        return self._merge(first + second) == ([first, second] if first else [second])

    def stream(self, text: str) -> Iterator[int]:
        """The ids of ``text``, each as soon as it is final."""
        follows, endings, many = self._follows, self._endings, len(self.scores)
        last, starts, base = [-1], [0], 0  # the survivor's last piece and its start, for each position from base on
        for done in range(0, len(text), STRIDE):
            stop = min(done + STRIDE, len(text))
            for end in range(done + 1, stop + 1):
                node = endings
                for start in range(end - 1, base - 1, -1):
                    node = node.get(text[start])
                    if node is None:
                        last.append(-1)
                        starts.append(end - 1)
                        break
                    if 0 in node:
                        piece = node[0]
                        step = last[start - base] * many + piece
                        fits = follows.get(step)
                        if fits is None:
                            if len(follows) >= REMEMBERED:
                                follows.clear()
                            fits = follows[step] = self._may_follow(last[start - base], piece)
                        if fits:
                            last.append(piece)
                            starts.append(start)
                            break
                else:
                    last.append(-1)
                    starts.append(end - 1)
            paths = {stop} if stop == len(text) else set(range(max(base, stop - LONGEST), stop + 1))
            while len(paths) > 1:
                furthest = max(paths)
                paths.remove(furthest)
                paths.add(starts[furthest - base])
            boundary = at = paths.pop()
            final = []
            while at > base:
                piece, at = last[at - base], starts[at - base]
                if piece >= 0:
                    final.append(piece)
                else:
                    final.extend(self.byte_ids[b] for b in reversed(text[at].encode()))
            yield from reversed(final)
            last, starts, base = last[boundary - base:], starts[boundary - base:], boundary

    def encode(self, text: str, into: array) -> None:
        """Append the ids of ``text``."""
        text = SPACE + text.replace(" ", SPACE) if text else ""
        words, start = self._words, 0
        while start < len(text):
            boundary = BOUNDARY.search(text, start + PART)
            end = boundary.start() if boundary else len(text)
            for word in WORD.findall(text, start, end):
                ids = words.get(word)
                if ids is None:
                    if len(word) > STRIDE:
                        into.extend(self.stream(word))
                        continue
                    if len(words) >= REMEMBERED:
                        words.clear()
                    ids = words[word] = tuple(self.stream(word))
                into.extend(ids)
            start = end



def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a byte-pair SentencePiece model with byte fallback."""
    with open(model_file, "rb") as f:
        model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    ids, scores, texts, byte_ids = {}, [], [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        scores.append(model.get_score(i))
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            texts.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            ids[piece] = i
            texts.append(piece.replace(SPACE, " ").encode())
    if max(map(len, ids)) > LONGEST:
        raise ValueError(f"the model has pieces of more than {LONGEST} characters")
    return Vocabulary(ids, scores, texts, byte_ids)


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The public vocabulary in ``tokenizer_dir``, which the environment variable TOKENIZER_DIR names otherwise."""
    return load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def decode(texts: list[bytes], ids: np.ndarray) -> str:
    """The text of ``ids``, whose pieces are ``texts``, without the space that encoding puts before it."""
    return b"".join(map(texts.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encoder(vocabulary: Vocabulary):
    """A column function from a text to its ids."""

    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = array("i"), np.zeros(len(texts) + 1, np.int32)
        for i, text in enumerate(texts):
            if text.is_valid:
                vocabulary.encode(text.as_py(), ids)
            ends[i + 1] = len(ids)
        values = pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)])
        return pa.ListArray.from_arrays(pa.array(ends), values, mask=texts.is_null() if texts.null_count else None)

    # Spark repeats a deterministic function for every use of its result.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()


def decoder(vocabulary: Vocabulary):
    """A column function from ids to their text."""
    texts = vocabulary.texts

    def join(lists: pa.Array) -> pa.Array:
        return pa.array((decode(texts, ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else None for ids in lists), pa.string())

    return F.arrow_udf(join, "string")


def with_pieces(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with a column ``into`` of the ids of ``text``, in place of any column of that name."""
    return docs.withColumn(into, encoder(vocabulary)(F.col(text)))


def run_pieces_of_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and tell whether the text came back."""
    vocabulary = default_vocabulary(tokenizer_dir)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = with_pieces(docs, vocabulary)
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", decoder(vocabulary)(F.col("ids")).eqNullSafe(F.col("text")).alias("same_text"))
