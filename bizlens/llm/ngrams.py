"""Hashed features of the UTF-8 bytes of Arrow string columns, with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint32(0x01000193)
MIXER = np.uint32(0x9E3779B1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets (one more than texts) where each begins.

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``limit`` bytes; a longer text has a slice of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield texts.slice(start, end - start)
        start = end


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 32-bit hash of every run of ``size`` bytes, in order."""
    if len(data) < size:
        return np.zeros(0, np.uint32)
    codes = (data.astype(np.uint32) + np.uint32(1)) * MIXER
    n = len(data) - size + 1
    hashes = codes[:n] ^ np.uint32(size)
    for i in range(1, size):
        hashes *= MULTIPLIER
        hashes ^= codes[i:i + n]
    hashes ^= hashes >> np.uint32(15)
    hashes *= MIXER
    hashes ^= hashes >> np.uint32(13)
    return hashes
