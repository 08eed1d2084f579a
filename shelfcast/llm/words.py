"""Words of whole texts as arrays of 64-bit hashes."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_lists(batch: pa.RecordBatch, column: str) -> list[list[bytes]]:
    """Words between ASCII white space (space, tab, line feed to carriage return); null has none."""
    return [(t or "").encode().split() for t in batch.column(column).to_pylist()]


def hashed_words(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in one array, and the number of words of each text."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    table = {w: xxhash.xxh3_64_intdigest(w) for w in set(chain.from_iterable(words))}
    return np.fromiter(map(table.__getitem__, chain.from_iterable(words)), np.uint64, int(sizes.sum())), sizes


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` neighbours."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * MULTIPLIER + hashes[i : i + n]
    out ^= out >> np.uint64(31)
    return out * MULTIPLIER
