"""Encode texts through a table of their distinct words.

Byte-level BPE splits a text into pre-tokens before merging, and a single
space in front of a word always starts a new pre-token. Each distinct word
therefore needs encoding once; a text is then a gather from the table.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

# Encodes each string on its own: all ids in one array and the number of ids of each string.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def _is_word(piece: str) -> bool:
    return bool(piece) and not piece[0].isspace() and not piece[-1].isspace()


def _chunks(pieces: list) -> list:
    """Pieces between spaces, rejoined wherever a run of white space crosses the cut.

    A run of white space is one pre-token but for its last character, so the
    cut before a space is safe unless white space stands on both its sides.
    Words stay strings (their leading space is implied); all else becomes a
    one-element tuple holding the exact characters.
    """
    out: list = []
    run = [pieces[0]]
    for piece in pieces[1:]:
        opens = not piece or piece[0].isspace()
        if run and opens and run[-1][-1:].isspace():
            run.append(" " + piece)
            continue
        if run:
            out.append(("".join(run),))
            run = []
        if _is_word(piece):
            out.append(piece)
        else:
            run = [" " + piece]
    if run:
        out.append(("".join(run),))
    return out


class WordTable:
    """Remembers the ids of words between batches, up to ``max_chars`` of keys; words seen once go first."""

    def __init__(self, encode_words: Encoder, encode_texts: Encoder, max_chars: int = 6_000_000):
        self._encode_words, self._encode_texts, self._max_chars = encode_words, encode_texts, max_chars
        self._clear()

    def _clear(self) -> None:
        self._index: dict = {}
        self._flat = np.zeros(0, np.uint32)
        self._first = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)
        self._used = np.zeros(0, np.int64)
        self._chars = 0

    def _forget(self) -> None:
        kept = {k: i for k, i in self._index.items() if i >= 0 and self._used[i] > 1}
        chars = sum(len(k) if isinstance(k, str) else len(k[0]) for k in kept)
        if chars > self._max_chars // 2:
            self._clear()
            return
        at = np.fromiter(kept.values(), np.int64, len(kept))
        first, count = self._first[at], self._count[at]
        ends = np.cumsum(count)
        self._flat = self._flat[np.repeat(first - ends + count, count) + np.arange(int(count.sum()))]
        self._first, self._count, self._used = ends - count, count, np.zeros(len(kept), np.int64)
        self._index, self._chars = dict(zip(kept, range(len(kept)))), chars

    def _add(self, keys: list, strings: list[str], encode: Encoder) -> None:
        if not keys:
            return
        flat, count = encode(strings)
        self._index.update(zip(keys, range(len(self._first), len(self._first) + len(keys))))
        first = np.cumsum(count) - count + len(self._flat)
        self._first, self._count = np.concatenate([self._first, first]), np.concatenate([self._count, count])
        self._flat = np.concatenate([self._flat, flat.astype(np.uint32, copy=False)])
        self._used = np.concatenate([self._used, np.zeros(len(keys), np.int64)])
        self._chars += sum(map(len, strings))

    def _learn(self, keys: set) -> None:
        words, exact = [], []
        for key in keys.difference(self._index):
            if isinstance(key, tuple):
                exact.append(key)
            elif _is_word(key):
                words.append(key)
            else:
                self._index[key] = -1  # needs a look at its neighbours
        self._add(words, words, self._encode_words)
        self._add(exact, [k[0] for k in exact], self._encode_texts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if self._chars > self._max_chars:
            self._forget()
        split = [t.split(" ") for t in texts]
        for pieces in split:
            pieces[0] = (pieces[0],)
        self._learn(set(chain.from_iterable(split)))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        keys = np.fromiter(map(self._index.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        if (keys < 0).any():
            for i in np.unique(np.repeat(np.arange(len(split)), sizes)[keys < 0]):
                split[i][0] = split[i][0][0]
                split[i] = _chunks(split[i])
                self._learn(set(split[i]))
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            keys = np.fromiter(map(self._index.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        self._used += np.bincount(keys, minlength=len(self._used))
        count = self._count[keys]
        ends = np.cumsum(count)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._flat[np.repeat(self._first[keys] - ends + count, count) + np.arange(total)]
        per_text = np.diff(np.concatenate([[0], np.concatenate([[0], ends])[np.cumsum(sizes)]]))
        return ids, per_text
