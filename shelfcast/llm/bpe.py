"""Byte-level BPE by merge ranks, encoding and decoding whole texts.

Looking up a pre-token takes two tiers. A minimal perfect hash over the
vocabulary resolves pre-tokens that are tokens themselves; all others are
merged pair by pair, with a heap of candidate pairs over linked bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_slices, texts_of
from shelfcast.llm.wordtable import WordTable

# GPT-2's split of a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS_PER_BUCKET = 1
WORDS_PER_CALL = 500


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a ``.tiktoken`` file (a base64 token and its rank per line)."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in file if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Minimal perfect hash: ``n`` keys take the slots 0..n-1.

    Keys fall into small buckets. The largest buckets first look for a
    displacement that sends all their keys to free slots; a bucket with a
    single key stores its slot itself.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self._n, self._buckets = n, max(1, n // KEYS_PER_BUCKET)
        hashes = self._hashes(keys)
        self._shift = np.zeros(self._buckets, np.int64)
        order = np.argsort(hashes % np.uint64(self._buckets), kind="stable")
        members = np.split(order, np.cumsum(np.bincount((hashes % np.uint64(self._buckets)).astype(int), minlength=self._buckets))[:-1])
        free = np.ones(n, bool)
        self.slots = np.empty(n, np.int64)
        by_size = sorted(range(self._buckets), key=lambda b: -len(members[b]))
        singles = [b for b in by_size if len(members[b]) == 1]
        for b in by_size[: len(by_size) - len(singles) - sum(not len(m) for m in members)]:
            shift = 1
            while True:
                slots = self._displaced(hashes[members[b]], np.int64(shift))
                if free[slots].all() and len(set(slots.tolist())) == len(slots):
                    break
                shift += 1
            free[slots] = False
            self._shift[b], self.slots[members[b]] = shift, slots
        for b, slot in zip(singles, np.flatnonzero(free).tolist()):
            self._shift[b], self.slots[members[b]] = -slot, slot

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def _displaced(self, hashes: np.ndarray, shift) -> np.ndarray:
        mixed = (hashes ^ (hashes >> np.uint64(29))) + np.asarray(shift).astype(np.uint64) * (hashes >> np.uint64(7) | np.uint64(1))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(11)) % np.uint64(self._n)).astype(np.int64)

    def lookup(self, keys: list[bytes]) -> list[int]:
        """The only slot each key can have; the caller compares the key stored there."""
        hashes = self._hashes(keys)
        shift = self._shift[(hashes % np.uint64(self._buckets)).astype(np.int64)]
        return np.where(shift > 0, self._displaced(hashes, shift), -shift).tolist()


class BytePairEncoder:
    """Encodes like the tiktoken library's ``encode_ordinary`` with the same ranks and split pattern."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self._tokens, self._split = tokens, regex.compile(pattern)
        self._hash = PerfectHash(tokens)
        self._at = np.empty(len(tokens), np.int64)
        self._at[self._hash.slots] = np.arange(len(tokens))
        self._at = self._at.tolist()
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._table = WordTable(self._words, self._texts) if pattern == SPLIT_PATTERN else None

    def merge(self, piece: bytes) -> list[int]:
        """Join the pair of lowest rank, leftmost first, until no pair is a token."""
        n, rank = len(piece), self._ranks.get
        end = list(range(1, n + 1))  # the part that starts at i ends before end[i]; 0 once it is merged away
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := rank(piece[i : end[stop]])) is not None:
                    heappush(heap, (r, i, end[stop]))
            if i and (r := rank(piece[before[i] : stop])) is not None:
                heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self._ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def _pretokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        distinct = {p: i for i, p in enumerate(dict.fromkeys(pieces))}
        keys = [p.encode() for p in distinct]
        found = []
        for key, slot in zip(keys, self._hash.lookup(keys)):
            token = self._at[slot]
            found.append([token] if self._tokens[token] == key else self.merge(key))
        count = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum()))
        first = np.cumsum(count) - count
        at = np.fromiter(map(distinct.__getitem__, pieces), np.int64, len(pieces))
        count = count[at]
        ends = np.cumsum(count)
        return flat[np.repeat(first[at] - ends + count, count) + np.arange(int(count.sum()))], count

    def _grouped(self, pieces: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, count = self._pretokens(pieces)
        ends = np.concatenate([[0], np.cumsum(count)])[np.cumsum(sizes)]
        return ids, np.diff(np.concatenate([[0], ends]))

    def _texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self._split.findall(t) for t in texts]
        return self._grouped(list(chain.from_iterable(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Splits many words in one call; the pre-tokens that begin with a space tell them apart."""
        pieces = list(chain.from_iterable(
            self._split.findall(" " + " ".join(words[i : i + WORDS_PER_CALL])) for i in range(0, len(words), WORDS_PER_CALL)))
        first = np.flatnonzero(np.fromiter((p[0] == " " for p in pieces), bool, len(pieces)))
        return self._grouped(pieces, np.diff(np.append(first, len(pieces))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one uint32 array, and the number of ids of each text."""
        return self._table.encode(texts) if self._table else self._texts(texts)


@lru_cache(maxsize=1)
def byte_pair_encoder(tokens: tuple[bytes, ...], pattern: str) -> BytePairEncoder:
    """One encoder for all tasks that a Python worker runs in turn, so that its word table stays warm."""
    return BytePairEncoder(list(tokens), pattern)


def encode_texts(
    docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    A null or empty text has no ids. Repeated rows are encoded each.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(tokens))  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(shipped.value, pattern)
        for batch in text_slices(batches, text_col):
            ids, counts = encoder.encode(texts_of(batch, text_col))
            buffer, ends = memoryview(ids.astype("<u4", copy=False).tobytes()), (4 * np.cumsum(counts)).tolist()
            parts = [buffer[a:b] for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(map(bytes, parts), pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), text_col).mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for, to ``doc_id`` and ``ids``."""
    shipped = encoded.sparkSession.sparkContext.broadcast(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shipped.value.__getitem__
        for batch in text_slices(batches, "ids"):
            decoded = [b"".join(map(token, np.frombuffer(i, "<u4").tolist())) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
