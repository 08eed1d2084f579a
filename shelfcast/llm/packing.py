"""Pack documents into fixed-length training sequences with a grouping genetic algorithm.

A packing is a list of bins (sequences). Crossover injects whole well-filled
bins of one parent into the other, drops the bins that held the same pieces,
and places the displaced pieces by best fit. The pieces are spread over
islands of bounded size that evolve in parallel; between two epochs each
island passes the length patterns of its fullest bins on to the next island,
which rebuilds them from its own pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_slices, texts_of
from shelfcast.llm.tokens import text_encoder
from shelfcast.session import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Cut each document's ids (its text's, then ``end_id``) into pieces of at most ``capacity``.

    Only documents above ``capacity`` are cut: into full pieces, after a first
    piece that holds the remainder. A null text is empty, so its document is
    the end id alone. ``ids_crc32`` is the checksum of the ids as little-endian
    unsigned 32-bit integers; ``with_ids`` adds these bytes as column ``ids``.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shipped.value)
        for batch in text_slices(batches, text_col):
            ids, counts = encoder.encode(texts_of(batch, text_col))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4", copy=False)
            totals = counts + 1
            pieces = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = totals - (pieces - 1) * capacity
            start = np.where(number == 0, 0, head[row] + (number - 1) * capacity)
            length = np.where(number == 0, head[row], capacity)
            at = 4 * (start + (np.cumsum(totals) - totals)[row])
            buffer = memoryview(ids.tobytes())
            parts = [buffer[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
            columns = [
                batch.column(id_col).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(map(zlib.crc32, parts), pa.int64()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(map(bytes, parts), pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = PIECE_SCHEMA + (", ids binary" if with_ids else "")
    return docs.select(F.col(id_col).cast("long").alias(id_col), text_col).mapInArrow(cut, schema)


class _Packing:
    """Bins of piece numbers with a best-fit index of their free room."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._rooms = 0  # bit r is set while some bin has room r

    def add_bin(self, pieces: list[int]) -> None:
        room = self.capacity - sum(self.lengths[p] for p in pieces)
        self.bins.append(pieces)
        self.free.append(room)
        self._by_room[room].append(len(self.bins) - 1)
        self._rooms |= 1 << room

    def best_fit(self, piece: int) -> None:
        """Put the piece where it leaves least room; open a bin if it fits nowhere."""
        need = self.lengths[piece]
        fitting = self._rooms >> need
        if not fitting:
            self.add_bin([piece])
            return
        room = need + (fitting & -fitting).bit_length() - 1
        bins = self._by_room[room]
        at = bins.pop()
        if not bins:
            self._rooms &= ~(1 << room)
        self.bins[at].append(piece)
        self.free[at] = room - need
        self._by_room[room - need].append(at)
        self._rooms |= 1 << (room - need)

    def fitness(self) -> tuple[int, int]:
        """Fewer bins first; then room gathered in few bins rather than spread over many."""
        return len(self.bins), -sum(r * r for r in self.free)


def _fill(lengths: list[int], capacity: int, kept: list[list[int]], loose: list[int]) -> _Packing:
    packing = _Packing(lengths, capacity)
    for pieces in kept:
        packing.add_bin(list(pieces))
    for piece in loose:
        packing.best_fit(piece)
    return packing


def _longest_first(pieces, lengths: list[int], random: Random, spread: float) -> list[int]:
    return sorted(pieces, key=lambda p: (-lengths[p] * (1 + spread * random.random()), p))


def _crossover(into: _Packing, bins: list[list[int]], random: Random) -> _Packing:
    injected = {p for b in bins for p in b}
    kept, displaced = list(bins), []
    for own in into.bins:
        if injected.isdisjoint(own):
            kept.append(own)
        else:
            displaced += [p for p in own if p not in injected]
    return _fill(into.lengths, into.capacity, kept, _longest_first(displaced, into.lengths, random, 0.0))


def _from_patterns(patterns: list[list[int]], lengths: list[int]) -> list[list[int]]:
    """Bins with the given piece lengths, as far as pieces of these lengths are left."""
    at: dict[int, list[int]] = {}
    for p, length in enumerate(lengths):
        at.setdefault(length, []).append(p)
    bins = []
    for pattern in patterns:
        taken = []
        for length in pattern:
            if not at.get(length):
                break
            taken.append(at[length].pop())
        if len(taken) == len(pattern):
            bins.append(taken)
        else:
            for p in taken:
                at[lengths[p]].append(p)
    return bins


def evolve(
    lengths: list[int], capacity: int, seed: int, population: int = 4, generations: int = 12,
    start: list[list[int]] | None = None, patterns: list[list[int]] | None = None,
) -> list[list[int]]:
    """Best packing found of pieces 0..n-1 into bins of ``capacity``.

    Ends early at the fewest bins that the total length allows. ``start`` is
    an earlier packing to go on from, ``patterns`` are another island's
    fullest bins as lists of lengths.
    """
    if not lengths:
        return []
    random = Random(seed)
    fewest = -(-sum(lengths) // capacity)
    everyone = range(len(lengths))
    best = _fill(lengths, capacity, start or [], [] if start else _longest_first(everyone, lengths, random, 0.0))
    if len(best.bins) == fewest:
        return best.bins
    people = [best]
    if patterns:
        people.append(_crossover(best, _from_patterns(patterns, lengths), random))
    while len(people) < population:
        people.append(_fill(lengths, capacity, [], _longest_first(everyone, lengths, random, 0.3)))
    for _ in range(generations):
        people.sort(key=_Packing.fitness)
        if len(people[0].bins) == fewest:
            break
        donor, into = random.sample(people, 2)
        full = sorted(range(len(donor.bins)), key=donor.free.__getitem__)[: max(1, len(donor.bins) // 2)]
        chosen = [donor.bins[i] for i in full if random.random() < 0.5]
        people[-1] = _crossover(into, chosen, random)
    return min(people, key=_Packing.fitness).bins


def pack_pieces(pieces: DataFrame, capacity: int = 2048, island_pieces: int = 8192, elites: int = 64) -> DataFrame:
    """Place every piece (columns ``doc_id, piece, start, length``, more may follow) in a sequence.

    Adds ``sequence_id`` and ``offset``: the pieces of a sequence follow each
    other from 0 without gaps. Islands are filled by a hash of the piece, so a
    frequent source or length never gathers in one task. Each island holds
    about ``island_pieces`` rows at any input size and leaves at most its last
    sequences part-filled. An empty input gives an empty result.
    """
    islands = max(1, -(-pieces.count() // island_pieces))
    spread = pieces.withColumn("island", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(islands)).cast("int"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def ordered(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)

    def first_epoch(rows: pd.DataFrame) -> pd.DataFrame:
        rows = ordered(rows)
        bins = evolve(rows["length"].tolist(), capacity, seed=int(rows["island"][0]))
        return _placed(rows, bins, rows["length"].to_numpy())

    def second_epoch(rows: pd.DataFrame, migrants: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return rows.assign(offset=0)
        rows = ordered(rows)
        lengths = rows["length"].tolist()
        earlier = [g.tolist() for g in rows.groupby("sequence_id", sort=True).indices.values()]
        bins = evolve(lengths, capacity, seed=~int(rows["island"][0]), start=earlier,
                      patterns=[list(map(int, p)) for p in migrants.sort_values("rank")["pattern"]])
        return _placed(rows, bins, rows["length"].to_numpy())

    placed_columns = columns + ", island int, sequence_id long, offset long"
    packed = materialize(spread.groupBy("island").applyInPandas(first_epoch, placed_columns), "packing-epoch")
    if islands == 1:
        return packed.drop("island")
    patterns = (
        packed.where(F.col("length") < capacity).groupBy("island", "sequence_id")
        .agg(F.sum("length").alias("filled"), F.sort_array(F.collect_list("length"), asc=False).alias("pattern"))
        .withColumn("rank", F.row_number().over(_fullest_first()))
        .where(F.col("rank") <= elites)
        .select(F.pmod(F.col("island") + 1, F.lit(islands)).cast("int").alias("island"), "rank", "pattern")
    )
    return (
        packed.drop("offset").groupBy("island").cogroup(patterns.groupBy("island"))
        .applyInPandas(second_epoch, placed_columns).drop("island")
    )


def _fullest_first():
    from pyspark.sql import Window

    return Window.partitionBy("island").orderBy(F.desc("filled"), F.desc(F.size("pattern")), "sequence_id")


def _placed(rows: pd.DataFrame, bins: list[list[int]], lengths: np.ndarray) -> pd.DataFrame:
    order = np.fromiter((p for b in bins for p in b), np.int64, len(rows))
    number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    ends = np.cumsum(lengths[order])
    begins = ends - lengths[order]
    first = np.searchsorted(number, np.arange(len(bins)))
    sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    sequence[order] = (int(rows["island"].iloc[0]) << 32) + number
    offset[order] = begins - begins[first][number]
    return rows.assign(sequence_id=sequence, offset=offset)


def sequence_ids(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and its ids as one binary value.

    Needs the ``ids`` column of ``token_pieces(with_ids=True)``; a sequence has
    at most ``capacity`` ids, so each group is bounded.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
