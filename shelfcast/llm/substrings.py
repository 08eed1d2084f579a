"""Remove passages that occur more than once, by relative Lempel-Ziv parsing.

A reference block is the text around an anchor: of each run of ``window``
words, the ``ANCHOR`` words with the smallest hash, which equal runs share.
The first place of each anchor is its reference. At every other place the
text is factored against the reference: the match grows from the anchor to
both sides, one run of ``window`` words at a time, until the words differ.
Such a factor is a duplicate span in both texts. Runs that cross a factor's
ends don't match this reference but may match another text, so they are
looked up one by one.

Most anchors occur once and need not travel. A first pass counts them; only
blocks whose anchor repeats are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_slices
from shelfcast.llm.words import hashed_words, rolling, word_lists

ANCHOR = 8
# Size of the table that tells repeated anchors, in bits: 16 MB whatever the input. A fuller
# table lets more blocks through to the exact count, and never loses one.
FILTER_BITS = 1 << 27


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value, the first if tied, of each run of ``width`` neighbours."""
    place, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        span += step
    return place


def _anchors(hashes: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all blocks that lie within one text, with the place and hash of each one's anchor."""
    none = np.zeros(0, np.int64)
    if len(hashes) < window:
        return none, none, none.view(np.uint64)
    width = min(ANCHOR, window)
    runs = rolling(hashes, width)
    place = _smallest(runs, window - width + 1)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(hashes))
    starts = np.flatnonzero(left[: len(place)] >= window)
    place = place[starts]
    return starts, place, runs[place]


def _repeated_anchors(docs: DataFrame, window: int, text_col: str) -> np.ndarray:
    """Bit table of the anchors found at more than one place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            _, place, anchors = _anchors(*hashed_words(word_lists(batch, text_col)), window)
            found, times = np.unique(anchors[np.diff(place, prepend=-1) != 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["anchor", "times"])

    bit = F.pmod(F.col("anchor"), F.lit(FILTER_BITS)) + 1  # Spark counts bits and pages from 1
    pages = (
        docs.select(text_col).mapInArrow(count, "anchor long, times long")
        .groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1")
        .groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    )
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for page, bits in pages.collect():  # FILTER_BITS at most
        table[(page - 1) * len(bits) : page * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First element and length of each run of consecutive numbers in an ascending array."""
    first = np.flatnonzero(np.diff(starts, prepend=starts[:1] - 2) != 1)
    return starts[first], np.diff(np.append(first, len(starts)))


def _blocks(docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """The block at every repeated anchor: fingerprints of the runs of words from ``start`` that share the anchor.

    ``lead`` words lie between ``start`` and the anchor. Blocks that recur as a
    whole within a slice of a few megabytes are settled there (``settled``, no
    ``prints``) and sent on once, so that a passage copied into most documents
    adds one row for each slice and not one for each copy.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, window, text_col))  # FILTER_BITS

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shipped.value
        for batch in text_slices(batches, text_col):
            hashes, sizes = hashed_words(word_lists(batch, text_col))
            starts, place, anchors = _anchors(hashes, sizes, window)
            bit = (anchors & np.uint64(FILTER_BITS - 1)).astype(np.int64)
            repeated = (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            starts, place, anchors = starts[repeated], place[repeated], anchors[repeated]
            if not len(starts):
                continue
            prints = rolling(hashes, window)[starts]
            first = np.flatnonzero(np.diff(place, prepend=-1) != 0)
            length = np.diff(np.append(first, len(starts)))
            _, sent, same, times = np.unique(np.add.reduceat(prints, first), return_index=True, return_inverse=True, return_counts=True)
            settled, runs = _runs(starts[np.repeat(times[same] > 1, length)])
            sizes_sent = length[sent]
            offsets = np.append(0, np.cumsum(sizes_sent))
            values = prints[np.repeat(first[sent] - offsets[:-1], sizes_sent) + np.arange(offsets[-1])]
            at = np.concatenate([starts[first[sent]], settled])
            ends = np.cumsum(sizes)
            row = np.searchsorted(ends, at, side="right")
            none = np.zeros(len(settled), np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([anchors[first[sent]], hashes[settled] + settled.astype(np.uint64)]).view(np.int64)),
                batch.column(id_col).take(pa.array(row)),
                pa.array(at - (ends - sizes)[row], pa.int64()),
                pa.array(np.concatenate([(place - starts)[first[sent]], none]), pa.int32()),
                pa.array(np.concatenate([sizes_sent, runs])),
                pa.array(np.arange(len(at)) >= len(sent)),
                pa.ListArray.from_arrays(pa.array(np.append(offsets, none + offsets[-1]), pa.int32()), pa.array(values.view(np.int64))),
            ], names=["anchor", "doc_id", "start", "lead", "blocks", "settled", "prints"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), text_col).mapInArrow(
        look_up, "anchor long, doc_id long, start long, lead int, blocks long, settled boolean, prints array<long>")


def duplicate_factors(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``start`` and ``blocks``: so many repeated runs of ``window`` words begin at neighbouring words from ``start``."""
    here = Window.partitionBy("anchor").orderBy(F.desc(F.size("prints")), "doc_id", "start")
    blocks = _blocks(docs, window, id_col, text_col).select(
        "*", F.row_number().over(here).alias("n"), F.first(F.struct("doc_id", "start", "lead", "prints")).over(here).alias("reference"))
    # Runs of both places that lie alike around the anchor; matching ones are neighbours.
    shift = F.col("reference.lead") - F.col("lead")
    blocks = blocks.withColumn("shift", shift).withColumn("matches", F.transform(
        "prints", lambda run, i: F.coalesce(run == F.get("reference.prints", i + F.col("shift")), F.lit(False))))
    begin = F.array_position("matches", F.lit(True)) - 1
    length = F.size(F.filter("matches", lambda m: m)).cast("long")

    def span(doc_id: Column, start: Column, blocks: Column, run: Column | None = None) -> Column:
        key = F.xxhash64(doc_id, start) if run is None else run
        return F.struct(
            key.alias("run"), doc_id.alias("doc_id"), start.cast("long").alias("start"), blocks.alias("blocks"), F.lit(run is None).alias("settled"))

    own = span(F.col("doc_id"), F.col("start") + begin, length)
    theirs = span(F.col("reference.doc_id"), F.col("reference.start") + begin + F.col("shift"), length)
    crossing = F.filter(
        F.transform("prints", lambda run, i: F.when(~F.get("matches", i), span(F.col("doc_id"), F.col("start") + i, F.lit(1).cast("long"), run))),
        lambda s: s.isNotNull())
    factors = blocks.where("settled or n > 1").select(F.inline(
        F.when(F.col("settled"), F.array(span(F.col("doc_id"), F.col("start"), F.col("blocks"))))
        .when(length > 0, F.concat(F.array(own, theirs), crossing)).otherwise(crossing)))
    places = F.count("*").over(Window.partitionBy("run"))
    return factors.withColumn("places", places).where("settled or places > 1").select("doc_id", "start", "blocks")


def remove_duplicate_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", keep_layout: bool = False,
) -> DataFrame:
    """Drop every word that lies in a repeated run of ``window`` words; all copies go, the first one too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the words left,
    joined by single spaces (``keep_layout`` leaves texts that lose nothing as
    they are). Occurrences are judged on the input texts, within
    one text as well. Null and short texts lose nothing, nor do rows without an id,
    though their passages count as occurrences. Rows that share an id also share
    their spans, so ids should be unique.
    """
    spans = duplicate_factors(docs, window, id_col, text_col).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "blocks")).alias("spans")).select(
        "doc_id", F.col("spans.start").alias("starts"), F.col("spans.blocks").alias("blocks"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    joined = texts.join(spans.hint("shuffle_hash"), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            removed, kept, words = [], [], word_lists(batch, "text")
            for text, own, starts, blocks in zip(batch.column("text"), words, batch.column("starts"), batch.column("blocks")):
                if starts.values is None or not own:
                    removed.append(0)
                    kept.append((text.as_py() or "").encode() if keep_layout else b" ".join(own))
                    continue
                begin, length = starts.values.to_numpy(), blocks.values.to_numpy()
                edges = np.zeros(len(own) + 1, np.int64)
                np.add.at(edges, np.minimum(begin, len(own)), 1)
                np.add.at(edges, np.minimum(begin + length + window - 1, len(own)), -1)
                stays = np.cumsum(edges[:-1]) == 0
                removed.append(int(len(own) - stays.sum()))
                kept.append(b" ".join([own[i] for i in np.flatnonzero(stays).tolist()]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ], names=["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
