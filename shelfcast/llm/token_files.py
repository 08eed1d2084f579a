"""Token-id files in patched frame-of-reference blocks.

A dataset is written by Spark, so it works on any store and a lost executor
leaves no half-written file. Each row is a segment: a run of whole documents
in ascending id order with their ids in one self-contained byte string:

    magic ``PFR1``, uint32 number of ids, uint32 number of blocks
    per block: uint32 minimum | uint8 width | uint8 number of exceptions
    per block: uint32 start of its packed values, counted in 8-byte words
    packed values: 256 a block, ``width`` bits each, after subtracting the minimum
    exceptions of all blocks: uint8 place in the block | uint32 value above the minimum

The width of a block covers 90 % of its values; larger ones are exceptions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_slices, texts_of
from shelfcast.llm.tokens import text_encoder

MAGIC = b"PFR1"
BLOCK = 256
LANES = 64
COVERED = BLOCK * 9 // 10
SEGMENT_SCHEMA = "shard int, segment int, start long, n_ids long, doc_ids array<long>, n_tokens array<long>, payload binary"


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def encode_blocks(ids: np.ndarray) -> bytes:
    """One segment's byte string for an array of unsigned 32-bit ids."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    above = np.empty(blocks * BLOCK, np.uint32)
    above[:n] = ids
    above[n:] = ids[-1] if n else 0
    above = above.reshape(blocks, BLOCK)
    low = above.min(axis=1) if blocks else np.zeros(0, np.uint32)
    above = above - low[:, None]
    widths = _bit_lengths(np.partition(above, COVERED, axis=1)[:, COVERED]) if blocks else np.zeros(0, np.uint8)
    outlier = (above >> np.minimum(widths, 31)[:, None]) > (widths == 32)[:, None]
    block, place = np.nonzero(outlier)
    exceptions = above[block, place]
    above[block, place] = 0
    words = widths.astype(np.int64) * (BLOCK // 64)
    starts = np.cumsum(words) - words
    packed = np.zeros(int(words.sum()), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        lanes = np.ascontiguousarray(above[chosen].reshape(-1, LANES).T).astype(np.uint64)
        out = np.zeros((width, lanes.shape[1]), np.uint64)
        for lane in range(LANES):
            word, shift = divmod(lane * width, 64)
            out[word] |= lanes[lane] << np.uint64(shift)
            if shift + width > 64:
                out[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
        packed[starts[chosen][:, None] + np.arange(width * BLOCK // 64)] = out.T.reshape(len(chosen), -1)
    return b"".join([
        MAGIC, np.array([n, blocks], "<u4").tobytes(), low.astype("<u4").tobytes(), widths.tobytes(),
        outlier.sum(axis=1).astype(np.uint8).tobytes(), starts.astype("<u4").tobytes(), packed.astype("<u8").tobytes(),
        place.astype(np.uint8).tobytes(), exceptions.astype("<u4").tobytes(),
    ])


def decode_blocks(payload: bytes) -> np.ndarray:
    """The ids of a segment as an array of unsigned 32-bit integers."""
    if payload[:4] != MAGIC:
        raise ValueError("not a token segment")
    n, blocks = np.frombuffer(payload, "<u4", 2, 4).tolist()
    at = 12

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(payload, kind, count, at)
        at += found.nbytes
        return found

    low, widths, outliers, starts = take("<u4", blocks), take("u1", blocks), take("u1", blocks), take("<u4", blocks)
    packed = take("<u8", int(widths.sum(dtype=np.int64)) * (BLOCK // 64))
    place, exceptions = take("u1", int(outliers.sum(dtype=np.int64))), take("<u4", int(outliers.sum(dtype=np.int64)))
    above = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        words = np.ascontiguousarray(
            packed[starts[chosen].astype(np.int64)[:, None] + np.arange(width * BLOCK // 64)].reshape(-1, width).T)
        lanes = np.empty((LANES, words.shape[1]), np.uint32)
        mask = np.uint64((1 << width) - 1)
        for lane in range(LANES):
            word, shift = divmod(lane * width, 64)
            value = words[word] >> np.uint64(shift)
            if shift + width > 64:
                value = value | words[word + 1] << np.uint64(64 - shift)
            lanes[lane] = value & mask
        above[chosen] = lanes.T.reshape(len(chosen), BLOCK)
    above[np.repeat(np.arange(blocks), outliers), place] = exceptions
    return (above + low[:, None]).reshape(-1)[:n]


def write_token_files(
    docs: DataFrame, definition: str, path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending document order.

    A null text is empty: its document is the end id alone. Equal document ids
    stay next to each other; a null id sorts first. Texts are range-partitioned
    by id before encoding, so only text is shuffled and encoding runs once.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = text_encoder(shipped.value), TaskContext.get().partitionId(), 0
        for number, batch in enumerate(text_slices(batches, text_col)):
            ids, counts = encoder.encode(texts_of(batch, text_col))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "segment": pa.array([number], pa.int32()),
                "start": pa.array([start], pa.int64()), "n_ids": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.array([batch.column(id_col).to_pylist()], pa.list_(pa.int64())),
                "n_tokens": pa.array([(counts + 1).tolist()], pa.list_(pa.int64())),
                "payload": pa.array([encode_blocks(ids)], pa.binary()),
            })
            start += len(ids)

    ordered = docs.select(F.col(id_col).cast("long").alias(id_col), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and its ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, end id included.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("ids")).collect()  # one number a file
    before, total = {}, 0
    for row in sorted(shards):
        before[row["shard"]] = total
        total += row["ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, start, doc_ids, n_tokens, payload = (batch.column(c)[row] for c in ("shard", "start", "doc_ids", "n_tokens", "payload"))
                counts = n_tokens.values.to_numpy()
                ends = np.cumsum(counts)
                buffer = decode_blocks(payload.as_py()).astype("<u4", copy=False).tobytes()
                cuts = pa.array(np.append(0, 4 * ends), pa.int64())
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, cuts.buffers()[1], pa.py_buffer(buffer)])
                first = before[shard.as_py()] + start.as_py()
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(first + ends - counts), pa.array(counts), ids.cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    columns = segments.select("shard", "start", "doc_ids", "n_tokens", "payload")
    return columns.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
