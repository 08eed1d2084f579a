"""Groups of embeddings that point the same way, by an epsilon grid order join.

Vectors are scaled to unit length, so a cosine bound is a bound on their
distance. They are sorted by the cells of a grid on their leading principal
dimensions, with cells as wide as that distance, and cut into blocks of
consecutive vectors. A pair of blocks is joined by halving the longer of its two
intervals; a pair of intervals is skipped once the boxes around them lie
further apart than the distance. Only what no box rules out is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.whitening import eigenvectors, matrix, sum_of_products, with_finite_vectors
from shelfcast.session import materialize

GRID_DIMENSIONS = 8
BLOCK_BYTES = 8 << 20  # of vectors; one task holds two blocks
INTERVAL_ROWS = 512  # compared at once
ROUNDING = 1e-5  # of a product in single precision; closer calls are repeated in double precision


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give rows linked by ``a`` and ``b`` the smallest label among them, in place; a label is a row of its group."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        differ = low != high
        if not differ.any():
            return
        a, b = a[differ], b[differ]
        np.minimum.at(labels, high[differ], low[differ])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_intervals(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], distance: float, same: bool) -> Iterator[tuple[int, int]]:
    """Pairs of intervals whose boxes (lowest, highest corners) lie within ``distance``; of a sequence with itself, each pair once."""
    pairs = [((0, len(left[0])), (0, len(right[0])))]
    while pairs:
        (a, b), (c, d) = pairs.pop()
        if same and d <= a:
            continue
        gap = np.maximum(left[0][a:b].min(axis=0) - right[1][c:d].max(axis=0), right[0][c:d].min(axis=0) - left[1][a:b].max(axis=0))
        if np.linalg.norm(gap.clip(0)) > distance:
            continue
        if b - a == d - c == 1:
            yield a, c
        elif b - a >= d - c:
            pairs += [((a, (a + b) // 2), (c, d)), (((a + b) // 2, b), (c, d))]
        else:
            pairs += [((a, b), (c, (c + d) // 2)), ((a, b), ((c + d) // 2, d))]


def join_blocks(left: np.ndarray, right: np.ndarray | None, copies: np.ndarray, axes: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each unit vector, weighed by the ``copies`` of those it links with, and its label.

    ``right`` is None to join a block with itself. Both results, and ``copies``, hold the left block's rows, then the right one's.
    """
    other = left if right is None else right
    shift = 0 if right is None else len(left)
    links, labels = np.zeros(len(copies), np.int64), np.arange(len(copies))

    def boxes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(0, len(unit), INTERVAL_ROWS)
        turned = unit @ axes
        return np.minimum.reduceat(turned, starts), np.maximum.reduceat(turned, starts)

    short_left, short_other = left.astype(np.float32), other.astype(np.float32)
    for a, b in near_intervals(boxes(left), boxes(other), np.sqrt(2 - 2 * cosine) + ROUNDING, right is None):
        a, b = a * INTERVAL_ROWS, b * INTERVAL_ROWS
        products = short_left[a : a + INTERVAL_ROWS] @ short_other[b : b + INTERVAL_ROWS].T
        rows, columns = np.nonzero(products >= cosine - ROUNDING)
        close = np.abs(products[rows, columns] - cosine) <= ROUNDING
        rows, columns = rows + a, columns + b
        linked = np.ones(len(rows), bool)
        linked[close] = np.einsum("ij,ij->i", left[rows[close]], other[columns[close]]) >= cosine
        if right is None:
            linked &= rows < columns
        rows, columns = rows[linked], columns[linked] + shift
        np.add.at(links, rows, copies[columns])
        np.add.at(links, columns, copies[rows])
        merge_labels(labels, rows, columns)
    return links, labels


def similar_vectors(rows: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two vectors are linked if their cosine is at least ``cosine`` (over 0).
    ``n_links`` counts the rows linked directly, ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the row with that id. Equal vectors
    are compared once and counted as often as they occur. Vectors that are
    null, zero or of another length than most, that hold null or non-finite
    components, and rows without an id link with nothing. Rows that share an id
    count their own links but are one in ``component_id``.
    """
    read = with_finite_vectors(rows, id_col, vector_col)
    usable = F.col("vec_id").isNotNull() & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = materialize(
        read.where(usable).groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    alone = read.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    some = distinct.select(F.size("vector").alias("n")).first()
    if some is None:
        return alone

    # A column of ones yields the sums and the count along with the products.
    moments = sum_of_products(distinct, lambda batch: np.pad(_unit(matrix(batch.column("vector"))), ((0, 0), (0, 1)), constant_values=1))
    mean = moments[-1, :-1] / moments[-1, -1]
    axes = eigenvectors(moments[:-1, :-1] / moments[-1, -1] - np.outer(mean, mean))[1]
    width = np.sqrt(2 - 2 * cosine)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = np.floor(_unit(matrix(batch.column("vector"))) @ axes[:, :GRID_DIMENSIONS] / width).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(cell.tolist(), pa.list_(pa.int32())), *batch.columns], names=["cell", *batch.schema.names])

    ordered = distinct.mapInArrow(cells, "cell array<int>, vector array<double>, first long, copies long").orderBy("cell")
    ordered = materialize(ordered.drop("cell").withColumn("row", F.monotonically_increasing_id()), "grid-order")
    # The number's upper bits name the task that sorted the row, its lower 33 bits the place there.
    sorted_by = F.shiftright("row", 33)
    sizes = ordered.groupBy(sorted_by.alias("task")).agg(F.count("*").alias("n"))  # a row for each task
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    block_rows = max(INTERVAL_ROWS, BLOCK_BYTES // (8 * some["n"]))
    place = F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    placed = ordered.join(F.broadcast(sizes.select("task", before.alias("before"))), sorted_by == F.col("task")).select(
        "row", "first", "copies", "vector", F.floor(place / block_rows).cast("int").alias("block"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("row").combine_chunks()
        unit = _unit(matrix(table.column("vector").combine_chunks()))
        turned = unit @ axes
        columns = {c: pa.array([table.column(c).to_numpy().tobytes()], pa.binary()) for c in ("row", "first", "copies")}
        return pa.table({
            "block": table.column("block").slice(0, 1), "low": pa.array([turned.min(axis=0).tolist()]), "high": pa.array([turned.max(axis=0).tolist()]),
            **columns, "unit": pa.array([unit.tobytes()], pa.binary())})

    blocks = materialize(placed.groupBy("block").applyInArrow(
        pack, "block int, low array<double>, high array<double>, row binary, first binary, copies binary, unit binary"), "blocks")
    boxes = blocks.select("block", "low", "high").orderBy("block").toPandas()  # a row for each block of vectors
    low, high = np.stack(boxes["low"]), np.stack(boxes["high"])

    def partners(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a in frame["a"].tolist():
                gap = np.maximum(low[a] - high[a:], low[a:] - high[a]).clip(0)
                near = np.flatnonzero(np.linalg.norm(gap, axis=1) <= width + ROUNDING) + a
                yield pd.DataFrame({"a": np.int32(a), "b": near.astype(np.int32)})

    pairs = blocks.select(F.col("block").alias("a")).mapInPandas(partners, "a int, b int")
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    tasks = min(4096, len(boxes) * (len(boxes) + 1) // 2)
    met = sides.join(blocks.drop("low", "high"), "block").repartition(tasks, "a", "b")

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        numbers = {c: [np.frombuffer(v, np.int64) for v in table.column(c).to_pylist()] for c in ("row", "first", "copies")}
        units = [np.frombuffer(v, np.float64).reshape(len(r), -1) for v, r in zip(table.column("unit").to_pylist(), numbers["row"])]
        row, first, copies = (np.concatenate(numbers[c]) for c in ("row", "first", "copies"))
        links, labels = join_blocks(units[0], units[1] if len(units) > 1 else None, copies, axes, cosine)
        some = np.flatnonzero(links)
        return pa.table({"row": row[some], "links": links[some], "a": first[some], "b": first[labels[some]]})

    found = materialize(met.groupBy("a", "b").applyInArrow(join, "row long, links long, a long, b long"), "vector-links")
    groups = connected_components(found.select("a", "b"))
    classes = (
        ordered.join(found.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    return read.where(usable).join(classes, "vector").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")).unionByName(alone)
