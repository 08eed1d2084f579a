"""Whitened embeddings: their principal components, each scaled to unit variance.

Vectors are put on a grid of whole numbers and each distinct grid vector
counts once, so copies don't weigh on the covariance. The covariance is summed
over Spark's tasks. Its eigenvectors are first found in single precision, then
corrected by the matrix-multiplication iteration of Ogita and Aishima in double
precision; eigenvalues too close for it to tell apart are solved again by
themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize

WIDTHS = (1, 2, 4, 8)  # bytes of a stored grid number
LARGEST = 2.0**56  # components beyond it have no grid number


def with_finite_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles); ``vector`` is null unless it has finite components only and the usual length.

    The usual length is the most frequent one, the smaller of two equally frequent ones.
    """
    found = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usual = found.where(finite).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    return found.withColumn("vector", F.when(finite & (F.size("vector") == usual.select("n").scalar()), F.col("vector")))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, whose lists are equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(numbers: np.ndarray) -> list[bytes]:
    """Each row in the fewest bytes that hold all its numbers, so equal rows have equal bytes."""
    limits = np.array([2.0 ** (8 * w - 1) for w in WIDTHS])
    widths = np.searchsorted(limits, np.maximum(numbers.max(axis=1) + 1.0, -numbers.min(axis=1).astype(float)))
    out = [b""] * len(numbers)
    for w in np.unique(widths).tolist():
        for i in np.flatnonzero(widths == w).tolist():
            out[i] = numbers[i].astype(f"<i{WIDTHS[w]}").tobytes()
    return out


def _unpacked(packed: list[bytes], dimensions: int) -> np.ndarray:
    out = np.empty((len(packed), dimensions), np.int64)
    lengths = np.fromiter(map(len, packed), np.int64, len(packed))
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        out[at] = np.frombuffer(b"".join(packed[i] for i in at.tolist()), f"<i{length // dimensions}").reshape(len(at), -1)
    return out


def sum_of_products(rows: DataFrame, read: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """X'X of the matrix X that ``read`` makes of each batch; one row of it per task and dimension is shuffled."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = read(batch)
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], names=["i", "cells"])

    def add(table: pa.Table) -> pa.Table:
        cells = matrix(table.column("cells").combine_chunks()).sum(axis=0)
        return pa.table({"i": table.column("i").slice(0, 1), "cells": pa.array([cells.tolist()], pa.list_(pa.float64()))})

    schema = "i int, cells array<double>"
    parts = rows.mapInArrow(multiply, schema).groupBy("i").applyInArrow(add, schema).collect()  # one row per dimension
    return np.array([r["cells"] for r in sorted(parts)])


def eigenvectors(symmetric: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = np.linalg.norm(symmetric)
    if not size:
        return np.zeros(len(symmetric)), np.eye(len(symmetric))
    a = symmetric / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    tiny = np.finfo(np.float64).eps
    last = np.inf
    for _ in range(rounds):
        slant = np.eye(len(a)) - x.T @ x
        seen = x.T @ a @ x
        values = np.diag(seen) / (1 - np.diag(slant))
        blur = 2 * (np.linalg.norm(seen - np.diag(values)) + np.linalg.norm(slant))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > blur
        turn = np.where(apart, (seen + values[None, :] * slant) / np.where(apart, gaps, 1), 0)
        # Exact turns and their transposes add up to the slant; held to that, rounding can't make the vectors lean.
        step = (turn - turn.T + slant) / 2
        x = x + x @ step
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        solved = False
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > blur) + 1):
            # Less their mean, a cluster's values differ by far more than single precision rounds off.
            part = x[:, cluster].T @ (a @ x[:, cluster] - x[:, cluster] * values[cluster].mean())
            if np.abs(part - np.diag(np.diag(part))).max() > 8 * tiny:
                inner = np.linalg.eigh((part / np.abs(part).max()).astype(np.float32))[1][:, ::-1]
                x[:, cluster] = x[:, cluster] @ inner.astype(np.float64)
                solved = True
        change = np.abs(step).max()
        if not solved and change > last / 4:  # all that is left is rounding
            break
        last = np.inf if solved else change
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2  # turns by rounding between close values leave a second-order slant
    x = x / np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x) * size
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def whiten(rows: DataFrame, components: int = 16, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's leading components, scaled so that they have unit variance and no correlation.

    A vector's grid numbers are ``floor(scale * component) + 1000000``. Returns for
    each usable row (see ``with_finite_vectors``) and component: ``vec_id``;
    ``component``, from 1 by falling variance; ``n``, the number of distinct grid
    vectors; ``deviation``, the exact sum over the dimensions of
    ``(n * number - sum)^2``, null if it exceeds a long; ``whitened``;
    ``explained``, the component's share of the variance; ``identity_error``, the
    largest difference between the covariance of ``whitened``, measured over all
    distinct grid vectors, and the identity.

    Null and repeated ids are kept as they are. Vectors with components beyond
    ``LARGEST`` are left out like those that aren't finite. A component along which no vector
    differs has no ``whitened`` value and does not count for ``identity_error``; both
    are null, as is ``explained``, if there is no variance at all. An empty table
    gives no rows.
    """
    usable = with_finite_vectors(rows, id_col, vector_col).where(F.forall("vector", lambda x: F.abs(x) < LARGEST))

    def grid(batch: pa.RecordBatch) -> np.ndarray:
        return np.floor(scale * matrix(batch.column("vector"))).astype(np.int64)  # less the 1000000, which drops out

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(_packed(grid(batch)), pa.binary())], names=["packed"])

    # Copies are combined within each task before they are shuffled.
    distinct = materialize(usable.select("vector").mapInArrow(pack, "packed binary").distinct(), "grid-vectors")
    some = usable.select(F.size("vector").alias("n")).first()
    out = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if some is None:
        return rows.sparkSession.createDataFrame([], out)
    dimensions = some["n"]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = _unpacked(batch.column("packed").to_pylist(), dimensions).astype(object).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([list(map(str, sums))])], names=["n", "sums"])

    added = distinct.mapInArrow(total, "n long, sums array<string>").select("n", F.posexplode("sums").alias("i", "x"))
    added = added.groupBy("i").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).orderBy("i").collect()
    n, sums = added[0]["n"], [int(r["x"]) for r in added]  # one row per dimension
    mean = np.array([s / n for s in sums])

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return _unpacked(batch.column("packed").to_pylist(), dimensions) - mean

    values, vectors = eigenvectors(sum_of_products(distinct, centred) / n)
    variance = values.clip(0).sum()
    leading = min(components, dimensions)
    varies = values[:leading] > 1e-12 * variance
    scaled = vectors[:, :leading][:, varies] / np.sqrt(values[:leading][varies])
    error = None
    if varies.any():
        measured = sum_of_products(distinct, lambda batch: centred(batch) @ scaled) / n
        error = float(np.abs(measured - np.eye(len(measured))).max())
    explained = (values[:leading].clip(0) / variance).tolist() if variance else [None] * leading

    def deviations(numbers: np.ndarray) -> list[int | None]:
        largest = float(np.abs(numbers).max()) * n + float(max(map(abs, sums)))
        if largest**2 * dimensions < 2.0**62:
            return ((n * numbers - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((n * numbers.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
        return [d if d < 2**63 else None for d in exact]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = grid(batch)
            found = np.full((len(numbers), leading), np.nan)
            found[:, varies] = (numbers - mean) @ scaled
            repeated = np.repeat(np.arange(len(numbers)), leading)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(repeated)),
                pa.array(np.tile(np.arange(1, leading + 1, dtype=np.int32), len(numbers))),
                pa.array(np.full(len(repeated), n)),
                pa.array(deviations(numbers), pa.int64()).take(pa.array(repeated)),
                pa.array(found.reshape(-1), from_pandas=True),  # NaN becomes null
                pa.array(explained * len(numbers), pa.float64()),
                pa.array([error] * len(repeated), pa.float64()),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, out)
