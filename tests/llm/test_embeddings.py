"""Whitening and grouping of embeddings against plain computations on small tables built here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfcast.llm import similar
from shelfcast.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label string, vector int, n long"


def odd_vectors(count: int, dimensions: int) -> list[tuple]:
    """Random vectors, exact copies, close copies, one frequent vector, and rows that can take no part."""
    random = np.random.default_rng(3)
    vectors = list(random.normal(size=(count, dimensions)).astype(np.float32))
    vectors += vectors[:10] + [v + random.normal(size=dimensions).astype(np.float32) * s for v in vectors[:30] for s in (0.1, 0.3, 0.45)]
    vectors += [vectors[0]] * 40 + [2 * vectors[1], -vectors[2], 1e30 * vectors[3]]
    rows: list = [v.tolist() for v in vectors]
    rows += [None, [], [0.0] * dimensions, [math.nan] * dimensions, [1.0, None] + [0.0] * (dimensions - 2), [math.inf] * dimensions, [1.0]]
    return [(i * 3 + 1, v, "clash", 0, 0) for i, v in enumerate(rows)]


def usable(vector, dimensions: int) -> bool:
    return vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector)


@pytest.mark.parametrize("values", [
    [5, 3, 2, 1, 0.5, 0], [1, 1, 1, 1, 1, 1], [2, 1 + 1e-9, 1, 1 - 1e-9, 1e-3, 0], [1e6, 3 + 1e-5, 3, 3, 1e-6, 1e-6]])
def test_eigenvectors_of_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    symmetric = turn * np.array(values, float) @ turn.T
    symmetric = (symmetric + symmetric.T) / 2
    found, vectors = eigenvectors(symmetric)
    size = max(values)
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-14
    assert np.abs(symmetric @ vectors - vectors * found).max() < 1e-14 * size
    assert np.abs(found - np.array(sorted(values, reverse=True))).max() < 1e-14 * size


@pytest.mark.parametrize("components", [3, 16])
def test_whitening(spark, components):
    rows = odd_vectors(60, 6)
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components).collect()
    kept = {r[0]: [math.floor(64 * np.float64(np.float32(x))) + 1000000 for x in r[1]] for r in rows if usable(r[1], 6) and max(map(abs, r[1])) < 1e15}
    distinct = np.array(sorted(set(map(tuple, kept.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    leading = min(components, 6)
    assert len(found) == len(kept) * leading
    sign: dict[int, float] = {}
    for row in found:
        x, c = np.array(kept[row.vec_id]), row.component - 1
        assert (row.n, row.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        expected = (x - sums / n) @ vectors[:, c] / np.sqrt(values[c])
        if abs(expected) > 1e-3:
            assert abs(row.whitened / expected) == pytest.approx(1, rel=1e-9)
            assert sign.setdefault(c, np.sign(row.whitened / expected)) == np.sign(row.whitened / expected)
        assert row.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(None, [1.0, 2.0]), (5, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[1:] for r in whiten(same).collect()] == [(1, 1, 0, None, None, None), (2, 1, 0, None, None, None)] * 2
    line = spark.createDataFrame([(1, [0.0, 7.0]), (2, [2.0, 7.0])], "vec_id long, embedding array<double>")
    found = {(r.vec_id, r.component): r for r in whiten(line).collect()}
    assert (abs(found[1, 1].whitened), found[1, 2].whitened, found[1, 1].explained) == (1, None, 1)
    assert whiten(same.where("false")).collect() == []


@pytest.mark.parametrize("block_bytes", [8 << 20, 1])
def test_similar_vectors(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(similar, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(similar, "INTERVAL_ROWS", 16)
    rows = odd_vectors(120, 12)
    vectors = {r[0]: np.array(r[1], np.float32).astype(float) for r in rows if usable(r[1], 12) and any(r[1])}
    ids = list(vectors)
    unit = np.array([v / np.abs(v).max() for v in vectors.values()])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    group = np.array(ids)
    for _ in ids:
        group = np.where(linked, group[None, :], 10**9).min(axis=1)
    expected = {i: (int(k.sum()) - 1, int(g)) for i, k, g in zip(ids, linked, group)}
    found = similar.similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    for row in found:
        links, component = expected.get(row.vec_id, (0, row.vec_id))
        assert (row.n_links, row.component_id, row.kept) == (links, component, component == row.vec_id), row


def test_similar_vectors_without_ids(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (4, [1.0, 2.0]), (4, [1.0, 2.0]), (4, [-1.0, 2.0])], "vec_id long, embedding array<double>")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in similar.similar_vectors(rows).collect())
    assert found == [(0, 0, None, True), (4, 0, 4, True), (4, 1, 4, True), (4, 1, 4, True)]
    assert similar.similar_vectors(rows.where("false")).collect() == []


def test_boxes_rule_out_distant_intervals():
    random = np.random.default_rng(0)
    low = np.sort(random.uniform(0, 100, size=(64, 1)), axis=0)
    boxes = (low, low + 0.5)
    met = list(similar.near_intervals(boxes, boxes, 1.0, True))
    gaps = {(a, b) for a in range(64) for b in range(a, 64) if low[b, 0] - low[a, 0] - 0.5 <= 1}
    assert set(met) >= gaps and len(met) == len(set(met))
    assert len(met) < 64 * 65 // 4
