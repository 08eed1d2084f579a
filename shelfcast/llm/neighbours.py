"""Nearest neighbours by inner product with an adaptive dimension scan.

Vectors are rotated at random and dealt into lists around sampled centres.
Within each probed list a query reads its candidates column block by column
block. After each block the distance over all dimensions is estimated from the
part read; candidates whose estimate lies significantly beyond the distance
that could still enter the result are abandoned. The rest are scored exactly
on the original vectors.

A query's nearest lists are searched first. The last of the best scores found
there is what candidates in all other lists must reach, so how many of them
are kept doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize

SAMPLE_ROWS = 20_000  # fit the centres and bound each query's result
BLOCK_ROWS = 2048  # of one list, read by one call
COLUMNS = 32  # read between two tests
FIRST_SHARE = 0.1  # of the lists, searched first
CONFIDENCE = 3.0  # larger abandons fewer candidates by mistake


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0),
        F.lit(False))


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, np.float32) for v in column])


def _centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """k-means on the sample."""
    random = np.random.default_rng(0)
    centres = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        own = _nearest_centres(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        sizes = np.bincount(own, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres.astype(np.float32)


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    distance = (centres**2).sum(axis=1) - 2 * vectors @ centres.T
    if n == 1:
        return distance.argmin(axis=1)[:, None]
    return np.argpartition(distance, min(n, len(centres)) - 1, axis=1)[:, :n]


def scan(query: np.ndarray, rotated: np.ndarray, length: float, lengths: np.ndarray, bound: float) -> np.ndarray:
    """Rows of a rotated block that may have an inner product of ``bound`` or more with the rotated query.

    An inner product of ``bound`` is a squared distance of |q|^2 + |x|^2 - 2 bound,
    so each candidate has a radius of its own to be tested against.
    """
    alive = np.arange(len(rotated))
    within = np.maximum(0, length + lengths - 2 * bound) + 1e-5 * (length + lengths)  # rounding aside
    partial = np.zeros(len(rotated), np.float32)
    dimensions = len(query)
    for start in range(0, dimensions, COLUMNS):
        stop = min(dimensions, start + COLUMNS)
        partial += ((rotated[alive, start:stop] - query[start:stop]) ** 2).sum(axis=1)
        slack = (1 + CONFIDENCE / np.sqrt(stop)) ** 2 if stop < dimensions else 1
        stays = partial * (dimensions / stop) <= within * slack
        alive, partial, within = alive[stays], partial[stays], within[stays]
    return alive


def nearest(
    vectors: DataFrame, queries: Column, k: int = 20, probed_share: float = 0.85,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of largest inner product found for each row where ``queries`` holds, but for itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the
    smaller id. Unusable vectors (see ``usable``) and rows without an id take no part. All rows are
    indexed; ``probed_share`` of the lists are searched. Of equal vectors only
    the ``k + 1`` smallest ids can be in any result, so no others are searched,
    and equal queries are searched once: a frequent vector costs no more than
    a rare one. Vectors of another length than most are left out.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks")).where(
            usable(F.col("vector")) & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes[0]["n"])
    ranked = rows.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id")))
    kept = materialize(ranked.where(F.col("copy") <= k + 1).select("vec_id", "vector"), "distinct-vectors")
    n = kept.count()
    step = max(1, n // SAMPLE_ROWS)
    sampled = kept.where(F.pmod(F.xxhash64("vec_id"), F.lit(step)) == 0).limit(SAMPLE_ROWS).select("vector").toPandas()
    sample = _matrix(sampled["vector"])
    random = np.random.default_rng(1)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0].astype(np.float32)
    centres = _centres(sample, int(np.clip(np.sqrt(n) / 4, 1, 4096)))
    probes = max(1, int(np.ceil(probed_share * len(centres))))
    first_probes = min(probes, int(np.ceil(FIRST_SHARE * len(centres))))
    some = sample[: SAMPLE_ROWS // 4]
    shipped = spark.sparkContext.broadcast((centres, some, _nearest_centres(some, centres, 1)[:, 0]))  # SAMPLE_ROWS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = _nearest_centres(_matrix(batch.column("vector").to_pylist()), shipped.value[0], 1)[:, 0]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), *batch.columns], names=["list", *batch.schema.names])

    def ask(batches: Iterator[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
        """Queries dealt to their lists, up to 512 in a row, each with the score that candidates must reach.

        At first that is a score which twice as many sampled rows of these lists reach as the query asks for.
        """
        near, some, own = shipped.value
        least = 2 * (k + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids, found = part.column("vec_id").to_numpy(), _matrix(part.column("vector").to_pylist())
                probed, nearest_ones = (np.zeros((len(found), len(near)), bool) for _ in range(2))
                np.put_along_axis(probed, _nearest_centres(found, near, probes), True, axis=1)
                np.put_along_axis(nearest_ones, _nearest_centres(found, near, first_probes), True, axis=1)
                if first:
                    probed = nearest_ones
                    scores = np.where(probed[:, own], found @ some.T, -np.inf)
                    bound = np.partition(scores, -least, axis=1)[:, -least].astype(np.float64) if len(some) >= least else np.full(len(found), -np.inf)
                else:
                    probed &= ~nearest_ones
                    bound = part.column("bound").to_numpy()
                lists = np.flatnonzero(probed.any(axis=0))
                yield pa.RecordBatch.from_arrays([
                    pa.array(lists, pa.int32()),
                    *[pa.array([column[probed[:, i]].tobytes() for i in lists], pa.binary()) for column in (ids, found, bound)],
                ], names=["list", "ids", "vectors", "bounds"])

    index = materialize(kept.mapInArrow(deal, "list int, vec_id long, vector array<float>"), "vector-lists")
    blocks = index.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))  # a row for each list
    index = index.join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).drop("blocks")
    asking = rows.where("asks").groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector")

    def search(found: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"asked": [], "vec_id": [], "score": []})]
        if len(found) and len(questions):
            original, ids = _matrix(found["vector"]), found["vec_id"].to_numpy()
            rotated, exact = original @ rotation, original.astype(np.float64)
            lengths = (rotated**2).sum(axis=1)
            for asked, vectors, bounds in zip(questions["ids"], questions["vectors"], questions["bounds"]):
                vectors = np.frombuffer(vectors, np.float32).reshape(-1, original.shape[1])
                for query_id, vector, turned, bound in zip(np.frombuffer(asked, np.int64), vectors, vectors @ rotation, np.frombuffer(bounds)):
                    alive = scan(turned, rotated, float(turned @ turned), lengths, bound) if np.isfinite(bound) else np.arange(len(ids))
                    scores = exact[alive] @ vector.astype(np.float64)
                    best = np.lexsort((ids[alive], -scores))[: k + 1]
                    best = best[scores[best] >= bound - 1e-5 * abs(bound)]  # the first bounds are in single precision
                    if len(best):
                        out.append(pd.DataFrame({"asked": query_id, "vec_id": ids[alive][best], "score": scores[best]}))
        return pd.concat(out[1:] or out)

    def answers(questions: DataFrame, first: bool) -> DataFrame:
        dealt = (
            questions.mapInArrow(lambda batches: ask(batches, first), "list int, ids binary, vectors binary, bounds binary")
            .join(F.broadcast(blocks.toDF("list", "parts")), "list")
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
        return dealt.groupBy("list", "block").cogroup(index.groupBy("list", "block")).applyInPandas(
            lambda questions, found: search(found, questions), "asked long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)

    asking = rows.where("asks").groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector")
    nearby = materialize(best(answers(asking, True)), "first-neighbours")
    reached = nearby.where(F.col("rank") == k + 1).select(F.col("asked").alias("vec_id"), F.col("score").alias("bound"))
    bounded = asking.join(reached, "vec_id", "left").fillna(float("-inf"), "bound")
    found = best(nearby.drop("rank").unionByName(answers(bounded, False)))
    # Every row that asks gets the answer of its vector, without itself.
    same = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(
        asking.select(F.col("vec_id").alias("asked"), "vector"), "vector").select("query_id", "asked")
    own_rank = F.row_number().over(Window.partitionBy("query_id").orderBy("rank"))
    return (
        same.join(found, "asked").where("query_id <> vec_id").withColumn("rank", own_rank)
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
