"""Join helpers: broadcasting a dimension only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count is one small job over a dimension table. Beyond the limit the
    join falls back to a shuffle join that adaptive execution can still
    split for skewed keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key = right_key``, with NULL keys spread out.

    NULL keys never match, but a shuffle join would still send every row with
    a NULL key (anonymous sales can be a fifth of all lines) to one task. Those
    rows get a per-row spread value in a second join column that no right row
    carries, so they are distributed across tasks and still match nothing.
    ``right_key`` is consumed by the join and does not appear in the result.
    """
    spread = F.when(F.col(left_key).isNull(), F.xxhash64(*[F.col(c) for c in left.columns])).otherwise(F.lit(0))
    keyed_left = left.withColumn("_join_spread", spread)
    keyed_right = right.withColumnRenamed(right_key, "_join_key").withColumn("_join_spread", F.lit(0).cast("bigint"))
    joined = keyed_left.join(
        keyed_right,
        (keyed_left[left_key] == keyed_right["_join_key"]) & (keyed_left["_join_spread"] == keyed_right["_join_spread"]),
        "left",
    )
    return joined.drop("_join_key", "_join_spread")
