"""Spark session settings and shared storage locations.

Intermediate tables, checkpoints and job outputs live under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster), never under a machine-local temporary folder. ``shelfcast`` only
sets that value when the session has none, as in tests.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.shelfcast.outputDir"

# Settings the jobs rely on: ANSI SQL, UTC calendar dates, adaptive execution
# with skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shelfcast",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is applied only when the cluster configuration does
    not already name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The session's shared checkpoint folder, setting ``fallback`` only when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not fallback:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and outputs")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the outputs of jobs over ``data_dir``.

    ``spark.shelfcast.outputDir`` wins when set; otherwise a folder under the
    shared checkpoint folder, keyed by the input location so runs over
    different inputs never overwrite each other.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = os.path.join(ensure_checkpoint_dir(spark), "shelfcast-outputs")
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    return os.path.join(base, f"{name}-{key}")


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan in a
    single job (a reliable checkpoint computes it once to count and again to
    write) and the copy is columnar, so later scans prune columns. Each call
    writes a fresh folder, so concurrent jobs never share one.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "shelfcast-work", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
