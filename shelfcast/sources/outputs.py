"""Writers and readers for job outputs: tables, one-row records and models.

Tables are written with ``mode('overwrite')`` so a rerun replaces an output
instead of appending to it. Spark's file committer publishes a folder only when
every task has finished, so a stopped job never leaves a half-written table
that looks complete (``_SUCCESS`` marks the finished ones).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

# Quotes are doubled inside quoted text; nothing between two commas is null, "" is empty text.
CSV_FORMAT = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Stands for a missing field while a CSV file is read, so that it differs from empty text.
MISSING = "\ue000"
# One task reads a CSV file, since text may run over several lines; larger tables get more files.
CSV_FILE_RECORDS = 500_000


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    sort_within: list | None = None,
) -> None:
    """Overwrite ``path`` with ``df``; CSV output gets a header row."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_FORMAT, maxRecordsPerFile=CSV_FILE_RECORDS).csv(path)
    else:
        writer.format(fmt).save(path)


def read_result(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a table written by ``write_table``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_FORMAT, multiLine=True, nullValue=MISSING, emptyValue="").csv(path)
    return reader.format(fmt).load(path)


def write_record(df: DataFrame, path: str) -> None:
    """Write a one-row record (metrics, run summary) as a single JSON file.

    The frame holds one row, so gathering it into one partition is bounded.
    """
    df.coalesce(1).write.mode("overwrite").json(path)


def read_record(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON record with the expected schema; absent numeric fields read as 0.

    A record written by an older run may lack a field; it is filled with 0 so a
    dashboard tile never shows an error.
    """
    df = spark.read.schema(schema).json(path)
    numeric = [f.name for f in schema.fields if isinstance(f.dataType, NumericType)]
    return df.select(
        *[
            (F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)) if f.name in numeric else F.col(f.name)).alias(f.name)
            for f in schema.fields
        ]
    )


def save_model(model, path: str) -> None:
    """Persist a fitted MLlib model or pipeline, replacing an earlier one."""
    model.write().overwrite().save(path)


def output_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
