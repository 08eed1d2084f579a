"""Writing a job's table, stamped with the extracts it was made from, and handing back what was stored."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import output_root
from shelfcast.sources import extract_version, read_result, write_record, write_table
from shelfcast.sources.outputs import output_exists


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return os.path.join(output_root(spark, data_dir), name)


def _stamp_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, data_dir, f"_versions/{name}")


def stamp_output(spark: SparkSession, data_dir: str, name: str, version: str) -> None:
    """Record that the stored output ``name`` was made from that version of the extracts."""
    write_record(spark.range(1).select(F.lit(version).alias("version")), _stamp_path(spark, data_dir, name))


def is_current(spark: SparkSession, data_dir: str, name: str) -> bool:
    """True when the output ``name`` is stored and was made from the extracts as they are now."""
    stamp = _stamp_path(spark, data_dir, name)
    if not (output_exists(spark, stamp) and output_exists(spark, output_path(spark, data_dir, name))):
        return False
    return spark.read.schema("version string").json(stamp).first()["version"] == extract_version(spark, data_dir)


def publish_table(spark: SparkSession, data_dir: str, name: str, df: DataFrame, sort: list | None = None) -> DataFrame:
    """Overwrite the output table ``name`` and return it as stored.

    With ``sort`` the table is globally ordered (range-partitioned, then
    sorted), so files and rows read back in that order.
    """
    version = extract_version(spark, data_dir)  # extracts replaced meanwhile make the output an old one
    path = output_path(spark, data_dir, name)
    if sort:
        df = df.orderBy(*sort)
    write_table(df, path)
    stamp_output(spark, data_dir, name, version)
    return read_result(spark, path)


def publish_record(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write a one-row record as JSON and return it as stored, with its schema."""
    version = extract_version(spark, data_dir)
    path = output_path(spark, data_dir, name)
    write_record(df, path)
    stamp_output(spark, data_dir, name, version)
    return spark.read.schema(df.schema).json(path)
