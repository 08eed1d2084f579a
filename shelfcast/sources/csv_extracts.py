"""Loading extracts from the CSV files they arrive in.

Files follow RFC 4180: a header line, commas, quotes doubled inside quoted text,
which may run over several lines. Nothing between two commas is null, ``""`` is
empty text. Columns are found by their name in the header, in any order; a file
that lacks one is refused before anything is written. Fields become typed
columns, and records that don't fit go to a quarantine table instead.

Text over several lines means that a file can't be split: one task reads each
file, so a large extract should arrive as a folder of files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.sources.outputs import CSV_FORMAT, MISSING, write_table
from shelfcast.sources.tables import SCHEMAS, TABLES, table_path

RECORD = "_record"  # the text of a record with too few or too many fields
QUARANTINE = "_quarantine"


class MissingColumnsError(ValueError):
    """Raised when a CSV extract lacks expected columns."""


def csv_path(csv_dir: str, name: str) -> str:
    """A CSV extract inside a folder: one file or a folder of files."""
    return os.path.join(csv_dir, f"{name}.csv")


def read_csv_fields(spark: SparkSession, path: str, expected: StructType) -> DataFrame:
    """The expected columns of a CSV file or folder as text, and ``_record`` for records of another length than the header.

    All files of a folder must have the same header; Spark refuses one that hasn't.
    """
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, nullValue=MISSING, emptyValue="", enforceSchema=False, columnNameOfCorruptRecord=RECORD)
    header = reader.csv(path).columns
    missing = [c for c in expected.names if c not in header]
    if missing:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
    text = StructType([StructField(c, StringType()) for c in [*header, RECORD]])
    return reader.schema(text).csv(path).select(*expected.names, RECORD)


def _misfit(expected: StructType):
    """Why a record doesn't fit: ``fields``, or the first column whose text isn't of its type; null if it fits."""
    reason = F.when(F.col(RECORD).isNotNull(), F.lit("fields"))
    for field in expected.fields:
        if not isinstance(field.dataType, StringType):
            reason = reason.when(F.col(field.name).isNotNull() & F.col(field.name).try_cast(field.dataType).isNull(), F.lit(field.name))
    return reason


def _judged(spark: SparkSession, path: str, name: str) -> DataFrame:
    expected = SCHEMAS[name]
    return read_csv_fields(spark, path, expected).withColumn("reason", _misfit(expected))


def _typed(judged: DataFrame, name: str) -> DataFrame:
    rows = judged.where("reason is null")
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_csv_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows of a CSV extract that fit the declared schema of ``name``."""
    return _typed(_judged(spark, path, name), name)


def load_csv_extracts(spark: SparkSession, csv_dir: str, data_dir: str, names: tuple[str, ...] = TABLES) -> None:
    """Write the CSV extracts of ``csv_dir`` as the tables of ``data_dir``, replacing those of an earlier load.

    Every job can then run over ``data_dir``. The records that don't fit are stored in
    its ``_quarantine`` folder, one table per extract. All headers are checked before
    the first table is written. The files are read again for the quarantine only if
    there is something to put there.
    """
    read = {name: _judged(spark, csv_path(csv_dir, name), name) for name in names}
    for name, judged in read.items():
        seen = Observation()
        write_table(_typed(judged.observe(seen, F.count("reason").alias("misfits")), name), table_path(data_dir, name))
        misfits = judged.where("reason is not null").withColumnRenamed(RECORD, "record")
        write_table(misfits if seen.get["misfits"] else misfits.limit(0), os.path.join(data_dir, QUARANTINE, name))
