"""Declared schemas of the retail extracts and their reader.

Jobs read Parquet, one folder or file per table; ``csv_extracts`` makes it from
CSV files. Schemas are declared, never inferred, so a type drift in an upstream file
shows up as NULLs in the cleaning reports instead of a silently different job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_S, _D, _L, _F, _T = StringType(), DateType(), LongType(), DoubleType(), TimestampNTZType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "receipt_lines": _schema(
        ("receipt_id", _L), ("date", _S), ("store_id", _S), ("sku_id", _S), ("customer_id", _S),
        ("quantity", _S), ("unit_price", _F), ("total_value", _S), ("channel", _S),
        ("discount_pct", _F), ("promo_id", _S), ("loaded_at", _T),
    ),
    "sku_master": _schema(
        ("sku_id", _S), ("sku_name", _S), ("category", _S), ("subcategory", _S), ("brand", _S),
        ("unit_price", _F), ("cost_price", _F), ("launch_date", _D),
    ),
    "inventory_snapshot": _schema(
        ("store_id", _S), ("sku_id", _S), ("stock_on_hand", _L), ("reorder_point", _L),
        ("safety_stock", _L), ("snapshot_date", _D),
    ),
    "customer_master": _schema(
        ("cust_id", _S), ("customer_name", _S), ("city", _S), ("segment", _S),
        ("loyalty_tier", _S), ("join_date", _D),
    ),
    "store_master": _schema(
        ("store_id", _S), ("store_name", _S), ("city", _S), ("store_type", _S), ("opening_date", _D),
    ),
    "promotions": _schema(
        ("promo_id", _S), ("promo_name", _S), ("start_date", _D), ("end_date", _D),
        ("discount_pct", _F), ("promo_type", _S), ("target_type", _S), ("target_value", _S),
    ),
    "inventory_history": _schema(("store_id", _S), ("sku_id", _S), ("stock_on_hand", _L), ("snapshot_date", _D)),
    "return_links": _schema(("return_receipt_id", _L), ("sku_id", _S), ("sale_receipt_id", _L)),
}

# The extracts of every nightly run; the other tables serve single jobs.
TABLES = ("receipt_lines", "sku_master", "inventory_snapshot", "customer_master", "store_master", "promotions")


def table_path(data_dir: str, name: str) -> str:
    """Location of one extract inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet extract with its declared column order.

    Columns are selected by name, so the scan reads only what later operators
    keep (Catalyst prunes the rest) and filters are pushed into Parquet.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def extract_version(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of an extract is added, removed or replaced; reads no file's content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(data_dir, n) for n in TABLES])
    found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{found[0]}-{found[1]}"
