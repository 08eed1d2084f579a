"""Load-time jobs: cleaning, quarantine, validation and enrichment of the extract.

Each function takes a Spark session and the folder holding the extracts and
returns the job's result as a DataFrame. Jobs whose product is a stored table
write it (overwriting any earlier run) and return the stored rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, quality, sales
from shelfcast.plans.inputs import RetailInputs
from shelfcast.plans.publish import is_current, output_path, publish_table
from shelfcast.sources import TABLES, load_csv_extracts, read_result, read_table


def clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated, complete sales lines, written with their quarantine.

    One dedupe feeds both outputs; the clean table and the rejected rows are
    written as tables and the clean table is returned as stored.
    """
    inputs = RetailInputs(spark, data_dir)
    clean, rejected = cleaning.split_sales_lines(inputs.raw)
    publish_table(spark, data_dir, "rejected_sales_lines", rejected)
    return publish_table(spark, data_dir, "clean_sales_lines", clean)


def stored_inputs(spark: SparkSession, data_dir: str) -> RetailInputs:
    """Inputs over the stored clean table, cleaned first when there is none or the extracts have changed since.

    For jobs that need the lines more than once: they share one cleaning.
    """
    if is_current(spark, data_dir, "clean_sales_lines"):
        return RetailInputs(spark, data_dir, clean=read_result(spark, output_path(spark, data_dir, "clean_sales_lines")))
    return RetailInputs(spark, data_dir, clean=clean_sales_lines(spark, data_dir))


def csv_extract_load(spark: SparkSession, csv_dir: str, data_dir: str) -> DataFrame:
    """Load the CSV extracts of ``csv_dir`` as the tables of ``data_dir`` and profile every column as loaded.

    Every other job can then run over ``data_dir``.
    """
    load_csv_extracts(spark, csv_dir, data_dir)
    return reduce(DataFrame.unionByName, [quality.table_profile(read_table(spark, data_dir, name), name) for name in TABLES])


def rejected_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the lines cleaning drops, with the reason, written as a table."""
    inputs = RetailInputs(spark, data_dir)
    return publish_table(spark, data_dir, "rejected_sales_lines", cleaning.rejected_sales_lines(inputs.raw))


def invalid_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed sale-date texts with their raw line counts."""
    return cleaning.invalid_sale_dates(RetailInputs(spark, data_dir).raw)


def strict_clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines, refusing an extract with any malformed sale date."""
    return cleaning.strict_clean_sales_lines(RetailInputs(spark, data_dir).raw)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, repeated, rejected, clean and late line counts of the load."""
    return cleaning.ingest_summary(RetailInputs(spark, data_dir).raw)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, blank, unparseable and distinct values per raw column."""
    return cleaning.column_profile(RetailInputs(spark, data_dir).raw)


def enrich_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged sales table (clean lines with SKU, store, customer and calendar fields), written."""
    inputs = RetailInputs(spark, data_dir)
    merged = sales.enrich_sales_lines(inputs.clean, inputs.sku_master, inputs.store_master, inputs.customer_master)
    return publish_table(spark, data_dir, "merged_sales", merged)


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each sale date."""
    return sales.sales_calendar(RetailInputs(spark, data_dir).clean)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and inventory keys unknown to their master tables."""
    i = RetailInputs(spark, data_dir)
    return quality.orphan_keys(i.clean, i.inventory, i.sku_master, i.store_master, i.customer_master, i.promotions)


def inventory_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store validation of the inventory snapshot."""
    i = RetailInputs(spark, data_dir)
    return quality.inventory_quality(i.inventory, i.sku_master)


def sku_master_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per SKU master check."""
    return quality.sku_master_quality(RetailInputs(spark, data_dir).sku_master)
