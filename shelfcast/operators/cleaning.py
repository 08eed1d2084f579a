"""Cleaning of the raw sales extract.

The extract holds exact repeats, malformed dates and numbers written as text.
Cleaning runs in a fixed order, which matters for the results:

1. drop rows equal to an earlier row in every column (NULLs compare equal);
2. replace a NULL ``promo_id`` with ``NO_PROMO`` (after the dedupe, so a NULL
   row and a stored ``NO_PROMO`` row both survive);
3. parse ``date``, ``quantity`` and ``total_value`` leniently;
4. drop rows without a date or a total, keeping rows without a quantity.

Every function is a ``DataFrame -> DataFrame`` step. Repeats are rare, so the
dedupe moves one number per row to find them, and whole rows only where that
number occurs again. No single key can concentrate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import (
    is_strict_iso_date_text,
    parse_iso_date,
    parse_money,
    parse_plain_decimal,
    parse_whole_number,
    strip_space,
)
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.session import materialize

NO_PROMO = "NO_PROMO"

RAW_COLUMNS = [
    "receipt_id", "date", "store_id", "sku_id", "customer_id", "quantity",
    "unit_price", "total_value", "channel", "discount_pct", "promo_id", "loaded_at",
]

CLEAN_COLUMNS = [
    "date", "receipt_id", "store_id", "sku_id", "customer_id", "quantity",
    "unit_price", "total_value", "channel", "discount_pct", "promo_id", "loaded_at",
]

TEXT_COLUMNS = ["date", "store_id", "sku_id", "customer_id", "quantity", "total_value", "channel", "promo_id"]


# Hashes of repeated rows shipped to every task, at most; beyond that a shuffle join finds the rows.
SHIPPED_HASHES = 5_000_000
LINES_PER_TASK = 500_000  # compared at once, however many lines there are


def row_hash() -> Column:
    """A number that equal raw rows share (0.0 and -0.0 are equal); different rows may share it, too."""
    return F.xxhash64(*[F.col(c) + F.lit(0.0) if c in ("unit_price", "discount_pct") else F.col(c) for c in RAW_COLUMNS])


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Each raw row once.

    The hashes that occur more than once are found and stored first. Only rows
    with such a hash are compared in full; all others stay where they are read.
    A small extract is compared in full at once, which saves the search.
    """
    tasks = raw.count() // LINES_PER_TASK + 1
    if tasks == 1:
        return raw.select(*RAW_COLUMNS).repartition(*RAW_COLUMNS).dropDuplicates()
    lines = raw.select(*RAW_COLUMNS, row_hash().alias("_hash"))
    # Dealt out before they are counted: within a scan task nearly every hash is new.
    repeated = lines.select("_hash").repartition(tasks, "_hash").groupBy("_hash").count().where("count > 1").select("_hash")
    repeated = broadcast_if_small(materialize(repeated, "repeated_lines"), SHIPPED_HASHES)
    single = lines.join(repeated, "_hash", "left_anti").select(*RAW_COLUMNS)
    several = lines.join(repeated, "_hash", "left_semi").select(*RAW_COLUMNS)
    return single.unionByName(several.repartition(tasks, *RAW_COLUMNS).dropDuplicates())


def dedupe_and_fill(raw: DataFrame) -> DataFrame:
    """Distinct raw rows, then NULL ``promo_id`` as ``NO_PROMO``."""
    return distinct_lines(raw).withColumn(
        "promo_id", F.coalesce(F.col("promo_id"), F.lit(NO_PROMO))
    )


def with_parsed_fields(filled: DataFrame) -> DataFrame:
    """Add ``parsed_date``, ``parsed_quantity`` and ``parsed_total`` beside the raw text."""
    return filled.select(
        "*",
        parse_iso_date("date").alias("parsed_date"),
        parse_whole_number("quantity").alias("parsed_quantity"),
        parse_money("total_value").alias("parsed_total"),
    )


def clean_projection(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept rows of a parsed frame in the clean layout (plus any ``keep`` columns)."""
    return parsed.where(F.col("parsed_date").isNotNull() & F.col("parsed_total").isNotNull()).select(
        *keep,
        F.col("parsed_date").alias("date"),
        "receipt_id",
        "store_id",
        "sku_id",
        "customer_id",
        F.col("parsed_quantity").alias("quantity"),
        "unit_price",
        F.col("parsed_total").alias("total_value"),
        "channel",
        "discount_pct",
        "promo_id",
        "loaded_at",
    )


def rejected_projection(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dropped rows of a parsed frame as raw text, with the reason (plus any ``keep`` columns)."""
    reason = F.when(F.col("parsed_date").isNull(), F.lit("bad_date")).otherwise(F.lit("bad_total"))
    return parsed.where(F.col("parsed_date").isNull() | F.col("parsed_total").isNull()).select(
        *keep, *CLEAN_COLUMNS, reason.alias("reason")
    )


def clean_sales_lines(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated sales lines with a date and a total.

    Columns: date, receipt_id, store_id, sku_id, customer_id, quantity (whole
    units or NULL), unit_price, total_value (DECIMAL(18,2)), channel,
    discount_pct, promo_id, loaded_at. Keys keep their stored text.
    """
    return clean_projection(with_parsed_fields(dedupe_and_fill(raw)))


def rejected_sales_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that cleaning drops, as raw text, with ``reason``.

    ``bad_date`` wins over ``bad_total`` when a row has both faults.
    """
    return rejected_projection(with_parsed_fields(dedupe_and_fill(raw)))


def split_sales_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean and rejected lines from a single dedupe of the extract.

    The parsed lines are written once to the shared checkpoint folder, so that
    both outputs read them from there and a lost executor costs no second
    shuffle of the extract.
    """
    parsed = materialize(with_parsed_fields(dedupe_and_fill(raw)), "parsed_sales_lines")
    return clean_projection(parsed), rejected_projection(parsed)


def invalid_sale_dates(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL date text, as stored, that is not a real yyyy-MM-dd date.

    ``lines`` counts raw rows, repeats included. Partial aggregation collapses the
    (few) distinct texts before the shuffle.
    """
    return (
        raw.select(F.col("date").alias("date_text"))
        .where(F.col("date_text").isNotNull() & ~is_strict_iso_date_text("date_text"))
        .groupBy("date_text")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


class InvalidExtractError(ValueError):
    """Raised by the strict loader when an extract holds malformed sale dates."""


def strict_clean_sales_lines(raw: DataFrame) -> DataFrame:
    """Clean lines, but refuse the extract when any sale date is malformed.

    The check is one small aggregate over the date column; when it finds a
    malformed text the load stops with the offending values in the message.
    """
    bad = invalid_sale_dates(raw)
    sample = bad.orderBy(F.desc("lines"), "date_text").limit(10).collect()
    if sample:
        listed = ", ".join(f"{r['date_text']!r} ({r['lines']})" for r in sample)
        raise InvalidExtractError(f"malformed sale dates in extract: {listed}")
    return clean_sales_lines(raw)


def ingest_summary(raw: DataFrame) -> DataFrame:
    """One-row account of a load: raw, repeated, rejected, clean and late lines.

    Each distinct row is classified; the rest of the raw rows are repeats.
    """
    parsed = with_parsed_fields(dedupe_and_fill(raw))
    bad_date = F.col("parsed_date").isNull()
    bad_total = F.col("parsed_date").isNotNull() & F.col("parsed_total").isNull()
    clean = F.col("parsed_date").isNotNull() & F.col("parsed_total").isNotNull()
    late = clean & (F.datediff(F.to_date("loaded_at"), F.col("parsed_date")) >= 2)
    summary = parsed.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(bad_date).alias("bad_date_rows"),
        F.count_if(bad_total).alias("bad_total_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(late).alias("late_rows"),
    )
    return summary.withColumn("raw_rows", F.lit(raw.count())).select(
        F.col("raw_rows").cast("bigint"),
        (F.col("raw_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        (F.col("bad_date_rows") + F.col("bad_total_rows")).cast("bigint").alias("rejected_rows"),
        F.col("bad_date_rows").cast("bigint"),
        F.col("bad_total_rows").cast("bigint"),
        F.col("clean_rows").cast("bigint"),
        F.col("late_rows").cast("bigint"),
    )


def _invalid_text(column: str, value: Column) -> Column:
    """True when a non-blank value of a parsed column fails its parse."""
    if column == "date":
        return parse_iso_date(value).isNull()
    if column == "quantity":
        return parse_whole_number(value).isNull()
    if column == "total_value":
        return parse_plain_decimal(value).isNull() | parse_money(value).isNull()
    return F.lit(False)


def column_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, blanks, unparseable and distinct values.

    The extract is unpivoted to (column, value) pairs and aggregated in two
    levels: first per distinct value (map-side combined, so a hot value such as
    a busy store costs one row per task), then per column.
    """
    value_exprs = []
    for name in RAW_COLUMNS:
        c = F.col(name)
        if name in ("unit_price", "discount_pct"):
            c = c + F.lit(0.0)  # folds -0.0 into 0.0, as value equality does
        value_exprs.append(F.struct(F.lit(name).alias("column_name"), c.cast("string").alias("value")))
    pairs = raw.select(F.explode(F.array(*value_exprs)).alias("p")).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # Every column has a row in the result, even over an empty extract.
    none = raw.sparkSession.createDataFrame([(c, None, 0) for c in RAW_COLUMNS], "column_name string, value string, n bigint")
    per_value = per_value.union(none)

    is_text = F.col("column_name").isin(*TEXT_COLUMNS)
    blank = F.col("value").isNotNull() & is_text & (strip_space("value") == "")
    invalid = F.lit(False)
    for name in ("date", "quantity", "total_value"):
        invalid = invalid | ((F.col("column_name") == name) & _invalid_text(name, F.col("value")))
    invalid = F.col("value").isNotNull() & ~blank & invalid

    order = F.array_position(F.array(*[F.lit(c) for c in RAW_COLUMNS]), F.col("column_name"))
    return (
        per_value.groupBy("column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_values"),
            F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_values"),
            F.sum(F.when(invalid, F.col("n")).otherwise(0)).alias("invalid_values"),
            F.count("value").alias("distinct_values"),
        )
        .select(
            "column_name",
            *[F.col(c).cast("bigint").alias(c) for c in ("rows", "null_values", "blank_values", "invalid_values", "distinct_values")],
            order.alias("_order"),
        )
        .orderBy("_order")
        .drop("_order")
    )
