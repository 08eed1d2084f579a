"""Sales analytics over clean sales lines: enrichment, KPIs and breakdowns.

Every breakdown is a grouped aggregate, so Spark combines partial results
map-side before the shuffle; a hot key (a staple SKU, a big store, the
anonymous customer) collapses to one row per task before it is exchanged.
Distinct counts use Spark's two-level distinct aggregation, which shuffles on
(group, value) pairs rather than sending a whole group to one task.

Dimension joins are left joins with unmatched lines kept; anonymous lines
(NULL customer) are spread across tasks instead of meeting in one. The store master
(a few dozen stores) is broadcast after a size check; the SKU and customer
masters grow with the business, so their join strategy is left to adaptive
execution, which broadcasts them only when their measured size is under the
broadcast threshold and otherwise splits skewed partitions of a sort-merge
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_if_small, left_join_spreading_nulls

from shelfcast.functions import iso_week, month_end, month_label, week_ending, weekday_name
from shelfcast.functions.parsing import strip_space
from shelfcast.operators.cleaning import CLEAN_COLUMNS

ENRICHED_COLUMNS = CLEAN_COLUMNS + [
    "sku_name", "category", "subcategory", "brand", "unit_price_sku", "cost_price", "launch_date",
    "store_name", "city", "store_type", "opening_date",
    "customer_name", "city_cust", "segment", "loyalty_tier", "join_date",
    "year", "month", "week", "weekday",
]


def _money(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")


def _units(c="quantity") -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def enrich_sales_lines(clean: DataFrame, sku_master: DataFrame, store_master: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Each clean line with SKU, store and customer attributes and calendar fields.

    Keys match exactly as stored and NULL keys never match. Clashing names:
    the master list price becomes ``unit_price_sku`` and the customer's home
    city ``city_cust``.
    """
    skus = sku_master.select(
        "sku_id", "sku_name", "category", "subcategory", "brand",
        F.col("unit_price").alias("unit_price_sku"), "cost_price", "launch_date",
    )
    stores = store_master.select("store_id", "store_name", "city", "store_type", "opening_date")
    customers = customer_master.select(
        "cust_id", "customer_name", F.col("city").alias("city_cust"), "segment", "loyalty_tier", "join_date",
    )
    # Each join that shuffles the lines carries what earlier ones added: the few customer columns
    # come first, and the stores, which need no shuffle, last.
    known = left_join_spreading_nulls(clean, customers, "customer_id", "cust_id")
    merged = known.join(skus, "sku_id", "left").join(broadcast_if_small(stores), "store_id", "left")
    return merged.withColumns(
        {
            "year": F.year("date"),
            "month": F.month("date"),
            "week": iso_week("date"),
            "weekday": weekday_name("date"),
        }
    ).select(*ENRICHED_COLUMNS)


def sales_calendar(clean: DataFrame) -> DataFrame:
    """Calendar attributes of every sale date, with the clean lines on it."""
    return (
        clean.groupBy("date")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            iso_week("date").alias("iso_week"),
            weekday_name("date").alias("weekday"),
            week_ending("date").alias("week_ending"),
            "lines",
        )
    )


def sales_kpis(clean: DataFrame) -> DataFrame:
    """Transactions, exact distinct SKUs, stores and customers, revenue and units."""
    return clean.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("sku_id").alias("skus"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("customer_id").alias("customers"),
        _money("total_value").alias("revenue"),
        _units().alias("units"),
    )


def sales_kpis_approximate(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Sales KPIs with HyperLogLog++ distinct counts (relative error ``rsd``).

    One pass with no distinct shuffle: each task builds fixed-size sketches
    that merge into one, so cost does not grow with the number of values.
    """
    return clean.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("sku_id", rsd).alias("skus"),
        F.approx_count_distinct("store_id", rsd).alias("stores"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        _money("total_value").alias("revenue"),
        _units().alias("units"),
    )


def weekly_active_approx(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Lines and approximate distinct customers and SKUs per week."""
    return clean.groupBy(week_ending("date").alias("week_ending")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("sku_id", rsd).alias("skus"),
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, units and lines per 'yyyy-MM' month with sales."""
    return clean.groupBy(month_label("date").alias("month")).agg(
        _money("total_value").alias("revenue"), _units().alias("units"), F.count(F.lit(1)).alias("lines")
    )


def monthly_revenue_dense(clean: DataFrame) -> DataFrame:
    """Revenue for every month between the first and last sale, by month end; empty months 0.

    The month spine starts from the first of each month and steps by one month,
    then labels with the month end (stepping from a month end would drift).
    """
    monthly = clean.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.sum("total_value").alias("revenue")
    )
    bounds = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    spine = bounds.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return spine.join(monthly, "month_start", "left").select(
        month_end("month_start").alias("month_end"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def channel_mix(clean: DataFrame) -> DataFrame:
    """Revenue, units, lines and receipts per month and normalised channel, with revenue share."""
    channel = F.lower(strip_space("channel"))
    agg = clean.groupBy(month_label("date").alias("month"), channel.alias("channel")).agg(
        _money("total_value").alias("revenue"),
        _units().alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("receipt_id").alias("receipts"),
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return agg.withColumn(
        "share_of_revenue",
        F.when(month_total == 0, F.lit(None).cast("double")).otherwise(
            F.col("revenue").cast("double") / month_total.cast("double")
        ),
    )


def store_performance(clean: DataFrame, store_master: DataFrame) -> DataFrame:
    """Sales per store (NULL store as one group) with store attributes."""
    agg = clean.groupBy("store_id").agg(
        _money("total_value").alias("revenue"),
        _units().alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("receipt_id").alias("receipts"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    stores = store_master.select("store_id", "store_name", "city", "store_type")
    return agg.join(broadcast_if_small(stores), "store_id", "left").select(
        "store_id", "store_name", "city", "store_type", "revenue", "units", "lines", "receipts",
        "customers", "first_date", "last_date",
    )


def customer_summary(clean: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Purchase history per loyalty customer; anonymous lines are excluded."""
    agg = (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("receipt_id").alias("receipts"),
            F.count(F.lit(1)).alias("lines"),
            _units().alias("units"),
            _money("total_value").alias("revenue"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct(week_ending("date")).alias("active_weeks"),
        )
    )
    customers = customer_master.select(F.col("cust_id").alias("customer_id"), "segment", "loyalty_tier")
    return agg.join(customers, "customer_id", "left").select(
        "customer_id", "segment", "loyalty_tier", "receipts", "lines", "units", "revenue",
        "first_date", "last_date", "active_weeks",
    )


def basket_stats(clean: DataFrame) -> DataFrame:
    """Basket size and value per store and month.

    A basket (receipt) belongs to the store and month of its earliest line; ties
    go to the smallest store id, NULL stores last. Baskets are formed by one
    grouped aggregate keyed by receipt, then summarised per store and month.
    """
    first = F.min(F.struct(F.col("date"), F.col("store_id").isNull().alias("no_store"), F.col("store_id")))
    baskets = clean.groupBy("receipt_id").agg(
        first.alias("first"),
        F.count(F.lit(1)).alias("lines"),
        _units().alias("units"),
        _money("total_value").alias("value"),
    )
    return (
        baskets.groupBy(F.col("first.store_id").alias("store_id"), month_label("first.date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            (F.sum("lines").cast("double") / F.count(F.lit(1))).alias("avg_lines"),
            (F.sum("units").cast("double") / F.count(F.lit(1))).alias("avg_units"),
            (F.sum("value").cast("double") / F.count(F.lit(1))).alias("avg_value"),
            F.max("value").cast("decimal(18,2)").alias("max_value"),
        )
    )


# Discount bands: upper-inclusive ranges in percent.
DISCOUNT_BANDS = [(0, 10, "0-10"), (10, 20, "10-20"), (20, 30, "20-30"), (30, 40, "30-40"), (40, 50, "40-50")]


def discount_band(c: F.Column) -> F.Column:
    """'none' for 0, upper-inclusive 10-point bands up to 50, '50+' above, 'unknown' for NULL."""
    expr = F.when(c.isNull(), F.lit("unknown")).when(c == 0, F.lit("none"))
    for lo, hi, label in DISCOUNT_BANDS:
        expr = expr.when((c > lo) & (c <= hi), F.lit(label))
    return expr.when(c > 50, F.lit("50+")).otherwise(F.lit("unknown"))


def discount_bands(clean: DataFrame) -> DataFrame:
    """Lines, units, revenue and mean shelf price per discount band."""
    return clean.groupBy(discount_band(F.col("discount_pct")).alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        _units().alias("units"),
        _money("total_value").alias("revenue"),
        F.avg("unit_price").alias("avg_unit_price"),
    )


def weekday_sales_pattern(clean: DataFrame, store_master: DataFrame) -> DataFrame:
    """Sales by weekday and store type, with mean revenue per trading day."""
    stores = store_master.select("store_id", "store_type")
    return (
        clean.join(broadcast_if_small(stores), "store_id", "left")
        .groupBy(weekday_name("date").alias("weekday"), "store_type")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _units().alias("units"),
            _money("total_value").alias("revenue"),
            F.count_distinct("date").alias("days"),
        )
        .withColumn("avg_daily_revenue", F.col("revenue").cast("double") / F.col("days"))
    )


def category_monthly_sales(clean: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Lines, units, revenue and distinct SKUs by month and stored category."""
    return clean.join(sku_master.select("sku_id", "category"), "sku_id", "left").groupBy(month_label("date").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        _units().alias("units"),
        _money("total_value").alias("revenue"),
        F.count_distinct("sku_id").alias("skus"),
    )


def customer_segment_sales(clean: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Revenue, customers and receipts by segment, loyalty tier and home city."""
    customers = customer_master.select("cust_id", "segment", "loyalty_tier", F.col("city").alias("city_cust"))
    lines = clean.select("customer_id", "receipt_id", "total_value")
    return left_join_spreading_nulls(lines, customers, "customer_id", "cust_id").groupBy("segment", "loyalty_tier", "city_cust").agg(
        F.count(F.lit(1)).alias("lines"),
        _money("total_value").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("receipt_id").alias("receipts"),
    )


def price_realisation(clean: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Realised selling price against list price per SKU (lines with positive quantity)."""
    listed = sku_master.select("sku_id", F.col("unit_price").alias("list_price")).where(F.col("list_price").isNotNull())
    agg = (
        clean.where(F.col("quantity") > 0)
        .groupBy("sku_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            _money("total_value").alias("revenue"),
            F.avg("unit_price").alias("avg_shelf_price"),
        )
    )
    realised = F.col("revenue").cast("double") / F.col("units")
    return agg.join(listed, "sku_id", "inner").select(
        "sku_id",
        "units",
        "revenue",
        realised.alias("realised_price"),
        "list_price",
        F.when(F.col("list_price") == 0, F.lit(None).cast("double")).otherwise(realised / F.col("list_price")).alias("realisation"),
        "avg_shelf_price",
    )


def best_sellers(top: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of a ranked top-SKU table."""
    return top.where(F.col("rank") <= k).select("rank", "sku_id", "units")


def sku_weekly_history(clean: DataFrame, sku_id: str | F.Column) -> DataFrame:
    """One SKU's weekly units, zero-filled between its own first and last sale week.

    The SKU filter is pushed through the dedupe into the Parquet scan.
    """
    key = sku_id if isinstance(sku_id, F.Column) else F.lit(sku_id)
    weekly = (
        clean.where(F.col("sku_id") == key)
        .groupBy(week_ending("date").alias("week"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))
    )
    bounds = weekly.agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    return spine.join(weekly, "week", "left").select(
        "week", F.coalesce(F.col("units"), F.lit(0.0)).alias("units")
    )
