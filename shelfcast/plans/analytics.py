"""Sales analytics jobs over clean (and merged) sales lines.

Each function takes a Spark session and the folder holding the extracts and
returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import promotions as promo
from shelfcast.operators import sales
from shelfcast.plans.inputs import RetailInputs


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, distinct SKUs, stores and customers, revenue and units."""
    return sales.sales_kpis(RetailInputs(spark, data_dir).clean)


def sales_kpis_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales KPIs with sketch-based distinct counts for very large data."""
    return sales.sales_kpis_approximate(RetailInputs(spark, data_dir).clean)


def weekly_active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and approximate distinct customers and SKUs per week."""
    return sales.weekly_active_approx(RetailInputs(spark, data_dir).clean)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and lines per month with sales."""
    return sales.monthly_revenue(RetailInputs(spark, data_dir).clean)


def monthly_revenue_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue for every month in range, labelled by month end."""
    return sales.monthly_revenue_dense(RetailInputs(spark, data_dir).clean)


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and receipts by channel and month."""
    return sales.channel_mix(RetailInputs(spark, data_dir).clean)


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per store with store attributes."""
    i = RetailInputs(spark, data_dir)
    return sales.store_performance(i.clean, i.store_master)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase history per loyalty customer."""
    i = RetailInputs(spark, data_dir)
    return sales.customer_summary(i.clean, i.customer_master)


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket size and value per store and month."""
    return sales.basket_stats(RetailInputs(spark, data_dir).clean)


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and volume per depth of discount."""
    return sales.discount_bands(RetailInputs(spark, data_dir).clean)


def weekday_sales_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by weekday and store type."""
    i = RetailInputs(spark, data_dir)
    return sales.weekday_sales_pattern(i.clean, i.store_master)


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue by category and month."""
    i = RetailInputs(spark, data_dir)
    return sales.category_monthly_sales(i.clean, i.sku_master)


def customer_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and customers by segment, tier and home city."""
    i = RetailInputs(spark, data_dir)
    return sales.customer_segment_sales(i.clean, i.customer_master)


def price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised against list price per SKU."""
    i = RetailInputs(spark, data_dir)
    return sales.price_realisation(i.clean, i.sku_master)


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, revenue and discount per promotion tag with its terms."""
    i = RetailInputs(spark, data_dir)
    return promo.promotion_performance(i.clean, i.promotions)


def promotion_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion exposure per SKU and panel week."""
    i = RetailInputs(spark, data_dir)
    return promo.promotion_weekly_features(i.sku_master, i.promotions, i.bounds)


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units in promotion weeks against the same SKUs' nearby weeks without promotion, per promotion."""
    i = RetailInputs(spark, data_dir)
    return promo.promotion_lift(i.weekly, i.sku_master, i.promotions, i.bounds)


def promo_tag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose promotion tag misses the promotion's dates or target."""
    i = RetailInputs(spark, data_dir)
    return promo.promo_tag_mismatches(i.clean, i.sku_master, i.promotions)
