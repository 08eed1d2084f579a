"""Weekly demand with each return taken off the week of its original sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import week_ending


def _sale_dates(returned: DataFrame, sold: DataFrame, return_links: DataFrame) -> DataFrame:
    """``receipt_id``, ``sku_id`` and ``sale_date`` of returns whose original sale is known.

    A return linked with several sale receipts belongs to the smallest, and a SKU
    sold on several lines of it to the earliest. Only the linked receipts are
    looked up among all sales, and each once, however many returns name it.
    """
    links = return_links.where(F.col("sale_receipt_id").isNotNull()).groupBy(
        F.col("return_receipt_id").alias("receipt_id"), "sku_id").agg(F.min("sale_receipt_id").alias("sale_receipt_id"))
    links = links.join(returned.select("receipt_id", "sku_id").distinct(), ["receipt_id", "sku_id"], "left_semi")
    wanted = links.select("sale_receipt_id", "sku_id").distinct()
    dates = sold.select(F.col("receipt_id").alias("sale_receipt_id"), "sku_id", "date").join(
        wanted, ["sale_receipt_id", "sku_id"], "left_semi").groupBy("sale_receipt_id", "sku_id").agg(F.min("date").alias("sale_date"))
    return links.join(dates, ["sale_receipt_id", "sku_id"]).select("receipt_id", "sku_id", "sale_date")


def net_weekly_demand(clean: DataFrame, return_links: DataFrame) -> DataFrame:
    """Units sold and returned per SKU and week, with returns in the week of their original sale.

    Returns whose sale isn't known stay in the week they came back.
    ``moved_units`` are returned units that count in another week than their own.
    """
    lines = clean.where(F.col("sku_id").isNotNull() & F.col("quantity").isNotNull()).select("receipt_id", "sku_id", "date", "quantity")
    returned = lines.where(F.col("quantity") < 0)
    sale_dates = _sale_dates(returned, lines.where(F.col("quantity") > 0), return_links)
    own_week = week_ending("date")
    week = week_ending(F.coalesce(F.col("sale_date"), F.col("date")))
    none = F.lit(0).cast("bigint")
    back = returned.join(sale_dates, ["receipt_id", "sku_id"], "left").select(
        "sku_id", week.alias("week_ending"), none.alias("sold_units"), (-F.col("quantity")).alias("returned_units"),
        F.when(week != own_week, -F.col("quantity")).otherwise(none).alias("moved_units"))
    out = lines.where(F.col("quantity") >= 0).select(
        "sku_id", own_week.alias("week_ending"), F.col("quantity").alias("sold_units"), none.alias("returned_units"), none.alias("moved_units"))
    sums = out.unionByName(back).groupBy("sku_id", "week_ending").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("sold_units", "returned_units", "moved_units")])
    return sums.withColumn("net_units", F.col("sold_units") - F.col("returned_units"))
