"""Inventory risk: stock position, stockout and overstock scores and actions.

A SKU's chain-wide stock is judged against its recent weekly demand (weeks of
cover) and against its six-week forecast (excess stock). Each score lies in
[0, 1]; a score of 0.5 or more is high and decides the recommended action.

Every input is reduced to one row per SKU before the joins, so the joins
are SKU-keyed and as large as the catalogue, not the sales history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import clip, safe_ratio

# Recommended actions, one per SKU.
REORDER = "Reorder Now"
MARKDOWN = "Markdown / Clear"
WATCH = "Watch / Volatile"
HEALTHY = "Healthy"
ACTIONS = (REORDER, MARKDOWN, WATCH, HEALTHY)

HIGH = 0.5
NO_DEMAND_COVER = 99.0
COVER_WEEKS = 4.0
OVERSTOCK_SPAN = 2.0
UNKNOWN_CATEGORY = "Unknown"
ALL = "All"  # the choice that keeps every category

RISK_COLUMNS = [
    "sku_id", "stock_on_hand", "reorder_point", "safety_stock", "avg_weekly_demand",
    "forecast_6w_units", "sku_name", "category", "unit_price", "cost_price", "weeks_cover",
    "stockout_risk", "overstock_ratio", "overstock_risk", "action", "sales_at_risk", "capital_locked",
]

QUEUE_COLUMNS = [
    "sku_id", "sku_name", "category", "stock_on_hand", "avg_weekly_demand", "weeks_cover",
    "stockout_risk", "overstock_risk", "action", "sales_at_risk", "capital_locked",
]


def _stock_sums() -> list[Column]:
    """Sums of the stock columns; repeated snapshot rows count as they stand and all-NULL sums read 0."""
    return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("stock_on_hand", "reorder_point", "safety_stock")]


def inventory_position(inventory: DataFrame) -> DataFrame:
    """Stock, reorder point and safety stock summed per SKU across stores."""
    return inventory.groupBy("sku_id").agg(*_stock_sums(), F.count_distinct("store_id").alias("stores"))


def store_position(inventory: DataFrame) -> DataFrame:
    """Stock, reorder point and safety stock per store and SKU."""
    return inventory.groupBy("store_id", "sku_id").agg(*_stock_sums())


def action_expr(stockout, overstock):
    """Recommended action from the two scores."""
    so_high = stockout >= HIGH
    os_high = overstock >= HIGH
    return (
        F.when(so_high & ~os_high, F.lit(REORDER))
        .when(~so_high & os_high, F.lit(MARKDOWN))
        .when(so_high & os_high, F.lit(WATCH))
        .otherwise(F.lit(HEALTHY))
    )


def with_stockout_risk(stock: DataFrame) -> DataFrame:
    """Add ``weeks_cover`` and ``stockout_risk`` from ``stock_on_hand`` and ``avg_weekly_demand``."""
    return stock.withColumn(
        "weeks_cover", safe_ratio("stock_on_hand", "avg_weekly_demand", NO_DEMAND_COVER)
    ).withColumn("stockout_risk", clip(F.lit(1.0) - F.col("weeks_cover") / COVER_WEEKS, 0.0, 1.0))


def score_risk(position: DataFrame, outlook: DataFrame, sku_master: DataFrame, keys: tuple[str, ...] = ("sku_id",)) -> DataFrame:
    """Risk table: one row per SKU of ``position``, or per store and SKU with both as ``keys``.

    ``outlook`` has one row per key with avg_weekly_demand and
    forecast_6w_units. Missing numbers read 0, a missing category 'Unknown'.
    """
    attrs = sku_master.select("sku_id", "sku_name", "category", "unit_price", "cost_price")
    base = (
        position.select(*keys, "stock_on_hand", "reorder_point", "safety_stock")
        .join(outlook.select(*keys, "avg_weekly_demand", "forecast_6w_units"), list(keys), "left")
        .join(attrs, "sku_id", "left")
        .select(
            *keys,
            "stock_on_hand",
            "reorder_point",
            "safety_stock",
            F.coalesce(F.col("avg_weekly_demand"), F.lit(0.0)).alias("avg_weekly_demand"),
            F.coalesce(F.col("forecast_6w_units"), F.lit(0.0)).alias("forecast_6w_units"),
            "sku_name",
            F.coalesce(F.col("category"), F.lit(UNKNOWN_CATEGORY)).alias("category"),
            F.coalesce(F.col("unit_price"), F.lit(0.0)).alias("unit_price"),
            F.coalesce(F.col("cost_price"), F.lit(0.0)).alias("cost_price"),
        )
    )
    scored = with_stockout_risk(base).withColumn(
        "overstock_ratio",
        F.when(F.col("forecast_6w_units") == 0, F.lit(0.0)).otherwise(
            F.greatest(F.col("stock_on_hand") / F.col("forecast_6w_units") - F.lit(1.0), F.lit(0.0))
        ),
    ).withColumn(
        "overstock_risk", clip(F.col("overstock_ratio") / OVERSTOCK_SPAN, 0.0, 1.0)
    ).withColumn(
        "action", action_expr(F.col("stockout_risk"), F.col("overstock_risk"))
    ).withColumn(
        "sales_at_risk", F.col("stockout_risk") * F.col("avg_weekly_demand") * F.col("unit_price") * F.lit(COVER_WEEKS)
    ).withColumn(
        "capital_locked",
        F.greatest(F.col("stock_on_hand") - F.col("forecast_6w_units"), F.lit(0.0)) * F.col("cost_price"),
    )
    return scored.select(*[k for k in keys if k not in RISK_COLUMNS], *RISK_COLUMNS)


def prioritised(risk: DataFrame) -> DataFrame:
    """Risk rows in action order: stockout, then overstock, both descending; sku_id last."""
    return risk.orderBy(F.desc("stockout_risk"), F.desc("overstock_risk"), F.asc("sku_id"))


def by_category(risk: DataFrame, category: str = ALL) -> DataFrame:
    """Rows of one labelled category (exact text); 'All' keeps every row."""
    if category == ALL:
        return risk
    return risk.where(F.col("category") == F.lit(category))


def select_available(df: DataFrame, columns: list[str]) -> DataFrame:
    """The listed columns that ``df`` has, in the listed order.

    A risk table written by an older run may lack a newer column; the view
    shows what there is instead of failing.
    """
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def action_queue(risk: DataFrame, category: str = "All", n: int = 100) -> DataFrame:
    """The first ``n`` SKUs in action order, ranked 1..n (a top-k, not a full sort)."""
    order = [F.desc("stockout_risk"), F.desc("overstock_risk"), F.asc("sku_id")]
    top = by_category(risk, category).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return select_available(ranked, ["rank", *QUEUE_COLUMNS])


def risk_kpis(risk: DataFrame) -> DataFrame:
    """SKU count per action and total money at stake, one row."""
    return risk.agg(
        F.count_if(F.col("action") == REORDER).alias("stockout_risk_skus"),
        F.count_if(F.col("action") == MARKDOWN).alias("markdown_skus"),
        F.count_if(F.col("action") == WATCH).alias("watch_skus"),
        F.count_if(F.col("action") == HEALTHY).alias("healthy_skus"),
        F.coalesce(F.sum("sales_at_risk"), F.lit(0.0)).alias("sales_at_risk"),
        F.coalesce(F.sum("capital_locked"), F.lit(0.0)).alias("capital_locked"),
    )


def action_counts(risk: DataFrame) -> DataFrame:
    """SKUs per action present, largest first (ties by action)."""
    counts = risk.groupBy("action").agg(F.count(F.lit(1)).alias("skus"))
    return counts.select(
        F.row_number().over(Window.orderBy(F.desc("skus"), F.asc("action"))).cast("int").alias("position"),
        "action",
        "skus",
    )


def category_action_counts(risk: DataFrame) -> DataFrame:
    """SKUs and money at stake per action for every category choice; 'All' takes every row.

    Sums per category and action are added up for 'All', so the risk table is read
    once. A category that is itself spelled 'All' has no rows of its own.
    """
    money = ("sales_at_risk", "capital_locked")
    cells = risk.groupBy("category", "action").agg(F.count(F.lit(1)).alias("skus"), *[F.sum(c).alias(c) for c in money])
    whole = cells.groupBy("action").agg(F.sum("skus").alias("skus"), *[F.sum(c).alias(c) for c in money]).withColumn("category", F.lit(ALL))
    chart = cells.where(F.col("category") != ALL).unionByName(whole)
    largest_first = Window.partitionBy("category").orderBy(F.desc("skus"), "action")
    return chart.select("category", F.row_number().over(largest_first).cast("int").alias("position"), "action", "skus", *money)


def category_exposure(risk: DataFrame) -> DataFrame:
    """Risk and money at stake rolled up by labelled category."""
    return risk.groupBy("category").agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(F.col("action") == REORDER).alias("reorder_skus"),
        F.count_if(F.col("action") == MARKDOWN).alias("markdown_skus"),
        F.count_if(F.col("action") == WATCH).alias("watch_skus"),
        F.coalesce(F.sum("stock_on_hand"), F.lit(0)).cast("bigint").alias("stock_on_hand"),
        F.coalesce(F.sum("sales_at_risk"), F.lit(0.0)).alias("sales_at_risk"),
        F.coalesce(F.sum("capital_locked"), F.lit(0.0)).alias("capital_locked"),
    )


def category_options(risk: DataFrame) -> DataFrame:
    """'All' at position 1, then each labelled category in code-point order."""
    cats = risk.select("category").where(F.col("category").isNotNull()).distinct()
    ranked = cats.select(
        (F.row_number().over(Window.orderBy(F.col("category").cast("binary"))) + 1).cast("int").alias("position"),
        "category",
    )
    spark = risk.sparkSession
    first = spark.createDataFrame([(1, "All")], "position int, category string")
    return first.unionByName(ranked)


def unscored_skus(outlook: DataFrame, inventory: DataFrame) -> DataFrame:
    """Panel SKUs without any inventory row, with their demand and forecast total."""
    stocked = inventory.select("sku_id").where(F.col("sku_id").isNotNull())
    return outlook.join(stocked, "sku_id", "left_anti").select("sku_id", "avg_weekly_demand", "forecast_6w_units")


def unsold_skus(sku_master: DataFrame, clean: DataFrame, position: DataFrame) -> DataFrame:
    """Master SKUs with no clean sales line, with the stock held for them."""
    # One row per SKU and task travels, however many lines the best seller has.
    sold = clean.select("sku_id").where(F.col("sku_id").isNotNull()).distinct()
    return (
        sku_master.join(sold, "sku_id", "left_anti")
        .join(position.select("sku_id", "stock_on_hand"), "sku_id", "left")
        .select(
            "sku_id",
            "category",
            "launch_date",
            "unit_price",
            "cost_price",
            F.coalesce(F.col("stock_on_hand"), F.lit(0)).cast("bigint").alias("stock_on_hand"),
        )
    )
