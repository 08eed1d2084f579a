"""Store-level stock jobs: risk per store, orders to restock, the stock ledger and the check of past risk scores.

Each function takes a Spark session and the folder holding the extracts and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand, replenishment, stock
from shelfcast.plans.inputs import RetailInputs
from shelfcast.plans.publish import is_current, output_path, publish_table
from shelfcast.sources import read_result

REVIEW_WEEKS = 53  # 52 pairs of successive weeks
STORE_RISK_COLUMNS = [
    "store_id", "sku_id", "sku_name", "category", "stock_on_hand", "reorder_point", "safety_stock", "avg_weekly_demand",
    "forecast_6w_units", "unit_price", "cost_price", "weeks_cover", "stockout_risk", "overstock_ratio", "overstock_risk",
    "action", "sales_at_risk", "capital_locked",
]


def store_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk, action and money at stake per store and SKU, written; shows short stores that a chain-wide sum hides."""
    return publish_table(spark, data_dir, "store_risk_scores", RetailInputs(spark, data_dir).store_risk.select(*STORE_RISK_COLUMNS))


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers between stores and purchases that cover every short store, from the stored store risk, written."""
    if is_current(spark, data_dir, "store_risk_scores"):
        store_risk = read_result(spark, output_path(spark, data_dir, "store_risk_scores"))
    else:
        store_risk = store_risk_scores(spark, data_dir)
    return publish_table(spark, data_dir, "replenishment_plan", replenishment.replenishment_plan(store_risk))


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening stock, sales, other changes and closing stock between successive snapshots, written."""
    i = RetailInputs(spark, data_dir)
    return publish_table(spark, data_dir, "stock_ledger", stock.stock_ledger(i.snapshots, i.clean))


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lost to empty shelves per SKU and week, which demand figures mistake for a lack of demand."""
    i = RetailInputs(spark, data_dir)
    return stock.stockout_lost_sales(stock.stock_ledger(i.snapshots, i.clean), i.sku_master)


def reorder_point_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether reorder points cover two weeks of sales in each store, over the last year, and which level would."""
    i = RetailInputs(spark, data_dir)
    pairs = i.inventory.select("store_id", "sku_id").distinct()
    history = demand.history_state(i.store_weekly, pairs, demand.week_bounds(i.store_weekly), REVIEW_WEEKS, ("store_id", "sku_id"))
    return stock.reorder_point_review(i.inventory, history)


def stockout_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether stores with high stockout risk ran out within four weeks, on past snapshots."""
    i = RetailInputs(spark, data_dir)
    return stock.stockout_risk_backtest(i.snapshots, i.clean)
