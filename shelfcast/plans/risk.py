"""Inventory risk jobs and the planner's risk views, on the moving-average forecast.

The views read the stored risk table and build it only when it is missing or
older than the extracts.

Each function takes a Spark session and the folder holding the extracts (and,
for views, a category or SKU) and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators import episodes, markdown, promotions, risk
from shelfcast.operators.risk import ALL
from shelfcast.plans.inputs import RetailInputs
from shelfcast.plans.publish import is_current, output_path, publish_table
from shelfcast.session import materialize
from shelfcast.sources import read_result

BASELINE = "risk_scores_baseline"


def inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide stock, reorder point and safety stock per SKU."""
    return RetailInputs(spark, data_dir).position


def inventory_risk_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk, action and money at stake per stocked SKU on the moving-average forecast, written."""
    return publish_baseline(RetailInputs(spark, data_dir))


def publish_baseline(i: RetailInputs) -> DataFrame:
    """Store the baseline risk table in action order."""
    return publish_table(
        i.spark, i.data_dir, BASELINE, i.risk_baseline,
        sort=[F.desc("stockout_risk"), F.desc("overstock_risk"), F.asc("sku_id")],
    )


def stored_risk(spark: SparkSession, data_dir: str, inputs: RetailInputs | None = None) -> DataFrame:
    """The stored baseline risk table, rebuilt first when there is none or the extracts have changed since.

    A job that has derived ``inputs`` already hands them on, so that the extract is cleaned once.
    """
    if is_current(spark, data_dir, BASELINE):
        return read_result(spark, output_path(spark, data_dir, BASELINE))
    return publish_baseline(inputs or RetailInputs(spark, data_dir))


def markdown_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each price cut would sell, earn and leave over for every SKU marked for clearance, written."""
    i = RetailInputs(spark, data_dir)
    lift = promotions.promotion_lift(i.weekly, i.sku_master, i.promotions, i.bounds)
    plan = markdown.markdown_plan(stored_risk(spark, data_dir, i), markdown.cut_lifts(lift, i.promotions))
    return publish_table(spark, data_dir, "markdown_plan", plan)


def action_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each SKU's recommended action has stood, replayed at every past stock snapshot, written."""
    i = RetailInputs(spark, data_dir)
    columns = ["sku_id", "snapshot_date", "stock_on_hand"]
    stock = i.table("inventory_history").select(*columns).unionByName(i.inventory.select(*columns))
    daily = materialize(episodes.daily_units(i.clean), "daily_units")
    return publish_table(spark, data_dir, "action_episodes", episodes.action_episodes(stock, daily, i.skus, i.sku_master))


def planner_category_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action chart for every category choice, served from the stored risk table."""
    return risk.category_action_counts(stored_risk(spark, data_dir))


def action_queue(spark: SparkSession, data_dir: str, category: str = ALL) -> DataFrame:
    """The 100 SKUs needing action first, optionally within one category."""
    return risk.action_queue(stored_risk(spark, data_dir), category)


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs per action and money at stake from the baseline risk table."""
    return risk.risk_kpis(stored_risk(spark, data_dir))


def action_counts(spark: SparkSession, data_dir: str, category: str = ALL) -> DataFrame:
    """SKUs per action, largest first, optionally within one category."""
    return risk.action_counts(risk.by_category(stored_risk(spark, data_dir), category))


def category_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk and money at stake per labelled category."""
    return risk.category_exposure(stored_risk(spark, data_dir))


def category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """'All', then each labelled category of the risk table."""
    return risk.category_options(stored_risk(spark, data_dir))


def unscored_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master SKUs forecast but without inventory rows."""
    i = RetailInputs(spark, data_dir)
    return risk.unscored_skus(i.demand_outlook, i.inventory)


def unsold_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master SKUs that never sold, with their stock."""
    i = RetailInputs(spark, data_dir)
    return risk.unsold_skus(i.sku_master, i.clean, i.position)


def forecast_by_category(spark: SparkSession, data_dir: str, category: str = ALL) -> DataFrame:
    """Moving-average forecast rows of the SKUs in one risk category ('All' keeps every row)."""
    i = RetailInputs(spark, data_dir)
    if category == ALL:
        return i.ma_forecast
    members = risk.by_category(stored_risk(spark, data_dir), category).select("sku_id")
    return i.ma_forecast.join(members, "sku_id", "left_semi")


def forecast_sku_choices(spark: SparkSession, data_dir: str, category: str = ALL, n: int = 500) -> DataFrame:
    """The first ``n`` distinct forecast SKUs of a category in code-point order."""
    fc = forecast_by_category(spark, data_dir, category)
    key = F.col("sku_id").cast("binary")
    first = fc.select("sku_id").where(F.col("sku_id").isNotNull()).distinct().orderBy(key).limit(n)
    return first.select(F.row_number().over(Window.orderBy(key)).cast("int").alias("position"), "sku_id")
