"""Planner dashboard views: one SKU's timeline and the read-back of published outputs.

Each view is a function from stored tables and parameters to a DataFrame.
When no SKU is given, a view follows the best seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType, StructField, StructType

from shelfcast.operators import demand, sales
from shelfcast.operators.demand import bound_columns
from shelfcast.plans import modeling
from shelfcast.plans.ingest import stored_inputs
from shelfcast.plans.inputs import RetailInputs
from shelfcast.plans.publish import is_current, output_path
from shelfcast.sources import read_record, read_result

TIMELINE_WEEKS = 20


def _best_seller(i: RetailInputs):
    """Best-selling SKU over all clean lines, as a scalar column."""
    top = demand.top_volume_skus(i.volume, i.sku_master, k=1)
    return top.select("sku_id").scalar()


def sku_weekly_history(spark: SparkSession, data_dir: str, sku_id: str | None = None) -> DataFrame:
    """One SKU's weekly units, zero-filled between its first and last sale."""
    i = RetailInputs(spark, data_dir)
    key = sku_id if sku_id is not None else _best_seller(i)
    return sales.sku_weekly_history(i.clean, key).orderBy("week")


def demand_timeline(spark: SparkSession, data_dir: str, sku_id: str | None = None) -> DataFrame:
    """One SKU's weekly history followed by its six published forecast weeks."""
    i = stored_inputs(spark, data_dir)
    key = F.lit(sku_id) if sku_id is not None else _best_seller(i)
    history = sales.sku_weekly_history(i.clean, key).select(F.lit("history").alias("series"), "week", "units")
    fc = modeling.published_forecast(i)
    future = fc.where(F.col("sku_id") == key).select(
        F.lit("forecast").alias("series"), F.col("forecast_week").alias("week"), F.col("forecast_units").alias("units")
    )
    order = F.when(F.col("series") == "history", 0).otherwise(1)
    return history.unionByName(future).orderBy(order, "week")


def top_sku_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-selling master SKU's last 20 panel weeks beside its six forecast weeks."""
    i = stored_inputs(spark, data_dir)
    key = modeling.top_model_sku(i)
    _, last_week = bound_columns(i.bounds)
    actual = i.model_panel.where(
        (F.col("sku_id") == key) & (F.col("date") > F.date_sub(last_week, 7 * TIMELINE_WEEKS))
    ).select("sku_id", F.lit("actual").alias("series"), F.col("date").alias("week"), F.col("quantity").alias("units"))
    fc = modeling.published_forecast(i)
    future = fc.where(F.col("sku_id") == key).select(
        "sku_id", F.lit("forecast").alias("series"), F.col("forecast_week").alias("week"), F.col("forecast_units").alias("units")
    )
    order = F.when(F.col("series") == "actual", 0).otherwise(1)
    return actual.unionByName(future).orderBy(order, "week")


METRICS_SCHEMA = StructType(
    [StructField(c, DoubleType()) for c in (
        "baseline_wape", "model_wape", "baseline_mae", "model_mae", "model_rmse", "improvement_pct")]
)
SUMMARY_SCHEMA = StructType(
    [StructField(c, LongType()) for c in ("transactions", "skus", "stores", "customers")]
    + [StructField("revenue", DecimalType(18, 2)), StructField("units", LongType())]
    + [StructField(c, LongType()) for c in ("stockout_risk_skus", "markdown_skus", "watch_skus", "healthy_skus")]
    + [StructField(c, DoubleType()) for c in ("sales_at_risk", "capital_locked")]
)


def results_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's load of the published outputs, as one row of tiles.

    Reads the summary and metrics records (absent numeric fields read as 0)
    and counts the stored risk and forecast rows. Outputs that are missing or older
    than the extracts are produced first.
    """
    paths = {name: output_path(spark, data_dir, name) for name in ("summary", "metrics", "risk_scores", "forecast")}
    if not all(is_current(spark, data_dir, name) for name in ("forecast", "risk_scores", "summary")):
        modeling.run_summary(spark, data_dir)
    if not is_current(spark, data_dir, "metrics"):
        modeling.evaluate_demand_model(spark, data_dir)
    summary = read_record(spark, paths["summary"], SUMMARY_SCHEMA)
    metrics = read_record(spark, paths["metrics"], METRICS_SCHEMA)
    risk_rows = read_result(spark, paths["risk_scores"]).agg(F.count(F.lit(1)).alias("risk_rows"))
    forecast_rows = read_result(spark, paths["forecast"]).agg(
        F.count(F.lit(1)).alias("forecast_rows"), F.count_distinct("sku_id").alias("forecast_skus")
    )
    scalars = [metrics.select(c).scalar().alias(c) for c in metrics.columns]
    scalars += [risk_rows.select("risk_rows").scalar().alias("risk_rows")]
    scalars += [forecast_rows.select(c).scalar().alias(c) for c in ("forecast_rows", "forecast_skus")]
    return summary.select("*", *scalars)
