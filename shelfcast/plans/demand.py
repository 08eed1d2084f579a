"""Demand jobs: weekly sums, the demand panel, histories and model-free forecasts.

Each function takes a Spark session and the folder holding the extracts and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand, forecast, methods, model, returns
from shelfcast.operators.demand import bound_columns
from shelfcast.plans.inputs import RetailInputs
from shelfcast.plans.publish import publish_table
from shelfcast.session import materialize


def weekly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and lines per SKU and week with sales."""
    return RetailInputs(spark, data_dir).weekly


def net_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units per SKU with each return taken off the week of its original sale, written."""
    i = RetailInputs(spark, data_dir)
    lines = materialize(i.clean.select("receipt_id", "sku_id", "date", "quantity"), "sold_and_returned")  # read for sales, returns and lookups
    return publish_table(spark, data_dir, "net_weekly_demand", returns.net_weekly_demand(lines, i.table("return_links")))


def sku_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time units and lines per SKU."""
    return RetailInputs(spark, data_dir).volume


def week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sales week and the number of weeks."""
    return RetailInputs(spark, data_dir).bounds


def weekly_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense SKU x week panel with features, written for modelling.

    The panel is written partitioned by nothing but sorted by SKU and week
    within files, so per-SKU reads and later windows find rows clustered.
    """
    i = RetailInputs(spark, data_dir)
    panel = i.panel().sortWithinPartitions("sku_id", "date")
    return publish_table(spark, data_dir, "weekly_demand", panel)


def top_volume_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best-selling SKUs by all-time units."""
    i = RetailInputs(spark, data_dir)
    return demand.top_volume_skus(i.volume, i.sku_master)


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling SKUs."""
    i = RetailInputs(spark, data_dir)
    return demand.top_volume_skus(i.volume, i.sku_master, k=10).select("rank", "sku_id", "units")


def history_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each master SKU's last eight weeks of demand, oldest first."""
    return RetailInputs(spark, data_dir).history


def recent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly demand over the last eight weeks per master SKU."""
    return RetailInputs(spark, data_dir).recent


def next_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features for the first week after the data."""
    i = RetailInputs(spark, data_dir)
    return demand.next_week_features(i.history, i.sku_master)


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-week recursive moving-average forecast per master SKU, written."""
    i = RetailInputs(spark, data_dir)
    return publish_table(spark, data_dir, "forecast_moving_average", i.ma_forecast)


def forecast_horizon_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-week moving-average forecast total per SKU."""
    return RetailInputs(spark, data_dir).ma_totals


def best_method_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-week forecast per master SKU by the simple method that was most accurate for it, written."""
    i = RetailInputs(spark, data_dir)
    weeks = i.bounds.first()["weeks"] or 1
    history = demand.history_state(i.weekly, i.skus, i.bounds, weeks).where("last_week is not null")
    return publish_table(spark, data_dir, "forecast_best_method", methods.best_method_forecast(history))


def forecast_backtest_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per category of past moving-average forecasts, for the SKUs that the forest doesn't cover."""
    i = RetailInputs(spark, data_dir)
    others = i.skus.join(i.model_skus, "sku_id", "left_anti")
    return forecast.moving_average_backtest(i.weekly, others, i.sku_master, i.bounds)


def _holdout(i: RetailInputs):
    _, last_week = bound_columns(i.bounds)
    cutoff = model.holdout_cutoff(last_week)
    return i.model_panel, cutoff


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and week ranges of the train and test splits of the model SKUs."""
    panel, cutoff = _holdout(RetailInputs(spark, data_dir))
    return model.holdout_summary(panel, cutoff).select("split", "rows", "skus", "first_week", "last_week", "cutoff")


def seasonal_naive_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-4 seasonal-naive accuracy on the holdout weeks of the model SKUs."""
    panel, cutoff = _holdout(RetailInputs(spark, data_dir))
    _, test = model.split_rows(panel, cutoff)
    return model.naive_metrics(test)


def sku_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU holdout accuracy of the seasonal-naive and moving-average predictions."""
    panel, cutoff = _holdout(RetailInputs(spark, data_dir))
    _, test = model.split_rows(panel, cutoff)
    return model.sku_accuracy(test)


def rolling_origin_backtest_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive and moving-average accuracy over four rolling holdout windows."""
    i = RetailInputs(spark, data_dir)
    _, last_week = bound_columns(i.bounds)
    return model.naive_backtest(model.with_backtest_origins(i.model_panel, last_week))

