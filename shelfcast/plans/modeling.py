"""Forest jobs: fit, evaluate, forecast with the forest, and score the published risk.

The forest is fitted once per session, output folder, version of the extracts
and training cutoff and reused by every job that needs it (evaluation, hybrid
forecast, risk, timelines); each fit is also saved under the job outputs. All
these jobs read the stored clean table, so the extract is cleaned once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import forecast, model, risk, sales
from shelfcast.operators.demand import bound_columns
from shelfcast.plans.ingest import stored_inputs
from shelfcast.plans.inputs import RetailInputs
from shelfcast.plans.publish import is_current, output_path, publish_record, publish_table
from shelfcast.sources import extract_version, read_result, save_model

FOREST = model.ForestParams()
_FITTED: dict[tuple, PipelineModel] = {}


def _cutoff(i: RetailInputs, origin: int = 1):
    _, last_week = bound_columns(i.bounds)
    return model.holdout_cutoff(last_week, model.HOLDOUT_WEEKS * origin)


def _model_path(i: RetailInputs, origin: int = 1) -> str:
    return output_path(i.spark, i.data_dir, f"models/demand_forest_origin{origin}")


def fitted_forest(i: RetailInputs, origin: int = 1, params: model.ForestParams | None = None) -> PipelineModel:
    """The forest trained on model-SKU panel rows before the origin's cutoff.

    Origin 1 is the evaluation holdout. Fitted models are kept for the life of
    the session and saved to ``models/demand_forest_origin<o>``.
    """
    params = params or FOREST
    path = _model_path(i, origin)
    key = (i.spark.sparkContext.applicationId, path, extract_version(i.spark, i.data_dir), params)
    if key not in _FITTED:
        train, _ = model.split_rows(i.model_panel, _cutoff(i, origin))
        fitted = model.fit_forest(train, params)
        save_model(fitted, path)
        _FITTED[key] = fitted
    return _FITTED[key]


def metrics(i: RetailInputs) -> DataFrame:
    """The forest's accuracy on the holdout beside the lag-4 baseline's, one row."""
    _, test = model.split_rows(i.model_panel, _cutoff(i))
    return model.model_metrics(model.score(fitted_forest(i), test))


def evaluate_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest against the lag-4 baseline on the holdout; the metrics record is written as JSON."""
    return publish_record(spark, data_dir, "metrics", metrics(stored_inputs(spark, data_dir)))


def fit_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the forest; one row describing the fit and where it is stored."""
    i = stored_inputs(spark, data_dir)
    forest = fitted_forest(i)
    train, _ = model.split_rows(i.model_panel, _cutoff(i))
    stages = forest.stages[-1]
    return train.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.count_distinct("sku_id").alias("train_skus"),
        F.max("date").alias("last_train_week"),
    ).select(
        F.lit(_model_path(i)).alias("model_path"),
        F.lit(stages.getNumTrees).cast("int").alias("trees"),
        F.lit(stages.totalNumNodes).cast("bigint").alias("total_nodes"),
        F.lit(stages.getMaxDepth()).cast("int").alias("max_depth"),
        "train_rows",
        "train_skus",
        "last_train_week",
    )


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importance of each of the 11 forest features."""
    forest = fitted_forest(stored_inputs(spark, data_dir))
    return spark.createDataFrame(model.feature_importance(forest), "feature string, importance double")


def hybrid_forecast(i: RetailInputs) -> DataFrame:
    """Forest forecasts for the model SKUs, moving average for every other master SKU."""
    forest = fitted_forest(i)
    top = i.model_skus.select("sku_id")
    # The model SKUs are a fixed top-k (100 rows): their histories meet in one
    # partition, so the forest is shipped to one task per step.
    top_history = i.history.join(top, "sku_id", "left_semi").repartition(1)
    forest_rows = forecast.recursive_forecast(top_history, i.sku_master, model.predictor(forest))
    rest = i.ma_forecast.join(top, "sku_id", "left_anti")
    return forest_rows.unionByName(rest)


def hybrid_six_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published six-week forecast per master SKU, written."""
    return publish_table(spark, data_dir, "forecast", hybrid_forecast(stored_inputs(spark, data_dir)))


def published_forecast(i: RetailInputs) -> DataFrame:
    """The stored forecast, published first when there is none or the extracts have changed since."""
    if is_current(i.spark, i.data_dir, "forecast"):
        return read_result(i.spark, output_path(i.spark, i.data_dir, "forecast"))
    return publish_table(i.spark, i.data_dir, "forecast", hybrid_forecast(i))


def publish_risk_scores(i: RetailInputs) -> DataFrame:
    """Score stock against the published forecast and store the risk table in action order."""
    totals = forecast.horizon_totals(published_forecast(i))
    scored = risk.score_risk(i.position, i.recent.join(totals, "sku_id", "left"), i.sku_master)
    return publish_table(
        i.spark, i.data_dir, "risk_scores", scored,
        sort=[F.desc("stockout_risk"), F.desc("overstock_risk"), F.asc("sku_id")],
    )


def inventory_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published risk table, judged against the hybrid forecast, written in action order."""
    return publish_risk_scores(stored_inputs(spark, data_dir))


def publish_summary(i: RetailInputs, risk_scores: DataFrame) -> DataFrame:
    """Sales KPIs with action counts and money at stake of a risk table, written as JSON."""
    kpis = risk.risk_kpis(risk_scores)
    summary = sales.sales_kpis(i.clean).select("*", *[kpis.select(c).scalar().alias(c) for c in kpis.columns])
    return publish_record(i.spark, i.data_dir, "summary", summary)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary record of a full run, from the risk table that it publishes."""
    i = stored_inputs(spark, data_dir)
    return publish_summary(i, publish_risk_scores(i))


def rolling_origin_backtest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest refitted at each of four origins and scored one step ahead on its window."""
    i = stored_inputs(spark, data_dir)
    _, last_week = bound_columns(i.bounds)
    windows = model.with_backtest_origins(i.model_panel, last_week)
    # The fits are independent: when the driver heap allows, submit them
    # together so their many small per-level jobs share the cluster instead of
    # queueing one fit at a time (each fit gathers split statistics on the driver).
    heap_mb = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() // (1024 * 1024)
    workers = max(1, min(len(model.BACKTEST_ORIGINS), heap_mb // 2048))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        forests = dict(zip(
            model.BACKTEST_ORIGINS,
            pool.map(lambda o: fitted_forest(i, o), model.BACKTEST_ORIGINS),
        ))
    parts = []
    for origin in model.BACKTEST_ORIGINS:
        forest = forests[origin]
        rows = windows.where(F.col("origin") == origin)
        scored = model.score(forest, rows.drop("origin", "cutoff"))
        parts.append(
            model.scored_metrics(scored).select(
                F.lit(origin).cast("int").alias("origin"),
                model.holdout_cutoff(last_week, model.HOLDOUT_WEEKS * origin).alias("cutoff"),
                "rows", "model_wape", "model_mae", "model_rmse",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def top_model_sku(i: RetailInputs):
    """The best-selling master SKU, as a scalar column."""
    return i.model_skus.where(F.col("rank") == 1).select("sku_id").scalar()
