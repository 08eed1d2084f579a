"""Six-week forecasts from each SKU's recent demand history.

Two forecasters share one shape: a row per SKU holding its history array, a
loop over the horizon (never over SKUs), and one output row per SKU and week.

* The moving average predicts ``max(0, mean of the last 4 values)`` and feeds
  each prediction back into the history, so the path is not flat. The whole
  recursion is a single higher-order SQL expression evaluated per row.
* The recursive model forecast builds the model's features from the history,
  predicts one week with an MLlib model, appends the floored prediction and
  repeats. Each step is one batched ``transform`` over all model SKUs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import wape
from shelfcast.operators.demand import RECENT_WEEKS, bound_columns, seven_days, sku_attributes, step_features, units_by_week
from shelfcast.operators.model import BACKTEST_ORIGINS, HOLDOUT_WEEKS
from shelfcast.operators.risk import UNKNOWN_CATEGORY
from shelfcast.session import materialize

HORIZON = 6
MA_WINDOW = 4
FORECAST_COLUMNS = ["sku_id", "forecast_week", "forecast_units", "sku_name", "category", "unit_price", "cost_price"]


def moving_average_path(history: Column, horizon: int = HORIZON, window: int = MA_WINDOW) -> Column:
    """Array of ``horizon`` recursive moving-average forecasts after ``history``."""

    def step(acc: Column, _i: Column) -> Column:
        n = F.size(acc)
        last = F.slice(acc, F.greatest(n - (window - 1), F.lit(1)), window)
        total = F.aggregate(last, F.lit(0.0), lambda s, x: s + x)
        mean = F.when(F.size(last) > 0, total / F.size(last)).otherwise(F.lit(0.0))
        return F.concat(acc, F.array(F.greatest(mean, F.lit(0.0))))

    grown = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), history, step)
    return F.slice(grown, F.size(history) + 1, horizon)


def explode_path(df: DataFrame, path_col: str) -> DataFrame:
    """One row per SKU and horizon week from a per-SKU forecast array."""
    return df.select(
        "sku_id", "last_week", F.posexplode(path_col).alias("step", "forecast_units")
    ).select(
        "sku_id",
        F.date_add("last_week", (F.col("step") + 1) * 7).alias("forecast_week"),
        "forecast_units",
    )


def with_forecast_attributes(forecast: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Add name, category and prices (NULL prices as 0) to forecast rows."""
    attrs = sku_attributes(sku_master, ["sku_name", "category", "unit_price", "cost_price"])
    return forecast.join(attrs, "sku_id", "left").select(
        "sku_id",
        "forecast_week",
        "forecast_units",
        "sku_name",
        "category",
        F.coalesce(F.col("unit_price"), F.lit(0.0)).alias("unit_price"),
        F.coalesce(F.col("cost_price"), F.lit(0.0)).alias("cost_price"),
    )


def moving_average_forecast(history: DataFrame, sku_master: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Six rows per SKU of the recursive moving-average forecast, with SKU attributes."""
    paths = history.select("sku_id", "last_week", moving_average_path(F.col("history"), horizon).alias("path"))
    return with_forecast_attributes(explode_path(paths, "path"), sku_master).select(*FORECAST_COLUMNS)


def horizon_totals(forecast: DataFrame) -> DataFrame:
    """Six-week forecast total per SKU."""
    return forecast.groupBy("sku_id").agg(F.sum("forecast_units").alias("forecast_6w_units"))


def moving_average_total_expr(history: Column, horizon: int = HORIZON) -> Column:
    """Sum of the recursive moving-average path after a history array."""
    return F.aggregate(moving_average_path(history, horizon), F.lit(0.0), lambda s, x: s + x)


def moving_average_totals(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Six-week totals straight from the history, without exploding rows."""
    path = moving_average_path(F.col("history"), horizon)
    total = F.aggregate(path, F.lit(0.0), lambda s, x: s + x)
    return history.select("sku_id", total.alias("forecast_6w_units"))


def moving_average_backtest(weekly: DataFrame, skus: DataFrame, sku_master: DataFrame, bounds: DataFrame) -> DataFrame:
    """Accuracy per category of the moving-average forecasts made at earlier cutoffs, for the given SKUs.

    The cutoffs lie 8, 16, 24 and 32 weeks before the last week. A SKU's weekly sums
    are gathered once; the history before each cutoff and the six weeks from it on are
    read from there, so later sales can't enter a forecast. ``sku_wape`` compares SKU by
    SKU, ``category_wape`` the category's weekly totals. A cutoff without earlier weeks is left out.
    """
    first_week, last_week = bound_columns(bounds)
    # Bounds become plain columns first: higher-order functions take no subqueries.
    origins = skus.join(units_by_week(weekly), "sku_id", "left").select(
        "sku_id", "sold", first_week.alias("first_week"), last_week.alias("last_week"), F.explode(F.array(*map(F.lit, BACKTEST_ORIGINS))).alias("origin"))
    origins = origins.withColumn("cutoff", F.date_sub("last_week", F.col("origin") * 7 * HOLDOUT_WEEKS)).where("cutoff > first_week")

    def units(start: Column, end: Column) -> Column:
        return F.transform(F.sequence(start, end, seven_days()), lambda d: F.coalesce(F.try_element_at(F.col("sold"), d), F.lit(0.0)))

    history = units(F.greatest("first_week", F.date_sub("cutoff", 7 * RECENT_WEEKS)), F.date_sub("cutoff", 7))
    actual = units(F.col("cutoff"), F.date_add("cutoff", 7 * (HORIZON - 1)))
    weeks = origins.withColumn("history", history).select(
        "sku_id", "origin", "cutoff", F.posexplode(F.arrays_zip(actual.alias("y"), moving_average_path(F.col("history")).alias("p"))).alias("week", "units"))
    labelled = weeks.join(sku_master.select("sku_id", F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category")), "sku_id")
    y, p = F.col("units.y"), F.col("units.p")
    by_week = labelled.groupBy("origin", "cutoff", "category", "week").agg(
        F.count(F.lit(1)).alias("skus"), F.sum(y).alias("y"), F.sum(p).alias("p"), F.sum(F.abs(y)).alias("size"), F.sum(F.abs(y - p)).alias("error"))
    size = F.sum("size")
    return by_week.groupBy(F.col("origin").cast("int").alias("origin"), "cutoff", "category").agg(
        F.max("skus").alias("skus"), F.sum("skus").alias("rows"), F.sum("y").alias("actual_units"), F.sum("p").alias("forecast_units"),
        (F.lit(100.0) * F.sum("error") / F.when(size == 0, F.lit(1.0)).otherwise(size)).alias("sku_wape"), wape("y", "p").alias("category_wape"))


def recursive_forecast(
    history: DataFrame,
    sku_master: DataFrame,
    predict,
    horizon: int = HORIZON,
    checkpoint: bool = True,
) -> DataFrame:
    """Recursive multi-step forecast with any batch predictor.

    ``predict(features_df) -> df`` must add a double ``prediction`` column to a
    frame of model features (``lag_1`` .. ``cost_price``). Each step computes the
    features from the history, predicts, floors at 0 and appends the value.

    The state (one row per SKU) is written to the shared checkpoint folder
    after every step and read back. Each step reads the history many times, so
    without the cut the optimiser would inline six steps into one
    exponentially large expression; the cut also means a lost executor
    recomputes one step, not six.
    """
    prices = sku_attributes(sku_master, ["unit_price", "cost_price"])
    state = history.join(prices, "sku_id", "left").select(
        "sku_id",
        "last_week",
        "history",
        F.coalesce(F.col("unit_price"), F.lit(0.0)).alias("unit_price"),
        F.coalesce(F.col("cost_price"), F.lit(0.0)).alias("cost_price"),
        F.array().cast("array<double>").alias("path"),
    )
    if checkpoint:
        state = materialize(state, "forecast_state")
    for h in range(1, horizon + 1):
        week = F.date_add("last_week", 7 * h)
        feats = state.withColumns(step_features(F.col("history"), week))
        scored = predict(feats)
        value = F.greatest(F.col("prediction").cast("double"), F.lit(0.0))
        state = scored.select(
            "sku_id",
            "last_week",
            F.concat("history", F.array(value)).alias("history"),
            "unit_price",
            "cost_price",
            F.concat("path", F.array(value)).alias("path"),
        )
        if checkpoint:
            state = materialize(state, f"forecast_step{h}")
    return with_forecast_attributes(explode_path(state, "path"), sku_master).select(*FORECAST_COLUMNS)
