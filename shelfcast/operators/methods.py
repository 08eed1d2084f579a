"""Forecasts by whichever simple method was most accurate for a SKU in the past.

A SKU's dense weekly history is one array. Past forecasts, their errors and the
new forecast are array expressions over it, so each SKU is judged in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.demand import RECENT_WEEKS, recent_demand_expr
from shelfcast.operators.forecast import HORIZON, moving_average_path
from shelfcast.operators.model import BACKTEST_ORIGINS, HOLDOUT_WEEKS

METHODS = ("moving_average", "seasonal_naive", "last_year", "yearly_average")  # the first one wins ties
SEASON, YEAR = 4, 52  # weeks
TIE = 1e-6


def method_paths(history: Column) -> Column:
    """The forecasts of each of ``METHODS`` for the weeks after ``history``, which holds up to the last ``YEAR`` weeks."""

    def earlier(weeks: int) -> Column:
        """Values so many weeks before each forecast week; forecasts repeat where that week is still to come, 0 before the start."""
        return F.array(*[F.greatest(F.coalesce(F.get(history, F.size(history) - weeks + h % weeks), F.lit(0.0)), F.lit(0.0)) for h in range(HORIZON)])

    recent = F.slice(history, F.greatest(F.size(history) - (RECENT_WEEKS - 1), F.lit(1)), RECENT_WEEKS)
    average = F.greatest(recent_demand_expr(history), F.lit(0.0))
    return F.array(moving_average_path(recent), earlier(SEASON), earlier(YEAR), F.array_repeat(average, HORIZON))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)


def best_method_forecast(history: DataFrame) -> DataFrame:
    """Six forecasts per SKU by its most accurate method, with that method's past error and the moving average's.

    ``history`` has all weeks of each SKU, oldest first. The error is the root mean
    square of six-week totals missed at cutoffs 8, 16, 24 and 32 weeks before the
    last week, as far as earlier weeks exist; without any, all errors are 0.
    """
    weeks = F.size("history")

    def year_before(n: Column) -> Column:
        """Up to a year of weeks that end with the ``n``-th."""
        return F.slice("history", F.greatest(n - (YEAR - 1), F.lit(1)), F.least(n, F.lit(YEAR)))

    def missed(n: Column) -> Column:
        actual = _total(F.slice("history", n + 1, HORIZON))
        return F.transform(method_paths(year_before(n)), lambda path: F.pow(actual - _total(path), 2))

    before = F.filter(F.array(*[weeks - 1 - o * HOLDOUT_WEEKS for o in BACKTEST_ORIGINS]), lambda n: n > 0)
    past = history.select("sku_id", "last_week", method_paths(year_before(weeks)).alias("paths"), F.transform(before, missed).alias("missed"))

    def error(method: int) -> Column:
        return F.coalesce(F.sqrt(F.try_divide(F.aggregate("missed", F.lit(0.0), lambda s, m: s + m[method]), F.size("missed"))), F.lit(0.0))

    judged = past.select("sku_id", "last_week", "paths", F.array(*map(error, range(len(METHODS)))).alias("errors"))
    best = F.array_position(F.transform("errors", lambda e: e <= F.array_min("errors") + TIE), F.lit(True)).cast("int")
    chosen = judged.withColumn("best", best).select(
        "sku_id", "last_week", F.element_at(F.array(*map(F.lit, METHODS)), F.col("best")).alias("method"),
        F.element_at("errors", F.col("best")).alias("error"), F.col("errors")[0].alias("moving_average_error"),
        F.posexplode(F.element_at("paths", F.col("best"))).alias("step", "forecast_units"))
    return chosen.select(
        "sku_id", F.date_add("last_week", (F.col("step") + 1) * 7).alias("forecast_week"), "method", "forecast_units", "error", "moving_average_error")
