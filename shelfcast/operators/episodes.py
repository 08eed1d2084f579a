"""Risk scores as they were at every past stock snapshot, and how long each action has stood.

Each day of sales is dealt to the snapshots whose recent weeks it lies in (a
join by date with a calendar), then summed per SKU, snapshot and week. So all
snapshots are scored in one pass, and no score sees later sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import week_ending
from shelfcast.operators.demand import RECENT_WEEKS, recent_demand_expr
from shelfcast.operators.forecast import moving_average_total_expr
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.risk import score_risk

KEYS = ("sku_id", "snapshot_date")


def daily_units(clean: DataFrame) -> DataFrame:
    """Units sold per SKU and day."""
    return clean.where(F.col("sku_id").isNotNull()).groupBy("sku_id", "date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))


def snapshot_dates(stock: DataFrame) -> DataFrame:
    """Each snapshot date once.

    They are gathered into one array: below a plain ``distinct``, Spark would
    compare every stock row, instead of every date, with the calendar of sales.
    """
    return stock.agg(F.collect_set("snapshot_date").alias("dates")).select(F.explode("dates").alias("snapshot_date"))


def _calendar(dates: DataFrame, daily: DataFrame) -> DataFrame:
    """Each snapshot date with sales before it: its last sales week and how many recent weeks there are."""
    days = daily.agg(F.collect_set("date")).scalar()  # a calendar's worth
    known = dates.select("snapshot_date", days.alias("days")).withColumn("days", F.filter("days", lambda d: d <= F.col("snapshot_date")))
    weeks = known.where(F.size("days") > 0).select(
        "snapshot_date", week_ending(F.array_min("days")).alias("first_week"), week_ending(F.array_max("days")).alias("last_week"))
    return weeks.select("snapshot_date", "last_week", F.least(F.datediff("last_week", "first_week") / 7 + 1, F.lit(RECENT_WEEKS)).cast("int").alias("weeks"))


def outlook_at_snapshots(dates: DataFrame, daily: DataFrame, skus: DataFrame) -> DataFrame:
    """Recent weekly demand and six-week forecast per SKU and snapshot date, from sales up to that date.

    SKUs without recent sales have no row; both figures are 0 for them.
    """
    calendar = _calendar(dates, daily)
    covered = calendar.select(
        "*", F.explode(F.sequence(F.date_sub("last_week", 7 * F.col("weeks") - 1), F.least("last_week", "snapshot_date"))).alias("date"))
    dealt = daily.join(skus, "sku_id", "left_semi").join(broadcast_if_small(covered), "date")
    ago = F.datediff("last_week", week_ending("date")) / 7
    sums = dealt.groupBy(*KEYS, "weeks").agg(
        F.array(*[F.coalesce(F.sum(F.when(ago == k, F.col("units"))), F.lit(0.0)) for k in reversed(range(RECENT_WEEKS))]).alias("all_weeks"))
    history = sums.select(*KEYS, F.slice("all_weeks", -F.col("weeks"), F.col("weeks")).alias("history"))
    return history.select(
        *KEYS, recent_demand_expr(F.col("history")).alias("avg_weekly_demand"), moving_average_total_expr(F.col("history")).alias("forecast_6w_units"))


def action_episodes(stock: DataFrame, daily: DataFrame, skus: DataFrame, sku_master: DataFrame) -> DataFrame:
    """One row per longest run of a SKU's snapshots with the same recommended action.

    ``stock`` has a row per store, SKU and snapshot; repeated rows count as they
    stand, null stock as 0, and rows without a date are left out. Dates without
    a row of the SKU don't end its run. ``is_current`` tells runs that reach the latest snapshot.
    """
    dated = stock.where(F.col("snapshot_date").isNotNull())
    dates = snapshot_dates(dated)
    position = dated.groupBy(*KEYS).agg(F.coalesce(F.sum("stock_on_hand"), F.lit(0)).cast("bigint").alias("stock_on_hand")).withColumns(
        {"reorder_point": F.lit(None).cast("bigint"), "safety_stock": F.lit(None).cast("bigint")})
    scored = score_risk(position, outlook_at_snapshots(dates, daily, skus), sku_master, KEYS)
    by_date = Window.partitionBy("sku_id").orderBy("snapshot_date")
    changed = F.when(F.lag("action").over(by_date) == F.col("action"), 0).otherwise(1)
    runs = scored.withColumn("changed", changed).withColumn("episode", F.sum("changed").over(by_date))
    latest = dated.agg(F.max("snapshot_date")).scalar()
    return runs.groupBy("sku_id", "episode").agg(
        F.min("snapshot_date").alias("from_date"), F.max("snapshot_date").alias("to_date"), F.first("action").alias("action"),
        F.count(F.lit(1)).alias("snapshots"), F.max("sales_at_risk").alias("max_sales_at_risk"), F.max("capital_locked").alias("max_capital_locked"),
    ).select(
        "sku_id", "from_date", "to_date", "action", "snapshots", (F.col("to_date") == latest).alias("is_current"), "max_sales_at_risk", "max_capital_locked")
