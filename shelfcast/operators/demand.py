"""Weekly demand: SKU-week sums, the dense demand panel and its features.

Weeks run Monday to Sunday and are labelled by their Sunday. The panel holds
every master SKU for every week between the first and last sales week, so row
offsets equal week offsets and lags are plain window offsets.

Scale notes: the weekly sum is combined map-side before its shuffle, so a
staple SKU selling on a tenth of all lines costs one row per task and week.
Panel windows are partitioned by SKU; a SKU has one row per week, so no window
partition grows with the number of sales lines. Week bounds enter plans as
scalar subqueries over the (small) weekly aggregate rather than as joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import iso_week, week_ending

LAGS = (1, 2, 4, 8)
ROLL_MEANS = (4, 8)
STD_WINDOW = 8
RECENT_WEEKS = 8
PANEL_ROWS_PER_TASK = 1_000_000  # sorted at once for the features, however large the panel is
def seven_days():
    """A seven-day interval, the step between week labels."""
    return F.expr("INTERVAL 7 DAYS")

PANEL_COLUMNS = [
    "sku_id", "date", "quantity", "category", "subcategory", "unit_price", "cost_price",
    "month", "weekofyear", "year", "lag_1", "lag_2", "lag_4", "lag_8",
    "roll_mean_4", "roll_mean_8", "roll_std_8",
]


def weekly_units(clean: DataFrame, keys: tuple[str, ...] = ("sku_id",)) -> DataFrame:
    """Units and lines per SKU (exact text), or other ``keys``, and week, for weeks with sales.

    NULL quantities add nothing; a week whose quantities are all NULL sums to 0.
    """
    return (
        clean.where(F.col("sku_id").isNotNull())
        .groupBy(*keys, week_ending("date").alias("week_ending"))
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def sku_volume(clean: DataFrame) -> DataFrame:
    """All-time units and lines per non-NULL SKU."""
    return (
        clean.where(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def volume_from_weekly(weekly: DataFrame) -> DataFrame:
    """All-time units and lines per SKU, summed from the weekly sums (same result as ``sku_volume``)."""
    return weekly.groupBy("sku_id").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("lines").cast("bigint").alias("lines")
    )


def week_bounds(weekly: DataFrame) -> DataFrame:
    """One row: first and last sales week and the number of Sundays between them."""
    return weekly.agg(
        F.min("week_ending").alias("first_week"), F.max("week_ending").alias("last_week")
    ).select(
        "first_week",
        "last_week",
        (F.datediff("last_week", "first_week") / 7 + 1).cast("int").alias("weeks"),
    )


def bound_columns(bounds: DataFrame) -> tuple[Column, Column]:
    """First and last week as scalar-subquery columns, evaluated once per query."""
    return bounds.select("first_week").scalar(), bounds.select("last_week").scalar()


def master_skus(sku_master: DataFrame) -> DataFrame:
    """Master SKU ids (the master holds each SKU once)."""
    return sku_master.select("sku_id").where(F.col("sku_id").isNotNull())


def sku_attributes(sku_master: DataFrame, columns: list[str]) -> DataFrame:
    """A pruned SKU dimension with NULL prices read as 0 (text stays NULL)."""
    out = []
    for c in columns:
        if c in ("unit_price", "cost_price"):
            out.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    return sku_master.select("sku_id", *out)


def units_by_week(weekly: DataFrame) -> DataFrame:
    """Each SKU's weekly units as a map ``sold`` by week: one entry per week with sales, however many lines there are."""
    return weekly.groupBy("sku_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week_ending", F.col("units").cast("double")))).alias("sold"))


def demand_panel(weekly: DataFrame, skus: DataFrame, sku_master: DataFrame, bounds: DataFrame) -> DataFrame:
    """Dense SKU x week panel with calendar, price, lag and rolling features.

    ``skus`` chooses which master SKUs to densify (all of them, or only the
    model SKUs when training). ``quantity`` is the week's units, else 0.

    Each SKU's weekly sums are gathered into a map (one entry per week with
    sales, so bounded by the calendar, not by the sales volume). SKUs are dealt
    out with their maps, to as many tasks as the panel's rows need, and only
    then become a row per week, so those rows are never shuffled and each task
    sorts a bounded number of them.
    """
    first_week, last_week = bound_columns(bounds)
    tasks = skus.count() * (bounds.first()["weeks"] or 0) // PANEL_ROWS_PER_TASK + 1
    attrs = sku_attributes(sku_master, ["category", "subcategory", "unit_price", "cost_price"])
    by_sku = skus.select("sku_id").join(attrs, "sku_id", "left").join(units_by_week(weekly), "sku_id", "left").repartition(tasks, "sku_id")
    dense = by_sku.select("*", F.explode(F.sequence(first_week, last_week, seven_days())).alias("date")).select(
        "sku_id",
        "date",
        F.coalesce(F.try_element_at(F.col("sold"), F.col("date")), F.lit(0.0)).alias("quantity"),
        "category",
        "subcategory",
        F.coalesce(F.col("unit_price"), F.lit(0.0)).alias("unit_price"),
        F.coalesce(F.col("cost_price"), F.lit(0.0)).alias("cost_price"),
        F.month("date").alias("month"),
        iso_week("date").alias("weekofyear"),
        F.year("date").alias("year"),
    )
    return with_lag_features(dense).select(*PANEL_COLUMNS)


def with_lag_features(panel: DataFrame) -> DataFrame:
    """Lags and trailing statistics that use only weeks before the row's own.

    A rolling statistic is 0 until its whole window of earlier weeks exists in
    the panel; Spark would otherwise average a partial frame.
    """
    w = Window.partitionBy("sku_id").orderBy("date")
    cols = {f"lag_{k}": F.lag("quantity", k, 0.0).over(w) for k in LAGS}
    for n in ROLL_MEANS:
        frame = w.rowsBetween(-n, -1)
        cols[f"roll_mean_{n}"] = F.when(
            F.count("quantity").over(frame) == n, F.avg("quantity").over(frame)
        ).otherwise(F.lit(0.0))
    frame = w.rowsBetween(-STD_WINDOW, -1)
    cols[f"roll_std_{STD_WINDOW}"] = F.when(
        F.count("quantity").over(frame) == STD_WINDOW, F.stddev_samp("quantity").over(frame)
    ).otherwise(F.lit(0.0))
    return panel.withColumns(cols)


def history_state(
    weekly: DataFrame, skus: DataFrame, bounds: DataFrame, weeks: int = RECENT_WEEKS, keys: tuple[str, ...] = ("sku_id",)
) -> DataFrame:
    """Each SKU's last ``weeks`` weekly quantities, oldest first, ending at the last week.

    Other ``keys`` of ``weekly`` and ``skus``, such as store and SKU, have a history each.

    Only the trailing weeks are densified: the recent weekly sums are gathered
    into a small per-SKU map (at most ``weeks`` entries) and read back along the
    week sequence, with 0 for weeks without sales.
    """
    first_week, last_week = bound_columns(bounds)
    start = F.greatest(first_week, F.date_sub(last_week, 7 * (weeks - 1)))
    recent = (
        weekly.where(F.col("week_ending") > F.date_sub(last_week, 7 * weeks))
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("week_ending", F.col("units").cast("double")))).alias("sold"))
    )
    # Bounds become plain columns first: higher-order functions take no subqueries.
    state = skus.join(recent, list(keys), "left").select(
        *keys, "sold", start.alias("start"), last_week.alias("last_week")
    )
    history = F.transform(
        F.sequence(F.col("start"), F.col("last_week"), seven_days()),
        lambda d: F.coalesce(F.try_element_at(F.col("sold"), d), F.lit(0.0)),
    )
    return state.select(*keys, "last_week", history.alias("history"))


def recent_demand_expr(history: Column) -> Column:
    """Mean of a history array, zero weeks included."""
    total = F.aggregate(history, F.lit(0.0), lambda acc, x: acc + x)
    return total / F.size(history)


def recent_demand(history: DataFrame) -> DataFrame:
    """Mean weekly demand over the trailing weeks of the history, zero weeks included."""
    return history.select("sku_id", recent_demand_expr(F.col("history")).alias("avg_weekly_demand"))


def _tail_value(hist: Column, k: int) -> Column:
    """k-th value from the end of an array, 0 when the array is shorter."""
    return F.when(F.size(hist) >= k, F.element_at(hist, -k)).otherwise(F.lit(0.0))


def _tail(hist: Column, n: int) -> Column:
    return F.slice(hist, F.greatest(F.size(hist) - (n - 1), F.lit(1)), n)


def _mean(arr: Column) -> Column:
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n > 0, total / n).otherwise(F.lit(0.0))


def _pop_std(arr: Column) -> Column:
    n = F.size(arr)
    mean = _mean(arr)
    sq = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n > 0, F.sqrt(sq / n)).otherwise(F.lit(0.0))


def step_features(hist: Column, forecast_week: Column) -> dict[str, Column]:
    """Model features for the week after a history array (oldest first).

    Lags read from the end of the array; means cover the last 4 and 8 values
    present; the deviation is the population deviation of the last 8 values.
    """
    return {
        "lag_1": _tail_value(hist, 1),
        "lag_2": _tail_value(hist, 2),
        "lag_4": _tail_value(hist, 4),
        "lag_8": _tail_value(hist, 8),
        "roll_mean_4": _mean(_tail(hist, 4)),
        "roll_mean_8": _mean(_tail(hist, 8)),
        "roll_std_8": _pop_std(_tail(hist, 8)),
        "month": F.month(forecast_week),
        "weekofyear": iso_week(forecast_week),
    }


NEXT_WEEK_COLUMNS = [
    "sku_id", "forecast_week", "lag_1", "lag_2", "lag_4", "lag_8", "roll_mean_4",
    "roll_mean_8", "roll_std_8", "month", "weekofyear", "unit_price", "cost_price",
]


def next_week_features(history: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Features for the first week after the data, one row per SKU."""
    prices = sku_attributes(sku_master, ["unit_price", "cost_price"])
    fw = F.date_add("last_week", 7)
    out = history.withColumn("forecast_week", fw).withColumns(step_features(F.col("history"), F.col("forecast_week")))
    out = out.join(prices, "sku_id", "left").withColumns(
        {
            "unit_price": F.coalesce(F.col("unit_price"), F.lit(0.0)),
            "cost_price": F.coalesce(F.col("cost_price"), F.lit(0.0)),
        }
    )
    return out.select(*NEXT_WEEK_COLUMNS)


def top_volume_skus(volume: DataFrame, sku_master: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` SKUs with most units, ties by sku_id; ``in_master`` flags master SKUs.

    The ranking runs as a top-k (``TakeOrderedAndProject``): each task keeps
    its best ``k`` rows, so only ``k`` rows per task reach the final merge.
    """
    top = volume.orderBy(F.desc("units"), F.asc("sku_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("units"), F.asc("sku_id"))).cast("int")
    )
    known = master_skus(sku_master).withColumn("in_master", F.lit(True))
    return ranked.join(known, "sku_id", "left").select(
        "rank", "sku_id", "units", F.coalesce(F.col("in_master"), F.lit(False)).alias("in_master")
    )


def model_skus(volume: DataFrame, sku_master: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` master SKUs with most all-time units (unsold as 0), ties by sku_id."""
    master = master_skus(sku_master)
    ranked = master.join(volume.select("sku_id", "units"), "sku_id", "left").withColumn(
        "units", F.coalesce(F.col("units"), F.lit(0))
    )
    top = ranked.orderBy(F.desc("units"), F.asc("sku_id")).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("units"), F.asc("sku_id"))).cast("int")
    ).select("rank", "sku_id", "units")
