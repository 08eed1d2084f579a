"""Stock over time: the movement between snapshots, and whether past risk scores came true.

Snapshots and daily sales of a store and SKU are put in one sequence by date, so
that sums between two snapshots, before one or after one are window frames.
No sale is matched with a period by a range join. A sequence holds at most
one row per day and snapshot, and a task sorts a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.risk import HIGH, with_stockout_risk
from shelfcast.session import materialize

KEYS = ("store_id", "sku_id")
DEMAND_DAYS = 56
OUTLOOK_DAYS = 28
ROWS_PER_TASK = 1_000_000  # snapshots and days with sales, summed or sorted at once


def stock_snapshots(history: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per store, SKU and snapshot date, from the snapshot history and the latest snapshot.

    NULL stock is dropped and equal rows count once before stock is summed.
    """
    columns = [*KEYS, "snapshot_date", "stock_on_hand"]
    rows = history.select(*columns).unionByName(latest.select(*columns)).where(F.col("stock_on_hand").isNotNull())
    rows = rows.repartition(rows.count() // ROWS_PER_TASK + 1, *KEYS, "snapshot_date")
    return rows.distinct().groupBy(*KEYS, F.col("snapshot_date").alias("date")).agg(F.sum("stock_on_hand").cast("bigint").alias("stock"))


def _with_daily_sales(snapshots: DataFrame, clean: DataFrame) -> DataFrame:
    """Snapshots (``stock`` set) and units sold per day (``stock`` null) in one frame, shared out by store and SKU.

    Stored first, so that their number is known and sets the number of tasks.
    """
    sold = clean.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull()).groupBy(*KEYS, "date").agg(F.sum("quantity").alias("units"))
    rows = materialize(snapshots.unionByName(sold, allowMissingColumns=True), "stock_and_sales")
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, *KEYS)


def stock_ledger(snapshots: DataFrame, clean: DataFrame) -> DataFrame:
    """Each snapshot with the one before it: opening and closing stock, units sold in between and all other changes.

    A day's sales come before its snapshot. ``other_change`` is deliveries less
    losses; ``sell_through`` is the share sold of what was sold or is left.
    """
    by_date = Window.partitionBy(*KEYS).orderBy("date")
    # A range frame counts the sales of the snapshot's own day, wherever their row stands.
    so_far = F.coalesce(F.sum("units").over(by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    closed = _with_daily_sales(snapshots, clean).withColumn("so_far", so_far).where(F.col("stock").isNotNull())
    ledger = closed.select(
        *KEYS,
        F.lag("date").over(by_date).alias("opening_date"),
        F.col("date").alias("closing_date"),
        F.lag("stock").over(by_date).alias("opening_stock"),
        (F.col("so_far") - F.lag("so_far").over(by_date)).cast("bigint").alias("units_sold"),
        F.col("stock").alias("closing_stock"),
    ).where(F.col("opening_date").isNotNull())
    handled = F.col("units_sold") + F.col("closing_stock")
    return ledger.select(
        *KEYS, "opening_date", "closing_date", "opening_stock", "units_sold",
        (F.col("closing_stock") - F.col("opening_stock") + F.col("units_sold")).alias("other_change"),
        "closing_stock",
        F.when(handled > 0, F.col("units_sold") / handled).alias("sell_through"),
    )


def stockout_lost_sales(ledger: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Sales lost to empty shelves per SKU and week: what a store usually sells in a stocked week less what it sold.

    Takes the ledger's one-week periods. A shelf counts as empty when there was no
    stock at both ends of the week; units sold below 0 read as 0. Weeks without
    an empty shelf have no row.
    """
    weeks = ledger.where(F.datediff("closing_date", "opening_date") == 7).select(
        *KEYS, "closing_date", F.greatest("units_sold", F.lit(0)).alias("units_sold"),
        ((F.col("opening_stock") <= 0) & (F.col("closing_stock") <= 0)).alias("empty"))
    usual = F.coalesce(F.avg(F.when(~F.col("empty"), F.col("units_sold"))).over(Window.partitionBy(*KEYS)), F.lit(0.0))
    lost = F.when(F.col("empty"), F.greatest(F.col("usual") - F.col("units_sold"), F.lit(0.0))).otherwise(F.lit(0.0))
    sums = weeks.withColumn("usual", usual).groupBy("sku_id", "closing_date").agg(
        F.count_if("empty").alias("empty_stores"), F.sum("units_sold").cast("bigint").alias("units_sold"), F.sum(lost).alias("lost_units"))
    prices = sku_master.select("sku_id", "unit_price")
    return sums.where(F.col("empty_stores") > 0).join(prices, "sku_id", "left").select(
        "sku_id", "closing_date", "empty_stores", "units_sold", "lost_units",
        (F.col("lost_units") * F.coalesce(F.col("unit_price"), F.lit(0.0))).alias("lost_revenue"))


def reorder_point_review(inventory: DataFrame, history: DataFrame) -> DataFrame:
    """Whether each store's reorder point covers its sales of a SKU during a delivery time of two weeks.

    ``history`` holds the weekly sales per store and SKU, oldest first; every pair of
    successive weeks is a period. ``needed_point`` is the lowest level that 95 % of
    the periods stay within.
    """
    points = inventory.groupBy(*KEYS).agg(F.max("reorder_point").alias("reorder_point"))
    sold = F.col("history")
    pairs = F.transform(F.slice(sold, F.lit(2), F.size(sold) - 1), lambda units, i: (units + F.element_at(sold, i + 1)).cast("bigint"))
    demands = points.join(history.where(F.size(sold) > 1), list(KEYS)).select(*KEYS, "reorder_point", F.array_sort(pairs).alias("demands"))
    periods = F.size("demands")
    return demands.select(
        *KEYS, "reorder_point", periods.cast("bigint").alias("periods"), F.element_at("demands", -1).alias("max_demand"),
        (F.size(F.filter("demands", lambda d: d <= F.col("reorder_point"))) / periods * F.when(F.col("reorder_point").isNotNull(), 1)).alias("covered_share"),
        F.greatest(F.element_at("demands", F.ceil(periods * 95 / 100).cast("int")), F.lit(0)).cast("bigint").alias("needed_point"))


def stockout_risk_backtest(snapshots: DataFrame, clean: DataFrame) -> DataFrame:
    """How many snapshots with high and low stockout risk ran out of stock within four weeks, per snapshot date.

    Demand is what sold in the eight weeks up to the snapshot; later sales
    never enter a score. Snapshots without stock, without a later one in the
    four weeks or too close to the last date of all aren't judged.
    """
    day = F.unix_date("date")
    by_day = Window.partitionBy(*KEYS).orderBy("day")
    coming = by_day.rangeBetween(1, OUTLOOK_DAYS)
    last = snapshots.agg(F.max("date").alias("date")).select("date").scalar()
    seen = _with_daily_sales(snapshots, clean).withColumn("day", day).select(
        *KEYS, "date", F.col("stock").alias("stock_on_hand"),
        (F.coalesce(F.sum("units").over(by_day.rangeBetween(1 - DEMAND_DAYS, 0)), F.lit(0)) / F.lit(DEMAND_DAYS / 7)).alias("avg_weekly_demand"),
        F.min("stock").over(coming).alias("lowest"),  # null without a later snapshot
    )
    judged = with_stockout_risk(seen.where((F.col("stock_on_hand") > 0) & F.col("lowest").isNotNull() & (F.col("date") <= F.date_sub(last, OUTLOOK_DAYS))))
    return judged.groupBy(F.col("date").alias("snapshot_date"), (F.col("stockout_risk") >= HIGH).alias("flagged")).agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("lowest") <= 0).alias("ran_out")
    ).withColumn("ran_out_share", F.col("ran_out") / F.col("scored"))
