"""Orders that bring short stores back into stock: transfers from other stores first, purchases for the rest.

Per SKU, the units that stores need stand in one queue and the units that
stores can spare in another; the n-th needed unit takes the n-th spare one. Both
queues are running totals, so each store holds an interval of positions in
one of them, and an order is the overlap of two intervals. Sorting the starts
of all intervals of a SKU yields every overlap in one pass, without pairing
stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.risk import COVER_WEEKS, MARKDOWN, REORDER

PLAN_COLUMNS = ["sku_id", "to_store", "from_store", "units", "purchase_cost"]


def _queue(stores: DataFrame, units: str, order: list, side: str) -> DataFrame:
    """Where each store's units start in its SKU's queue, and a row without a store where the queue ends."""
    queue = Window.partitionBy("sku_id").orderBy(*order)
    end = F.sum(units).over(queue.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = stores.where(F.col(units) >= 1).select(
        "sku_id", "store_id", (end - F.col(units)).alias("at"), end.alias("end"), F.lead("store_id").over(queue).isNull().alias("last"))
    starts = F.array(F.struct("at", F.struct("store_id").alias(side)))
    stop = F.array(F.struct(F.col("end").alias("at"), F.struct(F.lit(None).cast("string").alias("store_id")).alias(side)))
    return placed.select("sku_id", F.explode(F.when(F.col("last"), F.concat(starts, stop)).otherwise(starts)).alias("q")).select("sku_id", "q.*")


def replenishment_plan(store_risk: DataFrame) -> DataFrame:
    """How many units of a SKU each short store gets from which store; ``from_store`` is null for units to buy.

    A store to reorder needs four weeks of demand less its stock, rounded up;
    the most at risk comes first. A store to clear can spare what its
    six-week forecast leaves over, rounded down; the one with most to spare
    comes first. Ties go by store. Bought units cost their ``cost_price``.
    """
    needs = store_risk.where(F.col("action") == REORDER).withColumn(
        "needed", F.ceil(F.lit(COVER_WEEKS) * F.col("avg_weekly_demand") - F.col("stock_on_hand")).cast("bigint"))
    spares = store_risk.where(F.col("action") == MARKDOWN).withColumn(
        "spare", F.floor(F.col("stock_on_hand") - F.col("forecast_6w_units")).cast("bigint"))
    starts = _queue(needs, "needed", [F.desc("stockout_risk"), "store_id"], "needing").unionByName(
        _queue(spares, "spare", [F.desc("spare"), "store_id"], "sparing"), allowMissingColumns=True)
    # Two stores of one queue never start at the same position, so a maximum only joins both queues' rows.
    starts = starts.groupBy("sku_id", "at").agg(F.max("needing").alias("needing"), F.max("sparing").alias("sparing"))
    along = Window.partitionBy("sku_id").orderBy("at")
    orders = starts.select(
        "sku_id",
        F.last("needing", ignorenulls=True).over(along)["store_id"].alias("to_store"),
        F.last("sparing", ignorenulls=True).over(along)["store_id"].alias("from_store"),
        (F.lead("at").over(along) - F.col("at")).alias("units"),
    ).where("to_store is not null").groupBy("sku_id", "to_store", "from_store").agg(F.sum("units").cast("bigint").alias("units"))
    costs = needs.groupBy("sku_id").agg(F.max("cost_price").alias("cost_price"))
    bought = F.when(F.col("from_store").isNull(), F.col("units") * F.col("cost_price")).otherwise(F.lit(0.0))
    return orders.join(costs, "sku_id").withColumn("purchase_cost", bought).select(*PLAN_COLUMNS)
