"""What price cuts would do for SKUs with too much stock, judged by past promotions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.risk import MARKDOWN

CUT_STEP, LARGEST_CUT = 10, 50  # per cent


def cut_lifts(lift: DataFrame, promotions: DataFrame) -> DataFrame:
    """How many times their normal units SKUs sold in promotions of each depth: at most one row per price cut.

    ``lift`` has ``promo_units`` and ``baseline_units`` per promotion. A promotion
    counts for the next full step of its discount, so 12 % counts for a cut of
    20. Depths without normal sales to compare with are left out.
    """
    cut = (F.ceil(F.col("discount_pct") / CUT_STEP) * CUT_STEP).cast("int")
    depths = promotions.select("promo_id", cut.alias("cut_pct")).where(F.col("cut_pct").between(CUT_STEP, LARGEST_CUT))
    sums = lift.join(depths, "promo_id").groupBy("cut_pct").agg(F.sum("promo_units").alias("sold"), F.sum("baseline_units").alias("normal"))
    return sums.where("normal > 0").select("cut_pct", F.greatest(F.col("sold") / F.col("normal"), F.lit(0.0)).alias("lift"))


def markdown_plan(risk: DataFrame, lifts: DataFrame) -> DataFrame:
    """One row per SKU marked for clearance and price cut: units sold in six weeks, stock left, revenue and capital freed.

    No cut (0) is always among the choices. ``best`` marks the cut with the
    highest revenue, the smaller one if tied. The few cuts reach every SKU as
    one array, so SKUs are neither joined nor shuffled.
    """
    choices = lifts.agg(F.sort_array(F.collect_list(F.struct("cut_pct", "lift"))).alias("cuts")).scalar()  # LARGEST_CUT / CUT_STEP
    unchanged = F.array(F.struct(F.lit(0).alias("cut_pct"), F.lit(1.0).alias("lift")))
    marked = risk.where(F.col("action") == MARKDOWN).select(
        "sku_id", "stock_on_hand", "forecast_6w_units", "unit_price", "cost_price", choices.alias("cuts"))

    def outcome(choice: Column) -> Column:
        units = F.least(F.col("forecast_6w_units") * choice["lift"], F.col("stock_on_hand").cast("double"))
        return F.struct(
            choice["cut_pct"].alias("cut_pct"), choice["lift"].alias("lift"), units.alias("units"),
            (F.col("stock_on_hand") - units).alias("stock_left"),
            (units * F.col("unit_price") * (1 - choice["cut_pct"] / 100)).alias("revenue"),
            (units * F.col("cost_price")).alias("capital_freed"))

    planned = marked.select("sku_id", F.transform(F.concat(unchanged, "cuts"), outcome).alias("outcomes"))
    best = F.array_max(F.transform("outcomes", lambda o: F.struct(o["revenue"], -o["cut_pct"]))).alias("best")
    rows = planned.select("sku_id", best, F.explode("outcomes").alias("o")).select("sku_id", "o.*", (F.col("o.cut_pct") == -F.col("best.col2")).alias("best"))
    return rows.select("sku_id", "cut_pct", "lift", "units", "stock_left", "revenue", "capital_freed", "best")
