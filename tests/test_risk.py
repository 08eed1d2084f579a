"""Risk scores, actions and money at stake on hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import risk

from tests.rows import sku_frame

# (case, stock, weekly demand, forecast, cover, stockout, overstock, action, sales at risk, capital locked)
CASES = [
    ("short", 10, 10.0, 60.0, 1, 0.75, 0, "Reorder Now", 300, 0),
    ("stockout_boundary", 20, 10.0, 60.0, 2, 0.5, 0, "Reorder Now", 200, 0),
    ("overstock_boundary", 120, 10.0, 60.0, 12, 0, 0.5, "Markdown / Clear", 0, 360),
    ("both_high", 20, 10.0, 5.0, 2, 0.5, 1, "Watch / Volatile", 200, 90),
    ("balanced", 50, 10.0, 60.0, 5, 0, 0, "Healthy", 0, 0),
    ("dead_stock", 50, 0.0, 0.0, 99, 0, 0, "Healthy", 0, 300),
    ("cover_above_99", 600, 1.0, 6.0, 600, 0, 1, "Markdown / Clear", 0, 3564),
]


@pytest.fixture(scope="module")
def scored(spark):
    position = spark.createDataFrame([(c[0], c[1], 0, 0) for c in CASES],
                                      "sku_id string, stock_on_hand bigint, reorder_point bigint, safety_stock bigint")
    outlook = spark.createDataFrame([(c[0], c[2], c[3]) for c in CASES],
                                     "sku_id string, avg_weekly_demand double, forecast_6w_units double")
    master = sku_frame(spark, [(c[0], "Cat", 10.0, 6.0) for c in CASES])
    return {r.sku_id: r for r in risk.score_risk(position, outlook, master).collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_risk_case(scored, case):
    name, _, _, _, cover, stockout, overstock, action, at_risk, locked = case
    r = scored[name]
    assert r.weeks_cover == pytest.approx(cover)
    assert r.stockout_risk == pytest.approx(stockout)
    assert r.overstock_risk == pytest.approx(overstock)
    assert r.action == action
    assert r.sales_at_risk == pytest.approx(at_risk)
    assert r.capital_locked == pytest.approx(locked)


def test_inventory_sku_missing_from_master(spark):
    position = spark.createDataFrame([("GHOST", 5, 1, 1)], "sku_id string, stock_on_hand bigint, reorder_point bigint, safety_stock bigint")
    empty = spark.createDataFrame([], "sku_id string, avg_weekly_demand double, forecast_6w_units double")
    r = risk.score_risk(position, empty, sku_frame(spark, [("A", "Cat", 1.0, 1.0)])).first()
    assert (r.category, r.unit_price, r.action, r.sku_name) == ("Unknown", 0.0, "Healthy", None)


def test_action_counts_sum_to_rows(spark, odd_dir):
    from shelfcast.plans.inputs import RetailInputs

    table = RetailInputs(spark, odd_dir).risk_baseline
    kpis = risk.risk_kpis(table).first()
    assert kpis.stockout_risk_skus + kpis.markdown_skus + kpis.watch_skus + kpis.healthy_skus == table.count()
    assert table.where((F.col("stockout_risk") < 0) | (F.col("stockout_risk") > 1)).count() == 0
    queue = risk.action_queue(table).collect()
    assert [q.rank for q in queue] == list(range(1, len(queue) + 1))
