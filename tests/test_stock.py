"""Store-level stock jobs and demand corrections on hand-worked cases; all rows are made up here."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, forecast, promotions, replenishment, returns, stock
from shelfcast.operators.demand import sku_volume, week_bounds
from shelfcast.plans import risk
from shelfcast.plans.inputs import RetailInputs
from shelfcast.plans.publish import output_path

from tests.rows import raw_frame, raw_line, sku_frame

DAY = dt.date(2025, 1, 5)  # a Sunday


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def sales(spark, rows):
    """Clean lines from (store, day number, quantity) or (store, day number, quantity, receipt)."""
    return cleaning.clean_sales_lines(raw_frame(spark, [
        raw_line(date=str(day(r[1])), store_id=r[0], quantity=str(r[2]), receipt_id=r[3] if len(r) > 3 else i) for i, r in enumerate(rows)]))


def store_risk(spark, rows):
    """rows: (sku, store, action, stock, weekly demand, forecast, stockout risk)"""
    return spark.createDataFrame(
        [(*r, 2.5) for r in rows],
        "sku_id string, store_id string, action string, stock_on_hand long, avg_weekly_demand double, forecast_6w_units double, stockout_risk double, cost_price double")


NEED, SPARE = "Reorder Now", "Markdown / Clear"


def test_needed_units_meet_spare_units_in_order(spark):
    found = replenishment.replenishment_plan(store_risk(spark, [
        ("S", "A", SPARE, 15, 1.0, 10.0, 0.0), ("S", "B", SPARE, 13, 1.0, 9.5, 0.0),
        ("S", "Y", NEED, 0, 1.0, 9.0, 0.8), ("S", "X", NEED, 0, 1.4, 9.0, 0.9),
        ("only-needs", "X", NEED, -1, 0.5, 3.0, 1.0), ("only-spares", "A", SPARE, 50, 0.0, 1.0, 0.0),
        ("too-little", "A", SPARE, 10, 1.0, 9.5, 0.0), ("too-little", "X", NEED, 4, 1.0, 9.5, 0.5),
        ("calm", "A", "Healthy", 10, 1.0, 6.0, 0.0), ("even", "A", SPARE, 9, 0.1, 5.0, 0.0), ("even", "X", NEED, 0, 1.0, 5.0, 1.0),
    ])).collect()
    assert {tuple(r) for r in found} == {
        ("S", "X", "A", 5, 0.0), ("S", "X", "B", 1, 0.0), ("S", "Y", "B", 2, 0.0), ("S", "Y", None, 2, 5.0),
        ("only-needs", "X", None, 3, 7.5), ("even", "X", "A", 4, 0.0)}


def snapshots(spark, history, latest=()):
    """rows: (store, day number, stock)"""
    schema = "store_id string, snapshot_date date, stock_on_hand long, sku_id string"
    frames = [spark.createDataFrame([(s, day(n), q, "SKU1") for s, n, q in rows], schema) for rows in (history, latest)]
    return stock.stock_snapshots(*frames)


def test_ledger_between_snapshots(spark):
    taken = snapshots(spark, [("A", 0, 10), ("A", 0, 10), ("A", 7, None), ("B", 0, 1), ("C", 0, 0)], [("A", 14, 12), ("C", 14, 0), ("C", 21, -2)])
    sold = sales(spark, [("A", 0, 50), ("A", 1, 3), ("A", 14, 1), ("A", 15, 70), ("A", 5, "x"), ("B", 3, 1), (None, 3, 1)])
    found = {(r.store_id, r.closing_date): tuple(r)[2:] for r in stock.stock_ledger(taken, sold).collect()}
    assert found == {
        ("A", day(14)): (day(0), day(14), 10, 4, 6, 12, 0.25),
        ("C", day(14)): (day(0), day(14), 0, 0, 0, 0, None),
        ("C", day(21)): (day(14), day(21), 0, 0, -2, -2, None)}


def test_sales_lost_to_an_empty_shelf(spark):
    stocked = [("A", 0, 5), ("A", 7, 3), ("A", 14, 3), ("A", 21, 0), ("A", 28, 0), ("B", 21, 0), ("B", 28, -1), ("C", 21, 4), ("C", 28, 4)]
    sold = sales(spark, [("A", 1, 2), ("A", 15, 4), ("A", 22, 1), ("C", 23, 7), ("B", 23, -1)])
    ledger = stock.stock_ledger(snapshots(spark, stocked), sold)
    found = stock.stockout_lost_sales(ledger, sku_frame(spark, [("SKU1", "C", 3.0, 1.0)])).collect()
    assert [tuple(r) for r in found] == [("SKU1", day(28), 2, 8, 1.0, 3.0)]


def test_reorder_point_that_covers_nearly_all_periods(spark):
    inventory = spark.createDataFrame([("A", "S", 4), ("A", "S", None), ("B", "S", None), ("C", "S", 1)], "store_id string, sku_id string, reorder_point long")
    weeks = [0.0] * 53
    weeks[10], weeks[20], weeks[52] = 1.0, 2.0, 9.0  # demands of 1, 1, 2, 2 and 9
    history = spark.createDataFrame([("A", "S", weeks), ("B", "S", [-3.0, 1.0]), ("C", "S", [5.0])], "store_id string, sku_id string, history array<double>")
    found = {tuple(r) for r in stock.reorder_point_review(inventory, history).collect()}
    assert found == {("A", "S", 4, 52, 9, 51 / 52, 2), ("B", "S", None, 1, -2, None, 0)}


def test_later_sales_never_change_a_past_score(spark):
    taken = snapshots(spark, [("A", 56, 10), ("A", 63, 0), ("B", 56, 10), ("B", 84, 4), ("C", 56, 10), ("D", 56, 0), ("E", 56, 9), ("E", 85, 0)], [("A", 84, 3)])
    before = [("A", 56, 40), ("B", 1, 8), ("B", 0, 800), ("C", 20, 50)]
    expected = {(day(56), True, 1, 1, 1.0), (day(56), False, 1, 0, 0.0)}
    for later in ([], [("A", 57, 1), ("B", 57, 5000), ("B", 60, 5000)]):
        found = stock.stockout_risk_backtest(taken, sales(spark, before + later))
        assert {tuple(r) for r in found.collect()} == expected


def test_returns_count_in_the_week_of_their_sale(spark):
    lines = sales(spark, [("A", 1, 5, 10), ("B", 2, 1, 10), ("A", 9, -2, 20), ("A", 9, -1, 21), ("A", 16, -1, 22), ("A", 9, 4, 30), ("A", 3, -1, 23)])
    links = spark.createDataFrame(
        [(20, "SKU1", 10), (20, "SKU1", 10), (20, "SKU1", 30), (21, "SKU1", None), (22, "SKU1", 999), (23, "SKU1", 10), (20, "OTHER", 1)],
        "return_receipt_id long, sku_id string, sale_receipt_id long")
    found = {r.week_ending: tuple(r)[2:] for r in returns.net_weekly_demand(lines, links).collect()}
    assert found == {day(7): (6, 3, 2, 3), day(14): (4, 1, 0, 3), day(21): (0, 1, 0, -1)}
    assert sum(r[3] for r in found.values()) == sku_volume(lines).first().units


def weekly(spark, units: dict[str, list[int]]):
    rows = [(sku, day(7 * i), n) for sku, ns in units.items() for i, n in enumerate(ns) if n is not None]
    return spark.createDataFrame(rows, "sku_id string, week_ending date, units long")


def test_lift_against_nearby_weeks_without_promotion(spark):
    promos = spark.createDataFrame(
        [("P", day(22), day(30), 10.0, "SKU", "A"), ("Q", day(29), day(29), 5.0, "SKU", "A"), ("ALL", day(1), day(70), 5.0, "SKU", "B"), ("NONE", day(1), day(2), 5.0, "SKU", "Z")],
        "promo_id string, start_date date, end_date date, discount_pct double, target_type string, target_value string")
    # Weeks 4 and 5 have the promotion; weeks 0 to 3 and 6 to 9 are near enough for a comparison.
    sold = weekly(spark, {"A": [2, 3, 2, 3, 6, 4, 2, 3, 2, 3, 900], "B": [1] * 11})
    found = {r.promo_id: tuple(r)[1:] for r in promotions.promotion_lift(
        sold, sku_frame(spark, [("A", "C", 1.0, 1.0), ("B", "C", 1.0, 1.0)]), promos, week_bounds(sold)).collect()}
    assert found["P"] == (1, 0, 2, 10.0, 5.0, 100.0)
    assert found["Q"][:5] == (1, 0, 1, 4.0, pytest.approx(18 / 7))  # three weeks before and four after, as week 4 has a promotion
    assert found["ALL"] == (1, 0, 10, 10.0, 10.0, 0.0)
    assert found["NONE"] == (0, 0, 0, 0.0, 0.0, None)


def test_later_sales_never_change_a_past_forecast(spark):
    master = sku_frame(spark, [("A", "C", 1.0, 1.0), ("B", None, 1.0, 1.0)])
    quantities = [n % 5 for n in range(20)]
    found = []
    for changed in (0, 100):
        sold = weekly(spark, {"A": quantities[:11] + [n + changed for n in quantities[11:]], "B": [1] * 20})
        rows = forecast.moving_average_backtest(sold, master.select("sku_id"), master, week_bounds(sold)).collect()
        found.append({(r.origin, r.category): r for r in rows})
    assert set(found[0]) == {(1, "C"), (1, "Unknown"), (2, "C"), (2, "Unknown")}  # the others have no earlier week
    for a, b in zip(*(f.values() for f in found)):
        assert a.forecast_units == b.forecast_units
    exact = found[0][1, "Unknown"]
    assert (exact.cutoff, exact.skus, exact.rows, exact.actual_units, exact.forecast_units, exact.sku_wape) == (day(7 * 11), 1, 6, 6.0, 6.0, 0.0)


def test_category_errors_cancel_in_the_category_total(spark):
    master = sku_frame(spark, [("A", "C", 1.0, 1.0), ("B", "C", 1.0, 1.0)])
    sold = weekly(spark, {"A": [2] * 9 + [4] * 9, "B": [2] * 9 + [None] * 9})
    row = forecast.moving_average_backtest(sold, master.select("sku_id"), master, week_bounds(sold)).where("origin = 1").first()
    assert (row.skus, row.rows, row.actual_units, row.sku_wape, row.category_wape) == (2, 12, 24.0, 100.0, 0.0)


def test_planner_chart_reads_the_stored_table_until_the_extracts_change(spark, tiny_dir, tmp_path):
    data_dir = str(tmp_path / "extracts")
    shutil.copytree(tiny_dir, data_dir, copy_function=shutil.copyfile)  # the originals may be read-only
    chart = risk.planner_category_actions(spark, data_dir)
    whole = {r.action: r.skus for r in chart.where("category = 'All'").collect()}
    assert whole == {r.action: r.skus for r in risk.action_counts(spark, data_dir).collect()}
    assert {r.action: r.skus for r in chart.where("category <> 'All'").groupBy("action").agg(F.sum("skus").alias("skus")).collect()} == whole
    inputs = risk.planner_category_actions(spark, data_dir).inputFiles()
    assert inputs and all(output_path(spark, data_dir, "risk_scores_baseline") in f for f in inputs)

    stock_file = os.path.join(data_dir, "inventory_snapshot.parquet")
    fewer = spark.read.parquet(stock_file).where("store_id = 'ST01'").toPandas()
    fewer.to_parquet(stock_file)
    spark.catalog.refreshByPath(data_dir)
    assert sum(r.skus for r in risk.planner_category_actions(spark, data_dir).where("category = 'All'").collect()) == fewer["sku_id"].nunique() < sum(whole.values())


def test_ledger_gets_more_tasks_for_more_rows(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(stock, "ROWS_PER_TASK", 500, raising=False)
    i = RetailInputs(spark, tiny_dir)
    rows = i.snapshots.count() + i.clean.where("store_id is not null and sku_id is not null").select("store_id", "sku_id", "date").distinct().count()
    assert i.snapshots.rdd.getNumPartitions() >= i.snapshots.count() // 500 + 1
    assert stock.stock_ledger(i.snapshots, i.clean).rdd.getNumPartitions() == rows // 500 + 1
