"""Price cuts, past actions and the choice of forecasts against plain versions; all rows are made up here."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, demand, episodes, forecast, markdown, methods, risk

from tests.rows import raw_frame, raw_line, sku_frame

DAY = dt.date(2025, 1, 5)  # a Sunday


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_price_cuts_follow_past_promotions(spark):
    lift = spark.createDataFrame(
        [("a", 30.0, 20.0), ("b", 30.0, 20.0), ("c", 50.0, 10.0), ("d", 9.0, 0.0), ("e", 99.0, 1.0), ("f", -4.0, 2.0), ("g", 7.0, 1.0)],
        "promo_id string, promo_units double, baseline_units double")
    promotions = spark.createDataFrame(
        [("a", 10.0), ("b", 5.0), ("c", 10.5), ("d", 30.0), ("e", 60.0), ("f", 50.0), ("g", None), ("unsold", 40.0)], "promo_id string, discount_pct double")
    lifts = markdown.cut_lifts(lift, promotions)
    assert {tuple(r) for r in lifts.collect()} == {(10, 1.5), (20, 5.0), (50, 0.0)}
    stock = spark.createDataFrame(
        [("S", 100, 10.0, 4.0, 1.0, "Markdown / Clear"), ("free", 30, 10.0, 0.0, 1.0, "Markdown / Clear"), ("T", 9, 1.0, 1.0, 1.0, "Healthy")],
        "sku_id string, stock_on_hand long, forecast_6w_units double, unit_price double, cost_price double, action string")
    found = {(r.sku_id, r.cut_pct): tuple(r)[2:] for r in markdown.markdown_plan(stock, lifts).collect()}
    assert found == {
        ("S", 0): (1.0, 10.0, 90.0, 40.0, 10.0, False), ("S", 10): (1.5, 15.0, 85.0, pytest.approx(54.0), 15.0, False),
        ("S", 20): (5.0, 50.0, 50.0, pytest.approx(160.0), 50.0, True), ("S", 50): (0.0, 0.0, 100.0, 0.0, 0.0, False),
        ("free", 0): (1.0, 10.0, 20.0, 0.0, 10.0, True), ("free", 10): (1.5, 15.0, 15.0, 0.0, 15.0, False),
        ("free", 20): (5.0, 30.0, 0.0, 0.0, 30.0, False), ("free", 50): (0.0, 0.0, 30.0, 0.0, 0.0, False)}
    only_full_price = markdown.markdown_plan(stock, lifts.where("cut_pct < 0")).collect()
    assert {(r.sku_id, r.cut_pct, r.best) for r in only_full_price} == {("S", 0, True), ("free", 0, True)}


def simple_forecasts(past: list[float]) -> dict[str, list[float]]:
    grown, season = list(past), list(past)
    for _ in range(6):
        grown.append(max(0.0, sum(grown[-4:]) / len(grown[-4:])))
        season.append(max(0.0, season[-4] if len(season) >= 4 else 0.0))
    year = [max(0.0, past[len(past) - 52 + h]) if len(past) - 52 + h >= 0 else 0.0 for h in range(6)]
    return {"moving_average": grown[-6:], "seasonal_naive": season[-6:], "last_year": year, "yearly_average": [max(0.0, sum(past[-52:]) / len(past[-52:]))] * 6}


@pytest.mark.parametrize("weeks", [1, 3, 9, 30, 60, 120])
def test_most_accurate_method_forecasts(spark, weeks):
    pick = random.Random(weeks)
    series = {
        "noise": [float(pick.randrange(-3, 20)) for _ in range(weeks)], "none": [0.0] * weeks, "month": [float(9 * (w % 4)) for w in range(weeks)],
        "year": [100.0 * (w % 52 > 40) + pick.random() for w in range(weeks)], "returns": [-5.0] * weeks}
    history = spark.createDataFrame([(s, day(0), h) for s, h in series.items()], "sku_id string, last_week date, history array<double>")
    found = methods.best_method_forecast(history).orderBy("sku_id", "forecast_week").collect()
    assert len(found) == 6 * len(series)
    for sku, past in series.items():
        cutoffs = [weeks - 1 - 8 * o for o in (1, 2, 3, 4) if weeks - 1 - 8 * o > 0]
        missed = {m: [sum(past[c : c + 6]) - sum(simple_forecasts(past[:c])[m]) for c in cutoffs] for m in methods.METHODS}
        errors = {m: math.sqrt(sum(e * e for e in v) / len(v)) if v else 0.0 for m, v in missed.items()}
        best = next(m for m in methods.METHODS if errors[m] <= min(errors.values()) + 1e-6)
        rows = [r for r in found if r.sku_id == sku]
        assert {r.method for r in rows} == {best}, sku
        assert [r.forecast_units for r in rows] == pytest.approx(simple_forecasts(past)[best])
        assert [r.forecast_week for r in rows] == [day(7 * h) for h in range(1, 7)]
        assert (rows[0].error, rows[0].moving_average_error) == pytest.approx((errors[best], errors["moving_average"]))


def test_past_actions_equal_scores_made_on_the_day(spark):
    """Every snapshot is scored again by itself, from the sales known then."""
    pick = random.Random(3)
    lines = cleaning.clean_sales_lines(raw_frame(spark, [
        raw_line(date=str(day(pick.randrange(0, 100))), sku_id=pick.choice(["A", "B", "C", "not-in-master", None]), quantity=str(pick.randrange(-1, 9)), receipt_id=i)
        for i in range(300)])).cache()
    master = sku_frame(spark, [(s, "food", 3.0, 2.0) for s in ("A", "B", "C", "never-sold")])
    dates = [day(n) for n in (-3, 0, 2, 17, 30, 59, 66, 101, 140)]
    rows = [(s, d, pick.choice([None, 0, 9, 60, 200])) for d in dates for s in ("A", "A", "B", "C", "never-sold", "not-in-master") if pick.random() < 0.8]
    stock = spark.createDataFrame(rows + [("A", None, 5)], "sku_id string, snapshot_date date, stock_on_hand long")
    expected: dict[str, list] = {}
    for d in sorted({r[1] for r in rows}):
        weekly = demand.weekly_units(lines.where(F.col("date") <= F.lit(d)))
        history = demand.history_state(weekly, demand.master_skus(master), demand.week_bounds(weekly)).where("last_week is not null")
        outlook = demand.recent_demand(history).join(forecast.moving_average_totals(history), "sku_id")
        inventory = stock.where(F.col("snapshot_date") == F.lit(d)).selectExpr("*", "'ST' store_id", "0 reorder_point", "0 safety_stock")
        for r in risk.score_risk(risk.inventory_position(inventory), outlook, master).collect():
            runs = expected.setdefault(r.sku_id, [])
            if not runs or runs[-1][2] != r.action:
                runs.append([d, d, r.action, 0, 0.0, 0.0])
            runs[-1][1], runs[-1][3] = d, runs[-1][3] + 1
            runs[-1][4], runs[-1][5] = max(runs[-1][4], r.sales_at_risk), max(runs[-1][5], r.capital_locked)
    found = episodes.action_episodes(stock, episodes.daily_units(lines), demand.master_skus(master), master).orderBy("sku_id", "from_date").collect()
    latest = max(r[1] for r in rows)
    assert [(r.sku_id, r.from_date, r.to_date, r.action, r.snapshots, r.is_current) for r in found] == [
        (s, *run[:4], run[1] == latest) for s in sorted(expected) for run in expected[s]]
    assert [x for r in found for x in (r.max_sales_at_risk, r.max_capital_locked)] == pytest.approx([x for s in sorted(expected) for run in expected[s] for x in run[4:]])
    assert len(found) > len(expected)


def test_calendar_is_compared_with_snapshot_dates_not_stock_rows(spark):
    stock = spark.createDataFrame([("A", DAY, 1)], "sku_id string, snapshot_date date, stock_on_hand bigint")
    daily = spark.createDataFrame([("A", DAY, 1.0)], "sku_id string, date date, units double")
    plan = episodes._calendar(episodes.snapshot_dates(stock), daily)._jdf.queryExecution().optimizedPlan().toString()
    steps = [line.strip(" +-") for line in plan.split("\n") if ":" not in line.split("-")[0]]  # without subqueries
    compared = max(n for n, step in enumerate(steps) if "lambda" in step)
    assert any(step.startswith("Aggregate") for step in steps[compared + 1:])
