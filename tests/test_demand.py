"""Panel features, histories and the moving-average forecast on hand-made series."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.operators import demand, forecast

from tests.rows import sku_frame

SUNDAY = dt.date(2024, 1, 7)


def weekly_frame(spark, sku, units):
    rows = [(sku, SUNDAY + dt.timedelta(weeks=k), u, 1) for k, u in enumerate(units)]
    return spark.createDataFrame(rows, "sku_id string, week_ending date, units bigint, lines bigint")


def test_lag_and_rolling_features(spark):
    weekly = weekly_frame(spark, "A", range(1, 10))
    master = sku_frame(spark, [("A", "Cat", 10.0, 6.0)])
    bounds = demand.week_bounds(weekly)
    panel = {r.quantity: r for r in demand.demand_panel(weekly, demand.master_skus(master), master, bounds).collect()}
    assert (panel[1].lag_1, panel[1].roll_mean_4, panel[1].roll_std_8) == (0, 0, 0)
    assert (panel[4].lag_1, panel[4].lag_2, panel[4].lag_4, panel[4].roll_mean_4) == (3, 2, 0, 0)
    assert (panel[5].lag_4, panel[5].roll_mean_4, panel[5].roll_mean_8) == (1, 2.5, 0)
    w9 = panel[9]
    assert (w9.lag_1, w9.lag_2, w9.lag_4, w9.lag_8, w9.roll_mean_4, w9.roll_mean_8) == (8, 7, 5, 1, 6.5, 4.5)
    assert w9.roll_std_8 == pytest.approx(2.449490, abs=1e-6)


def test_history_and_next_week_features(spark):
    weekly = weekly_frame(spark, "A", range(1, 9))
    master = sku_frame(spark, [("A", "Cat", None, 6.0), ("B", None, 5.0, 3.0)])
    bounds = demand.week_bounds(weekly)
    hist = {r.sku_id: r for r in demand.history_state(weekly, demand.master_skus(master), bounds).collect()}
    assert hist["A"].history == [float(v) for v in range(1, 9)]
    assert hist["B"].history == [0.0] * 8  # a master SKU that never sold
    feats = {r.sku_id: r for r in demand.next_week_features(
        demand.history_state(weekly, demand.master_skus(master), bounds), master).collect()}
    a = feats["A"]
    assert (a.lag_1, a.lag_2, a.lag_4, a.lag_8, a.roll_mean_4, a.roll_mean_8) == (8, 7, 5, 1, 6.5, 4.5)
    assert a.roll_std_8 == pytest.approx(2.291288, abs=1e-6)
    assert a.unit_price == 0.0 and a.forecast_week == SUNDAY + dt.timedelta(weeks=8)


def _ma_path(history):
    h = list(history)
    out = []
    for _ in range(6):
        tail = h[-4:]
        f = max(0.0, sum(tail) / len(tail))
        out.append(f)
        h.append(f)
    return out


def test_moving_average_example(spark):
    df = spark.createDataFrame([("A", SUNDAY, [4.0, 0.0, 0.0, 8.0])], "sku_id string, last_week date, history array<double>")
    path = df.select(forecast.moving_average_path(F.col("history")).alias("p")).first().p
    assert path == [3, 2.75, 3.4375, 4.296875, 3.37109375, 3.4638671875]
    total = forecast.moving_average_totals(df).first().forecast_6w_units
    assert total == 20.3193359375


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=50), min_size=1, max_size=8))
def test_moving_average_matches_brute_force(spark, history):
    values = [float(v) for v in history]
    df = spark.createDataFrame([("A", SUNDAY, values)], "sku_id string, last_week date, history array<double>")
    got = df.select(forecast.moving_average_path(F.col("history")).alias("p")).first().p
    assert got == pytest.approx(_ma_path(values))
    if len(values) >= 4 and min(values) >= 0:
        a, b, c, d = values[-4:]
        assert sum(got) == pytest.approx((2869 * a + 5369 * b + 7369 * c + 8969 * d) / 4096)


def test_panel_invariants(spark, tiny_dir):
    from shelfcast.plans.inputs import RetailInputs

    i = RetailInputs(spark, tiny_dir)
    panel = i.panel()
    weeks = i.bounds.first().weeks
    skus = i.skus.count()
    assert panel.count() == weeks * skus
    master_units = i.weekly.join(i.skus, "sku_id", "left_semi").agg(F.sum("units")).first()[0]
    assert panel.agg(F.sum("quantity")).first()[0] == master_units
    fc = i.ma_forecast
    assert fc.count() == 6 * skus
    assert fc.where(F.col("forecast_units") < 0).count() == 0
