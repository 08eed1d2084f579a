"""Physical plans: native expressions only, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from shelfcast.plans import analytics, demand, ingest, risk
from shelfcast.plans.inputs import RetailInputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    ingest.column_profile, analytics.channel_mix, analytics.basket_stats, analytics.promotion_weekly_features,
    demand.history_state, demand.next_week_features, demand.rolling_origin_backtest_naive,
    risk.action_queue, risk.category_risk_exposure,
])
def test_no_python_in_plans(spark, tiny_dir, job):
    text = plan_text(job(spark, tiny_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    i = RetailInputs(spark, tiny_dir)
    text = plan_text(i.position)
    assert "ReadSchema: struct<store_id:string,sku_id:string,stock_on_hand:bigint,reorder_point:bigint,safety_stock:bigint>" in text


def test_sku_filter_reaches_the_scan(spark, tiny_dir):
    from shelfcast.plans import dashboard

    text = plan_text(dashboard.sku_weekly_history(spark, tiny_dir, "SKU000000001"))
    assert "PushedFilters: [IsNotNull(sku_id), EqualTo(sku_id,SKU000000001)]" in text


def test_panel_rows_are_spread_before_they_are_made(spark, tiny_dir, monkeypatch):
    from shelfcast.operators import demand as operators

    monkeypatch.setattr(operators, "PANEL_ROWS_PER_TASK", 1000, raising=False)
    panel = RetailInputs(spark, tiny_dir).panel()
    above_weeks, found, _ = plan_text(panel).partition("Generate explode")
    assert found and "Window" in above_weeks and "Exchange" not in above_weeks
    assert panel.rdd.getNumPartitions() == panel.count() // 1000 + 1


def test_broadcast_only_below_the_size_limit(spark):
    from shelfcast.operators.joins import broadcast_if_small

    facts = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_text(facts.join(broadcast_if_small(small, max_rows=10), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_text(facts.join(broadcast_if_small(small, max_rows=9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_left_join_spreading_nulls_matches_a_plain_left_join(spark):
    from shelfcast.operators.joins import left_join_spreading_nulls

    left = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "b"), (5, "zz")], "id int, k string")
    right = spark.createDataFrame([("a", 10), ("b", 20), (None, 99)], "key string, v int")
    got = sorted(tuple(r) for r in left_join_spreading_nulls(left, right, "k", "key").collect())
    assert got == [(1, "a", 10), (2, None, None), (3, None, None), (4, "b", 20), (5, "zz", None)]
