"""Jobs around the demand forest, checked against plain Python on the smallest extracts with one small forest."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, model
from shelfcast.plans import dashboard, demand, modeling, nightly, risk
from shelfcast.plans.ingest import stored_inputs
from shelfcast.plans.reference_sql import HISTORY_CTES, MODEL_SKU_CTES, reference_sql

from tests.compare import duckdb_rows


def sql(data_dir: str, ctes: list[str], query: str) -> list[tuple]:
    return duckdb_rows("WITH " + ",\n".join(ctes) + "\n" + query, data_dir)[1]


@pytest.fixture(scope="module", autouse=True)
def outputs(spark, tmp_path_factory):
    """A small forest and an output folder of this module's own; the jobs share what is stored there."""
    folder = str(tmp_path_factory.mktemp("outputs"))
    before = modeling.FOREST
    modeling.FOREST = model.ForestParams(num_trees=8, max_depth=5)
    spark.conf.set("spark.shelfcast.outputDir", folder)
    yield folder
    spark.conf.unset("spark.shelfcast.outputDir")
    modeling.FOREST = before


@pytest.fixture(scope="module")
def last_week(tiny_dir) -> dt.date:
    return duckdb_rows(reference_sql()["week_bounds"], tiny_dir)[1][0][1]


@pytest.fixture(scope="module")
def forest(spark, tiny_dir):
    """The stored forest as a function from 11 features to a floored prediction."""
    row = modeling.fit_demand_model(spark, tiny_dir).first()
    train = sql(tiny_dir, MODEL_SKU_CTES, "SELECT count(*), count(DISTINCT sku_id), max(date) FROM model_panel WHERE date < cutoff")[0]
    assert (row.trees, row.max_depth, row.train_rows, row.train_skus, row.last_train_week) == (8, 5, *train)
    trees = PipelineModel.load(row.model_path).stages[-1]
    assert row.total_nodes == trees.totalNumNodes
    return lambda features: max(0.0, trees.predict(Vectors.dense(features)))


def test_evaluation_metrics(spark, tiny_dir, forest, last_week):
    held_out = stored_inputs(spark, tiny_dir).model_panel.where(F.col("date") >= last_week - dt.timedelta(weeks=8))
    rows = held_out.select("quantity", F.col("lag_4").alias("base"), *model.FEATURES).collect()
    errors = [abs(r[0] - forest(r[2:])) for r in rows]
    base = [abs(r[0] - r[1]) for r in rows]
    total = sum(abs(r[0]) for r in rows)
    found = modeling.evaluate_demand_model(spark, tiny_dir).first()
    assert found.baseline_wape == pytest.approx(100 * sum(base) / total)
    assert found.model_wape == pytest.approx(100 * sum(errors) / total)
    assert found.baseline_mae == pytest.approx(statistics.mean(base))
    assert found.model_mae == pytest.approx(statistics.mean(errors))
    assert found.model_rmse == pytest.approx(math.sqrt(statistics.mean(e * e for e in errors)))
    assert found.improvement_pct == pytest.approx(100 * (sum(base) - sum(errors)) / sum(base))


def test_feature_importance(spark, tiny_dir, forest):
    found = modeling.model_feature_importance(spark, tiny_dir).collect()
    assert [r.feature for r in found] == model.FEATURES
    assert sum(r.importance for r in found) == pytest.approx(1) and min(r.importance for r in found) >= 0


def test_hybrid_forecast(spark, tiny_dir, forest, last_week):
    found = {(r.sku_id, r.forecast_week): r for r in modeling.hybrid_six_week_forecast(spark, tiny_dir).collect()}
    average = {(r[0], r[1]): r for r in duckdb_rows(reference_sql()["moving_average_forecast"], tiny_dir)[1]}
    assert set(found) == set(average)
    top = {r[0] for r in sql(tiny_dir, MODEL_SKU_CTES, "SELECT sku_id FROM model_skus")}
    for key, row in found.items():
        assert tuple(row)[3:] == average[key][3:]
        if key[0] not in top:
            assert row.forecast_units == pytest.approx(average[key][2])
    histories = dict(sql(tiny_dir, HISTORY_CTES, "SELECT sku_id, history FROM history"))
    for sku in sorted(top)[:10]:
        history = list(histories[sku])
        for step in range(1, 7):
            week = last_week + dt.timedelta(weeks=step)
            row = found[sku, week]
            lags = [history[-k] for k in (1, 2, 4, 8)]
            rolled = [statistics.mean(history[-4:]), statistics.mean(history[-8:]), statistics.pstdev(history[-8:])]
            history.append(forest([*lags, *rolled, week.month, week.isocalendar().week, row.unit_price, row.cost_price]))
            assert row.forecast_units == pytest.approx(history[-1])


def test_risk_scores_and_summary(spark, tiny_dir):
    forecast: dict[str, float] = {}
    for r in modeling.hybrid_six_week_forecast(spark, tiny_dir).collect():
        forecast[r.sku_id] = forecast.get(r.sku_id, 0.0) + r.forecast_units
    baseline = {r[0]: r for r in duckdb_rows(reference_sql()["inventory_risk_baseline"], tiny_dir)[1]}
    found = modeling.inventory_risk_scores(spark, tiny_dir).collect()
    assert {r.sku_id for r in found} == set(baseline)
    for r in found:
        units = forecast.get(r.sku_id, 0.0)
        # Columns up to the stockout score don't depend on the forecast, but for the forecast itself.
        assert [r[c] for c in (1, 2, 3, 4, 6, 7, 8, 9, 10, 11)] == pytest.approx([baseline[r.sku_id][c] for c in (1, 2, 3, 4, 6, 7, 8, 9, 10, 11)])
        ratio = max(0.0, r.stock_on_hand / units - 1) if units else 0.0
        assert (r.forecast_6w_units, r.overstock_ratio, r.overstock_risk) == pytest.approx((units, ratio, min(1.0, max(0.0, ratio / 2))))
        high = (r.stockout_risk >= 0.5, r.overstock_risk >= 0.5)
        assert r.action == {(1, 0): "Reorder Now", (0, 1): "Markdown / Clear", (1, 1): "Watch / Volatile", (0, 0): "Healthy"}[high]
        assert r.capital_locked == pytest.approx(max(0.0, r.stock_on_hand - units) * r.cost_price)
    names, kpis = duckdb_rows(reference_sql()["sales_kpis"], tiny_dir)
    summary = modeling.run_summary(spark, tiny_dir).first().asDict()
    assert {n: summary[n] for n in names} == dict(zip(names, kpis[0]))
    for column, action in (("stockout_risk_skus", "Reorder Now"), ("markdown_skus", "Markdown / Clear"), ("watch_skus", "Watch / Volatile"), ("healthy_skus", "Healthy")):
        assert summary[column] == sum(r.action == action for r in found)
    assert summary["capital_locked"] == pytest.approx(sum(r.capital_locked for r in found))


def test_planner_views(spark, tiny_dir, last_week):
    forecast = modeling.hybrid_six_week_forecast(spark, tiny_dir)
    best = duckdb_rows(reference_sql()["best_sellers"], tiny_dir)[1][0][1]
    history = sorted(duckdb_rows(reference_sql()["sku_weekly_history"], tiny_dir)[1])
    future = [("forecast", r.forecast_week, r.forecast_units) for r in forecast.where(F.col("sku_id") == best).orderBy("forecast_week").collect()]
    assert [tuple(r) for r in dashboard.demand_timeline(spark, tiny_dir).collect()] == [("history", *h) for h in history] + future
    other = demand.top_volume_skus(spark, tiny_dir).where("rank = 7").first().sku_id
    assert dashboard.demand_timeline(spark, tiny_dir, other).where("series = 'forecast'").count() == 6

    master_best = sql(tiny_dir, MODEL_SKU_CTES, "SELECT sku_id FROM model_skus ORDER BY units DESC, sku_id LIMIT 1")[0][0]
    weeks = sql(tiny_dir, MODEL_SKU_CTES, f"SELECT date, quantity FROM model_panel WHERE sku_id = '{master_best}' ORDER BY date")[-20:]
    rows = [tuple(r) for r in dashboard.top_sku_outlook(spark, tiny_dir).collect()]
    assert rows[:20] == [(master_best, "actual", *w) for w in weeks]
    assert [r[:3] for r in rows[20:]] == [(master_best, "forecast", last_week + dt.timedelta(weeks=n)) for n in range(1, 7)]


def test_backtest_refits_at_each_origin(spark, tiny_dir, last_week):
    found = {r.origin: r for r in modeling.rolling_origin_backtest_model(spark, tiny_dir).collect()}
    naive = {r[0]: r for r in duckdb_rows(reference_sql()["rolling_origin_backtest_naive"], tiny_dir)[1]}
    assert {o: (r.cutoff, r.rows) for o, r in found.items()} == {o: (r[2], r[3]) for o, r in naive.items()}
    assert found[1].model_wape == pytest.approx(modeling.evaluate_demand_model(spark, tiny_dir).first().model_wape)
    assert len({r.model_wape for r in found.values()}) == 4


def test_nightly_build_cleans_once_and_serves_the_dashboard(spark, tiny_dir, monkeypatch, tmp_path):
    """In a new output folder nothing stored elsewhere is used, and everything is derived from one cleaning."""
    cleanings = []
    dedupe = cleaning.dedupe_and_fill
    monkeypatch.setattr(cleaning, "dedupe_and_fill", lambda raw: cleanings.append(1) or dedupe(raw))
    for job, folder in ((modeling.run_summary, "a"), (nightly.nightly_build, "b")):
        spark.conf.set("spark.shelfcast.outputDir", str(tmp_path / folder))
        cleanings.clear()
        stored = job(spark, tiny_dir).collect()
        assert len(cleanings) == 1
    assert all(r.path.startswith(str(tmp_path / "b")) and os.path.exists(r.path) for r in stored)
    rows = {r.output: r.rows for r in stored}
    tiles = dashboard.results_readback(spark, tiny_dir).first()
    assert len(cleanings) == 1
    assert (tiles.risk_rows, tiles.forecast_rows, tiles.forecast_skus) == (rows["risk_scores"], rows["forecast"], rows["forecast"] // 6)
    path = modeling.fit_demand_model(spark, tiny_dir).first().model_path
    assert path.startswith(str(tmp_path / "b")) and PipelineModel.load(path)


def test_views_of_changed_extracts_are_rebuilt(spark, odd_dir, tiny_dir, tmp_path):
    import shutil

    data_dir = str(tmp_path / "extracts")
    shutil.copytree(tiny_dir, data_dir, copy_function=shutil.copyfile)  # the originals may be read-only
    assert dashboard.results_readback(spark, data_dir).first().risk_rows == risk.inventory_position(spark, tiny_dir).count()
    shutil.copy(os.path.join(odd_dir, "inventory_snapshot.parquet"), data_dir)
    spark.catalog.refreshByPath(data_dir)
    assert dashboard.results_readback(spark, data_dir).first().risk_rows == risk.inventory_position(spark, odd_dir).count()
