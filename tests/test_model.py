"""The demand forest and the recursive forecast."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfcast.operators import forecast, model
from shelfcast.plans.inputs import RetailInputs

from tests.rows import sku_frame


def test_recursive_forecast_replays_a_linear_predictor(spark):
    """A fixed linear predictor makes the recursion checkable by hand."""
    history = spark.createDataFrame(
        [("A", dt.date(2024, 1, 7), [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]),
         ("B", dt.date(2024, 1, 7), [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 4.0, -40.0])],
        "sku_id string, last_week date, history array<double>",
    )

    def predict(df):
        return df.withColumn("prediction", 0.5 * F.col("lag_1") + 0.25 * F.col("roll_mean_4") - 1.0)

    master = sku_frame(spark, [("A", "Cat", 1.0, 1.0), ("B", "Cat", 1.0, 1.0)])
    got = {(r.sku_id, r.forecast_week): r.forecast_units
           for r in forecast.recursive_forecast(history, master, predict).collect()}

    def replay(values):
        h, out = list(values), []
        for _ in range(6):
            tail = h[-4:]
            p = max(0.0, 0.5 * h[-1] + 0.25 * sum(tail) / len(tail) - 1.0)
            out.append(p)
            h.append(p)
        return out

    for sku, values in (("A", list(range(1, 9))), ("B", [0, 0, 0, 0, 0, 0, 4, -40])):
        expected = replay([float(v) for v in values])
        for k, value in enumerate(expected, start=1):
            assert got[(sku, dt.date(2024, 1, 7) + dt.timedelta(weeks=k))] == pytest.approx(value)


@pytest.fixture(scope="module")
def learnable(spark):
    """A panel whose demand is a clean function of lag_1: learnable by a forest."""
    rows = []
    for s in range(12):
        q = [float((s + k) % 7) for k in range(60)]
        for k in range(8, 60):
            rows.append((f"S{s}", dt.date(2023, 1, 1) + dt.timedelta(weeks=k), q[k], q[k - 1], q[k - 2], q[k - 4],
                         q[k - 8], sum(q[k - 4:k]) / 4, sum(q[k - 8:k]) / 8, 1.0, 1 + k % 12, 1 + k % 52, 10.0, 6.0))
    cols = ("sku_id string, date date, quantity double, lag_1 double, lag_2 double, lag_4 double, lag_8 double, "
            "roll_mean_4 double, roll_mean_8 double, roll_std_8 double, month int, weekofyear int, "
            "unit_price double, cost_price double")
    return spark.createDataFrame(rows, cols)


def test_forest_beats_baseline_and_reloads(spark, learnable, tmp_path):
    cutoff = F.lit(dt.date(2023, 1, 1) + dt.timedelta(weeks=50))
    train, test = model.split_rows(learnable, cutoff)
    forest = model.fit_forest(train)
    metrics = model.model_metrics(model.score(forest, test)).first()
    assert metrics.model_wape < metrics.baseline_wape
    assert metrics.model_rmse >= metrics.model_mae >= 0
    assert math.isclose(
        metrics.improvement_pct, 100 * (metrics.baseline_wape - metrics.model_wape) / metrics.baseline_wape
    )
    importance = model.feature_importance(forest)
    assert [f for f, _ in importance] == model.FEATURES
    assert sum(v for _, v in importance) == pytest.approx(1.0)
    path = os.path.join(str(tmp_path), "forest")
    forest.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = model.score(forest, test).select("prediction").collect()
    b = model.score(reloaded, test).select("prediction").collect()
    assert a == b


def test_metric_examples(spark):
    df = spark.createDataFrame([(2.0, 1.0), (0.0, 1.0), (4.0, 4.0)], "quantity double, prediction double")
    row = model.scored_metrics(df).first()
    assert row.model_wape == pytest.approx(33.3333, abs=1e-4)
    assert row.model_mae == pytest.approx(0.6667, abs=1e-4)
    assert row.model_rmse == pytest.approx(0.8165, abs=1e-4)
    zero = spark.createDataFrame([(0.0, 1.0), (0.0, 2.0)], "quantity double, prediction double")
    assert model.scored_metrics(zero).first().model_wape == pytest.approx(300.0)


def test_nightly_build_resumes_a_named_run(spark, tiny_dir, tmp_path):
    from shelfcast.plans import nightly

    spark.conf.set("spark.shelfcast.outputDir", str(tmp_path))
    try:
        first = {r.output: r.rows for r in nightly.nightly_build(spark, tiny_dir, run_id="test-run").collect()}
        assert set(first) == {"clean_sales_lines", "rejected_sales_lines", "merged_sales", "weekly_demand",
                              "metrics", "forecast", "risk_scores", "summary"}
        assert first["metrics"] == 1 and first["summary"] == 1 and first["forecast"] % 6 == 0
        marker = os.path.join(str(tmp_path), os.listdir(str(tmp_path))[0], "_runs", "test-run")
        assert sorted(os.listdir(marker)) == sorted(first)
        again = {r.output: r.rows for r in nightly.nightly_build(spark, tiny_dir, run_id="test-run").collect()}
        assert again == first
    finally:
        spark.conf.unset("spark.shelfcast.outputDir")


def test_model_panel_is_computed_once(spark, tiny_dir):
    panel = RetailInputs(spark, tiny_dir).model_panel
    assert "Exchange" not in panel._jdf.queryExecution().executedPlan().toString()
