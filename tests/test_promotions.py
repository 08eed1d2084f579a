"""How the panel of promotions is shared out, and what jobs on promotions share."""

from __future__ import annotations

from shelfcast.operators import cleaning, promotions
from shelfcast.plans import risk
from shelfcast.session import OUTPUT_DIR_CONF
from shelfcast.sources import SCHEMAS

from tests.rows import sku_frame


def test_panel_tasks_grow_with_the_skus(spark, monkeypatch):
    monkeypatch.setattr(promotions, "PANEL_SKUS", 2)
    master = sku_frame(spark, [(f"SKU{n}", "Snacks", 1.0, 1.0) for n in range(10)])
    bounds = spark.sql("SELECT DATE'2024-01-07' AS first_week, DATE'2024-03-31' AS last_week")
    panel = promotions.promotion_exposure(master, spark.createDataFrame([], SCHEMAS["promotions"]), bounds)
    assert panel.count() == 10 * 13
    assert panel.rdd.getNumPartitions() == 6


def test_markdown_plan_cleans_the_extract_once(spark, monkeypatch, tiny_dir, tmp_path):
    cleanings = []
    dedupe = cleaning.dedupe_and_fill
    monkeypatch.setattr(cleaning, "dedupe_and_fill", lambda raw: cleanings.append(1) or dedupe(raw))
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    try:
        assert risk.markdown_plan(spark, tiny_dir).count() > 0
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    assert len(cleanings) == 1
