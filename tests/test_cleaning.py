"""Cleaning order, quarantine and load accounting on hand-made dirty rows."""

from __future__ import annotations

import pytest

from shelfcast.operators import cleaning, sales
from shelfcast.plans.inputs import RetailInputs

from tests.rows import raw_frame, raw_line


def test_dedupe_before_promo_fill(spark):
    # Made-up lines: two exact repeats with no promotion, one stored 'NO_PROMO'.
    raw = raw_frame(spark, [raw_line(), raw_line(), raw_line(promo_id="NO_PROMO")])
    clean = cleaning.clean_sales_lines(raw).collect()
    assert len(clean) == 2
    assert {r.promo_id for r in clean} == {"NO_PROMO"}


def test_bad_dates_and_totals(spark):
    # Made-up lines, one fault each.
    raw = raw_frame(spark, [
        raw_line(receipt_id=1, date="2024-13-01"),
        raw_line(receipt_id=2, quantity="x"),
        raw_line(receipt_id=3, total_value="x"),
        raw_line(receipt_id=4, date=None, total_value="-"),
        raw_line(receipt_id=5, total_value="1,250.00"),
    ])
    clean = {r.receipt_id: r for r in cleaning.clean_sales_lines(raw).collect()}
    assert set(clean) == {2}
    assert clean[2].quantity is None
    rejected = {r.receipt_id: r.reason for r in cleaning.rejected_sales_lines(raw).collect()}
    assert rejected == {1: "bad_date", 3: "bad_total", 4: "bad_date", 5: "bad_total"}


def test_strict_load_refuses_bad_dates(spark):
    raw = raw_frame(spark, [raw_line(date="31/12/2023"), raw_line(date="2024-01-02")])
    with pytest.raises(cleaning.InvalidExtractError):
        cleaning.strict_clean_sales_lines(raw)
    assert cleaning.strict_clean_sales_lines(raw_frame(spark, [raw_line()])).count() == 1


def test_ingest_summary_laws(spark, odd_dir):
    from shelfcast.plans import ingest

    row = ingest.ingest_summary(spark, odd_dir).first()
    assert row.raw_rows == row.repeated_rows + row.rejected_rows + row.clean_rows
    assert row.rejected_rows == row.bad_date_rows + row.bad_total_rows
    assert row.repeated_rows > 0 and row.rejected_rows > 0


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_approximate_counts_within_two_percent(spark, request, folder):
    from pyspark.sql import functions as F

    from shelfcast.operators import sales
    from shelfcast.plans.inputs import RetailInputs

    clean = RetailInputs(spark, request.getfixturevalue(folder)).clean
    exact, approx = sales.sales_kpis(clean).first(), sales.sales_kpis_approximate(clean).first()
    for col in ("skus", "stores", "customers"):
        assert abs(approx[col] - exact[col]) <= 0.02 * exact[col]
    assert (approx.transactions, approx.revenue, approx.units) == (exact.transactions, exact.revenue, exact.units)
    weekly = sales.weekly_active_approx(clean).alias("a").join(
        clean.groupBy(sales.week_ending("date").alias("week_ending")).agg(
            F.count_distinct("customer_id").alias("c"), F.count_distinct("sku_id").alias("s")
        ).alias("e"),
        "week_ending",
    )
    off = weekly.where((F.abs(F.col("customers") - F.col("c")) > 0.02 * F.col("c")) | (F.abs(F.col("skus") - F.col("s")) > 0.02 * F.col("s")))
    assert off.count() <= 0.05 * weekly.count()


def test_profile_of_an_empty_extract_has_every_column(spark, tiny_dir):
    raw = spark.read.parquet(f"{tiny_dir}/receipt_lines.parquet")
    found = cleaning.column_profile(raw.limit(0)).collect()
    assert [tuple(r) for r in found] == [(c, 0, 0, 0, 0, 0) for c in cleaning.RAW_COLUMNS]
    rows = raw.count()
    assert {r["rows"] for r in cleaning.column_profile(raw).collect()} == {rows}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_compared_only_after_they_are_dealt_out(spark):
    raw = raw_frame(spark, [raw_line()])
    for job in (cleaning.clean_sales_lines(raw), cleaning.rejected_sales_lines(raw), cleaning.ingest_summary(raw)):
        plan = _plan(job)  # from the last step to the first
        assert plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning")


def test_clean_and_rejected_lines_together_are_the_distinct_lines(spark):
    # Made-up lines: each twice, one of them with a bad total.
    raw = raw_frame(spark, [raw_line(receipt_id=i, total_value=t) for i, t in ((1, "1"), (2, "x"), (3, None)) for _ in range(2)])
    clean, rejected = cleaning.split_sales_lines(raw)
    assert [r.receipt_id for r in clean.collect()] == [1]
    assert sorted((r.receipt_id, r.reason) for r in rejected.collect()) == [(2, "bad_total"), (3, "bad_total")]


def test_merged_lines_are_not_shuffled_with_their_store_attributes(spark, tiny_dir):
    i = RetailInputs(spark, tiny_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = [line for line in _plan(sales.enrich_sales_lines(i.clean, i.sku_master, i.store_master, i.customer_master)).split("\n") if "Join" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ["store_id" in j for j in joins] == [True, False, False]  # from the last to the first


def test_lines_without_repeats_stay_where_they_are_read(spark, monkeypatch):
    # Made-up lines in four files; receipt 5 is there twice.
    from pyspark.sql import functions as F

    raw = raw_frame(spark, [raw_line(receipt_id=n) for n in [*range(40), 5]]).repartitionByRange(4, "receipt_id")
    raw = cleaning.materialize(raw, "made-up-lines")
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 10)
    place = F.spark_partition_id().alias("place")
    read = dict(map(tuple, raw.select("receipt_id", place).collect()))
    found = cleaning.distinct_lines(raw).select("receipt_id", place).collect()
    assert sorted(r.receipt_id for r in found) == list(range(40))
    assert all(r.place == read[r.receipt_id] for r in found if r.receipt_id != 5)


@pytest.mark.parametrize("shipped", [0, 100])
def test_equal_lines_count_once_with_nulls_and_zeros(spark, monkeypatch, shipped):
    # Made-up lines: nulls in neighbouring columns, and a negative zero.
    monkeypatch.setattr(cleaning, "SHIPPED_HASHES", shipped)
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 2)
    rows = [
        raw_line(store_id=None, sku_id="A"), raw_line(store_id="A", sku_id=None), raw_line(store_id="A", sku_id=None),
        raw_line(discount_pct=0.0), raw_line(discount_pct=-0.0), raw_line(discount_pct=None), raw_line(discount_pct=None),
    ]
    found = cleaning.distinct_lines(raw_frame(spark, rows)).select("store_id", "sku_id", "discount_pct").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [
        (None, "A", 0.0), ("A", None, 0.0), ("ST01", "SKU1", 0.0), ("ST01", "SKU1", None)]))
