"""Round trips through the readers and writers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import risk
from shelfcast.sources import load_csv_extracts, read_csv_extract, read_record, read_result, read_table, write_record, write_table
from shelfcast.sources import outputs
from shelfcast.sources.csv_extracts import MissingColumnsError
from shelfcast.sources.outputs import output_exists

from tests.rows import raw_frame, raw_line


# Made-up texts that a careless CSV reader or writer would change.
HARD_TEXTS = [None, "", " ", " lead", "trail ", "a,b", 'say "hi"', '"', '""', "two\nlines", "cr\r\nlf", "\r", "\\", 'a\\"', "É ß 漢", "null", "#x", "a\n"]


def test_csv_keeps_every_text(spark, tmp_path):
    raw = raw_frame(spark, [
        raw_line(receipt_id=i, sku_id=t, channel=t, quantity="x", unit_price=None if i % 2 else 0.1 + i, loaded_at=dt.datetime(2024, 1, 3, 1, 2, 3, 450))
        for i, t in enumerate(HARD_TEXTS)])
    path = os.path.join(str(tmp_path), "receipt_lines.csv")
    write_table(raw, path, fmt="csv")
    back = read_csv_extract(spark, path, "receipt_lines")
    assert back.schema == raw.schema
    assert {r.receipt_id: tuple(r) for r in back.collect()} == {r.receipt_id: tuple(r) for r in raw.collect()}
    assert {r.receipt_id: tuple(r) for r in read_result(spark, path, raw.schema, "csv").collect()} == {r.receipt_id: tuple(r) for r in raw.collect()}


def store_csv(folder, text: str) -> str:
    with open(os.path.join(folder, "store_master.csv"), "w", newline="") as file:
        file.write(text)
    return str(folder)


def test_csv_load_quarantines_misfits_and_replaces_tables(spark, tmp_path):
    # Made-up stores; the columns stand in another order than declared, with one that isn't known.
    text = (
        'opening_date,store_name,store_id,note,store_type,city\n2020-01-31,"North, ""old""\nsquare",ST01,,Hyper,\n'
        'soon,South,ST02,,Hyper,Leeds\n2020-01-31,East,ST03\n,West,ST04,,"",York\n')
    csv_dir, data_dir = store_csv(tmp_path, text), os.path.join(str(tmp_path), "data")
    load_csv_extracts(spark, csv_dir, data_dir, ("store_master",))
    first = dt.date(2020, 1, 31)
    rows = [("ST01", 'North, "old"\nsquare', None, "Hyper", first), ("ST04", "West", "York", "", None)]
    assert sorted(map(tuple, read_table(spark, data_dir, "store_master").collect())) == rows
    misfits = read_result(spark, os.path.join(data_dir, "_quarantine", "store_master"))
    assert sorted((r.store_id, r.reason, r.record) for r in misfits.collect()) == [
        ("ST02", "opening_date", None), ("ST03", "fields", "2020-01-31,East,ST03")]

    store_csv(tmp_path, "store_id,store_name,city,store_type,opening_date\nST09,Only,,Hyper,\n")
    load_csv_extracts(spark, csv_dir, data_dir, ("store_master",))
    assert [r.store_id for r in read_table(spark, data_dir, "store_master").collect()] == ["ST09"]
    assert read_result(spark, os.path.join(data_dir, "_quarantine", "store_master")).count() == 0


def test_csv_without_an_expected_column_is_refused(spark, tmp_path):
    csv_dir, data_dir = store_csv(tmp_path, "store_id,store_name,store_type\nST01,A,B\n"), os.path.join(str(tmp_path), "data")
    with pytest.raises(MissingColumnsError, match="city, opening_date"):
        load_csv_extracts(spark, csv_dir, data_dir, ("store_master",))
    assert not os.path.exists(data_dir)


def test_parquet_table_round_trip_overwrites(spark, tmp_path):
    path = os.path.join(str(tmp_path), "t")
    write_table(spark.range(5), path)
    write_table(spark.range(3), path)
    assert output_exists(spark, path)
    assert read_result(spark, path).count() == 3


def test_record_reads_absent_fields_as_zero(spark, tmp_path):
    from shelfcast.plans.dashboard import SUMMARY_SCHEMA

    path = os.path.join(str(tmp_path), "summary")
    partial = spark.range(1).select(F.lit(7).cast("bigint").alias("transactions"))
    write_record(partial, path)
    row = read_record(spark, path, SUMMARY_SCHEMA).first()
    assert row.transactions == 7 and row.skus == 0 and row.capital_locked == 0.0 and float(row.revenue) == 0.0


def test_views_tolerate_missing_columns(spark):
    df = spark.createDataFrame([("A", 1.0)], "sku_id string, stockout_risk double")
    assert risk.select_available(df, ["rank", "sku_id", "stockout_risk", "action"]).columns == ["sku_id", "stockout_risk"]


def test_extract_version_follows_the_files(spark, tmp_path):
    from shelfcast.sources import SCHEMAS, extract_version

    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = extract_version(spark, str(tmp_path))
    assert extract_version(spark, str(tmp_path)) == before
    spark.createDataFrame([], SCHEMAS["promotions"]).write.mode("append").parquet(str(tmp_path / "promotions.parquet"))
    assert extract_version(spark, str(tmp_path)) != before


def test_long_csv_tables_get_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "CSV_FILE_RECORDS", 2)
    raw = raw_frame(spark, [raw_line(receipt_id=n, sku_id="two\nlines") for n in range(5)]).coalesce(1)
    path = os.path.join(str(tmp_path), "receipt_lines.csv")
    write_table(raw, path, fmt="csv")
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    assert sorted(r.receipt_id for r in read_csv_extract(spark, path, "receipt_lines").collect()) == [0, 1, 2, 3, 4]
