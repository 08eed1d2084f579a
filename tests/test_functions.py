"""Column expressions: calendar, parsing and guarded arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import (
    is_strict_iso_date_text,
    iso_week,
    parse_iso_date,
    parse_money,
    parse_whole_number,
    safe_ratio,
    week_ending,
    weekday_name,
)
from shelfcast.functions.numbers import clip


@pytest.mark.parametrize(
    "day, weekday, ending, year, week",
    [
        (dt.date(2022, 1, 1), "Saturday", dt.date(2022, 1, 2), 2022, 52),
        (dt.date(2022, 1, 2), "Sunday", dt.date(2022, 1, 2), 2022, 52),
        (dt.date(2022, 1, 3), "Monday", dt.date(2022, 1, 9), 2022, 1),
        (dt.date(2024, 12, 30), "Monday", dt.date(2025, 1, 5), 2024, 1),
    ],
)
def test_calendar(spark, day, weekday, ending, year, week):
    row = spark.createDataFrame([(day,)], "d date").select(
        weekday_name("d").alias("w"), week_ending("d").alias("e"), F.year("d").alias("y"), iso_week("d").alias("i")
    ).first()
    assert (row.w, row.e, row.y, row.i) == (weekday, ending, year, week)


def test_date_parsing(spark):
    texts = ["2024-02-29", " 2024-01-05 ", "2024-13-01", "31/12/2023", "2023-02-30", "N/A", "2022-7-4", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.p, r.s) for r in df.select(parse_iso_date("t").alias("p"), is_strict_iso_date_text("t").alias("s")).collect()]
    assert got == [
        (dt.date(2024, 2, 29), True),
        (dt.date(2024, 1, 5), False),
        (None, False), (None, False), (None, False), (None, False), (None, False), (None, False),
        (None, None),
    ]


def test_number_parsing(spark):
    texts = ["2", "2.0", " 2", "-3", "2.5", "x", "two", "", None, "+4", "1,250.00", "-", "12.345", "12.344"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_whole_number("t").alias("q"), parse_money("t").alias("m")).collect()
    assert [r.q for r in rows] == [2, 2, 2, -3, None, None, None, None, None, 4, None, None, None, None]
    assert [r.m for r in rows] == [
        Decimal("2.00"), Decimal("2.00"), Decimal("2.00"), Decimal("-3.00"), Decimal("2.50"), None, None, None,
        None, Decimal("4.00"), None, None, Decimal("12.35"), Decimal("12.34"),
    ]


def test_parsing_decides_on_the_text_itself(spark):
    texts = ["2024-01-05\n", "2.00000000001", "1.00499999999999", "1.005", "-1.005", "3.000000000000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(is_strict_iso_date_text("t").alias("s"), parse_whole_number("t").alias("q"), parse_money("t").alias("m")).collect()
    assert not any(r.s for r in rows)
    assert [r.q for r in rows] == [None, None, None, None, None, 3]
    assert [r.m for r in rows] == [None, *map(Decimal, ("2.00", "1.00", "1.01", "-1.01", "3.00"))]


def test_guarded_arithmetic(spark):
    df = spark.createDataFrame([(10.0, 4.0), (10.0, 0.0), (10.0, None), (-2.0, 1.0)], "a double, b double")
    rows = df.select(safe_ratio("a", "b", 99).alias("r"), clip(F.col("a") / 10, 0.0, 0.5).alias("c")).collect()
    assert [r.r for r in rows] == [2.5, 99.0, 99.0, -2.0]
    assert [r.c for r in rows] == [0.5, 0.5, 0.5, 0.0]
