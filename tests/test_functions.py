"""Cell typing, time parsing, money and store assignment on hand-made rows."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import cells, timestamps
from ledgerline.functions.money import money as to_money


def test_int_cell(spark):
    values = ["5", "+3", "-2", "0", "", None, "two", "2.0", "99999999999", " 5", "2147483647", "2147483648"]
    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = [r[0] for r in df.select(cells.int_cell(F.col("q"))).collect()]
    assert got == [5, 3, -2, 0, None, None, None, None, None, None, 2147483647, None]


def test_double_cell(spark):
    values = ["12.50", "-1", "0.00", "abc", "12.5.0", "NaN", "Inf", "-Inf", "", None, "1e3", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = [r[0] for r in df.select(cells.double_cell(F.col("a"))).collect()]
    assert got[:5] == [12.5, -1.0, 0.0, None, None]
    assert got[5] != got[5]
    assert got[6] == float("inf") and got[7] == float("-inf")
    assert got[8:] == [None, None, 1000.0, 0.5]


def test_parse_order_ts(spark):
    values = [
        "2026-07-12T16:02:23-05:00",
        "2026-07-14T19:52:24.803235",
        "2026-08-04T10:55:52Z",
        "2026-09-02 11:32:05",
        "2026-07-02T21:06:11+00:00",
        "",
        "junk",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(timestamps.parse_order_ts(F.col("s"))).collect()]
    assert got == [
        datetime.datetime(2026, 7, 12, 16, 2, 23),
        datetime.datetime(2026, 7, 14, 19, 52, 24, 803235),
        datetime.datetime(2026, 8, 4, 10, 55, 52),
        datetime.datetime(2026, 9, 2, 11, 32, 5),
        datetime.datetime(2026, 7, 2, 21, 6, 11),
        None,
        None,
        None,
    ]


def test_strict_parse_raises_on_junk(spark):
    df = spark.createDataFrame([("junk",)], "s string")
    with pytest.raises(Exception):
        df.select(timestamps.parse_order_ts_strict(F.col("s"))).collect()


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-2.675,), (None,), (float("nan"),)], "p double")
    got = [r[0] for r in df.select(to_money(F.col("p"))).collect()]
    assert got == [decimal.Decimal("1.01"), decimal.Decimal("2.68"), decimal.Decimal("-2.68"), None, None]


def test_money_overflow_raises(spark):
    df = spark.createDataFrame([(100000000.0,)], "p double")
    with pytest.raises(Exception):
        df.select(to_money(F.col("p"))).collect()


def test_week_and_hour_helpers(spark):
    df = spark.createDataFrame([(datetime.date(2026, 9, 30), datetime.datetime(2026, 9, 29, 5, 30, 7))], "d date, t timestamp_ntz")
    row = df.select(timestamps.week_start(F.col("d")), timestamps.hour_start(F.col("t"))).collect()[0]
    assert row[0] == datetime.date(2026, 9, 28)
    assert row[1] == datetime.datetime(2026, 9, 29, 5, 0)
