"""Gate boundaries, quarantine on a fixed rerun, data tests and freshness on hand-made rows."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import sales
from ledgerline.plans import daily
from ledgerline.schemas import ORDER_COLUMNS
from ledgerline.sources import lake

DAY = "2026-07-01"
SCHEMA = ", ".join(f"{c} string" for c in ORDER_COLUMNS) + ", folder_date string"


def orders(spark, n_rows: int, n_bad: int):
    # Made-up rows: the first n_bad have a bad quantity, the rest are valid.
    rows = [
        (f"20260701-{i:05d}", f"{DAY}T10:00:00", "P100", "Tent", "0" if i < n_bad else "1", "10.00", "10.00",
         f"user{i}@example.com", DAY)
        for i in range(n_rows)
    ]
    return spark.createDataFrame(rows, SCHEMA).withColumn("folder_date", F.col("folder_date").cast("date"))


def test_exactly_five_percent_passes_and_more_fails(spark):
    passed = daily.clean_date(spark, orders(spark, 100, 5), DAY, daily.OrderLake.fresh(spark))
    assert (passed.verdict, passed.rejected, passed.clean) == ("ok", 5, 95)
    paths = daily.OrderLake.fresh(spark)
    with pytest.raises(daily.GateFailure):
        daily.clean_date(spark, orders(spark, 100, 6), DAY, paths)
    assert not lake.date_exists(spark, paths.clean_root, DAY)


def test_fixed_rerun_empties_the_quarantine(spark):
    paths = daily.OrderLake.fresh(spark)
    daily.clean_date(spark, orders(spark, 100, 3), DAY, paths)
    assert lake.read_date(spark, paths.quarantine_root, DAY).count() == 3
    daily.clean_date(spark, orders(spark, 100, 0), DAY, paths)
    assert lake.read_date(spark, paths.quarantine_root, DAY).count() == 0
    assert lake.read_date(spark, paths.clean_root, DAY).count() == 100


def test_other_dates_stay_untouched(spark):
    paths = daily.OrderLake.fresh(spark)
    first = orders(spark, 20, 0)
    daily.clean_date(spark, first, DAY, paths)
    before = sorted(lake.read_date(spark, paths.clean_root, DAY).collect())
    other = first.withColumn("folder_date", F.lit("2026-07-02").cast("date"))
    daily.clean_date(spark, other, "2026-07-02", paths)
    assert sorted(lake.read_date(spark, paths.clean_root, DAY).collect()) == before


def sales_rows(spark, rows):
    # Made-up warehouse rows.
    schema = "order_id string, store_id string, product_id string, quantity int, unit_price double, order_ts string"
    return spark.createDataFrame(rows, schema).withColumn(
        "processed_at", F.lit("2026-07-02 05:00:00").cast("timestamp_ntz")
    )


def test_staging_fails_on_junk_time_and_huge_price(spark):
    with pytest.raises(Exception):
        sales.stage_sales(sales_rows(spark, [("a", "S01", "P1", 1, 1.0, "junk")])).collect()
    with pytest.raises(Exception):
        sales.stage_sales(sales_rows(spark, [("a", "S01", "P1", 1, 100000000.0, "2026-07-01T10:00:00")])).collect()


def test_clean_date_logs_its_audit(spark, caplog):
    import logging

    with caplog.at_level(logging.INFO, logger="ledgerline.daily"):
        daily.clean_date(spark, orders(spark, 10, 0), DAY, daily.OrderLake.fresh(spark))
    assert "total=10 clean=10 rejected=0 duplicates_removed=0 verdict=ok" in caplog.text


def test_reject_rate_anomalies_need_history_and_a_clear_rise(spark):
    """Made-up rates: the mean of the four days before the 5th is 0.02, their deviation 0.01."""
    from ledgerline.operators import feed

    rates = [0.01, 0.03, 0.01, 0.03, 0.051, 0.02]
    gate = spark.createDataFrame([(f"2026-07-{day:02d}", rate) for day, rate in enumerate(rates, 1)], "day string, reject_rate double")
    found = feed.reject_rate_anomalies(gate.selectExpr("cast(day as date) as date", "reject_rate")).collect()
    assert [(str(r["date"]), r["reject_rate"], round(r["baseline"], 9), round(r["spread"], 9)) for r in found] == [
        ("2026-07-05", 0.051, 0.02, 0.01)
    ]


def test_retention_counts_weeks_without_orders(spark):
    """Made-up customers: one returns after two weeks under another spelling, one never."""
    from ledgerline.operators import feed

    rows = [("A@x.de", "2026-07-01"), ("a@x.de ", "2026-07-14"), ("b@x.de", "2026-07-05"), (None, "2026-08-30")]
    valid = spark.createDataFrame(rows, "customer_email string, day string").selectExpr("customer_email", "cast(day as date) as date")
    found = sorted(tuple(r)[1:] for r in feed.customer_weekly_retention(valid).collect())
    assert found == [(0, 2, 2, 1.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5)]
