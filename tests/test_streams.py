"""Streams over small landed files: odd first batches, late files, and batches that are run again.

All orders here are made up for the tests.
"""

import re

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import daily, feed
from ledgerline.operators import sales
from ledgerline.workspace import fresh_folder
from tests.compare import assert_same, spark_rows

ORDER = "order_id string, order_ts string, product_id string, product_name string, quantity string, unit_price string, amount string, customer_email string, folder_date string"


def order(order_id: str, day: int, quantity: str = "1", amount: str = "5.00") -> tuple:
    date = f"2026-07-{day:02d}"
    return (order_id, f"{date}T10:00:00", "P1", "Tent", quantity, "5.00", amount, "a@b.co", date)


def rows_of(spark, orders: list):
    table = spark.createDataFrame(orders, ORDER)
    return table.withColumn("folder_date", table["folder_date"].cast("date"))


REJECTS = [order("r1", 1, quantity="0"), order("r2", 2, amount="x")]
FIRST = [order(f"a{i}", 1) for i in range(60)] + [order("a1", 1), order("a1", 1, quantity="2")]
LATE = [order("a1", 1, quantity="3"), order("late", 1), order("b", 2)]


@pytest.fixture
def landed(spark):
    return fresh_folder(spark, "landed")


@pytest.mark.parametrize(("slice_rows", "shuffles"), [(1000, 1), (7, 1), (1, 2)])
def test_dates_are_cleaned_and_gathered_in_one_shuffle(spark, slice_rows, shuffles):
    """Only a date with more copies than a slice has rows needs another shuffle."""
    tagged = feed.validate.tagged_orders(rows_of(spark, FIRST + LATE + REJECTS))
    audits = feed.audit_ops.audit_by_date(tagged).where("date = '2026-07-01'").collect()
    clean = daily.clean_audited_dates(tagged, audits, slice_rows)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"(?<!Broadcast)Exchange ", plan)) == shuffles
    want = daily.dedup.keep_one_per_order(feed.validate.valid_rows(tagged)).where("date = '2026-07-01'")
    assert_same(spark_rows(clean), spark_rows(want))


def test_cleaned_dates_are_divided_by_size(spark):
    """More slices than the session has shuffle partitions get partitions of their own."""
    tagged = feed.validate.tagged_orders(rows_of(spark, [order(f"a{i}", 1 + i % 2) for i in range(800)]))
    clean = daily.clean_audited_dates(tagged, feed.audit_ops.audit_by_date(tagged).collect(), slice_rows=10)
    sizes = [row["count"] for row in clean.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 800
    assert max(sizes) < 800 / 8
