"""Physical plan checks: no Python row evaluation, pushed date filters, partial aggregation."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import audit, validate
from ledgerline.plans import feed, landing_reports, sample_reports, warehouse_reports
from ledgerline.sources import tables
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    feed.order_audit_by_date,
    feed.customer_order_activity,
    feed.orders_feed_daily_store_sales,
    feed.rejects_by_file,
    warehouse_reports.daily_mart,
    warehouse_reports.store_sales_rollup,
    sample_reports.sample_hourly_sales,
    landing_reports.order_rows_by_file,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_evaluation_and_partial_aggregation(spark, report):
    text = plan(report(spark, data_dir("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "partial_" in text


def test_single_date_read_pushes_the_date_filter(spark):
    rows = tables.order_rows(spark, data_dir("sf0.01"))
    day = rows.where(F.col("folder_date") == F.lit("2026-08-03").cast("date"))
    text = plan(audit.audit_by_date(validate.tagged_orders(day)))
    assert "PushedFilters: [IsNotNull(folder_date), EqualTo(folder_date,2026-08-03)]" in text
    assert "product_name" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_dedup_reduces_before_the_shuffle(spark):
    text = plan(feed.dedup_valid_orders(spark, data_dir("sf0.01")))
    exchange = text.index("Exchange hashpartitioning(date")
    assert "WindowGroupLimit" in text[exchange:]
