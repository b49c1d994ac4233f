"""Every report with expected-result SQL gives the same rows as the SQL run in DuckDB."""

import pytest

from ledgerline.plans import (
    feed, landing_reports, products, sample_reports, trends, warehouse_reports,
)
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_dir, data_root

CASES = [
    (feed.typed_order_rows, feed.TYPED_ORDER_ROWS_SQL),
    (feed.tag_reject_reasons, feed.TAG_REJECT_REASONS_SQL),
    (feed.valid_order_rows, feed.VALID_ORDER_ROWS_SQL),
    (feed.rejected_order_rows, feed.REJECTED_ORDER_ROWS_SQL),
    (feed.dedup_valid_orders, feed.DEDUP_VALID_ORDERS_SQL),
    (feed.order_audit_by_date, feed.ORDER_AUDIT_BY_DATE_SQL),
    (feed.reject_rate_gate, feed.REJECT_RATE_GATE_SQL),
    (feed.reject_reason_breakdown, feed.REJECT_REASON_BREAKDOWN_SQL),
    (feed.off_date_order_rows, feed.OFF_DATE_ORDER_ROWS_SQL),
    (feed.cross_date_order_ids, feed.CROSS_DATE_ORDER_IDS_SQL),
    (feed.repeated_order_ids, feed.REPEATED_ORDER_IDS_SQL),
    (feed.customer_order_activity, feed.CUSTOMER_ORDER_ACTIVITY_SQL),
    (feed.revenue_by_product_raw, feed.REVENUE_BY_PRODUCT_RAW_SQL),
    (feed.clean_revenue_by_product, feed.CLEAN_REVENUE_BY_PRODUCT_SQL),
    (feed.feed_vs_staged_revenue, feed.FEED_VS_STAGED_REVENUE_SQL),
    (warehouse_reports.stage_sales, warehouse_reports.STAGE_SALES_SQL),
    (warehouse_reports.daily_store_sales, warehouse_reports.DAILY_STORE_SALES_SQL),
    (warehouse_reports.weekly_store_sales, warehouse_reports.WEEKLY_STORE_SALES_SQL),
    (warehouse_reports.product_daily_sales, warehouse_reports.PRODUCT_DAILY_SALES_SQL),
    (warehouse_reports.store_sales_rollup, warehouse_reports.STORE_SALES_ROLLUP_SQL),
    (warehouse_reports.top_products_by_units, warehouse_reports.TOP_PRODUCTS_BY_UNITS_SQL),
    (warehouse_reports.mart_preview, warehouse_reports.MART_PREVIEW_SQL),
    (warehouse_reports.negative_revenue_rows, warehouse_reports.NEGATIVE_REVENUE_ROWS_SQL),
    (warehouse_reports.mart_checks, warehouse_reports.MART_CHECKS_SQL),
    (warehouse_reports.source_freshness, warehouse_reports.SOURCE_FRESHNESS_SQL),
    (warehouse_reports.sales_rows_on_date, warehouse_reports.SALES_ROWS_ON_DATE_SQL),
    (warehouse_reports.warehouse_rerun_copies, warehouse_reports.WAREHOUSE_RERUN_COPIES_SQL),
    (warehouse_reports.warehouse_load_batches, warehouse_reports.WAREHOUSE_LOAD_BATCHES_SQL),
    (sample_reports.sample_daily_store_sales, sample_reports.SAMPLE_DAILY_STORE_SALES_SQL),
    (sample_reports.sample_hourly_sales, sample_reports.SAMPLE_HOURLY_SALES_SQL),
    (sample_reports.sample_line_amount_check, sample_reports.SAMPLE_LINE_AMOUNT_CHECK_SQL),
    (sample_reports.sample_order_summary, sample_reports.SAMPLE_ORDER_SUMMARY_SQL),
    (sample_reports.sample_store_share_by_week, sample_reports.SAMPLE_STORE_SHARE_BY_WEEK_SQL),
    (landing_reports.late_file_landings, landing_reports.LATE_FILE_LANDINGS_SQL),
    (landing_reports.missing_input_dates, landing_reports.MISSING_INPUT_DATES_SQL),
    (landing_reports.rewritten_files, landing_reports.REWRITTEN_FILES_SQL),
    (landing_reports.order_rows_by_file, landing_reports.ORDER_ROWS_BY_FILE_SQL),
    (landing_reports.empty_input_gate, landing_reports.EMPTY_INPUT_GATE_SQL),
    (feed.rejects_by_file, feed.REJECTS_BY_FILE_SQL),
    (landing_reports.order_landing_latency, landing_reports.ORDER_LANDING_LATENCY_SQL),
    (warehouse_reports.store_daily_revenue_change, warehouse_reports.STORE_DAILY_REVENUE_CHANGE_SQL),
    (feed.rejects_by_product, feed.REJECTS_BY_PRODUCT_SQL),
    (feed.orders_lost_to_rejects, feed.ORDERS_LOST_TO_REJECTS_SQL),
    (feed.customer_weekly_retention, feed.CUSTOMER_WEEKLY_RETENTION_SQL),
    (landing_reports.nightly_run_replay, landing_reports.NIGHTLY_RUN_REPLAY_SQL),
    (products.load_product_dimension, products.PRODUCT_DIMENSION_SQL),
    (products.products_bought_by_same_customers, products.PRODUCTS_BOUGHT_BY_SAME_CUSTOMERS_SQL),
    (trends.order_feed_profile, trends.ORDER_FEED_PROFILE_SQL),
    (trends.rolling_active_customers_by_store, trends.ROLLING_ACTIVE_CUSTOMERS_SQL),
    (trends.reject_rule_shifts_by_date, trends.REJECT_RULE_SHIFTS_SQL),
    (trends.mart_restatements_by_store, trends.MART_RESTATEMENTS_SQL),
]

ORDERED = {warehouse_reports.mart_preview}


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, duck, report, sql):
    actual = spark_rows(report(spark, data_dir("sf0.01")))
    expected = duck_rows(duck, sql)
    assert_same(actual, expected, ordered=report in ORDERED)


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, duck_odd, report, sql):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    actual = spark_rows(report(spark, f"{data_root()}/odd"))
    expected = duck_rows(duck_odd, sql)
    assert_same(actual, expected, ordered=report in ORDERED)


STORE_CASES = [
    (landing_reports.store_code_by_order, landing_reports.STORE_CODE_BY_ORDER_SQL),
    (feed.shape_sales_rows, feed.SHAPE_SALES_ROWS_SQL),
    (feed.orders_feed_daily_store_sales, feed.ORDERS_FEED_DAILY_STORE_SALES_SQL),
]


@pytest.mark.parametrize("report,sql", STORE_CASES, ids=[c[0].__name__ for c in STORE_CASES])
def test_store_dependent_reports_match_expected_sql(spark, duck, report, sql):
    assert_same(spark_rows(report(spark, data_dir("sf0.01"))), duck_rows(duck, sql))
