"""Loads into existing tables, reruns with changed input, and ranges against single days."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import marts, sales
from ledgerline.plans import daily
from ledgerline.sources import tables, warehouse
from ledgerline.workspace import fresh_folder
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

DAY = daily.EXAMPLE_RUN_DATE


def made_up_sales(spark, rows):
    """Made-up sales rows of (order id, order time)."""
    return spark.createDataFrame(rows, "order_id string, order_ts string").select(
        "order_id", F.lit("S01").alias("store_id"), F.lit("P1").alias("product_id"), F.lit(1).alias("quantity"),
        F.lit(2.5).alias("unit_price"), "order_ts", F.lit("2026-08-04 05:00:00").cast("timestamp_ntz").alias("processed_at"),
    )


def ids(spark, table):
    return sorted(row[0] for row in warehouse.read_sales(spark, table).select("order_id").collect())


def full_mart(spark, wh):
    return spark_rows(marts.daily_store_sales(sales.stage_sales(warehouse.read_sales(spark, wh.sales))))


def test_table_with_only_contract_columns_keeps_its_rows_over_two_loads(spark):
    wh = daily.Warehouse.fresh(spark)
    stored = made_up_sales(spark, [("old", "2026-08-01T10:00:00"), ("gone", f"{DAY}T10:00:00"), ("undated", None)])
    warehouse.replace_table(spark, stored, wh.sales)
    for _ in range(2):
        assert warehouse.reconcile_sales_schema(spark, wh.sales)[1] == "kept"
        warehouse.replace_order_date(spark, wh.sales, made_up_sales(spark, [("new", f"{DAY}T11:00:00")]), DAY)
        assert ids(spark, wh.sales) == ["new", "old", "undated"]


def test_a_users_own_run_date_column_is_a_mismatch(spark):
    wh = daily.Warehouse.fresh(spark)
    warehouse.replace_table(spark, made_up_sales(spark, [("a", None)]).withColumn("run_date", F.lit("x")), wh.sales)
    with pytest.raises(warehouse.SchemaMismatch):
        warehouse.reconcile_sales_schema(spark, wh.sales, on_mismatch="fail")


def test_mart_equals_a_rebuild_after_corrected_input_and_a_recreated_table(spark):
    wh = daily.Warehouse.fresh(spark)
    warehouse.reconcile_sales_schema(spark, wh.sales)
    loads = [[("a", None), ("b", "2026-08-01T09:00:00")], [("a", f"{DAY}T09:00:00"), ("b", f"{DAY}T09:00:00")]]
    for rows in loads:
        touched = warehouse.replace_order_date(spark, wh.sales, made_up_sales(spark, rows), DAY)
        mart = spark_rows(daily.refresh_mart(spark, wh.sales, wh.mart, touched))
        assert_same(mart, full_mart(spark, wh))
    spark.sql(f"DROP TABLE {wh.sales}")
    warehouse.reconcile_sales_schema(spark, wh.sales)
    touched = warehouse.replace_order_date(spark, wh.sales, made_up_sales(spark, [("c", "2026-08-05T08:00:00")]), "2026-08-05")
    mart = spark_rows(daily.refresh_mart(spark, wh.sales, wh.mart, touched))
    assert len(mart) == 1
    assert_same(mart, full_mart(spark, wh))


def test_loading_a_range_equals_loading_its_days_in_order(spark):
    days = ["2026-08-01", "2026-08-02", "2026-08-03"]
    # Each day has orders dated before, on and after it, and one without a date.
    batches = {
        day: made_up_sales(spark, [(f"{day}-{i}", at) for i, at in enumerate([*days, "2026-08-09", None])]) for day in days
    }
    one_by_one, together = daily.Warehouse.fresh(spark), daily.Warehouse.fresh(spark)
    for wh in (one_by_one, together):
        warehouse.reconcile_sales_schema(spark, wh.sales)
        warehouse.load_sales_rows(spark, wh.sales, made_up_sales(spark, [("old", "2026-08-02"), ("older", "2026-07-01")]))
    for day in days:
        warehouse.replace_order_date(spark, one_by_one.sales, batches[day], day)
    first, *rest = [rows.withColumn("run_date", F.lit(day).cast("date")) for day, rows in batches.items()]
    for rows in rest:
        first = first.unionByName(rows)
    warehouse.replace_order_dates(spark, together.sales, first, days)
    assert ids(spark, together.sales) == ids(spark, one_by_one.sales)


def test_backfill_reaches_the_mart(spark):
    folder = data_dir("sf0.001")
    wh, paths = daily.Warehouse.fresh(spark), daily.OrderLake.fresh(spark)
    calendar = tables.run_calendar(spark, folder).where(F.col("run_date").between("2026-08-01", "2026-08-05"))
    verdicts = daily.backfill_to_mart(spark, tables.order_rows(spark, folder), calendar, paths, wh, daily.EXAMPLE_LOAD_TIME)
    assert verdicts.where("verdict = 'ok'").count() > 0
    assert_same(spark_rows(spark.table(wh.mart).select(*daily.MART_COLUMNS)), full_mart(spark, wh))
