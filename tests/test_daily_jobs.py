"""The daily jobs: gates, partition writes, the warehouse load, the nightly run and backfill."""

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import daily, feed, warehouse_reports
from ledgerline.sources import lake, tables
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_dir, duck_for
from tests.murmur import store_for

DAY = daily.EXAMPLE_RUN_DATE
ORDER_COLS = "order_id, order_ts, product_id, product_name, quantity, unit_price, amount, customer_email, date"


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001"), duck_for(data_dir("sf0.001"))


def test_clean_day_writes_dedup_rows(spark, small):
    folder, duck = small
    got = spark_rows(daily.clean_orders_day(spark, folder))
    want = duck_rows(duck, f"SELECT {ORDER_COLS} FROM ({feed.DEDUP_VALID_ORDERS_SQL}) d WHERE date = DATE '{DAY}'")
    assert want and len(got) == len(want)
    assert_same(got, want)


def test_quarantine_day_keeps_repeats(spark, small):
    folder, duck = small
    got = spark_rows(daily.quarantine_orders_day(spark, folder))
    want = duck_rows(
        duck,
        f"SELECT order_id, order_ts, product_id, product_name, quantity, unit_price, amount, customer_email, "
        f"reject_reason, date FROM ({feed.REJECTED_ORDER_ROWS_SQL}) r WHERE date = DATE '{DAY}'",
    )
    assert_same(got, want)


def test_gate_failure_writes_nothing(spark):
    rows = tables.order_rows(spark, data_dir("sf0.01"))
    paths = daily.OrderLake.fresh(spark)
    with pytest.raises(daily.GateFailure) as failure:
        daily.clean_date(spark, rows, DAY, paths)
    assert failure.value.outcome.verdict == "reject_rate"
    assert not lake.date_exists(spark, paths.clean_root, DAY)
    assert not lake.date_exists(spark, paths.quarantine_root, DAY)
    assert daily.clean_orders_day(spark, data_dir("sf0.01")).count() == 0


def test_missing_date_is_no_input(spark, small):
    folder, _ = small
    rows = tables.order_rows(spark, folder)
    with pytest.raises(daily.GateFailure) as failure:
        daily.clean_date(spark, rows, "2030-01-01", daily.OrderLake.fresh(spark))
    assert failure.value.outcome.verdict == "no_input"


def test_rerun_gives_same_ids_and_verify(spark, small):
    folder, _ = small
    rows = tables.order_rows(spark, folder)
    paths = daily.OrderLake.fresh(spark)
    first = daily.clean_date(spark, rows, DAY, paths)
    ids_first = sorted(r[0] for r in lake.read_date(spark, paths.clean_root, DAY).select("order_id").collect())
    second = daily.clean_date(spark, rows, DAY, paths)
    ids_second = sorted(r[0] for r in lake.read_date(spark, paths.clean_root, DAY).select("order_id").collect())
    assert first == second and ids_first == ids_second
    assert first.total == first.clean + first.rejected + first.duplicates_removed
    verified = daily.verify_clean_date(spark, paths, DAY).collect()[0]
    assert verified["clean_rows"] == first.clean and verified["ok"]


def test_load_sales_day_replaces_the_date(spark, small):
    folder, duck = small
    got = daily.load_sales_day(spark, folder)
    rows = got.collect()
    kept = duck_rows(
        duck,
        f"SELECT * FROM warehouse_sales WHERE order_ts IS NULL OR "
        f"CAST(TRY_CAST(regexp_replace(order_ts, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', '') AS TIMESTAMP) AS DATE) "
        f"IS DISTINCT FROM DATE '{DAY}'",
    )
    clean = duck_rows(
        duck,
        f"SELECT order_id, product_id, quantity, unit_price, order_ts FROM ({feed.DEDUP_VALID_ORDERS_SQL}) d "
        f"WHERE date = DATE '{DAY}'",
    )
    load_time = datetime.datetime(2026, 9, 29, 5, 30)
    batch = [(o, store_for(o), p, q, u, t, load_time) for o, p, q, u, t in clean]
    assert_same([tuple(r) for r in rows], kept + batch)


def test_nightly_run_mart_equals_mart_of_loaded_table(spark, small):
    folder, _ = small
    mart = spark_rows(daily.nightly_orders_run(spark, folder))
    loaded = daily.load_sales_day(spark, folder)
    from ledgerline.operators import marts, sales

    want = spark_rows(marts.daily_store_sales(sales.stage_sales(loaded)))
    assert mart and len(mart) == len(want)
    assert_same(mart, want)


def test_nightly_run_returns_nothing_when_gate_fails(spark):
    assert daily.nightly_orders_run(spark, data_dir("sf0.01")).count() == 0


def test_backfill_matches_daily_runs(spark):
    folder = data_dir("sf0.01")
    duck = duck_for(folder)
    calendar = tables.run_calendar(spark, folder)
    paths = daily.OrderLake.fresh(spark)
    verdicts = daily.backfill(spark, tables.order_rows(spark, folder), calendar, paths).collect()
    audit = {r[0]: r for r in duck_rows(duck, feed.ORDER_AUDIT_BY_DATE_SQL)}
    assert len(verdicts) == 90
    ok_dates = []
    for v in verdicts:
        a = audit.get(v["date"])
        total = a[1] if a else 0
        assert v["total"] == total
        if total == 0:
            assert v["verdict"] == "no_input"
        elif a[3] / total > 0.05:
            assert v["verdict"] == "reject_rate"
        else:
            assert v["verdict"] == "ok"
            ok_dates.append(v["date"])
    stored = lake.read_dates(spark, paths.clean_root)
    assert {r[0] for r in stored.select("date").distinct().collect()} == set(ok_dates)
    listed = ", ".join(f"DATE '{d}'" for d in ok_dates)
    want = duck_rows(duck, f"SELECT {ORDER_COLS} FROM ({feed.DEDUP_VALID_ORDERS_SQL}) d WHERE date IN ({listed})")
    got = spark_rows(stored.select(*ORDER_COLS.split(", ")))
    assert_same(got, want)
    one_day = ok_dates[0]
    single = daily.OrderLake.fresh(spark)
    daily.clean_date(spark, tables.order_rows(spark, folder), one_day, single)
    assert_same(
        spark_rows(lake.read_date(spark, single.quarantine_root, one_day)),
        spark_rows(lake.read_dates(spark, paths.quarantine_root).where(F.col("date") == F.lit(one_day))),
    )


def test_daily_store_sales_publishes_checked_mart(spark, duck):
    got = spark_rows(warehouse_reports.daily_store_sales(spark, data_dir("sf0.01")))
    assert_same(got, duck_rows(duck, warehouse_reports.DAILY_STORE_SALES_SQL))


def test_incremental_mart_refresh_equals_full_rebuild(spark, small):
    from ledgerline.operators import marts, sales
    from ledgerline.sources import warehouse as wh_tables

    folder, _ = small
    wh = daily._warehouse_from_table(spark, folder)
    daily.rebuild_mart(spark, wh.sales, wh.mart)
    paths = daily.OrderLake.fresh(spark)
    daily.clean_date(spark, tables.order_rows(spark, folder), DAY, paths)
    touched = daily.load_date(spark, paths, DAY, wh.sales, daily.EXAMPLE_LOAD_TIME)
    assert DAY in touched
    refreshed = spark_rows(daily.refresh_mart(spark, wh.sales, wh.mart, touched))
    full = spark_rows(marts.daily_store_sales(sales.stage_sales(wh_tables.read_sales(spark, wh.sales))))
    assert_same(refreshed, full)


def test_rerunning_a_load_stores_every_row_once(spark, small):
    from ledgerline.sources import warehouse as wh_tables

    folder, _ = small
    wh = daily._warehouse_from_table(spark, folder)
    paths = daily.OrderLake.fresh(spark)
    daily.clean_date(spark, tables.order_rows(spark, folder), DAY, paths)
    daily.load_date(spark, paths, DAY, wh.sales, daily.EXAMPLE_LOAD_TIME)
    once = spark_rows(wh_tables.read_sales(spark, wh.sales))
    daily.load_date(spark, paths, DAY, wh.sales, daily.EXAMPLE_LOAD_TIME)
    twice = spark_rows(wh_tables.read_sales(spark, wh.sales))
    assert_same(twice, once)


def test_off_date_and_undated_rows_are_replaced_on_rerun(spark):
    from ledgerline.sources import warehouse as wh_tables

    wh = daily.Warehouse.fresh(spark)
    wh_tables.reconcile_sales_schema(spark, wh.sales)
    schema = "order_id string, store_id string, product_id string, quantity int, unit_price double, order_ts string"
    # Made-up rows: one already stored on the day, one on another day, one undated.
    stored = spark.createDataFrame(
        [("old-1", "S01", "P1", 1, 1.0, "2026-08-03T10:00:00"), ("old-2", "S02", "P2", 2, 2.0, "2026-08-01T10:00:00"),
         ("old-3", "S03", "P3", 3, 3.0, None)],
        schema,
    ).withColumn("processed_at", F.lit("2026-08-02 05:00:00").cast("timestamp_ntz"))
    wh_tables.load_sales_rows(spark, wh.sales, stored)
    batch = spark.createDataFrame(
        [("new-1", "S01", "P1", 1, 1.0, "2026-08-03T11:00:00"), ("new-2", "S02", "P2", 1, 1.0, "2026-08-02T23:00:00Z"),
         ("new-3", "S03", "P3", 1, 1.0, None)],
        schema,
    ).withColumn("processed_at", F.lit("2026-08-04 05:00:00").cast("timestamp_ntz"))
    for _ in range(2):
        wh_tables.replace_order_date(spark, wh.sales, batch, DAY)
        ids = sorted(r[0] for r in wh_tables.read_sales(spark, wh.sales).select("order_id").collect())
        assert ids == ["new-1", "new-2", "new-3", "old-2", "old-3"]


def test_rerunning_the_nightly_run_gives_the_same_mart(spark, small):
    folder, _ = small
    wh = daily._warehouse_from_table(spark, folder)
    rows = tables.order_rows(spark, folder)
    first = spark_rows(
        daily.nightly_run(spark, rows, DAY, daily.OrderLake.fresh(spark), wh, daily.EXAMPLE_LOAD_TIME, daily.EXAMPLE_NOW)
    )
    second = spark_rows(
        daily.nightly_run(spark, rows, DAY, daily.OrderLake.fresh(spark), wh, daily.EXAMPLE_LOAD_TIME, daily.EXAMPLE_NOW)
    )
    assert_same(second, first)
