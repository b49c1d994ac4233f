"""Versions of the sales table: what readers see while loads run, stop midway, race and are undone.

All sales here are made up for the tests.
"""

import pytest

from ledgerline.plans import sales_versions
from ledgerline.sources import versions
from ledgerline.workspace import fresh_folder
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_dir, data_root, duck_for


COLUMNS = "order_id string, store_id string, product_id string, quantity int, unit_price double, order_ts string, processed_at timestamp_ntz"


def sale(order_id: str, time: str | None, quantity: int | None = 1) -> tuple:
    return (order_id, "S01", "P1", quantity, 2.5, time, None)


def batch(spark, rows: dict):
    table = spark.createDataFrame([(*row, day) for day, some in rows.items() for row in some], f"{COLUMNS}, run_date string")
    return table.withColumn("run_date", table["run_date"].cast("date"))


def ids(rows) -> list:
    return sorted(row["order_id"] for row in rows.collect())


@pytest.fixture
def table(spark):
    table = versions.VersionedSales(spark, fresh_folder(spark, "sales"))
    old = [sale("old1", "2026-07-01T09:00:00"), sale("old2", "2026-07-02T09:00:00"), sale("undated", None)]
    table.start(spark.createDataFrame(old, COLUMNS))
    return table


FIRST = {"2026-07-01": [sale("new1", "2026-07-01T10:00:00"), sale("early", "2026-07-02T00:10:00")]}


def test_every_version_stays_readable(spark, table):
    before = table.read()
    assert table.replace_dates(batch(spark, FIRST), ["2026-07-01"]) == 1
    assert table.replace_dates(batch(spark, {"2026-07-02": [sale("new2", "2026-07-02T10:00:00")]}), ["2026-07-02"]) == 2
    assert ids(before) == ids(table.read(0)) == ["old1", "old2", "undated"]
    assert ids(table.read(1)) == ["early", "new1", "old2", "undated"]
    assert ids(table.read()) == ["new1", "new2", "undated"]
    assert table.restore(0) == 3
    assert ids(table.read()) == ["old1", "old2", "undated"] and ids(table.read(2)) == ["new1", "new2", "undated"]


def test_loading_a_date_again_leaves_its_last_load(spark, table):
    for _ in range(2):
        table.replace_dates(batch(spark, FIRST), ["2026-07-01"])
    assert ids(table.read()) == ["early", "new1", "old2", "undated"]


def test_a_load_that_stops_midway_changes_nothing(spark, table, monkeypatch):
    def stop(*_):
        raise OSError("stopped before the version is published")

    with monkeypatch.context() as broken:
        broken.setattr(versions.VersionedSales, "_publish", stop)
        with pytest.raises(OSError):
            table.replace_dates(batch(spark, FIRST), ["2026-07-01"])
    assert table.latest() == 0 and ids(table.read()) == ["old1", "old2", "undated"]
    table.replace_dates(batch(spark, FIRST), ["2026-07-01"])
    assert ids(table.read()) == ["early", "new1", "old2", "undated"]


def test_of_two_loads_for_one_number_the_later_fails(table):
    table._publish(1, None, None, [])
    with pytest.raises(Exception, match="FileAlreadyExists"):
        table._publish(1, None, None, table.about(0)["folders"])
    assert table.read(1).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_version_figures_match_expected_sql(spark, scale):
    got = spark_rows(sales_versions.sales_load_versions(spark, data_dir(scale)))
    assert_same(got, duck_rows(duck_for(f"{data_root()}/{scale}"), sales_versions.SALES_LOAD_VERSIONS_SQL))
