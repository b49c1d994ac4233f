"""Backfills clean a date again only when its rows really changed. All orders here are made up for the tests."""

from pyspark.sql import functions as F

from ledgerline.plans import changed_dates, daily
from ledgerline.workspace import fresh_folder
from tests.test_streams import order, rows_of

HISTORY = [order(f"{day}-{i}", day) for day in (1, 2, 3) for i in range(5)] + [order("1-0", 1)]


def test_only_changed_dates_are_cleaned(spark):
    paths, base = daily.OrderLake.fresh(spark), fresh_folder(spark, "records")
    seen, cleaned = None, []

    def run(orders: list, parts: int = 1) -> list:
        nonlocal seen
        record = f"{base}/{len(cleaned)}"
        rows = rows_of(spark, orders).repartition(parts)
        cleaned.append(sorted(str(row["date"])[-2:] for row in changed_dates.clean_changed_dates(spark, rows, paths, seen, record).collect()))
        seen = record
        return cleaned[-1]

    assert run(HISTORY) == ["01", "02", "03"]
    assert run(HISTORY[::-1], parts=5) == []
    assert run(HISTORY[:-1]) == ["01"]  # one copy of a repeated row is gone
    assert run([*HISTORY[:-1], order("4-0", 4)]) == ["04"]
    swapped = [row if row[0] != "2-0" else (*row[:3], row[3] + "s", *row[4:]) for row in HISTORY[:-1]]
    assert run([*swapped, order("4-0", 4)]) == ["02"]


def test_null_and_empty_cells_and_moved_text_differ(spark):
    rows = rows_of(spark, [order("a", 1)])
    variants = [rows, rows.withColumn("product_id", F.lit("")), rows.withColumn("product_id", F.lit(None).cast("string"))]
    variants.append(rows.withColumn("product_id", F.lit("P")).withColumn("product_name", F.lit("1Tent")))
    found = {tuple(changed_dates.date_digests(variant).first()) for variant in variants}
    assert len(found) == len(variants)
