"""Approximate reports stay within their error bounds; segments and forecasts are well formed."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import estimates
from ledgerline.plans import warehouse_reports
from tests.conftest import data_dir


def test_small_groups_are_counted_exactly(spark):
    # Made-up groups: one small, one large.
    rows = [("small", f"k{i % 40}") for i in range(400)] + [("large", f"k{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r[0]: r[1] for r in estimates.approx_distinct_per_group(df, "g", "v", "n").collect()}
    assert got["small"] == 40
    assert abs(got["large"] - 5000) <= 750


def test_heavy_hitters_with_a_hot_key(spark):
    # Made-up values: one key with a third of the rows, the rest spread thin.
    df = spark.range(600_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 1000).cast("string")).alias("k")
    )
    got = {r[0]: r[1] for r in estimates.heavy_hitters(df, "k", 0.02, share_error=0.01).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 1 / 3) <= 0.01


def test_sampled_revenue_is_repeatable_and_partition_free(spark):
    lines = warehouse_reports.staged(spark, data_dir())
    first = sorted(estimates.sampled_revenue_by_date(lines, 0.05, 11).collect())
    again = sorted(estimates.sampled_revenue_by_date(lines.repartition(7), 0.05, 11).collect())
    assert first == again
    kept = sum(r["sampled_rows"] for r in first)
    eligible = lines.where(F.col("order_date").isNotNull() & F.col("line_amount").isNotNull()).count()
    assert abs(kept / eligible - 0.05) < 0.01


def test_sampled_revenue_is_near_the_exact_one(spark):
    """40,000 lines made up for the test, equal in all but their load."""
    lines = spark.range(40_000).selectExpr(
        "id AS processed_at", "DATE'2026-07-01' AS order_date", "CAST(10 AS DECIMAL(12,2)) AS line_amount"
    )
    row = estimates.sampled_revenue_by_date(lines, 0.05, 3).first()
    assert row["revenue_estimate"] == pytest.approx(400_000, rel=0.1)
    assert row["revenue_estimate"] == pytest.approx(row["sampled_rows"] * 200)
