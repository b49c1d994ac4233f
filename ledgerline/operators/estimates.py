"""Approximate aggregates for large inputs.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose state per
  group is a fixed-size register array merged map-side, so no group's values
  are ever gathered. Counts that must be exact for small groups use a theta sketch.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary) with a rank
  error of ``1/accuracy`` of the group size.
* Heavy hitters come from a frequent-items sketch (``approx_top_k``) of bounded
  size, merged map-side, next to the row count in the same aggregate.
* A seeded Bernoulli sample decides per row from a hash of the row, so reruns
  and any partitioning keep the same rows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import REVENUE_TYPE

HASH_SPACE = 1 << 53


def approx_distinct_per_group(rows: DataFrame, group: str, value: str, name: str, log_size: int = 12) -> DataFrame:
    """Estimated distinct ``value`` per ``group``, from one sketch per group.

    A theta sketch of ``2 ** log_size`` entries is exact until it is full, so small groups are exact, and
    larger ones have a standard error of about ``2 ** (-log_size / 2)``.
    """
    count = F.theta_sketch_estimate(F.theta_sketch_agg(value, log_size))
    return rows.groupBy(group).agg(F.coalesce(count, F.lit(0)).cast("long").alias(name))


def approx_orders_units_revenue(staged: DataFrame, keys: list[str], rsd: float = 0.02) -> DataFrame:
    """Per group: estimated distinct orders with exact units and revenue, in one aggregate."""
    return staged.groupBy(*keys).agg(
        F.approx_count_distinct("order_id", rsd).alias("orders"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum("line_amount").cast(REVENUE_TYPE).alias("revenue"),
    )


def approx_quantiles(
    rows: DataFrame, group: str, value: Column, quantiles: dict[str, float], accuracy: int = 1000
) -> DataFrame:
    """Per group: its exact size and values at the given quantiles (rank error n/accuracy)."""
    levels = list(quantiles.values())
    summary = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(value, levels, accuracy).alias("_q"),
    )
    picks = [F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]
    return summary.select(group, "lines", *picks)


def heavy_hitters(
    rows: DataFrame,
    column: str,
    min_share: float,
    share_error: float = 0.002,
    max_tracked: int = 10000,
) -> DataFrame:
    """Values holding at least ``min_share`` of the non-NULL rows, with estimated shares.

    One aggregate builds a frequent-items sketch (``approx_top_k``), which is
    merged across partitions like any partial aggregate and tracks at most
    ``max_tracked`` items, next to the count of non-NULL rows. Count errors are
    a small fraction of the total (about 3.5 / ``max_tracked``), well inside
    ``share_error``. Values are reported from ``min_share - share_error / 2``
    upward so that no value at ``min_share`` is missed.
    """
    floor = min_share - share_error / 2
    k = int(math.ceil(1.0 / floor)) + 1
    summary = rows.agg(
        F.count(F.col(column)).alias("_total"),
        F.expr(f"approx_top_k({column}, {k}, {max_tracked})").alias("_top"),
    )
    items = summary.select("_total", F.explode("_top").alias("_item"))
    shares = items.select(
        F.col("_item.item").alias(column),
        (F.col("_item.count") / F.col("_total").cast("double")).alias("share"),
    )
    return shares.where(F.col(column).isNotNull() & (F.col("share") >= F.lit(floor)))


def row_sample(rows: DataFrame, fraction: float, seed: int, columns: list[str]) -> DataFrame:
    """Rows kept with probability ``fraction``, decided by a seeded hash of the row."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(HASH_SPACE)) / F.lit(float(HASH_SPACE))
    return rows.where(u < F.lit(fraction))


def sampled_revenue_by_date(staged: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Per order date: kept rows and the revenue estimate (kept line amounts / fraction)."""
    eligible = staged.where(F.col("order_date").isNotNull() & F.col("line_amount").isNotNull())
    kept = row_sample(eligible, fraction, seed, list(staged.columns))
    return kept.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.sum("line_amount").cast("double") / F.lit(fraction)).alias("revenue_estimate"),
    )
