"""The sales table as a series of versions, one for each load of a cleaned folder date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import audit, sales, validate
from ledgerline.plans import feed
from ledgerline.plans.defaults import EXAMPLE_LOAD_TIME
from ledgerline.schemas import REVENUE_TYPE
from ledgerline.sources import tables
from ledgerline.sources.versions import FOLDER_KEYS, VersionedSales
from ledgerline.workspace import fresh_folder

_SALES_SQL = "quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2))"
_DATE_SQL = "CAST(TRY_CAST(regexp_replace(order_ts, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) AS DATE)"

# A row is in a version if it was loaded by then and no later load up to the version was for the row's order date.
SALES_LOAD_VERSIONS_SQL = f"""
WITH loads AS (
  SELECT date AS run_date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS version
  FROM ({feed.REJECT_RATE_GATE_SQL}) AS g WHERE passes
), stored AS (
  SELECT 0 AS since, {_DATE_SQL} AS order_date, {_SALES_SQL} AS amount FROM warehouse_sales
  UNION ALL
  SELECT version, {_DATE_SQL}, {_SALES_SQL} FROM ({feed.DEDUP_VALID_ORDERS_SQL}) AS d JOIN loads ON loads.run_date = d.date
), lives AS (
  SELECT since, coalesce(loads.version, 1000000000) AS until, count(*) AS n, sum(amount) AS revenue
  FROM stored LEFT JOIN loads ON loads.run_date = stored.order_date AND loads.version > stored.since
  GROUP BY ALL
)
SELECT v.version, v.run_date, CAST(coalesce(sum(n) FILTER (WHERE until = v.version AND v.version > 0), 0) AS BIGINT) AS removed_rows,
       CAST(coalesce(sum(n) FILTER (WHERE since = v.version), 0) AS BIGINT) AS added_rows,
       CAST(coalesce(sum(n) FILTER (WHERE until > v.version), 0) AS BIGINT) AS total_rows,
       CAST(sum(revenue) FILTER (WHERE until > v.version) AS DECIMAL(31,2)) AS revenue
FROM (SELECT 0 AS version, NULL AS run_date UNION ALL SELECT version, run_date FROM loads) AS v LEFT JOIN lives ON since <= v.version
GROUP BY v.version, v.run_date
"""


def version_figures(table: VersionedSales) -> DataFrame:
    """For every version: what its load removed and added, and its rows and revenue in total.

    Rows are summed once per folder. Versions then only add up the figures of their folders.
    """
    figures = sales.stage_sales(table.stored(), keep=tuple(FOLDER_KEYS)).groupBy(*FOLDER_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("line_amount").cast(REVENUE_TYPE).alias("revenue")
    )
    listed = table.history().select("version", "loaded_date", "folder.*")
    lives = listed.groupBy(*FOLDER_KEYS).agg(F.min("version").alias("since"))
    held = listed.alias("l").join(
        figures.join(lives, [figures[c].eqNullSafe(lives[c]) for c in FOLDER_KEYS]).select(figures["*"], "since").alias("f"),
        [F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}")) for c in FOLDER_KEYS], "left",
    )
    totals = held.groupBy("version", "loaded_date").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("since") == F.col("version"), F.col("rows"))), F.lit(0)).alias("added_rows"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    )
    before = totals.select((F.col("version") + 1).alias("version"), F.col("total_rows").alias("before"))
    removed = F.coalesce("before", F.lit(0)) + F.col("added_rows") - F.col("total_rows")
    return totals.join(before, "version", "left").select(
        "version", F.col("loaded_date").alias("run_date"), removed.alias("removed_rows"), "added_rows", "total_rows", "revenue"
    )


def load_passing_dates(spark: SparkSession, table: VersionedSales, rows: DataFrame, load_time) -> None:
    """Load every folder date that passes the reject-rate gate, each as a version of its own."""
    gate = audit.reject_rate_gate(audit.audit_by_date(validate.tagged_orders(rows)))
    days = [row["date"] for row in gate.where("passes").select("date").collect()]  # one small row per date
    clean = feed.clean_orders(rows).where(F.col("date").isin(days))
    table.replace_dates(sales.shape_sales(clean, load_time, keep=(F.col("date").alias("run_date"),)), days)


def sales_load_versions(spark: SparkSession, data_dir: str, load_time=EXAMPLE_LOAD_TIME) -> DataFrame:
    """Load every cleaned date onto the warehouse sales and report each version of the table."""
    table = VersionedSales(spark, fresh_folder(spark, "sales-versions"))
    table.start(tables.warehouse_sales(spark, data_dir))
    load_passing_dates(spark, table, tables.order_rows(spark, data_dir), load_time)
    return version_figures(table)
