"""The daily order jobs: clean a date, verify it, load it, refresh and test the mart.

``clean_date`` is the cleaning job for one folder date: it types and tags the
date's rows, computes the audit counts in one aggregate, applies the gates
(no input; reject rate above the threshold) before anything is written, then
replaces the date's clean partition with one row per valid order id and the
date's quarantine partition with the rejected rows and their reasons.
``backfill`` does the same for a range of dates in one job with the same
per-date outcome, and ``backfill_to_mart`` also loads them. ``load_date`` replaces the loaded
date's rows in the warehouse sales table (rerun-safe), and ``refresh_mart``
recomputes the mart partitions of the order dates the load touched.

The report functions at the bottom take ``(spark, data_dir)`` and run these
jobs over the input tables in fresh output folders under the session's
checkpoint directory.
"""

import logging
import warnings
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import audit as audit_ops
from ledgerline.operators import dedup, marts, quality, sales, validate
from ledgerline.operators import warehouse as warehouse_ops
from ledgerline.plans import feed as _feed
from ledgerline.plans.defaults import EXAMPLE_LOAD_TIME, EXAMPLE_NOW, EXAMPLE_RUN_DATE
from ledgerline.schemas import MART_COLUMNS, REVENUE_TYPE, TYPED_ORDER_COLUMNS, TYPED_ORDER_SCHEMA
from ledgerline.sources import lake, order_csv, tables, versions, warehouse
from ledgerline.workspace import fresh_folder


QUARANTINE_COLUMNS = validate.ORDER_COLUMNS + [validate.REASON_COLUMN, "date"]
VERIFY_SCHEMA = "date date, clean_rows bigint, ok boolean"
MART_SCHEMA = "order_date date, store_id string, orders bigint, units_sold bigint, revenue decimal(31,2)"


#: About how many valid rows of a date are cleaned and written together.
SLICE_ROWS = 500_000

log = logging.getLogger("ledgerline.daily")


class GateFailure(RuntimeError):
    """A date failed a gate; nothing was written for it."""

    def __init__(self, outcome: "CleanOutcome"):
        super().__init__(f"{outcome.date}: {outcome.verdict} (total={outcome.total}, rejected={outcome.rejected})")
        self.outcome = outcome


@dataclass(frozen=True)
class CleanOutcome:
    date: str
    total: int
    clean: int
    rejected: int
    duplicates_removed: int
    verdict: str


@dataclass(frozen=True)
class OrderLake:
    """Where the cleaning job keeps its outputs."""

    clean_root: str
    quarantine_root: str

    @staticmethod
    def fresh(spark: SparkSession) -> "OrderLake":
        base = fresh_folder(spark, "orders")
        return OrderLake(f"{base}/processed", f"{base}/quarantine")


def _outcome(day: str, row, threshold: float) -> CleanOutcome:
    total, clean, rejected = (row["total"], row["clean"], row["rejected"]) if row else (0, 0, 0)
    if total == 0:
        verdict = audit_ops.VERDICT_NO_INPUT
    elif rejected / total > threshold:
        verdict = audit_ops.VERDICT_REJECT_RATE
    else:
        verdict = audit_ops.VERDICT_OK
    return CleanOutcome(str(day), total, clean, rejected, total - clean - rejected, verdict)


def clean_date(
    spark: SparkSession,
    rows: DataFrame,
    run_date,
    lake_paths: OrderLake,
    threshold: float = audit_ops.DEFAULT_REJECT_THRESHOLD,
) -> CleanOutcome:
    """Clean one folder date of landed order rows; raise GateFailure without writing on a failed gate."""
    day_rows = rows.where(F.col("folder_date") == F.lit(str(run_date)).cast("date"))
    tagged = validate.tagged_orders(day_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = audit_ops.audit_by_date(tagged).collect()
        outcome = _outcome(run_date, counts[0] if counts else None, threshold)
        log.info(
            "clean date=%s total=%d clean=%d rejected=%d duplicates_removed=%d verdict=%s",
            outcome.date, outcome.total, outcome.clean, outcome.rejected, outcome.duplicates_removed, outcome.verdict,
        )
        if outcome.verdict != audit_ops.VERDICT_OK:
            raise GateFailure(outcome)
        clean = dedup.keep_one_per_order(validate.valid_rows(tagged))
        lake.overwrite_date(clean, lake_paths.clean_root, run_date)
        lake.overwrite_date(validate.rejected_rows(tagged).select(*QUARANTINE_COLUMNS), lake_paths.quarantine_root, run_date)
        return outcome
    finally:
        tagged.unpersist()


def clean_audited_dates(tagged: DataFrame, audits: list, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One valid row per order of the audited dates, gathered by date for writing.

    Orders are dealt to slices of their date, so one shuffle both brings the
    copies of an order together and leaves each date in few tasks. Only where a
    date has so many copies that a single order could outgrow a slice are they
    first reduced where they lie, and the remaining rows shuffled again. A range
    with more slices' worth of rows than the session has shuffle partitions gets
    more partitions, so that no task reads a fixed share of it.
    """
    spark = tagged.sparkSession
    valid = validate.valid_rows(tagged)
    copies = {a["date"]: a["total"] - a["clean"] - a["rejected"] for a in audits}
    many = [day for day, count in copies.items() if count > slice_rows]
    few = [a for a in audits if a["date"] not in many]
    slices = [(a["date"], 1 + a["clean"] // slice_rows) for a in few]
    parts = []
    if slices:
        sizes = spark.createDataFrame(slices, "date date, slices long")
        dealt = valid.join(F.broadcast(sizes), "date").withColumn("slice", F.expr("pmod(xxhash64(order_id), slices)"))
        needed = sum(a["total"] - a["rejected"] for a in few) // slice_rows
        number = [needed] if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
        parts.append(dedup.keep_one_per_order(dealt.repartition(*number, "date", "slice"), keys=("date", "slice", "order_id")))
    if many:
        parts.append(dedup.keep_one_per_order(valid.where(F.col("date").isin(many))).hint("rebalance", "date"))
    return reduce(DataFrame.union, parts)


def clean_landed_date(
    spark: SparkSession,
    landed_root: str,
    run_date,
    lake_paths: OrderLake,
    threshold: float = audit_ops.DEFAULT_REJECT_THRESHOLD,
) -> CleanOutcome:
    """Clean one date from its folder of landed order CSV files; other folders are not read.

    A missing folder has no input, like one whose files hold only headers.
    """
    rows = order_csv.read_landed_dates(spark, landed_root, [run_date])
    return clean_date(spark, rows, run_date, lake_paths, threshold)


def clean_landed_dates(
    spark: SparkSession,
    landed_root: str,
    run_dates: list,
    lake_paths: OrderLake,
    threshold: float = audit_ops.DEFAULT_REJECT_THRESHOLD,
) -> list[CleanOutcome]:
    """Clean the given dates again from all files in their folders, in one job that parses each file once.

    Passing dates get the partitions that a daily run writes. A date that now
    fails a gate gets both partitions emptied, as its earlier rows are out of date.
    """
    tagged = validate.tagged_orders(order_csv.read_landed_dates(spark, landed_root, run_dates)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {row["date"]: row for row in audit_ops.audit_by_date(tagged).collect()}  # one row per cleaned date
        outcomes = [_outcome(day, counts.get(day), threshold) for day in run_dates]
        passing = [day for day, outcome in zip(run_dates, outcomes, strict=True) if outcome.verdict == audit_ops.VERDICT_OK]
        failing = [day for day in run_dates if day not in passing]
        rejects = validate.rejected_rows(tagged).select(*QUARANTINE_COLUMNS)
        if passing:
            keep = F.col("date").isin(passing)
            lake.write_dates(clean_audited_dates(tagged, [counts[day] for day in passing]), lake_paths.clean_root)
            lake.overwrite_dates(rejects.where(keep), lake_paths.quarantine_root)
        no_rejects = [day for day in passing if counts[day]["rejected"] == 0]
        lake.empty_dates(rejects, lake_paths.quarantine_root, no_rejects + failing)
        lake.empty_dates(validate.valid_rows(tagged), lake_paths.clean_root, failing)
        return outcomes
    finally:
        tagged.unpersist()


def verify_clean_date(spark: SparkSession, lake_paths: OrderLake, run_date) -> DataFrame:
    """Reread a stored clean partition: one row (date, clean_rows, ok); fails when empty or missing."""
    if not lake.date_exists(spark, lake_paths.clean_root, run_date):
        raise quality.DataTestFailure(f"no clean partition for {run_date}")
    stored = lake.read_date(spark, lake_paths.clean_root, run_date)
    result = stored.agg(F.count(F.lit(1)).alias("clean_rows")).select(
        F.lit(str(run_date)).cast("date").alias("date"), "clean_rows", (F.col("clean_rows") > 0).alias("ok")
    )
    row = result.collect()[0]
    if not row["ok"]:
        raise quality.DataTestFailure(f"clean partition for {run_date} is empty")
    return spark.createDataFrame([row], result.schema)


def backfill(
    spark: SparkSession,
    rows: DataFrame,
    calendar_dates: DataFrame,
    lake_paths: OrderLake,
    threshold: float = audit_ops.DEFAULT_REJECT_THRESHOLD,
) -> DataFrame:
    """Clean every date of ``calendar_dates`` (column ``run_date``) in one job.

    Passing dates get exactly the partitions a daily run writes; failing dates
    are left untouched and reported in the returned verdict rows.
    """
    dates = calendar_dates.select(F.col("run_date").alias("date")).distinct()
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).collect()[0]
    # The range bounds reach the scan as pushed filters (and prune date
    # partitions of a partitioned source); the semi join keeps calendar dates only.
    bounded = rows.where(F.col("folder_date").between(F.lit(span["lo"]), F.lit(span["hi"])))
    in_range = bounded.join(dates.withColumnRenamed("date", "folder_date"), "folder_date", "left_semi")
    # A range can be most of the feed, so nothing is kept: the audit scans the
    # few columns that the rules need, and each write scans the rows again.
    tagged = validate.tagged_orders(in_range)
    counts = audit_ops.audit_by_date(tagged)
    verdicts = dates.join(counts, "date", "left").select(
        "date",
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.col("clean"), F.lit(0)).cast("long").alias("clean"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        audit_ops.verdict(F.col("total"), F.col("rejected"), threshold).alias("verdict"),
    )
    verdict_rows = verdicts.collect()  # one small row per date of the range
    ok = [r for r in verdict_rows if r["verdict"] == audit_ops.VERDICT_OK]
    ok_dates = [r["date"] for r in ok]
    if ok_dates:
        passing = F.col("date").isin(ok_dates)
        lake.write_dates(clean_audited_dates(tagged, ok), lake_paths.clean_root)
        rejected = validate.rejected_rows(tagged).where(passing).select(*QUARANTINE_COLUMNS)
        lake.overwrite_dates(rejected, lake_paths.quarantine_root)
        no_rejects = [r["date"] for r in ok if r["rejected"] == 0]
        lake.empty_dates(rejected, lake_paths.quarantine_root, no_rejects)
    # Failed dates are reported after the passing ones are written.
    for r in verdict_rows:
        if r["verdict"] != audit_ops.VERDICT_OK:
            log.warning(
                "backfill date=%s failed: %s (total=%d, rejected=%d)", r["date"], r["verdict"], r["total"], r["rejected"]
            )
    return spark.createDataFrame(verdict_rows, verdicts.schema)


def load_date(
    spark: SparkSession,
    lake_paths: OrderLake,
    run_date,
    table: str,
    load_time,
    on_mismatch: str = "recreate",
) -> list:
    """Shape a stored clean date and replace that order date's rows in the sales table.

    Returns the order dates whose warehouse rows changed.
    """
    return load_dates(spark, lake_paths, [run_date], table, load_time, on_mismatch)


def load_dates(
    spark: SparkSession,
    lake_paths: OrderLake,
    run_dates: list,
    table: str,
    load_time,
    on_mismatch: str = "recreate",
) -> list:
    """Load several stored clean dates in one job, with the result of loading them one by one in order.

    A date without clean rows fails the load before the table is touched.
    """
    clean = lake.read_dates(spark, lake_paths.clean_root, TYPED_ORDER_SCHEMA).where(
        F.col("date").isin([F.lit(str(day)).cast("date") for day in run_dates])
    )
    found = {str(row[0]) for row in clean.select("date").distinct().collect()}
    missing = sorted({str(day) for day in run_dates} - found)
    if missing or not found:
        raise quality.DataTestFailure(f"no clean rows to load for {', '.join(missing) or 'any date'}")
    if "." in table:
        warehouse.ensure_namespace(spark, table.split(".")[0])
    warehouse.reconcile_sales_schema(spark, table, on_mismatch)
    batch = sales.shape_sales(clean, load_time, keep=(F.col("date").alias(warehouse.RUN_DATE),))
    return warehouse.replace_order_dates(spark, table, batch, run_dates)


def rebuild_mart(spark: SparkSession, sales_table: str, mart_table: str, view: str = "stg_sales") -> DataFrame:
    """Publish staging as a view, rebuild the mart table in full and return it as stored."""
    staged = sales.stage_sales(warehouse.read_sales(spark, sales_table))
    staged.createOrReplaceTempView(view)
    mart = marts.daily_store_sales(spark.table(view))
    mart.write.mode("overwrite").format("parquet").partitionBy("order_date").saveAsTable(mart_table)
    return spark.table(mart_table).select(*MART_COLUMNS)


def due_dates(spark: SparkSession, sales_table: str, mart_table: str, order_dates: list) -> tuple[list, set]:
    """Order dates that the mart must compute, given that ``order_dates`` changed, and its partitions without sales."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {mart_table} ({MART_SCHEMA}) USING parquet PARTITIONED BY (order_date)")
    sold = {(event_date,) for event_date, _ in warehouse.partitions(spark, sales_table)}
    stored = warehouse.partitions(spark, mart_table)
    return [day for (day,) in (sold - stored) | {(day,) for day in order_dates}], stored - sold


def refresh_mart(
    spark: SparkSession, sales_table: str, mart_table: str, order_dates: list, view: str = "stg_sales"
) -> DataFrame:
    """Bring the mart up to date with the sales table, of which ``order_dates`` changed.

    The mart is partitioned by order date like the sales table. The changed
    dates, and dates that the mart does not have yet, are computed and replace
    their partitions; dates without sales are dropped. The mart then equals a
    full rebuild, but a nightly load reads only the few dates it touched.
    Staging is still published over the whole table as a (lazy) view.
    """
    sales.stage_sales(warehouse.read_sales(spark, sales_table)).createOrReplaceTempView(view)
    due, gone = due_dates(spark, sales_table, mart_table, order_dates)
    fresh = marts.daily_store_sales(sales.stage_sales(warehouse.read_sales_on(spark, sales_table, due)))
    warehouse.overwrite_partitions(fresh.select(*spark.table(mart_table).columns), mart_table, "order_date")
    warehouse.drop_partitions(spark, mart_table, gone)
    return spark.table(mart_table).select(*MART_COLUMNS)


def test_mart(spark: SparkSession, view: str, mart: DataFrame) -> list:
    """Run the five data tests; raise after the mart is published when any fails."""
    return quality.raise_on_failed_checks(quality.mart_checks(spark.table(view), mart))


@dataclass(frozen=True)
class Warehouse:
    database: str
    location: str

    @property
    def sales(self) -> str:
        return f"{self.database}.sales"

    @property
    def mart(self) -> str:
        return f"{self.database}.fct_daily_store_sales"

    @staticmethod
    def fresh(spark: SparkSession) -> "Warehouse":
        location = fresh_folder(spark, "warehouse")
        name = "wh_" + location.rsplit("-", 1)[-1][:12]
        warehouse.ensure_namespace(spark, name, location)
        return Warehouse(name, location)


def publish_mart(spark: SparkSession, wh: Warehouse, touched: list) -> DataFrame:
    """Refresh the mart for the order dates that a load touched, then test it as stored.

    Staged rows are tested for every date whose mart rows this run computed, so
    a first run tests all of them; other dates passed on earlier runs. The
    (small) mart is tested in full.
    """
    due, _ = due_dates(spark, wh.sales, wh.mart, touched)
    mart = refresh_mart(spark, wh.sales, wh.mart, due)
    published = sales.stage_sales(warehouse.read_sales_on(spark, wh.sales, due))
    quality.raise_on_failed_checks(quality.mart_checks(published, mart))
    return mart


def backfill_to_mart(
    spark: SparkSession,
    rows: DataFrame,
    calendar_dates: DataFrame,
    lake_paths: OrderLake,
    wh: Warehouse,
    load_time,
    threshold: float = audit_ops.DEFAULT_REJECT_THRESHOLD,
) -> DataFrame:
    """Clean and load a range of dates and refresh the mart, each in one job for the whole range.

    Sales and mart end as after daily runs in date order. Returns the verdict of
    every date; those that failed are not loaded.
    """
    verdicts = backfill(spark, rows, calendar_dates, lake_paths, threshold)
    passed = [row["date"] for row in verdicts.where(F.col("verdict") == audit_ops.VERDICT_OK).collect()]
    if passed:
        touched = load_dates(spark, lake_paths, passed, wh.sales, load_time)
    else:
        warehouse.reconcile_sales_schema(spark, wh.sales)
        touched = []
    publish_mart(spark, wh, touched)
    return verdicts


def nightly_run(
    spark: SparkSession,
    rows: DataFrame,
    run_date,
    lake_paths: OrderLake,
    wh: Warehouse,
    load_time,
    now,
) -> DataFrame:
    """Clean, verify, load, stage, refresh and test the mart for one date.

    Any failure stops the run; a failed data test raises after the mart is
    published. Staged rows are tested on all dates that the run published, the
    mart in full. Freshness is only reported, as a warning.
    """
    clean_date(spark, rows, run_date, lake_paths)
    verify_clean_date(spark, lake_paths, run_date)
    mart = publish_mart(spark, wh, load_date(spark, lake_paths, run_date, wh.sales, load_time))
    freshness = quality.source_freshness(warehouse.read_sales(spark, wh.sales), now).collect()[0]
    if freshness["status"] == quality.STATUS_WARN:
        warnings.warn(f"sales source is stale: newest load {freshness['newest_processed_at']}")
    return mart


# --- Expected-result SQL for the reports below (example date and load time) -----------


_DAY = f"DATE '{EXAMPLE_RUN_DATE}'"
_PASSES = f"EXISTS (SELECT 1 FROM ({_feed.REJECT_RATE_GATE_SQL}) AS g WHERE g.date = {_DAY} AND g.passes)"
_ORDER_COLS = "order_id, order_ts, product_id, product_name, quantity, unit_price, amount, customer_email"

CLEAN_ORDERS_DAY_SQL = f"""
SELECT {_ORDER_COLS}, date FROM ({_feed.DEDUP_VALID_ORDERS_SQL}) AS d WHERE date = {_DAY} AND {_PASSES}
"""

QUARANTINE_ORDERS_DAY_SQL = f"""
SELECT {_ORDER_COLS}, reject_reason, date FROM ({_feed.REJECTED_ORDER_ROWS_SQL}) AS r WHERE date = {_DAY} AND {_PASSES}
"""

VERIFY_CLEAN_PARTITION_SQL = f"""
SELECT {_DAY} AS date, count(*) AS clean_rows, count(*) > 0 AS ok
FROM ({CLEAN_ORDERS_DAY_SQL}) AS c HAVING count(*) > 0
"""

_BATCH_SQL = f"""
SELECT order_id, store_id, product_id, quantity, unit_price, order_ts, processed_at
FROM ({_feed.SALES_BY_RUN_DATE_SQL}) AS b WHERE run_date = {_DAY} AND {_PASSES}
"""

LOAD_SALES_DAY_SQL = f"""
SELECT * FROM warehouse_sales
WHERE NOT ({_PASSES})
   OR CAST(TRY_CAST(regexp_replace(order_ts, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', '') AS TIMESTAMP) AS DATE)
      IS DISTINCT FROM {_DAY}
UNION ALL
{_BATCH_SQL}
"""

NIGHTLY_ORDERS_RUN_SQL = f"""
SELECT order_date, store_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2))) AS DECIMAL(31,2)) AS revenue
FROM (SELECT *, CAST(CAST(regexp_replace(order_ts, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', '') AS TIMESTAMP) AS DATE)
                AS order_date FROM ({LOAD_SALES_DAY_SQL}) AS loaded) AS s
WHERE {_PASSES}
GROUP BY order_date, store_id
"""

BACKFILL_ORDERS_SQL = f"""
SELECT c.run_date AS date, coalesce(a.total, 0) AS total, coalesce(a.clean, 0) AS clean,
       coalesce(a.rejected, 0) AS rejected,
       CASE WHEN coalesce(a.total, 0) = 0 THEN 'no_input'
            WHEN a.rejected::DOUBLE / a.total > 0.05 THEN 'reject_rate' ELSE 'ok' END AS verdict
FROM run_calendar c LEFT JOIN ({_feed.ORDER_AUDIT_BY_DATE_SQL}) AS a ON a.date = c.run_date
"""

_EVENT_DATE_SQL = (
    "CAST(TRY_CAST(regexp_replace(order_ts, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) AS DATE)"
)

BACKFILL_TO_STORE_MART_SQL = f"""
WITH passed AS (SELECT date FROM ({BACKFILL_ORDERS_SQL}) AS v WHERE verdict = 'ok'),
sales AS (
  SELECT order_id, store_id, quantity, unit_price, {_EVENT_DATE_SQL} AS order_date, NULL AS run_date FROM warehouse_sales
  UNION ALL
  SELECT order_id, store_id, quantity, unit_price, {_EVENT_DATE_SQL}, run_date
  FROM ({_feed.SALES_BY_RUN_DATE_SQL}) AS b WHERE run_date IN (SELECT date FROM passed)
)
SELECT order_date, store_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2))) AS DECIMAL(31,2)) AS revenue
FROM sales
WHERE order_date IS NULL OR order_date NOT IN (SELECT date FROM passed) OR run_date >= order_date
GROUP BY order_date, store_id
"""

REPAIR_RERUN_COPIES_SQL = f"""
WITH merged AS (
  SELECT order_id, store_id, {_EVENT_DATE_SQL} AS order_date, quantity, count(*) - 1 AS extra,
         quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS line_amount
  FROM warehouse_sales GROUP BY order_id, store_id, product_id, quantity, unit_price, order_ts
)
SELECT order_date, store_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue, CAST(sum(extra) AS BIGINT) AS removed_rows,
       CAST(coalesce(sum(line_amount * extra), 0) AS DECIMAL(31,2)) AS removed_revenue
FROM merged GROUP BY order_date, store_id
"""

# --- Reports over the input tables -------------------------------------------------


def _empty_like(spark: SparkSession, columns: list[str], sample: DataFrame) -> DataFrame:
    return sample.select(*columns).where(F.lit(False))


def clean_orders_day(spark: SparkSession, data_dir: str, run_date=EXAMPLE_RUN_DATE) -> DataFrame:
    """Clean one folder date into a fresh lake; the stored clean rows, or none when a gate fails."""
    rows = tables.order_rows(spark, data_dir)
    paths = OrderLake.fresh(spark)
    try:
        clean_date(spark, rows, run_date, paths)
    except GateFailure:
        return _empty_like(spark, TYPED_ORDER_COLUMNS, validate.typed_orders(rows))
    return lake.read_date(spark, paths.clean_root, run_date).select(*TYPED_ORDER_COLUMNS)


def quarantine_orders_day(spark: SparkSession, data_dir: str, run_date=EXAMPLE_RUN_DATE) -> DataFrame:
    """Clean one folder date; the stored quarantine rows with reasons, or none when a gate fails."""
    rows = tables.order_rows(spark, data_dir)
    paths = OrderLake.fresh(spark)
    try:
        clean_date(spark, rows, run_date, paths)
    except GateFailure:
        return _empty_like(spark, QUARANTINE_COLUMNS, validate.tagged_orders(rows))
    return lake.read_date(spark, paths.quarantine_root, run_date).select(*QUARANTINE_COLUMNS)


def verify_clean_partition(spark: SparkSession, data_dir: str, run_date=EXAMPLE_RUN_DATE) -> DataFrame:
    """Clean one date, then reread its stored partition; no rows when the date failed a gate."""
    paths = OrderLake.fresh(spark)
    try:
        clean_date(spark, tables.order_rows(spark, data_dir), run_date, paths)
    except GateFailure:
        return spark.createDataFrame([], VERIFY_SCHEMA)
    return verify_clean_date(spark, paths, run_date)


def _warehouse_from_table(spark: SparkSession, data_dir: str) -> Warehouse:
    """A fresh warehouse whose sales table holds the given warehouse sales rows."""
    wh = Warehouse.fresh(spark)
    warehouse.reconcile_sales_schema(spark, wh.sales)
    warehouse.load_sales_rows(spark, wh.sales, tables.warehouse_sales(spark, data_dir))
    return wh


def load_sales_day(
    spark: SparkSession, data_dir: str, run_date=EXAMPLE_RUN_DATE, load_time=EXAMPLE_LOAD_TIME
) -> DataFrame:
    """Clean one date and replace its rows in the sales table in one step; the table after the load.

    When the date fails a gate there are no clean rows, the load is refused and
    the table is returned unchanged.
    """
    paths = OrderLake.fresh(spark)
    table = versions.VersionedSales(spark, fresh_folder(spark, "sales-versions"))
    table.start(tables.warehouse_sales(spark, data_dir))
    try:
        clean_date(spark, tables.order_rows(spark, data_dir), run_date, paths)
    except GateFailure:
        return table.read()
    clean = lake.read_date(spark, paths.clean_root, run_date)
    table.replace_dates(sales.shape_sales(clean, load_time, keep=(F.col("date").alias(warehouse.RUN_DATE),)), [run_date])
    return table.read()


def nightly_orders_run(
    spark: SparkSession,
    data_dir: str,
    run_date=EXAMPLE_RUN_DATE,
    load_time=EXAMPLE_LOAD_TIME,
    now=EXAMPLE_NOW,
) -> DataFrame:
    """One date end to end; the rebuilt daily store mart, or no rows when a step failed."""
    paths = OrderLake.fresh(spark)
    wh = _warehouse_from_table(spark, data_dir)
    try:
        return nightly_run(spark, tables.order_rows(spark, data_dir), run_date, paths, wh, load_time, now)
    except (GateFailure, quality.DataTestFailure):
        return spark.createDataFrame([], MART_SCHEMA)


def _run_dates(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    calendar = tables.run_calendar(spark, data_dir)
    if start is not None:
        calendar = calendar.where(F.col("run_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        calendar = calendar.where(F.col("run_date") <= F.lit(str(end)).cast("date"))
    return calendar


def backfill_orders(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Reprocess a range of run dates (default: the whole calendar) in one job."""
    paths = OrderLake.fresh(spark)
    return backfill(spark, tables.order_rows(spark, data_dir), _run_dates(spark, data_dir, start, end), paths)


def backfill_to_store_mart(
    spark: SparkSession, data_dir: str, start=None, end=None, load_time=EXAMPLE_LOAD_TIME
) -> DataFrame:
    """Clean, load and publish a range of run dates (default: the whole calendar); the stored mart.

    Dates that fail a gate keep their earlier sales. Failed data tests are
    logged, since the mart is published by then.
    """
    wh = _warehouse_from_table(spark, data_dir)
    calendar = _run_dates(spark, data_dir, start, end)
    try:
        backfill_to_mart(spark, tables.order_rows(spark, data_dir), calendar, OrderLake.fresh(spark), wh, load_time)
    except quality.DataTestFailure as failure:
        log.warning("backfill published a mart that fails its tests: %s", failure)
    return spark.table(wh.mart).select(*MART_COLUMNS)


def repair_rerun_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the newest copy of every sale that reruns multiplied; the rebuilt mart and what each figure loses."""
    wh = _warehouse_from_table(spark, data_dir)
    folder = fresh_folder(spark, "merged-sales")
    warehouse_ops.merge_rerun_copies(spark.table(wh.sales)).write.parquet(folder)
    merged = spark.read.parquet(folder)
    warehouse.replace_sales(spark, wh.sales, merged)
    mart = rebuild_mart(spark, wh.sales, wh.mart)
    removed = warehouse_ops.overstated_sales(merged)
    same = mart["order_date"].eqNullSafe(removed["order_date"]) & mart["store_id"].eqNullSafe(removed["store_id"])
    return mart.join(removed, same, "left").select(
        *[mart[c] for c in MART_COLUMNS],
        F.coalesce("removed_rows", F.lit(0)).alias("removed_rows"),
        F.coalesce("removed_revenue", F.lit(0)).cast(REVENUE_TYPE).alias("removed_revenue"),
    )
