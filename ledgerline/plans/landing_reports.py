"""Reports over order file landings and the run calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.stores import store_code
from ledgerline.operators import landings
from ledgerline.operators import validate
from ledgerline.plans.feed import TAGGED_ORDERS_SQL, VALID_ORDERS_SQL
from ledgerline.plans.store_sql import store_codes_sql
from ledgerline.sources import tables

LATE_FILE_LANDINGS_SQL = """
SELECT f.file_name, f.folder_date, f.landed_at, epoch_us(f.landed_at - c.wait_until) / 3600000000.0 AS hours_late
FROM order_files f JOIN run_calendar c ON c.run_date = f.folder_date
WHERE f.landed_at > c.wait_until
"""

MISSING_INPUT_DATES_SQL = """
SELECT c.run_date, (SELECT min(landed_at) FROM order_files f WHERE f.folder_date = c.run_date) AS first_landed_at
FROM run_calendar c
WHERE NOT EXISTS (SELECT 1 FROM order_files f WHERE f.folder_date = c.run_date AND f.landed_at <= c.wait_until)
"""

REWRITTEN_FILES_SQL = """
SELECT file_name, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT etag) AS contents
FROM order_files GROUP BY file_name HAVING count(*) >= 2
"""

ORDER_ROWS_BY_FILE_SQL = """
SELECT f.file_name, f.folder_date, coalesce(r.n, 0) AS data_rows, f.landings
FROM (SELECT file_name, min(folder_date) AS folder_date, count(*) AS landings FROM order_files GROUP BY file_name) f
LEFT JOIN (SELECT file_name, count(*) AS n FROM order_rows GROUP BY file_name) r ON r.file_name = f.file_name
"""

EMPTY_INPUT_GATE_SQL = """
SELECT c.run_date, coalesce(r.n, 0) AS total, coalesce(r.n, 0) > 0 AS has_input
FROM run_calendar c LEFT JOIN (SELECT folder_date, count(*) AS n FROM order_rows GROUP BY folder_date) r
  ON r.folder_date = c.run_date
"""

FILE_ARRIVALS_SQL = """
SELECT f.folder_date, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       CASE WHEN any_value(c.run_date) IS NULL THEN NULL ELSE min(landed_at) <= any_value(c.wait_until) END AS on_time
FROM order_files f LEFT JOIN run_calendar c ON c.run_date = f.folder_date
GROUP BY f.folder_date
"""


STORE_CODE_BY_ORDER_SQL = store_codes_sql("SELECT order_id FROM order_rows WHERE order_id <> ''")


def late_file_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings after their run stopped waiting for input."""
    return landings.late_file_landings(tables.order_files(spark, data_dir), tables.run_calendar(spark, data_dir))


def missing_input_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dates with no file landed by the time the run stopped waiting."""
    return landings.missing_input_dates(tables.run_calendar(spark, data_dir), tables.order_files(spark, data_dir))


def rewritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names written more than once."""
    return landings.rewritten_files(tables.order_files(spark, data_dir))


def order_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of every landed file, header-only files included."""
    return landings.order_rows_by_file(tables.order_files(spark, data_dir), tables.order_rows(spark, data_dir))


def empty_input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dates and whether they have order rows to process."""
    return landings.empty_input_gate(tables.run_calendar(spark, data_dir), tables.order_rows(spark, data_dir))


def store_code_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store of every distinct non-empty order id."""
    ids = tables.order_rows(spark, data_dir).where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    return ids.select("order_id").distinct().select("order_id", store_code(F.col("order_id")).alias("store_id"))


ORDER_LANDING_LATENCY_SQL = f"""
SELECT v.date, count(*) AS valid_rows, count(h) AS timed_rows, avg(h) AS mean_hours, min(h) AS min_hours,
       max(h) AS max_hours
FROM (
  SELECT date, epoch_us(f.landed - CASE WHEN regexp_full_match(order_ts,
           '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?')
         THEN TRY_CAST(regexp_replace(order_ts, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', '') AS TIMESTAMP) END)
         / 3600000000.0 AS h
  FROM ({VALID_ORDERS_SQL.replace("folder_date AS date", "folder_date AS date, file_name").replace(
      "customer_email, date", "customer_email, date, file_name")}) AS v
  LEFT JOIN (SELECT file_name, min(landed_at) AS landed FROM order_files GROUP BY file_name) AS f
    ON f.file_name = v.file_name
) AS v
GROUP BY v.date
"""


def order_landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from order time to the landing of the carrying file, per folder date."""
    rows = tables.order_rows(spark, data_dir)
    valid = validate.valid_rows(validate.tag_reject_reasons(validate.type_order_cells(rows, keep=("file_name",))))
    return landings.order_landing_latency(valid, tables.order_files(spark, data_dir))


NIGHTLY_RUN_REPLAY_SQL = f"""
WITH landed AS (SELECT file_name, min(landed_at) AS landed FROM order_files GROUP BY file_name),
feed AS (
  SELECT t.*, l.landed FROM ({TAGGED_ORDERS_SQL.replace("folder_date AS date", "folder_date AS date, file_name")}) AS t
  LEFT JOIN landed l ON l.file_name = t.file_name
), starts AS (
  SELECT run_date,
         CASE WHEN EXISTS (SELECT 1 FROM feed WHERE date = run_date AND landed IS NULL) OR first_landed <= due_at THEN due_at
              WHEN first_landed <= wait_until THEN first_landed END AS started_at
  FROM run_calendar LEFT JOIN (SELECT folder_date, min(landed_at) AS first_landed FROM order_files GROUP BY folder_date)
    ON folder_date = run_date
), runs AS (
  SELECT run_date, started_at, count(*) FILTER (WHERE seen) AS total,
         count(DISTINCT order_id) FILTER (WHERE seen AND reject_reason = '') AS clean,
         count(*) FILTER (WHERE seen AND reject_reason <> '') AS rejected,
         count(DISTINCT order_id) FILTER (WHERE reject_reason = '') AS orders
  FROM (SELECT s.*, f.*, started_at IS NOT NULL AND f.date IS NOT NULL AND (landed IS NULL OR landed <= started_at) AS seen
        FROM starts s LEFT JOIN feed f ON f.date = s.run_date)
  GROUP BY run_date, started_at
)
SELECT run_date, started_at, verdict, total, clean, rejected,
       orders - CASE WHEN verdict = 'ok' THEN clean ELSE 0 END AS missed_orders
FROM (SELECT *, CASE WHEN started_at IS NULL THEN 'timed_out' WHEN total = 0 THEN 'no_input'
                     WHEN rejected::DOUBLE / total > 0.05 THEN 'reject_rate' ELSE 'ok' END AS verdict FROM runs)
"""


def nightly_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scheduled run replayed against the landing log: its start, verdict and missed orders."""
    typed = validate.type_order_cells(tables.order_rows(spark, data_dir), keep=("file_name",))
    return landings.nightly_run_replay(
        validate.tag_reject_reasons(typed), tables.order_files(spark, data_dir), tables.run_calendar(spark, data_dir)
    )
