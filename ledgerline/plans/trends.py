"""Reports over the history of the order feed and the store mart: column profiles, active customers, lasting rises
in broken rules, and how far published figures moved.

The ``*_SQL`` constants state the same results in plain SQL over the input tables; the tests compare them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.cells import DECIMAL_NUMBER, NAN_TEXT, NEGATIVE_INF_TEXT, POSITIVE_INF_TEXT, WHOLE_NUMBER
from ledgerline.functions.stores import store_code
from ledgerline.operators import sales, validate
from ledgerline.operators.feed import customer_key
from ledgerline.plans import feed, landing_reports, warehouse_reports
from ledgerline.schemas import ORDER_COLUMNS, REVENUE_TYPE
from ledgerline.sources import tables

# --- Column profile ---------------------------------------------------------------------

CELL_KINDS = ["ints", "longs", "doubles", "timestamps", "texts"]
TIMESTAMP_CELL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def cell_kind(cell: Column) -> Column:
    """The narrowest kind of value that a non-empty cell holds."""
    whole = cell.rlike(WHOLE_NUMBER)
    number = cell.rlike(DECIMAL_NUMBER) | cell.isin(NAN_TEXT, POSITIVE_INF_TEXT, NEGATIVE_INF_TEXT)
    time = cell.rlike(TIMESTAMP_CELL) & F.left(cell, F.lit(19)).try_cast("timestamp_ntz").isNotNull()
    return (
        F.when(whole & cell.try_cast("int").isNotNull(), "ints")
        .when(whole & cell.try_cast("long").isNotNull(), "longs")
        .when(number, "doubles").when(time, "timestamps").otherwise("texts")
    )


def column_profile(rows: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """Per column: how many cells fit each type, the narrowest type for all, and the different values.

    Equal cells are counted before they are typed, so each value is looked at once and a common one moves as one row.
    """
    cells = rows.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in columns))).alias("c"))
    counted = cells.select("c.column_name", F.nullif("c.cell", F.lit("")).alias("cell")).groupBy("column_name", "cell").agg(F.count("*").alias("n"))
    typed = counted.withColumn("kind", F.when(F.col("cell").isNull(), "empty").otherwise(cell_kind(F.col("cell"))))
    of_kind = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind)
    profile = typed.groupBy("column_name").agg(*map(of_kind, ["empty", *CELL_KINDS]), F.count("cell").alias("distinct_values"))
    numbers = F.col("ints") + F.col("longs") + F.col("doubles")
    mixed = (F.col("texts") > 0) | (F.col("distinct_values") == 0) | ((numbers > 0) & (F.col("timestamps") > 0))
    narrowest = (
        F.when(mixed, "string").when(F.col("timestamps") > 0, "timestamp").when(F.col("doubles") > 0, "double")
        .when(F.col("longs") > 0, "bigint").otherwise("int")
    )
    return profile.select("column_name", "empty", *CELL_KINDS, narrowest.alias("narrowest_type"), "distinct_values")


_KIND_SQL = r"""CASE WHEN cell IS NULL THEN 'empty'
  WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL THEN 'ints'
  WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL THEN 'longs'
  WHEN regexp_full_match(cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR cell IN ('NaN', 'Inf', '-Inf') THEN 'doubles'
  WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
       AND TRY_CAST(left(cell, 19) AS TIMESTAMP) IS NOT NULL THEN 'timestamps'
  ELSE 'texts' END"""

ORDER_FEED_PROFILE_SQL = f"""
SELECT column_name, empty, ints, longs, doubles, timestamps, texts,
       CASE WHEN texts > 0 OR distinct_values = 0 OR (ints + longs + doubles > 0 AND timestamps > 0) THEN 'string'
            WHEN timestamps > 0 THEN 'timestamp' WHEN doubles > 0 THEN 'double' WHEN longs > 0 THEN 'bigint' ELSE 'int' END AS narrowest_type,
       distinct_values
FROM (
  SELECT column_name, {", ".join(f"count(*) FILTER (WHERE kind = '{k}') AS {k}" for k in ["empty", *CELL_KINDS])},
         count(DISTINCT cell) AS distinct_values
  FROM (SELECT column_name, cell, {_KIND_SQL} AS kind FROM (
    {" UNION ALL ".join(f"SELECT '{c}' AS column_name, nullif({c}, '') AS cell FROM order_rows" for c in ORDER_COLUMNS)}) AS c) AS k
  GROUP BY column_name
) AS profile
"""


def order_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What type each column of the landed order files could have, and how many cells stand against a narrower one."""
    return column_profile(tables.order_rows(spark, data_dir))


# --- Active customers -----------------------------------------------------------------------

ALL_STORES = "ALL"


def rolling_active_customers(valid: DataFrame, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per day and store, and for all stores: different customers with an order in the days up to this one.

    An order makes its customer active from its day until the window has passed or the next order takes over. These
    spans never overlap, so counts are running sums of their starts and ends: exact, and without a row per active day.
    """
    keyed = valid.where("customer_email IS NOT NULL").select(
        "date", customer_key(F.col("customer_email")).alias("customer"), F.explode(F.array(store_code(F.col("order_id")), F.lit(ALL_STORES))).alias("store_id")
    )
    visits = keyed.distinct().withColumn("next", F.lead("date").over(Window.partitionBy("store_id", "customer").orderBy("date")))
    change = lambda day, w, by: F.struct(day.alias("date"), *(F.lit(by if w in (v, None) else 0).alias(f"active_{v}") for v in windows))
    ends = [change(F.least(F.date_add("date", w), "next"), w, -1) for w in windows]
    changes = visits.select("store_id", F.explode(F.array(change(F.col("date"), None, 1), *ends)).alias("c")).select("store_id", "c.*")
    stores = visits.groupBy("store_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))  # a few rows
    everywhere = Window.partitionBy(F.lit(0))
    days = F.sequence(F.min("first").over(everywhere), F.max("last").over(everywhere))
    grid = stores.select("store_id", days.alias("days")).select("store_id", F.explode("days").alias("date"))
    counts = [f"active_{w}" for w in windows]
    daily = grid.join(changes.groupBy("date", "store_id").agg(*(F.sum(c).alias(c) for c in counts)), ["date", "store_id"], "left")
    so_far = Window.partitionBy("store_id").orderBy("date")
    return daily.select("date", "store_id", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in counts))


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH visits AS MATERIALIZED (
  SELECT DISTINCT date, lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS customer, s.store_id
  FROM ({feed.VALID_ORDERS_SQL}) AS v JOIN ({landing_reports.STORE_CODE_BY_ORDER_SQL}) AS s USING (order_id)
  WHERE customer_email IS NOT NULL
), both_levels AS (SELECT * FROM visits UNION ALL SELECT date, customer, 'ALL' FROM visits),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM visits),
grid AS (SELECT days.date, store_id FROM days, (SELECT DISTINCT store_id FROM both_levels) AS stores)
SELECT g.date, g.store_id, count(DISTINCT customer) FILTER (WHERE v.date > g.date - 7) AS active_7, count(DISTINCT customer) AS active_28
FROM grid g LEFT JOIN both_levels v ON v.store_id = g.store_id AND v.date <= g.date AND v.date > g.date - 28
GROUP BY g.date, g.store_id
"""


def rolling_active_customers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in the last 7 and 28 days, for every day, per store and overall."""
    return rolling_active_customers(feed.valid_order_rows(spark, data_dir))


# --- Lasting rises in broken rules ------------------------------------------------------------

BASELINE_DATES = 14
SLACK = 0.5
ALARM_ABOVE = 5.0


def reject_rule_shifts(tagged: DataFrame) -> DataFrame:
    """Cumulative sums of how far each rule's daily reject rate lies above its rate on the first dates.

    A small rise adds up day by day until it raises an alarm, while chance cancels out. The recursion runs over one
    row per date, after all order rows are counted.
    """
    broken = F.split(validate.REASON_COLUMN, validate.REASON_SEPARATOR)
    count = lambda label: F.sum(F.array_contains(broken, label).cast("long"))
    by_date = tagged.groupBy("date").agg(F.count("*").alias("total"), F.array(*map(count, validate.RULE_LABELS)).alias("counts"))
    per_rule = by_date.select("date", "total", F.posexplode("counts").alias("rule", "broken"))
    history = per_rule.groupBy("rule").agg(F.sort_array(F.collect_list(F.struct("date", "total", "broken"))).alias("days"))
    summed = lambda name: F.aggregate(F.slice("days", 1, BASELINE_DATES), F.lit(0).cast("long"), lambda total, day: total + day[name])
    history = history.withColumn("p", (summed("broken") + 1) / (summed("total") + 2))
    result = "array<struct<date:date,rate:double,score:double,alarm:boolean,since:date>>"

    def step(found: Column, day: Column) -> Column:
        last = F.get(found, F.size(found) - 1)
        carried = F.when(last["alarm"], 0.0).otherwise(F.coalesce(last["score"], F.lit(0.0)))
        rate = day["broken"] / day["total"]
        z = (rate - F.col("p")) / F.sqrt(F.col("p") * (1 - F.col("p")) / day["total"])
        score = F.greatest(F.lit(0.0), carried + z - SLACK)
        since = F.when(score > 0, F.when(carried > 0, last["since"]).otherwise(day["date"]))
        new = F.struct(day["date"].alias("date"), rate.alias("rate"), score.alias("score"), (score > ALARM_ABOVE).alias("alarm"), since.alias("since"))
        return F.concat(found, F.array(new)).cast(result)

    later = F.filter("days", lambda day, i: i >= BASELINE_DATES)
    scored = history.select("rule", F.explode(F.aggregate(later, F.array().cast(result), step)).alias("day"))
    label = F.element_at(F.array(*map(F.lit, validate.RULE_LABELS)), F.col("rule") + 1)
    return scored.select(label.alias("reason"), "day.*")


REJECT_RULE_SHIFTS_SQL = f"""
WITH RECURSIVE counts AS MATERIALIZED (
  SELECT reason, date, count(*) AS total, count(*) FILTER (WHERE contains(reject_reason, reason)) AS broken,
         row_number() OVER (PARTITION BY reason ORDER BY date) AS n
  FROM ({feed.TAGGED_ORDERS_SQL}) AS t, (SELECT unnest({validate.RULE_LABELS}) AS reason) AS rules GROUP BY reason, date
), base AS (SELECT reason, (sum(broken) + 1)::DOUBLE / (sum(total) + 2) AS p FROM counts WHERE n <= {BASELINE_DATES} GROUP BY reason),
days AS MATERIALIZED (
  SELECT reason, n, date, broken::DOUBLE / total AS rate, (broken::DOUBLE / total - p) / sqrt(p * (1 - p) / total) AS z
  FROM counts JOIN base USING (reason) WHERE n > {BASELINE_DATES}
), scores AS (
  SELECT reason, n, date, rate, greatest(0, z - {SLACK}) AS score, CASE WHEN z - {SLACK} > 0 THEN date END AS since
  FROM days WHERE n = {BASELINE_DATES + 1}
  UNION ALL
  SELECT d.reason, d.n, d.date, d.rate, greatest(0, CASE WHEN s.score > {ALARM_ABOVE} THEN 0 ELSE s.score END + z - {SLACK}),
         CASE WHEN CASE WHEN s.score > {ALARM_ABOVE} THEN 0 ELSE s.score END + z - {SLACK} > 0
              THEN CASE WHEN s.score > 0 AND s.score <= {ALARM_ABOVE} THEN s.since ELSE d.date END END
  FROM scores s JOIN days d ON d.reason = s.reason AND d.n = s.n + 1
)
SELECT reason, date, rate, score, score > {ALARM_ABOVE} AS alarm, since FROM scores
"""


def reject_rule_shifts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation rule and date, whether its reject rate has risen for good."""
    return reject_rule_shifts(feed.tag_reject_reasons(spark, data_dir))


# --- Restated mart figures ----------------------------------------------------------------

GROUP = ["order_date", "store_id"]


def mart_restatements(staged: DataFrame) -> DataFrame:
    """How far each mart row moved after the load that first published it; ``staged`` keeps ``processed_at``.

    Each load day only adds its own orders, units and revenue to a group, an order counting on the first day that
    brings it. Running sums of these changes are the marts of all load days, without building any of them.
    """
    lines = staged.withColumn("loaded", F.col("processed_at").cast("date"))
    per_order = lines.groupBy(*GROUP, "order_id", "loaded").agg(F.sum("quantity").alias("units"), F.sum("line_amount").alias("revenue"))
    first = F.row_number().over(Window.partitionBy(*GROUP, "order_id").orderBy("loaded")) == 1
    per_order = per_order.withColumn("new", (first & F.col("order_id").isNotNull()).cast("long"))
    changes = per_order.groupBy(*GROUP, "loaded").agg(F.sum("new").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    days = Window.partitionBy(*GROUP).orderBy("loaded")
    figures = ["orders", "units", "revenue"]
    marts = changes.select(*GROUP, "loaded", *(F.sum(c).over(days).alias(c) for c in figures))
    moved = reduce(Column.__or__, [~F.col(c).eqNullSafe(F.lag(c).over(days)) for c in figures])
    marts = marts.withColumns({"moved": moved & (F.row_number().over(days) > 1)})
    earliest, latest = (lambda c: F.min_by(F.struct(c), "loaded")[c]), (lambda c: F.max_by(F.struct(c), "loaded")[c])
    return marts.groupBy(*GROUP).agg(
        F.min("loaded").alias("first_published"), earliest("orders").alias("first_orders"), earliest("revenue").cast(REVENUE_TYPE).alias("first_revenue"),
        latest("orders").alias("orders"), latest("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.count_if("moved").alias("restatements"), F.max(F.when(F.col("moved"), F.col("loaded"))).alias("last_restated"),
    )


_STAGED_WITH_LOAD = warehouse_reports.STAGE_SALES_SQL.replace("SELECT order_id", "SELECT CAST(processed_at AS DATE) AS loaded, order_id", 1)

MART_RESTATEMENTS_SQL = f"""
WITH staged AS MATERIALIZED ({_STAGED_WITH_LOAD}),
marts AS (
  SELECT day, order_date, store_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units, CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue
  FROM staged JOIN (SELECT DISTINCT loaded AS day FROM staged) AS days ON loaded <= day GROUP BY day, order_date, store_id
), compared AS (
  SELECT *, row_number() OVER w > 1 AND (orders, units, revenue) IS DISTINCT FROM (lag(orders) OVER w, lag(units) OVER w, lag(revenue) OVER w) AS moved
  FROM marts WINDOW w AS (PARTITION BY order_date, store_id ORDER BY day)
)
SELECT order_date, store_id, min(day) AS first_published, first(orders ORDER BY day) AS first_orders, first(revenue ORDER BY day) AS first_revenue,
       last(orders ORDER BY day) AS orders, last(revenue ORDER BY day) AS revenue,
       count(*) FILTER (WHERE moved) AS restatements, max(day) FILTER (WHERE moved) AS last_restated
FROM compared GROUP BY order_date, store_id
"""


def mart_restatements_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest figures of every daily store mart row, and on how many load days they changed."""
    return mart_restatements(sales.stage_sales(tables.warehouse_sales(spark, data_dir), keep=("processed_at",)))
