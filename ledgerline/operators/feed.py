"""Reports over the order feed: timing, repeated ids, customers, revenue and reject rates.

Distinct counts are computed as two grouped aggregates (first per key and
value, then per key) instead of a distinct aggregate, so every shuffle carries
partially aggregated rows and a hot key collapses before it moves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.cells import double_cell, text_cell
from ledgerline.functions.money import money_from_text_form
from ledgerline.functions.timestamps import parse_order_ts, week_start
from ledgerline.operators.validate import REASON_COLUMN, REASON_SEPARATOR, rules, type_order_cells
from ledgerline.schemas import REVENUE_TYPE, TYPED_ORDER_COLUMNS


def off_date_order_rows(rows: DataFrame) -> DataFrame:
    """Per folder date: rows whose order time is on an earlier or later day, or missing."""
    day = parse_order_ts(text_cell(F.col("order_ts"))).cast("date")
    folder = F.col("folder_date")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return rows.groupBy(folder.alias("date")).agg(
        F.count(F.lit(1)).alias("total"),
        count_if(day < folder).alias("earlier"),
        count_if(day > folder).alias("later"),
        count_if(day.isNull()).alias("missing"),
    )


def cross_date_order_ids(rows: DataFrame) -> DataFrame:
    """Non-empty order ids found under two or more folder dates."""
    ids = rows.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    per_date = ids.groupBy("order_id", "folder_date").agg(F.count(F.lit(1)).alias("_rows"))
    per_id = per_date.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("dates"),
        F.min("folder_date").alias("first_date"),
        F.max("folder_date").alias("last_date"),
        F.sum("_rows").alias("rows"),
    )
    return per_id.where(F.col("dates") >= 2)


def repeated_order_ids(valid: DataFrame) -> DataFrame:
    """(date, order_id) pairs with two or more valid rows, and how many distinct versions."""
    versions = valid.groupBy(*TYPED_ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("date", "order_id").agg(
        F.sum("_copies").alias("valid_rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("valid_rows") >= 2).select(
        "date", "order_id", "valid_rows", "versions", (F.col("versions") > 1).alias("conflicting")
    )


def customer_key(email: Column) -> Column:
    """Email with surrounding white space trimmed and lower-cased."""
    return F.lower(F.regexp_replace(email, r"^\s+|\s+\z", ""))


def customer_order_activity(valid: DataFrame) -> DataFrame:
    """Per customer: distinct valid orders, first and last folder date, valid rows."""
    keyed = valid.where(F.col("customer_email").isNotNull()).select(
        customer_key(F.col("customer_email")).alias("customer"), "order_id", "date"
    )
    per_order = keyed.groupBy("customer", "order_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    return per_order.groupBy("customer").agg(
        F.count("order_id").alias("orders"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.sum("_rows").alias("rows"),
    )


def revenue_by_product_raw(rows: DataFrame) -> DataFrame:
    """Sum of amount per exact product name over every raw row, before cleaning."""
    return rows.groupBy(text_cell(F.col("product_name")).alias("product_name")).agg(
        F.sum(double_cell(F.col("amount"))).alias("revenue")
    )


def clean_revenue_by_product(clean: DataFrame) -> DataFrame:
    """Orders, units and reported revenue per product over deduplicated clean orders."""
    return clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("amount").alias("revenue"),
    )


def feed_vs_staged_revenue(clean: DataFrame) -> DataFrame:
    """Per date: the feed's reported amounts against quantity times rounded price.

    Amounts are rounded to cents; NaN or infinite amounts are left out of the
    reported sum and counted as skipped. Lines without a price are left out of
    the computed sum and count as mismatched.
    """
    reported = money_from_text_form(F.col("amount"))
    price = money_from_text_form(F.col("unit_price"))
    computed = F.col("quantity").cast("decimal(10,0)") * price
    skipped = reported.isNull() & F.col("amount").isNotNull()
    mismatched = price.isNull() | (reported.isNotNull() & (reported != computed))
    per_date = clean.groupBy("date").agg(
        F.sum(reported).cast(REVENUE_TYPE).alias("reported"),
        F.sum(computed).cast(REVENUE_TYPE).alias("computed"),
        F.sum(F.when(mismatched, 1).otherwise(0)).cast("long").alias("mismatched_orders"),
        F.sum(F.when(skipped, 1).otherwise(0)).cast("long").alias("skipped"),
    )
    return per_date.select(
        "date",
        "reported",
        "computed",
        (F.col("reported") - F.col("computed")).cast("decimal(32,2)").alias("difference"),
        "mismatched_orders",
        "skipped",
    )


def reject_reason_breakdown(rejected: DataFrame) -> DataFrame:
    """Rejected rows per date and broken rule; a row breaking two rules counts under each."""
    reasons = rejected.select("date", F.explode(F.split(F.col(REASON_COLUMN), REASON_SEPARATOR, -1)).alias("reason"))
    return reasons.groupBy("date", "reason").agg(F.count(F.lit(1)).alias("rows"))


def reject_rate_anomalies(gate: DataFrame, days: int = 7, min_history: int = 3, spread_factor: float = 3.0) -> DataFrame:
    """Dates whose reject rate exceeds the preceding week's mean by ``spread_factor`` deviations.

    The input holds one row per folder date, so the calendar window runs over a
    small table on one task.
    """
    day_number = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    week_before = Window.orderBy(day_number).rangeBetween(-days, -1)
    rate = F.col("reject_rate")
    stats = gate.select(
        "date",
        "reject_rate",
        F.avg(rate).over(week_before).alias("baseline"),
        F.stddev_pop(rate).over(week_before).alias("spread"),
        F.count(rate).over(week_before).alias("_history"),
    )
    flagged = stats.where(
        (F.col("_history") >= min_history)
        & (F.col("spread") > 0)
        & (rate > F.col("baseline") + F.lit(spread_factor) * F.col("spread"))
    )
    return flagged.select("date", "reject_rate", "baseline", "spread")


def rejects_by_file(rows: DataFrame) -> DataFrame:
    """Per landed file: its rows, rejected rows, reject rate and the count of each broken rule.

    Traces a dirty upstream export to the file that carried it. Rules are
    counted from each row's own rule tests, so a row breaking two rules counts
    under both.
    """
    typed = type_order_cells(rows, keep=("file_name",))
    broken = {label: cond for label, cond in rules()}

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    any_broken = None
    for cond in broken.values():
        any_broken = cond if any_broken is None else (any_broken | cond)
    per_file = typed.groupBy("file_name", F.col("date").alias("folder_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(any_broken).alias("rejected"),
        *[count_if(cond).alias(label.replace(" ", "_")) for label, cond in broken.items()],
    )
    return per_file.withColumn("reject_rate", F.col("rejected").cast("double") / F.col("rows").cast("double"))


def rejects_by_product(tagged: DataFrame) -> DataFrame:
    """Per exact product id: its rows, rejected rows and reject rate. Rows without an id are one group."""
    per_product = tagged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col(REASON_COLUMN) != "").alias("rejected")
    )
    return per_product.withColumn("reject_rate", F.col("rejected").cast("double") / F.col("total"))


def orders_lost_to_rejects(typed: DataFrame) -> DataFrame:
    """Order ids without a valid row on any date: their dates, rows and the rules these break, in rule order."""
    broken = rules()
    any_broken = F.greatest(*[condition for _, condition in broken])
    per_order = typed.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rejected_rows"),
        F.array_compact(F.array(*[F.when(F.bool_or(condition), label) for label, condition in broken])).alias("reasons"),
        F.bool_and(any_broken).alias("_lost"),
    )
    return per_order.where("_lost").drop("_lost")


def customer_weekly_retention(valid: DataFrame) -> DataFrame:
    """Customers of each first-order week who order again in every later week, up to the last week of the feed.

    A customer's weeks are one short list, so the feed is shuffled once. The
    window runs over one row per week of the calendar.
    """
    weeks = valid.where(F.col("customer_email").isNotNull()).groupBy(
        customer_key(F.col("customer_email")).alias("customer")
    ).agg(F.collect_set(week_start(F.col("date"))).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    active = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "active"))).alias("by_week"), F.max("week").alias("_last")
    )
    cohorts = cohorts.withColumn("_last", F.max("_last").over(Window.partitionBy()))
    span = F.sequence(F.lit(0), F.floor(F.datediff("_last", "cohort_week") / 7).cast("int"))
    grid = cohorts.select("cohort_week", "by_week", F.explode(span).alias("weeks_later"))
    customers = F.element_at("by_week", F.col("cohort_week"))
    found = F.coalesce(F.element_at("by_week", F.date_add("cohort_week", F.col("weeks_later") * 7)), F.lit(0))
    return grid.select(
        "cohort_week",
        "weeks_later",
        customers.alias("customers"),
        found.alias("active"),
        (found.cast("double") / customers).alias("retention"),
    )
