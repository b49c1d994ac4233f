"""Typing and validation of order rows.

Each rule yields its label or NULL; the labels of the broken rules are joined
with '; ' in a fixed order, so a row breaking none gets '' (never NULL). Valid
and rejected rows are exact complements of the tagged rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cells import double_cell, int_cell, text_cell
from ledgerline.schemas import ORDER_COLUMNS, TYPED_ORDER_COLUMNS

# A customer email must have one '@', a dot after it, and no white space.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

REASON_SEPARATOR = "; "
REASON_COLUMN = "reject_reason"

# Validation rule labels, in the order they appear in a reject reason.
MISSING_ORDER_ID = "missing order_id"
BAD_AMOUNT = "bad amount"
BAD_QUANTITY = "bad quantity"
INVALID_EMAIL = "invalid email"
RULE_LABELS = [MISSING_ORDER_ID, BAD_AMOUNT, BAD_QUANTITY, INVALID_EMAIL]


def rules() -> list[tuple[str, Column]]:
    """(label, broken) pairs. A NULL email passes; NaN and +Inf amounts pass."""
    order_id, amount, quantity, email = (
        F.col("order_id"),
        F.col("amount"),
        F.col("quantity"),
        F.col("customer_email"),
    )
    return [
        (MISSING_ORDER_ID, order_id.isNull()),
        (BAD_AMOUNT, amount.isNull() | (amount <= 0)),
        (BAD_QUANTITY, quantity.isNull() | (quantity <= 0)),
        (INVALID_EMAIL, email.isNotNull() & ~email.rlike(EMAIL_PATTERN)),
    ]


def type_order_cells(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the eight text cells of landed order rows; ``date`` is the folder date.

    ``rows`` has the eight order columns as text and ``folder_date``. Columns
    named in ``keep`` are carried along after ``date``.
    """
    typed = [
        text_cell(F.col("order_id")).alias("order_id"),
        text_cell(F.col("order_ts")).alias("order_ts"),
        text_cell(F.col("product_id")).alias("product_id"),
        text_cell(F.col("product_name")).alias("product_name"),
        int_cell(F.col("quantity")).alias("quantity"),
        double_cell(F.col("unit_price")).alias("unit_price"),
        double_cell(F.col("amount")).alias("amount"),
        text_cell(F.col("customer_email")).alias("customer_email"),
        F.col("folder_date").alias("date"),
    ]
    return rows.select(*typed, *keep)


def reject_reason() -> Column:
    return F.concat_ws(REASON_SEPARATOR, *[F.when(broken, F.lit(label)) for label, broken in rules()])


def tag_reject_reasons(typed: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the broken rules joined with '; ', or ''."""
    return typed.withColumn(REASON_COLUMN, reject_reason())


def valid_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col(REASON_COLUMN) == "").drop(REASON_COLUMN)


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col(REASON_COLUMN) != "")


def typed_orders(rows: DataFrame) -> DataFrame:
    return type_order_cells(rows).select(*TYPED_ORDER_COLUMNS)


def tagged_orders(rows: DataFrame) -> DataFrame:
    return tag_reject_reasons(typed_orders(rows))
