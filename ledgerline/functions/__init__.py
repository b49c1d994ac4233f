"""Column expressions used across the jobs. All are built-in Spark expressions."""

from ledgerline.functions.cells import double_cell, int_cell, text_cell
from ledgerline.functions.money import money, money_from_text_form
from ledgerline.functions.timestamps import (
    hour_start,
    hours_between,
    parse_order_ts,
    parse_order_ts_strict,
    week_start,
)

__all__ = [
    "double_cell",
    "int_cell",
    "text_cell",
    "money",
    "money_from_text_form",
    "hour_start",
    "hours_between",
    "parse_order_ts",
    "parse_order_ts_strict",
    "week_start",
]
