"""Addresses are erased from every store, and only from files that hold one. All orders here are made up for the tests."""

import os

import pytest

from ledgerline.operators import dedup, validate
from ledgerline.plans import daily, erasure
from ledgerline.workspace import fresh_folder
from tests.test_streams import order

GONE = "ann@shop.example"


def bought_by(email: str | None, row: tuple) -> tuple:
    return (*row[:7], email, row[8])


FIRST = [
    bought_by(GONE, order("a, \"quoted\"", 1)),
    bought_by("ANN@shop.example", order("b", 1, quantity="0")),
    bought_by("ann@shop.example ", order("c", 1)),  # its trailing space breaks the email rule
    bought_by("joann@shop.example", order("d", 1)),
    bought_by(None, order("e", 1)),
]
LATER = [bought_by("bo@shop.example", order("f", 1)), order("g", 2), bought_by("", order("h", 2, amount="x"))]


def contents(*roots: str) -> dict[str, bytes]:
    files = (os.path.join(folder, name) for root in roots for folder, _, names in os.walk(root.removeprefix("file:")) for name in names)
    return {path: open(path, "rb").read() for path in files if path.endswith((".csv", ".parquet"))}


def test_stores_that_do_not_exist_have_nothing_to_erase(spark):
    assert erasure.erase_customers(spark, [GONE], fresh_folder(spark, "none"), daily.OrderLake.fresh(spark)).isEmpty()
