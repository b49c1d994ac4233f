"""Order-insensitive comparison of Spark results with expected-result SQL run in DuckDB."""

import datetime
import decimal
import math

import numpy as np
import pandas as pd


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, (np.floating,)):
        value = float(value)
        if math.isnan(value):
            return "nan"
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, float):
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "nan"
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    if value is pd.NaT:
        return None
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normalized(rows: list[tuple], digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same(actual: list[tuple], expected: list[tuple], digits: int = 9, ordered: bool = False):
    if ordered:
        a = [tuple(_norm(v, digits) for v in row) for row in actual]
        e = [tuple(_norm(v, digits) for v in row) for row in expected]
    else:
        a, e = normalized(actual, digits), normalized(expected, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference: {x} != {y}"
