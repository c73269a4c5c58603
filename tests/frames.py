"""Comparing result sets: Spark DataFrames, DuckDB results and plain rows.

Rows compare as multisets. Values are normalised first: decimals and floats to
rounded floats, instants to naive UTC, NaN to None, nested values recursively.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pandas as pd


def norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int,)):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        return None if math.isnan(f) else round(f, digits)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        # A calendar date compares equal to the midnight instant pandas may give for it.
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return norm(value.tolist(), digits)
    if hasattr(value, "item"):
        return norm(value.item(), digits)
    return value


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object)
    return Counter(tuple(norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def rows_of_spark(df, columns: list[str] | None = None) -> Counter:
    columns = columns or df.columns
    return Counter(tuple(norm(v) for v in r) for r in df.select(*columns).collect())


def diff(left: Counter, right: Counter, limit: int = 8) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return (
        f"{sum(left.values())} vs {sum(right.values())} rows; "
        f"only left ({sum((left - right).values())}): {only_l}; only right ({sum((right - left).values())}): {only_r}"
    )
