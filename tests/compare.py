"""Helpers to compare a DataFrame with expected rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date()
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_norm(x) for x in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, name: str = "") -> None:
    cols = list(expected.columns)
    assert list(actual.columns) == cols, f"{name}: columns {list(actual.columns)} != {cols}"
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"{name}: {sum(a.values())} vs {sum(e.values())} rows; missing {missing}; extra {extra}")


def duck_views(con, base_dir: str, names) -> None:
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{base_dir}/{n}.parquet')")
