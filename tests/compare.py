"""Helpers to compare a Spark result with reference rows as multisets."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.value // 1000
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns: list[str] | None = None):
    columns = columns or list(want.columns)
    g, w = rows_of(got, columns), rows_of(want, columns)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
