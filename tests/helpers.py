"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math


def _plain(v):
    if isinstance(v, dt.datetime) and v.time() == dt.time():
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            v = "nan" if math.isnan(v) else round(v, 3)
        key.append((v is None, str(type(v)), str(v)))
    return tuple(key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9):
    """Same multiset of rows, floats equal within ``rel``, in any order."""
    a = sorted((tuple(_plain(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_plain(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y, rel), f"{x} != {y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
