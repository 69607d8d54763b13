"""Comparison helpers for tests: multiset and ordered equality, exact for decimals, with a tolerance for floats."""

from __future__ import annotations

import math
from decimal import Decimal


def normalise(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in values]


def _sort_key(row):
    return tuple(
        (x is None, isinstance(x, str), round(float(x), 2) if isinstance(x, (float, Decimal)) else str(x))
        if not isinstance(x, int) else (False, False, float(x))
        for x in row
    )


def close(a, b) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, Decimal) and isinstance(b, (Decimal, int)):
        return a == b
    if isinstance(a, (int, float, Decimal)) and isinstance(b, (int, float, Decimal)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a = rows_of(actual)
    b = rows_of(expected)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
