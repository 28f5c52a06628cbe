"""Comparing a Spark result with a cross-check result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, float):
            out.append((2, f"{round(v, 2):.2f}"))
        elif isinstance(v, int):
            out.append((2, f"{float(v):.2f}"))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list, expected: list, columns: list[str]) -> None:
    """Rows equal as multisets; floats within a relative 1e-9."""
    left = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if not all(_same(x, y) for x, y in zip(a, b)):
            diffs = {c: (x, y) for c, x, y in zip(columns, a, b) if not _same(x, y)}
            raise AssertionError(f"first differing row: {diffs}\nactual:   {a}\nexpected: {b}")
