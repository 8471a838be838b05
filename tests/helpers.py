"""Small helpers for comparing DataFrames in tests."""

from __future__ import annotations

import re


def rows_of(df, order=None):
    """All rows as a sorted list of tuples (None sorts first)."""
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((x is not None, str(x)) for x in r))


def same_rows(a, b) -> bool:
    return list(a.columns) == list(b.columns) and rows_of(a) == rows_of(b)


def shuffles(df) -> int:
    """How often the plan of ``df`` moves rows between tasks by key or range."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan))
