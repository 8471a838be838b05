"""Aggregate measures in one vocabulary, and a generic grouped summary.

Money measures sum the exact decimal amount and cast to double once, so the
result is the same at any partition count.  A mean is that double divided by
the number of non-NULL amounts; Spark's decimal ``avg`` would round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def transactions() -> Column:
    """Rows in the group."""
    return F.count(F.lit(1)).alias("transactions")


def revenue(amount: Column | str = "total_price", name: str = "revenue") -> Column:
    """Exact sum of the amount as double; NULLs skipped, NULL when all are NULL."""
    return F.sum(_c(amount)).cast("double").alias(name)


def avg_amount(amount: Column | str = "total_price", name: str = "avg_transaction") -> Column:
    """Exact sum divided by the count of non-NULL amounts (NULL when zero)."""
    a = _c(amount)
    return F.try_divide(F.sum(a).cast("double"), F.count(a)).alias(name)


def units_sold(quantity: Column | str = "quantity", name: str = "units_sold") -> Column:
    return F.sum(_c(quantity)).cast("bigint").alias(name)


def distinct_count_with_null(col: Column | str, name: str) -> Column:
    """Exact distinct count where NULL counts as one more value.

    Wrapping the value in a struct keeps the NULL: a struct holding NULL is
    itself not NULL.
    """
    return F.count_distinct(F.struct(_c(col))).alias(name)


def summarize(df: DataFrame, by: Sequence[Column | str], measures: Sequence[Column]) -> DataFrame:
    """Several measures per key: one hash aggregate, partial then final."""
    return df.groupBy(*by).agg(*measures)
