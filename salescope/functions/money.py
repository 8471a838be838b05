"""Exact money arithmetic.

Sums of doubles depend on the order of addition, so a total would change with
the partition count.  Amounts are therefore multiplied and summed as decimals
and turned into doubles only at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,4)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def net_amount(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """quantity x unit price x (1 - discount), exact to four decimals, unrounded.

    NULL when any factor is NULL.  Quantity is widened to decimal(20,0) so that
    every bigint fits; the product of (20,0), (12,2) and (4,2) is (38,4).
    """
    one = F.lit(1).cast("decimal(1,0)")
    amount = _c(quantity).cast("decimal(20,0)") * _c(unit_price) * (one - _c(discount))
    return amount.cast(AMOUNT_TYPE)


def as_double(col: Column | str) -> Column:
    """Cast an exact value to double, the type results leave the library in."""
    return _c(col).cast("double")
