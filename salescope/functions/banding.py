"""Threshold banding: the first matching bound wins, else a default label."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """A tier: values at or above ``bound`` (strictly above when
    ``inclusive`` is False) get ``label``."""

    label: str
    bound: Decimal | int | float
    inclusive: bool = True


def band(value: Column | str, bands: Sequence[Band], default: str) -> Column:
    """Fold the bands, highest first, into one CASE expression.

    Bounds are compared as exact decimals when the value is a decimal, so a
    value exactly on a bound takes the higher tier.  NULL falls to ``default``.
    """
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for b in bands:
        bound = F.lit(Decimal(str(b.bound)))
        cond = (v >= bound) if b.inclusive else (v > bound)
        expr = F.when(cond, F.lit(b.label)) if expr is None else expr.when(cond, F.lit(b.label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
