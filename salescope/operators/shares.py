"""Percentages of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def share_of_total(value: Column | str, within: Sequence[str] = ()) -> Column:
    """100 * value / sum(value) over the rows of the same ``within`` group.

    Intended for small, already aggregated frames: with no ``within`` keys the
    window is global and runs in one task.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return F.try_divide(v.cast("double") * F.lit(100.0), F.sum(v).over(w).cast("double"))
