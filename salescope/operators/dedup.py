"""Keep one version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (put the preferred version first).

    Planned as one shuffle on the keys and a sort inside each partition.  The
    ``row_number() = 1`` filter also lets Spark keep only the first row per
    key inside every map task before the shuffle (a partial group limit), so
    a sale delivered a million times ships at most one copy per task and no
    reducer receives a hot group of copies.  Keys must not be NULL-heavy:
    split NULL keys off before calling this.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__version_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
