"""Carrying the last non-NULL value forward along an ordered sequence per key,
without putting one key's whole sequence in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    chunk: Column,
    values: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Per ``key``, number the rows in ``order`` and replace each of
    ``values`` by the last non-NULL value so far; also give each row the
    ``time_col`` of the next row (NULL for the last).

    Adds ``position`` (1-based), ``next_time`` and overwrites ``values``.

    ``chunk`` must not decrease along ``order`` within a key (a time bucket,
    say).  The scan runs in two levels: within each (key, chunk), then across
    the chunk summaries of a key, which are few per key; so a key with a huge
    sequence is spread over its chunks instead of landing in one task.
    """
    ck = "__chunk"
    rows = df.withColumn(ck, chunk)
    ordering = F.struct(*[F.col(c) for c in order])
    within = Window.partitionBy(key, ck).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        *[c for c in rows.columns if c not in values],
        *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values],
        F.row_number().over(within).alias("__pos"),
        F.lead(time_col).over(within).alias("__next"),
    )
    summary = rows.groupBy(key, ck).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by(F.col(time_col), ordering).alias("__first"),
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), ordering)).alias(f"__last_{v}") for v in values],
    )
    across = Window.partitionBy(key).orderBy(ck)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key,
        ck,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.lead("__first").over(across).alias("__next_chunk"),
        *[F.last(f"__last_{v}", ignorenulls=True).over(before).alias(f"__carried_{v}") for v in values],
    )
    joined = local.join(carried, [key, ck])
    return joined.select(
        *[c for c in df.columns if c not in values],
        *[F.coalesce(F.col(v), F.col(f"__carried_{v}")).alias(v) for v in values],
        (F.col("__offset") + F.col("__pos")).cast("bigint").alias("position"),
        F.coalesce(F.col("__next"), F.col("__next_chunk")).alias("next_time"),
    )
