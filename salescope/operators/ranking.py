"""Ranks, top-k and exact global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.lineage import cut_lineage


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based row number over the whole frame (ties get different numbers).

    One task sorts every row, so use it only on small aggregated frames such
    as one row per category or region.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their rank.

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: every partition
    keeps its own k best and only those meet in the last step.
    """
    best = df.orderBy(*order).limit(k)
    return rank_rows(best, order, name)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group.  The ``rank <= k`` filter lets
    Spark cut each group to k rows before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col(name) <= k)


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Exact 1-based position of every row under a total ``order``, computed
    without funnelling the rows through one task.

    The rows are range-partitioned on the order and sorted inside each
    partition; each row's position is the number of rows in earlier partitions
    plus its offset in its own.  The per-partition counts are one small row
    per partition, broadcast back.  The ordering must be total (end it with a
    unique key) so that every evaluation puts each row in the same place.
    Range bounds are sampled per exchange, so the placement is stored once and
    both the rows and the partition sizes are read from that copy.
    With ``total_name``, every row also gets the total row count, taken from
    the same per-partition sizes.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    pid, local = "__part", "__local"
    placed = cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(local, F.monotonically_increasing_id() - F.shiftleft(F.col(pid).cast("bigint"), 33))
    )
    sizes = placed.groupBy(pid).agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        pid,
        (F.sum("__size").over(Window.orderBy(pid)) - F.col("__size")).alias("__offset"),
        F.sum("__size").over(Window.partitionBy()).alias("__total"),
    )
    # One row per partition, so the broadcast is bounded by the partition count.
    joined = placed.join(F.broadcast(offsets), pid)
    placed_rows = joined.withColumn(name, (F.col("__offset") + F.col(local) + 1).cast("bigint"))
    if total_name:
        placed_rows = placed_rows.withColumn(total_name, F.col("__total").cast("bigint"))
    return placed_rows.drop(pid, local, "__offset", "__total")


def running_total(df: DataFrame, order: Sequence[Column], value: str, before: str, total: str) -> DataFrame:
    """Add ``before``, the sum of ``value`` over all rows that come earlier under
    a total ``order``, and ``total``, its sum over all rows.

    Rows are range-partitioned and summed inside each partition; the sum of the
    partitions before comes from one small row per partition.  The placement
    is stored once, since range bounds are sampled anew at every evaluation.
    """
    part = "__part"
    n = df.sparkSession.sparkContext.defaultParallelism
    placed = cut_lineage(df.repartitionByRange(n, *order).withColumn(part, F.spark_partition_id()))
    sums = placed.groupBy(part).agg(F.sum(value).alias("__sum"))
    offsets = sums.select(
        part,
        (F.sum("__sum").over(Window.orderBy(part)) - F.col("__sum")).alias("__earlier"),
        F.sum("__sum").over(Window.partitionBy()).alias(total),
    )
    within = F.sum(value).over(Window.partitionBy(part).orderBy(*order)) - F.col(value)
    joined = placed.withColumn("__within", within).join(F.broadcast(offsets), part)
    return joined.withColumn(before, F.col("__earlier") + F.col("__within")).drop(part, "__earlier", "__within")
