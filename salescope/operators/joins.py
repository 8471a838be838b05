"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most
    ``max_rows`` rows; otherwise return it unchanged for a shuffle join.

    The check is one count, which Parquet answers from file footers when no
    filter is involved.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left", max_rows: int = 2_000_000) -> DataFrame:
    """Join ``fact`` with a lookup table on ``key``.  The lookup side is
    broadcast when a row count proves it small; otherwise hot keys are split
    with ``skew_split_join``."""
    if dim.count() <= max_rows:
        return fact.join(F.broadcast(dim), key, how)
    return skew_split_join(fact, dim, key, how)


def skew_split_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    condition: Column | None = None,
    hot_share: float | None = None,
) -> DataFrame:
    """Join a large ``fact`` to ``dim`` on ``key`` without one hot key
    landing in one task.

    A task's fair share is total rows / shuffle partitions.  A key is hot when
    it holds at least ``hot_share`` of the fact rows (default: the smaller of
    0.1 % and one fair share), so there are at most 1 / ``hot_share`` hot
    keys and their list is safely broadcast.  Each hot key is spread over as
    many salts as it has fair shares of rows, and the dimension rows of that
    key are copied once per salt; so even a key holding a third of all rows
    is cut into tasks of ordinary size.  Other keys use an ordinary shuffle
    join.  Rows with a NULL key never match; they skip the join (kept with
    NULL dimension columns for a left join) instead of piling into the one
    partition NULL hashes to.  ``condition`` may add non-equi terms using the
    column names of both sides.  ``how`` is 'left' or 'inner'.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    spark = fact.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    share = hot_share if hot_share is not None else min(0.001, 1.0 / partitions)
    keyed = fact.where(F.col(key).isNotNull())
    total = fact.select(F.count(F.lit(1))).scalar()
    fair = F.greatest(total / F.lit(partitions), F.lit(1.0))
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    hot = F.broadcast(
        counts.where(F.col("__n") >= total * F.lit(share)).select(
            key, F.greatest(F.ceil(F.col("__n") / fair), F.lit(2)).cast("bigint").alias("__salts")
        )
    )

    salt = "__salt"
    fact_hot = keyed.join(hot, key).withColumn(
        salt, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.col("__salts"))
    ).drop("__salts")
    dim_hot = dim.join(hot, key).withColumn(
        salt, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__salts") - 1))
    ).drop("__salts")
    fact_cold = keyed.join(hot.select(key), key, "left_anti")

    def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        r = right.select([F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
        cond = None
        for k in keys:
            term = F.col(k) == F.col(f"__r_{k}")
            cond = term if cond is None else cond & term
        if condition is not None:
            cond = cond & condition
        return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])

    dim_cols = [c for c in dim.columns if c != key]
    out_cols = list(fact.columns) + dim_cols
    parts = [
        _join(fact_hot, dim_hot, [key, salt]).select(*out_cols),
        _join(fact_cold, dim, [key]).select(*out_cols),
    ]
    if how == "left":
        nulls = fact.where(F.col(key).isNull()).select(
            *fact.columns, *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in dim_cols]
        )
        parts.append(nulls)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
