"""Sharing one prepared table between several analyses."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def prepare_fact(df: DataFrame, partitions: int | None = None, key: str | None = None) -> DataFrame:
    """Optionally spread the rows over ``partitions`` (hashed on ``key`` when
    given, so later joins or aggregations on it reuse the partitioning;
    round-robin otherwise).  The rows themselves never change."""
    if partitions is None:
        return df
    return df.repartition(partitions, key) if key else df.repartition(partitions)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the analyses run inside the block and release it
    afterwards.  Worth it only when several outputs read the same input."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
