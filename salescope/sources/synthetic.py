"""A seeded, distributed generator of sales tables.

Every value is derived from (seed, column, row id) by hashing, not drawn from
a sequential random stream, so each executor generates its own rows and the
table is identical at any partition count.  The uniform value behind a
column is the low 52 bits of xxhash64(seed, column, id) divided by 2^52.

The rows have the clean-sales columns, so every analysis runs on them as is.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.calendar import day_of_week, month_number, ntz_literal, year_number
from salescope.functions.money import net_amount


@dataclass(frozen=True)
class Profile:
    """Value domains of a generated table.  Integer ranges exclude the upper
    bound; money ranges are continuous and rounded to whole cents."""

    customer_ids: tuple[int, int]
    product_ids: tuple[int, int]
    categories: tuple[str, ...]
    quantity: tuple[int, int]
    unit_price: tuple[float, float]
    discount: tuple[float, float]
    regions: tuple[str, ...]
    payment_methods: tuple[str, ...]
    segments: tuple[str, ...] | None
    start: dt.datetime = dt.datetime(2020, 1, 1)
    end: dt.datetime = dt.datetime(2024, 12, 31)


# The standard profile: eight categories, four tenders, four segments.
STANDARD_PROFILE = Profile(
    customer_ids=(1, 100000),
    product_ids=(1, 25000),
    categories=("Electronics", "Clothing", "Books", "Home & Garden", "Sports", "Beauty", "Automotive", "Food"),
    quantity=(1, 6),
    unit_price=(10.0, 1000.0),
    discount=(0.0, 0.3),
    regions=("North", "South", "East", "West", "Central"),
    payment_methods=("Credit Card", "Debit Card", "Digital Wallet", "Bank Transfer"),
    segments=("Premium", "Gold", "Silver", "Bronze"),
)

# A smaller profile: six categories, cash instead of transfers,
# no segment column values.
COMPACT_PROFILE = Profile(
    customer_ids=(1, 80000),
    product_ids=(1, 15000),
    categories=("Electronics", "Clothing", "Books", "Home", "Sports", "Beauty"),
    quantity=(1, 8),
    unit_price=(15.0, 800.0),
    discount=(0.0, 0.25),
    regions=("North", "South", "East", "West", "Central"),
    payment_methods=("Credit Card", "Debit Card", "Digital Wallet", "Cash"),
    segments=None,
)


_LOW_52_BITS = (1 << 52) - 1


def uniform(seed: int, column: str) -> Column:
    """A uniform value in [0, 1) for the current row id, from a hash."""
    h = F.xxhash64(F.lit(seed), F.lit(column), F.col("id"))
    return h.bitwiseAND(F.lit(_LOW_52_BITS)).cast("double") / F.lit(float(2**52))


def _randint(seed: int, column: str, bounds: tuple[int, int]) -> Column:
    lo, hi = bounds
    return (F.lit(lo) + F.floor(uniform(seed, column) * F.lit(hi - lo))).cast("bigint")


def _cents(seed: int, column: str, bounds: tuple[float, float], dtype: str) -> Column:
    lo, hi = bounds
    x = F.lit(lo) + uniform(seed, column) * F.lit(hi - lo)
    return (F.floor(x * F.lit(100.0) + F.lit(0.5)).cast("decimal(14,0)") / F.lit(100)).cast(dtype)


def _choice(seed: int, column: str, values: tuple[str, ...]) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(uniform(seed, column) * F.lit(len(values))) + 1).cast("int"))


def _spaced_time(n: int, start: dt.datetime, end: dt.datetime) -> Column:
    """n evenly spaced times, both ends included (the start when n == 1).
    (id - 1) * span overflows a long beyond about 58,000 rows, so the
    product is taken in decimal."""
    base = ntz_literal(start)
    if n <= 1:
        return base
    span_us = int((end - start).total_seconds()) * 1_000_000
    offset = ((F.col("id") - 1).cast("decimal(38,0)") * F.lit(span_us).cast("decimal(38,0)")) / F.lit(n - 1)
    return F.timestamp_add("MICROSECOND", F.floor(offset).cast("bigint"), base)


def synthetic_transactions(
    spark: SparkSession,
    n: int,
    profile: Profile = STANDARD_PROFILE,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` sales with ids 1..n in the clean-sales layout, generated on the
    executors."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    s = seed
    base = ids.select(
        F.col("id").alias("transaction_id"),
        _randint(s, "customer_id", profile.customer_ids).alias("customer_id"),
        _randint(s, "product_id", profile.product_ids).alias("product_id"),
        _choice(s, "category", profile.categories).alias("category"),
        _randint(s, "quantity", profile.quantity).alias("quantity"),
        _cents(s, "unit_price", profile.unit_price, "decimal(12,2)").alias("unit_price"),
        _cents(s, "discount", profile.discount, "decimal(3,2)").alias("discount"),
        _spaced_time(n, profile.start, profile.end).alias("transaction_time"),
        _choice(s, "region", profile.regions).alias("region"),
        _choice(s, "payment_method", profile.payment_methods).alias("payment_method"),
        (
            _choice(s, "customer_segment", profile.segments)
            if profile.segments
            else F.lit(None).cast("string")
        ).alias("customer_segment"),
    )
    return base.select(
        *[c for c in base.columns],
        net_amount("quantity", "unit_price", "discount").alias("total_price"),
        year_number("transaction_time").alias("year"),
        month_number("transaction_time").alias("month"),
        day_of_week("transaction_time").alias("day_of_week"),
        F.col("transaction_time").alias("ingested_at"),
        F.lit(0).cast("bigint").alias("batch_id"),
    )
