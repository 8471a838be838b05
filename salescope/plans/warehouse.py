"""Sales as a star schema: dimensions with keys of their own, and a fact that
refers to them.

A member gets its key when it first appears and keeps it.  New members are
numbered in parallel: each one's place among the new, after the largest key so
far.  Key -1 stands for whatever a dimension does not know.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.calendar import SALES_PERIOD_END, SALES_PERIOD_START, day_of_week, sale_date
from salescope.operators.ranking import global_positions
from salescope.sources.snapshots import SnapshotStore

CUSTOMERS, PRODUCTS, CALENDAR, FACT = "customer_dimension", "product_dimension", "calendar_dimension", "sales"
UNKNOWN = -1


def date_key(day) -> F.Column:
    """A date as the number yyyymmdd."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.day(day)).cast("bigint")


def keyed_members(members: DataFrame, stored: DataFrame | None, natural: Sequence[str], key: str) -> DataFrame:
    """``members`` with their surrogate ``key``: the stored one where the member
    (named by its ``natural`` columns) is known, else a new one.  Members no longer
    delivered stay as stored, and the unknown member comes first."""
    if stored is None:
        names, largest, gone = None, 0, None
    else:
        known = stored.where(F.col(key) != UNKNOWN)
        names = known.select(*natural, key)
        largest = known.agg(F.max(key)).first()[0] or 0
        gone = known.join(members, list(natural), "left_anti")
    new = members.select(*natural) if names is None else members.select(*natural).join(names, list(natural), "left_anti")
    numbered = global_positions(new, [F.col(c) for c in natural], "_place")
    fresh = numbered.select(*natural, (F.col("_place") + largest).cast("bigint").alias(key))
    keys = fresh if names is None else names.unionByName(fresh)
    result = members.join(keys, list(natural)).select(key, *members.columns)
    unknown = members.sparkSession.createDataFrame([(UNKNOWN,)], f"{key} bigint")
    result = result.unionByName(unknown, allowMissingColumns=True)
    return result if gone is None else result.unionByName(gone)


def calendar_dimension(spark: SparkSession) -> DataFrame:
    """Every day on which a valid sale can lie."""
    first, end = (F.lit(f"{t:%Y-%m-%d}").cast("date") for t in (SALES_PERIOD_START, SALES_PERIOD_END))
    days = spark.range(1).select(F.explode(F.sequence(first, F.date_sub(end, 1))).alias("day"))
    return days.select(
        date_key("day").alias("date_key"),
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.weekofyear("day").alias("iso_week"),
        day_of_week("day").alias("day_of_week"),
    )


def sales_fact(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per sale with the keys of its day, of its customer as they were
    then, and of its product.  Versions of one customer don't overlap, so no
    sale is repeated; adaptive execution splits customers with very many sales."""
    lines = sales.select("transaction_id", "transaction_time", "customer_id", "product_id", "quantity", "total_price")
    versions = customers.select(
        F.col("customer_id").alias("_customer"), F.col("version").alias("customer_version"), "customer_key", "valid_from", "valid_to"
    )
    in_force = (
        (F.col("customer_id") == F.col("_customer"))
        & (F.col("valid_from") <= F.col("transaction_time"))
        & (F.col("valid_to").isNull() | (F.col("transaction_time") < F.col("valid_to")))
    )
    named = lines.join(versions, in_force, "left").join(products.select("product_id", "product_key"), "product_id", "left")
    return named.select(
        "transaction_id",
        date_key(sale_date("transaction_time")).alias("date_key"),
        "customer_id",
        "customer_version",
        F.coalesce("customer_key", F.lit(UNKNOWN)).cast("bigint").alias("customer_key"),
        "product_id",
        F.coalesce("product_key", F.lit(UNKNOWN)).cast("bigint").alias("product_key"),
        "quantity",
        "total_price",
    )


def _same_rows(a: DataFrame, b: DataFrame | None) -> bool:
    """Whether two tables hold the same rows, by their number and the sum of their hashes."""
    if b is None:
        return False
    mark = F.sum(F.xxhash64(*[F.col(c) for c in a.columns]).cast("decimal(38,0)"))
    return a.agg(F.count(F.lit(1)), mark).first() == b.select(*a.columns).agg(F.count(F.lit(1)), mark).first()


def load_star(spark: SparkSession, sales: DataFrame, history: DataFrame, catalog: DataFrame, store_root: str) -> DataFrame:
    """Load ``sales``, customer versions and the catalog into the star schema
    stored under ``store_root`` and return the fact.

    All four tables of a load become visible together.  A part that has not
    changed is not written again, and a load without any change commits nothing.
    """
    store = SnapshotStore(spark, store_root)
    run = store.begin()
    changed = False

    def keep(part: str, table: DataFrame) -> DataFrame:
        nonlocal changed
        old = store.read(part)
        if _same_rows(table, old):
            return old
        changed = True
        return run.write(part, table)

    customers = keep(CUSTOMERS, keyed_members(history, store.read(CUSTOMERS), ("customer_id", "version"), "customer_key"))
    products = keep(PRODUCTS, keyed_members(catalog, store.read(PRODUCTS), ("product_id",), "product_key"))
    keep(CALENDAR, calendar_dimension(spark))
    fact = keep(FACT, sales_fact(sales, customers, products))
    if changed:
        run.commit()
    return fact


def star_table(spark: SparkSession, store_root: str, part: str) -> DataFrame:
    """One of the stored tables: CUSTOMERS, PRODUCTS, CALENDAR or FACT."""
    table = SnapshotStore(spark, store_root).read(part)
    if table is None:
        raise FileNotFoundError(f"no committed load under {store_root}")
    return table
