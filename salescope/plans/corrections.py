"""Applying the corrections feed (updates and deletes) to clean sales.

Corrections are reduced per sale first: whether any delete exists, how many
updates there are, and the newest non-NULL value of each corrected field.
That small table is then joined to the sales on ``transaction_id``, which is
unique on the sales side, so the join carries no hot key.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.money import net_amount
from salescope.plans.ingest import with_clean_sales
from salescope.sources.blocks import BLOCK, RUN, append_blocks, block_of, read_blocks, touched_blocks
from salescope.sources.schemas import TRANSACTION_CORRECTIONS
from salescope.sources.snapshots import SnapshotStore

CORRECTED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "quantity",
    "unit_price",
    "discount",
    "total_price",
    "corrections_applied",
)
FIELDS = ("quantity", "unit_price", "discount")


def correction_effects(corrections: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Per sale, or other ``keys``: deleted flag, number of updates and the newest non-NULL
    value of each field, in (corrected_at, correction_id) order."""
    order = F.struct("corrected_at", "correction_id")
    is_update = F.col("op") == F.lit("update")
    newest = [
        F.max_by(F.col(f), F.when(is_update & F.col(f).isNotNull(), order)).alias(f"_new_{f}") for f in FIELDS
    ]
    return corrections.groupBy(*keys).agg(
        F.max((F.col("op") == F.lit("delete")).cast("int")).alias("_deleted"),
        F.count(F.when(is_update, True)).alias("_updates"),
        *newest,
    )


def apply_effects(sales: DataFrame, effects: DataFrame) -> DataFrame:
    """``sales`` without the deleted ones, with the corrected fields replaced and
    ``total_price`` recomputed exactly; other columns stay."""
    joined = sales.join(effects, "transaction_id", "left").where(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
    fields = {f: F.coalesce(F.col(f"_new_{f}"), F.col(f)) for f in FIELDS}
    fixed = joined.withColumns(fields | {"total_price": net_amount(*fields.values())})
    return fixed.drop("_deleted", *[f"_new_{f}" for f in FIELDS])


def corrected_sales(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Sales after all corrections, with the count of updates applied to each."""
    lines = sales.select("transaction_id", "customer_id", *FIELDS)
    applied = F.coalesce(F.col("_updates"), F.lit(0)).cast("bigint").alias("corrections_applied")
    return apply_effects(lines, correction_effects(corrections)).select(*CORRECTED_COLUMNS[:-1], applied)


def ignored_corrections(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections for sales that are not in clean sales, with their reason."""
    return corrections.join(sales.select("transaction_id"), "transaction_id", "left_anti").withColumn(
        "reason", F.lit("unknown_transaction")
    )


BLOCK_MAP_PART = "fact_blocks"
SEEN_PART = "seen_corrections"
IGNORED_PART = "ignored_corrections"
STATE_DIR = "state"
FACT_DIR = "sales"
MARK = "_mark"
_BLOCK_MAP_SCHEMA = T.StructType(
    [
        T.StructField(BLOCK, T.LongType(), True),
        T.StructField(RUN, T.StringType(), False),
        T.StructField(MARK, T.DecimalType(38, 0), True),
    ]
)


def corrected_fact(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The corrected sales fact as of the newest committed merge, or None."""
    store = SnapshotStore(spark, posixpath.join(store_root, STATE_DIR))
    block_map = store.read(BLOCK_MAP_PART, _BLOCK_MAP_SCHEMA)
    if block_map is None:
        return None
    fact = read_blocks(spark, posixpath.join(store_root, FACT_DIR), _fact_schema(spark), block_map)
    return fact.select(*CORRECTED_COLUMNS)


def _fact_schema(spark: SparkSession) -> T.StructType:
    sales = spark.createDataFrame(
        [], "transaction_id bigint, customer_id bigint, quantity bigint, unit_price decimal(12,2), discount decimal(3,2)"
    )
    return corrected_sales(sales, spark.createDataFrame([], TRANSACTION_CORRECTIONS)).schema


def merge_corrections(
    spark: SparkSession, sales: DataFrame, corrections: DataFrame, store_root: str
) -> DataFrame:
    """Merge the corrections feed into the stored, corrected sales fact.

    ``sales`` is the current clean fact; ``corrections`` may be the whole feed or
    only what is new in it.  The fact is copy-on-write per block of sale ids: a
    merge recomputes the blocks that new corrections touch and those whose
    sales are not what they were at the last merge, from their sales and every
    correction seen so far.  So late sales, late corrections and corrections
    that come before their sale all end in the same fact.  A merge that finds
    nothing new writes nothing.  Corrections for unknown sales are kept with
    reason ``unknown_transaction`` and tried again by the next merge.
    """
    store = SnapshotStore(spark, posixpath.join(store_root, STATE_DIR))
    fact_root = posixpath.join(store_root, FACT_DIR)
    seen = store.read(SEEN_PART, TRANSACTION_CORRECTIONS)
    old_map = store.read(BLOCK_MAP_PART, _BLOCK_MAP_SCHEMA)
    if seen is None or old_map is None:
        seen = spark.createDataFrame([], TRANSACTION_CORRECTIONS)
        old_map = spark.createDataFrame([], _BLOCK_MAP_SCHEMA)
    base = sales.select("transaction_id", "customer_id", *FIELDS)
    fresh = corrections.select(*seen.columns).join(seen.select("correction_id"), "correction_id", "left_anti")
    # A block's mark changes with any of its sales: the sum of their hashes.
    row_mark = F.xxhash64(*[F.col(c) for c in base.columns]).cast("decimal(38,0)")
    marks = base.groupBy(block_of("transaction_id").alias(BLOCK)).agg(F.sum(row_mark).alias(MARK))
    corrected_blocks = touched_blocks(fresh).withColumn("_fresh", F.lit(True))
    both = old_map.select(BLOCK, F.col(MARK).alias("_old")).join(marks, BLOCK, "full").join(corrected_blocks, BLOCK, "left")
    changed = F.col("_fresh") | ~F.col("_old").eqNullSafe(F.col(MARK))
    touched = both.where(changed).select(BLOCK, MARK).persist()
    try:
        if touched.isEmpty() and fresh.isEmpty():
            return corrected_fact(spark, store_root)
        run = store.begin()
        all_seen = run.write(SEEN_PART, seen.unionByName(fresh.select(*seen.columns)))

        def in_touched(df: DataFrame) -> DataFrame:
            return df.join(touched, block_of("transaction_id") == touched[BLOCK], "left_semi")

        append_blocks(corrected_sales(in_touched(base), in_touched(all_seen)), fact_root, run.folder)
        new_map = touched.where(F.col(MARK).isNotNull()).select(BLOCK, F.lit(run.folder).alias(RUN), MARK)
        run.write(BLOCK_MAP_PART, old_map.join(touched, BLOCK, "left_anti").unionByName(new_map))
        run.write(IGNORED_PART, ignored_corrections(base, all_seen))
        run.commit()
    finally:
        touched.unpersist()
    return corrected_fact(spark, store_root)


# Equivalent SQL (DuckDB), checked by the tests, for the corrected sales.
TRANSACTION_CORRECTIONS_MERGE_SQL = with_clean_sales(
    """, eff AS (
    SELECT transaction_id,
           max(CASE WHEN op = 'delete' THEN 1 ELSE 0 END) AS deleted,
           count(*) FILTER (WHERE op = 'update') AS updates,
           arg_max(quantity, (corrected_at, correction_id)) FILTER (WHERE op = 'update' AND quantity IS NOT NULL) AS q,
           arg_max(unit_price, (corrected_at, correction_id))
               FILTER (WHERE op = 'update' AND unit_price IS NOT NULL) AS p,
           arg_max(discount, (corrected_at, correction_id)) FILTER (WHERE op = 'update' AND discount IS NOT NULL) AS d
    FROM transaction_corrections GROUP BY transaction_id
)
SELECT s.transaction_id, s.customer_id, coalesce(q, quantity) AS quantity, coalesce(p, unit_price) AS unit_price,
       coalesce(d, discount) AS discount,
       CAST(CAST(coalesce(q, quantity) AS DECIMAL(18,0)) * coalesce(p, unit_price)
            * (CAST(1 AS DECIMAL(3,2)) - coalesce(d, discount)) AS DECIMAL(38,4)) AS total_price,
       CAST(coalesce(updates, 0) AS BIGINT) AS corrections_applied
FROM clean_sales s LEFT JOIN eff USING (transaction_id)
WHERE coalesce(deleted, 0) = 0"""
)
