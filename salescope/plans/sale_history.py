"""The dated history of every sale as the books showed it.

Re-sends and corrections change a sale after its first arrival.  The history
keeps what each said and from when to when, so that any past report can be
drawn up again from the rows known at its time.

Each load stores what is new to it and rewrites the history of the sales that
this concerns; readers take a sale from the last load that rewrote it.  A
sale's history depends on all its rows and corrections, not on the order they
were loaded in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.money import net_amount
from salescope.functions.text import CANONICAL_CATEGORIES, CANONICAL_REGIONS
from salescope.plans.corrections import FIELDS, correction_effects
from salescope.plans.daily_summary import concerning
from salescope.plans.ingest import ORDER_SQL, RAW_COLUMNS, VERSION_ORDER_COLUMNS, canonical_sql, failure_reason, standardise
from salescope.sources.schemas import RETAIL_TRANSACTIONS, TRANSACTION_CORRECTIONS
from salescope.sources.snapshots import PendingSnapshot, SnapshotStore

ROWS, CORRECTIONS, HISTORY = "sale_versions", "corrections", "sale_history"
KEPT = ("customer_id", "product_id", "category", "region", "payment_method", "transaction_time")
HISTORY_COLUMNS = ("transaction_id", "known_from", "known_to", *KEPT, *FIELDS, "total_price")
_HISTORY_SCHEMA = (
    "transaction_id bigint, known_from timestamp_ntz, known_to timestamp_ntz, customer_id bigint, product_id bigint, "
    "category string, region string, payment_method string, transaction_time timestamp_ntz, quantity bigint, "
    "unit_price decimal(12,2), discount decimal(3,2), total_price decimal(38,4), load bigint"
)


def build_sale_history(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row per sale and longest stretch of time in which the books showed it
    with the same values.

    The books change only when a row or correction of the sale arrives, so the
    state is worked out at those instants: the newest version so far, unless it
    is bad, with the corrections so far.  A deletion holds for good.
    """
    newest = [f"_new_{f}" for f in FIELDS]
    arrivals = rows.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", F.col("ingested_at").alias("at"), F.struct(*VERSION_ORDER_COLUMNS).alias("row")
    )
    effects = correction_effects(corrections, ("transaction_id", "corrected_at")).withColumnRenamed("corrected_at", "at").drop("_updates")
    # Placed by sale once, rows and corrections stay there until the history is written.
    events = arrivals.unionByName(effects, allowMissingColumns=True).repartitionByRange("transaction_id")
    # The greatest row is the first in version_order: NULL is the least value in both.
    instants = events.groupBy("transaction_id", "at").agg(*[F.max(c).alias(c) for c in ("row", "_deleted", *newest)])
    arrived = F.col("row").isNotNull()
    judged = instants.select("transaction_id", "at", "_deleted", *newest, arrived.alias("arrived"), "row.*")
    judged = judged.withColumn("good", failure_reason().isNull())
    kept = ("at", "_deleted", *newest, "arrived", "good")
    line = F.when(F.col("good"), F.struct(*KEPT, *FIELDS)).alias("line")
    # The outer struct tells a bad version, whose line is NULL, from no version.
    instants = standardise(judged, kept).select(
        "transaction_id", "at", "_deleted", *newest, F.when(F.col("arrived"), F.struct(line)).alias("version")
    )

    order = Window.partitionBy("transaction_id").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = instants.select(
        "transaction_id",
        "at",
        F.coalesce(F.max("_deleted").over(so_far), F.lit(0)).alias("deleted"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("version", *newest)],
    )
    fields = {f: F.coalesce(f"_new_{f}", f"version.line.{f}") for f in FIELDS}
    values = F.struct(
        *[F.col(f"version.line.{c}").alias(c) for c in KEPT],
        *[value.alias(f) for f, value in fields.items()],
        net_amount(*fields.values()).alias("total_price"),
    )
    on_books = F.col("version.line").isNotNull() & (F.col("deleted") == 0)
    shown = state.select("transaction_id", "at", F.when(on_books, values).alias("values"))
    changes = shown.withColumn("before", F.lag("values").over(order)).where(~F.col("values").eqNullSafe(F.col("before")))
    stretches = changes.withColumn("known_to", F.lead("at").over(order)).where(F.col("values").isNotNull())
    return stretches.select("transaction_id", F.col("at").alias("known_from"), "known_to", "values.*")


def _first_load(run: PendingSnapshot, keyed: DataFrame, corrections: DataFrame, store_root: str) -> DataFrame:
    """Everything is new to an empty store, so nothing is looked up in it or replaced."""
    spark = run.store.spark
    if not (keyed.isEmpty() and corrections.isEmpty()):
        by_sale = keyed.repartitionByRange("transaction_id").distinct().sortWithinPartitions("transaction_id")
        new_rows = run.write(ROWS, by_sale)
        new_corrections = run.write(CORRECTIONS, corrections)
        history = build_sale_history(new_rows, new_corrections).select(*HISTORY_COLUMNS)
        run.write(HISTORY, history.withColumn("load", F.lit(run.version).cast("bigint")))
        run.commit()
    return sale_history(spark, store_root)


def load_sale_history(spark: SparkSession, rows: DataFrame, corrections: DataFrame, store_root: str) -> DataFrame:
    """Take in raw sale ``rows`` and ``corrections``, extend the stored history
    and return the whole of it.  What was taken in before does nothing, so
    repeating a load, whole or after it was stopped, changes nothing."""
    store = SnapshotStore(spark, store_root)
    run = store.begin()
    keyed = rows.select(*RAW_COLUMNS).where(F.col("transaction_id").isNotNull())
    if run.version == 1:
        return _first_load(run, keyed, corrections, store_root)
    arrived = keyed.distinct()
    arrived_ids = arrived.select("transaction_id").union(corrections.select("transaction_id")).distinct()
    if arrived_ids.isEmpty():
        return sale_history(spark, store_root)
    old_rows = concerning(store.read_all(ROWS, RETAIL_TRANSACTIONS), arrived_ids).select(*RAW_COLUMNS)
    old_corrections = concerning(store.read_all(CORRECTIONS, TRANSACTION_CORRECTIONS), arrived_ids).select(*corrections.columns)
    new_rows = arrived.subtract(old_rows)
    new_corrections = corrections.join(old_corrections.select("correction_id"), "correction_id", "left_anti").select(*corrections.columns)
    new_rows = run.write(ROWS, new_rows.repartitionByRange("transaction_id").sortWithinPartitions("transaction_id"))
    new_corrections = run.write(CORRECTIONS, new_corrections)
    touched = new_rows.select("transaction_id").union(new_corrections.select("transaction_id")).distinct()
    if touched.isEmpty():
        return sale_history(spark, store_root)

    def whole(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.union(new).join(touched, "transaction_id", "left_semi").select(*new.columns)

    history = build_sale_history(whole(old_rows, new_rows), whole(old_corrections, new_corrections))
    # A sale that the books never showed keeps one row without times, so that readers drop older ones.
    history = touched.join(history, "transaction_id", "left").select(*HISTORY_COLUMNS)
    history = history.withColumn("load", F.lit(run.version).cast("bigint"))
    run.write(HISTORY, history.repartitionByRange("transaction_id").sortWithinPartitions("transaction_id"))
    run.commit()
    return sale_history(spark, store_root)


def sale_history(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored history as of the newest committed load."""
    store = SnapshotStore(spark, store_root)
    stored = store.read_all(HISTORY, _HISTORY_SCHEMA)
    if len(store.committed_folders()) > 1:
        newest = F.max("load").over(Window.partitionBy("transaction_id"))
        stored = stored.withColumn("newest", newest).where("load = newest")
    return stored.where("known_from IS NOT NULL").select(*HISTORY_COLUMNS)


# Equivalent SQL (DuckDB), checked by the tests: each sale rebuilt at every instant at which something arrived.
SALE_VERSION_HISTORY_SQL = f"""WITH instants AS (
    SELECT transaction_id, ingested_at AS c FROM retail_transactions WHERE transaction_id IS NOT NULL
    UNION SELECT transaction_id, corrected_at FROM transaction_corrections
), kept AS (
    SELECT * FROM instants JOIN retail_transactions r USING (transaction_id) WHERE ingested_at <= c
    QUALIFY row_number() OVER (PARTITION BY transaction_id, c ORDER BY {ORDER_SQL}) = 1
), eff AS (
    SELECT transaction_id, c, bool_or(op = 'delete') AS deleted,
           arg_max(quantity, (corrected_at, correction_id)) FILTER (WHERE op = 'update' AND quantity IS NOT NULL) AS q,
           arg_max(unit_price, (corrected_at, correction_id)) FILTER (WHERE op = 'update' AND unit_price IS NOT NULL) AS p,
           arg_max(discount, (corrected_at, correction_id)) FILTER (WHERE op = 'update' AND discount IS NOT NULL) AS d
    FROM instants JOIN transaction_corrections USING (transaction_id) WHERE corrected_at <= c GROUP BY transaction_id, c
), fact AS (
    SELECT transaction_id, c, {{'customer_id': customer_id, 'product_id': product_id,
        'category': {canonical_sql('category', CANONICAL_CATEGORIES)}, 'region': {canonical_sql('region', CANONICAL_REGIONS)},
        'payment_method': nullif(trim(payment_method), ''), 'transaction_time': transaction_time,
        'quantity': coalesce(q, quantity), 'unit_price': coalesce(p, unit_price), 'discount': coalesce(d, discount),
        'total_price': CAST(CAST(coalesce(q, quantity) AS DECIMAL(18,0)) * coalesce(p, unit_price)
            * (CAST(1 AS DECIMAL(3,2)) - coalesce(d, discount)) AS DECIMAL(38,4))}} AS v
    FROM kept LEFT JOIN eff USING (transaction_id, c)
    WHERE NOT coalesce(deleted, false) AND transaction_time >= TIMESTAMP '2020-01-01' AND transaction_time < TIMESTAMP '2025-01-01'
        AND coalesce(quantity > 0, true) AND coalesce(unit_price >= 0, true) AND coalesce(discount BETWEEN 0 AND 1, true)
), changes AS (
    SELECT i.transaction_id, i.c, v, lag(v) OVER (PARTITION BY i.transaction_id ORDER BY i.c) AS before
    FROM instants i LEFT JOIN fact f ON f.transaction_id = i.transaction_id AND f.c = i.c
), stretches AS (
    SELECT transaction_id, c AS known_from, lead(c) OVER (PARTITION BY transaction_id ORDER BY c) AS known_to, v
    FROM changes WHERE v IS DISTINCT FROM before
)
SELECT transaction_id, known_from, known_to, unnest(v) FROM stretches WHERE v IS NOT NULL"""
