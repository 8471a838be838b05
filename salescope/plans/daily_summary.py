"""A stored daily sales summary, kept right as sales and corrections arrive.

Every refresh stores what is new to it: versions of sales, corrections, and the
signed changes they make to the books (a sale leaves its old day with -1 and
enters its new one with +1).  Only days with such changes are summed again, and
the summary's readers take each day from the last refresh that renewed it.
Since the changes depend on everything stored so far, and not on the order it
came in, any split of the feeds over refreshes ends in the same summary.

Each refresh's tables are sorted, so a later one skips most of their row groups:
sale ids rise with time, and new rows mostly concern recent sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.calendar import sale_date
from salescope.plans.corrections import FIELDS, apply_effects, correction_effects
from salescope.plans.ingest import CLEAN_SALES_CTE, RAW_COLUMNS, clean_from_kept, latest_versions
from salescope.sources.schemas import RETAIL_TRANSACTIONS, TRANSACTION_CORRECTIONS
from salescope.sources.snapshots import PendingSnapshot, SnapshotStore

ROWS, CORRECTIONS, CHANGES, SUMMARY = "sale_versions", "corrections", "changes", "summary"
GROUP = ("sale_date", "category", "region", "payment_method")
LINE = (*GROUP, "customer_id", "quantity", "total_price")
_CHANGES_SCHEMA = (
    "transaction_id bigint, sale_date date, category string, region string, payment_method string, "
    "customer_id bigint, quantity bigint, total_price decimal(38,4), sign int"
)
_SUMMARY_SCHEMA = (
    "sale_date date, category string, region string, payment_method string, transactions bigint, "
    "units_sold bigint, revenue double, customers bigint, refresh bigint"
)


def book_lines(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """What the summary counts of each sale: its line after all corrections."""
    return corrected_lines(clean_from_kept(latest_versions(rows)), corrections)


def corrected_lines(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    columns = ("transaction_id", "transaction_time", "category", "region", "payment_method", "customer_id", *FIELDS)
    corrected = apply_effects(sales.select(*columns), correction_effects(corrections).drop("_updates"))
    return corrected.withColumn("sale_date", sale_date("transaction_time")).select("transaction_id", *LINE)


def summarise(changes: DataFrame) -> DataFrame:
    """The summary rows that signed changes add up to; groups without a sale left vanish."""
    per_customer = changes.groupBy(*GROUP, "customer_id").agg(
        F.sum("sign").alias("sales"),
        F.sum(F.col("quantity") * F.col("sign")).alias("units"),
        F.sum(F.when(F.col("quantity").isNotNull(), F.col("sign"))).alias("counted"),
        F.sum(F.col("total_price") * F.col("sign")).alias("amount"),
        F.sum(F.when(F.col("total_price").isNotNull(), F.col("sign"))).alias("priced"),
    )
    totals = per_customer.groupBy(*GROUP).agg(
        F.sum("sales").alias("transactions"),
        F.when(F.sum("counted") > 0, F.sum("units")).cast("bigint").alias("units_sold"),
        F.when(F.sum("priced") > 0, F.sum("amount")).cast("double").alias("revenue"),
        F.count(F.when(F.col("sales") > 0, F.col("customer_id"))).alias("customers"),
    )
    return totals.where("transactions > 0")


def concerning(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored rows of the sales in ``ids``; their id range lets the scan skip the rest."""
    low, high = ids.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    return stored.where(F.col("transaction_id").between(low, high)).join(ids, "transaction_id", "left_semi")


def refresh_daily_summary(spark: SparkSession, rows: DataFrame, corrections: DataFrame, store_root: str) -> DataFrame:
    """Take in raw sale ``rows`` and ``corrections``, renew the days whose sales
    changed, and return the whole summary.

    Rows and corrections already taken in do nothing, so repeating a refresh,
    whole or after it was stopped, changes nothing.
    """
    store = SnapshotStore(spark, store_root)
    run = store.begin()
    take_in = _first_changes if run.version == 1 else _later_changes
    changes = take_in(run, rows, corrections)
    if changes is None:
        return daily_summary(spark, store_root)
    changes = run.write(CHANGES, changes.repartitionByRange("sale_date").sortWithinPartitions("sale_date"))

    days = changes.select("sale_date").distinct()
    renewed = changes
    if run.version > 1:
        low, high = changes.agg(F.min("sale_date"), F.max("sale_date")).first()
        past = store.read_all(CHANGES, _CHANGES_SCHEMA).where(F.col("sale_date").between(low, high))
        renewed = past.unionByName(changes).join(days, "sale_date", "left_semi")
    # A day that lost all its sales keeps one row without any, so that readers drop it.
    lines = days.join(summarise(renewed), "sale_date", "left").withColumn("refresh", F.lit(run.version).cast("bigint"))
    run.write(SUMMARY, lines.select(*GROUP, "transactions", "units_sold", "revenue", "customers", "refresh"))
    run.commit()
    return daily_summary(spark, store_root)


def _first_changes(run: PendingSnapshot, rows: DataFrame, corrections: DataFrame) -> DataFrame | None:
    """Store what arrived in an empty store, where all of it is new, and return
    the signed changes: every sale enters the books."""
    keyed = rows.select(*RAW_COLUMNS).where(F.col("transaction_id").isNotNull())
    if keyed.isEmpty() and corrections.isEmpty():
        return None
    # Placed by id range first, the rows need no second shuffle to pick versions or to be stored in order.
    new_rows = run.write(ROWS, latest_versions(keyed.repartitionByRange("transaction_id")))
    new_corrections = run.write(CORRECTIONS, corrections)
    return corrected_lines(clean_from_kept(new_rows), new_corrections).withColumn("sign", F.lit(1))


def _later_changes(run: PendingSnapshot, rows: DataFrame, corrections: DataFrame) -> DataFrame | None:
    """Store what is new among the arrived and return the signed changes it
    makes to the books, or None where nothing is new."""
    old_rows = run.store.read_all(ROWS, RETAIL_TRANSACTIONS)
    old_corrections = run.store.read_all(CORRECTIONS, TRANSACTION_CORRECTIONS)
    arrived = latest_versions(rows).persist()
    try:
        ids = arrived.select("transaction_id").union(corrections.select("transaction_id")).distinct()
        if ids.isEmpty():
            return None
        known = concerning(old_rows, ids).select(*RAW_COLUMNS)
        known_corrections = concerning(old_corrections, ids).select(*corrections.columns)
        new_rows = arrived.select(*RAW_COLUMNS).subtract(known)
        new_corrections = corrections.join(known_corrections.select("correction_id"), "correction_id", "left_anti")
        if new_rows.isEmpty() and new_corrections.isEmpty():
            return None
        new_rows = run.write(ROWS, new_rows.repartitionByRange("transaction_id").sortWithinPartitions("transaction_id"))
        new_corrections = run.write(CORRECTIONS, new_corrections.select(*corrections.columns))
    finally:
        arrived.unpersist()
    before = book_lines(known, known_corrections)
    after = book_lines(known.union(new_rows), known_corrections.union(new_corrections))
    signed = before.withColumn("sign", F.lit(-1)).union(after.withColumn("sign", F.lit(1)))
    return signed.groupBy("transaction_id", *LINE).agg(F.sum("sign").cast("int").alias("sign")).where("sign <> 0")


def daily_summary(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored summary: each day as the last refresh that renewed it left it."""
    lines = SnapshotStore(spark, store_root).read_all(SUMMARY, _SUMMARY_SCHEMA)
    newest = lines.groupBy("sale_date").agg(F.max("refresh").alias("refresh"))
    return lines.join(newest, ["sale_date", "refresh"], "left_semi").where("transactions > 0").drop("refresh")


# Equivalent SQL (DuckDB), checked by the tests.
DAILY_SALES_SUMMARY_REFRESH_SQL = f"""WITH {CLEAN_SALES_CTE}, eff AS (
    SELECT transaction_id, bool_or(op = 'delete') AS deleted,
           arg_max(quantity, (corrected_at, correction_id)) FILTER (WHERE op = 'update' AND quantity IS NOT NULL) AS q,
           arg_max(unit_price, (corrected_at, correction_id)) FILTER (WHERE op = 'update' AND unit_price IS NOT NULL) AS p,
           arg_max(discount, (corrected_at, correction_id)) FILTER (WHERE op = 'update' AND discount IS NOT NULL) AS d
    FROM transaction_corrections GROUP BY transaction_id
), lines AS (
    SELECT CAST(transaction_time AS DATE) AS sale_date, category, region, payment_method, customer_id,
           coalesce(q, quantity) AS u, CAST(CAST(coalesce(q, quantity) AS DECIMAL(18,0)) * coalesce(p, unit_price)
               * (CAST(1 AS DECIMAL(3,2)) - coalesce(d, discount)) AS DECIMAL(38,4)) AS amount
    FROM clean_sales LEFT JOIN eff USING (transaction_id) WHERE NOT coalesce(deleted, false)
)
SELECT sale_date, category, region, payment_method, count(*) AS transactions, CAST(sum(u) AS BIGINT) AS units_sold,
       CAST(sum(amount) AS DOUBLE) AS revenue, count(DISTINCT customer_id) AS customers
FROM lines GROUP BY ALL"""
