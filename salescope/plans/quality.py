"""Data-quality reports on the raw sales feed and its load batches.

These read raw rows, repeats included.  Each report is a single aggregation
pass (or a pass per master table for reference checks), with small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import in_sales_period, month_start
from salescope.functions.text import CANONICAL_CATEGORIES, CANONICAL_REGIONS, is_non_canonical
from salescope.plans.ingest import RAW_COLUMNS, with_clean_sales

_CONTENT_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in ("ingested_at", "batch_id"))


def _out_of_range(col: str):
    c = F.col(col)
    if col == "transaction_time":
        return c.isNotNull() & ~in_sales_period(c)
    if col == "quantity":
        return c <= 0
    if col == "unit_price":
        return c < 0
    if col == "discount":
        return (c < 0) | (c > 1)
    return None


def _non_canonical(col: str):
    if col == "category":
        return is_non_canonical(col, CANONICAL_CATEGORIES)
    if col == "region":
        return is_non_canonical(col, CANONICAL_REGIONS)
    return None


def _count_if(cond):
    return F.lit(0).cast("bigint") if cond is None else F.count(F.when(cond, True))


def transaction_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, non-canonical text and out-of-range values."""
    measures = [F.count(F.lit(1)).alias("_rows")]
    for c in RAW_COLUMNS:
        measures += [
            _count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            _count_if(_non_canonical(c)).alias(f"{c}__nc"),
            _count_if(_out_of_range(c)).alias(f"{c}__oor"),
        ]
    one_row = raw.agg(*measures)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("_rows").alias("rows"),
                    F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                    F.col(f"{c}__nc").cast("bigint").alias("non_canonical"),
                    F.col(f"{c}__oor").cast("bigint").alias("out_of_range"),
                )
                for c in RAW_COLUMNS
            ]
        )
    )
    return one_row.select(rows.alias("r")).select("r.*")


def duplicate_transactions(raw: DataFrame) -> DataFrame:
    """Sale ids delivered more than once, telling exact repeats from re-sends
    with changed content.  Exact repeats collapse in a first aggregate, so the
    second sees one row per distinct version."""
    keyed = raw.select(*RAW_COLUMNS).where(F.col("transaction_id").isNotNull())
    versions = keyed.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_distinct(F.struct(*_CONTENT_COLUMNS)).alias("_contents"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "transaction_id",
        "copies",
        "distinct_versions",
        "first_ingested_at",
        "last_ingested_at",
        (F.col("_contents") > 1).alias("content_changed"),
    )


_HOUR_US = 3600 * 1_000_000


def late_arrival_summary(raw: DataFrame) -> DataFrame:
    """How late sale rows arrive, per sale month and lateness bucket."""
    rows = raw.where(in_sales_period("transaction_time"))
    late_us = F.timestamp_diff("MICROSECOND", F.col("transaction_time"), F.col("ingested_at"))
    bucket = (
        F.when(late_us < 0, F.lit("negative"))
        .when(late_us < _HOUR_US, F.lit("under_1h"))
        .when(late_us < 24 * _HOUR_US, F.lit("1h_to_1d"))
        .when(late_us < 7 * 24 * _HOUR_US, F.lit("1d_to_7d"))
        .otherwise(F.lit("over_7d"))
    )
    placed = rows.select(
        month_start("transaction_time").alias("month_start"), bucket.alias("bucket"), late_us.alias("_us")
    )
    return placed.groupBy("month_start", "bucket").agg(
        F.count(F.lit(1)).alias("rows"), (F.max("_us") / F.lit(float(_HOUR_US))).alias("max_lateness_hours")
    )


def orphan_references(
    sales: DataFrame, accounts: DataFrame, updates: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Clean sales whose customer or product is unknown to the master tables.

    Sales are summed per id before the anti-joins, so each join sees one row
    per referenced id.
    """
    known_customers = accounts.select("customer_id").unionByName(updates.select("customer_id"))
    per_customer = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("total_price").alias("_amt"))
    )
    customers = per_customer.join(known_customers, "customer_id", "left_anti").select(
        F.lit("customer").alias("kind"), F.col("customer_id").alias("missing_id"), "sales", "_amt"
    )
    per_product = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"), F.sum("total_price").alias("_amt"))
    products = per_product.join(catalog.select("product_id"), "product_id", "left_anti").select(
        F.lit("product").alias("kind"), F.col("product_id").alias("missing_id"), "sales", "_amt"
    )
    return customers.unionByName(products).select(
        "kind", "missing_id", "sales", F.col("_amt").cast("double").alias("revenue")
    )


def batch_reconciliation(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Each load batch's declared row count against the rows that landed.

    Rows whose batch is not in the manifest are reported in one extra row
    with a NULL batch id.
    """
    landed = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    listed = batches.select("batch_id", "status", "declared_rows").join(landed, "batch_id", "left").select(
        "batch_id", "status", "declared_rows", F.coalesce("landed_rows", F.lit(0)).alias("landed_rows")
    )
    unlisted = (
        landed.join(batches.select("batch_id"), "batch_id", "left_anti")
        .agg(F.sum("landed_rows").alias("landed_rows"))
        .where(F.col("landed_rows").isNotNull())
        .select(
            F.lit(None).cast("bigint").alias("batch_id"),
            F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("bigint").alias("declared_rows"),
            F.col("landed_rows").cast("bigint").alias("landed_rows"),
        )
    )
    both = listed.unionByName(unlisted)
    difference = F.col("landed_rows") - F.col("declared_rows")
    return both.select(
        "batch_id",
        "status",
        "declared_rows",
        "landed_rows",
        difference.alias("difference"),
        (difference == 0).alias("matches"),
    )


_CATS = ", ".join(f"'{c}'" for c in CANONICAL_CATEGORIES)
_CATS_LOWER = ", ".join(f"'{c.lower()}'" for c in CANONICAL_CATEGORIES)
_REGS = ", ".join(f"'{c}'" for c in CANONICAL_REGIONS)
_REGS_LOWER = ", ".join(f"'{c.lower()}'" for c in CANONICAL_REGIONS)


DRIFT_TEXTS = ("category", "region", "payment_method", "customer_segment")
DRIFT_NUMBERS = ("quantity", "unit_price", "discount")


def source_feed_drift(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """How far the content of each source's rows moved from one month to the
    next, per column, between 0 (same shares) and 1 (nothing in common).

    Text columns compare the shares of their values as delivered, number
    columns the shares of rows at or below each value; NULL is a value, below
    all numbers.  Rows are counted per value before any shuffle.  The running
    counts of a number column go by spans of ten and then within them, so that
    no column's values are all sorted in one task.
    """
    number = "decimal(21,2)"
    missing = F.lit(None)

    def cell(name, text, value):
        return F.struct(F.lit(name).alias("column_name"), text.cast("string").alias("text"), value.cast(number).alias("number"))

    values = [cell(c, F.col(c), missing) for c in DRIFT_TEXTS] + [cell(c, missing, F.col(c)) for c in DRIFT_NUMBERS]
    rows = raw.join(batches.select("batch_id", "source"), "batch_id", "left").withColumn("month_start", month_start("ingested_at"))
    counts = rows.select("source", "month_start", F.inline(F.array(*values)))
    counts = counts.groupBy("source", "month_start", "column_name", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    # Each count serves its own month and, as the month before, the next one.
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("month_start"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.add_months("month_start", 1).alias("month_start"), none.alias("now"), F.col("n").alias("before")),
    )
    column = ["source", "month_start", "column_name"]
    span = F.coalesce(F.floor(F.col("number") / 10), F.lit(-(2**62))).alias("span")
    both = counts.select("source", "column_name", "text", "number", span, F.inline(sides))
    both = both.groupBy(*column, "span", "text", "number").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    spans = both.groupBy(*column, "span").agg(F.sum("now").alias("_now"), F.sum("before").alias("_before"))
    whole = Window.partitionBy(*column)
    earlier = whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        *[F.col(c).alias(f"_{c}") for c in (*column, "span")],
        F.sum("_now").over(whole).alias("rows"),
        F.sum("_before").over(whole).alias("prior_rows"),
        F.coalesce(F.sum("_now").over(earlier), F.lit(0)).alias("now_below"),
        F.coalesce(F.sum("_before").over(earlier), F.lit(0)).alias("before_below"),
    ).where("rows > 0 AND prior_rows > 0")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*column, "span")]
    within = Window.partitionBy(*column, "span").orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = both.withColumn("now_within", F.sum("now").over(within)).withColumn("before_within", F.sum("before").over(within))
    gaps = running.join(spans, same)

    def gap(now, before):
        return F.abs(now / F.col("rows") - before / F.col("prior_rows"))

    by_share = F.sum(gap(F.col("now"), F.col("before"))) / 2
    by_rank = F.max(gap(F.col("now_below") + F.col("now_within"), F.col("before_below") + F.col("before_within")))
    drift = F.when(F.col("column_name").isin(*DRIFT_TEXTS), by_share).otherwise(by_rank)
    found = gaps.groupBy(*column, "rows", "prior_rows").agg(drift.alias("drift"))
    return found.withColumn("drift", F.when(F.col("drift") < 1e-9, F.lit(0.0)).otherwise(F.least("drift", F.lit(1.0))))


# Equivalent SQL (DuckDB), checked by the tests: every pair of months compared value by value.
SOURCE_FEED_DRIFT_SQL = f"""WITH feed AS (
    SELECT source, CAST(date_trunc('month', ingested_at) AS DATE) AS m, t.*
    FROM retail_transactions t LEFT JOIN load_batches b ON b.batch_id = t.batch_id
), cells AS (
    {" UNION ALL ".join(f"SELECT source, m, '{c}' AS k, {c} AS txt, CAST(NULL AS DOUBLE) AS num FROM feed" for c in DRIFT_TEXTS)}
    UNION ALL {" UNION ALL ".join(f"SELECT source, m, '{c}', NULL, coalesce(CAST({c} AS DOUBLE), -1e300) FROM feed" for c in DRIFT_NUMBERS)}
), months AS (
    SELECT source, m, count(*) AS n FROM feed GROUP BY ALL
), pairs AS (
    SELECT a.source, a.m, b.m AS p, a.n AS rows, b.n AS prior_rows
    FROM months a JOIN months b ON a.source IS NOT DISTINCT FROM b.source AND b.m = a.m - INTERVAL 1 MONTH
), shares AS (
    SELECT p.source, p.m, rows, prior_rows, k, txt, num,
           count(*) FILTER (WHERE c.m = p.m) / rows - count(*) FILTER (WHERE c.m = p.p) / prior_rows AS d
    FROM pairs p JOIN cells c ON c.source IS NOT DISTINCT FROM p.source AND c.m IN (p.m, p.p)
    GROUP BY p.source, p.m, p.p, rows, prior_rows, k, txt, num
), gaps AS (
    SELECT *, sum(d) OVER (PARTITION BY source, m, k ORDER BY num) AS below FROM shares
)
SELECT source, m AS month_start, k AS column_name, rows, prior_rows,
       CASE WHEN drift < 1e-9 THEN 0 ELSE drift END AS drift
FROM (SELECT source, m, k, rows, prior_rows,
             CASE WHEN k IN {DRIFT_TEXTS} THEN sum(abs(d)) / 2 ELSE max(abs(below)) END AS drift
      FROM gaps GROUP BY source, m, k, rows, prior_rows)"""


def _quality_sql() -> str:
    parts = []
    for c in RAW_COLUMNS:
        if c == "category":
            nc = f"count(*) FILTER (WHERE {c} NOT IN ({_CATS}) AND lower(trim({c})) IN ({_CATS_LOWER}))"
        elif c == "region":
            nc = f"count(*) FILTER (WHERE {c} NOT IN ({_REGS}) AND lower(trim({c})) IN ({_REGS_LOWER}))"
        else:
            nc = "0"
        oor = {
            "transaction_time": "count(*) FILTER (WHERE transaction_time < TIMESTAMP '2020-01-01' "
            "OR transaction_time >= TIMESTAMP '2025-01-01')",
            "quantity": "count(*) FILTER (WHERE quantity <= 0)",
            "unit_price": "count(*) FILTER (WHERE unit_price < 0)",
            "discount": "count(*) FILTER (WHERE discount < 0 OR discount > 1)",
        }.get(c, "0")
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
            f"CAST({nc} AS BIGINT) AS non_canonical, CAST({oor} AS BIGINT) AS out_of_range "
            "FROM retail_transactions"
        )
    return "\nUNION ALL\n".join(parts)


# Equivalent SQL (DuckDB), checked by the tests, for the quality reports.
TRANSACTION_QUALITY_REPORT_SQL = _quality_sql()

DUPLICATE_TRANSACTIONS_SQL = f"""SELECT transaction_id, count(*) AS copies,
       count(DISTINCT ({", ".join(RAW_COLUMNS)})) AS distinct_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT ({", ".join(_CONTENT_COLUMNS)})) > 1 AS content_changed
FROM retail_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1"""

LATE_ARRIVAL_SUMMARY_SQL = """SELECT month_start, bucket, count(*) AS rows, max(us) / 3600000000.0 AS max_lateness_hours
FROM (SELECT date_trunc('month', transaction_time)::DATE AS month_start,
             date_diff('microsecond', transaction_time, ingested_at) AS us,
             CASE WHEN date_diff('microsecond', transaction_time, ingested_at) < 0 THEN 'negative'
                  WHEN date_diff('microsecond', transaction_time, ingested_at) < 3600000000 THEN 'under_1h'
                  WHEN date_diff('microsecond', transaction_time, ingested_at) < 86400000000 THEN '1h_to_1d'
                  WHEN date_diff('microsecond', transaction_time, ingested_at) < 604800000000 THEN '1d_to_7d'
                  ELSE 'over_7d' END AS bucket
      FROM retail_transactions
      WHERE transaction_time >= TIMESTAMP '2020-01-01' AND transaction_time < TIMESTAMP '2025-01-01')
GROUP BY ALL"""

ORPHAN_REFERENCES_SQL = with_clean_sales(
    """SELECT 'customer' AS kind, customer_id AS missing_id, count(*) AS sales,
       CAST(sum(total_price) AS DOUBLE) AS revenue
FROM clean_sales WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_accounts
                          UNION SELECT customer_id FROM account_updates)
GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, count(*), CAST(sum(total_price) AS DOUBLE)
FROM clean_sales WHERE product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY product_id"""
)

BATCH_RECONCILIATION_SQL = """WITH landed AS (SELECT batch_id, count(*) AS n FROM retail_transactions GROUP BY batch_id)
SELECT b.batch_id, b.status, b.declared_rows, coalesce(l.n, 0) AS landed_rows,
       coalesce(l.n, 0) - b.declared_rows AS difference, coalesce(l.n, 0) - b.declared_rows = 0 AS matches
FROM load_batches b LEFT JOIN landed l USING (batch_id)
UNION ALL
SELECT NULL, NULL, NULL, sum(n), NULL, NULL FROM landed
WHERE batch_id IS NULL OR batch_id NOT IN (SELECT batch_id FROM load_batches)
HAVING count(*) > 0"""
