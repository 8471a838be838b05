"""Raw sale rows to the clean sales fact.

Steps, in order:

1. Keep one version per sale: per non-NULL ``transaction_id`` the row with the
   latest ``ingested_at``, then the larger ``batch_id``; remaining ties go to
   the largest raw values, so the choice is repeatable.  This also removes
   exact repeats.  Rows without an id keep one copy of each distinct row.
2. Check each kept version; the first failing rule names the reason:
   missing_id, bad_time, bad_quantity, bad_price, bad_discount.
3. Good rows are standardised (text trimmed, empty text NULL, category and
   region in canonical spelling) and get ``total_price`` and calendar parts.

Rows with a NULL id always fail, so the clean branch drops them before the
shuffle on ``transaction_id``; a NULL-heavy key never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.calendar import (
    SALES_PERIOD_END,
    SALES_PERIOD_START,
    day_of_week,
    in_sales_period,
    month_number,
    year_number,
)
from salescope.functions.money import net_amount
from salescope.functions.text import CANONICAL_CATEGORIES, CANONICAL_REGIONS, canonical_text, tidy_text
from salescope.operators.dedup import latest_per_key
from salescope.sources.snapshots import SnapshotStore

RAW_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "transaction_time",
    "region",
    "payment_method",
    "customer_segment",
    "ingested_at",
    "batch_id",
)

CLEAN_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "transaction_time",
    "region",
    "payment_method",
    "customer_segment",
    "total_price",
    "year",
    "month",
    "day_of_week",
    "ingested_at",
    "batch_id",
)

QUARANTINE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount",
    "transaction_time",
    "ingested_at",
    "batch_id",
    "reason",
)

# Preference among versions of one sale: newest arrival, then newest batch,
# then the remaining raw columns (largest first) so that ties resolve the same
# way on every run.
VERSION_ORDER_COLUMNS = (
    "ingested_at",
    "batch_id",
    "customer_id",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "transaction_time",
    "region",
    "payment_method",
    "customer_segment",
)


def version_order(preferred_first: bool = True) -> list[Column]:
    columns = [F.col(c) for c in VERSION_ORDER_COLUMNS]
    return [c.desc_nulls_last() if preferred_first else c.asc_nulls_first() for c in columns]


def failure_reason() -> Column:
    """The first rule a kept version fails, or NULL when it passes.

    NULL quantity, price or discount pass: they stay NULL in clean sales.
    """
    ok_time = in_sales_period("transaction_time")
    return (
        F.when(F.col("transaction_id").isNull(), F.lit("missing_id"))
        .when(ok_time.isNull() | ~ok_time, F.lit("bad_time"))
        .when(F.col("quantity") <= 0, F.lit("bad_quantity"))
        .when(F.col("unit_price") < 0, F.lit("bad_price"))
        .when((F.col("discount") < 0) | (F.col("discount") > 1), F.lit("bad_discount"))
    )


def latest_versions(raw: DataFrame) -> DataFrame:
    """The kept version of every sale with an id (raw values)."""
    keyed = raw.select(*RAW_COLUMNS).where(F.col("transaction_id").isNotNull())
    return latest_per_key(keyed, ["transaction_id"], version_order())


def kept_versions(raw: DataFrame) -> DataFrame:
    """Every kept version, good or bad: latest per id plus each distinct
    id-less row.  Clean sales and the quarantine split exactly these rows."""
    unkeyed = raw.select(*RAW_COLUMNS).where(F.col("transaction_id").isNull()).distinct()
    return latest_versions(raw).unionByName(unkeyed)


def standardise(kept: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """Clean-sales columns of good kept versions, and the ``others`` as they are."""
    return kept.select(
        "transaction_id",
        "customer_id",
        "product_id",
        canonical_text("category", CANONICAL_CATEGORIES).alias("category"),
        "quantity",
        "unit_price",
        "discount",
        "transaction_time",
        canonical_text("region", CANONICAL_REGIONS).alias("region"),
        tidy_text("payment_method").alias("payment_method"),
        tidy_text("customer_segment").alias("customer_segment"),
        net_amount("quantity", "unit_price", "discount").alias("total_price"),
        year_number("transaction_time").alias("year"),
        month_number("transaction_time").alias("month"),
        day_of_week("transaction_time").alias("day_of_week"),
        "ingested_at",
        "batch_id",
        *others,
    )


def clean_from_kept(kept: DataFrame) -> DataFrame:
    """Good rows of already chosen versions, standardised."""
    return standardise(kept.where(failure_reason().isNull()))


def clean_sales(raw: DataFrame) -> DataFrame:
    """The clean sales fact of a raw sales table (17 columns, one row per sale)."""
    return clean_from_kept(latest_versions(raw))


def quarantine_from_kept(kept: DataFrame) -> DataFrame:
    reason = failure_reason()
    return kept.where(reason.isNotNull()).select(*QUARANTINE_COLUMNS[:-1], reason.alias("reason"))


def quarantined_sales(raw: DataFrame) -> DataFrame:
    """Kept versions that fail a rule, with the first failing reason."""
    return quarantine_from_kept(kept_versions(raw))


KEPT_PART = "kept_versions"
SALES_PART = "sales"
QUARANTINE_PART = "quarantine"


def run_ingest(spark: SparkSession, raw: DataFrame, store_root: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean sales table and the quarantine table as one committed
    snapshot under ``store_root``; return both as stored.

    The kept versions are written first, so the one shuffle that picks them
    runs once and both outputs are cut from stored rows (a lost executor
    re-reads files instead of re-running the shuffle).  The same input always
    gives the same tables: every choice between versions is deterministic.
    """
    run = SnapshotStore(spark, store_root).begin()
    kept = run.write(KEPT_PART, kept_versions(raw))
    sales = run.write(SALES_PART, clean_from_kept(kept))
    bad = run.write(QUARANTINE_PART, quarantine_from_kept(kept))
    run.commit()
    return sales, bad


def read_clean_sales(spark: SparkSession, store_root: str) -> DataFrame:
    """The clean sales table of the newest committed ingest run, so analyses
    can read the stored fact (with column pruning) instead of rebuilding it."""
    table = SnapshotStore(spark, store_root).read(SALES_PART)
    if table is None:
        raise FileNotFoundError(f"no committed ingest run under {store_root}")
    return table


def canonical_sql(col: str, names: tuple[str, ...]) -> str:
    cases = " ".join(f"WHEN '{n.lower()}' THEN '{n}'" for n in names)
    return f"CASE lower(trim({col})) {cases} ELSE nullif(trim({col}), '') END"


ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_ORDER_COLUMNS)
_START_SQL = f"TIMESTAMP '{SALES_PERIOD_START:%Y-%m-%d %H:%M:%S}'"
_END_SQL = f"TIMESTAMP '{SALES_PERIOD_END:%Y-%m-%d %H:%M:%S}'"

# Equivalent SQL (DuckDB), checked by the tests, for the kept versions and the reason each fails.
KEPT_VERSIONS_SQL = f"""
kept_versions AS (
    SELECT * FROM retail_transactions WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {ORDER_SQL}) = 1
    UNION ALL
    SELECT DISTINCT * FROM retail_transactions WHERE transaction_id IS NULL
),
judged AS (
    SELECT *, CASE
        WHEN transaction_id IS NULL THEN 'missing_id'
        WHEN transaction_time IS NULL OR transaction_time < {_START_SQL}
             OR transaction_time >= {_END_SQL} THEN 'bad_time'
        WHEN quantity <= 0 THEN 'bad_quantity'
        WHEN unit_price < 0 THEN 'bad_price'
        WHEN discount < 0 OR discount > 1 THEN 'bad_discount'
    END AS reason
    FROM kept_versions
)"""

# Equivalent SQL (DuckDB), checked by the tests, for the clean sales fact, as a CTE named clean_sales.
CLEAN_SALES_CTE = f"""{KEPT_VERSIONS_SQL},
clean_sales AS (
    SELECT transaction_id, customer_id, product_id,
        {canonical_sql('category', CANONICAL_CATEGORIES)} AS category,
        quantity, unit_price, discount, transaction_time,
        {canonical_sql('region', CANONICAL_REGIONS)} AS region,
        nullif(trim(payment_method), '') AS payment_method,
        nullif(trim(customer_segment), '') AS customer_segment,
        CAST(CAST(quantity AS DECIMAL(18,0)) * unit_price * (CAST(1 AS DECIMAL(3,2)) - discount)
             AS DECIMAL(38,4)) AS total_price,
        CAST(year(transaction_time) AS BIGINT) AS year,
        CAST(month(transaction_time) AS BIGINT) AS month,
        dayname(transaction_time) AS day_of_week,
        ingested_at, batch_id
    FROM judged WHERE reason IS NULL
)"""


def with_clean_sales(select_sql: str) -> str:
    """Prefix a DuckDB query over ``clean_sales`` with the CTE defining it."""
    return f"WITH {CLEAN_SALES_CTE}\n{select_sql}"


def with_kept_versions(select_sql: str) -> str:
    return f"WITH {KEPT_VERSIONS_SQL}\n{select_sql}"


TRANSACTION_INGEST_SQL = with_clean_sales("SELECT * FROM clean_sales")

QUARANTINE_INVALID_TRANSACTIONS_SQL = with_kept_versions(
    """SELECT transaction_id, customer_id, product_id, quantity, unit_price, discount,
       transaction_time, ingested_at, batch_id, reason
FROM judged WHERE reason IS NOT NULL"""
)
