"""Customer master history and the analyses that read it.

The history is a type-2 slowly changing dimension: one row per customer and
version, with the segment and home region in force from ``valid_from`` up
to ``valid_to``.  It is built by carrying values forward over the account
row and its change events, in two levels (within an hour of changes, then
across a customer's hours), so even a customer with a huge change feed is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.text import CANONICAL_REGIONS, canonical_text
from salescope.operators.carry import carry_forward
from salescope.operators.joins import lookup_join, skew_split_join
from salescope.plans.ingest import with_clean_sales
from salescope.sources.schemas import ACCOUNT_UPDATES, CUSTOMER_ACCOUNTS
from salescope.sources.snapshots import SnapshotStore

HISTORY_COLUMNS = ("customer_id", "version", "segment", "home_region", "valid_from", "valid_to", "is_current")


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Change events with repeated deliveries counted once (equal update_id
    means the same event)."""
    return updates.dropDuplicates(["update_id"])


def build_customer_history(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions of each customer's segment and home region.

    The account row is version 1, valid from signup or, if that is earlier, from
    the customer's earliest change.  Updates follow in
    (changed_at, update_id) order; a non-NULL field replaces the value in
    force and NULL keeps it.  An update for a customer without an account
    starts that customer with NULL fields.  Home region is trimmed and takes
    the canonical spelling ignoring case.
    """
    first_change = updates.groupBy("customer_id").agg(F.min("changed_at").alias("_first_change"))
    base = accounts.join(first_change, "customer_id", "left").select(
        "customer_id",
        F.lit(0).alias("_kind"),
        F.least("signup_time", "_first_change").alias("_at"),
        F.lit(None).cast("bigint").alias("_update_id"),
        "segment",
        canonical_text("home_region", CANONICAL_REGIONS).alias("home_region"),
    )
    changes = distinct_updates(updates).select(
        "customer_id",
        F.lit(1).alias("_kind"),
        F.col("changed_at").alias("_at"),
        F.col("update_id").alias("_update_id"),
        "segment",
        canonical_text("home_region", CANONICAL_REGIONS).alias("home_region"),
    )
    events = base.unionByName(changes)
    # Chunks follow the version order: the account row first, then the hour
    # of each change.  A customer with very many changes is spread over its
    # hours instead of one task.
    hour = F.datediff(F.to_date("_at"), F.lit("1970-01-01").cast("date")) * F.lit(24) + F.hour("_at")
    chunk = F.when(F.col("_kind") == 0, F.lit(-1)).otherwise(hour).cast("bigint")
    versions = carry_forward(
        events, "customer_id", ["_kind", "_at", "_update_id"], chunk, ["segment", "home_region"], "_at"
    )
    return versions.select(
        "customer_id",
        F.col("position").alias("version"),
        "segment",
        "home_region",
        F.col("_at").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("next_time").isNull().alias("is_current"),
    )


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current")).select("customer_id", "segment", "home_region")


HISTORY_PART = "history"
ACCOUNTS_PART = "accounts"
APPLIED_UPDATES_PART = "applied_updates"


def merge_customer_history(
    spark: SparkSession, accounts: DataFrame, updates: DataFrame, store_root: str
) -> DataFrame:
    """Merge new change events into the stored history and return it.

    Events already applied (by update_id) are skipped, so re-running with the
    same feed changes nothing and writes nothing.  Only customers with new
    events, or with a new or changed account row, are rebuilt; the rest of the
    history is carried over as stored.  So it does not matter whether an
    account or its changes arrive first.
    """
    store = SnapshotStore(spark, store_root)
    stored_history = store.read(HISTORY_PART)
    known_accounts = store.read(ACCOUNTS_PART, CUSTOMER_ACCOUNTS)
    applied = store.read(APPLIED_UPDATES_PART, ACCOUNT_UPDATES)
    incoming = distinct_updates(updates)
    if stored_history is None or known_accounts is None or applied is None:
        history = build_customer_history(accounts, incoming)
        store.commit({HISTORY_PART: history, ACCOUNTS_PART: accounts, APPLIED_UPDATES_PART: incoming})
        return store.read(HISTORY_PART)

    fresh = incoming.join(applied.select("update_id"), "update_id", "left_anti")
    new_accounts = accounts.select(*known_accounts.columns).subtract(known_accounts)
    touched = fresh.select("customer_id").unionByName(new_accounts.select("customer_id")).distinct()
    if touched.isEmpty():
        return stored_history
    all_applied = applied.unionByName(fresh.select(*applied.columns))
    all_accounts = known_accounts.join(new_accounts, "customer_id", "left_anti").unionByName(new_accounts)
    rebuilt = build_customer_history(
        all_accounts.join(touched, "customer_id", "left_semi"), all_applied.join(touched, "customer_id", "left_semi")
    )
    kept = stored_history.join(touched, "customer_id", "left_anti")
    store.commit(
        {HISTORY_PART: kept.unionByName(rebuilt), ACCOUNTS_PART: all_accounts, APPLIED_UPDATES_PART: all_applied}
    )
    return store.read(HISTORY_PART)


def customer_current_profile(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Current master attributes plus a purchase summary per customer.

    Sales are summed per customer before the join, so the house account is
    one row on the sales side.
    """
    per_customer = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("transaction_time").alias("first_purchase"),
            F.max("transaction_time").alias("last_purchase"),
            F.count(F.lit(1)).alias("_n"),
            F.sum("total_price").alias("_ltv"),
        )
    )
    return current_versions(history).join(per_customer, "customer_id", "left").select(
        "customer_id",
        "segment",
        "home_region",
        "first_purchase",
        "last_purchase",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("transactions"),
        F.col("_ltv").cast("double").alias("lifetime_value"),
    )


def enriched_transactions(sales: DataFrame, catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Each clean sale with its catalog category and list price and the
    customer's current segment and home region.

    The catalog is broadcast after a row-count check (hot products are split
    if it is too large to broadcast).  The customer join
    splits off hot customers (the house account) and salts them, and lets
    NULL customers bypass the join, so no task receives one customer's sales.
    """
    cat = catalog.select(
        "product_id", F.col("category").alias("catalog_category"), "list_price"
    )
    facts = sales.select("transaction_id", "customer_id", "product_id", "total_price", "transaction_time")
    with_product = lookup_join(facts, cat, "product_id", "left")
    now = current_versions(history).select(
        "customer_id", F.col("segment").alias("customer_segment_now"), "home_region"
    )
    joined = skew_split_join(with_product, now, "customer_id", how="left")
    return joined.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "total_price",
        "transaction_time",
        "catalog_category",
        "list_price",
        "customer_segment_now",
        "home_region",
    )


def segment_revenue_point_in_time(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue per segment as held by the customer at the time of each sale.

    A range join: the sale's customer version is the one with
    valid_from <= transaction_time < valid_to (open-ended when valid_to is
    NULL).  Sales before the first version, without an account or without a
    customer get a NULL segment.
    """
    facts = sales.select("transaction_id", "customer_id", "transaction_time", "total_price")
    versions = history.select("customer_id", "segment", "valid_from", "valid_to")
    in_force = (F.col("valid_from") <= F.col("transaction_time")) & (
        F.col("valid_to").isNull() | (F.col("transaction_time") < F.col("valid_to"))
    )
    # Version intervals of one customer do not overlap, so a sale matches at
    # most one version and the left join neither repeats nor drops a sale.
    back = skew_split_join(facts, versions, "customer_id", how="left", condition=in_force)
    return back.groupBy("segment").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_price").cast("double").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


# Equivalent SQL (DuckDB), checked by the tests, for the history and what reads it.
_HISTORY_CTE = """events AS (
    SELECT customer_id, 0 AS kind, least(signup_time, first_change) AS ts, NULL::BIGINT AS uid, segment, home_region
    FROM customer_accounts
    LEFT JOIN (SELECT customer_id, min(changed_at) AS first_change FROM account_updates GROUP BY 1) USING (customer_id)
    UNION ALL
    SELECT customer_id, 1, changed_at, update_id, segment, home_region
    FROM (SELECT DISTINCT * FROM account_updates)
),
canon AS (
    SELECT * REPLACE (CASE lower(trim(home_region)) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South'
        WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central'
        ELSE nullif(trim(home_region), '') END AS home_region)
    FROM events
),
customer_history AS (
    SELECT customer_id,
        CAST(row_number() OVER w AS BIGINT) AS version,
        last_value(segment IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment,
        last_value(home_region IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS home_region,
        ts AS valid_from, lead(ts) OVER w AS valid_to, lead(ts) OVER w IS NULL AS is_current
    FROM canon
    WINDOW w AS (PARTITION BY customer_id ORDER BY kind, ts, uid)
)"""

CUSTOMER_HISTORY_SCD2_SQL = f"WITH {_HISTORY_CTE}\nSELECT * FROM customer_history"

CUSTOMER_CURRENT_PROFILE_SQL = with_clean_sales(
    f""", {_HISTORY_CTE}
SELECT h.customer_id, h.segment, h.home_region, min(s.transaction_time) AS first_purchase,
       max(s.transaction_time) AS last_purchase, count(s.transaction_id) AS transactions,
       CAST(sum(s.total_price) AS DOUBLE) AS lifetime_value
FROM customer_history h LEFT JOIN clean_sales s ON s.customer_id = h.customer_id
WHERE h.is_current GROUP BY h.customer_id, h.segment, h.home_region"""
)

ENRICHED_TRANSACTIONS_SQL = with_clean_sales(
    f""", {_HISTORY_CTE}
SELECT s.transaction_id, s.customer_id, s.product_id, s.total_price, s.transaction_time,
       c.category AS catalog_category, c.list_price, h.segment AS customer_segment_now, h.home_region
FROM clean_sales s
LEFT JOIN product_catalog c USING (product_id)
LEFT JOIN (SELECT * FROM customer_history WHERE is_current) h ON h.customer_id = s.customer_id"""
)

SEGMENT_REVENUE_POINT_IN_TIME_SQL = with_clean_sales(
    f""", {_HISTORY_CTE}
SELECT h.segment, count(*) AS transactions, CAST(sum(s.total_price) AS DOUBLE) AS revenue,
       count(DISTINCT s.customer_id) AS customers
FROM clean_sales s
LEFT JOIN customer_history h ON h.customer_id = s.customer_id AND h.valid_from <= s.transaction_time
     AND (h.valid_to IS NULL OR s.transaction_time < h.valid_to)
GROUP BY h.segment"""
)
