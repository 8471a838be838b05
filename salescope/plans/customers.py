"""Customer value: lifetime value, value tiers, RFM, cohorts and churn.

The house account for guest checkout holds about a tenth of all sales, so no
step here puts one customer's raw sales in one task.  Sales are first reduced
to one row per (customer, day) or (customer, month) with partial aggregation;
per-customer windows then see at most a few thousand rows, whatever the scale.
Global orderings over customers use ``global_positions``, which ranks across
range partitions instead of in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.banding import Band, band
from salescope.functions.calendar import month_start, sale_date
from salescope.operators.lineage import cut_lineage
from salescope.operators.measures import revenue, transactions
from salescope.operators.ranking import global_positions, top_k
from salescope.operators.shares import share_of_total
from salescope.plans.ingest import with_clean_sales

# Value tiers on lifetime value, highest first; the default tier is Low.
VALUE_TIERS = (Band("VIP", 10000), Band("High", 5000), Band("Medium", 1000))
# A compact tier set: VIP from 8,000, High from 4,000, Medium from 1,500.
COMPACT_VALUE_TIERS = (Band("VIP", 8000), Band("High", 4000), Band("Medium", 1500))
# Three tiers: High strictly above 5,000, Medium from 2,000; the default is Low.
THREE_TIERS = (Band("High", 5000, inclusive=False), Band("Medium", 2000))
DEFAULT_TIER = "Low"


def _known_customers(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("customer_id").isNotNull())


def customer_days(sales: DataFrame) -> DataFrame:
    """One row per (customer, sale date): sales and exact amount that day.
    NULL customers are left out."""
    return (
        _known_customers(sales)
        .groupBy("customer_id", sale_date("transaction_time").alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("total_price").alias("amount"))
    )


def customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer, month): sales and exact amount that month."""
    return (
        _known_customers(sales)
        .groupBy("customer_id", month_start("transaction_time").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("total_price").alias("amount"))
    )


def _lifetime(sales: DataFrame) -> DataFrame:
    """Per customer: rows, exact lifetime value and count of priced rows."""
    return sales.groupBy("customer_id").agg(
        transactions(),
        F.sum("total_price").alias("_ltv"),
        F.count("total_price").alias("_priced"),
    )


def customer_lifetime_value(sales: DataFrame) -> DataFrame:
    """Purchases, lifetime value (historical revenue) and mean order per
    customer.  NULL customer is one row; the house account is a customer too."""
    life = _lifetime(sales)
    ltv = F.col("_ltv").cast("double")
    return life.select(
        "customer_id",
        "transactions",
        ltv.alias("lifetime_value"),
        F.try_divide(ltv, F.col("_priced")).alias("avg_transaction"),
    )


def customer_value_tiers(
    sales: DataFrame, tiers: Sequence[Band] = VALUE_TIERS, default: str = DEFAULT_TIER
) -> DataFrame:
    """Lifetime value per customer with its value tier.  Bounds compare the
    exact decimal sum, so a value on a bound takes the higher tier."""
    life = _lifetime(sales)
    ltv = F.col("_ltv").cast("double")
    return life.select(
        "customer_id",
        "transactions",
        ltv.alias("lifetime_value"),
        F.try_divide(ltv, F.col("_priced")).alias("avg_transaction"),
        band("_ltv", tiers, default).alias("value_tier"),
    )


def value_tier_summary(
    sales: DataFrame, tiers: Sequence[Band] = VALUE_TIERS, default: str = DEFAULT_TIER
) -> DataFrame:
    """Customers, share, mean and total lifetime value per tier.

    The NULL customer adds to its tier's value but not to its count.
    """
    life = _lifetime(sales).select("customer_id", "_ltv", band("_ltv", tiers, default).alias("value_tier"))
    per_tier = life.groupBy("value_tier").agg(
        F.count("customer_id").alias("customers"),
        F.sum("_ltv").alias("_total"),
        F.count("_ltv").alias("_valued"),
    )
    total = F.col("_total").cast("double")
    return per_tier.select(
        "value_tier",
        "customers",
        share_of_total("customers").alias("customer_pct"),
        F.try_divide(total, F.col("_valued")).alias("avg_ltv"),
        total.alias("total_value"),
    ).orderBy(F.col("avg_ltv").desc_nulls_last(), "value_tier")


def customer_rfm(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer at the end of the
    sales period (the latest sale date in the input)."""
    days = customer_days(sales)
    per_customer = days.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("_monetary"),
    )
    reference = days.select(F.max("sale_date")).scalar()
    return per_customer.select(
        "customer_id",
        "last_purchase",
        F.datediff(reference, F.col("last_purchase")).cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("_monetary").cast("double").alias("monetary"),
    )


def churned_customers(sales: DataFrame, days: int = 180) -> DataFrame:
    """Customers with no purchase in the last ``days`` days of the period."""
    return customer_rfm(sales).where(F.col("recency_days") > days)


def _quintile_score(position: Column, n: Column) -> Column:
    return (F.lit(5) - F.floor(F.lit(5) * (position - 1) / n)).cast("bigint")


def rfm_quintile_segments(sales: DataFrame) -> DataFrame:
    """Scores 1..5 on recency, frequency and monetary value by quintile of the
    exact rank (ties by customer id), combined as r*100 + f*10 + m.

    Position p of N gives score 5 - floor(5 * (p - 1) / N), so 5 is the best
    fifth.  Each ordering is ranked by ``global_positions`` (one range shuffle
    each); no step sorts all customers in one task.  The per-customer table
    is checkpointed first, so the three rankings (each sampling its input
    for range bounds) do not recompute it from the sales.
    """
    rfm = cut_lineage(customer_rfm(sales))
    cid = F.col("customer_id").asc()
    scored = global_positions(rfm, [F.col("recency_days").asc(), cid], "_pr", total_name="_n")
    scored = global_positions(scored, [F.col("frequency").desc(), cid], "_pf")
    scored = global_positions(scored, [F.col("monetary").desc_nulls_last(), cid], "_pm")
    n = F.col("_n")
    r, f, m = (_quintile_score(F.col(c), n) for c in ("_pr", "_pf", "_pm"))
    return scored.select(
        "customer_id",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        (r * 100 + f * 10 + m).alias("rfm_code"),
    )


def top_customers(sales: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime value (ties by id)."""
    clv = customer_lifetime_value(sales).where(
        F.col("customer_id").isNotNull() & F.col("lifetime_value").isNotNull()
    )
    order = [F.col("lifetime_value").desc(), F.col("customer_id").asc()]
    return top_k(clv, order, k).select("rank", "customer_id", "transactions", "lifetime_value")


PARETO_PERCENTS = (1, 5, 10, 20, 50)


def pareto_revenue_share(sales: DataFrame, percents: Sequence[int] = PARETO_PERCENTS) -> DataFrame:
    """Share of revenue from the top p percent of customers by lifetime value.

    The top ceil(N * p / 100) customers are those whose exact position q
    satisfies 100 * (q - 1) < N * p.  Positions come from a distributed
    ranking over the checkpointed per-customer totals, and all shares from
    one pass over the ranked customers.
    """
    life = cut_lineage(
        _known_customers(sales)
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum("total_price"), F.lit(0).cast("decimal(38,4)")).alias("_ltv"))
    )
    ranked = global_positions(life, [F.col("_ltv").desc(), F.col("customer_id").asc()], "_pos", total_name="_n")
    sums = [
        F.sum(F.when(F.lit(100) * (F.col("_pos") - 1) < F.col("_n") * F.lit(p), F.col("_ltv"))).alias(f"_top{p}")
        for p in percents
    ]
    totals = ranked.agg(F.sum("_ltv").alias("_all"), F.count(F.lit(1)).alias("_n"), *sums)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p).cast("bigint").alias("top_pct"),
                    F.ceil(F.col("_n") * F.lit(p) / F.lit(100)).cast("bigint").alias("customers"),
                    F.try_divide(
                        F.coalesce(F.col(f"_top{p}"), F.lit(0)).cast("double") * F.lit(100.0),
                        F.col("_all").cast("double"),
                    ).alias("revenue_share_pct"),
                )
                for p in percents
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.*")


def repeat_purchase_rate(sales: DataFrame) -> DataFrame:
    """Per first-purchase year, the share of customers who bought on at least
    two distinct days."""
    per_customer = customer_days(sales).groupBy("customer_id").agg(
        F.year(F.min("sale_date")).cast("bigint").alias("first_year"),
        F.count(F.lit(1)).alias("_days"),
    )
    per_year = per_customer.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_days") >= 2, True)).alias("repeat_customers"),
    )
    return per_year.select(
        "first_year",
        "customers",
        "repeat_customers",
        F.try_divide(F.col("repeat_customers") * F.lit(100.0), F.col("customers")).alias("repeat_pct"),
    )


def purchase_gap_stats(sales: DataFrame) -> DataFrame:
    """Days between consecutive purchase dates per customer.

    The window runs over one row per (customer, date), so even the house
    account contributes at most one row per calendar day.
    """
    days = customer_days(sales).select("customer_id", "sale_date")
    w = Window.partitionBy("customer_id").orderBy("sale_date")
    gaps = days.select(
        "customer_id", F.datediff("sale_date", F.lag("sale_date").over(w)).alias("gap")
    ).where(F.col("gap").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("gap").alias("mean_gap_days"),
        F.min("gap").cast("bigint").alias("min_gap_days"),
        F.max("gap").cast("bigint").alias("max_gap_days"),
    )


def new_vs_returning_monthly(sales: DataFrame) -> DataFrame:
    """Per month: revenue and buyers split into first-time and returning."""
    months = customer_months(sales)
    first = F.min("month_start").over(Window.partitionBy("customer_id"))
    typed = months.withColumn(
        "buyer_type", F.when(F.col("month_start") == first, F.lit("new")).otherwise(F.lit("returning"))
    )
    return typed.groupBy("month_start", "buyer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("amount").cast("double").alias("revenue"),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again k
    months later."""
    months = customer_months(sales).select("customer_id", "month_start")
    cohort = F.min("month_start").over(Window.partitionBy("customer_id"))
    placed = months.select(
        cohort.alias("cohort_month"),
        F.months_between("month_start", cohort).cast("bigint").alias("months_since"),
    )
    active = placed.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.select(
        "cohort_month",
        "months_since",
        "active_customers",
        size.alias("cohort_size"),
        F.try_divide(F.col("active_customers") * F.lit(100.0), size).alias("retention_pct"),
    )


def customer_region_spread(sales: DataFrame) -> DataFrame:
    """How many regions each customer buys in, as a distribution."""
    per_region = _known_customers(sales).groupBy("customer_id", "region").agg(F.sum("total_price").alias("_amt"))
    per_customer = per_region.groupBy("customer_id").agg(
        F.count("region").cast("bigint").alias("regions"), F.sum("_amt").alias("_amt")
    )
    return per_customer.groupBy("regions").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_amt").cast("double").alias("revenue")
    )


NO_TIER = "None"


def tier_migration_by_year(
    sales: DataFrame, tiers: Sequence[Band] = VALUE_TIERS, default: str = DEFAULT_TIER
) -> DataFrame:
    """How customers move between value tiers from one year to the next.

    A customer's tier in a year comes from that year's revenue; a year without
    sales is tier 'None'.  One row per customer and year is joined with the
    same customer's next year, a full outer join on (customer, year) where
    each side has at most one row per key.  The observed years are few (one
    per calendar year), so that set is broadcast.
    """
    known = _known_customers(sales)
    yearly = known.groupBy("customer_id", "year").agg(F.sum("total_price").alias("_amt"))
    tiered = yearly.select("customer_id", "year", band("_amt", tiers, default).alias("tier"))
    src = tiered.select("customer_id", F.col("year").alias("from_year"), F.col("tier").alias("from_tier"))
    dst = tiered.select(
        "customer_id", (F.col("year") - 1).alias("from_year"), F.col("tier").alias("to_tier")
    )
    pairs = src.join(dst, ["customer_id", "from_year"], "full_outer")
    years = known.select(F.col("year").alias("y")).distinct()
    valid = years.join(years.select((F.col("y") - 1).alias("y")), "y").select(F.col("y").alias("from_year"))
    kept = pairs.join(F.broadcast(valid), "from_year")
    return kept.groupBy(
        "from_year",
        F.coalesce("from_tier", F.lit(NO_TIER)).alias("from_tier"),
        F.coalesce("to_tier", F.lit(NO_TIER)).alias("to_tier"),
    ).agg(F.count(F.lit(1)).alias("customers"))


_LTV = "CAST(sum(total_price) AS DOUBLE)"


def _tier_sql(bands: Sequence[Band], value: str) -> str:
    parts = " ".join(
        f"WHEN {value} {'>=' if b.inclusive else '>'} {b.bound} THEN '{b.label}'" for b in bands
    )
    return f"CASE {parts} ELSE '{DEFAULT_TIER}' END"


# Equivalent SQL (DuckDB), checked by the tests, for the customer analyses.
CUSTOMER_LIFETIME_VALUE_SQL = with_clean_sales(
    f"""SELECT customer_id, count(*) AS transactions, {_LTV} AS lifetime_value,
       {_LTV} / nullif(count(total_price), 0) AS avg_transaction
FROM clean_sales GROUP BY customer_id"""
)

CUSTOMER_VALUE_TIERS_SQL = with_clean_sales(
    f"""SELECT customer_id, count(*) AS transactions, {_LTV} AS lifetime_value,
       {_LTV} / nullif(count(total_price), 0) AS avg_transaction,
       {_tier_sql(VALUE_TIERS, 'sum(total_price)')} AS value_tier
FROM clean_sales GROUP BY customer_id"""
)


def value_tier_summary_sql(bands: Sequence[Band]) -> str:
    return with_clean_sales(
        f"""SELECT value_tier, count(customer_id) AS customers,
       count(customer_id) * 100.0 / sum(count(customer_id)) OVER () AS customer_pct,
       CAST(sum(ltv) AS DOUBLE) / nullif(count(ltv), 0) AS avg_ltv, CAST(sum(ltv) AS DOUBLE) AS total_value
FROM (SELECT customer_id, sum(total_price) AS ltv, {_tier_sql(bands, 'sum(total_price)')} AS value_tier
      FROM clean_sales GROUP BY customer_id)
GROUP BY value_tier"""
    )


VALUE_TIER_SUMMARY_SQL = value_tier_summary_sql(VALUE_TIERS)
VALUE_TIER_SUMMARY_COMPACT_SQL = value_tier_summary_sql(COMPACT_VALUE_TIERS)
THREE_TIER_SUMMARY_SQL = value_tier_summary_sql(THREE_TIERS)

_RFM_CTE = """rfm AS (
    SELECT customer_id, max(CAST(transaction_time AS DATE)) AS last_purchase,
           count(DISTINCT CAST(transaction_time AS DATE)) AS frequency,
           CAST(sum(total_price) AS DOUBLE) AS monetary
    FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
),
rfm_full AS (
    SELECT customer_id, last_purchase,
           CAST(date_diff('day', last_purchase, (SELECT max(last_purchase) FROM rfm)) AS BIGINT) AS recency_days,
           CAST(frequency AS BIGINT) AS frequency, monetary
    FROM rfm
)"""

CUSTOMER_RFM_SQL = with_clean_sales(f", {_RFM_CTE}\nSELECT * FROM rfm_full").replace(")\n, rfm", "),\nrfm", 1)
CHURNED_CUSTOMERS_SQL = with_clean_sales(f", {_RFM_CTE}\nSELECT * FROM rfm_full WHERE recency_days > 180").replace(
    ")\n, rfm", "),\nrfm", 1
)

RFM_QUINTILE_SEGMENTS_SQL = with_clean_sales(
    f""", {_RFM_CTE},
pos AS (
    SELECT customer_id, count(*) OVER () AS n,
           row_number() OVER (ORDER BY recency_days ASC, customer_id) AS pr,
           row_number() OVER (ORDER BY frequency DESC, customer_id) AS pf,
           row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS pm
    FROM rfm_full
)
SELECT customer_id, r AS r_score, f AS f_score, m AS m_score, r * 100 + f * 10 + m AS rfm_code
FROM (SELECT customer_id,
             CAST(5 - floor(5 * (pr - 1) / n) AS BIGINT) AS r,
             CAST(5 - floor(5 * (pf - 1) / n) AS BIGINT) AS f,
             CAST(5 - floor(5 * (pm - 1) / n) AS BIGINT) AS m
      FROM pos)"""
).replace(")\n, rfm", "),\nrfm", 1)

TOP_CUSTOMERS_SQL = with_clean_sales(
    f"""SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS BIGINT) AS rank,
       customer_id, transactions, lifetime_value
FROM (SELECT customer_id, count(*) AS transactions, {_LTV} AS lifetime_value
      FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE lifetime_value IS NOT NULL
ORDER BY rank LIMIT 100"""
)

PARETO_REVENUE_SHARE_SQL = with_clean_sales(
    """SELECT CAST(p AS BIGINT) AS top_pct, CAST(ceil(n * p / 100.0) AS BIGINT) AS customers,
       CAST(sum(ltv) FILTER (WHERE 100 * (pos - 1) < n * p) AS DOUBLE) * 100.0 / nullif(CAST(sum(ltv) AS DOUBLE), 0)
           AS revenue_share_pct
FROM (SELECT ltv, row_number() OVER (ORDER BY ltv DESC, customer_id) AS pos, count(*) OVER () AS n
      FROM (SELECT customer_id, coalesce(sum(total_price), 0) AS ltv FROM clean_sales
            WHERE customer_id IS NOT NULL GROUP BY customer_id)),
     (VALUES (1), (5), (10), (20), (50)) AS t(p)
GROUP BY p, n"""
)

REPEAT_PURCHASE_RATE_SQL = with_clean_sales(
    """SELECT first_year, count(*) AS customers, count(*) FILTER (WHERE days >= 2) AS repeat_customers,
       count(*) FILTER (WHERE days >= 2) * 100.0 / count(*) AS repeat_pct
FROM (SELECT customer_id, CAST(year(min(transaction_time)) AS BIGINT) AS first_year,
             count(DISTINCT CAST(transaction_time AS DATE)) AS days
      FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY first_year"""
)

PURCHASE_GAP_STATS_SQL = with_clean_sales(
    """SELECT customer_id, count(*) AS gaps, avg(gap) AS mean_gap_days,
       CAST(min(gap) AS BIGINT) AS min_gap_days, CAST(max(gap) AS BIGINT) AS max_gap_days
FROM (SELECT customer_id, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap
      FROM (SELECT DISTINCT customer_id, CAST(transaction_time AS DATE) AS d
            FROM clean_sales WHERE customer_id IS NOT NULL))
WHERE gap IS NOT NULL GROUP BY customer_id"""
)

NEW_VS_RETURNING_MONTHLY_SQL = with_clean_sales(
    """SELECT month_start, CASE WHEN month_start = first THEN 'new' ELSE 'returning' END AS buyer_type,
       count(*) AS customers, CAST(sum(n) AS BIGINT) AS transactions, CAST(sum(amt) AS DOUBLE) AS revenue
FROM (SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS first
      FROM (SELECT customer_id, date_trunc('month', transaction_time)::DATE AS month_start,
                   count(*) AS n, sum(total_price) AS amt
            FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY ALL))
GROUP BY ALL"""
)

COHORT_RETENTION_SQL = with_clean_sales(
    """SELECT cohort_month, months_since, count(*) AS active_customers,
       max(count(*)) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
       count(*) * 100.0 / max(count(*)) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month)
           AS retention_pct
FROM (SELECT min(m) OVER (PARTITION BY customer_id) AS cohort_month,
             CAST(date_diff('month', min(m) OVER (PARTITION BY customer_id), m) AS BIGINT) AS months_since
      FROM (SELECT DISTINCT customer_id, date_trunc('month', transaction_time)::DATE AS m
            FROM clean_sales WHERE customer_id IS NOT NULL))
GROUP BY cohort_month, months_since"""
)

CUSTOMER_REGION_SPREAD_SQL = with_clean_sales(
    """SELECT regions, count(*) AS customers, CAST(sum(amt) AS DOUBLE) AS revenue
FROM (SELECT customer_id, CAST(count(DISTINCT region) AS BIGINT) AS regions, sum(total_price) AS amt
      FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY regions"""
)

TIER_MIGRATION_BY_YEAR_SQL = with_clean_sales(
    f"""SELECT from_year, coalesce(a.tier, 'None') AS from_tier, coalesce(b.tier, 'None') AS to_tier,
       count(*) AS customers
FROM (SELECT customer_id, year, {_tier_sql(VALUE_TIERS, 'sum(total_price)')} AS tier
      FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY customer_id, year) a
FULL OUTER JOIN (SELECT customer_id, year - 1 AS py, {_tier_sql(VALUE_TIERS, 'sum(total_price)')} AS tier
      FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY customer_id, year) b
  ON a.customer_id = b.customer_id AND a.year = b.py
CROSS JOIN LATERAL (SELECT coalesce(a.year, b.py) AS from_year)
WHERE from_year IN (SELECT DISTINCT year FROM clean_sales WHERE customer_id IS NOT NULL)
  AND from_year + 1 IN (SELECT DISTINCT year FROM clean_sales WHERE customer_id IS NOT NULL)
GROUP BY ALL"""
)
