"""Sales summaries by category, region, payment method and segment, and the
whole-business KPIs.

Each function takes the clean sales fact and returns a lazy DataFrame.  Every
summary is one hash aggregate (partial per task, final after one shuffle on
the group key); the per-group rows are then few, so ranks and shares over
them are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import hour_of_day
from salescope.operators.measures import (
    avg_amount,
    distinct_count_with_null,
    revenue,
    transactions,
    units_sold,
)
from salescope.operators.ranking import rank_rows, top_k_per_group
from salescope.operators.shares import share_of_total
from salescope.plans.ingest import CLEAN_COLUMNS, with_clean_sales


def _by_revenue(key: str) -> list[Column]:
    return [F.col("revenue").desc_nulls_last(), F.col(key).asc_nulls_last()]


def category_performance(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, mean sale and units per category, ranked by revenue."""
    summary = sales.groupBy("category").agg(transactions(), revenue(), avg_amount(), units_sold())
    ranked = rank_rows(summary, _by_revenue("category"))
    return ranked.select("rank", "category", "transactions", "revenue", "avg_transaction", "units_sold").orderBy(
        "rank"
    )


def top_categories(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue categories, as the report prints them."""
    return category_performance(sales).where(F.col("rank") <= k)


def regional_performance(sales: DataFrame) -> DataFrame:
    """Regions ranked by revenue, with transactions and mean sale."""
    summary = sales.groupBy("region").agg(transactions(), revenue(), avg_amount())
    ranked = rank_rows(summary, _by_revenue("region"))
    return ranked.select("rank", "region", "transactions", "revenue", "avg_transaction").orderBy("rank")


def payment_mix(sales: DataFrame) -> DataFrame:
    """Revenue, transactions, mean sale and share of transactions per payment method."""
    summary = sales.groupBy("payment_method").agg(transactions(), revenue(), avg_amount())
    return summary.select(
        "payment_method",
        "transactions",
        "revenue",
        "avg_transaction",
        share_of_total("transactions").alias("usage_pct"),
    ).orderBy(*_by_revenue("payment_method"))


def payment_method_trend(sales: DataFrame) -> DataFrame:
    """Per year and payment method: transactions, revenue and the method's
    share of that year's transactions, to see tenders shift over time."""
    summary = sales.groupBy("year", "payment_method").agg(transactions(), revenue())
    return summary.select(
        "year",
        "payment_method",
        "transactions",
        "revenue",
        share_of_total("transactions", within=["year"]).alias("usage_pct"),
    )


def regional_category_leaders(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue categories in each region, with the
    category's share of the region's revenue."""
    per_pair = sales.groupBy("region", "category").agg(transactions(), F.sum("total_price").alias("_amt"))
    region_total = F.sum("_amt").over(Window.partitionBy("region"))
    shared = per_pair.select(
        "region",
        "category",
        "transactions",
        F.col("_amt").cast("double").alias("revenue"),
        F.try_divide(F.col("_amt").cast("double") * F.lit(100.0), region_total.cast("double")).alias(
            "revenue_share_pct"
        ),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()]
    ranked = top_k_per_group(shared, ["region"], order, k)
    return ranked.select("region", "rank", "category", "transactions", "revenue", "revenue_share_pct")


def segment_performance(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, mean sale and buyers per segment recorded on the sale."""
    return sales.groupBy("customer_segment").agg(
        transactions(),
        revenue(),
        avg_amount(),
        distinct_count_with_null("customer_id", "customers"),
    )


def category_region_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per (category, region) pair that occurs."""
    return sales.groupBy("category", "region").agg(revenue())


def regional_customer_reach(sales: DataFrame) -> DataFrame:
    """Revenue and distinct customers per region; a customer counts in every
    region they bought in."""
    return sales.groupBy("region").agg(revenue(), distinct_count_with_null("customer_id", "unique_customers"))


def region_payment_mix(sales: DataFrame) -> DataFrame:
    """Share of each payment method within each region, by transactions."""
    summary = sales.groupBy("region", "payment_method").agg(transactions(), revenue())
    return summary.select(
        "region",
        "payment_method",
        "transactions",
        "revenue",
        share_of_total("transactions", within=["region"]).alias("usage_pct"),
    )


def hour_of_day_profile(sales: DataFrame) -> DataFrame:
    """Sales by weekday and hour of day, with each cell's share of all sales."""
    summary = sales.groupBy("day_of_week", hour_of_day("transaction_time").alias("hour")).agg(
        transactions(), revenue()
    )
    return summary.select(
        "day_of_week", "hour", "transactions", "revenue", share_of_total("transactions").alias("share_pct")
    )


def discount_impact(sales: DataFrame) -> DataFrame:
    """Per category: gross revenue, revenue given away as discount, and net revenue.

    Sums are exact decimals, so gross = discount + net holds exactly before
    the cast to double.
    """
    priced = sales.where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("discount").isNotNull()
    )
    gross = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")
    given = gross * F.col("discount")
    summary = priced.groupBy("category").agg(
        transactions(),
        F.sum(gross).alias("_gross"),
        F.sum(given).alias("_given"),
        F.sum(gross - given).alias("_net"),
    )
    return summary.select(
        "category",
        "transactions",
        F.col("_gross").cast("double").alias("gross_revenue"),
        F.col("_given").cast("double").alias("discount_amount"),
        F.col("_net").cast("double").alias("net_revenue"),
        F.try_divide(F.col("_given").cast("double") * F.lit(100.0), F.col("_gross").cast("double")).alias(
            "discount_pct"
        ),
    )


def _unique_customers() -> Column:
    # count(DISTINCT x) skips NULL; one more when any NULL is present.
    return (
        F.count_distinct("customer_id") + F.coalesce(F.max(F.col("customer_id").isNull().cast("bigint")), F.lit(0))
    ).cast("bigint")


def business_kpis(sales: DataFrame) -> DataFrame:
    """Eight whole-business KPIs in one row (also for an empty input).

    One aggregate: the two distinct counts are planned through one Expand, so
    the fact is scanned once.
    """
    totals = sales.agg(
        F.sum("total_price").alias("_revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count("total_price").alias("_priced"),
        units_sold(),
        _unique_customers().alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    rev = F.col("_revenue").cast("double")
    return totals.select(
        rev.alias("revenue"),
        "transactions",
        F.try_divide(rev, F.col("_priced")).alias("avg_transaction"),
        "units_sold",
        "unique_customers",
        "unique_products",
        F.try_divide(rev, F.col("unique_customers")).alias("revenue_per_customer"),
        F.try_divide(F.col("transactions").cast("double"), F.col("unique_customers")).alias(
            "transactions_per_customer"
        ),
    )


def key_findings(sales: DataFrame) -> DataFrame:
    """Headline figures: rows, revenue, customers and revenue per customer."""
    kpis = business_kpis(sales)
    return kpis.select(
        F.col("transactions").alias("row_count"), "revenue", "unique_customers", "revenue_per_customer"
    )


def table_shape(sales: DataFrame) -> DataFrame:
    """Rows and columns of the clean sales table."""
    return sales.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(sales.columns)).cast("bigint").alias("column_count")
    )


def distinct_customers(sales: DataFrame) -> DataFrame:
    """The distinct customer ids that bought anything (NULL once if present)."""
    return sales.select("customer_id").distinct()


def preview_transactions(sales: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` sales by transaction id (a top-k, not a full sort)."""
    return sales.select(*CLEAN_COLUMNS).orderBy("transaction_id").limit(n)


def net_amounts(sales: DataFrame) -> DataFrame:
    """Net amount of each sale line with its factors."""
    return sales.select("transaction_id", "quantity", "unit_price", "discount", "total_price")


def calendar_columns(sales: DataFrame) -> DataFrame:
    """Calendar parts of each sale, read from the zone-less time."""
    return sales.select("transaction_id", "transaction_time", "year", "month", "day_of_week")


_REV = "CAST(sum(total_price) AS DOUBLE)"
_AVG = "CAST(sum(total_price) AS DOUBLE) / nullif(count(total_price), 0)"
_UNIQ = "(count(DISTINCT customer_id) + CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END)"

# Equivalent SQL (DuckDB), checked by the tests, for the summaries above, over the clean sales CTE.
CATEGORY_PERFORMANCE_SQL = with_clean_sales(
    f"""SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS BIGINT) AS rank,
       category, transactions, revenue, avg_transaction, units_sold
FROM (SELECT category, count(*) AS transactions, {_REV} AS revenue, {_AVG} AS avg_transaction,
             CAST(sum(quantity) AS BIGINT) AS units_sold
      FROM clean_sales GROUP BY category)
ORDER BY rank"""
)

TOP_CATEGORIES_SQL = CATEGORY_PERFORMANCE_SQL.replace("ORDER BY rank", "QUALIFY rank <= 5 ORDER BY rank")

REGIONAL_PERFORMANCE_SQL = with_clean_sales(
    f"""SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, region ASC NULLS LAST) AS BIGINT) AS rank,
       region, transactions, revenue, avg_transaction
FROM (SELECT region, count(*) AS transactions, {_REV} AS revenue, {_AVG} AS avg_transaction
      FROM clean_sales GROUP BY region)
ORDER BY rank"""
)

PAYMENT_MIX_SQL = with_clean_sales(
    f"""SELECT payment_method, count(*) AS transactions, {_REV} AS revenue, {_AVG} AS avg_transaction,
       count(*) * 100.0 / sum(count(*)) OVER () AS usage_pct
FROM clean_sales GROUP BY payment_method"""
)

PAYMENT_METHOD_TREND_SQL = with_clean_sales(
    f"""SELECT year, payment_method, count(*) AS transactions, {_REV} AS revenue,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY year) AS usage_pct
FROM clean_sales GROUP BY year, payment_method"""
)

REGIONAL_CATEGORY_LEADERS_SQL = with_clean_sales(
    """SELECT region, rank, category, transactions, revenue, revenue_share_pct FROM (
  SELECT region, category, transactions, CAST(amt AS DOUBLE) AS revenue,
         CAST(amt AS DOUBLE) * 100.0 / CAST(sum(amt) OVER (PARTITION BY region) AS DOUBLE) AS revenue_share_pct,
         CAST(row_number() OVER (PARTITION BY region ORDER BY CAST(amt AS DOUBLE) DESC NULLS LAST,
                                 category ASC NULLS LAST) AS BIGINT) AS rank
  FROM (SELECT region, category, count(*) AS transactions, sum(total_price) AS amt
        FROM clean_sales GROUP BY region, category))
WHERE rank <= 3"""
)

SEGMENT_PERFORMANCE_SQL = with_clean_sales(
    f"""SELECT customer_segment, count(*) AS transactions, {_REV} AS revenue, {_AVG} AS avg_transaction,
       {_UNIQ} AS customers
FROM clean_sales GROUP BY customer_segment"""
)

CATEGORY_REGION_REVENUE_SQL = with_clean_sales(
    f"SELECT category, region, {_REV} AS revenue FROM clean_sales GROUP BY category, region"
)

REGIONAL_CUSTOMER_REACH_SQL = with_clean_sales(
    f"SELECT region, {_REV} AS revenue, {_UNIQ} AS unique_customers FROM clean_sales GROUP BY region"
)

REGION_PAYMENT_MIX_SQL = with_clean_sales(
    f"""SELECT region, payment_method, count(*) AS transactions, {_REV} AS revenue,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY region) AS usage_pct
FROM clean_sales GROUP BY region, payment_method"""
)

HOUR_OF_DAY_PROFILE_SQL = with_clean_sales(
    f"""SELECT day_of_week, CAST(hour(transaction_time) AS BIGINT) AS hour, count(*) AS transactions,
       {_REV} AS revenue, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM clean_sales GROUP BY ALL"""
)

DISCOUNT_IMPACT_SQL = with_clean_sales(
    """SELECT category, count(*) AS transactions,
       CAST(sum(g) AS DOUBLE) AS gross_revenue, CAST(sum(g * discount) AS DOUBLE) AS discount_amount,
       CAST(sum(g - g * discount) AS DOUBLE) AS net_revenue,
       CAST(sum(g * discount) AS DOUBLE) * 100.0 / nullif(CAST(sum(g) AS DOUBLE), 0) AS discount_pct
FROM (SELECT *, CAST(quantity AS DECIMAL(18,0)) * unit_price AS g FROM clean_sales
      WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL)
GROUP BY category"""
)

BUSINESS_KPIS_SQL = with_clean_sales(
    f"""SELECT {_REV} AS revenue, count(*) AS transactions, {_AVG} AS avg_transaction,
       CAST(sum(quantity) AS BIGINT) AS units_sold, {_UNIQ} AS unique_customers,
       count(DISTINCT product_id) AS unique_products,
       {_REV} / nullif({_UNIQ}, 0) AS revenue_per_customer,
       CAST(count(*) AS DOUBLE) / nullif({_UNIQ}, 0) AS transactions_per_customer
FROM clean_sales"""
)

KEY_FINDINGS_SQL = with_clean_sales(
    f"""SELECT count(*) AS row_count, {_REV} AS revenue, {_UNIQ} AS unique_customers,
       {_REV} / nullif({_UNIQ}, 0) AS revenue_per_customer
FROM clean_sales"""
)

TABLE_SHAPE_SQL = with_clean_sales("SELECT count(*) AS row_count, CAST(17 AS BIGINT) AS column_count FROM clean_sales")

DISTINCT_CUSTOMERS_SQL = with_clean_sales("SELECT DISTINCT customer_id FROM clean_sales")

PREVIEW_TRANSACTIONS_SQL = with_clean_sales("SELECT * FROM clean_sales ORDER BY transaction_id LIMIT 5")

NET_AMOUNT_SQL = with_clean_sales(
    "SELECT transaction_id, quantity, unit_price, discount, total_price FROM clean_sales"
)

CALENDAR_COLUMNS_SQL = with_clean_sales(
    "SELECT transaction_id, transaction_time, year, month, day_of_week FROM clean_sales"
)
