"""The combined sales report and SQL access to the analyses."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.caching import cached
from salescope.operators.measures import avg_amount, revenue, transactions, units_sold
from salescope.plans import accounts, approx, corrections, customers, forecasting, ingest, products, quality, sales, trends
from salescope.plans.ingest import with_clean_sales
from salescope.sources.snapshots import SnapshotStore
from salescope.sources.tables import RetailTables

REPORT_DIMENSIONS = ("category", "region", "payment_method", "day_of_week", "year")


def sales_report(clean: DataFrame, dimensions=REPORT_DIMENSIONS) -> DataFrame:
    """Every one-level summary of the report plus the grand total, from one
    scan: grouping sets expand each sale once per dimension and the partial
    aggregate collapses them before the shuffle.

    ``dimension`` names the summary ('total' for the grand total) and
    ``member`` is the group value as text (NULL for a NULL value).
    """
    keys = [F.col(d).cast("string").alias(d) for d in dimensions]
    sets = [[F.col(d)] for d in dimensions] + [[]]
    projected = clean.select(*keys, "total_price", "quantity")
    grouped = projected.groupingSets(sets, *[F.col(d) for d in dimensions]).agg(
        transactions(), revenue(), avg_amount(), units_sold(), F.grouping_id().alias("_gid")
    )
    n = len(dimensions)
    dim_name = None
    member = None
    for i, d in enumerate(dimensions):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == F.lit(gid)
        dim_name = F.when(cond, F.lit(d)) if dim_name is None else dim_name.when(cond, F.lit(d))
        member = F.when(cond, F.col(d)) if member is None else member.when(cond, F.col(d))
    return grouped.select(
        dim_name.otherwise(F.lit("total")).alias("dimension"),
        member.alias("member"),
        "transactions",
        "revenue",
        "avg_transaction",
        "units_sold",
    )


# The analyses of the full run, with the column that names each row of their result.
FULL_RUN: dict[str, tuple[Callable[[DataFrame], DataFrame], str | None]] = {
    "category_performance": (sales.category_performance, "category"),
    "value_tier_summary": (customers.value_tier_summary, "value_tier"),
    "regional_performance": (sales.regional_performance, "region"),
    "weekday_performance": (trends.weekday_performance, "day_of_week"),
    "annual_trend": (trends.annual_trend, "year"),
    "payment_mix": (sales.payment_mix, "payment_method"),
    "business_kpis": (sales.business_kpis, None),
    "category_region_revenue": (sales.category_region_revenue, "category"),
    "key_findings": (sales.key_findings, None),
}


def unpivoted(result: DataFrame, analysis: str, key: str | None) -> DataFrame:
    """A result as one row per measure: analysis, member, region, measure, value.
    ``region`` names the second key of a result by category and region."""
    text = F.lit(None).cast("string")
    member = F.col(key).cast("string") if key else text
    region = F.col("region") if key != "region" and "region" in result.columns else text
    measures = [c for c in result.columns if c not in (key, "region")]
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    return result.select(F.lit(analysis).alias("analysis"), member.alias("member"), region.alias("region"), F.inline(pairs))


def full_analysis_run(spark: SparkSession, raw: DataFrame, store_root: str) -> DataFrame:
    """Build and store the clean sales fact, run every analysis of the report on
    it, and return all their results in one stored table.

    The raw table is read once.  The stored fact is shared through the cache
    while the analyses run; where it doesn't fit, they read the stored columns.
    """
    run = SnapshotStore(spark, store_root).begin()
    with cached(run.write("sales", ingest.clean_sales(raw))) as fact:
        results = [unpivoted(analysis(fact), name, key) for name, (analysis, key) in FULL_RUN.items()]
        table = run.write("results", reduce(DataFrame.unionByName, results).coalesce(1))  # a few hundred rows
    run.commit()
    return table


# Analyses exposed as SQL views, by view name.
SALES_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "category_performance": sales.category_performance,
    "top_categories": sales.top_categories,
    "regional_performance": sales.regional_performance,
    "payment_mix": sales.payment_mix,
    "segment_performance": sales.segment_performance,
    "payment_method_trend": sales.payment_method_trend,
    "regional_category_leaders": sales.regional_category_leaders,
    "category_region_revenue": sales.category_region_revenue,
    "regional_customer_reach": sales.regional_customer_reach,
    "region_payment_mix": sales.region_payment_mix,
    "hour_of_day_profile": sales.hour_of_day_profile,
    "discount_impact": sales.discount_impact,
    "business_kpis": sales.business_kpis,
    "key_findings": sales.key_findings,
    "table_shape": sales.table_shape,
    "distinct_customers": sales.distinct_customers,
    "preview_transactions": sales.preview_transactions,
    "net_amount": sales.net_amounts,
    "calendar_columns": sales.calendar_columns,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "customer_value_tiers": customers.customer_value_tiers,
    "value_tier_summary": customers.value_tier_summary,
    "value_tier_summary_compact": lambda s: customers.value_tier_summary(s, customers.COMPACT_VALUE_TIERS),
    "three_tier_summary": lambda s: customers.value_tier_summary(s, customers.THREE_TIERS),
    "customer_rfm": customers.customer_rfm,
    "churned_customers": customers.churned_customers,
    "rfm_quintile_segments": customers.rfm_quintile_segments,
    "top_customers": customers.top_customers,
    "pareto_revenue_share": customers.pareto_revenue_share,
    "repeat_purchase_rate": customers.repeat_purchase_rate,
    "purchase_gap_stats": customers.purchase_gap_stats,
    "new_vs_returning_monthly": customers.new_vs_returning_monthly,
    "cohort_retention": customers.cohort_retention,
    "customer_region_spread": customers.customer_region_spread,
    "tier_migration_by_year": customers.tier_migration_by_year,
    "weekday_performance": trends.weekday_performance,
    "annual_trend": trends.annual_trend,
    "annual_growth": trends.annual_growth,
    "category_yoy_growth": trends.category_yoy_growth,
    "category_month_revenue": trends.category_month_revenue,
    "monthly_seasonality": trends.monthly_seasonality,
    "daily_revenue": trends.daily_revenue,
    "rolling_28day_revenue": trends.rolling_28day_revenue,
    "month_over_month_growth": trends.month_over_month_growth,
    "ytd_cumulative_revenue": trends.ytd_cumulative_revenue,
    "top_products_per_category": products.top_products_per_category,
    "category_affinity_pairs": products.category_affinity_pairs,
    "sales_report": sales_report,
}

# Analyses that also read the raw feed or the master tables, by view name.
TABLE_VIEWS: dict[str, Callable[[DataFrame, RetailTables], DataFrame]] = {
    "quarantine_invalid_transactions": lambda s, t: ingest.quarantined_sales(t.transactions),
    "product_performance": lambda s, t: products.product_performance(s, t.catalog),
    "unsold_products": lambda s, t: products.unsold_products(s, t.catalog),
    "list_price_deviation": lambda s, t: products.list_price_deviation(s, t.catalog),
    "category_mismatch": lambda s, t: products.category_mismatch(s, t.catalog),
    "transaction_quality_report": lambda s, t: quality.transaction_quality_report(t.transactions),
    "duplicate_transactions": lambda s, t: quality.duplicate_transactions(t.transactions),
    "late_arrival_summary": lambda s, t: quality.late_arrival_summary(t.transactions),
    "orphan_references": lambda s, t: quality.orphan_references(s, t.accounts, t.account_updates, t.catalog),
    "batch_reconciliation": lambda s, t: quality.batch_reconciliation(t.transactions, t.batches),
    "customer_history_scd2": lambda s, t: accounts.build_customer_history(t.accounts, t.account_updates),
    "customer_current_profile": lambda s, t: accounts.customer_current_profile(
        accounts.build_customer_history(t.accounts, t.account_updates), s
    ),
    "enriched_transactions": lambda s, t: accounts.enriched_transactions(
        s, t.catalog, accounts.build_customer_history(t.accounts, t.account_updates)
    ),
    "segment_revenue_point_in_time": lambda s, t: accounts.segment_revenue_point_in_time(
        s, accounts.build_customer_history(t.accounts, t.account_updates)
    ),
    "transaction_corrections_merge": lambda s, t: corrections.corrected_sales(s, t.corrections),
    "approx_unique_customers_monthly": lambda s, t: approx.approx_unique_customers_monthly(s),
    "price_quantiles_approx": lambda s, t: approx.price_quantiles_approx(s),
    "sampled_revenue_estimate": lambda s, t: approx.sampled_revenue_estimate(s),
    "approx_top_products": lambda s, t: approx.approx_top_products(s),
    "monthly_revenue_forecast": lambda s, t: forecasting.monthly_revenue_forecast(s),
}

REVENUE_BY_CATEGORY_AND_REGION = """
SELECT category, region, CAST(sum(total_price) AS DOUBLE) AS revenue
FROM sales
GROUP BY category, region
"""


def register_sales_views(spark: SparkSession, clean: DataFrame, tables: RetailTables | None = None) -> list[str]:
    """Register 'sales' over the clean fact and one temporary view per
    analysis under its name; return the view names.  With ``tables``, the
    analyses that also read the raw feed or master tables are registered too.
    Views are lazy: a SQL query over one of them plans the analysis like the
    DataFrame call would.  Model training and jobs that write tables are not
    registered, since defining them would train or write."""
    clean.createOrReplaceTempView("sales")
    names = ["sales"]
    for name, analysis in SALES_VIEWS.items():
        analysis(clean).createOrReplaceTempView(name)
        names.append(name)
    if tables is not None:
        for name, with_tables in TABLE_VIEWS.items():
            with_tables(clean, tables).createOrReplaceTempView(name)
            names.append(name)
    return names


def sql_views(spark: SparkSession, clean: DataFrame, tables: RetailTables | None = None) -> DataFrame:
    """Register the views and answer 'revenue per category and region' in SQL."""
    register_sales_views(spark, clean, tables)
    return spark.sql(REVENUE_BY_CATEGORY_AND_REGION)


# Equivalent SQL (DuckDB), checked by the tests, for the report and the SQL answer.
SQL_VIEWS_SQL = with_clean_sales(
    "SELECT category, region, CAST(sum(total_price) AS DOUBLE) AS revenue FROM clean_sales GROUP BY category, region"
)

SALES_REPORT_SQL = with_clean_sales(
    """SELECT CASE WHEN grouping(category) = 0 THEN 'category' WHEN grouping(region) = 0 THEN 'region'
            WHEN grouping(payment_method) = 0 THEN 'payment_method' WHEN grouping(day_of_week) = 0 THEN 'day_of_week'
            WHEN grouping(y) = 0 THEN 'year' ELSE 'total' END AS dimension,
       coalesce(category, region, payment_method, day_of_week, y) AS member,
       count(*) AS transactions, CAST(sum(total_price) AS DOUBLE) AS revenue,
       CAST(sum(total_price) AS DOUBLE) / nullif(count(total_price), 0) AS avg_transaction,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM (SELECT *, CAST(year AS VARCHAR) AS y FROM clean_sales)
GROUP BY GROUPING SETS ((category), (region), (payment_method), (day_of_week), (y), ())"""
)
