"""Runnable queries: each takes a Spark session and the folder holding the
raw tables (``NAME.parquet``) and returns a lazy DataFrame.

These are thin compositions: read with declared schemas, build the clean
sales fact, and hand it to the analysis.  Nothing runs until the caller acts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.plans import (
    accounts,
    approx,
    corrections,
    customers,
    daily_summary,
    features,
    forecasting,
    ingest,
    insights,
    loading,
    prediction,
    pricing,
    products,
    quality,
    recommend,
    report,
    restatement,
    sale_history,
    sales,
    segmentation,
    trends,
    warehouse,
)
from salescope.operators.caching import prepare_fact
from salescope.sources.snapshots import fresh_work_root
from salescope.streaming import jobs as streaming
from salescope.sources.tables import RetailTables


def load_clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales fact built from the raw sales table under ``base_dir``."""
    return ingest.clean_sales(RetailTables(spark, base_dir).transactions)


def transactions_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean sales fact, built lazily from the raw table."""
    return load_clean_sales(spark, base_dir)


def prepared_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean sales fact spread over the session's shuffle partitions by
    sale id, ready to be shared by several analyses."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return prepare_fact(load_clean_sales(spark, base_dir), partitions, "transaction_id")


def transaction_ingest(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the ingest job: write clean sales and quarantine under
    ``store_root`` (by default a new folder under spark.checkpoint.dir) and
    return the stored clean sales."""
    root = store_root or fresh_work_root(spark, "transaction_ingest")
    sales_table, _ = ingest.run_ingest(spark, RetailTables(spark, base_dir).transactions, root)
    return sales_table


def quarantine_invalid_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept sale versions that fail a rule, with the first failing reason."""
    return ingest.quarantined_sales(RetailTables(spark, base_dir).transactions)


def category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, revenue, mean sale and units per category, ranked by revenue."""
    return sales.category_performance(load_clean_sales(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest-revenue categories."""
    return sales.top_categories(load_clean_sales(spark, base_dir))


def regional_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions ranked by revenue, with transactions and mean sale."""
    return sales.regional_performance(load_clean_sales(spark, base_dir))


def payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, transactions, mean sale and share of transactions per payment method."""
    return sales.payment_mix(load_clean_sales(spark, base_dir))


def payment_method_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment-method share of transactions per year."""
    return sales.payment_method_trend(load_clean_sales(spark, base_dir))


def regional_category_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three highest-revenue categories in each region."""
    return sales.regional_category_leaders(load_clean_sales(spark, base_dir))


def segment_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, revenue, mean sale and buyers per segment recorded on the sale."""
    return sales.segment_performance(load_clean_sales(spark, base_dir))


def category_region_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per category and region pair."""
    return sales.category_region_revenue(load_clean_sales(spark, base_dir))


def regional_customer_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and distinct customers per region."""
    return sales.regional_customer_reach(load_clean_sales(spark, base_dir))


def region_payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each payment method within each region."""
    return sales.region_payment_mix(load_clean_sales(spark, base_dir))


def hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by weekday and hour of day, for staffing and promotions."""
    return sales.hour_of_day_profile(load_clean_sales(spark, base_dir))


def discount_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross revenue, revenue given away as discount, and net revenue per category."""
    return sales.discount_impact(load_clean_sales(spark, base_dir))


def business_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight whole-business KPIs in one row."""
    return sales.business_kpis(load_clean_sales(spark, base_dir))


def key_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures: rows, revenue, customers and revenue per customer."""
    return sales.key_findings(load_clean_sales(spark, base_dir))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the clean sales table."""
    return sales.table_shape(load_clean_sales(spark, base_dir))


def distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct customer ids that bought anything."""
    return sales.distinct_customers(load_clean_sales(spark, base_dir))


def preview_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five sales by transaction id."""
    return sales.preview_transactions(load_clean_sales(spark, base_dir))


def net_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net amount of each sale line with its factors."""
    return sales.net_amounts(load_clean_sales(spark, base_dir))


def calendar_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month and weekday of each sale."""
    return sales.calendar_columns(load_clean_sales(spark, base_dir))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, lifetime value and mean order per customer."""
    return customers.customer_lifetime_value(load_clean_sales(spark, base_dir))


def customer_value_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value tier per customer: VIP, High, Medium or Low."""
    return customers.customer_value_tiers(load_clean_sales(spark, base_dir))


def value_tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, share, mean and total lifetime value per value tier."""
    return customers.value_tier_summary(load_clean_sales(spark, base_dir))


def value_tier_summary_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tier summary with bounds 8,000 / 4,000 / 1,500."""
    return customers.value_tier_summary(load_clean_sales(spark, base_dir), customers.COMPACT_VALUE_TIERS)


def three_tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three tiers: High above 5,000, Medium from 2,000, else Low."""
    return customers.value_tier_summary(load_clean_sales(spark, base_dir), customers.THREE_TIERS)


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer at the end of the period."""
    return customers.customer_rfm(load_clean_sales(spark, base_dir))


def churned_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with no purchase in the last 180 days, with their value."""
    return customers.churned_customers(load_clean_sales(spark, base_dir))


def rfm_quintile_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM scores 1..5 by exact quintile and their combined code."""
    return customers.rfm_quintile_segments(load_clean_sales(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 customers with the highest lifetime value."""
    return customers.top_customers(load_clean_sales(spark, base_dir))


def pareto_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue share of the top 1, 5, 10, 20 and 50 percent of customers."""
    return customers.pareto_revenue_share(load_clean_sales(spark, base_dir))


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per first-purchase year, the share of customers who bought again."""
    return customers.repeat_purchase_rate(load_clean_sales(spark, base_dir))


def purchase_gap_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between consecutive purchase dates per customer."""
    return customers.purchase_gap_stats(load_clean_sales(spark, base_dir))


def new_vs_returning_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue and buyers split into new and returning customers."""
    return customers.new_vs_returning_monthly(load_clean_sales(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cohorts and how many of them buy again k months later."""
    return customers.cohort_retention(load_clean_sales(spark, base_dir))


def customer_region_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of the number of regions each customer buys in."""
    return customers.customer_region_spread(load_clean_sales(spark, base_dir))


def tier_migration_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers moving between value tiers from one year to the next."""
    return customers.tier_migration_by_year(load_clean_sales(spark, base_dir))


def weekday_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, transactions and mean sale per weekday."""
    return trends.weekday_performance(load_clean_sales(spark, base_dir))


def annual_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and transactions per year."""
    return trends.annual_trend(load_clean_sales(spark, base_dir))


def annual_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per year with the prior year and the growth rate."""
    return trends.annual_growth(load_clean_sales(spark, base_dir))


def category_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and year, revenue and growth against the previous year."""
    return trends.category_yoy_growth(load_clean_sales(spark, base_dir))


def category_month_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, transactions and units per category and month."""
    return trends.category_month_revenue(load_clean_sales(spark, base_dir))


def monthly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, transactions and seasonal index per calendar month."""
    return trends.monthly_seasonality(load_clean_sales(spark, base_dir))


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, transactions and distinct buyers per day."""
    return trends.daily_revenue(load_clean_sales(spark, base_dir))


def rolling_28day_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 28-day revenue for every day of the period."""
    return trends.rolling_28day_revenue(load_clean_sales(spark, base_dir))


def month_over_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue with change against the previous month."""
    return trends.month_over_month_growth(load_clean_sales(spark, base_dir))


def ytd_cumulative_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date running revenue per month."""
    return trends.ytd_cumulative_revenue(load_clean_sales(spark, base_dir))


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and buyers per product with its catalog category."""
    t = RetailTables(spark, base_dir)
    return products.product_performance(load_clean_sales(spark, base_dir), t.catalog)


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best-selling products by revenue in each category."""
    return products.top_products_per_category(load_clean_sales(spark, base_dir))


def unsold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog products with no clean sale."""
    t = RetailTables(spark, base_dir)
    return products.unsold_products(load_clean_sales(spark, base_dir), t.catalog)


def list_price_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far realised prices sit from list prices, per catalog category."""
    t = RetailTables(spark, base_dir)
    return products.list_price_deviation(load_clean_sales(spark, base_dir), t.catalog)


def category_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales whose recorded category differs from the catalog, per pair."""
    t = RetailTables(spark, base_dir)
    return products.category_mismatch(load_clean_sales(spark, base_dir), t.catalog)


def category_affinity_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories bought together on one day: support, confidence and lift."""
    return products.category_affinity_pairs(load_clean_sales(spark, base_dir))


def transaction_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, non-canonical text and out-of-range values per raw column."""
    return quality.transaction_quality_report(RetailTables(spark, base_dir).transactions)


def duplicate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale ids delivered more than once, repeats told from changed re-sends."""
    return quality.duplicate_transactions(RetailTables(spark, base_dir).transactions)


def late_arrival_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lateness buckets of raw rows per sale month."""
    return quality.late_arrival_summary(RetailTables(spark, base_dir).transactions)


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales whose customer or product is unknown to the master tables."""
    t = RetailTables(spark, base_dir)
    return quality.orphan_references(load_clean_sales(spark, base_dir), t.accounts, t.account_updates, t.catalog)


def batch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared against landed rows per load batch."""
    t = RetailTables(spark, base_dir)
    return quality.batch_reconciliation(t.transactions, t.batches)


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer history built from the account master and its change feed."""
    t = RetailTables(spark, base_dir)
    return accounts.build_customer_history(t.accounts, t.account_updates)


def customer_history_scd2(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the change feed into the stored history (under ``store_root``,
    by default a folder under spark.checkpoint.dir) and return the history."""
    t = RetailTables(spark, base_dir)
    root = store_root or fresh_work_root(spark, "customer_history")
    return accounts.merge_customer_history(spark, t.accounts, t.account_updates, root)


def customer_current_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current master attributes per customer with a purchase summary."""
    return accounts.customer_current_profile(customer_history(spark, base_dir), load_clean_sales(spark, base_dir))


def enriched_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale with catalog attributes and the customer's current segment and region."""
    t = RetailTables(spark, base_dir)
    return accounts.enriched_transactions(load_clean_sales(spark, base_dir), t.catalog, customer_history(spark, base_dir))


def segment_revenue_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per segment as held by the customer at the time of each sale."""
    return accounts.segment_revenue_point_in_time(load_clean_sales(spark, base_dir), customer_history(spark, base_dir))


def corrected_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales with the whole corrections feed applied (no writes)."""
    t = RetailTables(spark, base_dir)
    return corrections.corrected_sales(load_clean_sales(spark, base_dir), t.corrections)


def transaction_corrections_merge(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the corrections feed into the stored sales fact (under
    ``store_root``, by default a folder under spark.checkpoint.dir)."""
    t = RetailTables(spark, base_dir)
    root = store_root or fresh_work_root(spark, "corrected_sales")
    return corrections.merge_corrections(spark, load_clean_sales(spark, base_dir), t.corrections, root)


def incremental_batch_load(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every committed batch into the stored fact (under ``store_root``,
    by default a new folder under spark.checkpoint.dir) and report per batch."""
    t = RetailTables(spark, base_dir)
    root = store_root or fresh_work_root(spark, "incremental_batch_load")
    return loading.incremental_batch_load(spark, t.transactions, t.batches, root)


def approx_unique_customers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buyers per month (HyperLogLog)."""
    return approx.approx_unique_customers_monthly(load_clean_sales(spark, base_dir))


def price_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of sale amounts per category."""
    return approx.price_quantiles_approx(load_clean_sales(spark, base_dir))


def sampled_revenue_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per region estimated from a 1% hash sample."""
    return approx.sampled_revenue_estimate(load_clean_sales(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose units reach 0.1% of all units."""
    return approx.approx_top_products(load_clean_sales(spark, base_dir))


def sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All one-level summaries of the report and the total, from one scan."""
    return report.sales_report(load_clean_sales(spark, base_dir))


def sql_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the analyses as SQL views and answer revenue by category and region in SQL."""
    return report.sql_views(spark, load_clean_sales(spark, base_dir), RetailTables(spark, base_dir))


def _stream_roots(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new store folder and checkpoint folder for one streaming run."""
    root = fresh_work_root(spark, name)
    return f"{root}/store", f"{root}/checkpoint"


def streaming_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landing folder's sale files into live category revenue."""
    store, checkpoint = _stream_roots(spark, "streaming_category_revenue")
    return streaming.streaming_category_revenue(spark, base_dir, store, checkpoint)


def streaming_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the sale files into live whole-business KPIs."""
    store, checkpoint = _stream_roots(spark, "streaming_kpis")
    return streaming.streaming_kpis(spark, base_dir, store, checkpoint)


def streaming_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the sale files into a live top-ten of products by revenue."""
    store, checkpoint = _stream_roots(spark, "streaming_top_products")
    return streaming.streaming_top_products(spark, base_dir, store, checkpoint)


def streaming_windowed_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the sale files into hourly revenue, dropping rows over 48 hours late."""
    store, checkpoint = _stream_roots(spark, "streaming_windowed_revenue")
    return streaming.streaming_windowed_revenue(spark, base_dir, store, checkpoint)


def streaming_dedup_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the sale files into the clean sales table exactly once."""
    store, checkpoint = _stream_roots(spark, "streaming_dedup_ingest")
    return streaming.streaming_dedup_ingest(spark, base_dir, store, checkpoint)


def customer_kmeans_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four k-means customer segments on standardised RFM."""
    return segmentation.customer_kmeans_segments(load_clean_sales(spark, base_dir))


def monthly_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue forecast per category for the next twelve months."""
    return forecasting.monthly_revenue_forecast(load_clean_sales(spark, base_dir))


def next_year_tier_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted value tier next year for each of this year's buyers."""
    t = RetailTables(spark, base_dir)
    return prediction.next_year_tier_prediction(load_clean_sales(spark, base_dir), t.accounts)


def customer_churn_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each customer buys nothing in the next 180 days."""
    t = RetailTables(spark, base_dir)
    return prediction.customer_churn_model(load_clean_sales(spark, base_dir), t.accounts)


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten unbought products per customer from purchase history (ALS)."""
    return recommend.product_recommendations(load_clean_sales(spark, base_dir))


def stock_reorder_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reorder level per product from weekly demand, and its revenue class."""
    return insights.stock_reorder_levels(load_clean_sales(spark, base_dir), RetailTables(spark, base_dir).catalog)


def revenue_anomaly_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a category's revenue in a region lay far off its usual level."""
    return insights.revenue_anomaly_alerts(load_clean_sales(spark, base_dir))


def revenue_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue change per category by new and dropped products, volume and price."""
    return insights.revenue_change_drivers(load_clean_sales(spark, base_dir), RetailTables(spark, base_dir).catalog)


def loyalty_spend_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend of loyalty members beyond that of like customers, per segment."""
    return insights.loyalty_spend_uplift(RetailTables(spark, base_dir).accounts, load_clean_sales(spark, base_dir))


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per month at its close and now, and what changed in between."""
    t = RetailTables(spark, base_dir)
    return restatement.month_close_restatement(t.transactions, t.corrections)


def full_analysis_run(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Every analysis of the report over one stored fact (under ``store_root``,
    by default a new folder under spark.checkpoint.dir)."""
    root = store_root or fresh_work_root(spark, "full_analysis_run")
    return report.full_analysis_run(spark, RetailTables(spark, base_dir).transactions, root)


def daily_sales_summary_refresh(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Refresh the stored daily summary (under ``store_root``, by default a new
    folder under spark.checkpoint.dir) from the sales and corrections feeds."""
    t = RetailTables(spark, base_dir)
    root = store_root or fresh_work_root(spark, "daily_summary")
    return daily_summary.refresh_daily_summary(spark, t.transactions, t.corrections, root)


def warehouse_star_load(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the star schema (under ``store_root``, by default a new folder under
    spark.checkpoint.dir) and return its sales fact."""
    t = RetailTables(spark, base_dir)
    root = store_root or fresh_work_root(spark, "star")
    return warehouse.load_star(spark, load_clean_sales(spark, base_dir), customer_history(spark, base_dir), t.catalog, root)


def customer_feature_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly customer features as known at the time, with the outcome that followed."""
    return features.customer_feature_snapshots(RetailTables(spark, base_dir).transactions, customer_history(spark, base_dir))


def source_feed_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each source's feed moved from the month before, per column."""
    t = RetailTables(spark, base_dir)
    return quality.source_feed_drift(t.transactions, t.batches)


def category_price_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How units sold respond to price, per category."""
    return pricing.category_price_elasticity(load_clean_sales(spark, base_dir), RetailTables(spark, base_dir).catalog)


def sale_version_history(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the dated history of each sale (under ``store_root``, by default a
    new folder under spark.checkpoint.dir) from the sales and corrections feeds."""
    t = RetailTables(spark, base_dir)
    root = store_root or fresh_work_root(spark, "sale_history")
    return sale_history.load_sale_history(spark, t.transactions, t.corrections, root)
