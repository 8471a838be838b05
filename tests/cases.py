"""Queries paired with equivalent DuckDB SQL stating what each returns."""

from __future__ import annotations

from salescope import queries as q
from salescope.streaming import jobs as streaming
from salescope.plans import (
    accounts,
    approx,
    corrections,
    customers,
    daily_summary,
    features,
    ingest,
    insights,
    loading,
    products,
    quality,
    report,
    restatement,
    sale_history,
    sales,
    trends,
)

SQL_CASES = {
    "transaction_ingest": (q.transaction_ingest, ingest.TRANSACTION_INGEST_SQL),
    "quarantine_invalid_transactions": (
        q.quarantine_invalid_transactions,
        ingest.QUARANTINE_INVALID_TRANSACTIONS_SQL,
    ),
    "category_performance": (q.category_performance, sales.CATEGORY_PERFORMANCE_SQL),
    "top_categories": (q.top_categories, sales.TOP_CATEGORIES_SQL),
    "regional_performance": (q.regional_performance, sales.REGIONAL_PERFORMANCE_SQL),
    "payment_mix": (q.payment_mix, sales.PAYMENT_MIX_SQL),
    "segment_performance": (q.segment_performance, sales.SEGMENT_PERFORMANCE_SQL),
    "payment_method_trend": (q.payment_method_trend, sales.PAYMENT_METHOD_TREND_SQL),
    "regional_category_leaders": (q.regional_category_leaders, sales.REGIONAL_CATEGORY_LEADERS_SQL),
    "category_region_revenue": (q.category_region_revenue, sales.CATEGORY_REGION_REVENUE_SQL),
    "regional_customer_reach": (q.regional_customer_reach, sales.REGIONAL_CUSTOMER_REACH_SQL),
    "region_payment_mix": (q.region_payment_mix, sales.REGION_PAYMENT_MIX_SQL),
    "hour_of_day_profile": (q.hour_of_day_profile, sales.HOUR_OF_DAY_PROFILE_SQL),
    "discount_impact": (q.discount_impact, sales.DISCOUNT_IMPACT_SQL),
    "business_kpis": (q.business_kpis, sales.BUSINESS_KPIS_SQL),
    "key_findings": (q.key_findings, sales.KEY_FINDINGS_SQL),
    "table_shape": (q.table_shape, sales.TABLE_SHAPE_SQL),
    "distinct_customers": (q.distinct_customers, sales.DISTINCT_CUSTOMERS_SQL),
    "preview_transactions": (q.preview_transactions, sales.PREVIEW_TRANSACTIONS_SQL),
    "net_amount": (q.net_amount, sales.NET_AMOUNT_SQL),
    "calendar_columns": (q.calendar_columns, sales.CALENDAR_COLUMNS_SQL),
    "customer_lifetime_value": (q.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    "customer_value_tiers": (q.customer_value_tiers, customers.CUSTOMER_VALUE_TIERS_SQL),
    "value_tier_summary": (q.value_tier_summary, customers.VALUE_TIER_SUMMARY_SQL),
    "value_tier_summary_compact": (q.value_tier_summary_compact, customers.VALUE_TIER_SUMMARY_COMPACT_SQL),
    "three_tier_summary": (q.three_tier_summary, customers.THREE_TIER_SUMMARY_SQL),
    "customer_rfm": (q.customer_rfm, customers.CUSTOMER_RFM_SQL),
    "churned_customers": (q.churned_customers, customers.CHURNED_CUSTOMERS_SQL),
    "rfm_quintile_segments": (q.rfm_quintile_segments, customers.RFM_QUINTILE_SEGMENTS_SQL),
    "top_customers": (q.top_customers, customers.TOP_CUSTOMERS_SQL),
    "pareto_revenue_share": (q.pareto_revenue_share, customers.PARETO_REVENUE_SHARE_SQL),
    "repeat_purchase_rate": (q.repeat_purchase_rate, customers.REPEAT_PURCHASE_RATE_SQL),
    "purchase_gap_stats": (q.purchase_gap_stats, customers.PURCHASE_GAP_STATS_SQL),
    "new_vs_returning_monthly": (q.new_vs_returning_monthly, customers.NEW_VS_RETURNING_MONTHLY_SQL),
    "cohort_retention": (q.cohort_retention, customers.COHORT_RETENTION_SQL),
    "customer_region_spread": (q.customer_region_spread, customers.CUSTOMER_REGION_SPREAD_SQL),
    "tier_migration_by_year": (q.tier_migration_by_year, customers.TIER_MIGRATION_BY_YEAR_SQL),
    "weekday_performance": (q.weekday_performance, trends.WEEKDAY_PERFORMANCE_SQL),
    "annual_trend": (q.annual_trend, trends.ANNUAL_TREND_SQL),
    "annual_growth": (q.annual_growth, trends.ANNUAL_GROWTH_SQL),
    "category_yoy_growth": (q.category_yoy_growth, trends.CATEGORY_YOY_GROWTH_SQL),
    "category_month_revenue": (q.category_month_revenue, trends.CATEGORY_MONTH_REVENUE_SQL),
    "monthly_seasonality": (q.monthly_seasonality, trends.MONTHLY_SEASONALITY_SQL),
    "daily_revenue": (q.daily_revenue, trends.DAILY_REVENUE_SQL),
    "rolling_28day_revenue": (q.rolling_28day_revenue, trends.ROLLING_28DAY_REVENUE_SQL),
    "month_over_month_growth": (q.month_over_month_growth, trends.MONTH_OVER_MONTH_GROWTH_SQL),
    "ytd_cumulative_revenue": (q.ytd_cumulative_revenue, trends.YTD_CUMULATIVE_REVENUE_SQL),
    "product_performance": (q.product_performance, products.PRODUCT_PERFORMANCE_SQL),
    "top_products_per_category": (q.top_products_per_category, products.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "unsold_products": (q.unsold_products, products.UNSOLD_PRODUCTS_SQL),
    "list_price_deviation": (q.list_price_deviation, products.LIST_PRICE_DEVIATION_SQL),
    "category_mismatch": (q.category_mismatch, products.CATEGORY_MISMATCH_SQL),
    "category_affinity_pairs": (q.category_affinity_pairs, products.CATEGORY_AFFINITY_PAIRS_SQL),
    "transaction_quality_report": (q.transaction_quality_report, quality.TRANSACTION_QUALITY_REPORT_SQL),
    "duplicate_transactions": (q.duplicate_transactions, quality.DUPLICATE_TRANSACTIONS_SQL),
    "late_arrival_summary": (q.late_arrival_summary, quality.LATE_ARRIVAL_SUMMARY_SQL),
    "orphan_references": (q.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "batch_reconciliation": (q.batch_reconciliation, quality.BATCH_RECONCILIATION_SQL),
    "customer_history_scd2": (q.customer_history, accounts.CUSTOMER_HISTORY_SCD2_SQL),
    "customer_current_profile": (q.customer_current_profile, accounts.CUSTOMER_CURRENT_PROFILE_SQL),
    "enriched_transactions": (q.enriched_transactions, accounts.ENRICHED_TRANSACTIONS_SQL),
    "segment_revenue_point_in_time": (q.segment_revenue_point_in_time, accounts.SEGMENT_REVENUE_POINT_IN_TIME_SQL),
    "transaction_corrections_merge": (q.corrected_sales, corrections.TRANSACTION_CORRECTIONS_MERGE_SQL),
    "incremental_batch_load": (q.incremental_batch_load, loading.INCREMENTAL_BATCH_LOAD_SQL),
    "transaction_corrections_merge_job": (q.transaction_corrections_merge, corrections.TRANSACTION_CORRECTIONS_MERGE_SQL),
    "customer_history_scd2_job": (q.customer_history_scd2, accounts.CUSTOMER_HISTORY_SCD2_SQL),
    "approx_top_products": (q.approx_top_products, approx.APPROX_TOP_PRODUCTS_SQL),
    "sales_report": (q.sales_report, report.SALES_REPORT_SQL),
    "sql_views": (q.sql_views, report.SQL_VIEWS_SQL),
    "streaming_category_revenue": (q.streaming_category_revenue, streaming.STREAMING_CATEGORY_REVENUE_SQL),
    "streaming_kpis": (q.streaming_kpis, streaming.STREAMING_KPIS_SQL),
    "streaming_top_products": (q.streaming_top_products, streaming.STREAMING_TOP_PRODUCTS_SQL),
    "streaming_windowed_revenue": (q.streaming_windowed_revenue, streaming.STREAMING_WINDOWED_REVENUE_SQL),
    "streaming_dedup_ingest": (q.streaming_dedup_ingest, streaming.STREAMING_DEDUP_INGEST_SQL),
    "stock_reorder_levels": (q.stock_reorder_levels, insights.STOCK_REORDER_LEVELS_SQL),
    "revenue_anomaly_alerts": (q.revenue_anomaly_alerts, insights.REVENUE_ANOMALY_ALERTS_SQL),
    "revenue_change_drivers": (q.revenue_change_drivers, insights.REVENUE_CHANGE_DRIVERS_SQL),
    "loyalty_spend_uplift": (q.loyalty_spend_uplift, insights.LOYALTY_SPEND_UPLIFT_SQL),
    "month_close_restatement": (q.month_close_restatement, restatement.MONTH_CLOSE_RESTATEMENT_SQL),
    "daily_sales_summary_refresh": (q.daily_sales_summary_refresh, daily_summary.DAILY_SALES_SUMMARY_REFRESH_SQL),
    "customer_feature_snapshots": (q.customer_feature_snapshots, features.CUSTOMER_FEATURE_SNAPSHOTS_SQL),
    "source_feed_drift": (q.source_feed_drift, quality.SOURCE_FEED_DRIFT_SQL),
    "sale_version_history": (q.sale_version_history, sale_history.SALE_VERSION_HISTORY_SQL),
}
