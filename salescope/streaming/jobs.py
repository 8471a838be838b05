"""The streaming jobs: live category revenue, KPIs, top products, hourly
windows with a lateness limit, and the exactly-once clean-sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.ranking import top_k
from salescope.plans.ingest import CLEAN_SALES_CTE, with_clean_sales
from salescope.streaming.sale_stream import (
    RunningSum,
    dropped_rows,
    read_state,
    run_sale_stream,
    signed,
    signed_count,
    streamed_quarantine,
    streamed_sales,
)


def _hour_start(time: str) -> F.Column:
    """Start of the hour, without a detour over the session's time zone."""
    past = F.make_dt_interval(mins=F.minute(time), secs=F.extract(F.lit("SECOND"), time))
    return F.col(time) - past


def _priced() -> F.Column:
    return F.col("total_price").isNotNull()


BY_CATEGORY = RunningSum(
    "by_category",
    ("category",),
    lambda c: c.select(
        "category",
        signed_count().alias("transactions"),
        signed("total_price").alias("revenue"),
        signed_count(_priced()).alias("priced"),
    ),
)

TOTALS = RunningSum(
    "totals",
    ("_all",),
    lambda c: c.select(
        F.lit(1).alias("_all"),
        signed_count().alias("transactions"),
        signed("total_price").alias("revenue"),
        signed_count(_priced()).alias("priced"),
        signed("quantity").alias("units"),
        signed_count(F.col("quantity").isNotNull()).alias("with_units"),
    ),
)

BY_CUSTOMER = RunningSum(
    "by_customer", ("customer_id",), lambda c: c.select("customer_id", signed_count().alias("sales"))
)

BY_PRODUCT = RunningSum(
    "by_product",
    ("product_id",),
    lambda c: c.select(
        "product_id",
        signed_count().alias("sales"),
        signed("total_price").alias("revenue"),
        signed_count(_priced()).alias("priced"),
        signed("quantity").alias("units"),
        signed_count(F.col("quantity").isNotNull()).alias("with_units"),
    ),
)

BY_HOUR = RunningSum(
    "by_hour",
    ("window_start",),
    lambda c: c.select(
        _hour_start("transaction_time").alias("window_start"),
        signed_count().alias("transactions"),
        signed("total_price").alias("revenue"),
        signed_count(_priced()).alias("priced"),
    ),
)


def _money(sum_col: str, count_col: str) -> F.Column:
    """An exact sum as double, NULL when no non-NULL value went into it."""
    return F.when(F.col(count_col) > 0, F.col(sum_col).cast("double"))


def category_revenue_result(spark: SparkSession, store_root: str) -> DataFrame:
    state = read_state(spark, store_root, BY_CATEGORY)
    return state.where(F.col("transactions") > 0).select(
        "category",
        F.col("transactions").cast("bigint").alias("transactions"),
        _money("revenue", "priced").alias("revenue"),
        F.try_divide(_money("revenue", "priced"), F.col("priced")).alias("avg_transaction"),
    )


def kpi_result(spark: SparkSession, store_root: str) -> DataFrame:
    """One row of KPIs from the running totals and the per-customer and
    per-product sale counts (a value is present while its count is positive)."""
    totals = read_state(spark, store_root, TOTALS)
    customers = read_state(spark, store_root, BY_CUSTOMER).where(F.col("sales") > 0)
    products = read_state(spark, store_root, BY_PRODUCT).where(F.col("sales") > 0)
    t = totals.agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.sum("revenue").alias("_rev"),
        F.coalesce(F.sum("priced"), F.lit(0)).alias("_priced"),
        F.sum("units").alias("_units"),
        F.coalesce(F.sum("with_units"), F.lit(0)).alias("_with_units"),
    )
    revenue = _money("_rev", "_priced")
    counts = t.select(
        revenue.alias("revenue"),
        "transactions",
        F.try_divide(revenue, F.col("_priced")).alias("avg_transaction"),
        F.when(F.col("_with_units") > 0, F.col("_units")).cast("bigint").alias("units_sold"),
        customers.select(F.count(F.lit(1))).scalar().alias("unique_customers"),
        products.select(F.count(F.lit(1))).scalar().alias("unique_products"),
    )
    return counts


def top_products_result(spark: SparkSession, store_root: str, k: int = 10) -> DataFrame:
    state = read_state(spark, store_root, BY_PRODUCT).where(F.col("sales") > 0)
    per_product = state.select(
        "product_id",
        _money("revenue", "priced").alias("revenue"),
        F.when(F.col("with_units") > 0, F.col("units")).cast("bigint").alias("units_sold"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    return top_k(per_product, order, k).select("rank", "product_id", "revenue", "units_sold")


def windowed_revenue_result(spark: SparkSession, store_root: str) -> DataFrame:
    state = read_state(spark, store_root, BY_HOUR).where(F.col("transactions") > 0)
    return state.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("transactions").cast("bigint").alias("transactions"),
        _money("revenue", "priced").alias("revenue"),
    )


def streaming_category_revenue(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    run_sale_stream(spark, source_dir, store_root, checkpoint_dir, [BY_CATEGORY], files_per_trigger=files_per_trigger)
    return category_revenue_result(spark, store_root)


def streaming_kpis(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    run_sale_stream(
        spark, source_dir, store_root, checkpoint_dir, [TOTALS, BY_CUSTOMER, BY_PRODUCT], files_per_trigger=files_per_trigger
    )
    return kpi_result(spark, store_root)


def streaming_top_products(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    run_sale_stream(spark, source_dir, store_root, checkpoint_dir, [BY_PRODUCT], files_per_trigger=files_per_trigger)
    return top_products_result(spark, store_root)


LATE_AFTER_HOURS = 48


def streaming_windowed_revenue(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly windows; rows arriving more than 48 hours after their sale
    time are dropped (see ``dropped_rows`` for how many)."""
    run_sale_stream(
        spark,
        source_dir,
        store_root,
        checkpoint_dir,
        [BY_HOUR],
        late_after_hours=LATE_AFTER_HOURS,
        files_per_trigger=files_per_trigger,
    )
    return windowed_revenue_result(spark, store_root)


def streaming_dedup_ingest(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert the clean sales table and its quarantine, both stored."""
    run_sale_stream(
        spark, source_dir, store_root, checkpoint_dir, [], files_per_trigger=files_per_trigger, keep_tables=True
    )
    return streamed_sales(spark, store_root).drop("year", "month", "day_of_week")



def _on_time_clean_sales_cte() -> str:
    rows = (
        "on_time_rows AS (SELECT * FROM retail_transactions WHERE "
        "date_diff('microsecond', transaction_time, ingested_at) IS NULL OR "
        f"date_diff('microsecond', transaction_time, ingested_at) <= {LATE_AFTER_HOURS} * 3600000000)"
    )
    return f"WITH {rows}, {CLEAN_SALES_CTE.replace('FROM retail_transactions', 'FROM on_time_rows')}"


# Equivalent SQL (DuckDB), checked by the tests: what each stream ends with once every row arrived.
STREAMING_CATEGORY_REVENUE_SQL = with_clean_sales(
    """SELECT category, count(*) AS transactions, CAST(sum(total_price) AS DOUBLE) AS revenue,
       CAST(sum(total_price) AS DOUBLE) / nullif(count(total_price), 0) AS avg_transaction
FROM clean_sales GROUP BY category"""
)

STREAMING_KPIS_SQL = with_clean_sales(
    """SELECT CAST(sum(total_price) AS DOUBLE) AS revenue, count(*) AS transactions,
       CAST(sum(total_price) AS DOUBLE) / nullif(count(total_price), 0) AS avg_transaction,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       count(DISTINCT customer_id) + CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END AS unique_customers,
       count(DISTINCT product_id) AS unique_products
FROM clean_sales"""
)

STREAMING_TOP_PRODUCTS_SQL = with_clean_sales(
    """SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS BIGINT) AS rank,
       product_id, revenue, units_sold
FROM (SELECT product_id, CAST(sum(total_price) AS DOUBLE) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
      FROM clean_sales GROUP BY product_id)
ORDER BY rank LIMIT 10"""
)

STREAMING_WINDOWED_REVENUE_SQL = (
    _on_time_clean_sales_cte()
    + """
SELECT date_trunc('hour', transaction_time) AS window_start,
       date_trunc('hour', transaction_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS transactions, CAST(sum(total_price) AS DOUBLE) AS revenue
FROM clean_sales GROUP BY 1, 2"""
)

STREAMING_DEDUP_INGEST_SQL = with_clean_sales(
    "SELECT * EXCLUDE (year, month, day_of_week) FROM clean_sales"
)


__all__ = [
    "dropped_rows",
    "streamed_quarantine",
    "streaming_category_revenue",
    "streaming_dedup_ingest",
    "streaming_kpis",
    "streaming_top_products",
    "streaming_windowed_revenue",
]
