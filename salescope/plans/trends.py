"""Revenue over time: weekdays, years, months, days, rolling windows, growth.

Every series is first reduced to one row per period by a partial-then-final
aggregate.  Periods are bounded by the sales calendar (five years of days at
most), so ordered windows over the reduced series are cheap even unpartitioned.
Running sums stay exact decimals until the final cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import month_start, sale_date
from salescope.operators.measures import avg_amount, distinct_count_with_null, revenue, transactions, units_sold
from salescope.plans.ingest import with_clean_sales


def _growth(current: Column, prior: Column) -> Column:
    """100 * (current - prior) / prior; NULL when prior is NULL or 0."""
    return F.try_divide(F.lit(100.0) * (current - prior), F.when(prior != 0, prior))


def weekday_performance(sales: DataFrame) -> DataFrame:
    """Revenue, transactions and mean sale per weekday, summed over all dates."""
    return sales.groupBy("day_of_week").agg(transactions(), revenue(), avg_amount()).orderBy(
        F.col("revenue").desc_nulls_last(), "day_of_week"
    )


def annual_trend(sales: DataFrame) -> DataFrame:
    """Revenue and transactions per calendar year."""
    return sales.groupBy("year").agg(transactions(), revenue()).orderBy("year")


def annual_growth(sales: DataFrame) -> DataFrame:
    """Revenue per year with the preceding calendar year's revenue and growth."""
    years = sales.groupBy("year").agg(revenue())
    prior = years.select((F.col("year") + 1).alias("year"), F.col("revenue").alias("prior_revenue"))
    joined = years.join(prior, "year", "left")
    return joined.select(
        "year", "revenue", "prior_revenue", _growth(F.col("revenue"), F.col("prior_revenue")).alias("growth_pct")
    ).orderBy("year")


def category_yoy_growth(sales: DataFrame) -> DataFrame:
    """Per category and year: revenue and growth against the same category's
    previous year (NULL category is a category of its own)."""
    cy = sales.groupBy("category", "year").agg(revenue())
    prior = cy.select(
        F.col("category").alias("_pc"), (F.col("year") + 1).alias("_py"), F.col("revenue").alias("prior_revenue")
    )
    joined = cy.join(
        prior, F.col("category").eqNullSafe(F.col("_pc")) & (F.col("year") == F.col("_py")), "left"
    )
    return joined.select(
        "category",
        "year",
        "revenue",
        "prior_revenue",
        _growth(F.col("revenue"), F.col("prior_revenue")).alias("growth_pct"),
    )


def category_month_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, transactions and units per category per calendar month."""
    return sales.groupBy("category", month_start("transaction_time").alias("month_start")).agg(
        transactions(), revenue(), units_sold()
    )


def monthly_seasonality(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and a seasonal index per calendar month 1..12.

    The index is the month's mean monthly revenue over the years it was
    observed, divided by the mean over all observed (year, month) pairs, so a
    partial year does not bias it.
    """
    ym = sales.groupBy("year", "month").agg(transactions(), F.sum("total_price").alias("_amt"))
    per_month = ym.groupBy("month").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("_amt").alias("_amt"),
        F.count("_amt").alias("_n"),
    )
    overall = Window.partitionBy()
    month_mean = F.try_divide(F.col("_amt").cast("double"), F.col("_n"))
    all_mean = F.try_divide(F.sum("_amt").over(overall).cast("double"), F.sum("_n").over(overall))
    return per_month.select(
        "month",
        "transactions",
        F.col("_amt").cast("double").alias("revenue"),
        F.try_divide(month_mean, F.when(all_mean != 0, all_mean)).alias("seasonal_index"),
    ).orderBy("month")


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, transactions and distinct buyers (NULL as one) per day."""
    return sales.groupBy(sale_date("transaction_time").alias("sale_date")).agg(
        transactions(), revenue(), distinct_count_with_null("customer_id", "customers")
    )


def rolling_28day_revenue(sales: DataFrame, days: int = 28) -> DataFrame:
    """Trailing ``days``-day revenue for every date from the first to the last
    sale date, days without sales included as 0."""
    daily = sales.groupBy(sale_date("transaction_time").alias("sale_date")).agg(
        F.sum("total_price").alias("_amt")
    )
    span = daily.agg(F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"))
    spine = span.select(F.explode(F.sequence("_first", "_last")).alias("sale_date"))
    filled = spine.join(daily, "sale_date", "left").select(
        "sale_date", F.coalesce("_amt", F.lit(0).cast("decimal(38,4)")).alias("_amt")
    )
    w = Window.orderBy("sale_date")
    trailing = w.rowsBetween(-(days - 1), 0)
    return filled.select(
        "sale_date",
        F.col("_amt").cast("double").alias("revenue"),
        F.sum("_amt").over(trailing).cast("double").alias("revenue_28d"),
        F.least(F.row_number().over(w), F.lit(days)).cast("bigint").alias("days_covered"),
    )


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue with change against the immediately preceding month."""
    months = sales.groupBy(month_start("transaction_time").alias("month_start")).agg(revenue())
    prior = months.select(
        F.add_months("month_start", 1).alias("month_start"), F.col("revenue").alias("prior_revenue")
    )
    joined = months.join(prior, "month_start", "left")
    return joined.select(
        "month_start",
        "revenue",
        "prior_revenue",
        _growth(F.col("revenue"), F.col("prior_revenue")).alias("growth_pct"),
    ).orderBy("month_start")


def ytd_cumulative_revenue(sales: DataFrame) -> DataFrame:
    """Year-to-date running revenue per month (exact running sum)."""
    ym = sales.groupBy("year", "month").agg(F.sum("total_price").alias("_amt"))
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return ym.select(
        "year",
        "month",
        F.col("_amt").cast("double").alias("revenue"),
        F.sum("_amt").over(w).cast("double").alias("ytd_revenue"),
    ).orderBy("year", "month")


_REV = "CAST(sum(total_price) AS DOUBLE)"
_AVG = "CAST(sum(total_price) AS DOUBLE) / nullif(count(total_price), 0)"
_MONTH = "date_trunc('month', transaction_time)::DATE"
_GROWTH = "100.0 * (revenue - prior_revenue) / nullif(prior_revenue, 0)"

# Equivalent SQL (DuckDB), checked by the tests, for the time series.
WEEKDAY_PERFORMANCE_SQL = with_clean_sales(
    f"SELECT day_of_week, count(*) AS transactions, {_REV} AS revenue, {_AVG} AS avg_transaction "
    "FROM clean_sales GROUP BY day_of_week"
)

ANNUAL_TREND_SQL = with_clean_sales(
    f"SELECT year, count(*) AS transactions, {_REV} AS revenue FROM clean_sales GROUP BY year ORDER BY year"
)

ANNUAL_GROWTH_SQL = with_clean_sales(
    f"""SELECT y.year, y.revenue, p.revenue AS prior_revenue,
       100.0 * (y.revenue - p.revenue) / nullif(p.revenue, 0) AS growth_pct
FROM (SELECT year, {_REV} AS revenue FROM clean_sales GROUP BY year) y
LEFT JOIN (SELECT year, {_REV} AS revenue FROM clean_sales GROUP BY year) p ON p.year = y.year - 1
ORDER BY y.year"""
)

CATEGORY_YOY_GROWTH_SQL = with_clean_sales(
    f"""SELECT y.category, y.year, y.revenue, p.revenue AS prior_revenue,
       100.0 * (y.revenue - p.revenue) / nullif(p.revenue, 0) AS growth_pct
FROM (SELECT category, year, {_REV} AS revenue FROM clean_sales GROUP BY ALL) y
LEFT JOIN (SELECT category, year, {_REV} AS revenue FROM clean_sales GROUP BY ALL) p
  ON p.category IS NOT DISTINCT FROM y.category AND p.year = y.year - 1"""
)

CATEGORY_MONTH_REVENUE_SQL = with_clean_sales(
    f"""SELECT category, {_MONTH} AS month_start, count(*) AS transactions, {_REV} AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM clean_sales GROUP BY ALL"""
)

MONTHLY_SEASONALITY_SQL = with_clean_sales(
    """SELECT month, CAST(sum(n) AS BIGINT) AS transactions, CAST(sum(amt) AS DOUBLE) AS revenue,
       (CAST(sum(amt) AS DOUBLE) / nullif(count(amt), 0))
         / nullif(CAST(sum(sum(amt)) OVER () AS DOUBLE) / nullif(sum(count(amt)) OVER (), 0), 0) AS seasonal_index
FROM (SELECT year, month, count(*) AS n, sum(total_price) AS amt FROM clean_sales GROUP BY year, month)
GROUP BY month ORDER BY month"""
)

DAILY_REVENUE_SQL = with_clean_sales(
    f"""SELECT CAST(transaction_time AS DATE) AS sale_date, count(*) AS transactions, {_REV} AS revenue,
       count(DISTINCT customer_id) + CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END AS customers
FROM clean_sales GROUP BY ALL"""
)

ROLLING_28DAY_REVENUE_SQL = with_clean_sales(
    """, daily AS (SELECT CAST(transaction_time AS DATE) AS d, sum(total_price) AS amt FROM clean_sales GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily)
SELECT spine.d AS sale_date, CAST(coalesce(amt, 0) AS DOUBLE) AS revenue,
       CAST(sum(coalesce(amt, 0)) OVER (ORDER BY spine.d ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS DOUBLE)
           AS revenue_28d,
       CAST(least(row_number() OVER (ORDER BY spine.d), 28) AS BIGINT) AS days_covered
FROM spine LEFT JOIN daily ON daily.d = spine.d"""
).replace(")\n, daily", "),\ndaily", 1)

MONTH_OVER_MONTH_GROWTH_SQL = with_clean_sales(
    f"""SELECT m.month_start, m.revenue, p.revenue AS prior_revenue,
       100.0 * (m.revenue - p.revenue) / nullif(p.revenue, 0) AS growth_pct
FROM (SELECT {_MONTH} AS month_start, {_REV} AS revenue FROM clean_sales GROUP BY 1) m
LEFT JOIN (SELECT {_MONTH} AS month_start, {_REV} AS revenue FROM clean_sales GROUP BY 1) p
  ON p.month_start = m.month_start - INTERVAL 1 MONTH
ORDER BY m.month_start"""
)

YTD_CUMULATIVE_REVENUE_SQL = with_clean_sales(
    """SELECT year, month, CAST(amt AS DOUBLE) AS revenue,
       CAST(sum(amt) OVER (PARTITION BY year ORDER BY month) AS DOUBLE) AS ytd_revenue
FROM (SELECT year, month, sum(total_price) AS amt FROM clean_sales GROUP BY year, month)
ORDER BY year, month"""
)
