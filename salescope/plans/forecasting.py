"""Revenue forecast per category for the months after the sales period.

A classical decomposition, all with built-in aggregates: a linear trend per
category fitted by least squares on the month index (``regr_slope`` and
``regr_intercept``), and a multiplicative seasonal index per category and
calendar month (the median ratio of actual revenue to the trend, so one
extreme month such as a bulk order does not set the season).  The series
has one row per category and month, so the fit is tiny whatever the size of
the sales table; the monthly sums come from one partial-then-final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.calendar import month_start


def _month_index(col: Column) -> Column:
    return (F.year(col) * 12 + F.month(col) - 1).cast("double")


def monthly_category_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("category", month_start("transaction_time").alias("month_start")).agg(
        F.sum("total_price").cast("double").alias("revenue")
    )


def monthly_revenue_forecast(sales: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast revenue per category for the ``horizon`` months after the
    last month with sales.  Columns: category, month_start,
    forecast_revenue, trend_revenue, seasonal_index."""
    monthly = monthly_category_revenue(sales).where(F.col("revenue").isNotNull())
    monthly = monthly.withColumn("_t", _month_index(F.col("month_start")))
    fit = monthly.groupBy("category").agg(
        F.regr_slope("revenue", "_t").alias("_slope"),
        F.regr_intercept("revenue", "_t").alias("_intercept"),
        F.avg("revenue").alias("_mean"),
    )

    def trend(t: Column) -> Column:
        # A category with a single month has no slope: its trend is its mean.
        return F.coalesce(F.col("_intercept") + F.col("_slope") * t, F.col("_mean"))

    f = fit.alias("f")
    with_trend = monthly.alias("m").join(f, F.col("m.category").eqNullSafe(F.col("f.category"))).select(
        F.col("m.category").alias("category"),
        F.month("month_start").alias("_moy"),
        F.try_divide(F.col("revenue"), F.when(trend(F.col("_t")) > 0, trend(F.col("_t")))).alias("_ratio"),
    )
    seasonal = with_trend.groupBy("category", "_moy").agg(F.median("_ratio").alias("_season"))

    last = monthly.select(F.max("month_start")).scalar()
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step")
    future = fit.select("category", "_slope", "_intercept", "_mean", steps).select(
        "category", "_slope", "_intercept", "_mean", F.add_months(last, F.col("_step")).alias("month_start")
    )
    s = seasonal.alias("s")
    fc = future.alias("x").join(
        s,
        F.col("x.category").eqNullSafe(F.col("s.category")) & (F.month(F.col("x.month_start")) == F.col("s._moy")),
        "left",
    )
    trend_now = trend(_month_index(F.col("x.month_start")))
    season = F.coalesce(F.col("_season"), F.lit(1.0))
    return fc.select(
        F.col("x.category").alias("category"),
        F.col("x.month_start").alias("month_start"),
        F.greatest(trend_now * season, F.lit(0.0)).alias("forecast_revenue"),
        trend_now.alias("trend_revenue"),
        season.alias("seasonal_index"),
    )
