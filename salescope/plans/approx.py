"""Approximate and sampled aggregates that stay cheap at any scale.

Sketch-based measures (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for quantiles) are mergeable partial aggregates: each task builds a
fixed-size sketch and only sketches cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.calendar import month_start
from salescope.operators.measures import transactions
from salescope.plans.ingest import with_clean_sales

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_unique_customers_monthly(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per month (relative standard deviation
    ``rsd``) with the exact number of sales."""
    known = sales.where(F.col("customer_id").isNotNull())
    return known.groupBy(month_start("transaction_time").alias("month_start")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("unique_customers"), transactions()
    )


def price_quantiles_approx(
    sales: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of sale amounts per category; the rank error is
    at most n / ``accuracy``."""
    priced = sales.where(F.col("total_price").isNotNull())
    per_category = priced.groupBy("category").agg(
        F.percentile_approx(F.col("total_price").cast("double"), list(quantiles), accuracy).alias("_values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    zipped = F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))
    return per_category.select("category", F.explode(zipped).alias("_p")).select(
        "category", F.col("_p.q").alias("q"), F.col("_p.value").alias("value")
    )


def sampled_revenue_estimate(sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Revenue per region estimated from a Bernoulli sample, scaled up.

    Each sale is kept when a hash of (seed, transaction_id) falls below the
    fraction, so the sample is independent per sale and the same for the same
    seed whatever the partitioning or file layout.
    """
    resolution = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("transaction_id")), F.lit(resolution))
    kept = sales.where(u < F.lit(int(round(fraction * resolution))))
    return kept.groupBy("region").agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.sum("total_price").cast("double") / F.lit(fraction)).alias("revenue_estimate"),
    )


def approx_top_products(sales: DataFrame, share: float = 0.001) -> DataFrame:
    """Products whose units sold reach ``share`` of all units.

    Units per product are summed with map-side partial aggregation, so each
    task ships one row per product it saw, however skewed popularity is;
    the counts are therefore exact, which meets any error bound.
    """
    per_product = sales.groupBy("product_id").agg(F.sum("quantity").alias("est_units"))
    total = sales.select(F.sum("quantity")).scalar()
    return per_product.where(F.col("est_units") >= total * F.lit(share)).select(
        "product_id", F.col("est_units").cast("bigint").alias("est_units")
    )


# Equivalent SQL (DuckDB), checked by the tests: the exact values the estimates approximate.
APPROX_TOP_PRODUCTS_SQL = with_clean_sales(
    """SELECT product_id, CAST(sum(quantity) AS BIGINT) AS est_units FROM clean_sales GROUP BY product_id
HAVING sum(quantity) >= 0.001 * (SELECT sum(quantity) FROM clean_sales)"""
)
