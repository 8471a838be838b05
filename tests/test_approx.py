"""Approximate queries against exact answers computed in DuckDB."""

from __future__ import annotations

import math

from salescope import queries as q
from salescope.plans.ingest import with_clean_sales
from tests.compare import duckdb_rows


def test_unique_customers_within_tolerance(spark, sf01):
    got = {r.month_start: (r.unique_customers, r.transactions) for r in q.approx_unique_customers_monthly(spark, sf01).collect()}
    _, exact = duckdb_rows(
        sf01,
        with_clean_sales(
            "SELECT date_trunc('month', transaction_time)::DATE, count(DISTINCT customer_id), count(*) "
            "FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY 1"
        ),
    )
    assert len(got) == len(exact)
    for month, distinct, n in exact:
        est, txn = got[month]
        assert txn == n
        assert abs(est - distinct) <= 0.05 * distinct


def test_quantiles_are_within_rank_tolerance(spark, sf01):
    rows = q.price_quantiles_approx(spark, sf01).collect()
    _, amounts = duckdb_rows(
        sf01, with_clean_sales("SELECT category, CAST(total_price AS DOUBLE) FROM clean_sales WHERE total_price IS NOT NULL")
    )
    by_cat: dict = {}
    for cat, v in amounts:
        by_cat.setdefault(cat, []).append(v)
    assert len(rows) == 5 * len(by_cat)
    for r in rows:
        values = sorted(by_cat[r.category])
        n = len(values)
        target = math.ceil(r.q * n)
        lo = sum(1 for v in values if v < r.value) + 1
        hi = sum(1 for v in values if v <= r.value)
        assert r.value in values
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_repeatable_and_about_one_percent(spark, sf01):
    a = sorted(tuple(r) for r in q.sampled_revenue_estimate(spark, sf01).collect())
    b = sorted(tuple(r) for r in q.sampled_revenue_estimate(spark, sf01).collect())
    assert a == b
    sampled = sum(r[1] for r in a)
    total = q.load_clean_sales(spark, sf01).count()
    assert abs(sampled - 0.01 * total) < 5 * math.sqrt(0.01 * total)


def test_sample_estimate_within_five_percent_for_large_regions(spark):
    from pyspark.sql import functions as F

    from salescope.plans import approx
    from salescope.sources.synthetic import synthetic_transactions

    # 2M generated sales: about 400K per region, so every region is large.
    sales = synthetic_transactions(spark, 2_000_000, partitions=8)
    est = {r.region: r.revenue_estimate for r in approx.sampled_revenue_estimate(sales, 0.01, seed=7).collect()}
    exact = {
        r.region: r.revenue
        for r in sales.groupBy("region").agg(F.sum("total_price").cast("double").alias("revenue")).collect()
    }
    assert set(est) == set(exact)
    for region, value in exact.items():
        assert abs(est[region] - value) <= 0.05 * value
