"""The generator: domains, end points, repeatability at any partition
count, and the shares and means its profile implies."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.plans import customers, sales
from salescope.sources.synthetic import COMPACT_PROFILE, STANDARD_PROFILE, synthetic_transactions
from tests.helpers import rows_of


def test_same_rows_at_any_partition_count(spark):
    a = synthetic_transactions(spark, 5000, partitions=1)
    b = synthetic_transactions(spark, 5000, partitions=7)
    assert rows_of(a) == rows_of(b)


def test_domains_and_end_points(spark):
    df = synthetic_transactions(spark, 20000, partitions=4)
    r = df.agg(
        F.min("customer_id"), F.max("customer_id"), F.min("quantity"), F.max("quantity"),
        F.min("unit_price"), F.max("unit_price"), F.min("discount"), F.max("discount"),
        F.min("transaction_time"), F.max("transaction_time"), F.count_distinct("category"),
        F.count(F.when(F.col("customer_segment").isNull(), True)),
    ).first()
    assert 1 <= r[0] and r[1] <= 99999
    assert (r[2], r[3]) == (1, 5)
    assert 10 <= float(r[4]) and float(r[5]) <= 1000
    assert 0 <= float(r[6]) and float(r[7]) <= 0.30
    assert str(r[8]) == "2020-01-01 00:00:00" and str(r[9]) == "2024-12-31 00:00:00"
    assert r[10] == 8 and r[11] == 0
    compact = synthetic_transactions(spark, 2000, COMPACT_PROFILE)
    assert compact.where(F.col("customer_segment").isNotNull()).count() == 0
    assert {x[0] for x in compact.select("payment_method").distinct().collect()} == set(COMPACT_PROFILE.payment_methods)


def test_zero_and_one_rows(spark):
    assert synthetic_transactions(spark, 0).count() == 0
    one = synthetic_transactions(spark, 1).first()
    assert str(one.transaction_time) == "2020-01-01 00:00:00"


def test_statistics_match_the_profile(spark):
    # Mean sale: mean quantity 3 x mean price 505 x (1 - mean discount 0.15)
    # = 1,287.75; each of the eight categories gets about an eighth of sales.
    n = 300_000
    df = synthetic_transactions(spark, n, STANDARD_PROFILE, partitions=8)
    kpi = sales.business_kpis(df).first()
    assert abs(kpi.avg_transaction - 1287.75) / 1287.75 < 0.01
    per_cat = [r.transactions for r in sales.category_performance(df).collect()]
    assert all(abs(c - n / 8) / (n / 8) < 0.03 for c in per_cat)
    tiers = {r.value_tier: r.customer_pct for r in customers.value_tier_summary(df).collect()}
    assert set(tiers) <= {"VIP", "High", "Medium", "Low"}
