"""Edge cases on small hand-made clean-sales rows: ties, NULLs, bounds and
empty input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.plans import customers, sales, trends
from salescope.plans.ingest import CLEAN_COLUMNS, clean_sales
from salescope.sources.schemas import RETAIL_TRANSACTIONS

# Made-up raw sale rows for these tests.
RAW_ROWS = [
    # id, customer, product, category, qty, price, discount, time, region, payment, segment
    (1, 1, 10, "Books", 5, "1000.00", "0.00", "2020-01-01 00:00:00", "North", "Credit Card", "Gold"),
    (2, 1, 11, " food ", 5, "1000.00", "0.00", "2020-02-29 12:00:00", "SOUTH", "Debit Card", "Gold"),
    (3, 2, 10, "Sports", 5, "1000.00", "0.00", "2020-12-31 23:59:59", "north ", "Credit Card", None),
    (4, 3, 12, "Beauty", 2, "625.00", "0.20", "2021-01-01 00:00:00", "East", "Digital Wallet", "Silver"),
    (5, 4, 12, "Clothing", 1, "999.99", "0.00", "2021-06-15 08:00:00", "West", "Bank Transfer", "Bronze"),
    (6, 5, 13, "Beauty", 3, None, "0.10", "2023-03-05 10:00:00", "East", "Credit Card", "Gold"),
    (7, None, 14, None, 1, "10.00", "0.30", "2024-12-31 00:00:00", "Central", "Debit Card", None),
    (8, 6, 14, "Clothing", 1, "100.00", "0.00", "2024-12-31 00:00:00", "West", "  ", "Gold"),
    (9, 6, 14, "Clothing", 0, "100.00", "0.00", "2024-12-31 00:00:00", "West", "Cash", "Gold"),
    (10, 6, 14, "Clothing", 1, "100.00", "1.50", "2024-12-31 00:00:00", "West", "Cash", "Gold"),
    (11, 6, 14, "Clothing", 1, "100.00", "0.00", "2031-01-01 00:00:00", "West", "Cash", "Gold"),
    (None, 6, 14, "Clothing", 1, "100.00", "0.00", "2024-01-01 00:00:00", "West", "Cash", "Gold"),
]


@pytest.fixture()
def raw(spark):
    rows = []
    for r in RAW_ROWS:
        price = Decimal(r[5]) if r[5] is not None else None
        ts = dt.datetime.fromisoformat(r[7])
        rows.append((r[0], r[1], r[2], r[3], r[4], price, Decimal(r[6]), ts, r[8], r[9], r[10], ts, 1))
    # The last row repeats sale 4 exactly; sale 5 is re-sent later with another quantity.
    rows.append(rows[3])
    resent = list(rows[4])
    resent[4], resent[11], resent[12] = 2, dt.datetime(2021, 6, 16), 2
    rows.append(tuple(resent))
    return spark.createDataFrame(rows, RETAIL_TRANSACTIONS)


def test_ingest_rules(raw):
    clean = clean_sales(raw)
    got = {r.transaction_id: r for r in clean.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert list(clean.columns) == list(CLEAN_COLUMNS)
    assert got[2].category == "Food" and got[2].region == "South" and got[3].region == "North"
    assert got[8].payment_method is None
    assert got[5].quantity == 2 and got[5].batch_id == 2
    assert got[4].total_price == Decimal("1000.0000")
    assert got[6].total_price is None
    assert got[2].day_of_week == "Saturday" and got[2].month == 2


def test_category_ranking_ties_and_nulls(raw):
    rows = sales.category_performance(clean_sales(raw)).collect()
    assert [r.category for r in rows] == ["Books", "Food", "Sports", "Clothing", "Beauty", None]
    beauty = rows[4]
    assert beauty.transactions == 2 and beauty.avg_transaction == pytest.approx(1000.0)


def test_kpis_and_tiers(raw):
    clean = clean_sales(raw)
    k = sales.business_kpis(clean).first()
    assert k.transactions == 8 and k.unique_customers == 7 and k.unique_products == 5
    assert k.revenue == pytest.approx(15000 + 1000 + 1999.98 + 7 + 100)
    tiers = {r.customer_id: r.value_tier for r in customers.customer_value_tiers(clean).collect()}
    assert tiers[1] == "VIP" and tiers[2] == "High" and tiers[3] == "Medium" and tiers[5] == "Low"
    three = {r.customer_id: r.value_tier for r in customers.customer_value_tiers(clean, customers.THREE_TIERS).collect()}
    assert three[2] == "Medium"
    summary = {r.value_tier: r for r in customers.value_tier_summary(clean).collect()}
    assert summary["Low"].customers == 2
    assert summary["Low"].total_value == pytest.approx(100 + 7)


def test_growth_and_empty_input(spark, raw):
    clean = clean_sales(raw)
    growth = {r.year: r for r in trends.annual_growth(clean).collect()}
    assert growth[2021].growth_pct == pytest.approx(100 * (2999.98 - 15000) / 15000)
    assert growth[2020].prior_revenue is None and growth[2024].prior_revenue is None
    assert growth[2023].revenue is None and growth[2024].growth_pct is None
    empty = clean.where(F.lit(False))
    k = sales.business_kpis(empty).collect()
    assert len(k) == 1 and k[0].transactions == 0 and k[0].revenue is None and k[0].revenue_per_customer is None
    assert sales.category_performance(empty).count() == 0
    assert sales.key_findings(empty).first().unique_customers == 0
