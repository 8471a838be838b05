"""Price elasticity compared with a least-squares fit that has a column per product and month."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest

from salescope import queries
from salescope.plans.pricing import category_price_elasticity
from salescope.sources.tables import RetailTables


def direct(sales, catalog):
    category = {r.product_id: r.category for r in catalog.collect()}
    sums = {}
    for r in sales.where("total_price IS NOT NULL").select("product_id", "year", "month", "quantity", "total_price").collect():
        units, amount = sums.get((r.product_id, r.year, r.month), (0, 0))
        sums[r.product_id, r.year, r.month] = units + r.quantity, amount + r.total_price
    by_category = {}
    for (product, *month), (units, amount) in sums.items():
        if amount:
            point = product, tuple(month), math.log(float(amount) / units), math.log(units)
            by_category.setdefault(category.get(product), []).append(point)
    found = {}
    for name, points in by_category.items():
        product, month = (np.unique([p[i] for p in points], axis=0, return_inverse=True)[1].ravel() for i in (0, 1))
        effects = np.hstack([np.eye(product.max() + 1)[product], np.eye(month.max() + 1)[month]])
        both = np.array([p[2:] for p in points])
        r, u = (both - effects @ np.linalg.lstsq(effects, both, rcond=None)[0]).T
        r[abs(r) < 1e-9] = 0
        if not r.any():
            found[name] = len(points), None, None
            continue
        slope = r @ u / (r @ r)
        error = math.sqrt((np.bincount(product, r * (u - slope * r)) ** 2).sum()) / (r @ r)
        found[name] = len(points), slope, error
    return found


def check(sales, catalog):
    expected = direct(sales, catalog)
    rows = category_price_elasticity(sales, catalog).collect()
    assert len(rows) == len(expected)
    for r in rows:
        n, slope, error = expected[r.category]
        assert r.product_months == n
        assert (r.elasticity, r.std_error) == ((None, None) if slope is None else pytest.approx((slope, error), rel=1e-6, abs=1e-8))
    return {r.category: r for r in rows}


def test_matches_direct_fit(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        check(queries.load_clean_sales(spark, folder), RetailTables(spark, folder).catalog)


def test_finds_a_planted_elasticity(spark):
    rows = []
    for product in range(6):
        for month in range(1, 9):
            price = 2 ** ((product * month) % 4)
            units = 4096 * 2 ** (product % 3 + month % 2) // price**2
            rows.append((product, 2024, month, units, Decimal(units * price)))
    rows += [(50, 2024, m, 5, Decimal(50)) for m in (1, 2, 3)] + [(60, 2024, 1, 5, None), (61, 2024, 1, 5, Decimal(0))]
    sales = spark.createDataFrame(rows, "product_id bigint, year bigint, month bigint, quantity bigint, total_price decimal(38,4)")
    catalog = spark.createDataFrame([(p, "Toys") for p in range(6)] + [(50, None)], "product_id bigint, category string")
    found = check(sales, catalog)
    assert found["Toys"].elasticity == pytest.approx(-2) and found["Toys"].std_error == 0
    assert found[None].product_months == 3 and found[None].elasticity is None
