"""k-means segments satisfy the fixed-point laws: each customer is nearest
its own cluster's mean, and no cluster is empty."""

from __future__ import annotations

import math

import pytest

from salescope.plans import ingest, segmentation
from salescope.sources.tables import RetailTables


def test_kmeans_laws(spark, sf01):
    clean = ingest.clean_sales(RetailTables(spark, sf01).transactions)
    rows = segmentation.customer_kmeans_segments(clean).collect()
    k = 4
    members: dict = {}
    for r in rows:
        members.setdefault(r.cluster, []).append((r.recency_z, r.frequency_z, r.monetary_z))
    assert sorted(members) == list(range(k))
    centers = {c: [sum(p[i] for p in pts) / len(pts) for i in range(3)] for c, pts in members.items()}
    for r in rows:
        p = (r.recency_z, r.frequency_z, r.monetary_z)
        d = {c: sum((p[i] - ctr[i]) ** 2 for i in range(3)) for c, ctr in centers.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-6
    n = len(rows)
    for i in range(3):
        vals = [p[i] for pts in members.values() for p in pts]
        mean = sum(vals) / n
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
        assert abs(mean) < 1e-9 and abs(sd - 1) < 1e-9


def test_centers_that_still_move_raise(spark, sf001):
    points = segmentation.standardised_rfm(ingest.clean_sales(RetailTables(spark, sf001).transactions))
    with pytest.raises(RuntimeError):
        segmentation.kmeans_centers(points, max_rounds=0)
