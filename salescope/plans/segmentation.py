"""Customer segments by k-means on standardised recency, frequency and
monetary value.

Spark MLlib's k-means finds the starting centers; a few Lloyd rounds then
run to a fixed point, so every customer ends in the cluster whose center
(the mean of its members) is nearest.  The k centers are tiny and travel to
the executors as literals inside the assignment expression; the customer
rows never leave the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.plans.customers import customer_rfm

FEATURES = ("recency_days", "frequency", "monetary")
Z_COLUMNS = ("recency_z", "frequency_z", "monetary_z")


def standardised_rfm(sales: DataFrame) -> DataFrame:
    """RFM per customer (NULL monetary as 0), each feature shifted to mean 0
    and scaled to (sample) standard deviation 1 over customers.  A constant
    feature becomes 0."""
    rfm = customer_rfm(sales).select(
        "customer_id",
        F.col("recency_days").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0.0)).alias("monetary"),
    )
    zs = []
    for feature, z in zip(FEATURES, Z_COLUMNS):
        mean = rfm.select(F.avg(feature)).scalar()
        std = rfm.select(F.stddev(feature)).scalar()
        zs.append(F.coalesce(F.try_divide(F.col(feature) - mean, F.when(std > 0, std)), F.lit(0.0)).alias(z))
    return rfm.select("customer_id", *zs)


def _sq_distance(center: Sequence[float]) -> Column:
    return sum(((F.col(z) - F.lit(float(c))) ** 2 for z, c in zip(Z_COLUMNS, center)), F.lit(0.0))


def nearest_center(centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest center (lowest index on ties)."""
    best_d = _sq_distance(centers[0])
    best_i: Column = F.lit(0)
    for i, c in enumerate(centers[1:], start=1):
        d = _sq_distance(c)
        closer = d < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return best_i.cast("bigint")


def _means(points: DataFrame, centers: list[list[float]]) -> dict[int, list[float]]:
    assigned = points.select(nearest_center(centers).alias("cluster"), *Z_COLUMNS)
    rows = assigned.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in Z_COLUMNS]).collect()
    return {r.cluster: [r[z] for z in Z_COLUMNS] for r in rows}


def _farthest(points: DataFrame, centers: list[list[float]]) -> list[float]:
    dist = F.least(*[_sq_distance(c) for c in centers]) if len(centers) > 1 else _sq_distance(centers[0])
    row = points.orderBy(dist.desc(), F.col("customer_id")).select(*Z_COLUMNS).first()
    return [row[z] for z in Z_COLUMNS]


def kmeans_centers(points: DataFrame, k: int = 4, seed: int = 42, max_rounds: int = 200) -> list[list[float]]:
    """Centers at a Lloyd fixed point, starting from MLlib's k-means.

    An empty cluster is restarted at the customer farthest from every
    center, so all k clusters have members when there are k distinct points.
    Centers that still move after ``max_rounds`` raise an error.
    """
    vectors = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, featuresCol="features").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        means = _means(points, centers)
        new = []
        for i in range(len(centers)):
            new.append(means[i] if i in means else _farthest(points, centers))
        # Sums in another order differ in their last digits.
        if np.allclose(new, centers, rtol=0, atol=1e-12):
            return centers
        centers = new
    raise RuntimeError(f"the centers still moved after {max_rounds} rounds")


def customer_kmeans_segments(sales: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster number 0..k-1 and standardised features per customer."""
    points = standardised_rfm(sales).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = kmeans_centers(points, k, seed)
    finally:
        points.unpersist()
    return points.select("customer_id", nearest_center(centers).alias("cluster"), *Z_COLUMNS)
