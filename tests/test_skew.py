"""Hot groups are thinned before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.plans import ingest
from salescope.sources.schemas import RETAIL_TRANSACTIONS


def test_repeated_copies_are_cut_before_the_shuffle(spark, sf001):
    raw = spark.read.schema(RETAIL_TRANSACTIONS).parquet(f"{sf001}/retail_transactions.parquet")
    # Made-up skew for this test: one sale delivered 200,000 times.
    hot = raw.where(F.col("transaction_id").isNotNull()).orderBy("transaction_id").limit(1)
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(200_000))).alias("_copy")).drop("_copy")
    skewed = raw.unionByName(copies).repartition(16)
    clean = ingest.clean_sales(skewed)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert clean.count() == ingest.clean_sales(raw).count()
