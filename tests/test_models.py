"""Models and forecasts, checked on held-out data and by their structure."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from salescope.plans import forecasting, ingest, prediction, recommend
from salescope.sources.tables import RetailTables


def _clean(spark, base):
    return ingest.clean_sales(RetailTables(spark, base).transactions)


def test_forecast_beats_seasonal_naive_on_held_out_year(spark, sf01):
    clean = _clean(spark, sf01)
    train = clean.where(F.col("year") < 2024)
    fc = forecasting.monthly_revenue_forecast(train)
    assert fc.count() == 12 * train.select("category").distinct().count()
    actual = forecasting.monthly_category_revenue(clean.where(F.col("year") == 2024)).where(
        F.col("category").isNotNull()
    )
    last_year = forecasting.monthly_category_revenue(clean.where(F.col("year") == 2023)).select(
        "category", F.add_months("month_start", 12).alias("month_start"), F.col("revenue").alias("naive")
    )
    j = actual.join(fc, ["category", "month_start"]).join(last_year, ["category", "month_start"])
    r = j.agg(
        (F.sum(F.abs(F.col("forecast_revenue") - F.col("revenue"))) / F.sum("revenue")).alias("model"),
        (F.sum(F.abs(F.col("naive") - F.col("revenue"))) / F.sum("revenue")).alias("naive"),
    ).first()
    assert r.model < r.naive


def test_tier_model_beats_same_tier_baseline(spark, sf01):
    t = RetailTables(spark, sf01)
    acc, same = prediction.tier_holdout_accuracy(_clean(spark, sf01), t.accounts)
    assert acc >= same


def test_tier_predictions_cover_last_year_buyers(spark, sf01):
    clean = _clean(spark, sf01)
    t = RetailTables(spark, sf01)
    pred = prediction.next_year_tier_prediction(clean, t.accounts)
    buyers = clean.where((F.col("year") == 2024) & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    assert pred.count() == buyers.count()
    tiers = {r[0] for r in pred.select("predicted_tier").distinct().collect()}
    assert tiers <= {"VIP", "High", "Medium", "Low", "None"}
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_churn_model_ranks_held_out_window(spark, sf01):
    t = RetailTables(spark, sf01)
    clean = _clean(spark, sf01)
    assert prediction.churn_holdout_auc(clean, t.accounts) > 0.7
    scores = prediction.customer_churn_model(clean, t.accounts)
    assert scores.count() == clean.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()


def test_churn_model_builds_the_sales_once(spark, sf001, monkeypatch):
    built, customer_days = [], prediction.customer_days
    monkeypatch.setattr(prediction, "customer_days", lambda sales: built.append(1) or customer_days(sales))
    scored = prediction.customer_churn_model(_clean(spark, sf001), RetailTables(spark, sf001).accounts)
    assert len(built) == 1
    assert "retail_transactions" not in scored._jdf.queryExecution().executedPlan().toString()


def test_recommendations_are_unbought_ranked_and_complete(spark, sf01):
    clean = _clean(spark, sf01)
    recs = recommend.product_recommendations(clean, k=10).persist()
    bought = recommend.purchase_interactions(clean)
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    per = recs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("rank").alias("mx"), F.count_distinct("product_id").alias("d")
    )
    assert per.where((F.col("n") != 10) | (F.col("mx") != 10) | (F.col("d") != 10)).count() == 0
    assert per.count() == bought.select("customer_id").distinct().count()
    w = recs.alias("a").join(recs.alias("b"), ["customer_id"]).where(
        (F.col("a.rank") < F.col("b.rank")) & (F.col("a.score") < F.col("b.score"))
    )
    assert w.count() == 0
    recs.unpersist()


def test_recommendations_beat_random_on_held_out_year(spark, sf01):
    clean = _clean(spark, sf01)
    train = clean.where(F.col("year") < 2024)
    recs = recommend.product_recommendations(train, k=10)
    seen = recommend.purchase_interactions(train).select("customer_id", "product_id")
    items = seen.select("product_id").distinct()
    later = (
        clean.where((F.col("year") == 2024) & F.col("customer_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
        .join(seen, ["customer_id", "product_id"], "left_anti")
        .join(items, "product_id")
    )
    hits = recs.join(later, ["customer_id", "product_id"]).select("customer_id").distinct().count()
    per_customer = (
        later.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("h"))
        .join(seen.groupBy("customer_id").agg(F.count(F.lit(1)).alias("b")), "customer_id")
        .collect()
    )
    n_items = items.count()
    expected_random = 0.0
    for r in per_customer:
        unbought = n_items - r.b
        miss = 1.0
        for i in range(min(10, unbought)):
            miss *= max(unbought - r.h - i, 0) / (unbought - i)
        expected_random += 1 - miss
    assert per_customer
    assert hits > expected_random


def test_best_unbought_items_over_several_blocks(spark):
    """Equal to scoring every pair, for buyers of nothing, of some and of nearly all items."""
    rng = np.random.default_rng(1)
    u, v = (rng.integers(-3, 4, (n, 4)).astype(np.float32) for n in (30, 500))
    bought = [sorted(rng.choice(500, n, replace=False).tolist()) for n in [0, 495, 500, *rng.integers(1, 60, 27)]]
    users = spark.createDataFrame(
        [(i, f.tolist(), b) for i, (f, b) in enumerate(zip(u, bought))], "user int, features array<float>, bought array<int>"
    )
    items = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(v)], "item int, features array<float>")
    expected = set()
    for i, scores in enumerate((u @ v.T).tolist()):
        left = sorted(set(range(500)) - set(bought[i]), key=lambda j: (-scores[j], j))[:10]
        expected |= {(i, j, scores[j], place) for place, j in enumerate(left, 1)}
    for blocks in ((8192, 32768), (7, 350), (30, 64)):
        top = recommend.top_unbought(users, items, 10, *blocks)
        assert {tuple(r) for r in top.collect()} == expected
