"""The skew-splitting join returns exactly what a plain join returns."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.operators.joins import skew_split_join
from tests.helpers import same_rows


def _data(spark):
    # Made-up facts: key 1 is hot (most rows), key 2 ordinary, key 9 has no
    # dimension row, and some keys are NULL.
    fact = spark.range(0, 5000).select(
        F.col("id").alias("fid"),
        F.when(F.col("id") % 10 < 7, F.lit(1)).when(F.col("id") % 10 < 9, F.lit(2)).when(
            F.col("id") % 20 == 9, F.lit(9)
        ).cast("bigint").alias("k"),
        (F.col("id") % 100).alias("t"),
    )
    dim = spark.createDataFrame(
        [(1, "a", 0, 50), (1, "b", 50, 1000), (2, "c", 0, 1000), (3, "d", 0, 1000)],
        "k bigint, label string, lo bigint, hi bigint",
    )
    return fact, dim


def test_left_and_inner_match_plain_join(spark):
    fact, dim = _data(spark)
    cond = (F.col("lo") <= F.col("t")) & (F.col("t") < F.col("hi"))
    for how in ("left", "inner"):
        got = skew_split_join(fact, dim, "k", how=how, condition=cond, hot_share=0.05)
        d = dim.withColumnRenamed("k", "dk")
        plain = fact.join(d, (F.col("k") == F.col("dk")) & cond, how).drop("dk")
        assert same_rows(got.select(*plain.columns), plain)
        assert got.count() == plain.count()


def test_lookup_join_both_paths(spark):
    from salescope.operators.joins import lookup_join

    fact, dim = _data(spark)
    plain = fact.join(dim, "k", "left")
    for limit in (10, 0):
        got = lookup_join(fact, dim, "k", "left", max_rows=limit)
        assert same_rows(got.select(*plain.columns), plain)
