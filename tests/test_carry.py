"""The two-level carry-forward equals a single window per key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from salescope.operators.carry import carry_forward
from tests.helpers import same_rows


def test_matches_one_window_per_key(spark):
    # Made-up events: key 1 is hot with many events spread over many chunks.
    events = spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(2)).otherwise(F.lit(1)).cast("bigint").alias("k"),
        (F.col("id") * 7 % 5000).alias("t"),
        F.col("id").alias("uid"),
        F.when(F.col("id") % 4 == 0, F.concat(F.lit("s"), (F.col("id") % 9).cast("string"))).alias("v"),
    )
    got = carry_forward(events, "k", ["t", "uid"], F.floor(F.col("t") / 100), ["v"], "t")
    w = Window.partitionBy("k").orderBy("t", "uid")
    want = events.select(
        "k",
        "t",
        "uid",
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("v"),
        F.row_number().over(w).cast("bigint").alias("position"),
        F.lead("t").over(w).alias("next_time"),
    )
    assert same_rows(got.select(*want.columns), want)
