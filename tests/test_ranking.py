"""Distributed exact positions equal a single-task row_number."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from salescope.operators.ranking import global_positions
from tests.helpers import same_rows


def test_positions_match_row_number(spark):
    # Made-up rows with many ties on the value and a unique id to end the order.
    df = spark.range(0, 20000).select(F.col("id"), (F.col("id") * 7919 % 37).alias("v")).repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = global_positions(df, order, "pos", partitions=5, total_name="n")
    want = df.select("id", "v", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("pos")).withColumn(
        "n", F.lit(20000).cast("bigint")
    )
    assert same_rows(got.select("id", "v", "pos", "n"), want)


def test_empty_input(spark):
    df = spark.range(0).select(F.col("id"))
    assert global_positions(df, [F.col("id")], "pos").count() == 0


def test_columns_outside_the_order_keep_positions_right(spark):
    # Made-up rows, more than a range sampler reads whole.
    df = spark.range(0, 200000, numPartitions=9).select(
        "id", (F.col("id") * 7919 % 1009).alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("extra")
    )
    order = [F.col("v").desc(), F.col("id").asc()]
    got = global_positions(df, order, "pos", partitions=7)
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("want"))
    assert got.join(want, "id").where("pos <> want").count() == 0
    assert got.where("extra is not null").count() == 200000
