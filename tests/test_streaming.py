"""Streaming jobs end with the batch answer over clean sales, whatever the
arrival batching, restarts or replayed micro-batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salescope.plans import ingest, sales
from salescope.sources.snapshots import SnapshotStore
from salescope.sources.tables import RetailTables
from salescope.streaming import jobs
from salescope.streaming.sale_stream import process_batch
from pyspark.errors import AnalysisException
from tests.helpers import same_rows

N_FILES = 5


def split_landing_files(src_dir: str, dest: str, n: int = N_FILES) -> list[str]:
    """Copy the raw sales into ``n`` files in ingested_at order, as a landing
    folder would receive them."""
    table = pq.read_table(os.path.join(src_dir, "retail_transactions.parquet"))
    table = table.sort_by("ingested_at")
    size = -(-table.num_rows // n)
    paths = []
    os.makedirs(dest, exist_ok=True)
    for i in range(n):
        path = os.path.join(dest, f"retail_transactions-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def landing(sf01, scratch):
    folder = os.path.join(scratch, "landing-all")
    split_landing_files(sf01, folder)
    return folder


def _clean(spark, sf01):
    return ingest.clean_sales(RetailTables(spark, sf01).transactions)


def test_category_revenue_over_several_batches(spark, sf01, scratch, landing):
    got = jobs.streaming_category_revenue(
        spark, landing, os.path.join(scratch, "s"), os.path.join(scratch, "c"), files_per_trigger=1
    )
    want = sales.category_performance(_clean(spark, sf01)).select(
        "category", "transactions", "revenue", "avg_transaction"
    )
    assert _close_rows(got, want)


@pytest.mark.parametrize(
    "job",
    [
        jobs.streaming_category_revenue,
        jobs.streaming_dedup_ingest,
        jobs.streaming_top_products,
        jobs.streaming_kpis,
        jobs.streaming_windowed_revenue,
    ],
)
def test_small_files_that_wait_are_taken_together(spark, scratch, landing, job):
    store = os.path.join(scratch, "s")
    job(spark, landing, store, os.path.join(scratch, "c"))
    assert len(SnapshotStore(spark, os.path.join(store, "state")).committed_folders()) == 1


def test_restart_and_replay_do_not_double_count(spark, sf01, scratch):
    first = os.path.join(scratch, "landing")
    paths = split_landing_files(sf01, os.path.join(scratch, "staged"))
    os.makedirs(first)
    for p in paths[:2]:
        os.link(p, os.path.join(first, os.path.basename(p)))
    store, ckpt = os.path.join(scratch, "s"), os.path.join(scratch, "c")
    jobs.streaming_kpis(spark, first, store, ckpt, files_per_trigger=1)
    for p in paths[2:]:
        os.link(p, os.path.join(first, os.path.basename(p)))
    got = jobs.streaming_kpis(spark, first, store, ckpt, files_per_trigger=1)
    # A replayed epoch (as after a crash between commit and checkpoint) is ignored.
    replay = spark.read.parquet(paths[0])
    process_batch(replay, 0, store, [jobs.TOTALS, jobs.BY_CUSTOMER, jobs.BY_PRODUCT])
    again = jobs.kpi_result(spark, store)
    want = sales.business_kpis(_clean(spark, sf01)).drop("revenue_per_customer", "transactions_per_customer")
    assert _close_rows(got, want)
    assert _close_rows(again, want)


def test_dedup_ingest_equals_batch_ingest(spark, sf01, scratch, landing):
    got = jobs.streaming_dedup_ingest(spark, landing, os.path.join(scratch, "s"), os.path.join(scratch, "c"), files_per_trigger=1)
    want = _clean(spark, sf01).drop("year", "month", "day_of_week")
    assert same_rows(got, want)
    bad = jobs.streamed_quarantine(spark, os.path.join(scratch, "s"))
    assert same_rows(bad, ingest.quarantined_sales(RetailTables(spark, sf01).transactions))


def test_top_products_and_windows(spark, sf01, scratch, landing):
    store, ckpt = os.path.join(scratch, "s"), os.path.join(scratch, "c")
    got = jobs.streaming_top_products(spark, landing, store, ckpt, files_per_trigger=2)
    clean = _clean(spark, sf01)
    per_product = clean.groupBy("product_id").agg(
        F.sum("total_price").cast("double").alias("revenue"), F.sum("quantity").cast("bigint").alias("units_sold")
    )
    want = [
        (r.product_id, r.revenue)
        for r in per_product.orderBy(F.col("revenue").desc_nulls_last(), "product_id").limit(10).collect()
    ]
    assert [(r.product_id, r.revenue) for r in got.orderBy("rank").collect()] == want

    wstore, wckpt = os.path.join(scratch, "ws"), os.path.join(scratch, "wc")
    windows = jobs.streaming_windowed_revenue(spark, landing, wstore, wckpt, files_per_trigger=1)
    raw = RetailTables(spark, sf01).transactions
    late = F.timestamp_diff("MICROSECOND", "transaction_time", "ingested_at") > 48 * 3600 * 1_000_000
    on_time = raw.where(~F.coalesce(late, F.lit(False)))
    expect = (
        ingest.clean_sales(on_time)
        .groupBy(F.date_trunc("hour", "transaction_time").cast("timestamp_ntz").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("total_price").cast("double").alias("revenue"))
    )
    assert _close_rows(windows.drop("window_end"), expect)
    assert jobs.dropped_rows(spark, wstore) == raw.where(late).count()


def _close_rows(a, b) -> bool:
    ra = sorted((tuple(r) for r in a.collect()), key=str)
    rb = sorted((tuple(r) for r in b.collect()), key=str)
    if len(ra) != len(rb):
        return False
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > 1e-9 * max(1.0, abs(v)):
                    return False
            elif u != v:
                return False
    return True


def test_dedup_ingest_on_odd_rows(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "odd-landing")
    split_landing_files(odd_dir, landing, n=4)
    got = jobs.streaming_dedup_ingest(spark, landing, os.path.join(scratch, "s"), os.path.join(scratch, "c"), files_per_trigger=1)
    want = ingest.clean_sales(RetailTables(spark, odd_dir).transactions).drop("year", "month", "day_of_week")
    assert same_rows(got, want)


def test_a_table_stored_as_a_folder_of_part_files(spark, odd_dir, scratch):
    folder = os.path.join(scratch, "in")
    raw = spark.read.parquet(os.path.join(odd_dir, "retail_transactions.parquet"))
    raw.repartition(3).write.parquet(os.path.join(folder, "retail_transactions.parquet"))
    got = jobs.streaming_category_revenue(spark, folder, os.path.join(scratch, "s"), os.path.join(scratch, "c"), files_per_trigger=5)
    single = jobs.streaming_category_revenue(spark, odd_dir, os.path.join(scratch, "s1"), os.path.join(scratch, "c1"))
    assert got.count() > 0 and same_rows(got, single)


def test_a_source_without_files_raises(spark, scratch):
    with pytest.raises(AnalysisException):
        jobs.streaming_category_revenue(spark, scratch, os.path.join(scratch, "s"), os.path.join(scratch, "c"))
