"""Load and merge jobs that keep stored tables: idempotent re-runs, runs
split over several calls, and runs stopped halfway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salescope.plans import accounts, corrections, ingest, loading
from salescope.sources.snapshots import PendingSnapshot, SnapshotStore
from salescope.sources.tables import RetailTables
from tests.helpers import same_rows


def test_history_merge_is_idempotent_and_incremental(spark, sf01, scratch):
    t = RetailTables(spark, sf01)
    root = os.path.join(scratch, "history")
    updates = t.account_updates
    early = updates.where(F.col("update_id") % 2 == 0)
    accounts.merge_customer_history(spark, t.accounts, early, root)
    merged = accounts.merge_customer_history(spark, t.accounts, updates, root)
    full = accounts.build_customer_history(t.accounts, updates)
    assert same_rows(merged.select(*accounts.HISTORY_COLUMNS), full.select(*accounts.HISTORY_COLUMNS))
    version = SnapshotStore(spark, root).latest()[0]
    again = accounts.merge_customer_history(spark, t.accounts, updates, root)
    assert SnapshotStore(spark, root).latest()[0] == version
    assert same_rows(again, merged)


def test_history_does_not_depend_on_arrival_order(spark, sf01, scratch):
    t = RetailTables(spark, sf01)
    half = t.accounts.where(F.col("customer_id") % 2 == 0)
    updates = t.account_updates
    accounts.merge_customer_history(spark, half.limit(0), updates, scratch)
    accounts.merge_customer_history(spark, half, updates.limit(0), scratch)
    merged = accounts.merge_customer_history(spark, t.accounts, updates, scratch)
    assert same_rows(merged, accounts.build_customer_history(t.accounts, updates))
    assert merged.where("valid_to < valid_from").count() == 0


def test_history_versions_carry_fields_forward(spark):
    # Made-up accounts and updates for this test.
    acc = spark.createDataFrame(
        [(1, "2021-01-01 00:00:00", " north ", "Gold", True)],
        "customer_id bigint, signup_time string, home_region string, segment string, loyalty_member boolean",
    ).withColumn("signup_time", F.col("signup_time").cast("timestamp_ntz"))
    upd = spark.createDataFrame(
        [
            (10, 1, "2022-01-01 00:00:00", None, "EAST"),
            (11, 1, "2022-01-01 00:00:00", "Silver", None),
            (11, 1, "2022-01-01 00:00:00", "Silver", None),
            (12, 2, "2023-01-01 00:00:00", "Bronze", None),
        ],
        "update_id bigint, customer_id bigint, changed_at string, segment string, home_region string",
    ).withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))
    hist = accounts.build_customer_history(acc, upd).orderBy("customer_id", "version").collect()
    assert [(r.customer_id, r.version, r.segment, r.home_region, r.is_current) for r in hist] == [
        (1, 1, "Gold", "North", False),
        (1, 2, "Gold", "East", False),
        (1, 3, "Silver", "East", True),
        (2, 1, "Bronze", None, True),
    ]
    assert hist[1].valid_to == hist[2].valid_from


def test_corrections_merge_matches_one_pass_and_is_idempotent(spark, sf01, scratch):
    t = RetailTables(spark, sf01)
    sales = ingest.clean_sales(t.transactions)
    root = os.path.join(scratch, "corrected")
    feed = t.corrections
    corrections.merge_corrections(spark, sales, feed.where(F.col("correction_id") % 3 == 0), root)
    merged = corrections.merge_corrections(spark, sales, feed, root)
    assert same_rows(merged, corrections.corrected_sales(sales, feed))
    state = os.path.join(root, corrections.STATE_DIR)
    version = SnapshotStore(spark, state).latest()[0]
    corrections.merge_corrections(spark, sales, feed, root)
    assert SnapshotStore(spark, state).latest()[0] == version
    ignored = SnapshotStore(spark, state).read(corrections.IGNORED_PART)
    assert ignored.where(F.col("reason") != "unknown_transaction").count() == 0
    unknown = feed.join(sales.select("transaction_id"), "transaction_id", "left_anti").count()
    assert ignored.count() == unknown


def test_corrections_merge_takes_late_and_changed_sales(spark, sf001, scratch):
    t = RetailTables(spark, sf001)
    sales, feed = ingest.clean_sales(t.transactions), t.corrections
    early = sales.where(F.col("transaction_id") % 2 == 0).withColumn("quantity", F.lit(1).cast("bigint"))
    corrections.merge_corrections(spark, early, feed.where(F.col("correction_id") % 3 == 0), scratch)
    corrections.merge_corrections(spark, early, feed.where(F.col("correction_id") % 3 != 0), scratch)
    merged = corrections.merge_corrections(spark, sales, feed.limit(0), scratch)
    assert same_rows(merged, corrections.corrected_sales(sales, feed))


def test_corrections_delete_and_late_update(spark):
    # Made-up sales and corrections for this test.
    sales = spark.createDataFrame(
        [(1, 7, 2, "10.00", "0.10"), (2, 8, 1, "5.00", "0.00")],
        "transaction_id bigint, customer_id bigint, quantity bigint, unit_price string, discount string",
    ).select(
        "transaction_id",
        "customer_id",
        "quantity",
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        F.col("discount").cast("decimal(3,2)").alias("discount"),
    )
    feed = spark.createDataFrame(
        [
            (1, 1, "update", 3, None, None, "2024-01-02 00:00:00"),
            (2, 1, "update", 5, None, "0.20", "2024-01-01 00:00:00"),
            (3, 2, "delete", None, None, None, "2024-01-01 00:00:00"),
            (4, 2, "update", 9, None, None, "2024-01-03 00:00:00"),
            (5, 99, "update", 1, None, None, "2024-01-01 00:00:00"),
        ],
        "correction_id bigint, transaction_id bigint, op string, quantity bigint, unit_price string, "
        "discount string, corrected_at string",
    ).select(
        "correction_id",
        "transaction_id",
        "op",
        "quantity",
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        F.col("discount").cast("decimal(3,2)").alias("discount"),
        F.col("corrected_at").cast("timestamp_ntz").alias("corrected_at"),
    )
    rows = corrections.corrected_sales(sales, feed).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.transaction_id, r.quantity, str(r.discount), r.corrections_applied) == (1, 3, "0.20", 2)
    assert str(r.total_price) == "24.0000"


def test_incremental_load_survives_splits_order_and_a_stopped_run(spark, sf01, scratch, monkeypatch):
    t = RetailTables(spark, sf01)
    raw, batches = t.transactions, t.batches
    expected = loading.expected_fact(raw, batches)

    one_pass = os.path.join(scratch, "one")
    loading.incremental_batch_load(spark, raw, batches, one_pass)
    assert same_rows(loading.loaded_fact(spark, one_pass), expected)

    # Batches arrive in two waves (odd ids first), two batches per run, and
    # one run stops after writing all its files but before its commit.
    split = os.path.join(scratch, "split")
    odd_first = batches.where(F.col("batch_id") % 2 == 1)
    loading.incremental_batch_load(spark, raw, odd_first, split, max_batches=2)
    before_stop = loading.loaded_fact(spark, split)
    committed = before_stop.count()

    def stop(self):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(PendingSnapshot, "commit", stop)
    with pytest.raises(RuntimeError):
        loading.load_pending_batches(spark, raw, batches, split, max_batches=3)
    monkeypatch.undo()
    assert loading.loaded_fact(spark, split).count() == committed

    report = loading.incremental_batch_load(spark, raw, batches, split, max_batches=3)
    assert same_rows(loading.loaded_fact(spark, split), expected)

    assert same_rows(report, loading.batch_load_report(spark, raw, batches, one_pass))
    held_back = raw.join(loading.loadable_batches(batches), "batch_id", "left_anti").count()
    assert held_back > 0
    assert loading.loaded_fact(spark, split).join(
        loading.loadable_batches(batches), "batch_id", "left_anti"
    ).count() == 0


def test_ingest_job_writes_both_tables_and_repeats_exactly(spark, sf01, scratch):
    raw = RetailTables(spark, sf01).transactions
    root = os.path.join(scratch, "ingest")
    sales1, bad1 = ingest.run_ingest(spark, raw, root)
    sales2, bad2 = ingest.run_ingest(spark, raw, root)
    assert SnapshotStore(spark, root).latest()[0] == 2
    assert same_rows(sales1, sales2) and same_rows(bad1, bad2)
    assert same_rows(sales1, ingest.clean_sales(raw))
    assert sales1.count() + bad1.count() == ingest.kept_versions(raw).count()
    assert sales1.select("transaction_id").distinct().count() == sales1.count()


def test_incremental_load_on_odd_rows(spark, odd_dir, scratch):
    t = RetailTables(spark, odd_dir)
    raw, batches = t.transactions, t.batches
    root = os.path.join(scratch, "odd")
    loading.incremental_batch_load(spark, raw, batches, root, max_batches=3)
    assert same_rows(loading.loaded_fact(spark, root), loading.expected_fact(raw, batches))


def test_stored_fact_reads_back_and_cache_is_released(spark, sf001, scratch):
    from salescope.operators.caching import cached, prepare_fact
    from salescope.plans import sales

    raw = RetailTables(spark, sf001).transactions
    root = os.path.join(scratch, "ingest")
    ingest.run_ingest(spark, raw, root)
    stored = ingest.read_clean_sales(spark, root)
    assert same_rows(stored, ingest.clean_sales(raw))
    with cached(prepare_fact(stored, 4, "transaction_id")) as fact:
        assert fact.rdd.getNumPartitions() == 4
        assert same_rows(sales.category_performance(fact), sales.category_performance(stored))
        assert fact.is_cached
    assert not fact.is_cached
