"""Incremental loading of committed landing batches into the sales fact.

Each run loads the committed batches that the ledger does not list yet:

1. It records the batches it takes (written first and read back, so the run
   uses exactly those even if the manifest changes meanwhile).
2. It appends the kept versions of their rows to a versions table laid out
   by block of sale ids.
3. For the id blocks those rows touch, it rebuilds the clean fact from every
   committed version in the block plus the new ones, and writes only those
   blocks.  Sale ids rise with sale time, so a daily load rewrites a few
   recent blocks, not the whole fact.
4. It commits the new ledger and the block map (which run holds the live
   copy of each block) as one snapshot.

A run that stops before its commit leaves files no reader uses; the next run
loads those batches again.  Because each block keeps the preferred version
per sale across all runs, the fact does not depend on how batches are split
over runs or in which order they arrive.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.plans.ingest import (
    CLEAN_COLUMNS,
    CLEAN_SALES_CTE,
    RAW_COLUMNS,
    clean_from_kept,
    kept_versions,
    latest_versions,
)
from salescope.sources.blocks import BLOCK, RUN, append_blocks, read_blocks, touched_blocks
from salescope.sources.schemas import RETAIL_TRANSACTIONS
from salescope.sources.snapshots import SnapshotStore

LEDGER_PART = "loaded_batches"
ENTRY_PART = "run_batches"
RUNS_PART = "committed_runs"
BLOCK_MAP_PART = "fact_blocks"
VERSIONS_DIR = "versions"
FACT_DIR = "fact"
STATE_DIR = "state"
_LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), True)])
_RUNS_SCHEMA = T.StructType([T.StructField(RUN, T.StringType(), False)])
_BLOCK_MAP_SCHEMA = T.StructType([T.StructField(BLOCK, T.LongType(), True), T.StructField(RUN, T.StringType(), False)])


def _state(spark: SparkSession, store_root: str) -> SnapshotStore:
    return SnapshotStore(spark, posixpath.join(store_root, STATE_DIR))


def loadable_batches(batches: DataFrame) -> DataFrame:
    """Batches the manifest marks as committed."""
    return batches.where(F.col("status") == F.lit("committed")).select("batch_id").distinct()


def _clean_schema(spark: SparkSession) -> T.StructType:
    return clean_from_kept(spark.createDataFrame([], RETAIL_TRANSACTIONS)).schema


def loaded_fact(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The sales fact as of the newest committed run, or None before the first."""
    block_map = _state(spark, store_root).read(BLOCK_MAP_PART, _BLOCK_MAP_SCHEMA)
    if block_map is None:
        return None
    fact_root = posixpath.join(store_root, FACT_DIR)
    rows = read_blocks(spark, fact_root, _clean_schema(spark), block_map)
    return rows.select(*CLEAN_COLUMNS)


def load_pending_batches(
    spark: SparkSession,
    raw: DataFrame,
    batches: DataFrame,
    store_root: str,
    max_batches: int | None = None,
) -> int:
    """Load committed batches not yet in the ledger; return how many.

    ``max_batches`` caps the batches taken in this run (lowest ids first);
    the rest wait for the next run.  Rows of other batches, and rows whose
    batch is not in the manifest, are held back.
    """
    store = _state(spark, store_root)
    ledger = store.read(LEDGER_PART, _LEDGER_SCHEMA)
    pending = loadable_batches(batches)
    if ledger is not None:
        pending = pending.join(ledger, "batch_id", "left_anti")
    if max_batches is not None:
        pending = pending.orderBy("batch_id").limit(max_batches)
    if pending.isEmpty():
        return 0
    run = store.begin()
    entry = run.write(ENTRY_PART, pending)

    versions_root = posixpath.join(store_root, VERSIONS_DIR)
    delta = kept_versions(raw.join(entry, "batch_id", "left_semi")).persist()
    blocks = touched_blocks(delta).persist()
    try:
        append_blocks(delta, versions_root, run.folder)
        this_run = spark.createDataFrame([(run.folder,)], _RUNS_SCHEMA)
        runs = store.read(RUNS_PART, _RUNS_SCHEMA)
        live_runs = this_run if runs is None else runs.unionByName(this_run)
        versions = read_blocks(spark, versions_root, RETAIL_TRANSACTIONS, live_runs, blocks)
        fact_blocks = clean_from_kept(latest_versions(versions.select(*RAW_COLUMNS)))
        append_blocks(fact_blocks, posixpath.join(store_root, FACT_DIR), run.folder)
        old_map = store.read(BLOCK_MAP_PART, _BLOCK_MAP_SCHEMA)
        new_map = blocks.select(BLOCK, F.lit(run.folder).alias(RUN))
        if old_map is not None:
            new_map = old_map.join(blocks, BLOCK, "left_anti").unionByName(new_map)
        run.write(BLOCK_MAP_PART, new_map)
        run.write(RUNS_PART, live_runs)
        run.write(LEDGER_PART, entry if ledger is None else ledger.unionByName(entry))
        run.commit()
    finally:
        blocks.unpersist()
        delta.unpersist()
    return entry.count()


def batch_load_report(spark: SparkSession, raw: DataFrame, batches: DataFrame, store_root: str) -> DataFrame:
    """Per loadable batch: raw rows read and clean-sales rows whose kept
    version came from it (from the loaded fact)."""
    fact = loaded_fact(spark, store_root)
    loadable = loadable_batches(batches)
    read = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_read"))
    in_fact = (
        fact.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_in_fact"))
        if fact is not None
        else spark.createDataFrame([], "batch_id bigint, rows_in_fact bigint")
    )
    return (
        loadable.join(read, "batch_id", "left")
        .join(in_fact, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
            F.coalesce("rows_in_fact", F.lit(0)).cast("bigint").alias("rows_in_fact"),
        )
    )


def incremental_batch_load(
    spark: SparkSession, raw: DataFrame, batches: DataFrame, store_root: str, max_batches: int | None = None
) -> DataFrame:
    """Run loads until no committed batch is pending, then report per batch."""
    while load_pending_batches(spark, raw, batches, store_root, max_batches):
        pass
    return batch_load_report(spark, raw, batches, store_root)


def expected_fact(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Clean sales of the loadable batches' rows in one pass (what any
    sequence of incremental runs must end with)."""
    rows = raw.join(loadable_batches(batches), "batch_id", "left_semi")
    return clean_from_kept(latest_versions(rows))


def _loadable_sql() -> str:
    rows = (
        "loadable_rows AS (SELECT * FROM retail_transactions WHERE batch_id IN "
        "(SELECT batch_id FROM load_batches WHERE status = 'committed'))"
    )
    return f"WITH {rows}, {CLEAN_SALES_CTE.replace('FROM retail_transactions', 'FROM loadable_rows')}"


# Equivalent SQL (DuckDB), checked by the tests: the report of one clean run over the loadable batches.
INCREMENTAL_BATCH_LOAD_SQL = (
    _loadable_sql()
    + """
SELECT b.batch_id,
       (SELECT count(*) FROM retail_transactions r WHERE r.batch_id = b.batch_id) AS rows_read,
       (SELECT count(*) FROM clean_sales c WHERE c.batch_id = b.batch_id) AS rows_in_fact
FROM (SELECT DISTINCT batch_id FROM load_batches WHERE status = 'committed') b"""
)
