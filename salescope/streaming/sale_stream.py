"""Exactly-once processing of a stream of raw sale rows.

Raw rows are read with Structured Streaming from landing files; Spark's
checkpoint records which files each micro-batch consumed.  Every micro-batch
is handled by ``process_batch`` through ``foreachBatch``:

1. If its epoch id is not newer than the last committed epoch, it is a
   replay after a restart and nothing happens.
2. The batch's kept versions (latest per sale within the batch) are appended
   to a shared versions table, partitioned by block of sale ids and by run.
3. One grouping of the stored and the new versions by sale finds the
   preferred version before and after the batch.  Only the id blocks
   the batch touches are read: sale ids rise with sale time and rows arrive
   within weeks, so a batch touches a few recent blocks, not all history.
   Where the preferred version changed, the old version's contribution is
   subtracted and the new one's added.
4. Where the stream keeps tables, the clean sales and the quarantine of the
   touched id blocks are written anew from all their versions; a map names
   the run that holds each block's live copy.
5. The signed changes are summed into small per-group state tables (one per
   running measure).  The states, the list of committed runs and the epoch
   are written as one committed snapshot; rows of a run that never committed
   are ignored by every reader.

A micro-batch takes the files that wait up to ``BATCH_BYTES``.  Each one costs
some twenty small jobs whatever its size, so a backlog of many small files must
not become as many micro-batches.

Measures are exact decimals and counts, so subtracting a replaced version is
exact and the final state equals a batch computation over clean sales,
whatever the batching, arrival order or restarts.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.plans.ingest import (
    RAW_COLUMNS,
    VERSION_ORDER_COLUMNS,
    clean_from_kept,
    kept_versions,
    latest_versions,
    quarantine_from_kept,
)
from salescope.sources.blocks import BLOCK, RUN, append_blocks, read_blocks, touched_blocks
from salescope.sources.schemas import RETAIL_TRANSACTIONS
from salescope.sources.snapshots import PendingSnapshot, SnapshotStore

VERSIONS_DIR = "versions"
CLEAN_DIR = "clean_sales"
QUARANTINE_DIR = "quarantine"
STATE_DIR = "state"
BLOCK_MAP_PART = "table_blocks"
MISSING_ID_PART = "missing_ids"
EPOCH_PART = "last_epoch"
RUNS_PART = "committed_runs"
DROPPED_PART = "dropped_late"
SIGN = "_sign"
# Compressed Parquet taken at once, about ten million sales.
BATCH_BYTES = 256 * 2**20

_EPOCH_SCHEMA = T.StructType([T.StructField("epoch", T.LongType(), False)])
_RUNS_SCHEMA = T.StructType([T.StructField(RUN, T.StringType(), False)])
_BLOCK_MAP_SCHEMA = T.StructType([T.StructField(BLOCK, T.LongType(), True), T.StructField(RUN, T.StringType(), False)])
_DROPPED_SCHEMA = T.StructType([T.StructField("dropped_rows", T.LongType(), False)])


@dataclass(frozen=True)
class RunningSum:
    """Additive state: per group of ``keys``, the sum over current clean
    sales of each measure column that ``project`` returns.

    ``project`` maps clean-sales rows (with a ``_sign`` column of +1 or -1)
    to the key columns plus measure columns already multiplied by the sign.
    """

    name: str
    keys: tuple[str, ...]
    project: Callable[[DataFrame], DataFrame]

    @property
    def part(self) -> str:
        return f"state_{self.name}"


def signed(col: str) -> F.Column:
    """``col`` times the change sign; NULL stays NULL (and is skipped by sums)."""
    return F.col(col) * F.col(SIGN)


def signed_count(cond: F.Column | None = None) -> F.Column:
    """+1 / -1 per row (or only where ``cond`` holds), for counting."""
    one = F.col(SIGN).cast("bigint")
    return one if cond is None else F.when(cond, one).otherwise(F.lit(0).cast("bigint"))


def _state_store(spark: SparkSession, store_root: str) -> SnapshotStore:
    return SnapshotStore(spark, posixpath.join(store_root, STATE_DIR))


def _versions_root(store_root: str) -> str:
    return posixpath.join(store_root, VERSIONS_DIR)


def empty_state(spark: SparkSession, running: RunningSum) -> DataFrame:
    """The state of a stream that has seen nothing (the right columns, no rows)."""
    no_rows = clean_from_kept(spark.createDataFrame([], RETAIL_TRANSACTIONS)).withColumn(SIGN, F.lit(1))
    delta = running.project(no_rows)
    measures = [c for c in delta.columns if c not in running.keys]
    return delta.groupBy(*running.keys).agg(*[F.sum(m).alias(m) for m in measures])


def read_state(spark: SparkSession, store_root: str, running: RunningSum) -> DataFrame:
    """Current state of ``running``, empty before the first committed batch."""
    state = _state_store(spark, store_root).read(running.part)
    return empty_state(spark, running) if state is None else state


def dropped_rows(spark: SparkSession, store_root: str) -> int:
    part = _state_store(spark, store_root).read(DROPPED_PART, _DROPPED_SCHEMA)
    if part is None:
        return 0
    row = part.agg(F.sum("dropped_rows")).first()
    return int(row[0] or 0)


def _committed_runs(store: SnapshotStore) -> DataFrame | None:
    return store.read(RUNS_PART, _RUNS_SCHEMA)


def stored_table(spark: SparkSession, store_root: str, folder: str, schema: T.StructType) -> DataFrame:
    """The live rows of a table that the stream keeps by block of sale ids."""
    live = _state_store(spark, store_root).read(BLOCK_MAP_PART, _BLOCK_MAP_SCHEMA)
    if live is None:
        return spark.createDataFrame([], schema)
    return read_blocks(spark, posixpath.join(store_root, folder), schema, live).select(*schema.names)


def streamed_sales(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored clean sales table (one row per good sale)."""
    return stored_table(spark, store_root, CLEAN_DIR, clean_from_kept(spark.createDataFrame([], RETAIL_TRANSACTIONS)).schema)


def streamed_quarantine(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored quarantine: bad rows among the versions that count, with their reason."""
    schema = quarantine_from_kept(spark.createDataFrame([], RETAIL_TRANSACTIONS)).schema
    keyed = stored_table(spark, store_root, QUARANTINE_DIR, schema)
    unkeyed = _state_store(spark, store_root).read(MISSING_ID_PART, RETAIL_TRANSACTIONS)
    return keyed if unkeyed is None else keyed.unionByName(quarantine_from_kept(unkeyed))


def _write_tables(run: PendingSnapshot, store_root: str, kept: DataFrame, live_runs: DataFrame) -> None:
    """Write the clean sales and quarantine of the blocks that ``kept`` touches."""
    spark, store = run.store.spark, run.store
    blocks = touched_blocks(kept)
    versions = read_blocks(spark, _versions_root(store_root), RETAIL_TRANSACTIONS, live_runs, blocks)
    current = latest_versions(versions.select(*RAW_COLUMNS)).persist()
    try:
        append_blocks(clean_from_kept(current), posixpath.join(store_root, CLEAN_DIR), run.folder)
        append_blocks(quarantine_from_kept(current), posixpath.join(store_root, QUARANTINE_DIR), run.folder)
    finally:
        current.unpersist()
    new_map = blocks.select(BLOCK, F.lit(run.folder).alias(RUN))
    old_map = store.read(BLOCK_MAP_PART, _BLOCK_MAP_SCHEMA)
    run.write(BLOCK_MAP_PART, new_map if old_map is None else old_map.join(blocks, BLOCK, "left_anti").unionByName(new_map))
    unkeyed = kept.where(F.col("transaction_id").isNull())
    earlier = store.read(MISSING_ID_PART, RETAIL_TRANSACTIONS)
    run.write(MISSING_ID_PART, unkeyed if earlier is None else earlier.union(unkeyed).distinct())


def _changed_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Sales whose preferred version is another once ``arrived`` joins ``stored``:
    that version (``_new``) and the one it replaces (``_old``, NULL if none)."""
    # The greatest struct is the first in version_order: NULL is the least value in both.
    version = F.struct(*VERSION_ORDER_COLUMNS).alias("_version")
    rows = stored.select("transaction_id", version, F.lit(True).alias("_known")).union(
        arrived.select("transaction_id", version, F.lit(False))
    )
    preferred = rows.groupBy("transaction_id").agg(
        F.max("_version").alias("_new"), F.max(F.when(F.col("_known"), F.col("_version"))).alias("_old")
    )
    return preferred.where(~F.col("_new").eqNullSafe(F.col("_old")))


def _signed_sales(changed: DataFrame) -> DataFrame:
    """Clean sales that enter the measures (sign 1) and that leave them (-1)."""
    added = clean_from_kept(changed.select("transaction_id", "_new.*")).withColumn(SIGN, F.lit(1))
    replaced = changed.where(F.col("_old").isNotNull()).select("transaction_id", "_old.*")
    return added.unionByName(clean_from_kept(replaced).withColumn(SIGN, F.lit(-1)))


def _update_sums(run: PendingSnapshot, sums: Sequence[RunningSum], changes: DataFrame) -> None:
    for running in sums:
        delta = running.project(changes)
        measures = [c for c in delta.columns if c not in running.keys]
        old = run.store.read(running.part)
        merged = delta if old is None else old.unionByName(delta)
        run.write(running.part, merged.groupBy(*running.keys).agg(*[F.sum(m).alias(m) for m in measures]))


def lateness_us() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("transaction_time"), F.col("ingested_at"))


def process_batch(
    batch: DataFrame,
    epoch_id: int,
    store_root: str,
    sums: Sequence[RunningSum],
    late_after_hours: float | None = None,
    keep_tables: bool = False,
) -> None:
    """Apply one micro-batch exactly once (see the module docstring)."""
    spark = batch.sparkSession
    store = _state_store(spark, store_root)
    last = store.read(EPOCH_PART, _EPOCH_SCHEMA)
    if last is not None and epoch_id <= last.first()["epoch"]:
        return

    run = store.begin()
    raw = batch.select(*RAW_COLUMNS)
    if late_after_hours is not None:
        limit_us = F.lit(int(late_after_hours * 3600 * 1_000_000))
        too_late = F.coalesce(lateness_us() > limit_us, F.lit(False))
        dropped = raw.where(too_late).agg(F.count(F.lit(1)).alias("dropped_rows"))
        previous = store.read(DROPPED_PART, _DROPPED_SCHEMA)
        total = dropped if previous is None else previous.unionByName(dropped).agg(
            F.sum("dropped_rows").cast("bigint").alias("dropped_rows")
        )
        run.write(DROPPED_PART, total)
        raw = raw.where(~too_late)

    runs = _committed_runs(store)
    kept = kept_versions(raw).persist()
    try:
        append_blocks(kept, _versions_root(store_root), run.folder)
        if sums:
            keyed = kept.where(F.col("transaction_id").isNotNull())
            if runs is None:
                stored = spark.createDataFrame([], RETAIL_TRANSACTIONS)
            else:
                stored = read_blocks(spark, _versions_root(store_root), RETAIL_TRANSACTIONS, runs, touched_blocks(keyed))
            changed = _changed_versions(stored, keyed).persist()
            try:
                _update_sums(run, sums, _signed_sales(changed))
            finally:
                changed.unpersist()

        one_row = spark.range(0, 1, 1, 1)
        this_run = one_row.select(F.lit(run.folder).alias(RUN))
        live_runs = run.write(RUNS_PART, this_run if runs is None else runs.union(this_run).coalesce(1))
        if keep_tables:
            _write_tables(run, store_root, kept, live_runs)
        run.write(EPOCH_PART, one_row.select(F.lit(int(epoch_id)).cast("bigint").alias("epoch")))
        run.commit()
    finally:
        kept.unpersist()


def run_sale_stream(
    spark: SparkSession,
    source_dir: str,
    store_root: str,
    checkpoint_dir: str,
    sums: Sequence[RunningSum],
    late_after_hours: float | None = None,
    files_per_trigger: int | None = None,
    file_glob: str = "retail_transactions*.parquet",
    trigger: dict | None = None,
    keep_tables: bool = False,
) -> StreamingQuery | None:
    """Process landing files in arrival order.

    ``file_glob`` matches files in ``source_dir`` or folders of part files.
    A micro-batch takes ``files_per_trigger`` files, by default as many as make
    ``BATCH_BYTES``.
    With ``keep_tables``, each micro-batch also updates the stored clean sales
    and quarantine.  By default every file available now is processed and the call returns
    when done.  With ``trigger`` (the keyword arguments of
    ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``)
    the query keeps running and is returned to the caller.  A later start
    with the same ``checkpoint_dir`` and ``store_root`` resumes with the files
    that arrived since; a run stopped at any point resumes without loss or
    double counting.
    """
    landed = posixpath.join(source_dir, file_glob)
    if trigger is None:
        spark.read.schema(RETAIL_TRANSACTIONS).parquet(landed)  # raises where nothing matches
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    stream = spark.readStream.schema(RETAIL_TRANSACTIONS).option(*limit).parquet(landed)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        process_batch(batch, epoch_id, store_root, sums, late_after_hours, keep_tables)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if trigger is not None:
        return writer.trigger(**trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None
