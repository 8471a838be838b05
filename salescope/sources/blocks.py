"""Tables laid out by block of sale ids and by the run that wrote them.

Sale ids rise with sale time and rows arrive within weeks of the sale, so a
load touches a few recent blocks.  Rows are appended under
``_block=B/_run=R``; a run's files count only once that run is committed
(its name is in the committed run list or the block map), so files of a
stopped run are never read.  Readers that need a few blocks name those block
folders directly instead of listing the whole table.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = "_block"
RUN = "_run"
# Sale ids per block: 2^20, about a million sales.
BLOCK_BITS = 20
# Above this many touched blocks a reader lists the whole table instead.
MAX_NAMED_BLOCKS = 1000


def block_of(col: str) -> Column:
    return F.shiftright(F.col(col), BLOCK_BITS)


def with_layout_columns(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BLOCK, T.LongType()), T.StructField(RUN, T.StringType())])


def append_blocks(df: DataFrame, root: str, run: str, id_col: str = "transaction_id") -> None:
    """Append ``df`` under its blocks, tagged with ``run``."""
    tagged = df.withColumn(BLOCK, block_of(id_col)).withColumn(RUN, F.lit(run))
    tagged.write.partitionBy(BLOCK, RUN).mode("append").parquet(root)


def touched_blocks(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """The distinct non-NULL blocks of ``df``'s ids, one row each."""
    return df.where(F.col(id_col).isNotNull()).select(block_of(id_col).alias(BLOCK)).distinct()


def read_blocks(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    live: DataFrame,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``root`` whose run is live, optionally only in ``blocks``.

    ``live`` holds the live runs: a ``_run`` column (every block of those
    runs counts) or ``_block`` and ``_run`` (one live run per block).  When
    ``blocks`` are few they are named as folders, so nothing else is listed.
    Returns the rows with their ``_block`` and ``_run`` columns.
    """
    full = with_layout_columns(schema)
    path = root
    if blocks is not None:
        # One row per touched block: a handful for a load of recent sales.
        named = [r[0] for r in blocks.limit(MAX_NAMED_BLOCKS + 1).collect()]
        if not named:
            return spark.createDataFrame([], full)
        if len(named) <= MAX_NAMED_BLOCKS:
            path = posixpath.join(root, f"{BLOCK}={{{','.join(map(str, named))}}}")
    try:
        stored = spark.read.schema(full).option("basePath", root).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    keys = [c for c in (BLOCK, RUN) if c in live.columns]
    rows = stored.join(live.select(*keys), keys, "left_semi")
    return rows if blocks is None else rows.join(blocks, BLOCK, "left_semi")
