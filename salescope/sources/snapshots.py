"""Committed snapshots of a set of tables under one folder.

A job that maintains stored tables (a history, a fact, a ledger) writes all
of them into a fresh folder and then writes a one-row commit marker.  Readers
use the newest committed snapshot; a run that stopped before its marker is
ignored, so a restart never sees half a write.  Nothing is ever deleted or
overwritten: earlier snapshots stay readable, and a new folder name carries
a random suffix so a crashed attempt cannot collide with a retry.

Tables are written and read with Spark.  The newest snapshot is found by
listing the folder names through the Hadoop file system API (one listing,
then a marker check from the newest down), so finding it does not read every
earlier marker.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARKER = "_commit"
_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
    ]
)


@dataclass(frozen=True)
class SnapshotStore:
    spark: SparkSession
    root: str

    def _markers(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MARKER_SCHEMA).parquet(posixpath.join(self.root, "*", _MARKER))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _listing(self):
        """(file system, folder names) under the root, or None when the Hadoop
        API is not reachable from this session."""
        jvm = getattr(self.spark, "_jvm", None)
        jsc = getattr(self.spark.sparkContext, "_jsc", None) if jvm is not None else None
        if jvm is None or jsc is None:
            return None
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(jsc.hadoopConfiguration())
        if not fs.exists(path):
            return fs, []
        return fs, [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]

    def latest(self) -> tuple[int, str] | None:
        """(version, folder) of the newest committed snapshot, if any."""
        listing = self._listing()
        if listing is not None:
            fs, names = listing
            jvm = self.spark._jvm
            for name in sorted((n for n in names if n.startswith("v") and "-" in n), reverse=True):
                marker = jvm.org.apache.hadoop.fs.Path(posixpath.join(self.root, name, _MARKER, "_SUCCESS"))
                if fs.exists(marker):
                    return int(name[1:].split("-")[0]), name
            return None
        markers = self._markers()
        if markers is None:
            return None
        row = markers.orderBy(markers.version.desc(), markers.folder.desc()).first()
        return None if row is None else (row.version, row.folder)

    def committed_folders(self) -> list[str]:
        """Folders of every committed snapshot, oldest first."""
        markers = self._markers()
        if markers is None:
            return []
        return [r.folder for r in markers.orderBy("version", "folder").select("folder").collect()]

    def read_all(self, part: str, schema: T.StructType | str) -> DataFrame:
        """Table ``part`` of every committed snapshot, unioned (empty if none).

        For stores where each commit adds a delta rather than a full copy.
        """
        paths = [posixpath.join(self.root, f, part) for f in self.committed_folders()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, part: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Table ``part`` as of the newest committed snapshot, or None.

        A snapshot that did not rewrite a part inherits it: the part is read
        from the newest committed snapshot that wrote it.
        """
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        listing = self._listing()
        if listing is not None:
            fs, names = listing
            jvm = self.spark._jvm
            for name in sorted((n for n in names if n.startswith("v") and "-" in n), reverse=True):
                marker = jvm.org.apache.hadoop.fs.Path(posixpath.join(self.root, name, _MARKER, "_SUCCESS"))
                written = jvm.org.apache.hadoop.fs.Path(posixpath.join(self.root, name, part, "_SUCCESS"))
                if fs.exists(marker) and fs.exists(written):
                    return reader.parquet(posixpath.join(self.root, name, part))
            return None
        for folder in reversed(self.committed_folders()):
            try:
                return reader.parquet(posixpath.join(self.root, folder, part))
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
        return None

    def begin(self) -> "PendingSnapshot":
        """Start a new snapshot in a fresh folder; nothing is visible to
        readers until ``PendingSnapshot.commit``."""
        latest = self.latest()
        version = 1 if latest is None else latest[0] + 1
        folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        return PendingSnapshot(self, version, folder)

    def commit(self, parts: dict[str, DataFrame]) -> int:
        """Write every part into a new folder, then the marker; return the version."""
        pending = self.begin()
        for name, df in parts.items():
            pending.write(name, df)
        return pending.commit()


@dataclass(frozen=True)
class PendingSnapshot:
    store: SnapshotStore
    version: int
    folder: str

    def path(self, part: str) -> str:
        return posixpath.join(self.store.root, self.folder, part)

    def write(self, part: str, df: DataFrame) -> DataFrame:
        """Write one table of the snapshot and return it read back, so later
        steps build on the stored rows rather than recomputing them."""
        df.write.mode("errorifexists").parquet(self.path(part))
        return self.store.spark.read.schema(df.schema).parquet(self.path(part))

    def commit(self) -> int:
        marker = self.store.spark.createDataFrame(
            [(self.version, self.folder, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], _MARKER_SCHEMA
        )
        marker.coalesce(1).write.mode("errorifexists").parquet(self.path(_MARKER))
        return self.version


def work_root(spark: SparkSession, name: str) -> str:
    """A folder for job ``name`` under the session's ``spark.checkpoint.dir``
    (the shared folder the cluster names for durable intermediate data)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit output folder instead")
    return posixpath.join(base, "salescope", name)


def fresh_work_root(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under ``work_root``."""
    return posixpath.join(work_root(spark, name), f"run-{uuid.uuid4().hex[:16]}")
