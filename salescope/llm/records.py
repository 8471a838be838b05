"""Token sequences in binary record files, for training jobs.

A record frames one sequence by its length and checksums:

    length of the data (unsigned 64 bits), masked CRC-32 of those 8 bytes,
    the data, masked CRC-32 of the data

The data is one byte that tells how many bytes an id has, 2 where all ids of the
sequence fit and 4 elsewhere, and then the ids.  All numbers are little-endian.  A separate index, a Parquet table, says where
each document's record lies, so that a reader can take records in any order.
"""

from __future__ import annotations

import io
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.bpe import encode_documents, word_bpe_path
from salescope.operators.lineage import shared_folder

END_OF_TEXT = 1
PARTITION_BYTES = 32 * 2**20  # text per file, on average
INDEX_SCHEMA = "part bigint, position bigint, doc_id bigint, file string, offset bigint, n_tokens bigint"


def masked(checksum: int) -> int:
    """A checksum that may be stored among the data it covers: rotated, plus a constant."""
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 2**16 else 4
    data = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(zlib.crc32(length))), data, struct.pack("<I", masked(zlib.crc32(data)))))


def read_record(file: io.BufferedReader) -> np.ndarray:
    """Ids (32 bits each) of the record that starts at the file's position; raises if it is damaged."""
    head = file.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked(zlib.crc32(head[:8])):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    data = file.read(size + 4)
    if len(data) < size + 4 or struct.unpack("<I", data[size:])[0] != masked(zlib.crc32(data[:size])):
        raise ValueError("damaged record data")
    return np.frombuffer(data, f"<u{data[0]}", offset=1, count=(size - 1) // data[0]).astype("<u4")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def write_records(sequences: DataFrame, folder: str, end: int = END_OF_TEXT) -> DataFrame:
    """Write ``sequences`` (doc_id, token_ids), each with the id ``end`` after it,
    to record files in ``folder``, in the order and partitions they have, and
    return the stored index: part, position in the part, doc_id, file, offset and
    n_tokens.

    Every attempt of a task writes a file of its own, and the index names only
    those of attempts that succeeded.  Null ``token_ids`` have only the end;
    an empty table makes an empty index; other columns are ignored.
    """
    store, root = open_store(folder)
    store.create_dir(f"{root}/records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, position, offset = TaskContext.get().partitionId(), 0, 0
        name = f"records/{part:06d}-{uuid.uuid4().hex}.bin"
        store, root = open_store(folder)
        file = None
        for batch in batches:
            file = file or store.open_output_stream(f"{root}/{name}")
            offsets, counts = [], []
            for ids in batch["token_ids"]:
                values = np.append(np.empty(0, np.int32) if ids.values is None else ids.values.to_numpy(), np.int32(end))
                offsets.append(offset)
                counts.append(len(values))
                offset += file.write(frame(values))
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * n, pa.int64()),
                    pa.array(range(position, position + n), pa.int64()),
                    batch["doc_id"],
                    pa.array([name] * n, pa.string()),
                    pa.array(offsets, pa.int64()),
                    pa.array(counts, pa.int64()),
                ],
                ["part", "position", "doc_id", "file", "offset", "n_tokens"],
            )
            position += n
        if file:
            file.close()

    index = posixpath.join(folder, "index")
    sequences.select(F.col("doc_id").cast("bigint"), "token_ids").mapInArrow(write, INDEX_SCHEMA).write.parquet(index)
    return sequences.sparkSession.read.schema(INDEX_SCHEMA).parquet(index)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The index rows given, in their order, each with its ``data``: the ids of
    its record, 32 bits each, read from the files in ``folder`` and checked."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, file = None, None
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch, data = whole.slice(start, 256), []
                for wanted, offset in zip(batch["file"].to_pylist(), batch["offset"].to_pylist()):
                    if wanted != name:
                        name, file = wanted, io.BufferedReader(store.open_input_file(f"{root}/{wanted}"), 2**20)
                    file.seek(offset)
                    data.append(read_record(file).tobytes())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    return index.mapInArrow(read, T.StructType([*index.schema, T.StructField("data", T.BinaryType())]))


def write_documents(docs: DataFrame, tokenizer_path: str, folder: str, partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each with the id END_OF_TEXT and write
    them to ``folder`` in ascending order of doc_id, null first; rows that share
    a doc_id are ordered by a hash of their texts.  Returns the index, with
    ``start``: how many ids all earlier documents have.

    A null or empty text has only the end id; other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(size // partition_bytes + 1, "doc_id", "mark").sortWithinPartitions("doc_id", "mark")
    index = write_records(encode_documents(ordered, tokenizer_path, decode=False), folder)

    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # a row per file
    in_part = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("position")) - F.col("n_tokens")
    return index.withColumn("start", in_part).join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def recorded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole documents table to record files and describe what they hold."""
    store = f"{shared_folder(spark).rstrip('/')}/records-{uuid.uuid4().hex}"
    index = write_documents(spark.read.parquet(f"{folder}/documents.parquet"), word_bpe_path(), store)
    return read_records(index, store).select(
        "doc_id",
        "start",
        (F.octet_length("data") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("data").alias("ids_crc32"),
    )
