"""Record files give back what was written, and damage is noticed."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm.bpe import ChunkEncoder, word_bpe_path
from salescope.llm.records import read_records, write_documents


def test_round_trip_in_order(spark, scratch):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["tea", "Café,", "don't", "42", "\n"], k=rng.randint(0, 60))), "x") for i in range(300)]
    rows += [(1000, None, "x"), (1001, "", None), (1002, "long " * 30_000, "x"), (7, rows[7][1], "x"), (None, "no id", "x")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, offset string").repartition(7)
    index = write_documents(docs, word_bpe_path(), scratch, partition_bytes=20_000)
    encode = ChunkEncoder(word_bpe_path()).tokenizer.encode
    ids = {i: encode(t or "", add_special_tokens=False).ids + [1] for i, t, _ in rows}
    order = sorted((i for i, _, _ in rows), key=lambda i: (i is not None, i))
    starts = np.cumsum([0] + [len(ids[i]) for i in order]).tolist()

    got = sorted(read_records(index, scratch).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(i, s, len(ids[i])) for i, s in zip(order, starts)]
    assert all(np.frombuffer(r.data, "<u4").tolist() == ids[r.doc_id] for r in got)
    assert len({r.file for r in got}) > 3

    shuffled = read_records(index.orderBy(F.rand(3)), scratch).collect()
    assert {(r.start, bytes(r.data)) for r in shuffled} == {(r.start, bytes(r.data)) for r in got}

    path = os.path.join(scratch, got[0].file)
    with open(path, "r+b") as file:  # deliberately corrupted for the test
        file.seek(got[0].offset + 13)
        file.write(b"\xff\xff")
    with pytest.raises(Exception, match="damaged record"):
        read_records(index, scratch).collect()


def test_empty_table(spark, scratch):
    index = write_documents(spark.createDataFrame([], "doc_id bigint, text string"), word_bpe_path(), scratch)
    assert read_records(index, scratch).count() == 0


