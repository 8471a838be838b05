"""License notices found in documents, whole or slightly changed.

Documents are cut into overlapping windows of words.  The MinHash values of a
window retrieve the notices it may hold, and a notice counts as found when the
window holds at least ``containment`` of its five-word shingles.

A notice of T shingles is sought in windows of 2L shingles, where L is the
power of two with L/2 < T <= L, that begin at every L-th word.  Some window
then holds the whole notice, and at a containment of 0.8 their similarity is
over 0.19.  Each of the 64 bands has one value, so such a pair meets in at
least one band with a probability over 1 - 0.81^64, or 0.999998.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BANDS = 64
MAX_SHINGLES = 100_000

# Notices as projects print them, by SPDX identifier.
NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "The person who associated a work with this deed has dedicated the work to the public domain"),
    ("EPL-2.0", "are made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("ISC", "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
]


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(text: str) -> Column:
    """Every run of five words, joined by spaces; none if there are fewer."""

    def runs(words: Column) -> Column:
        joined = F.transform(words, lambda w, i: F.concat_ws(" ", w, *[F.get(words, i + k) for k in range(1, SHINGLE_WORDS)]))
        return F.slice(joined, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0)))

    # The outer transform splits the text once, not once per word, wherever the optimizer moves this.
    return F.get(F.transform(F.array(_words(text)), runs), F.lit(0))


def _bands(shingles: str) -> Column:
    """The least hash of the shingles under each of the seeds."""
    seeds = F.sequence(F.lit(1), F.lit(BANDS))
    hashes = F.transform(seeds, lambda seed: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, seed))))
    return F.transform(hashes, lambda least, band: F.struct(band.alias("band"), least.alias("least")))


def license_notices(docs: DataFrame, notices: DataFrame, containment: float = 0.8) -> DataFrame:
    """Notices (license_id, text) found in ``docs`` (doc_id, text).

    Returns one row per document and license found: doc_id, license_id,
    containment (the highest of its notices) and first_word (number of the
    first word found, from 0).  Case, punctuation and line breaks don't matter.
    Null and empty texts hold no notice, a notice under five words is never
    found, rows that share a doc_id are reported together, and other columns
    are ignored.  Notices of more than MAX_SHINGLES different shingles in all
    are refused, as every executor gets them: pass them in parts.
    """
    known = notices.select("license_id", _shingles("text").alias("shingles"))
    known = known.select("license_id", F.array_distinct("shingles").alias("notice")).where(F.size("notice") > 0)
    length = F.pow(F.lit(2), F.ceil(F.log2(F.size("notice")))).cast("int")
    known = known.withColumn("length", length)

    sought = known.select(F.explode("notice").alias("s")).distinct().limit(MAX_SHINGLES + 1).collect()
    if len(sought) > MAX_SHINGLES:
        raise ValueError(f"the notices have over {MAX_SHINGLES} shingles; pass them in parts")
    lengths = [r["length"] for r in known.select("length").distinct().collect()]  # powers of two
    if not sought:
        return docs.sparkSession.createDataFrame([], docs.select("doc_id").schema.add("license_id", "string").add("containment", "double").add("first_word", "integer"))

    # A window without any sought shingle can meet no notice, so it is not hashed.
    texts = docs.select("doc_id", _shingles("text").alias("shingles"))
    placed = F.transform("shingles", lambda s, i: F.when(s.isin([r["s"] for r in sought]), F.struct(i.alias("at"), s.alias("shingle"))))
    texts = texts.select("doc_id", "shingles", F.filter(placed, lambda x: x.isNotNull()).alias("hits")).where(F.size("hits") > 0)

    def starts(length: int) -> Column:
        return F.transform("hits", lambda hit: F.struct(F.lit(length).alias("length"), (hit["at"] - hit["at"] % length).alias("start")))

    placed_windows = F.explode(F.array_distinct(F.concat(*map(starts, lengths))))
    windows = texts.select("doc_id", "shingles", "hits", placed_windows.alias("w")).select(
        "doc_id",
        F.col("w.length").alias("length"),
        F.slice("shingles", F.col("w.start") + 1, F.col("w.length") * 2).alias("shingles"),
        F.filter("hits", lambda hit: (hit["at"] >= F.col("w.start")) & (hit["at"] < F.col("w.start") + F.col("w.length") * 2)).alias("hits"),
    )
    met = windows.select("doc_id", "length", "hits", F.inline(_bands("shingles"))).join(
        F.broadcast(known.select("license_id", "length", "notice", F.inline(_bands("notice")))), ["length", "band", "least"]
    )
    inside = F.filter("hits", lambda hit: F.array_contains("notice", hit["shingle"]))
    found = met.select("doc_id", "license_id", "notice", inside.alias("inside")).select(
        "doc_id",
        "license_id",
        (F.size(F.array_distinct("inside.shingle")) / F.size("notice")).alias("containment"),
        F.array_min("inside.at").alias("first_word"),
    )
    return (
        found.where(F.col("containment") >= containment)
        .groupBy("doc_id", "license_id")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the whole documents table."""
    notices = spark.createDataFrame(NOTICES, "license_id string, text string")
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"), notices)
