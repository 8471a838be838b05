"""Credentials left in documents, told from harmless strings by a random forest.

Any long run of letters, digits and a few signs is a candidate.  Most are long
words, order numbers or checksums, so a forest trained on findings that people
have labelled decides, from the candidate's length and changes between kinds
of characters, how much of it looks like dictionary words, the document's path
and the neighbouring words.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
KIND_CHANGE = r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]|(?<=[^A-Za-z0-9])[A-Za-z0-9]"
LETTER_TRIPLE = r"(?=([a-z]{3}))"
COMMON_SHARE = 0.0005  # of all letter triples; at most 2,000 can be so common
MAX_TRAINING_ROWS = 200_000
CONTEXT_BUCKETS = 256


def _words(text: str = "text") -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """doc_id, place (number of the word), value and context of every
    candidate in ``docs`` (doc_id, text and the column named ``path``)."""
    plain = lambda word: F.regexp_replace(F.lower(word), r"[^\p{L}=:]", "")

    def found(words: Column) -> Column:
        def candidate(word: Column, i: Column) -> Column:
            near = [F.concat(F.lit(f"{k}:"), F.coalesce(plain(F.get(words, i + k)), F.lit(""))) for k in (-3, -2, -1, 1)]
            values = F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0))
            return F.when(word.rlike(CANDIDATE), F.struct(i.alias("place"), values.alias("values"), F.array(*near).alias("near")))

        return F.filter(F.transform(words, candidate), lambda x: x.isNotNull())

    # The outer transform splits the text once, not once per word, wherever the optimizer moves this.
    hit = F.explode(F.get(F.transform(F.array(_words()), found), F.lit(0)))
    hits = docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), hit.alias("hit"))
    context = F.concat("hit.near", F.array(F.concat(F.lit("path:"), F.col("path"))))
    return hits.select("doc_id", F.col("hit.place").alias("place"), F.explode("hit.values").alias("value"), context.alias("context"))


def common_triples(docs: DataFrame) -> list[str]:
    """Letter triples that make up the words of all documents."""
    words = docs.select(F.explode(_words()).alias("word")).where(~F.col("word").rlike(CANDIDATE)).groupBy("word").count()
    triples = words.select(F.explode(F.regexp_extract_all(F.lower("word"), F.lit(LETTER_TRIPLE), F.lit(1))).alias("triple"), "count")
    counts = triples.groupBy("triple").agg(F.sum("count").alias("n")).collect()  # at most 26^3 rows
    total = sum(r["n"] for r in counts)
    return sorted(r["triple"] for r in counts if r["n"] >= COMMON_SHARE * total)


def features(found: DataFrame, triples: list[str]) -> DataFrame:
    """``found`` with the forest's input in the column features."""
    pieces = F.regexp_extract_all(F.lower("value"), F.lit(LETTER_TRIPLE), F.lit(1))
    size = F.char_length("value")
    rows = found.withColumns(
        {
            "length": size.cast("double"),
            "changes": F.regexp_count("value", F.lit(KIND_CHANGE)) / size,
            "digits": F.regexp_count("value", F.lit("[0-9]")) / size,
            "coverage": F.size(F.filter(pieces, lambda p: p.isin(triples))) / size,
        }
    )
    rows = HashingTF(numFeatures=CONTEXT_BUCKETS, binary=True, inputCol="context", outputCol="near").transform(rows)
    return VectorAssembler(inputCols=["length", "changes", "digits", "coverage", "near"], outputCol="features").transform(rows)


def find_secrets(docs: DataFrame, findings: DataFrame, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """Every candidate in ``docs`` with the forest's decision.

    ``findings`` (doc_id, value, is_secret) are labelled candidates of these
    documents; where labels of one finding disagree, it is a secret, and null
    labels are ignored.  Training uses a random MAX_TRAINING_ROWS of them where
    there are more.  Unless both kinds are present nothing can be ruled out, and
    every candidate is reported as a secret with probability 1.

    Returns doc_id, place (number of the word, from 0), length, value_sha256
    (the value itself is not repeated), probability and secret.  Null and empty
    texts have no candidates, repeated rows give repeated findings, a null path
    is an empty one, and other columns are ignored.
    """
    found = candidates(docs, path)
    labelled = findings.where("is_secret is not null").groupBy("doc_id", "value").agg(F.max("is_secret").cast("double").alias("label"))
    kinds = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(kinds) == 2:
        triples = common_triples(docs)
        share = min(1.0, MAX_TRAINING_ROWS / sum(kinds.values()))
        training = features(found.join(labelled.sample(share, seed=1), ["doc_id", "value"]), triples).select("features", "label")
        forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=1, featureSubsetStrategy="onethird").fit(training)
        found = forest.transform(features(found, triples)).withColumn("probability", F.get(vector_to_array("probability"), F.lit(1)))
    else:
        found = found.withColumn("probability", F.lit(1.0))
    return found.select(
        "doc_id",
        "place",
        F.char_length("value").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        "probability",
        (F.col("probability") >= threshold).alias("secret"),
    )
