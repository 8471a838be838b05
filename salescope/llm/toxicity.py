"""Toxic documents found by a gap-tolerant string kernel.

Two words are alike when they share many three-letter subsequences, counted
with less weight where letters between them are skipped, so "i.diot" stays near
"idiot".  A document is described by how near its nearest word comes to each of
the landmark words (a Nystroem approximation of the kernel), and a support
vector machine learns from labelled documents which landmarks tell.  A second
machine learns from the documents that the first one does not explain, so the
rarer insults of less frequent languages count beside the strongest ones.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.lineage import stored

LANDMARKS = 24  # strongest ones, at most
TRAINING_DOCUMENTS = 20_000  # labelled documents that the model is fitted on, at most
THRESHOLD = 0.3
WORD_CHARS = 24  # longer words are compared in overlapping pieces of this length
REMEMBERED = 200_000  # words whose nearness a Python worker remembers
NEAR = 0.4  # words less alike than this count as unrelated
CLOSE = 0.6  # the same for rarer insults, which ordinary words of their language resemble
ORDINARY = 0.6  # words of clean documents, unless more of the documents that hold them are toxic

SKETCH = 5  # hashes of words that tell copies among the training documents

_EDGES = string.whitespace + string.punctuation
_INNER = re.compile(r"[\W\d_]+")
_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[\W_]{1,3}[^\W_]){2,}(?![^\W_])")  # single letters in a row
_LOOKALIKES = str.maketrans("013457@$", "oieastas")
_SKIPS = ((1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (2, 4, 0.25))
_BUCKETS = 1 << 16


def split_words(text: str | None) -> set[str]:
    """Distinct lower-case words without punctuation at their edges.  Words with
    signs or digits between their letters also count as spelt without them, and
    single letters in a row as one word."""
    text = (text or "").lower()
    found = set(text.split())
    words = set(filter(str.isalpha, found))
    disguised = [word.strip(_EDGES) for word in found - words]
    words.update(disguised)
    disguised = [word for word in disguised if not word.isalpha()]
    if list(map(len, words)).count(1) > 1:
        disguised += _SPACED.findall(text)
    for word in disguised:
        if any(map(str.isalpha, word)):
            words.update((_INNER.sub("", word), _INNER.sub("", word.translate(_LOOKALIKES))))
    longer = [w for w in words if len(w) > WORD_CHARS] if max(map(len, words), default=0) > WORD_CHARS else []
    for word in longer:
        words.remove(word)
        words.update(word[i : i + WORD_CHARS] for i in range(0, len(word) - WORD_CHARS // 2, WORD_CHARS // 2))
    words.discard("")
    return words


def gapped_triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip letters, the bucket of the three letters from each
    place of each word, whether there are three, and their weight."""
    codes = np.zeros((len(words), WORD_CHARS + 2), np.uint32)
    codes[:, 1:-1] = np.array(words, f"U{WORD_CHARS}").view(np.uint32).reshape(-1, WORD_CHARS)
    codes[:, 0] = ord("^")
    codes[np.arange(len(words)), (codes != 0).sum(axis=1)] = ord("$")
    width = codes.shape[1]
    for second, third, weight in _SKIPS:
        a, b, c = codes[:, : width - third], codes[:, second : width - third + second], codes[:, third:]
        mixed = ((a * np.uint32(0x9E3779B1) + b) * np.uint32(0x85EBCA6B) + c) * np.uint32(0xC2B2AE35)
        yield mixed >> np.uint32(16), c != 0, weight


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence bucket and weight of all gapped subsequences.
    Each word's weights have length 1."""
    keys, weights = [], []
    for buckets, real, weight in gapped_triples(words):
        row, column = np.nonzero(real)
        keys.append(row * _BUCKETS + buckets[row, column])
        weights.append(np.full(len(row), weight))
    key, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    weight = np.bincount(inverse, np.concatenate(weights), len(key))
    row = key // _BUCKETS
    length = np.sqrt(np.bincount(row, weight**2, len(words)))
    return row, key % _BUCKETS, weight / length[row]


class Nearness:
    """Kernel values of words with the landmarks.  ``ordinary`` words have none,
    however near they are."""

    def __init__(self, landmarks: list[str], ordinary: Sequence[str] = (), least: float = NEAR):
        row, bucket, weight = subsequences(landmarks)
        used, line = np.unique(bucket, return_inverse=True)
        self.table = np.zeros((len(used) + 1, len(landmarks)), np.float32)  # the last line is for all other subsequences
        self.table[line, row] = weight
        self.line = np.full(_BUCKETS, len(used), np.int32)
        self.line[used] = np.arange(len(used))
        self.most = self.table.max(axis=1)[self.line]
        self.ordinary, self.least = set(ordinary), least
        self.forget()

    def forget(self) -> None:
        self.seen, self.near = {"", *self.ordinary}, {}

    def possible(self, words: list[str]) -> list[str]:
        """Words that may be near a landmark: no kernel value exceeds the sum of
        the largest shares over the least length that the word can have."""
        shares, length = np.zeros(len(words)), np.zeros(len(words))
        for buckets, real, weight in gapped_triples(words):
            shares += weight * np.where(real, self.most[buckets], 0).sum(axis=1)
            length += weight**2 * real.sum(axis=1)
        return [words[i] for i in np.flatnonzero(shares >= 0.999 * self.least * np.sqrt(length))]

    def kernel(self, words: list[str]) -> np.ndarray:
        row, bucket, weight = subsequences(words)
        starts = np.searchsorted(row, np.arange(len(words)))
        shares = self.table[self.line[bucket]]
        shares *= weight[:, None]
        out = np.add.reduceat(shares, starts) if words else shares
        return np.where(out >= self.least, out, 0)

    def learn(self, words: set[str]) -> None:
        """Find the near ones among words not seen yet."""
        new = list(words - self.seen)
        for start in range(0, len(new), 8192):
            maybe = self.possible(new[start : start + 8192])
            for part in range(0, len(maybe), 128):
                block = maybe[part : part + 128]
                self.near.update((word, value) for word, value in zip(block, self.kernel(block)) if value.any())
        self.seen.update(new)

    def documents(self, split: list[set[str]]) -> np.ndarray:
        """For the words of each text, the nearest one's kernel value with every landmark."""
        out = np.zeros((len(split), self.table.shape[1]))
        if len(self.seen) > REMEMBERED:
            self.forget()
        self.learn(set().union(*split))
        near = set(self.near)
        for i, words in enumerate(split):
            if found := words & near:
                out[i] = np.max([self.near[word] for word in found], axis=0)
        return out


@dataclass
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray
    offset: float
    ordinary: list[str] = field(default_factory=list)
    least: float = NEAR
    rarer: ToxicityModel | None = None  # for what this model does not explain

    def nearness(self) -> Nearness:
        return Nearness(self.landmarks, self.ordinary, self.least)

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(values @ self.weights + self.offset, -30, 30)))


def fit_svm(x: np.ndarray, y: np.ndarray, copies: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton's
    method; ``y`` is -1 or 1.  The last weight is the offset."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(50):
        inside = y * (x @ w) < 1
        weighted = x[inside].T * copies[inside]
        new = np.linalg.solve(ridge + 2 * cost * weighted @ x[inside], 2 * cost * weighted @ y[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


def fit_probability(margin: np.ndarray, y: np.ndarray, copies: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities."""
    x = np.column_stack([margin, np.ones(len(margin))])
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (copies * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (copies * (y - p)) - 1e-3 * w)
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def fit(sample: DataFrame, landmarks: list[str], ordinary: Sequence[str] = (), least: float = NEAR, explained: ToxicityModel | None = None) -> ToxicityModel:
    """Fit the weights of ``landmarks`` on ``sample`` (words, toxic), without the
    documents that the model ``explained`` already finds toxic."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearness = Nearness(landmarks, ordinary, least)
        earlier = explained.nearness() if explained else None
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                split = [set(words) for words in batch["words"].to_pylist()]
                values = nearness.documents(split)
                rows = pa.RecordBatch.from_arrays([pa.array(values.tolist(), pa.list_(pa.float64())), batch["toxic"]], ["near", "toxic"])
                yield rows.filter(pa.array(explained.score(earlier.documents(split)) < THRESHOLD)) if earlier else rows

    # Most documents hold no word near a landmark, so few different rows are left.
    rows = sample.mapInArrow(near, "near array<double>, toxic double").groupBy("near", "toxic").count().toPandas()
    x, y, copies = np.array(rows["near"].tolist()).reshape(-1, len(landmarks)), rows["toxic"].to_numpy(), rows["count"].to_numpy()
    size, axes = np.linalg.eigh(Nearness(landmarks, least=least).kernel(landmarks))
    size = np.maximum(size, 1e-3)
    nystroem = axes / np.sqrt(size) @ axes.T
    svm = fit_svm(x @ nystroem, 2 * y - 1, copies)
    weights = nystroem @ svm[:-1]
    slope, offset = fit_probability(x @ weights + svm[-1], y, copies)
    return ToxicityModel(landmarks, slope * weights, slope * svm[-1] + offset, list(ordinary), least)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    Null labels are left out; a document labelled both ways counts as toxic.
    Of more than TRAINING_DOCUMENTS labelled documents, a sample by hash is
    used.  The first landmarks are the words whose surplus in toxic documents, in
    standard errors, is at least half that of the strongest.  The rarer ones are
    all others with a surplus so large that chance gives less than one such word
    in the whole vocabulary.  Without examples of both kinds, every score is the
    toxic share.
    """
    truth = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    truth = truth.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(truth, "doc_id").select("text", F.col("toxic").cast("double").alias("toxic"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                found = [["", *split_words(text.as_py())] for text in batch["text"]]  # the empty word counts documents
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch["toxic"]], ["words", "toxic"])

    # Copies of a toxic text would make all its words look telling: of texts that
    # share the smallest hashes of their words, one counts.
    split = sample.mapInArrow(words, "words array<string>, toxic double")
    sketch = F.slice(F.array_sort(F.transform("words", lambda word: F.xxhash64(word))), 1, SKETCH)
    sample = stored(split.groupBy(sketch).agg(F.max(F.struct("toxic", F.array_sort("words").alias("words"))).alias("one")).select("one.*"))
    seen = sample.select(F.explode("words").alias("word"), "toxic").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    ).persist()
    total = seen.where("word = ''").first()
    if total is None or not total.bad or not total.good:
        seen.unpersist()
        share = (total.bad / (total.bad + total.good)) if total else 0.0
        return ToxicityModel(["-"], np.zeros(1), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    rate = total.bad / (total.bad + total.good)
    both = F.col("bad") + F.col("good")
    share = F.col("bad") / both
    seen_words = seen.where("word <> ''")
    surplus = (F.col("bad") - rate * both) / F.sqrt(both)
    top = seen_words.select("word", surplus.alias("surplus")).orderBy(F.desc("surplus"), "word").limit(LANDMARKS).collect()
    landmarks = [r.word for r in top if r.surplus >= top[0].surplus / 2]

    # Chernoff's bound: chance gives a word such a share with probability exp(-evidence) at most.
    clean = F.when(F.col("good") > 0, F.col("good") * F.log((1 - share) / (1 - rate))).otherwise(0)
    evidence = F.col("bad") * F.log(share / rate) + clean
    is_ordinary = (F.col("good") >= 2) & (share <= ORDINARY)
    telling = seen_words.where(share > rate).where(~is_ordinary & (evidence >= float(np.log(seen.count()))))
    rarer = sorted({r.word for r in telling.select("word").collect()} - set(landmarks))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearness = Nearness(rarer, least=CLOSE)
        for batch in batches:
            nearness.forget()
            nearness.learn(set(batch["word"].to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(list(nearness.near), pa.string())], ["word"])

    model = fit(sample, landmarks)
    if rarer:
        ordinary = [r.word for r in seen_words.where(is_ordinary).select("word").mapInArrow(alike, "word string").collect()]
        model.rarer = fit(sample, rarer, ordinary, CLOSE, explained=model)
    seen.unpersist()
    return model


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Score of the column ``text``: 0 to 1, higher is more toxic.  Null and
    empty texts have no words and score as texts without any telling word."""
    models = [model, model.rarer] if model.rarer else [model]
    near: list[Nearness] = []

    def score(texts: list[str | None]) -> np.ndarray:
        split = [split_words(text) for text in texts]
        return np.max([m.score(n.documents(split)) for m, n in zip(models, near)], axis=0)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        if not near:
            near.extend(m.nearness() for m in models)
        parts = [texts.slice(start, 512).to_pylist() for start in range(0, len(texts), 512)]
        return pa.array(np.concatenate([np.empty(0), *map(score, parts)]))

    return run(F.col(text))


def held_out() -> Column:
    """Marks the quarter of documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, training_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of ``docs`` by a model fitted on the part of ``training_docs`` not held out."""
    model = train(training_docs.where(~held_out()), labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return toxicity_scores(docs, docs, spark.read.parquet(f"{folder}/labels.parquet"))
