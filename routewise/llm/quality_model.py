"""Text quality scores: random-indexing word vectors, pooled per document, and a small network.

Every frequent word has a fixed random index vector; its meaning vector sums the
index vectors of the words around it in all documents.  A document is the mean of its words' vectors, and a two-layer network
turns that into a probability, whose temperature is fitted on rows that training didn't see.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.text import batch_function, read_table
from routewise.session import job_dir

# Labelled rows that training takes at most, chosen by a hash of their id.
TRAINING_ROWS = 6_000
# Most frequent words of all documents, which get a vector each.  All other words share a vector
# with those of the same shape and hash, so that none is left out and memory stays bounded.
VOCABULARY = 20_000
BUCKETS = 4_096
# Different words that a task counts before it passes them on.
TASK_WORDS = 500_000
# Words whose neighbours are summed at a time.
BATCH_WORDS = 3_000
DIMENSIONS = 48
HIDDEN = 24
STEPS = 400
THRESHOLD = 0.7
SEED = 7

FIELDS = {"score": "double"}
WORD = re.compile(r"[^\W_]+|[^\w\s]")
SHAPES = ["<lower>", "<title>", "<upper>", "<number>", "<other>"]
AGAIN = "<again>"


def shape(word: str) -> int:
    """Which of ``SHAPES`` a word has."""
    if word.islower():
        return 0
    if word.isupper() and len(word) > 1:
        return 2
    if word.isnumeric():
        return 3
    return 1 if word[:1].isupper() else 4


@dataclass
class WordVectors:
    numbers: dict[str, int]
    vectors: np.ndarray

    def word_numbers(self, text: str) -> np.ndarray:
        """Numbers of a text's words; a word that repeats the one before counts as ``AGAIN``."""
        words = WORD.findall(text)
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, len(words))
        for i in np.flatnonzero(found < 0).tolist():
            found[i] = shape(words[i]) * BUCKETS + zlib.crc32(words[i].encode()) % BUCKETS
        again = np.flatnonzero(found[1:] == found[:-1]) + 1
        same = [i for i in again.tolist() if words[i] == words[i - 1] and words[i].isalnum()]
        found[same] = self.numbers[AGAIN]
        return found

    def pooled(self, text: str) -> np.ndarray:
        """Mean vector of a text's words; zeros without words."""
        words = self.word_numbers(text)
        if not len(words):
            return np.zeros(self.vectors.shape[1], np.float32)
        counts = np.bincount(words, minlength=len(self.vectors)).astype(np.float32)
        used = np.flatnonzero(counts)
        return counts[used] @ self.vectors[used] / len(words)


def count_words(texts: Iterable[str]) -> Counter:
    """Number of texts that each word occurs in."""
    return Counter(w for t in texts for w in set(WORD.findall(t)))


def index_vectors(frequent: list[str], dimensions: int = DIMENSIONS) -> WordVectors:
    """Sparse random signs for the given words and for the buckets of all others.

    Buckets of one shape also have that shape's signs in common.
    """
    shared = len(SHAPES) * BUCKETS
    numbers = {w: i for i, w in enumerate([AGAIN, *frequent], shared)}
    signs, random = np.array([-1, 0, 0, 1], np.int8), np.random.default_rng(SEED)
    vectors = random.choice(signs, (shared + len(numbers), dimensions))
    vectors[:shared] += np.repeat(random.choice(signs, (len(SHAPES), dimensions)), BUCKETS, axis=0)
    return WordVectors(numbers, vectors)


def add_neighbours(index: WordVectors, texts: Iterable[str], sums: np.ndarray) -> None:
    """Adds to each word's row of ``sums`` the index vectors of the words beside it."""
    waiting, size = [], 0

    def add() -> None:
        words, ends = np.concatenate(waiting), np.cumsum([len(w) for w in waiting]) - 1
        own = index.vectors[words]
        beside = np.zeros_like(own)
        beside[:-1] = own[1:]
        # Texts don't neighbour each other.
        beside[ends] = own[ends] = 0
        beside[1:] += own[:-1]
        order = np.argsort(words, kind="stable")
        used, firsts = np.unique(words[order], return_index=True)
        sums[used] += np.add.reduceat(beside[order].astype(np.int32), firsts)

    for text in texts:
        words = index.word_numbers(text)
        if len(words):
            waiting.append(words)
            size += len(words)
        if size > BATCH_WORDS:
            add()
            waiting, size = [], 0
    if waiting:
        add()


def meaning_vectors(index: WordVectors, sums: np.ndarray) -> WordVectors:
    around = sums.astype(np.float32)
    around /= np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1e-6)
    # A word's own index vector keeps words apart that stand in like places.
    return WordVectors(index.numbers, around + index.vectors / np.float32(np.sqrt(sums.shape[1] / 2)))


def learn_vectors(texts: list[str]) -> WordVectors:
    """Random indexing over the given texts: sparse random signs, summed over neighbouring words."""
    index = index_vectors([w for w, n in count_words(texts).most_common(VOCABULARY) if n > 1])
    sums = np.zeros(index.vectors.shape, np.int64)
    add_neighbours(index, texts, sums)
    return meaning_vectors(index, sums)


def most_frequent(counted: DataFrame, most: int) -> list[str]:
    """The ``most`` words with the largest ``n``, ties by word.

    The number of words is summed up per doubling of ``n`` first, then per ``n`` within the
    one that holds the limit, so that only the wanted words reach the driver, however many
    tasks there are.
    """
    size = F.floor(F.log2("n"))
    above, low = 0, 0
    for grade, words in counted.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        low = 2**grade
        if above + words >= most:
            break
        above += words
    # Few words are frequent, and rare ones have few different counts, so both steps stay small.
    tied = counted.where((F.col("n") >= low) & (F.col("n") < 2 * low)).groupBy("n").count().orderBy(F.desc("n"))
    for n, words in tied.toLocalIterator():
        low = n
        if above + words >= most:
            break
        above += words
    sure = [tuple(r) for r in counted.where(F.col("n") > low).select("n", "word").collect()]
    last = counted.where(F.col("n") == low).select("word").repartitionByRange("word").sortWithinPartitions("word").limit(most - len(sure))
    return [word for _, word in sorted(sure, key=lambda r: (-r[0], r[1]))] + [r.word for r in last.collect()]


def corpus_vectors(docs: DataFrame, text: str = "text") -> WordVectors:
    """Like ``learn_vectors``, over all documents: each task sums its own, and Spark adds these up."""
    texts = docs.select(F.col(text).alias("text")).where(F.col(text).isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(count_words(batch.column(0).to_pylist()))
            if len(counts) > TASK_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    folder = job_dir(docs.sparkSession, "word-counts")
    counted.where("n > 1").write.parquet(folder)
    index = index_vectors(most_frequent(docs.sparkSession.read.parquet(folder), VOCABULARY))
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shared.value.vectors.shape, np.int64)
        for batch in batches:
            add_neighbours(shared.value, batch.column(0).to_pylist(), sums)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[used].T.copy())], names=["number", *names])

    parts = texts.mapInArrow(add, "number long, " + ", ".join(f"{v} long" for v in names))
    total = parts.groupBy("number").agg(*[F.sum(v).cast("float").alias(v) for v in names]).toArrow()
    sums = np.zeros(index.vectors.shape, np.float32)
    sums[total.column("number").to_numpy()] = np.stack([total.column(v).to_numpy() for v in names], axis=1)
    return meaning_vectors(index, sums)


@dataclass
class QualityModel:
    words: WordVectors
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((pooled - self.mean) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def scores(self, texts: list[str]) -> np.ndarray:
        pooled = np.array([self.words.pooled(t) for t in texts]).reshape(len(texts), -1)
        return _sigmoid(self.logits(pooled) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_layers(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Two layers by full-batch Adam on the cross entropy, with a small weight penalty."""
    random = np.random.default_rng(SEED)
    layers = [
        random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        random.normal(0, HIDDEN**-0.5, (HIDDEN, 1)),
        np.zeros(1),
    ]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, STEPS + 1):
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = (_sigmoid((hidden @ layers[2] + layers[3])[:, 0]) - y)[:, None] / len(y)
        back = error @ layers[2].T * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum(0)]
        for p, m, v, g in zip(layers, first, second, slopes):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_quality(texts: list[str], labels: list[int], words: WordVectors | None = None) -> QualityModel:
    """Train on labelled texts; a fifth of them only sets the temperature.

    Without ``words``, word vectors are learned from the same texts.
    With no rows, or one label only, scores are the label's smoothed share for every text.
    """
    y = np.array(labels, float)
    words = words or learn_vectors(texts)
    x = np.array([words.pooled(t) for t in texts]).reshape(len(texts), words.vectors.shape[1])
    if len(set(labels)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        size = x.shape[1]
        flat = [np.zeros((size, 1)), np.zeros(1), np.zeros((1, 1)), np.array([np.log(share / (1 - share))])]
        return QualityModel(words, np.zeros(size), np.ones(size), flat)
    held = np.arange(len(y)) % 5 == 4
    mean, scale = x.mean(0), x.std(0) + 1e-6
    layers = _fit_layers((x[~held] - mean) / scale, y[~held])
    model = QualityModel(words, mean, scale, layers)
    if held.any():
        logits = model.logits(x[held])
        options = np.geomspace(0.5, 8, 60)
        loss = [-np.log(np.where(y[held] > 0, p, 1 - p) + 1e-12).mean() for p in (_sigmoid(logits / t) for t in options)]
        model.temperature = float(options[int(np.argmin(loss))])
    return model


def held_out(key: str) -> Column:
    """Rows whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def training_rows(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int) -> list[tuple[str, int]]:
    """At most ``most`` labelled texts outside the held-out rows, in the order of a hash of their key."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out(key))
    chosen = usable.select(key, label).distinct().orderBy(F.xxhash64(key), key, label).limit(most)
    rows = docs.select(key, text).where(F.col(text).isNotNull()).join(F.broadcast(chosen), key)
    found = rows.select(F.xxhash64(key).alias("order"), text, label).limit(2 * most).collect()
    return [(t, int(y)) for _, t, y in sorted(found)]


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    most: int = TRAINING_ROWS,
) -> Callable[[Column], Column]:
    """Train on the labelled rows of ``docs``, with word vectors of all rows; column function: a text to a struct with its ``score``."""
    rows = training_rows(docs, labels, key, text, label, most)
    fitted = fit_quality([t for t, _ in rows], [y for _, y in rows], corpus_vectors(docs, text))
    model = docs.sparkSession.sparkContext.broadcast(fitted)
    return batch_function(lambda texts: [(float(s),) for s in model.value.scores(texts)], FIELDS)


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``held_out``, ``score`` and ``predicted`` for every document.

    The score uses the text only; a null text counts as empty and gets the score of a text
    without words.  Repeated rows give repeated results, and extra columns are not read.
    """
    scores = quality_scores(docs, labels, key, text)
    found = docs.select(key, scores(F.col(text)).alias("found"))
    return found.select(
        key,
        F.coalesce(held_out(key), F.lit(False)).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The documents that score at least ``THRESHOLD``, with all their columns."""
    columns = docs.columns
    found = docs.select(F.struct("*").alias("row"), quality_scores(docs, labels)(F.col(text)).alias("found"))
    return found.where(F.col("found.score") >= THRESHOLD).select(*[F.col("row")[c].alias(c) for c in columns])


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
