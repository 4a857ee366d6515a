"""Verbatim benchmark passages in documents, by suffix arrays over document shards.

Each Arrow batch of documents is one shard.  Its words become numbers, and its suffixes are
sorted by their first words.  Every benchmark suffix of window length is then looked up by
binary search, which gives all places where it occurs.  Suffixes that no window can equal,
because one of their first words stands in no window at that place, are left out before
sorting.  The benchmark is split into blocks of bounded size, each of which meets all documents.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.text import batch_function, plain_words, read_table, struct_array, struct_type
from routewise.session import job_dir

WINDOW_WORDS = 10
# Characters of benchmark text that one block, and so one broadcast, holds at most.
BLOCK_CHARS = 20_000_000

HIT_FIELDS = {
    "n_words": "long",
    "starts": "array<long>",
    "ends": "array<long>",
    "items": "array<string>",
    "longest_match": "long",
}
FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "n_items": "long",
    "items_sha256": "string",
    "contaminated": "boolean",
    "items": "array<string>",
    "starts": "array<long>",
    "ends": "array<long>",
    "longest_match": "long",
}


class WindowIndex:
    """The windows of one block of benchmark items, as rows of word numbers (0: past the end)."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW_WORDS):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        places: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        self.items = [*sorted({item for item, _ in items if item is not None}), None]
        number = {item: i for i, item in enumerate(self.items)}
        for item, text in sorted(set(items), key=lambda i: (number[i[0]], i[1])):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                places[tuple(words[at : at + window])].append((number[item], at))
        windows = sorted(places, key=len)
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.rows = np.array([w + (0,) * (window - len(w)) for w in windows], np.uint32).reshape(-1, window)
        # Items and offsets of window k: those from firsts[k] to firsts[k + 1].
        found = [places[w] for w in windows]
        self.firsts = np.cumsum([0, *map(len, found)])
        self.places = np.array([p for ps in found for p in ps], np.int64).reshape(-1, 2)
        # For each offset, which words some window has there.
        self.known = np.zeros((window, len(self.vocabulary) + 1), bool)
        self.shortest = int(self.lengths.min()) if len(windows) else 0
        for at in range(self.shortest):
            self.known[at, self.rows[:, at]] = True

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * self.window}").ravel()

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (place, window) pairs; ``words`` are a shard's word numbers, with 0 for unknown ones."""
        padded = np.concatenate((words, np.zeros(self.window, words.dtype)))
        suffixes = np.arange(len(words) if self.shortest else 0)
        for at in range(self.shortest):
            suffixes = suffixes[self.known[at, padded[suffixes + at]]]
        if not len(suffixes):
            return suffixes, suffixes
        keys = self._keys(padded[suffixes[:, None] + np.arange(self.window)])
        order = np.argsort(keys, kind="stable")
        array, keys = suffixes[order], keys[order]
        beyond = np.where(np.arange(self.window) < self.lengths[:, None], self.rows, np.uint32(0xFFFFFFFF))
        low = np.searchsorted(keys, self._keys(self.rows), "left")
        high = np.searchsorted(keys, self._keys(beyond), "right")
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
        return array[low[window] + offset], window

    def search(self, texts: list[str]) -> list[tuple]:
        """For each text the columns of ``HIT_FIELDS``."""
        get = self.vocabulary.get
        numbers, sizes = [np.zeros(0, np.uint32)], []
        for text in texts:
            words = plain_words(text)
            numbers += [np.fromiter(map(get, words, repeat(0)), np.uint32, len(words)), np.zeros(1, np.uint32)]
            sizes.append(len(words))
        starts = np.cumsum([0, *(n + 1 for n in sizes)])
        found: list[tuple] = [(n, [], [], [], 0) for n in sizes]
        place, window = self.occurrences(np.concatenate(numbers))
        order = np.argsort(place, kind="stable")
        place, window = place[order], window[order]
        doc = np.searchsorted(starts, place, "right") - 1
        for first, last in zip(*_runs(doc)):
            d = int(doc[first])
            found[d] = (sizes[d], *self._summary(place[first:last] - starts[d], window[first:last]))
        return found

    def _summary(self, place: np.ndarray, window: np.ndarray) -> tuple:
        """Hit word ranges, items and longest match of one text's occurrences, sorted by place."""
        ends = np.maximum.accumulate(place + self.lengths[window])
        new = np.flatnonzero(np.r_[True, place[1:] > ends[:-1]])
        counts = self.firsts[window + 1] - self.firsts[window]
        at = np.repeat(self.firsts[window] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        item, offset = self.places[at].T
        spot = np.repeat(place, counts)
        # Windows that follow each other in both the text and the item make one longer match.
        order = np.lexsort((spot, spot - offset, item))
        line = np.stack((item, spot - offset, spot))[:, order]
        follows = (line[0, 1:] == line[0, :-1]) & (line[1, 1:] == line[1, :-1]) & (line[2, 1:] == line[2, :-1] + 1)
        first = np.flatnonzero(np.r_[True, ~follows])
        runs = np.diff(np.r_[first, len(spot)])
        longest = int((runs + np.repeat(self.lengths[window], counts)[order][first] - 1).max())
        items = [self.items[i] for i in np.unique(item).tolist() if self.items[i] is not None]
        return place[new].tolist(), ends[np.r_[new[1:] - 1, len(ends) - 1]].tolist(), items, longest


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of equal values."""
    if not len(values):
        return values, values
    starts = np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1]
    return starts, np.r_[starts[1:], len(values)]


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, block_chars: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items in blocks of bounded size; rows without text are left out."""
    block, size = [], 0
    rows = benchmark.where(F.col(text).isNotNull())
    for name, words in rows.select(F.col(item).cast("string"), text).toLocalIterator():
        if block and size + len(words) > block_chars:
            yield block
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield block


def _merged(hits: list[dict]) -> tuple:
    """One text's hits over all blocks: the columns of ``FIELDS``."""
    ranges: list[list[int]] = []
    for start, end in sorted((s, e) for h in hits for s, e in zip(h["starts"], h["ends"])):
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    items = sorted({i for h in hits for i in h["items"]})
    n_hit = sum(end - start for start, end in ranges)
    return (
        hits[0]["n_words"],
        n_hit,
        len(items),
        hashlib.sha256(",".join(items).encode()).hexdigest(),
        n_hit > 0,
        items,
        [start for start, _ in ranges],
        [end for _, end in ranges],
        max(h["longest_match"] for h in hits),
    )


def _block_hits(spark: SparkSession, block: list[tuple[str | None, str]], window: int) -> tuple[Broadcast, Callable[[Column], Column]]:
    """One block's windows on all executors, and a column function: a text to a struct of ``FIELDS``."""
    index = spark.sparkContext.broadcast(WindowIndex(block, window))

    def search(texts: list[str]) -> list[tuple]:
        return [_merged([dict(zip(HIT_FIELDS, hit))]) for hit in index.value.search(texts)]

    return index, batch_function(search, FIELDS)


def _merge_all(found: pa.Array, others: pa.Array) -> pa.Array:
    return struct_array([_merged([f, *(o or [])]) for f, o in zip(found.to_pylist(), others.to_pylist())], FIELDS)


_merge_all.__annotations__ = {"found": pa.Array, "others": pa.Array, "return": pa.Array}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Benchmark passages per document: ``key`` and the columns of ``FIELDS``.

    A window is ``window`` consecutive words of an item, or a shorter item as a whole; items
    without words have none.  ``n_hit`` counts the document's words inside occurrences of
    windows, ``starts`` and ``ends`` are their ranges (end exclusive), ``items`` the items whose
    windows occur, and ``longest_match`` the words of the longest common passage.  Null and
    empty texts have no words.  Repeated rows give repeated results, repeated items count once,
    and an item without an id counts in all but ``items``.  Executors hold one block of
    ``block_chars`` characters of the benchmark at a time.
    """
    spark, folder, others = docs.sparkSession, job_dir(docs.sparkSession, "contamination"), 0
    rows = docs.select(F.col(key).alias("key"), F.md5(F.coalesce(text, F.lit(""))).alias("text_key"), F.col(text).alias("text"))
    blocks = benchmark_blocks(benchmark, "item_id", "text", block_chars)
    first = next(blocks)
    for others, block in enumerate(blocks, 1):
        index, hits = _block_hits(spark, block, window)
        found = rows.select("text_key", hits(F.col("text")).alias("found")).where("found.contaminated")
        found.dropDuplicates(["text_key"]).write.parquet(f"{folder}/block={others}")
        index.destroy()
    found = rows.select("key", "text_key", _block_hits(spark, first, window)[1](F.col("text")).alias("found"))
    if others:
        more = spark.read.parquet(folder).groupBy("text_key").agg(F.collect_list("found").alias("others"))
        merged = F.arrow_udf(_merge_all, struct_type(FIELDS))("found", "others")
        found = found.join(more, "text_key", "left").select("key", merged.alias("found"))
    return found.select(F.col("key").alias(key), "found.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns.  Those without a text stay.

    If the benchmark has several blocks, what each leaves is written before the next one.
    """
    spark, columns, index = docs.sparkSession, docs.columns, None
    for block in benchmark_blocks(benchmark, "item_id", "text", block_chars):
        if index is not None:
            folder = job_dir(spark, "uncontaminated")
            docs.write.parquet(folder)
            index.destroy()
            docs = spark.read.parquet(folder)
        index, hits = _block_hits(spark, block, WINDOW_WORDS)
        found = docs.select(F.struct("*").alias("row"), hits(F.col(text)).alias("found"))
        docs = found.where(~F.col("found.contaminated")).select(*[F.col("row")[c].alias(c) for c in columns])
    return docs


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
