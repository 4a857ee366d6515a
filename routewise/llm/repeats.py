"""Passages that occur more than once in a collection, byte by byte and over all documents.

Sorting every suffix of a large collection would move many times its size.  This module sorts
a sample instead that still decides every passage.  Each string of ``length`` bytes has an
anchor: the smallest hash among the short strings inside it.  Equal strings have equal anchors,
and neighbouring strings mostly share theirs, so a text falls into runs of about 170 strings.

1. Runs are counted by anchor and by a hash of all their bytes.  A run that occurs twice is
   repeated as a whole; an anchor that occurs once repeats nothing.
2. Where runs share an anchor but not all bytes, their bytes are brought together by anchor
   and their strings compared one by one.  That happens at the edges of copied passages only.
3. Every text gets its repeated ranges back and loses those bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.groups import grouped_rows
from routewise.llm.text import read_table, struct_array, struct_type
from routewise.session import job_dir

LENGTH = 400
# Bytes whose hashes are anchors: a power of two well below LENGTH.
ANCHOR_BYTES = 64
# Runs of one anchor that a task compares in memory; more are compared through a shuffle.
GROUP_RUNS = 20_000

RUNS = "anchor long, context long, text_key binary, start long, strings long, own_repeat boolean"
PIECES = "anchor long, text_key binary, start long, strings long, bytes binary"
FOUND = "anchor long, text_key binary, start long, end long, strings long, bytes binary"
FIELDS = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}

_FACTORS = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every string of ``length`` bytes, by joining hashes of its halves."""
    power = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    total, done, size, level = None, 0, 1, 0
    while True:
        if length & size:
            if total is None:
                total = power
            else:
                total = total[: len(power) - done] * _FACTORS[3] + power[done:][: len(total)]
                total ^= total >> np.uint64(31)
            done += size
        if done == length:
            return total[: max(0, len(data) - length + 1)]
        if len(power) <= size:
            return power[:0]
        power = power[:-size] * _FACTORS[level % 3] + power[size:]
        power ^= power >> np.uint64(29)
        size, level = size * 2, level + 1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchored_runs(data: bytes, length: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """Runs of neighbouring strings with one anchor: anchor, hash of the bytes, start, strings, repeats itself."""
    if len(data) < length:
        return
    hashes = rolling_hashes(np.frombuffer(data, np.uint8), ANCHOR_BYTES)
    width = length - ANCHOR_BYTES + 1
    anchors = sliding_minimum(hashes, width)
    starts = np.r_[0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1]
    ends = np.r_[starts[1:], len(anchors)]
    for anchor, start, end in zip(anchors[starts].view(np.int64).tolist(), starts.tolist(), ends.tolist()):
        context = xxhash.xxh3_64_intdigest(data[start : end + length - 1])
        again = np.count_nonzero(hashes[start : end + width - 1] == anchors[start]) > 1
        yield anchor, context - (1 << 63), start, end - start, again


def _find_runs(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [
                    (anchor, context, key, start, strings, again)
                    for key, text in zip(part["text_key"].to_pylist(), part["text"].to_pylist())
                    for anchor, context, start, strings, again in anchored_runs(text.encode(), length)
                ]
                yield _batch(rows, {"anchor": "long", "context": "long", "text_key": "binary", "start": "long", "strings": "long", "own_repeat": "boolean"})

    return find


def _batch(rows: list[tuple], fields: dict[str, str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(struct_array(rows, fields))


def _cut_pieces(length: int):
    """Bytes of the runs that have to be compared, once per text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for key, text, runs in zip(*(batch[c].to_pylist() for c in ("text_key", "text", "runs"))):
                if key in seen:
                    continue
                seen.add(key)
                data = text.encode()
                rows = [(r["anchor"], key, r["start"], r["strings"], data[r["start"] :][: r["strings"] + length - 1]) for r in runs]
                yield _batch(rows, {"anchor": "long", "text_key": "binary", "start": "long", "strings": "long", "bytes": "binary"})

    return cut


def _string_hashes(pieces: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, piece and place in the piece of every string of the pieces."""
    strings = pieces["strings"].to_numpy()
    data = np.frombuffer(b"".join(pieces["bytes"].to_pylist()), np.uint8)
    firsts = np.cumsum(strings + length - 1) - (strings + length - 1)
    piece = np.repeat(np.arange(len(strings)), strings)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
    return rolling_hashes(data, length)[firsts[piece] + place], piece, place


def _compare_pieces(length: int, group_runs: int):
    """Repeated ranges of pieces that arrive by anchor; pieces of too frequent anchors come out as they are."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces, whole in grouped_rows(batches, "anchor", group_runs):
            if not whole:
                ends = pa.chunked_array([pa.nulls(len(pieces), pa.int64())])
                yield from pieces.add_column(3, "end", ends).to_batches()
                continue
            hashes, piece, place = _string_hashes(pieces, length)
            order = np.argsort(hashes, kind="stable")
            same = hashes[order][1:] == hashes[order][:-1]
            repeated = np.zeros(len(hashes), bool)
            repeated[order[1:][same]] = True
            repeated[order[:-1][same]] = True
            at = np.flatnonzero(repeated)
            if not len(at):
                continue
            new = np.r_[True, (np.diff(at) > 1) | (np.diff(piece[at]) > 0)]
            first, last = at[new], at[np.r_[np.flatnonzero(new)[1:] - 1, len(at) - 1]]
            base = pieces["start"].to_numpy()[piece[first]]
            empty = pa.nulls(len(first), pa.int64())
            yield pa.RecordBatch.from_pydict(
                {
                    "anchor": empty,
                    "text_key": pieces["text_key"].combine_chunks().take(pa.array(piece[first])),
                    "start": pa.array(base + place[first]),
                    "end": pa.array(base + place[last] + length),
                    "strings": empty,
                    "bytes": pa.nulls(len(first), pa.binary()),
                }
            )

    return compare


def _hash_strings(length: int):
    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                pieces = pa.Table.from_batches([batch.slice(at, 200)])
                hashes, piece, place = _string_hashes(pieces, length)
                yield pa.RecordBatch.from_pydict(
                    {
                        "hash": pa.array(hashes.view(np.int64)),
                        "text_key": pieces["text_key"].combine_chunks().take(pa.array(piece)),
                        "start": pa.array(pieces["start"].to_numpy()[piece] + place),
                    }
                )

    return hash_all


def text_key(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def repeated_ranges(
    docs: DataFrame, text: str = "text", length: int = LENGTH, group_runs: int = GROUP_RUNS
) -> DataFrame:
    """For every different text with repeats: ``text_key`` and its ``ranges`` of (start, end) bytes.

    A byte is in a range if a string of ``length`` bytes over it starts anywhere else too, in
    the same text or another, copies of the text included.  Ranges can touch or overlap.
    """
    spark = docs.sparkSession
    work_dir = job_dir(spark, "repeats")
    texts = docs.select(text_key(text).alias("text_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts.mapInArrow(_find_runs(length), RUNS).write.parquet(f"{work_dir}/runs")
    runs = spark.read.schema(RUNS).parquet(f"{work_dir}/runs")

    contexts = runs.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"),
        F.max("own_repeat").alias("own_repeat"),
        F.min(F.struct("text_key", "start")).alias("first"),
    )
    anchors = contexts.groupBy("anchor").agg(
        F.sum("copies").alias("total"), F.count("*").alias("contexts"), F.max("own_repeat").alias("own_repeat")
    )
    anchors = anchors.where((F.col("total") > 1) | F.col("own_repeat"))
    decided = contexts.drop("own_repeat").join(anchors, "anchor").select(
        "anchor",
        "context",
        "first",
        (F.col("copies") > 1).alias("repeated"),
        ((F.col("contexts") > 1) | F.col("own_repeat")).alias("compare"),
    )
    runs.join(decided, ["anchor", "context"]).select(
        "text_key",
        "anchor",
        "start",
        "strings",
        "repeated",
        (F.col("compare") & (F.col("first") == F.struct("text_key", "start"))).alias("compare"),
    ).where("repeated or compare").distinct().write.parquet(f"{work_dir}/decided")
    decided = spark.read.parquet(f"{work_dir}/decided")

    to_cut = decided.where("compare").groupBy("text_key").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("runs"))
    (
        texts.join(to_cut, "text_key")
        .mapInArrow(_cut_pieces(length), PIECES)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare_pieces(length, group_runs), FOUND)
        .write.parquet(f"{work_dir}/compared")
    )
    compared = spark.read.schema(FOUND).parquet(f"{work_dir}/compared")
    frequent = compared.where("anchor is not null").select("text_key", "start", "strings", "bytes")
    strings = frequent.mapInArrow(_hash_strings(length), "hash long, text_key binary, start long")
    again = strings.groupBy("hash").count().where("count > 1").select("hash")
    ranges = (
        decided.where("repeated")
        .select("text_key", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))
        .unionByName(compared.where("anchor is null").select("text_key", "start", "end"))
        .unionByName(strings.join(again, "hash").select("text_key", "start", (F.col("start") + length).alias("end")))
    )
    return ranges.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def merged(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Ranges in order, with touching and overlapping ones joined."""
    found: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(found[-1][1], end))
        else:
            found.append((start, end))
    return found


def without(data: bytes, ranges: list[tuple[int, int]]) -> bytes:
    ends = [0, *(end for _, end in ranges)]
    starts = [*(start for start, _ in ranges), len(data)]
    return b"".join([data[a:b] for a, b in zip(ends, starts)])


def _with_ranges(function, kind):
    """An Arrow column function of a text and its ranges."""

    def evaluate(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return function([((t or "").encode(), merged(r)) for t, r in zip(texts.to_pylist(), ranges.to_pylist())])

    evaluate.__annotations__ = {"texts": pa.Array, "ranges": pa.Array, "return": pa.Array}
    return F.arrow_udf(evaluate, kind).asNondeterministic()


def _digests(rows: list[tuple[bytes, list]]) -> pa.Array:
    kept = [without(data, ranges) for data, ranges in rows]
    found = [
        (len(data), len(data) - len(left), len(ranges), hashlib.sha256(left).hexdigest())
        for (data, ranges), left in zip(rows, kept)
    ]
    return struct_array(found, FIELDS)


def _shortened(rows: list[tuple[bytes, list]]) -> pa.Array:
    return pa.array([without(data, ranges).decode(errors="ignore") for data, ranges in rows], pa.string())


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` without the repeated bytes of ``text``; a character cut in half goes as a whole."""
    row, ranges = F.struct("*").alias("row"), repeated_ranges(docs, text, length)
    joined = docs.select(row, text_key(text).alias("text_key")).join(ranges, "text_key", "left")
    shortened = _with_ranges(_shortened, "string")(F.col("row")[text], F.col("ranges"))
    return joined.select("row", shortened.alias("text")).select(
        *[(F.col("text") if c == text else F.col("row")[c]).alias(c) for c in docs.columns]
    )


def repeat_digests(
    docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH, group_runs: int = GROUP_RUNS
) -> DataFrame:
    """``key``, sizes in bytes, removed ranges and SHA-256 of what is left, for every document.

    A null text counts as empty, and texts shorter than ``length`` bytes lose nothing.  A
    repeated row is a copy like any other, so both lose their bytes.
    """
    rows = docs.select(key, text_key(text).alias("text_key"), F.col(text).alias("text"))
    joined = rows.join(repeated_ranges(docs, text, length, group_runs), "text_key", "left")
    digests = _with_ranges(_digests, struct_type(FIELDS))(F.col("text"), F.col("ranges"))
    return joined.select(key, digests.alias("found")).select(key, "found.*")


def repeat_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps when passages of 400 bytes that occur elsewhere are removed."""
    return repeat_digests(read_table(spark, base_dir, "documents"))
