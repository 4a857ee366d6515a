"""Near-duplicate texts by SimHash fingerprints.

Every fingerprint is mapped to the bit counts of its short segments.  Two fingerprints that
differ in d bits have counts at a Manhattan distance of at most d, so a grid over the counts
finds all pairs within d: the segments are cut into bands, and since at most d bands can
differ, a close pair agrees in the remaining ones.  One grid cell holds the fingerprints that
agree in one choice of bands; within a cell the bits themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.components import smallest_reachable
from routewise.llm.groups import grouped_rows
from routewise.llm.text import batch_function, read_table, spaced_words
from routewise.session import job_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEGMENT_BITS = 2
# Bands beyond the number of bits: how many must agree.  More make smaller cells and more keys.
SPARE_BANDS = 2
# Cells with more fingerprints than this are compared block by block, in tasks of their own.
CELL_ROWS = 20_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 without words."""
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    cuts = zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in cuts]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[part : part + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, text: str, key: str, shingle_words: int) -> DataFrame:
    """``key`` and the ``fingerprint`` as a signed 64-bit number."""
    hashed = batch_function(
        lambda texts: [(_signed(fingerprint(t, shingle_words)),) for t in texts], {"fingerprint": "long"}
    )
    return docs.select(F.col(key), hashed(F.col(text)).alias("hash")).select(key, "hash.fingerprint")


def segment_counts(prints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Bit counts of each segment, one row per fingerprint."""
    shifts = np.arange(0, 64, segment_bits, dtype=np.uint64)
    mask = np.uint64((1 << segment_bits) - 1)
    return np.bitwise_count((prints[:, None] >> shifts) & mask)


def grid_cells(prints: np.ndarray, max_bits: int, segment_bits: int) -> Iterator[np.ndarray]:
    """For each choice of bands that must agree, the cell number of every fingerprint."""
    counts = segment_counts(prints, segment_bits).astype(np.uint64)
    n_bands = max_bits + SPARE_BANDS
    # A band's counts as the digits of one number; bands are short enough for 64 bits.
    bands = []
    for part in np.array_split(np.arange(counts.shape[1]), n_bands):
        value = np.zeros(len(prints), np.uint64)
        for segment in part:
            value = value * np.uint64(segment_bits + 1) + counts[:, segment]
        bands.append((value, (segment_bits + 1) ** len(part)))
    for choice, same in enumerate(combinations(range(n_bands), SPARE_BANDS)):
        cell = np.full(len(prints), choice, np.uint64)
        for band in same:
            value, size = bands[band]
            cell = cell * np.uint64(size) + value
        yield cell


def stars(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected by pairs within ``max_bits``: each group to its first node.

    Works outwards from one fingerprint at a time and compares it only with those not yet
    reached, so a cell full of near copies takes few comparisons and never lists its pairs.
    """
    left = np.arange(len(prints))
    links = []
    while len(left) > 1:
        root, left, reached = left[0], left[1:], []
        todo = [root]
        while todo and len(left):
            near = np.bitwise_count(prints[left] ^ prints[todo.pop()]) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                todo += found.tolist()
                reached.append(found)
        if reached:
            members = nodes[np.concatenate(reached)]
            links.append((members, np.full(len(members), nodes[root])))
    return links


def near_pairs(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of close pairs within cells, for rows in cell order and small cells."""
    at, firsts, seconds = np.arange(len(cells)), [], []
    step = 1
    while len(at):
        at = at[at + step < len(cells)]
        at = at[cells[at] == cells[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        firsts.append(near)
        seconds.append(near + step)
        step += 1
    return np.concatenate([at, *firsts]), np.concatenate([at, *seconds])


def _links_in_cells(max_bits: int, cell_rows: int):
    """Sorted rows of (cell, fingerprint, node) to links; rows of too large cells come out as they are."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, whole in grouped_rows(batches, "cell", cell_rows):
            cells = rows["cell"].to_numpy()
            nodes = rows["node"].to_numpy()
            if not whole:
                yield from rows.select(["cell", "node", "fingerprint"]).rename_columns(["cell", "a", "b"]).to_batches()
                continue
            prints = rows["fingerprint"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
            sizes = np.diff(np.r_[starts, len(cells)])
            large = np.repeat(sizes > 64, sizes)
            small = np.flatnonzero(~large)
            i, j = near_pairs(cells[small], prints[small], max_bits)
            found = [(nodes[small[i]], nodes[small[j]])]
            for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
                found += stars(prints[start : start + size], nodes[start : start + size], max_bits)
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_pydict(
                {"cell": pa.nulls(len(a), pa.int64()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())}
            )

    return link


def _links_in_blocks(max_bits: int):
    """One pair of blocks of a large cell to links."""

    def link(table: pa.Table) -> pa.Table:
        found = stars(table["fingerprint"].to_numpy().view(np.uint64), table["node"].to_numpy(), max_bits)
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def near_links(
    prints: DataFrame,
    max_bits: int,
    segment_bits: int = SEGMENT_BITS,
    work_dir: str | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Links ``a``, ``b`` between nodes, which connect all that pairs within ``max_bits`` connect.

    ``prints`` has a ``fingerprint`` and a ``node`` number per row, each fingerprint once.
    """
    spark = prints.sparkSession
    work_dir = work_dir or job_dir(spark, "near-links")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for cell in grid_cells(values, max_bits, segment_bits):
                yield pa.RecordBatch.from_pydict(
                    {"cell": pa.array(cell.view(np.int64)), "fingerprint": batch["fingerprint"], "node": batch["node"]}
                )

    (
        prints.select("fingerprint", "node")
        .mapInArrow(spread, "cell long, fingerprint long, node long")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_links_in_cells(max_bits, cell_rows), "cell long, a long, b long")
        .write.parquet(work_dir)
    )
    found = spark.read.schema("cell long, a long, b long").parquet(work_dir)
    links = found.where(F.col("cell").isNull()).select("a", "b")

    # Large cells: every pair of blocks meets in one task, so no task holds a whole cell.
    large = found.where(F.col("cell").isNotNull()).select("cell", F.col("a").alias("node"), F.col("b").alias("fingerprint"))
    blocks = large.groupBy("cell").agg(F.ceil(F.count("*") / (cell_rows // 2)).alias("n_blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("n_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    in_pairs = (
        large.join(blocks, "cell")
        .select("cell", "node", "fingerprint", own.alias("own"), other.alias("other"))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )
    more = in_pairs.groupBy("cell", "low", "high").applyInArrow(_links_in_blocks(max_bits), "a long, b long")
    return links.unionByName(more)


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Fingerprint and group of every document: ``key``, ``fingerprint``, ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``key`` that links reach, the document's own included.
    A null text counts as empty; texts without words have fingerprint 0 and are linked like
    others.  A row with a null key gets a component like any other row, but never names one;
    the component is null if all its keys are.  Repeated rows stay repeated, and other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    work_dir = job_dir(spark, "near-duplicates")
    fingerprints(docs, text, key, shingle_words).write.parquet(f"{work_dir}/fingerprints")
    prints = spark.read.parquet(f"{work_dir}/fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min(key).alias("node")).where(F.col("node").isNotNull())
    links = near_links(nodes, max_bits, segment_bits, f"{work_dir}/links")
    groups = smallest_reachable(links, f"{work_dir}/components")
    placed = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(placed, "fingerprint", "left").select(
        key, hex_digits.alias("fingerprint"), "component_id"
    )


def keep_first_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the documents whose near-duplicate group has a smaller ``key``.

    Rows without a key stay, and so do rows that repeat the smallest key.
    """
    groups = near_duplicates(docs, text, key)
    later = groups.where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(later, key, "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
