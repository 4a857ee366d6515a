"""Merkle manifests against a plain restatement."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from routewise.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each leaf's siblings, from the leaf up."""
    siblings, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for own, i in zip(siblings, at):
            own += [level[k] for k in range(i - i % 3, min(i - i % 3 + 3, len(level))) if k != i]
        level, at = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)], [i // 3 for i in at]
    return level[0], siblings


def rows(counts: dict) -> list[tuple]:
    return [(i, source, None if i % 7 == 0 else f"téxt {i}", "x") for source, count in counts.items() for i in range(count)]


@pytest.mark.parametrize("block", [1, 9, manifest.BLOCK])
def test_against_plain_trees(spark, block):
    counts = {"b": 40, "a": 1, None: 10, "é": 2, "": 27}
    docs = spark.createDataFrame(rows(counts), "doc_id long, source string, text string, leaf string")
    claimed = docs.withColumn("claimed", manifest.leaf_hash("doc_id", F.when(F.col("doc_id") == 3, "other").otherwise(F.col("text"))))
    built = manifest.build_manifest(claimed, manifest.leaf_hash("doc_id", "text"), carry=("claimed",), block=block)
    columns = [manifest.folded_root(F.col(c), F.col("proof")).alias(f"from_{c}") for c in ("leaf", "claimed")]
    found = {(r.subroot, r.doc_id): r for r in built.select("*", *columns, manifest.proof_hash(F.col("proof")).alias("hash")).collect()}
    trees = {}
    for source in sorted(counts, key=lambda s: (s is not None, (s or "").encode())):
        texts = [(i, t) for i, s, t, _ in rows(counts) if s == source]
        trees[source] = plain_tree([sha(f"{len(str(i))}:{i}" + ("-" if t is None else f"{len(t.encode())}:{t}")) for i, t in texts])
    root, upper = plain_tree([subroot for subroot, _ in trees.values()])
    assert len(found) == sum(counts.values())
    for (subroot, siblings), above in zip(trees.values(), upper):
        for i, own in enumerate(siblings):
            row = found[subroot, i]
            assert row.root == row.from_leaf == root and row.hash == sha("".join(own + above))
            assert (row.from_claimed == root) == (i != 3)


def test_odd_rows(spark, odd_documents):
    leaf = manifest.leaf_hash("doc_id", "text")
    found = manifest.build_manifest(odd_documents, leaf).select("*", manifest.folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(found) == odd_documents.count()
    assert all(r.folded == r.root for r in found) and len({r.root for r in found}) == 1
    assert manifest.build_manifest(odd_documents.limit(0), leaf).count() == 0
    (alone,) = manifest.build_manifest(odd_documents.where("doc_id = 1"), leaf).collect()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []
