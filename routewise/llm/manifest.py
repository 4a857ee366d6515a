"""A Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs under it.

Rows are leaves.  Every group of rows (a source, say) has a tree of its own, and the roots of
these trees are the leaves of one more tree.  Where a level has several nodes, each run of
``FANOUT`` neighbours gets a parent, the hash of their joined hashes.

A tree is cut into aligned blocks of leaves, so that a group of any size spreads over many
tasks.  Each block hashes its own part.  Then blocks exchange hashes as in a butterfly network:
in each round, ``FANOUT`` blocks that stand at the same place below neighbouring nodes swap
these nodes' hashes and all compute the parent.  Ancestors are hashed more than once, but after
the last round every block has the root and the upper part of its leaves' proofs, and nothing
has to come back down.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routewise.session import job_dir

FANOUT = 3
# Leaves of a block: a power of FANOUT.
BLOCK = FANOUT**7

# One level of a proof: the place of the own node among its neighbours, and the hashes of the others.
LEVEL = "struct<place: int, others: array<string>>"


def _sha(value: Column) -> Column:
    return F.sha2(value, 256)


def leaf_hash(*columns: str | Column) -> Column:
    """Hash of a row's values in order.

    Each value counts with its length in bytes, so that values can't run into each other, and
    null differs from an empty text.
    """
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return _sha(F.concat(*parts))


def _numbered(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``leaves`` with their ``position`` within their ``tree`` and the tree's number of leaves, ``size``.

    Rows are range-partitioned and sorted, which also splits a large tree, and only counts per
    tree and partition are summed up.
    """
    spark = leaves.sparkSession
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).write.parquet(f"{folder}/ordered")
    rows = spark.read.parquet(f"{folder}/ordered")
    by_part = Window.partitionBy("tree").orderBy("part")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    parts = parts.select(
        F.struct("tree", "part").alias("stretch"),
        (F.sum("rows").over(by_part) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
    )
    joined = rows.withColumn("stretch", F.struct("tree", "part")).join(parts, "stretch")
    return joined.withColumn("position", F.col("row") + F.col("shift")).drop("stretch", "part", "row", "shift")


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _levels(leaves: list[str], width: int) -> list[list[str]]:
    """All levels of a block of ``width`` leaves from its leaves up.  With width 0 the leaves are a whole tree."""
    levels = [leaves]
    while width > 1 or (not width and len(levels[-1]) > 1):
        levels.append(_parents(levels[-1]))
        width //= FANOUT
    return levels


def _tops(leaves: pa.Array, width: pa.Array) -> pa.Array:
    return pa.array([_levels(nodes, w)[-1][0] for nodes, w in zip(leaves.to_pylist(), width.to_pylist())], pa.string())


_tops.__annotations__ = {"leaves": pa.Array, "width": pa.Array, "return": pa.Array}


def _blocks(numbered: DataFrame, folder: str, block: int) -> DataFrame:
    """One row per ``tree`` and ``block``: its ``members`` in order, the last block's number and the hash of its ``top``."""
    members = F.array_sort(F.collect_list(F.struct("position", "leaf", "kept")))
    rows = numbered.withColumns({"block": F.floor(F.col("position") / block), "last": F.floor((F.col("size") - 1) / block)})
    grouped = rows.groupBy("tree", "block", "last").agg(members.alias("members"))
    grouped = grouped.withColumn("width", F.when(F.col("last") == 0, 0).otherwise(block))
    top = F.arrow_udf(_tops, "string")(F.transform("members", lambda m: m["leaf"]), F.col("width"))
    grouped.withColumn("top", top).write.parquet(f"{folder}/blocks")
    return numbered.sparkSession.read.parquet(f"{folder}/blocks")


def _exchanged(blocks: DataFrame, folder: str) -> DataFrame:
    """``tree``, ``block``, the tree's root as ``top`` and the levels of the proof ``above`` the block."""
    spark = blocks.sparkSession
    nodes = blocks.select("tree", "block", "last", "top", F.array().cast(f"array<{LEVEL}>").alias("above"))
    last, width, rounds = blocks.agg(F.max("last")).first()[0] or 0, 1, 0
    while width <= last:
        place, node = F.col("block") % width, F.floor(F.col("block") / width)
        # The last node may have fewer blocks than the others; its last block stands in for those it lacks.
        places = F.when(F.col("block") == F.col("last"), F.sequence(place, F.lit(width - 1).cast("long"))).otherwise(F.array(place))
        sent = nodes.where(F.col("last") >= width).select("*", node.alias("node"), F.explode(places).alias("place"))
        own = F.when(F.col("place") == F.col("block") % width, F.struct("block", "last", "above"))
        groups = sent.groupBy("tree", F.floor(F.col("node") / FANOUT).alias("parent"), "place").agg(
            F.array_sort(F.collect_list(F.struct("node", "top", own.alias("own")))).alias("group")
        )
        swapped = groups.select(
            "tree", _sha(F.array_join(F.transform("group", lambda g: g["top"]), "")).alias("top"), "group", F.posexplode("group").alias("at", "me")
        ).where("me.own is not null")
        others = F.transform(F.filter("group", lambda g: g["node"] != F.col("me.node")), lambda g: g["top"])
        level = F.struct(F.col("at").alias("place"), others.alias("others"))
        nodes = swapped.select(
            "tree", "me.own.block", "me.own.last", "top", F.concat("me.own.above", F.array(level)).alias("above")
        ).unionByName(nodes.where(F.col("last") < width))
        width, rounds = width * FANOUT, rounds + 1
        nodes.write.parquet(f"{folder}/round-{rounds}")
        nodes = spark.read.parquet(f"{folder}/round-{rounds}")
    return nodes.drop("last")


def _with_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of blocks with all levels of their proofs, ``above`` at the end."""
    for batch in batches:
        for row in range(len(batch)):
            members, above, top, width = (batch[c][row] for c in ("members", "above", "top", "width"))
            members, above = members.values, above.as_py()
            leaves = members.field("leaf").to_pylist()
            levels = _levels(leaves, width.as_py())[:-1]
            proofs = []
            for at in range(len(leaves)):
                own = []
                for nodes in levels:
                    first, place = at - at % FANOUT, at % FANOUT
                    own.append({"place": place, "others": nodes[first:at] + nodes[at + 1 : first + FANOUT]})
                    at //= FANOUT
                proofs.append(own + above)
            kind = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.list_(pa.string()))]))
            yield pa.RecordBatch.from_arrays(
                [members.field("kept"), members.field("leaf"), pa.array([top.as_py()] * len(leaves)), pa.array(proofs, kind)],
                names=["kept", "leaf", "top", "proof"],
            )


def _proved(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every leaf with what it ``kept``, its tree's root as ``top`` and its whole ``proof``."""
    joined = blocks.drop("top").join(above, ["tree", "block"]).select("members", "above", "top", "width")
    members: StructType = blocks.schema["members"].dataType.elementType
    kind = f"kept {members['kept'].dataType.simpleString()}, leaf string, top string, proof array<{LEVEL}>"
    return joined.mapInArrow(_with_proofs, kind)


def build_manifest(
    rows: DataFrame, leaf: Column, group: str = "source", key: str = "doc_id", carry: tuple[str, ...] = (), block: int = BLOCK
) -> DataFrame:
    """``key``, ``carry``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row.

    ``leaf`` is the row's hash.  Leaves stand in the order of ``key`` within their ``group``,
    groups in that of ``group``; nulls come first, and rows of one key are ordered by their
    hashes.  Equal rows are leaves of their own.  A single leaf is its own root, and an empty
    table has no manifest.  ``carry`` names columns that go along, such as the hash of another
    copy of the row that is to be checked.  ``block`` is the number of leaves that a task hashes
    at once, a power of ``FANOUT``.
    """
    folder = job_dir(rows.sparkSession, "manifest")
    kept = F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)])
    leaves = rows.select(F.struct(F.col(group).alias("group")).alias("tree"), leaf.alias("leaf"), kept.alias("kept"))
    numbered = _numbered(leaves.withColumn("key", F.col("kept.key")), ["key", "leaf"], f"{folder}/rows")
    blocks = _blocks(numbered, f"{folder}/rows", block)
    above = _exchanged(blocks, f"{folder}/rows")

    subroots = above.where("block = 0").select(F.lit(0).alias("tree"), F.col("top").alias("leaf"), F.col("tree").alias("kept"))
    tops = _blocks(_numbered(subroots, ["kept"], f"{folder}/groups"), f"{folder}/groups", block)
    groups = _proved(tops, _exchanged(tops, f"{folder}/groups"))
    groups.write.parquet(f"{folder}/roots")
    groups = rows.sparkSession.read.parquet(f"{folder}/roots").select(
        F.col("kept").alias("tree"), F.struct(F.col("leaf").alias("subroot"), F.col("top").alias("root")).alias("roots"), F.col("proof").alias("upper")
    )
    # Blocks, not rows, meet their group's roots and proof, so a large group is a few rows here.
    above = above.join(groups, "tree").select(
        "tree", "block", F.to_json("roots").alias("top"), F.concat("above", "upper").alias("above")
    )
    roots = F.from_json("top", "subroot string, root string")
    names = {f"carried_{i}": c for i, c in enumerate(carry)}
    return _proved(blocks, above).withColumn("roots", roots).select(
        F.col("kept.key").alias(key), *[F.col(f"kept.{i}").alias(c) for i, c in names.items()], "leaf", "roots.subroot", "roots.root", "proof"
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's root if the row is unchanged."""

    def parent(node: Column, level: Column) -> Column:
        before = F.slice(level["others"], F.lit(1), level["place"])
        after = F.slice(level["others"], level["place"] + 1, F.size(level["others"]))
        return _sha(F.concat(F.array_join(before, ""), node, F.array_join(after, "")))

    return F.aggregate(proof, leaf, parent)


def proof_hash(proof: Column) -> Column:
    """One hash over all hashes of a proof, from the leaf up and from left to right."""
    return _sha(F.array_join(F.flatten(F.transform(proof, lambda level: level["others"])), ""))
