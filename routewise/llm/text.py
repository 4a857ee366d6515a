"""Words of a text, and column functions that work on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.sources.tables import table_path

ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "array<long>": pa.list_(pa.int64()),
}

_A_TO_Z = range(ord("A"), ord("Z") + 1)
LOWER = bytes(c + 32 if c in _A_TO_Z else c for c in range(256))
# Letters, digits and all bytes of non-ASCII characters stay; every other character ends a word.
WORD_BYTES = bytes(LOWER[c] if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def spaced_words(text: str) -> list[bytes]:
    """Lower-cased (A-Z only) runs of anything but ASCII white space."""
    return text.encode().translate(LOWER).split()


def plain_words(text: str) -> list[bytes]:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(WORD_BYTES).split()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def struct_type(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields.items())


def struct_array(rows: list[tuple], fields: dict[str, str]) -> pa.StructArray:
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.StructArray.from_arrays(
        [pa.array(c, ARROW_TYPES[kind]) for c, kind in zip(columns, fields.values())], names=list(fields)
    )


def batch_function(
    function: Callable[[list[str]], list[tuple]], fields: dict[str, str]
) -> Callable[[Column], Column]:
    """A column function that gives a struct per text; ``function`` gets a batch, with "" for null.

    It is marked as nondeterministic so that Spark runs it once, even if several of
    its fields are used or filtered on.
    """

    def evaluate(texts: pa.Array) -> pa.Array:
        return struct_array(function([t or "" for t in texts.to_pylist()]), fields)

    evaluate.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(evaluate, struct_type(fields)).asNondeterministic()


def text_function(function: Callable[[str], tuple], fields: dict[str, str]) -> Callable[[Column], Column]:
    """Like ``batch_function``, for a function of one text."""
    return batch_function(lambda texts: [function(t) for t in texts], fields)


def sample_texts(texts: DataFrame, most: int) -> list[str]:
    """At most ``most`` different values of the column ``text``, the lowest by hash.

    Only hashes are ordered, so that no more than the sample itself reaches the driver.
    """
    hashed = texts.select(F.xxhash64("text").alias("hash"), "text").where("text is not null")
    last = hashed.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    chosen = hashed.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).collect()
    return [text for _, text in sorted(chosen)]
