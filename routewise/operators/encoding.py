"""Category vocabularies, positions and one-hot arrays.

A vocabulary lists the distinct values of each column in code-point order, with null last.  It
is a table, however many values there are: rows get their value's position by a join, which
Spark plans by the table's size.  Models take the positions as sparse vectors; one-hot arrays
are only for tables that need them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators.positions import with_positions
from routewise.session import job_dir

VOCABULARY_SCHEMA = "feature string, position int, value string"


@dataclass(frozen=True)
class Vocabulary:
    """The folder of a vocabulary table, and the number of values per feature."""

    path: str
    sizes: dict[str, int]

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(VOCABULARY_SCHEMA).parquet(self.path)

    def positions(self, spark: SparkSession, feature: str, values: list[str]) -> dict[str, int]:
        """Positions of a few given values; values the vocabulary lacks are left out."""
        rows = self.table(spark).where((F.col("feature") == feature) & F.col("value").isin(values))
        return {r["value"]: r["position"] for r in rows.collect()}


def fit_vocabulary(df: DataFrame, columns: list[str], path: str) -> Vocabulary:
    """Write the distinct values of the columns with their positions to ``path``.

    The values are sorted in ranges, so a column may have more of them than fit into a task.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    values = df.select(F.explode(pairs).alias("pair")).select("pair.*").distinct()
    numbered = with_positions(values, ["feature"], [F.col("value").asc_nulls_last()], job_dir(df.sparkSession, "vocabulary_order"))
    numbered.select("feature", F.col("position").cast("int"), "value").write.parquet(path)
    return load_vocabulary(df.sparkSession, path, columns)


def load_vocabulary(spark: SparkSession, path: str, columns: list[str] | None = None) -> Vocabulary:
    counts = spark.read.schema(VOCABULARY_SCHEMA).parquet(path).groupBy("feature").count().collect()
    return Vocabulary(path, dict.fromkeys(columns or [], 0) | {r["feature"]: r["count"] for r in counts})


def with_position(df: DataFrame, vocab: Vocabulary, feature: str, strict: bool = True) -> DataFrame:
    """Adds ``<feature>_position``: the value's position in the vocabulary.

    With ``strict`` a value missing from the vocabulary raises an error, as an encoder fitted
    on other data would; otherwise its position is the vocabulary's size, which encodes as
    all zeros.
    """
    name = f"{feature}_position"
    lookup = vocab.table(df.sparkSession).where(F.col("feature") == feature)
    lookup = lookup.select(F.col("value").alias("_value"), F.col("position").alias(name))
    joined = df.join(lookup, F.col(feature).cast("string").eqNullSafe(F.col("_value")), "left").drop("_value")
    unseen = F.lit(vocab.sizes[feature])
    if strict:
        unseen = F.raise_error(F.concat(F.lit(f"unseen {feature} value: "), F.col(feature).cast("string"))).cast("int")
    return joined.withColumn(name, F.when(F.col(name).isNull(), unseen).otherwise(F.col(name)))


def one_hot(df: DataFrame, vocab: Vocabulary, feature: str) -> DataFrame:
    """Adds ``<feature>_onehot``, a 0/1 double array with one entry per value, from the position."""
    size, position = vocab.sizes[feature], F.col(f"{feature}_position")
    # Every array is a stretch of one constant: a 1.0 between zeros, with ``size`` zeros before it.
    zeros = F.array_repeat(F.lit(0.0), size)
    constant = F.concat(zeros, F.array(F.lit(1.0)), zeros)
    start = F.when(position < size, size - position + 1).otherwise(1)
    return df.withColumn(f"{feature}_onehot", F.slice(constant, start, F.lit(size)))
