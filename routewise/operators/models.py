"""Decision trees with Spark MLlib.

The success model is a regression tree on the 0/1 label: for a 0/1 label the
variance is p(1-p) and the Gini impurity 2p(1-p), so both rank splits alike,
and the leaf mean is the share of successes in the leaf.  A classification
tree would merge sibling leaves that predict the same class and lose those
probabilities.  The provider model is a multiclass classification tree.

A success tree has few nodes, so it scores rows as a column expression over the vector's
inputs.  It also learns from these, in passes that count rows (``trees.py``), so its vectors are never built.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators import trees
from routewise.operators.encoding import Vocabulary, fit_vocabulary, load_vocabulary
from routewise.schema import SPLIT_SEED

SUCCESS_MAX_DEPTH = 5
PROVIDER_MAX_DEPTH = 30  # MLlib's deepest tree, standing in for "no depth limit"
MAX_BINS = 256
INPUTS = "routewise_inputs"  # metadata of a vector column: the columns that it was made from
# Training rows, about, whose categories get a place in a model's vectors.
VOCABULARY_ROWS = 1_000_000


@dataclass(frozen=True)
class FeatureOrder:
    """What a model's vector holds: scalar columns, then one block per category with its size."""

    scalars: tuple[str, ...]
    categories: dict[str, int]


def with_features(df: DataFrame, order: FeatureOrder, out: str = "features", renamed: dict[str, str] | None = None) -> DataFrame:
    """Adds the sparse vector ``out`` of scalar columns and category positions.

    ``renamed`` names other columns to read in place of some.  A scalar that the table lacks
    counts as 0, and so does a category without a known position.
    """
    renamed = renamed or {}
    columns, scalars, inputs, blocks = df.columns, [], [], []
    origin = []  # per place in the vector: a column, and for a category also its position
    for name in order.scalars:
        source = renamed.get(name, name)
        origin.append([source if source in columns else None])
        if source not in df.columns:
            df = df.withColumn(source, F.lit(0.0))
        scalars.append(source)
    for feature, size in order.categories.items():
        source = renamed.get(f"{feature}_position", f"{feature}_position")
        if size:
            position = F.coalesce(F.col(source) if source in columns else F.lit(None), F.lit(size)).cast("double")
            kind = {"ml_attr": {"type": "nominal", "num_vals": size}}
            origin += [[source if source in columns else None, k] for k in range(size)]
            df = df.select("*", position.alias(f"_in_{feature}", metadata=kind))
            inputs.append(f"_in_{feature}")
            blocks.append(f"_block_{feature}")
    if inputs:
        # Positions beyond a vocabulary form an extra last category, which is dropped.
        encoder = OneHotEncoder(inputCols=inputs, outputCols=blocks, handleInvalid="keep", dropLast=True)
        df = encoder.fit(df).transform(df)
    assembler = VectorAssembler(inputCols=[*scalars, *blocks], outputCol=out, handleInvalid="keep")
    df = assembler.transform(df)
    return df.select(*columns, F.col(out).alias(out, metadata={**df.schema[out].metadata, INPUTS: json.dumps(origin)}))


def training_vocabulary(train: DataFrame, categories: list[str], path: str, most: int = VOCABULARY_ROWS) -> Vocabulary:
    """The categories that occur in about ``most`` training rows, chosen by a hash.

    A tree can't split on a category without training rows, so vectors need no place for it, and
    their length follows ``most`` instead of the table's size.  All rows are still learned from;
    those with another value count as having none of the listed ones.
    """
    share = most / max(1, train.count())
    if share < 1:
        train = train.where(F.pmod(F.xxhash64("row_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return fit_vocabulary(train, categories, path)


def stored_inputs(rows: DataFrame, path: str, columns: list[str], order: FeatureOrder) -> DataFrame:
    """``columns`` and what the vectors of ``rows`` are made from, written to ``path``, and the vectors on top.

    Growing a success tree reads these inputs once per level.
    """
    inputs = [*order.scalars, *[f"{c}_position" for c in order.categories]]
    rows.select(*dict.fromkeys([*columns, *[c for c in inputs if c in rows.columns]])).write.parquet(path)
    return with_features(rows.sparkSession.read.parquet(path), order)


def stored_vectors(rows: DataFrame, path: str, columns: list[str], features: str = "features") -> DataFrame:
    """``columns`` and the vectors of ``rows``, written to ``path``.

    Growing a tree reads its rows several times, and reading vectors costs far less than building them.
    """
    rows.select(*columns, features).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def train_success_tree(
    train: DataFrame, features: str = "features", label: str = "success", depth: int = SUCCESS_MAX_DEPTH
) -> DecisionTreeRegressionModel:
    """A tree for rows that still have the columns behind their vectors, which themselves aren't built."""
    origin = _origin(train, features)
    if origin is None:
        raise ValueError(f"the table lacks columns that {features} was made from")
    learner = DecisionTreeRegressor(featuresCol=features, labelCol="_label", maxDepth=depth, maxBins=MAX_BINS, seed=SPLIT_SEED, leafCol="leaf")
    tree = trees.grow(train, origin, label, depth, MAX_BINS, SPLIT_SEED)
    return trees.as_model(tree, learner, len(origin))


def success_probability(model: DecisionTreeRegressionModel, df: DataFrame, features: str, out: str) -> DataFrame:
    """Adds ``out``: the training success share of the row's leaf."""
    origin = _origin(df, features)
    if origin is not None:
        return df.withColumn(out, _by_leaf(model, origin, [leaf.prediction() for leaf in _leaves(model._call_java("rootNode"))]))
    m = model.copy()
    m.setFeaturesCol(features)
    m.setPredictionCol(out)
    m.setLeafCol("")
    return m.transform(df)


def _origin(df: DataFrame, features: str) -> list[list] | None:
    """What each place of the vector column was made from, if ``df`` still has all of these columns."""
    origin = json.loads(df.schema[features].metadata.get(INPUTS, "null"))
    known = {None, *df.columns}
    return origin if origin is not None and all(source in known for source, *_ in origin) else None


def _is_leaf(node) -> bool:
    return node.getClass().getSimpleName() == "LeafNode"


def _leaves(node) -> list:
    """Leaves from left to right, which is how MLlib numbers them."""
    return [node] if _is_leaf(node) else _leaves(node.leftChild()) + _leaves(node.rightChild())


def _by_leaf(model: DecisionTreeRegressionModel, origin: list[list], values: list) -> Column:
    """The entry of ``values``, one per leaf, for the leaf that a row reaches."""
    left_to_right = iter(values)

    def descend(node) -> Column:
        if _is_leaf(node):
            return F.lit(next(left_to_right))
        split = node.split()
        source, *position = origin[split.featureIndex()]
        if position:
            held = F.lit(False) if source is None else F.coalesce(F.col(source) == position[0], F.lit(False))
            goes_left = held if 1.0 in list(split.leftCategories()) else ~held
        else:
            # A missing value compares as null and so goes right, as NaN does in a vector.
            goes_left = (F.lit(0.0) if source is None else F.col(source).cast("double")) <= split.threshold()
        left = descend(node.leftChild())
        return F.when(goes_left, left).otherwise(descend(node.rightChild()))

    return descend(model._call_java("rootNode"))


def leaf_table(model: DecisionTreeRegressionModel, train: DataFrame, label: str = "success") -> DataFrame:
    """One row per leaf reached by training rows: rows, successes, p_success."""
    origin = _origin(train, model.getFeaturesCol())
    if origin is None:
        scored = model.transform(train)
    else:
        scored = train.withColumn("leaf", _by_leaf(model, origin, list(range(len(_leaves(model._call_java("rootNode")))))))
    return (
        scored.groupBy(F.col("leaf").cast("int").alias("leaf_id"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(label).cast("long").alias("successes"))
        .withColumn("p_success", F.col("successes") / F.col("rows"))
    )


def train_provider_tree(train: DataFrame, classes: list[str], features: str = "features", label: str = "PSP") -> DecisionTreeClassificationModel:
    """Multiclass Gini tree; class i is ``classes[i]`` (alphabetical order)."""
    learner = DecisionTreeClassifier(
        featuresCol=features,
        labelCol="_label",
        maxDepth=PROVIDER_MAX_DEPTH,
        maxBins=MAX_BINS,
        impurity="gini",
        seed=SPLIT_SEED,
    )
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)) - 1
    return learner.fit(train.withColumn("_label", idx.cast("double")))


def provider_predictions(model: DecisionTreeClassificationModel, df: DataFrame, classes: list[str]) -> DataFrame:
    scored = model.transform(df)
    names = F.array(*[F.lit(c) for c in classes])
    return scored.withColumn("predicted_psp", F.element_at(names, F.col("prediction").cast("int") + 1)).withColumn(
        "probability", vector_to_array(F.col("probability"))
    )


def save_success_model(spark: SparkSession, model: DecisionTreeRegressionModel, vocab: Vocabulary, order: FeatureOrder, path: str) -> None:
    """Saves the tree, the vocabulary and the feature order together."""
    model.write().overwrite().save(f"{path}/tree")
    vocab.table(spark).write.mode("overwrite").parquet(f"{path}/vocabulary")
    saved = json.dumps([order.scalars, order.categories])
    spark.createDataFrame([(saved,)], "feature_order string").coalesce(1).write.mode("overwrite").parquet(f"{path}/feature_order")


def load_success_model(spark: SparkSession, path: str) -> tuple[DecisionTreeRegressionModel, Vocabulary, FeatureOrder]:
    model = DecisionTreeRegressionModel.load(f"{path}/tree")
    scalars, categories = json.loads(spark.read.parquet(f"{path}/feature_order").first()["feature_order"])
    return model, load_vocabulary(spark, f"{path}/vocabulary", list(categories)), FeatureOrder(tuple(scalars), categories)
