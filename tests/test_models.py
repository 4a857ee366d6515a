"""Split, tree probabilities, saved models and routing arithmetic."""

from __future__ import annotations

import hashlib
import math

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from routewise.operators import models, split
from routewise.operators.encoding import fit_vocabulary, with_position


def test_split_matches_brute_force(spark):
    ids = list(range(0, 5000, 3)) + [10**12 + 7]
    rows = spark.createDataFrame([(i,) for i in ids], "row_id long")
    got = {r.row_id for r in split.with_test_flag(rows).where("is_test").collect()}
    order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert got == set(order[: math.ceil(len(ids) / 5)])


def test_leaf_probabilities_survive(spark):
    rows = [(0.0, 1 if i < 10 else 0) for i in range(100)] + [(1.0, 1 if i < 40 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "x double, success int")
    order = models.FeatureOrder(("x",), {})
    df = models.with_features(df, order)
    model = models.train_success_tree(df)
    got = {r.x: round(r.p, 10) for r in models.success_probability(model, df, "features", "p").select("x", "p").distinct().collect()}
    assert got == {0.0: 0.1, 1.0: 0.4}
    leaves = models.leaf_table(model, df).collect()
    assert sum(r.rows for r in leaves) == 200


def test_saved_model_scores_the_same(spark, tmp_path):
    rows = [(float(i % 7), 1 if i % 3 == 0 else 0) for i in range(300)]
    df = spark.createDataFrame(rows, "x double, success int")
    order = models.FeatureOrder(("x",), {})
    df = models.with_features(df, order)
    model = models.train_success_tree(df)
    values = spark.createDataFrame([("b",), (None,), ("a",), ("nan",)], "card string")
    vocab = fit_vocabulary(values, ["card"], str(tmp_path / "vocabulary"))
    path = str(tmp_path / "model")
    models.save_success_model(spark, model, vocab, order, path)
    loaded, _, loaded_order = models.load_success_model(spark.newSession(), path)
    assert loaded_order == order
    saved = spark.read.parquet(f"{path}/vocabulary").orderBy("position").collect()
    assert [r.value for r in saved] == ["a", "b", "nan", None]
    a = models.success_probability(model, df, "features", "p").select("p").collect()
    b = models.success_probability(loaded, df, "features", "p").select("p").collect()
    assert a == b


def test_scores_need_no_vectors(spark, tmp_path):
    """The same shares as from the vectors, read from the columns themselves, nulls and unknown categories included."""
    rows = [(float(i % 50) if i % 9 else None, i % 3 == 0, "abc"[i % 3] if i % 7 else None, int(i % 50 > 20 or i % 3 == 1)) for i in range(600)]
    df = spark.createDataFrame(rows, "x double, flag boolean, card string, success int")
    vocab = fit_vocabulary(df.where("card != 'c'"), ["card"], str(tmp_path / "vocabulary"))
    order = models.FeatureOrder(("x", "flag", "absent"), vocab.sizes)
    df = models.with_features(with_position(df, vocab, "card", strict=False), order)
    model = models.train_success_tree(df.where("x IS NOT NULL"))
    assert model.numNodes > 5
    scored = models.success_probability(model, df, "features", "p")
    assert "UDF" not in scored.select("p")._jdf.queryExecution().optimizedPlan().toString()
    both = model.setPredictionCol("expected").setLeafCol("leaf").transform(scored)
    assert both.where("p != expected").isEmpty()
    leaves = {r.leaf: r["count"] for r in both.groupBy("leaf").count().collect()}
    assert {r.leaf_id: r.rows for r in models.leaf_table(model, df).collect()} == leaves


def test_success_tree_is_that_of_mllib(spark, tmp_path):
    """The same tree as MLlib grows from vectors, although there are none: its rows are only counted."""
    rows = [(i * 37 % 1000 / 8, i % 2, "abcd"[i * 7 % 4], int(i * 37 % 1000 > 600 or i * 7 % 4 == 1 and i % 5 > 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "x double, flag int, card string, success int").repartition(5)
    vocab = fit_vocabulary(df, ["card"], str(tmp_path / "vocabulary"))
    df = models.with_features(with_position(df, vocab, "card"), models.FeatureOrder(("x", "flag"), vocab.sizes))
    learner = DecisionTreeRegressor(labelCol="success", maxDepth=models.SUCCESS_MAX_DEPTH, maxBins=models.MAX_BINS)
    expected = learner.fit(df).toDebugString.split("\n")[1:]
    assert len(expected) > 10
    absent = F.lit(None).cast(df.schema["features"].dataType)
    counted = models.train_success_tree(df.withColumn("features", absent.alias("features", metadata=df.schema["features"].metadata)))
    assert counted.toDebugString.split("\n")[1:] == expected
