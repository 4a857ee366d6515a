"""Payments and spellings against plain restatements, and positions across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, write_tables
from routewise.operators import models, payments
from routewise.operators.encoding import with_position
from routewise.operators.positions import with_positions
from routewise.plans import payment_jobs, payment_jobs_sql
from routewise.session import job_dir
from routewise.sources.tables import read_attempts


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_payments_and_spellings_match_sql(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    assert_same(payment_jobs.reconstruct_payments(spark, base_dir), duck(base_dir).sql(payment_jobs_sql.RECONSTRUCT_PAYMENTS_SQL).df())
    assert_same(payment_jobs.standardize_attempts(spark, base_dir), duck(base_dir).sql(payment_jobs_sql.STANDARDIZE_ATTEMPTS_SQL).df())


@pytest.mark.parametrize("block_rows", [1, 7, payments.BLOCK_ROWS])
def test_one_key_over_many_blocks(spark, block_rows):
    """Nearly all rows share a key, and payments go on over several blocks."""
    rng = random.Random(7)
    rows = []
    for i in range(300):
        card = rng.choice(["a"] * 20 + ["b", None])
        rows.append((i, rng.randint(0, 9000), "x", 1.0, rng.choice([0, 0, 0, 1, None]), "p", 1, card))
    frame = spark.createDataFrame(rows, "row_id long, s int, country string, amount double, success int, PSP string, three_d_secured int, card string")
    frame = frame.withColumn("tmsp", F.timestamp_seconds("s").cast("timestamp_ntz"))
    found = payments.with_payment_id(frame, job_dir(spark, "payments"), 60, block_rows).collect()
    expected, last = {}, {}
    for i, s, _, _, success, _, _, card in sorted(rows, key=lambda r: (r[1], r[0])):
        before = last.get(card)
        joins = card is not None and before and before[1] != 1 and s - before[0] <= 60
        expected[i] = before[2] if joins else i
        last[card] = (s, success, expected[i])
    assert {r.row_id: r.payment_id for r in found} == expected


def test_spellings(spark, tmp_path, small_dir):
    names = ["UK_Card"] * 9 + ["UK Card"] + ["uk_card "] * 2 + [" Gold", "gold", "PayFlex", None, "", " "]
    cards = ["Öl", "Öl", " ö l"] * 6
    rows = [(i, name, card) for i, (name, card) in enumerate(zip(names, cards, strict=True))]
    frame = spark.createDataFrame(rows, "row_id long, PSP string, card string")
    for c, kind in {"tmsp": "timestamp_ntz", "country": "string", "amount": "double", "success": "int", "three_d_secured": "int"}.items():
        frame = frame.withColumn(c, F.lit(None).cast(kind))
    base_dir = write_tables(spark, tmp_path / "tables", frame, small_dir)
    once = payment_jobs.standardize_attempts(spark, base_dir, str(tmp_path / "once")).orderBy("row_id").collect()
    assert [r.PSP for r in once] == ["UK_Card"] * 12 + ["Gold", "Gold", "PayFlex", None, "", ""]
    assert {r.card for r in once} == {"Öl"}
    again = payment_jobs.standardize_attempts(spark, str(tmp_path / "once"))
    assert again.orderBy("row_id").collect() == once == read_attempts(spark, str(tmp_path / "once")).orderBy("row_id").collect()


def test_positions_across_partitions(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, *range(500)]), i) for i in range(2000)]
    frame = spark.createDataFrame(rows, "g string, v int, i int")
    order = [F.col("v").desc_nulls_last(), F.col("i")]
    found = with_positions(frame, ["g"], order, job_dir(spark, "positions")).collect()
    for g in ("a", "b", None):
        expected = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        assert [r.i for r in sorted((r for r in found if r.g == g), key=lambda r: r.position)] == [r[2] for r in expected]


def test_trees_with_many_categories(spark):
    """200,000 cards: vectors follow the sample, and the tree still finds the frequent card that matters."""
    card = F.when(F.col("id") % 3 == 0, "frequent").otherwise(F.concat(F.lit("card "), F.col("id")))
    rows = spark.range(300_000).select(F.col("id").alias("row_id"), card.alias("card"), (F.col("id") % 3 == 0).cast("int").alias("success"))
    vocab = models.training_vocabulary(rows, ["card"], job_dir(spark, "vocabulary"), most=3_000)
    assert 1_000 < vocab.sizes["card"] < 3_000
    order = models.FeatureOrder((), vocab.sizes)
    inputs = models.with_features(with_position(rows, vocab, "card", strict=False), order)
    model = models.train_success_tree(inputs)
    wrong = models.success_probability(model, inputs, "features", "p").where("round(p) != success").count()
    assert wrong == 0
