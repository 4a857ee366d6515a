"""Verdicts of the quality rules against the same estimates in numpy."""

from __future__ import annotations

import math
import random

import numpy as np

from routewise.llm import quality_rules as rules


def core_estimate(x: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Size, centre and covariance of the half of the different rows with the smallest determinant found."""
    x = np.unique(x, axis=0)
    slack, found = np.array(list(rules.SLACK.values())), []
    half = math.ceil(len(x) * rules.CORE_SHARE) - 1
    for middle in (np.sort(x, axis=0)[math.ceil(len(x) / 2) - 1], x.mean(axis=0)):
        distance = (((x - middle) / slack) ** 2).sum(axis=1)
        for _ in range(rules.REFINEMENTS + 1):
            core = x[distance <= np.sort(distance)[half]]
            centre = core.mean(axis=0)
            spread = rules.CORE_SCALE * (core - centre).T @ (core - centre) / len(core) + np.diag(slack**2)
            distance = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread), x - centre)
        found.append((np.linalg.slogdet(spread)[1], len(core), centre, spread))
    return min(found, key=lambda f: f[0])[1:]


def test_distances_of_all_groups(spark):
    rng = np.random.default_rng(4)
    rows = []
    for group, (language, count) in {"a": ("x", 300), "b": ("x", 12), "c": ("x", 1), "d": ("y", 60)}.items():
        values = rng.normal(rng.normal(0, 1, 5), 0.5, (count, 5))
        rows += [(language, group, *v) for v in values.tolist()]
    frame = spark.createDataFrame(rows, ["language", "group", *rules.STATISTICS])
    work_dir = f"{spark.conf.get('spark.checkpoint.dir')}/outliers-{random.random()}"
    frame.selectExpr("explode(array(language, group)) AS `group`", *rules.STATISTICS).write.parquet(f"{work_dir}/rows")
    estimates = rules.robust_estimates(spark.read.parquet(f"{work_dir}/rows"), work_dir)
    blended = rules.blended_estimates(estimates, frame.select("language", "group").distinct())
    found = {tuple(round(r[s], 9) for s in rules.STATISTICS): r.distance for r in rules._with_distance(frame.join(blended, "group")).collect()}
    assert len(found) == len(rows)
    data = np.array([r[2:] for r in rows])
    for group in "abcd":
        inside = np.array([r[1] == group for r in rows])
        language = next(r[0] for r in rows if r[1] == group)
        size, centre, spread = core_estimate(data[inside])
        _, shared, wide = core_estimate(data[[r[0] == language for r in rows]])
        own = size / (size + rules.LANGUAGE_ROWS)
        apart = centre - shared
        spread = own * spread + (1 - own) * wide + own * (1 - own) * np.outer(apart, apart)
        for row in data[inside]:
            step = row - shared - own * apart
            assert math.isclose(found[tuple(np.round(row, 9))], step @ np.linalg.inv(spread) @ step, rel_tol=1e-6)
