"""Plan checks: the core jobs stay in the JVM and never window attempt rows in one partition."""

from __future__ import annotations

from routewise.plans import common, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_feature_plan(spark, small_dir):
    df, _, _ = features.model_features_frame(spark, small_dir)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_windows_over_attempts_are_partitioned(spark, small_dir):
    plan = _plan(common.annotated(spark, small_dir))
    for line in plan.splitlines():
        if "Window [" in line and "row_id" in line:
            # Windows that order attempt rows are always partitioned by block.
            assert "windowspecdefinition(_blk" in line
