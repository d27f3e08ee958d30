"""Plan checks: extracts stay JVM-side, filters reach the scans, results ignore partitioning."""

from __future__ import annotations

from compare import rows_of_spark
from propensity.plans.run import SCORING, TRAINING, PropensityRun


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_plans_have_no_python_and_push_time_bound(spark, sf001, out_dir):
    run = PropensityRun(spark, sf001, out_dir=out_dir)
    for stage in (TRAINING, SCORING):
        early = _plan(run.early_hits(stage))
        assert "LessThan(hit_time" in early
        for df in (run.early_hits(stage), run.profile(stage)):
            plan = _plan(df)
            assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_gap_windows_are_partitioned(spark, sf001, out_dir):
    plan = _plan(PropensityRun(spark, sf001, out_dir=out_dir).hit_gaps(TRAINING))
    row_windows = [line for line in plan.splitlines() if "Window [" in line and "lag(hit_time" in line]
    assert row_windows and all("_bucket" in line for line in row_windows)


def test_results_do_not_depend_on_partitioning(spark, sf001, out_dir):
    from propensity.plans import extracts

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = rows_of_spark(extracts.training_engagement(spark, sf001, out_dir=out_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = rows_of_spark(extracts.training_engagement(spark, sf001, out_dir=out_dir))
    assert few == many
