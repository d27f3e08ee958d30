"""End-to-end jobs at sf0.01: streaming equals batch, ranking laws, holdout consistency."""

from __future__ import annotations

import math

import pytest

from compare import rows_of_spark
from propensity import config
from propensity.plans import extracts, modelling
from propensity.sources.storage import parquet_scan
from propensity.streaming import engagement as streaming_engagement
from propensity.streaming import labels as streaming_labels

SMALL_GRID = [1e-2, 1.0, 1e2]


def test_streaming_labels_equal_batch_and_resume(spark, sf001, out_dir):
    for _ in range(2):
        df = streaming_labels.streaming_conversion_labels(spark, sf001, out_dir=out_dir)
        assert rows_of_spark(df) == rows_of_spark(extracts.training_labels(spark, sf001))


def test_streaming_engagement_equals_batch_and_resume(spark, sf001, out_dir):
    for _ in range(2):
        df = streaming_engagement.streaming_scoring_engagement(spark, sf001, out_dir=out_dir)
        assert rows_of_spark(df) == rows_of_spark(extracts.scoring_engagement(spark, sf001))


def test_holdout_report_agrees_with_written_test_rows(spark, sf001, out_dir):
    report = modelling.holdout_evaluation(spark, sf001, folds=3, cs=SMALL_GRID, out_dir=out_dir)
    row = report.first()
    n = modelling.holdout_split(spark, sf001, out_dir=out_dir).count()
    assert row["test_rows"] == math.ceil(0.2 * n)
    assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == row["test_rows"]
    assert row["c"] in SMALL_GRID
    assert 0.0 <= row["roc_auc"] <= 1.0


def test_ranking_laws(spark, sf001, out_dir):
    ranked = modelling.recent_signup_ranking(spark, sf001, folds=3, cs=SMALL_GRID,
                                             out_dir=out_dir).orderBy("position").collect()
    scoring = parquet_scan(spark, f"{out_dir}/scoring/matrix_54").select("member_id").collect()
    assert sorted(r["member_id"] for r in ranked) == sorted(r["member_id"] for r in scoring)
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    probs = [r["y_prob"] for r in ranked]
    assert all(a >= b for a, b in zip(probs, probs[1:]))


def test_search_marks_one_chosen_c(spark, sf001, out_dir):
    table = modelling.cross_validated_logistic(spark, sf001, folds=3, cs=SMALL_GRID,
                                               out_dir=out_dir).collect()
    assert sorted(r["c"] for r in table) == SMALL_GRID
    assert sum(r["chosen"] for r in table) == 1
    best = max(r["mean_metric"] for r in table)
    chosen = [r for r in table if r["chosen"]][0]
    assert chosen["mean_metric"] == best
    assert chosen["c"] == min(r["c"] for r in table if r["mean_metric"] == best)


def test_default_grid():
    grid = config.c_grid()
    assert len(grid) == 100 and grid[0] == pytest.approx(1e-10) and grid[-1] == pytest.approx(1e10)
