"""The worked six-row metric case and the bucketed curves against brute force."""

from __future__ import annotations

import math

import pytest

from propensity.functions import ordering
from propensity.operators import metrics
from propensity.plans import modelling

CASE = [(0.9, 1), (0.9, 0), (0.7, 1), (0.5, 1), (0.3, 0), (0.1, 0)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame([(s, y) for s, y in CASE], "score double, label int")


def test_roc_points_and_area(scored):
    pts = [v for r in metrics.roc_curve(scored).orderBy("point").collect() for v in (r["fpr"], r["tpr"])]
    assert pts == pytest.approx([0, 0, 1 / 3, 1 / 3, 1 / 3, 1, 1, 1])
    assert metrics.roc_auc(scored) == pytest.approx(13 / 18)
    assert metrics.roc_auc_binned(scored) == pytest.approx(13 / 18, abs=0.01)


def test_pr_points_and_areas(scored):
    pts = [v for r in metrics.pr_curve(scored).orderBy("point").collect()
           for v in (r["recall"], r["precision"])]
    assert pts == pytest.approx([0, 1, 1 / 3, 1 / 2, 2 / 3, 2 / 3, 1, 3 / 4, 1, 3 / 5, 1, 1 / 2])
    assert metrics.pr_auc(scored) == pytest.approx(49 / 72)
    assert metrics.average_precision(scored) == pytest.approx(23 / 36)


def test_threshold_metrics(scored):
    c = metrics.confusion_counts(scored)
    assert c == {"tn": 2, "fp": 1, "fn": 1, "tp": 2}
    m = metrics.classification_metrics(c)
    assert m == pytest.approx({"recall": 2 / 3, "accuracy": 2 / 3, "precision": 2 / 3})
    # 1 - 1e-15 rounds in binary, so a wrong confident prediction costs slightly more than ln(1e15)
    assert metrics.hard_label_log_loss(scored) == pytest.approx(2 / 6 * -math.log(1e-15), rel=1e-4)
    assert metrics.classification_metrics({"tn": 3, "fp": 0, "fn": 0, "tp": 0})["precision"] == 0.0


def test_curves_with_many_buckets(spark, monkeypatch):
    import numpy as np

    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 5)
    rng = np.random.default_rng(3)
    rows = [(float(s), int(y)) for s, y in zip(rng.integers(0, 30, 300), rng.integers(0, 2, 300))]
    df = spark.createDataFrame(rows, "score double, label int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(df) == pytest.approx(brute)
    curve = metrics.roc_curve(df, drop_intermediate=False).orderBy("point").collect()
    assert [r["point"] for r in curve] == list(range(len(curve)))
    assert curve[-1]["fpr"] == pytest.approx(1.0) and curve[-1]["tpr"] == pytest.approx(1.0)


# Every value of each job's rows over the six-row case, in the order of the columns.
JOB_VALUES = {
    "classification_metrics": [2 / 3, 2 / 3, 2 / 3],
    "average_precision": [23 / 36],
    "confusion_matrix": [0, 0, 2, 0, 1, 1, 1, 0, 1, 1, 1, 2],
    "hard_label_log_loss": [2 / 6 * -math.log(1e-15)],
    "pr_auc": [49 / 72],
    "pr_curve": [0, 0, 1, None, 1, 1 / 3, 1 / 2, 0.9, 2, 2 / 3, 2 / 3, 0.7, 3, 1, 3 / 4, 0.5, 4, 1, 3 / 5, 0.3, 5, 1, 1 / 2, 0.1],
    "roc_auc": [13 / 18],
    "roc_auc_binned": [13 / 18],
    "roc_curve": [0, 0, 0, None, 1, 1 / 3, 1 / 3, 0.9, 2, 1 / 3, 1, 0.5, 3, 1, 1, 0.1],
}


@pytest.mark.parametrize("job", JOB_VALUES)
def test_metric_jobs_over_the_worked_case(spark, scored, out_dir, monkeypatch, job):
    monkeypatch.setattr(modelling, "detail_hit_scores", lambda *_: scored)
    rows = sorted(getattr(modelling, job)(spark, out_dir, out_dir=out_dir).collect())
    got = [v for row in rows for v in row]
    want = JOB_VALUES[job]
    assert [v is None for v in got] == [v is None for v in want]
    assert [v for v in got if v is not None] == pytest.approx([v for v in want if v is not None], rel=1e-3)


# The same when nobody has viewed a detail page: two members of label 0, one of label 1, all with score 0.
UNIFORM_VALUES = {
    "roc_curve": [0, 0, 0, 0, 1, 1, 1, 0],
    "roc_auc": [0.5],
    "roc_auc_binned": [0.5],
    "pr_curve": [0, 0, 1, 0, 1, 1, 1 / 3, 0],
    "pr_auc": [2 / 3],
    "average_precision": [1 / 3],
    "confusion_matrix": [0, 0, 2, 0, 1, 0, 1, 0, 1, 1, 1, 0],
    "classification_metrics": [0, 2 / 3, 0],
    "hard_label_log_loss": [-math.log(1e-15) / 3],
}


@pytest.mark.parametrize("job", UNIFORM_VALUES)
def test_metric_jobs_when_all_scores_are_equal(spark, out_dir, monkeypatch, job):
    same = spark.createDataFrame([(0.0, 1), (0.0, 0), (0.0, 0)], "score double, label int")
    monkeypatch.setattr(modelling, "detail_hit_scores", lambda *_: same)
    rows = sorted(getattr(modelling, job)(spark, out_dir, out_dir=out_dir).collect())
    assert [v or 0 for row in rows for v in row] == pytest.approx(UNIFORM_VALUES[job], rel=1e-3)
