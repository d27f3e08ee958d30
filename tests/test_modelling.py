"""Sampling counts, solver accuracy against NumPy, PCA axes, SMOTE neighbours and ranking laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from propensity.functions import ordering
from propensity.operators import logistic, sampling
from propensity.operators.pca import pca_fit
from propensity.operators.smote import smote_oversample


def _newton(X, y, c):
    X1 = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(X1.shape[1])
    pen = np.ones(X1.shape[1])
    pen[-1] = 0.0
    for _ in range(200):
        p = 1 / (1 + np.exp(-(X1 @ w)))
        g = pen * w + c * X1.T @ (p - y)
        h = np.diag(pen) + c * (X1.T * (p * (1 - p))) @ X1
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return w


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n, d = 300, 5
    X = rng.random((n, d))
    y = (rng.random(n) < 1 / (1 + np.exp(-(X @ np.array([3, -2, 0, 1, 0]) - 0.5)))).astype(int)
    pdf = pd.DataFrame(X, columns=[f"f{i}" for i in range(d)])
    pdf["entry_flg"] = y
    pdf["member_id"] = np.arange(n)
    pdf["fold"] = np.arange(n) % 3
    return X, y, pdf, spark.createDataFrame(pdf).repartition(3)


def test_mllib_fit_matches_newton(planted):
    X, y, _, df = planted
    feats = [f"f{i}" for i in range(X.shape[1])]
    for c in (1e-3, 1.0, 50.0):
        m = logistic.fit_logistic(df, feats, "entry_flg", c)
        ref = _newton(X, y, c)
        assert np.allclose(np.append(m.weights, m.intercept), ref, rtol=1e-4, atol=1e-6)


def test_grid_fits_every_fold_model(planted):
    X, y, pdf, df = planted
    feats = [f"f{i}" for i in range(X.shape[1])]
    specs = [(c, f) for c in (0.01, 1.0) for f in range(3)] + [(1.0, logistic.ALL_ROWS)]
    W = logistic.fit_grid(df, feats, "entry_flg", "fold", specs)
    for i, (c, f) in enumerate(specs):
        keep = pdf["fold"].to_numpy() != f
        assert np.allclose(W[i], _newton(X[keep], y[keep], c), atol=1e-4)


def test_l1_fit_meets_optimality_conditions(planted):
    X, y, _, df = planted
    feats = [f"f{i}" for i in range(X.shape[1])]
    c = 1.0
    m = logistic.fit_logistic(df, feats, "entry_flg", c, "l1")
    w, b = m.weights, m.intercept
    p = 1 / (1 + np.exp(-(X @ w + b)))
    g = c * X.T @ (p - y)
    assert abs(c * np.sum(p - y)) < 1e-4
    for gi, wi in zip(g, w):
        if abs(wi) > 1e-8:
            assert abs(gi + np.sign(wi)) < 1e-4
        else:
            assert abs(gi) <= 1 + 1e-4
    W = logistic.fit_grid(df, feats, "entry_flg", None, [(c, logistic.ALL_ROWS)], penalty="l1")
    best = logistic.l1_objective(X, y, w, b, c)
    assert logistic.l1_objective(X, y, W[0][:-1], W[0][-1], c) == pytest.approx(best, rel=1e-6)


@pytest.fixture(scope="module")
def one_fold_mixes(spark):
    """Made-up rows that one feature separates, but for three rows of fold 0."""
    rng = np.random.default_rng(12)
    X = rng.random((150, 4))
    y = (X[:, 0] > 0.5).astype(int)
    fold = np.arange(150) % 5
    wrong = np.nonzero(fold == 0)[0][:3]
    y[wrong] = 1 - y[wrong]
    pdf = pd.DataFrame(X, columns=list("abcd")).assign(label=y, fold=fold)
    return X, y, fold, spark.createDataFrame(pdf)


def test_l2_search_finishes_where_a_fold_separates_the_classes(one_fold_mixes):
    X, y, fold, df = one_fold_mixes
    specs = [(c, f) for c in (1e-3, 1.0, 1e4, 1e8) for f in range(5)]
    W = logistic.fit_grid(df, list("abcd"), "label", "fold", specs)
    for (c, f), w in zip(specs, W, strict=True):
        X1 = np.hstack([X, np.ones((len(X), 1))])[fold != f]
        side = (2 * y - 1)[fold != f]
        wrong = np.exp(-np.logaddexp(0, side * (X1 @ w)))
        gradient = -X1.T @ (side * wrong) + w * [1, 1, 1, 1, 0] / c
        hessian = X1.T @ (X1 * (wrong * (1 - wrong))[:, None]) + np.diag([1, 1, 1, 1, 0]) / c
        error = np.linalg.solve(hessian, gradient)
        assert (np.abs(error) <= np.maximum(1e-4 * np.abs(w), 1e-6)).all(), (c, f)


def test_l1_search_meets_its_bound_for_every_fold(one_fold_mixes):
    """No point nearby, and no fit by MLlib, is better than the bound allows."""
    X, y, fold, df = one_fold_mixes
    specs = [(c, f) for c in (1e-3, 0.3, 30.0, 1e6) for f in range(5)]
    W = logistic.fit_grid(df, list("abcd"), "label", "fold", specs, penalty="l1")
    rng = np.random.default_rng(13)
    for (c, f), w in zip(specs, W, strict=True):
        own = fold != f
        best = logistic.l1_objective(X[own], y[own], w[:-1], w[-1], c)
        for scale in (1e-4, 1e-2, 0.3):
            for _ in range(60):
                other = w * (1 + scale * rng.normal(size=5)) + (scale * rng.normal(size=5) if c < 1e3 else 0)
                assert logistic.l1_objective(X[own], y[own], other[:-1], other[-1], c) >= best * (1 - 2e-6)
    fit = logistic.fit_logistic(df.where("fold != 1"), list("abcd"), "label", 30.0, "l1")
    own = fold != 1
    assert (logistic.l1_objective(X[own], y[own], *np.split(W[11], [4]), 30.0)
            <= logistic.l1_objective(X[own], y[own], fit.weights, fit.intercept, 30.0) * (1 + 1e-6))


def test_l1_search_finishes_with_penalties_too_weak_to_matter(spark):
    """Two nearly equal features and a penalty far below rounding errors: the fits are those without penalty."""
    rng = np.random.default_rng(14)
    X = rng.random((2000, 4))
    X[:, 1] = X[:, 0] + 1e-3 * X[:, 1]
    y = (rng.random(2000) < 1 / (1 + np.exp(2 - 3 * X[:, 0] - X[:, 2]))).astype(int)
    fold = np.arange(2000) % 4
    df = spark.createDataFrame(pd.DataFrame(X, columns=list("abcd")).assign(label=y, fold=fold))
    W = logistic.fit_grid(df, list("abcd"), "label", "fold", [(1e10, f) for f in range(4)], penalty="l1")
    for f, w in enumerate(W):
        own = fold != f
        least = logistic.l1_objective(X[own], y[own], *np.split(_newton(X[own], y[own], 1e10), [4]), 1e10)
        assert logistic.l1_objective(X[own], y[own], w[:-1], w[-1], 1e10) <= least * (1 + 1e-6)


def test_sampling_counts(spark, planted, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 20)
    _, y, _, df = planted
    split = sampling.holdout_split(df.drop("fold"), 0.2, 42).toPandas()
    assert split["is_test"].sum() == math.ceil(0.2 * len(y))
    again = sampling.holdout_split(df.drop("fold"), 0.2, 42).toPandas()
    assert set(split[split.is_test].member_id) == set(again[again.is_test].member_id)
    bal = sampling.random_undersample(df.drop("fold")).toPandas()
    assert (bal.entry_flg == 1).sum() == (bal.entry_flg == 0).sum() == min(y.sum(), len(y) - y.sum())
    folds = sampling.stratified_folds(df.drop("fold"), 7).toPandas()
    sizes = folds.groupby(["entry_flg", "fold"]).size()
    for lab in (0, 1):
        assert sizes[lab].max() - sizes[lab].min() <= 1
    with pytest.raises(ValueError):
        sampling.stratified_folds(df.drop("fold"), 10_000)


def test_pca_axes_match_numpy(spark, planted):
    X, _, pdf, df = planted
    feats = [f"f{i}" for i in range(X.shape[1])]
    fit = pca_fit(df, feats, 3)
    vals, vecs = np.linalg.eigh(np.cov(X.T))
    order = np.argsort(vals)[::-1][:3]
    for j, k in enumerate(order):
        assert abs(abs(fit.axes[:, j] @ vecs[:, k]) - 1) < 1e-8
        assert fit.axes[np.argmax(np.abs(fit.axes[:, j])), j] > 0
    comps = df.select(*fit.component_exprs()).toPandas()
    assert np.allclose(comps.mean().to_numpy(), 0, atol=1e-9)


def test_smote_rows_lie_between_minority_neighbours(spark):
    rng = np.random.default_rng(11)
    X = rng.random((60, 3))
    X[:6] = X[0]  # a vector repeated six times
    y = np.array([1] * 20 + [0] * 40)
    pdf = pd.DataFrame(X, columns=["a", "b", "c"])
    pdf["entry_flg"] = y
    pdf["member_id"] = np.arange(60)
    out = smote_oversample(spark.createDataFrame(pdf), ["a", "b", "c"], "entry_flg", k=5).toPandas()
    syn = out[out.synthetic]
    assert len(syn) == 20 and syn.member_id.isna().all()
    A = X[y == 1]
    D = np.sqrt(((A[:, None] - A[None]) ** 2).sum(-1))
    for s in syn[["a", "b", "c"]].to_numpy():
        found = False
        for i in range(len(A)):
            others = np.delete(np.arange(len(A)), i)
            kth = np.sort(D[i, others])[4]
            for j in others[D[i, others] <= kth + 1e-12]:
                d = A[j] - A[i]
                if np.allclose(d, 0):
                    found |= np.allclose(s, A[i])
                    continue
                u = np.dot(s - A[i], d) / np.dot(d, d)
                found |= -1e-9 <= u <= 1 + 1e-9 and np.allclose(A[i] + u * d, s, atol=1e-9)
        assert found


def test_fold_metrics_match_brute_force(spark, monkeypatch):
    from propensity.plans.modelling import fold_metrics

    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 9)
    rng = np.random.default_rng(5)
    rows = [(int(c), int(f), int(y), float(s)) for c, f, y, s in zip(
        rng.integers(0, 2, 400), rng.integers(0, 3, 400), rng.integers(0, 2, 400),
        rng.integers(0, 25, 400) / 25)]
    df = spark.createDataFrame(rows, "c_index int, fold int, label int, score double")
    auc = {(r["c_index"], r["fold"]): r["metric"] for r in fold_metrics(df, "roc_auc").collect()}
    ap = {(r["c_index"], r["fold"]): r["metric"] for r in
          fold_metrics(df, "average_precision").collect()}
    for key in auc:
        sel = [(y, s) for c, f, y, s in rows if (c, f) == key]
        pos = [s for y, s in sel if y == 1]
        neg = [s for y, s in sel if y == 0]
        brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert auc[key] == pytest.approx(brute)
        total = 0.0
        for t in sorted({s for _, s in sel}, reverse=True):
            tp = sum(1 for y, s in sel if y == 1 and s >= t)
            fp = sum(1 for y, s in sel if y == 0 and s >= t)
            total += sum(1 for y, s in sel if y == 1 and s == t) / len(pos) * tp / (tp + fp)
        assert ap[key] == pytest.approx(total)


def test_held_out_folds_share_the_hessians_of_their_penalty(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.random((2000, 3))
    y = rng.random(2000) < 1 / (1 + np.exp(1 - 2 * x[:, 0]))
    rows = [(*map(float, r), int(t), i % 5) for i, (r, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "a double, b double, c double, y int, fold int")
    fitted, original = set(), logistic._curvature
    monkeypatch.setattr(logistic, "_curvature", lambda data, points, held: (
        fitted.update(map(int, held)), original(data, points, held))[1])
    specs = logistic.grid_specs([0.1, 10.0], 5)
    weights = logistic.fit_grid(df, ["a", "b", "c"], "y", "fold", specs)
    assert fitted == {logistic.ALL_ROWS}
    X = np.hstack([x, np.ones((2000, 1))])
    for (c, fold), w in zip(specs, weights):
        kept = np.arange(2000) % 5 != fold
        slope = X[kept].T @ (1 / (1 + np.exp(-X[kept] @ w)) - y[kept]) + np.append(w[:3], 0) / c
        assert np.abs(slope).max() < 1e-3


@pytest.mark.parametrize("metric", ["roc_auc", "average_precision"])
def test_folds_are_ranked_without_a_row_per_score(planted, metric):
    from propensity.plans.modelling import _validation_scores, fold_metrics, whole_fold_metrics

    X, _, _, df = planted
    feats, cs = [f"f{i}" for i in range(X.shape[1])], [0.01, 1.0]
    weights = np.random.default_rng(3).normal(size=(6, X.shape[1] + 1))
    weights[0] = 0.0  # all scores of this model tie
    whole = whole_fold_metrics(df, feats, weights, cs, 3, metric).collect()
    split = fold_metrics(_validation_scores(df, feats, weights, cs, 3), metric).collect()
    assert len(whole) == 6
    assert {r[:2]: pytest.approx(r[2], abs=1e-12) for r in split} == {r[:2]: r[2] for r in whole}
