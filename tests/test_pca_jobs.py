"""Properties of the PCA jobs on real rows: variance ratios, centred components, rescaling."""

from __future__ import annotations

import numpy as np

from propensity.plans import preprocess


def test_explained_variance_is_cumulative(spark, sf001, out_dir):
    rows = preprocess.pca_explained_variance(spark, sf001, out_dir=out_dir).orderBy(
        "n_components").collect()
    values = [r["cumulative_ratio"] for r in rows]
    assert [r["n_components"] for r in rows] == list(range(21)) and values[0] == 0.0
    assert all(b >= a for a, b in zip(values, values[1:])) and 0.0 <= values[-1] <= 1.0


def test_training_components_are_centred_and_uncorrelated(spark, sf001, out_dir):
    pdf = preprocess.training_components(spark, sf001, out_dir=out_dir).toPandas()
    pcs = pdf[[f"pc_{j}" for j in range(20)]].to_numpy()
    assert np.allclose(pcs.mean(axis=0), 0.0, atol=1e-9)
    cov = np.cov(pcs.T)
    off = cov - np.diag(np.diag(cov))
    assert np.abs(off).max() < 1e-8 * max(1.0, np.abs(cov).max())


def test_rescaled_components_span_unit_interval(spark, sf001, out_dir):
    pdf = preprocess.pca_rescaled_components(spark, sf001, out_dir=out_dir).toPandas()
    pcs = np.vstack(pdf["pc"].to_numpy())
    assert pcs.shape[1] == 60
    assert pcs.min() >= -1e-12 and pcs.max() <= 1 + 1e-12
    live = pcs.max(axis=0) > 0
    assert np.allclose(pcs[:, live].min(axis=0), 0.0) and np.allclose(pcs[:, live].max(axis=0), 1.0)
