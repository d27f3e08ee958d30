"""Principal axes of the feature matrix: fit, projection and explained variance.

The covariance matrix is accumulated across the cluster by MLlib's ``PCA`` (a tree aggregation of
the Gram matrix); only the d x d matrix and its eigenvectors reach the driver. Projection is plain
column arithmetic against the saved means and loadings, so scoring needs no MLlib model object.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROJECTION_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("loadings", T.ArrayType(T.DoubleType())),
])


class PcaFit:
    """Means, axes (d x k, unit columns) and explained-variance ratios of a fitted projection."""

    def __init__(self, features, means, axes, ratios):
        self.features = list(features)
        self.means = np.asarray(means, dtype=float)
        self.axes = np.asarray(axes, dtype=float)
        self.ratios = np.asarray(ratios, dtype=float)

    @property
    def k(self) -> int:
        return self.axes.shape[1]

    def table(self, spark) -> DataFrame:
        rows = [(f, float(m), [float(x) for x in self.axes[i]])
                for i, (f, m) in enumerate(zip(self.features, self.means))]
        return spark.createDataFrame(rows, PROJECTION_SCHEMA)

    @classmethod
    def from_table(cls, projection: DataFrame, features) -> "PcaFit":
        by_name = {r["feature"]: r for r in projection.collect()}
        missing = [f for f in features if f not in by_name]
        if missing:
            raise ValueError(f"projection lacks features {missing[:5]}")
        means = [by_name[f]["mean"] for f in features]
        axes = [by_name[f]["loadings"] for f in features]
        return cls(features, means, axes, [])

    def component_exprs(self, names=None) -> list[Column]:
        """``pc_k = sum_i (x_i - mean_i) * axes[i, k]`` as column expressions (no whitening)."""
        names = names or [f"pc_{j}" for j in range(self.k)]
        out = []
        for j, name in enumerate(names):
            expr = None
            for i, f in enumerate(self.features):
                term = (F.col(f) - F.lit(float(self.means[i]))) * F.lit(float(self.axes[i, j]))
                expr = term if expr is None else expr + term
            out.append(expr.alias(name))
        return out


def pca_fit(matrix: DataFrame, features, k: int) -> PcaFit:
    """Top ``k`` principal axes of the centred features, each signed so that its largest-magnitude
    loading is positive, with the training means and explained-variance ratios."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_x").transform(
        matrix.select(*features))
    model = PCA(k=k, inputCol="_x", outputCol="_pc").fit(assembled)
    axes = model.pc.toArray().copy()
    for j in range(axes.shape[1]):
        i = int(np.argmax(np.abs(axes[:, j])))
        if axes[i, j] < 0:
            axes[:, j] = -axes[:, j]
    means_row = matrix.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)]).first()
    means = [float(means_row[f"m{i}"]) for i in range(len(features))]
    return PcaFit(features, means, axes, model.explainedVariance.toArray())


def explained_variance_table(spark, fit: PcaFit) -> DataFrame:
    """Cumulative share of variance of the first 0..k components (0.0 for none)."""
    cum = np.concatenate([[0.0], np.cumsum(fit.ratios)])
    rows = [(int(n), float(min(max(v, 0.0), 1.0))) for n, v in enumerate(cum)]
    schema = T.StructType([T.StructField("n_components", T.IntegerType()),
                           T.StructField("cumulative_ratio", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


# Largest projection (features x components) written as column arithmetic; larger ones are
# computed per Arrow batch with one matrix product, which keeps the query plan small.
MAX_EXPRESSION_TERMS = 2_000


def pca_project(matrix: DataFrame, fit: PcaFit, keep_head=("member_id",), keep_tail=(),
                names=None, as_array: str | None = None):
    """``(x - mean) . axes`` for every row; one column per component, or one array column."""
    names = names or [f"pc_{j}" for j in range(fit.k)]
    if as_array is None and len(fit.features) * fit.k <= MAX_EXPRESSION_TERMS:
        return matrix.select(*keep_head, *fit.component_exprs(names), *keep_tail)
    head, tail = list(keep_head), list(keep_tail)
    feats, means, axes = list(fit.features), fit.means.copy(), fit.axes.copy()
    fields = [matrix.schema[c] for c in head]
    if as_array:
        fields.append(T.StructField(as_array, T.ArrayType(T.DoubleType())))
    else:
        fields += [T.StructField(n, T.DoubleType()) for n in names]
    fields += [matrix.schema[c] for c in tail]

    def project(batches):
        for pdf in batches:
            X = pdf[feats].to_numpy(dtype=float)
            Z = (X - means[None, :]) @ axes
            out = pdf[head].copy()
            if as_array:
                out[as_array] = list(Z)
            else:
                for j, n in enumerate(names):
                    out[n] = Z[:, j]
            for c in tail:
                out[c] = pdf[c].to_numpy()
            yield out

    return matrix.select(*head, *feats, *tail).mapInPandas(project, T.StructType(fields))
