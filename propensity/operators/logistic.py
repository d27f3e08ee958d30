"""Penalised logistic regression: single fits with MLlib and many fits at once for model search.

Objective of one model with inverse penalty strength ``C`` (intercept never penalised)::

    l2:  0.5 * |w|^2 + C * sum_i log(1 + exp(-y_i (w.x_i + b)))
    l1:        |w|_1 + C * sum_i log(1 + exp(-y_i (w.x_i + b)))

Single fits use MLlib's ``LogisticRegression`` with ``regParam = 1 / (C * n)`` and no
standardisation, which is the same objective divided by ``C * n``.

A cross-validated search fits every (C, fold) pair: thousands of small models over the same rows.
:func:`fit_grid` fits them together. Each iteration is one distributed pass in which every task
evaluates all active models on its rows and emits, per model, the loss and gradient summed over
its rows (57 numbers for 56 weights); a grouped vector sum combines the tasks. The driver keeps
only weights and optimiser state, whose size depends on the grid, not on the data. Every model starts
from the fit of its penalty on all rows and uses the Hessian there: L2 models in Newton steps, L1 models
in proximal Newton steps. Models that need it go on with Hessians of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_ROWS = -1
# Most rows per task in the many-model passes; larger inputs are spread over more tasks.
ROWS_PER_TASK = 50_000
# Rows times models that a task scores at once.
MAX_CELLS = 500_000
# Models whose Hessians a task sums up at once.
HESSIANS_AT_ONCE = 512


@dataclass
class LogisticModel:
    features: list
    weights: np.ndarray
    intercept: float
    c: float | None = None

    @classmethod
    def from_table(cls, coefficients: DataFrame) -> LogisticModel:
        """The model that :meth:`coefficients` was written from."""
        weights = dict(map(tuple, coefficients.select("feature", "coefficient").collect()))
        intercept = weights.pop("intercept")
        return cls(list(weights), np.array(list(weights.values())), intercept)

    def margin(self) -> Column:
        expr = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.weights):
            if w != 0.0:
                expr = expr + F.col(f) * F.lit(float(w))
        return expr

    def probability(self) -> Column:
        """``1 / (1 + exp(-(w.x + b)))`` as a column expression (stays in codegen)."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def coefficients(self, spark) -> DataFrame:
        rows = [(f, float(w)) for f, w in zip(self.features, self.weights)]
        rows.append(("intercept", float(self.intercept)))
        return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_logistic(df: DataFrame, features, label: str, c: float, penalty: str = "l2",
                 max_iter: int = 1000, tol: float | None = None) -> LogisticModel:
    """One penalised fit with MLlib over all rows of ``df``.

    The default tolerance is 1e-12 for L2 and 1e-9 for L1 (OWL-QN), which keeps the L1 objective
    within about 1e-9 of its minimum at half the iterations. Raises ``RuntimeError`` if ``max_iter``
    iterations do not reach it.
    """
    if tol is None:
        tol = 1e-9 if penalty == "l1" else 1e-12
    n = df.count()
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        df.select(*features, F.col(label).cast("double").alias("_label")))
    lr = LogisticRegression(featuresCol="_features", labelCol="_label",
                            regParam=1.0 / (c * n), elasticNetParam=1.0 if penalty == "l1" else 0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
                            family="binomial")
    model = lr.fit(assembled)
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the {penalty} fit at C = {c:g} did not converge in {max_iter} iterations")
    return LogisticModel(list(features), model.coefficients.toArray(), float(model.intercept), c)


def l1_objective(X: np.ndarray, y01: np.ndarray, w: np.ndarray, b: float, c: float) -> float:
    z = X @ w + b
    return float(np.abs(w).sum()) + c * float(np.sum(np.logaddexp(0.0, z) - y01 * z))


# --- many models at once --------------------------------------------------------------------

def _share_wrong(margin: np.ndarray) -> np.ndarray:
    """The probability a model gives to the wrong label, exact however small it is."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(margin))


def _pass(data: DataFrame, points: np.ndarray, held: np.ndarray, losses: bool = True
          ) -> tuple[np.ndarray, np.ndarray]:
    """Summed loss (0 without ``losses``) and gradient of each point (a weight vector with its held-out fold).

    Rows whose fold equals the point's held fold are left out of that point's sums.
    """
    P = np.asarray(points, dtype=float)
    H = np.asarray(held, dtype=int)
    q, d1 = P.shape

    def fn(it):
        loss = np.zeros(q)
        grad = np.zeros((q, d1))
        for pdf in it:
            if not len(pdf):
                continue
            X = np.vstack(pdf["x"].to_numpy())
            X1 = np.hstack([X, np.ones((len(X), 1))])
            side = 2.0 * pdf["y"].to_numpy(dtype=float) - 1.0
            signed = X1 * side[:, None]
            fold = pdf["fold"].to_numpy()
            present = np.unique(fold)
            block = max(1, MAX_CELLS // len(X))
            for start in range(0, q, block):
                own = slice(start, start + block)
                M = signed @ P[own].T
                wrong = _share_wrong(M)
                for k in np.intersect1d(present, H[own]):
                    out = np.ix_(fold == k, H[own] == k)
                    wrong[out], M[out] = 0.0, np.inf
                if losses:
                    loss[own] += np.logaddexp(0.0, -M).sum(axis=0)
                grad[own] -= wrong.T @ signed
        stats = np.hstack([loss[:, None], grad])
        yield pd.DataFrame({"point": np.arange(q, dtype=np.int64), "v": list(stats)})

    rows = (data.mapInPandas(fn, "point long, v array<double>")
                .groupBy("point").agg(Summarizer.sum(array_to_vector("v")).alias("s"))
                .collect())
    out = np.zeros((q, d1 + 1))
    for r in rows:
        out[r["point"]] = r["s"].toArray()
    return out[:, 0], out[:, 1:]


def prepare_rows(df: DataFrame, features, label: str, fold_col: str | None) -> DataFrame:
    fold = F.col(fold_col).cast("int") if fold_col else F.lit(ALL_ROWS - 1)
    return df.select(F.array(*[F.col(f).cast("double") for f in features]).alias("x"),
                     F.col(label).cast("double").alias("y"), fold.alias("fold"))


def fit_grid(df: DataFrame, features, label: str, fold_col: str | None, specs,
             penalty: str = "l2") -> np.ndarray:
    """Fit every (C, held_fold) in ``specs`` on the rows outside its held fold.

    Returns an array of shape (len(specs), d + 1): the weights, then the intercept. L2 weights are within
    1e-4 of the minimiser (or 1e-6 absolute), L1 objectives within 1e-6 of their minimum. Raises
    ``RuntimeError`` if a model does not get there.
    """
    rows = prepare_rows(df, features, label, fold_col)
    n = rows.count()
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-n // ROWS_PER_TASK))
    # By fold, so that a task sums up few folds apart; the hash splits large ones.
    data = rows.repartitionByRange(parts, "fold", F.xxhash64("x")).persist()
    lam = 1.0 / np.array([c for c, _ in specs], dtype=float)
    held = np.array([fold for _, fold in specs], dtype=int)
    pen = np.append(np.ones(len(features)), 0.0)
    try:
        return (_l1_grid if penalty == "l1" else _l2_grid)(data, held, lam, pen)
    finally:
        data.unpersist()


def _moments(A: np.ndarray, side: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Loss, gradient and upper half of the Hessian at ``w``, summed over the rows of ``A``."""
    margin = side * (A @ w)
    wrong = _share_wrong(margin)
    hessian = A.T @ (A * (wrong * _share_wrong(-margin))[:, None])
    return np.concatenate([[np.logaddexp(0.0, -margin).sum()], -(A.T @ (side * wrong)),
                           hessian[np.triu_indices(len(w))]])


def _curvature(data: DataFrame, points: np.ndarray, held: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed loss, gradient and Hessian of each weight vector over the rows outside its held fold."""
    q, d1 = points.shape
    upper = np.triu_indices(d1)

    def fn(it):
        out = np.zeros((q, 1 + d1 + len(upper[0])))
        for pdf in it:
            if not len(pdf):
                continue
            X = np.vstack(pdf["x"].to_numpy())
            X1 = np.hstack([X, np.ones((len(X), 1))])
            side = 2.0 * pdf["y"].to_numpy(dtype=float) - 1.0
            fold = pdf["fold"].to_numpy()
            for k in range(q):
                own = slice(None) if held[k] == ALL_ROWS else fold != held[k]
                out[k] += _moments(X1[own], side[own], points[k])
        yield pd.DataFrame({"point": np.arange(q, dtype=np.int64), "v": list(out)})

    rows = (data.mapInPandas(fn, "point long, v array<double>")
                .groupBy("point").agg(Summarizer.sum(array_to_vector("v")).alias("s")).collect())
    out, hessians = np.zeros((q, 1 + d1)), np.zeros((q, d1, d1))
    for r in rows:
        sums = r["s"].toArray()
        out[r["point"]] = sums[:1 + d1]
        hessians[r["point"]][upper] = sums[1 + d1:]
        hessians[r["point"]].T[upper] = sums[1 + d1:]
    return out[:, 0], out[:, 1:], hessians


def _newton(data: DataFrame, start: np.ndarray, lams: np.ndarray, held: np.ndarray, pen: np.ndarray,
            max_iter: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Newton's method for each model with its own Hessian: the weights and the inverse Hessians there.

    A step that does not lower the objective is halved. Raises ``RuntimeError`` if a model is not done
    after ``max_iter`` steps.
    """
    q, d1 = start.shape
    w, kept = start.copy(), start.copy()
    inverse = np.zeros((q, d1, d1))
    best, move, step = np.full(q, np.inf), np.zeros((q, d1)), np.ones(q)
    active = np.ones(q, dtype=bool)
    for _ in range(max_iter):
        idx = np.nonzero(active)[0]
        if not len(idx):
            return w, inverse
        loss, grad, hess = _curvature(data, w[idx], held[idx])
        for k, i in enumerate(idx):
            f = loss[k] + 0.5 * lams[i] * float(((w[i] * pen) ** 2).sum())
            if f > best[i] + 1e-10 * max(1e-6, abs(best[i])):
                step[i] *= 0.5
                w[i] = kept[i] - step[i] * move[i]
                continue
            best[i], kept[i], step[i] = f, w[i].copy(), 1.0
            inverse[i] = np.linalg.pinv(hess[k] + lams[i] * np.diag(pen), hermitian=True)
            move[i] = inverse[i] @ (grad[k] + lams[i] * w[i] * pen)
            if _settled(move[i], w[i]):
                active[i] = False
            else:
                w[i] = kept[i] - move[i]
    if active.any():
        raise RuntimeError(f"{int(active.sum())} of {q} models did not converge in {max_iter} Newton steps")
    return w, inverse


def _in_tolerances(error: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The largest estimated error of a weight as a multiple of the allowed one: 1e-4 of the weight, or 1e-6."""
    return (np.abs(error) / np.maximum(1e-4 * np.abs(w), 1e-6)).max(-1)


def _settled(error: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Whether an estimated error is well within the allowed one."""
    return _in_tolerances(error, w) <= 0.1


def _fold_moments(data: DataFrame, points: np.ndarray) -> DataFrame:
    """(c, fold, s): gradient and upper half of the Hessian at ``points[c]``, summed over the rows of the fold."""
    def fn(it):
        sums = {}
        for pdf in it:
            side, folds = 2.0 * pdf["y"].to_numpy(dtype=float) - 1.0, pdf["fold"].to_numpy()
            for k in np.unique(folds):
                own = folds == k
                A = np.vstack(pdf["x"].to_numpy()[own])
                A = np.hstack([A, np.ones((len(A), 1))])
                sums[k] = sums.get(k, 0.0) + np.stack([_moments(A, side[own], w)[1:] for w in points])
        for k, v in sums.items():
            yield pd.DataFrame({"c": np.arange(len(points)), "fold": int(k), "v": list(v)})

    return (data.mapInPandas(fn, "c long, fold long, v array<double>")
                .groupBy("c", "fold").agg(vector_to_array(Summarizer.sum(array_to_vector("v"))).alias("s")))


def _own_steps(moments: DataFrame, grad: np.ndarray, hess: np.ndarray, slopes: np.ndarray | None, held: np.ndarray,
               which: np.ndarray) -> np.ndarray:
    """Newton steps of all models, each with the Hessian of its penalty less that of its held-out fold.

    ``grad`` and ``hess`` are those of each penalty over all rows, ``slopes`` the models' own gradients; without
    these, the gradient is that of all rows less the fold's.
    """
    d1 = grad.shape[1]
    upper = np.triu_indices(d1)
    models = pd.DataFrame({"c": which, "fold": held, "id": np.arange(len(held))})

    def fn(it):
        for pdf in it:
            own = pdf.merge(models, on=["c", "fold"])
            for start in range(0, len(own), HESSIANS_AT_ONCE):
                part = own.iloc[start:start + HESSIANS_AT_ONCE]
                c, sums = part["c"].to_numpy(), np.stack(part["s"])
                h = np.zeros((len(part), d1, d1))
                h[:, upper[0], upper[1]] = h[:, upper[1], upper[0]] = sums[:, d1:]
                g = grad[c] - sums[:, :d1] if slopes is None else slopes[part["id"].to_numpy()]
                step = np.linalg.pinv(hess[c] - h, hermitian=True) @ g[:, :, None]
                yield pd.DataFrame({"id": part["id"].to_numpy(), "v": list(step[:, :, 0])})

    g = grad[which] if slopes is None else slopes
    steps = (np.linalg.pinv(hess, hermitian=True)[which] @ g[:, :, None])[:, :, 0]
    for r in moments.mapInPandas(fn, "id long, v array<double>").collect():
        steps[r["id"]] = r["v"]
    return steps


def _l2_grid(data, held, lam, pen, max_iter: int = 8):
    """Fit all L2 models, starting each from the solution of its penalty over all rows.

    There, the Hessian without a fold is that of all rows less the fold's, so that one pass over the rows gives
    the first Newton step of all models, and the same Hessians serve the next steps. A model is done when its
    step is well within the stated accuracy. Where a fold decides whether the classes can be separated, steps
    do not shrink by half each time; such models go on with Newton's method and Hessians of their own.
    """
    lams, which = np.unique(lam, return_inverse=True)
    everything = np.full(len(lams), ALL_ROWS)
    start, _ = _newton(data, np.zeros((len(lams), len(pen))), lams, everything, pen)
    _, grad, hess = _curvature(data, start, everything)
    grad = grad + lams[:, None] * start * pen
    hess = hess + lams[:, None, None] * np.diag(pen)
    moments = _fold_moments(data, start).persist()
    try:
        w = start[which]
        step = _own_steps(moments, grad, hess, None, held, which)
        w -= step
        size = _in_tolerances(step, w)
        going, done = np.arange(len(w)), np.zeros(len(w), dtype=bool)
        for _ in range(max_iter):
            _, slopes = _pass(data, w[going], held[going], losses=False)
            slopes += lam[going, None] * w[going] * pen
            step = _own_steps(moments, grad, hess, slopes, held[going], which[going])
            w[going] -= step
            last, size[going] = size[going], _in_tolerances(step, w[going])
            done[going] = size[going] <= 0.1
            going = going[~done[going] & (size[going] <= 0.5 * last)]
            if not len(going):
                break
    finally:
        moments.unpersist()
    rest = np.nonzero(~done)[0]
    for k in range(0, len(rest), HESSIANS_AT_ONCE):
        b = rest[k:k + HESSIANS_AT_ONCE]
        w[b], _ = _newton(data, start[which[b]], lam[b], held[b], pen)
    return w


def _l1_step(w: np.ndarray, grad: np.ndarray, hess: np.ndarray, cost: np.ndarray, enough: float
             ) -> tuple[np.ndarray, float]:
    """The minimum of a model's quadratic approximation plus its L1 penalty, and how far it lies below ``w``.

    The weights that are not zero move together to the minimum for their signs, or to the best point before it
    where one of them changes its sign. When they are done, the zero weight that promises most joins them. Ends
    when no move gains ``enough``. However close to singular the Hessian is, this takes few moves.
    """
    d1 = len(w)
    hess = hess + (1e-13 * np.trace(hess) + 1e-300) * np.eye(d1)
    x, slope, curve = w.copy(), grad.copy(), np.diag(hess)

    def newton_move(on, sign):
        own = np.nonzero(on)[0]
        pull = (slope + cost * sign)[own]
        move = -np.linalg.solve(hess[np.ix_(own, own)], pull)
        return own, move, -0.5 * float(pull @ move)

    for _ in range(20 * d1):
        on, sign = (x != 0) | (cost == 0), np.sign(x)
        own, move, promise = newton_move(on, sign)
        if promise <= enough:
            excess = np.where(on, 0.0, np.maximum(np.abs(slope) - cost, 0.0))
            promises = 0.5 * excess ** 2 / curve
            best = np.argmax(promises)
            if promises[best] <= enough:
                break
            on[best], sign[best] = True, -np.sign(slope[best])
            own, move, _ = newton_move(on, sign)
        with np.errstate(divide="ignore", invalid="ignore"):
            turn = np.where((cost[own] > 0) & (x[own] != 0), -x[own] / move, np.inf)
        stops = np.append(turn[(turn > 0) & (turn < 1)], 1.0)
        bend = move @ hess[np.ix_(own, own)] @ move
        values = (stops * (slope[own] @ move) + 0.5 * stops ** 2 * bend
                  + np.abs(x[own] + stops[:, None] * move) @ cost[own])
        stop = stops[np.argmin(values)]
        x[own] = np.where(turn == stop, 0.0, x[own] + stop * move)
        slope = grad + hess @ (x - w)
    gain = -(grad @ (x - w) + 0.5 * (x - w) @ hess @ (x - w) + cost @ (np.abs(x) - np.abs(w)))
    return x, float(gain)


def _l1_newton(data: DataFrame, start: np.ndarray, lams: np.ndarray, held: np.ndarray, pen: np.ndarray,
               max_iter: int = 200) -> np.ndarray:
    """Proximal Newton steps for each model with its own Hessian, until a step promises under 1e-7 of the objective.

    A step that does not lower the objective is halved. Raises ``RuntimeError`` if a model is not done
    after ``max_iter`` steps.
    """
    q = len(start)
    w, kept, move = start.copy(), start.copy(), np.zeros_like(start)
    best, step = np.full(q, np.inf), np.ones(q)
    active = np.ones(q, dtype=bool)
    for _ in range(max_iter):
        idx = np.nonzero(active)[0]
        if not len(idx):
            return kept
        loss, grad, hess = _curvature(data, w[idx], held[idx])
        for k, i in enumerate(idx):
            cost = lams[i] * pen
            f = loss[k] + float(cost @ np.abs(w[i]))
            if f > best[i] * (1 + 1e-12):
                step[i] *= 0.5
                w[i] = kept[i] + step[i] * move[i]
                continue
            best[i], kept[i], step[i] = f, w[i].copy(), 1.0
            w[i], gain = _l1_step(kept[i], grad[k], hess[k], cost, 1e-12 * f)
            move[i] = w[i] - kept[i]
            active[i] = gain > 1e-7 * f
    if active.any():
        raise RuntimeError(f"{int(active.sum())} of {q} L1 models did not converge in {max_iter} Newton steps")
    return kept


def _own_l1_steps(moments: DataFrame, hess: np.ndarray, w: np.ndarray, value: np.ndarray, slopes: np.ndarray,
                  lam: np.ndarray, pen: np.ndarray, held: np.ndarray, which: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_l1_step` for all models, each with the Hessian of its penalty less that of its held-out fold."""
    d1 = len(pen)
    upper = np.triu_indices(d1)
    models = pd.DataFrame({"c": which, "fold": held, "id": np.arange(len(held))})

    def fn(it):
        for pdf in it:
            own = pdf.merge(models, on=["c", "fold"])
            found = []
            for c, i, sums in zip(own["c"], own["id"], own["s"]):
                h = np.zeros((d1, d1))
                h[upper] = h.T[upper] = sums[d1:]
                new, gain = _l1_step(w[i], slopes[i], hess[c] - h, lam[i] * pen, 1e-12 * value[i])
                found.append(np.append(new, gain))
            if found:
                yield pd.DataFrame({"id": own["id"], "v": found})

    new, gain = w.copy(), np.full(len(w), np.inf)
    for r in moments.mapInPandas(fn, "id long, v array<double>").collect():
        new[r["id"]], gain[r["id"]] = r["v"][:-1], r["v"][-1]
    return new, gain


def _l1_grid(data, held, lam, pen, max_iter: int = 12):
    """Fit all L1 models, starting each from the fit of its penalty on all rows.

    As for L2, the Hessian without a fold is that of all rows less the fold's. A model is done when its step
    promises under 1e-7 of the objective. Models whose steps do not shrink by half go on with Hessians of their own.
    """
    lams, which = np.unique(lam, return_inverse=True)
    everything = np.full(len(lams), ALL_ROWS)
    start = _l1_newton(data, np.zeros((len(lams), len(pen))), lams, everything, pen)
    if (held == ALL_ROWS).all():
        return start[which]
    _, _, hess = _curvature(data, start, everything)
    moments = _fold_moments(data, start).persist()
    try:
        w = start[which]
        size, going, done = np.full(len(w), np.inf), np.arange(len(w)), np.zeros(len(w), dtype=bool)
        for _ in range(max_iter):
            loss, slopes = _pass(data, w[going], held[going])
            value = loss + lam[going] * (np.abs(w[going]) @ pen)
            new, gain = _own_l1_steps(moments, hess, w[going], value, slopes, lam[going], pen, held[going],
                                      which[going])
            last, size[going] = size[going], gain / value
            done[going] = size[going] <= 1e-7
            on = ~done[going] & (size[going] <= 0.5 * last) & np.isfinite(gain)
            w[going[on]] = new[on]
            going = going[on]
            if not len(going):
                break
    finally:
        moments.unpersist()
    rest = np.nonzero(~done)[0]
    for k in range(0, len(rest), HESSIANS_AT_ONCE):
        b = rest[k:k + HESSIANS_AT_ONCE]
        w[b] = _l1_newton(data, start[which[b]], lam[b], held[b], pen)
    return w


def grid_specs(cs, folds: int):
    """(C, held fold) for every C and fold, C-major; plus nothing else."""
    return [(c, f) for c in cs for f in range(folds)]

