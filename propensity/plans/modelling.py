"""Model jobs: sampling, penalty search, holdout evaluation and the ranking of recent signups.

The model matrix has one row per training member (and profile fan-out), so it is far smaller than
the clickstream, but nothing here assumes it fits one task: sampling uses bucketed row numbers,
the penalty search fits all (C, fold) models in shared distributed passes, validation and test
metrics are grouped aggregations, and scoring is a column expression over the scoring matrix.

Probabilities come from a model trained on balanced classes: they rank members correctly but
overstate the conversion rate.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity import config
from propensity.functions.ordering import global_row_number
from propensity.functions.time import timestamp_literal
from propensity.operators import logistic, metrics, sampling
from propensity.plans import preprocess as prep
from propensity.plans.run import SCORING, TRAINING, PropensityRun
from propensity.sources import Sources, run_dir
from propensity.sources.storage import (remove_version, shared_work_dir, write_and_reload_csv,
                                        write_and_reload_parquet, write_once)

AS_OF = config.DEFAULT_AS_OF
LABEL = config.LABEL
# Most rows of a fold that one task ranks whole; larger folds are ranked by ranges of the score.
MAX_ROWS_PER_FOLD = 200_000


# --- stand-in scored set and metric jobs -----------------------------------------------------

def detail_hit_scores(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """A checkable scored set: each labelled member's detail-page view count as its score.

    Used to exercise the evaluation jobs on real rows: label = entry_flg, score = the member's
    training ``detail`` hits as DOUBLE, 0.0 when absent.
    """
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    eng = run.engagement(TRAINING).where(F.col("page_type") == "detail").select(
        "member_id", F.col("hit").cast("double").alias("score"))
    return (run.training_labels().join(eng, "member_id", "left")
               .select("member_id", F.col(LABEL).alias("label"),
                       F.coalesce(F.col("score"), F.lit(0.0)).alias("score")))


def _written_scores(spark, source_dir, as_of, out_dir):
    return write_and_reload_parquet(detail_hit_scores(spark, source_dir, as_of, out_dir),
                                    PropensityRun(spark, source_dir, as_of, out_dir).path(
                                        "evaluation", "detail_hit_scores"))


def roc_curve(spark: SparkSession, source_dir: str, as_of: str = AS_OF, out_dir=None) -> DataFrame:
    """ROC points of the detail-hit scored set, collinear points dropped."""
    return metrics.roc_curve(_written_scores(spark, source_dir, as_of, out_dir))


def roc_auc(spark: SparkSession, source_dir: str, as_of: str = AS_OF, out_dir=None) -> DataFrame:
    """Exact ROC area of the detail-hit scored set."""
    return metrics.one_value(spark, "roc_auc", metrics.roc_auc(_written_scores(spark, source_dir, as_of, out_dir)))


def roc_auc_binned(spark: SparkSession, source_dir: str, as_of: str = AS_OF, out_dir=None
                   ) -> DataFrame:
    """Binned approximate ROC area of the detail-hit scored set."""
    return metrics.one_value(spark, "roc_auc_approx",
                             metrics.roc_auc_binned(_written_scores(spark, source_dir, as_of, out_dir)))


def pr_curve(spark: SparkSession, source_dir: str, as_of: str = AS_OF, out_dir=None) -> DataFrame:
    """Precision-recall points of the detail-hit scored set."""
    return metrics.pr_curve(_written_scores(spark, source_dir, as_of, out_dir))


def pr_auc(spark: SparkSession, source_dir: str, as_of: str = AS_OF, out_dir=None) -> DataFrame:
    """Trapezoid precision-recall area of the detail-hit scored set."""
    return metrics.one_value(spark, "pr_auc", metrics.pr_auc(_written_scores(spark, source_dir, as_of, out_dir)))


def average_precision(spark: SparkSession, source_dir: str, as_of: str = AS_OF, out_dir=None
                      ) -> DataFrame:
    """Average precision of the detail-hit scored set."""
    return metrics.one_value(spark, "average_precision",
                             metrics.average_precision(_written_scores(spark, source_dir, as_of, out_dir)))


def confusion_matrix(spark: SparkSession, source_dir: str, as_of: str = AS_OF, out_dir=None
                     ) -> DataFrame:
    """Confusion counts of the detail-hit scored set at score > 0.5."""
    return metrics.confusion_matrix(_written_scores(spark, source_dir, as_of, out_dir))


def classification_metrics(spark: SparkSession, source_dir: str, as_of: str = AS_OF, out_dir=None
                           ) -> DataFrame:
    """Recall, accuracy and precision of the detail-hit scored set at score > 0.5."""
    m = metrics.classification_metrics(
        metrics.confusion_counts(_written_scores(spark, source_dir, as_of, out_dir)))
    return spark.createDataFrame([(m["recall"], m["accuracy"], m["precision"])],
                                 "recall double, accuracy double, precision double")


def hard_label_log_loss(spark: SparkSession, source_dir: str, as_of: str = AS_OF, out_dir=None
                        ) -> DataFrame:
    """Log loss of the hard predictions of the detail-hit scored set."""
    return metrics.one_value(spark, "log_loss",
                             metrics.hard_label_log_loss(_written_scores(spark, source_dir, as_of, out_dir)))


# --- sampling jobs ---------------------------------------------------------------------------

def _matrix(run: PropensityRun) -> DataFrame:
    return prep.fit_training_matrix(run, "54")


def holdout_split(spark: SparkSession, source_dir: str, as_of: str = AS_OF, seed: int = config.SEED,
                  out_dir=None) -> DataFrame:
    """Training matrix rows flagged ``is_test`` for an exact 20% random holdout."""
    m = _matrix(PropensityRun(spark, source_dir, as_of, out_dir))
    return sampling.holdout_split(m, config.TEST_SHARE, seed).select("member_id", LABEL, "is_test")


def balanced_training_sample(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                             seed: int = config.SEED, out_dir=None) -> DataFrame:
    """Training matrix rows undersampled to equal label counts."""
    m = _matrix(PropensityRun(spark, source_dir, as_of, out_dir))
    return sampling.random_undersample(m, LABEL, seed).select("member_id", LABEL)


def stratified_folds(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                     folds: int = config.CV_FOLDS, seed: int = config.SEED, out_dir=None
                     ) -> DataFrame:
    """Training matrix rows assigned to label-stratified folds."""
    m = _matrix(PropensityRun(spark, source_dir, as_of, out_dir))
    return sampling.stratified_folds(m, folds, LABEL, seed).select("member_id", LABEL, "fold")


def smote_balanced_sample(spark: SparkSession, source_dir: str, as_of: str = AS_OF, k: int = 5,
                          seed: int = config.SEED, out_dir=None) -> DataFrame:
    """Training matrix rows plus synthetic minority rows (SMOTE) up to equal label counts."""
    from propensity.operators.smote import smote_oversample

    run = PropensityRun(spark, source_dir, as_of, out_dir)
    features = config.feature_columns()
    out = smote_oversample(_matrix(run), features, LABEL, k=k, seed=seed)
    return write_and_reload_parquet(out.select("member_id", *features, LABEL, "synthetic"),
                                    run.path("evaluation", "smote_sample"))


# --- coefficient jobs ------------------------------------------------------------------------

def logistic_coefficients(spark: SparkSession, source_dir: str, as_of: str = AS_OF, c: float = 1.0,
                          out_dir=None) -> DataFrame:
    """L2-penalised logistic weights of the label on the 54 features at ``c``."""
    m = _matrix(PropensityRun(spark, source_dir, as_of, out_dir))
    return logistic.fit_logistic(m, config.feature_columns(), LABEL, c, "l2").coefficients(spark)


def logistic_l1_coefficients(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                             c: float = 1.0, out_dir=None) -> DataFrame:
    """L1-penalised logistic weights of the label on the 54 features at ``c``."""
    m = _matrix(PropensityRun(spark, source_dir, as_of, out_dir))
    return logistic.fit_logistic(m, config.feature_columns(), LABEL, c, "l1").coefficients(spark)


# --- penalty search --------------------------------------------------------------------------

def _validation_scores(folded: DataFrame, features, weights: np.ndarray, cs, folds: int
                       ) -> DataFrame:
    """(c_index, fold, label, score): each row scored by the models that held out its fold."""
    W = np.asarray(weights)
    n_c = len(cs)
    d = len(features)

    def fn(it):
        for pdf in it:
            if not len(pdf):
                continue
            X = np.vstack(pdf["x"].to_numpy())
            fold = pdf["fold"].to_numpy().astype(int)
            y = pdf["y"].to_numpy()
            out_c, out_f, out_y, out_s = [], [], [], []
            for ci in range(n_c):
                Wc = W[ci * folds + fold]
                z = (X * Wc[:, :d]).sum(1) + Wc[:, d]
                out_c.append(np.full(len(pdf), ci))
                out_f.append(fold)
                out_y.append(y)
                out_s.append(0.5 * (1.0 + np.tanh(0.5 * z)))
            yield pd.DataFrame({"c_index": np.concatenate(out_c).astype(np.int32),
                                "fold": np.concatenate(out_f).astype(np.int32),
                                "label": np.concatenate(out_y).astype(np.int32),
                                "score": np.concatenate(out_s)})

    rows = logistic.prepare_rows(folded, features, LABEL, "fold")
    return rows.mapInPandas(fn, "c_index int, fold int, label int, score double")


def fold_metrics(scored: DataFrame, metric: str = "roc_auc") -> DataFrame:
    """Per (c_index, fold): ROC area or average precision of the held-out scores.

    Scores are partitioned by range; running counts run inside each (model, range) and a carry with one
    row per model and range adds the counts of the earlier ones, so no window spans a whole fold.
    """
    from propensity.functions.ordering import _B, add_order_buckets

    model = ["c_index", "fold"]
    counts = (scored.groupBy(*model, "score")
                    .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")))
    asc = metric == "roc_auc"
    b = add_order_buckets(counts, [("score", asc)])
    keys = [*model, _B]
    order = F.col("score").asc() if asc else F.col("score").desc()
    w_carry = Window.partitionBy(*model).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    if asc:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        totals = b.groupBy(*keys).agg(F.sum("neg").alias("_t"))
        carry = totals.select(*keys, F.coalesce(F.sum("_t").over(w_carry), F.lit(0)).alias("_c"))
        below = F.coalesce(F.sum("neg").over(w), F.lit(0))
        per = b.withColumn("_below", below).join(carry, keys, "inner")
        per = per.withColumn("_t", F.col("pos") * (F.col("_c") + F.col("_below") + 0.5 * F.col("neg")))
        agg = per.groupBy(*model).agg(F.sum("_t").alias("_t"), F.sum("pos").alias("p"),
                                      F.sum("neg").alias("n"))
        return agg.select(*model, (F.col("_t") / (F.col("p") * F.col("n"))).alias("metric"))
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    totals = b.groupBy(*keys).agg(F.sum("pos").alias("_tp"), F.sum("neg").alias("_fp"))
    carry = totals.select(*keys, F.coalesce(F.sum("_tp").over(w_carry), F.lit(0)).alias("_ctp"),
                          F.coalesce(F.sum("_fp").over(w_carry), F.lit(0)).alias("_cfp"))
    per = (b.withColumn("_ltp", F.sum("pos").over(w)).withColumn("_lfp", F.sum("neg").over(w))
            .join(carry, keys, "inner")
            .withColumn("_tp", F.col("_ctp") + F.col("_ltp"))
            .withColumn("_fp", F.col("_cfp") + F.col("_lfp")))
    agg = per.groupBy(*model).agg(
        F.sum(F.col("pos") * F.col("_tp") / (F.col("_tp") + F.col("_fp"))).alias("_s"),
        F.sum("pos").alias("p"))
    return agg.select(*model, (F.col("_s") / F.col("p")).alias("metric"))


def rank_quality(label: np.ndarray, score: np.ndarray, metric: str = "roc_auc") -> float:
    """ROC area or average precision of scores; equal scores count as one threshold."""
    order = np.argsort(score if metric == "roc_auc" else -score)
    score, pos = score[order], np.cumsum(label[order], dtype=float)
    last = np.append(np.nonzero(np.diff(score))[0], len(score) - 1)
    upto, rank = pos[last], last + 1.0
    hits = np.diff(upto, prepend=0.0)
    if metric == "roc_auc":
        neg = rank - upto
        misses = np.diff(neg, prepend=0.0)
        return float((hits * (neg - 0.5 * misses)).sum() / (upto[-1] * neg[-1]))
    return float((hits * upto / rank).sum() / upto[-1])


def whole_fold_metrics(folded: DataFrame, features, weights: np.ndarray, cs, folds: int, metric: str = "roc_auc"
                       ) -> DataFrame:
    """What :func:`fold_metrics` gives for the held-out scores, with a task for each fold.

    Only the rows of a fold travel, not their scores under every C.
    """
    by_c = np.asarray(weights).reshape(len(cs), folds, -1)

    def fn(pdf):
        X, y, fold = np.vstack(pdf["x"].to_numpy()), pdf["y"].to_numpy(), int(pdf["fold"].iloc[0])
        found = [rank_quality(y, 0.5 * (1.0 + np.tanh(0.5 * ((X * w[:-1]).sum(1) + w[-1]))), metric)
                 for w in by_c[:, fold]]
        return pd.DataFrame({"c_index": np.arange(len(cs), dtype=np.int32), "fold": np.int32(fold), "metric": found})

    rows = logistic.prepare_rows(folded, features, LABEL, "fold")
    return rows.groupBy("fold").applyInPandas(fn, "c_index int, fold int, metric double")


def penalty_search(train: DataFrame, features, cs=None, folds: int = config.CV_FOLDS,
                   seed: int = config.SEED, metric: str = "roc_auc", penalty: str = "l2"
                   ) -> tuple[DataFrame, float]:
    """Stratified cross-validation of every C; returns (c, mean_metric, chosen) and the best C.

    Ties go to the smallest C.
    """
    cs = list(cs if cs is not None else config.c_grid())
    spark = train.sparkSession
    folded = sampling.stratified_folds(train, folds, LABEL, seed)
    scratch = os.path.join(shared_work_dir(spark), "propensity", "scratch", f"folds-{uuid.uuid4().hex}")
    try:
        folded = write_once(folded, scratch)
        specs = logistic.grid_specs(cs, folds)
        weights = logistic.fit_grid(folded, features, LABEL, "fold", specs, penalty)
        if folded.count() <= folds * MAX_ROWS_PER_FOLD:
            per_fold = whole_fold_metrics(folded, features, weights, cs, folds, metric)
        else:
            per_fold = fold_metrics(_validation_scores(folded, features, weights, cs, folds), metric)
        per_c = (per_fold.groupBy("c_index")
                 .agg(F.avg("metric").alias("mean_metric")).collect())
    finally:
        remove_version(spark, scratch)
    means = {r["c_index"]: r["mean_metric"] for r in per_c}
    best = min(range(len(cs)), key=lambda i: (-(means.get(i) if means.get(i) is not None
                                                 else -np.inf), i))
    rows = [(float(c), float(means[i]) if means.get(i) is not None else None, i == best)
            for i, c in enumerate(cs)]
    table = spark.createDataFrame(rows, "c double, mean_metric double, chosen boolean")
    return table, cs[best]


# --- holdout evaluation and ranking ----------------------------------------------------------

@dataclass
class HoldoutResult:
    """``learned_from`` holds the rows that were not held out, before balancing; ``test_rows`` the scored others."""

    report: DataFrame
    model: logistic.LogisticModel
    search: DataFrame
    learned_from: DataFrame
    test_rows: DataFrame


def holdout_report(run: PropensityRun, matrix: DataFrame, features, sampler: str = "undersample",
                   penalty: str = "l2", cs=None, folds: int = config.CV_FOLDS,
                   seed: int = config.SEED, metric: str = "roc_auc", tag: str = "normal"
                   ) -> HoldoutResult:
    """Split, rebalance the training part, search C, refit, and report test-set quality.

    Writes the scored test rows, the search table and the chosen model's coefficients under
    ``<run>/evaluation/<tag>``.
    """
    split = write_and_reload_parquet(sampling.holdout_split(matrix, config.TEST_SHARE, seed),
                                     run.path("evaluation", tag, "split"))
    train = learned_from = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    if sampler == "undersample":
        train = sampling.random_undersample(train, LABEL, seed)
    elif sampler == "smote":
        from propensity.operators.smote import smote_oversample

        train = smote_oversample(train, features, LABEL, seed=seed).drop("synthetic")
    rows, model, search, row = _fit_and_score(run, train, test, features, penalty, cs, folds, seed, metric, tag)
    row["log_loss"] = metrics.hard_label_log_loss(_scored(rows))
    return HoldoutResult(_write_report(run, row, REPORT_COLUMNS, tag), model, search, learned_from, rows)


def _scored(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(LABEL).alias("label"), F.col("Y_prob").alias("score"))


def _fit_and_score(run: PropensityRun, train: DataFrame, test: DataFrame, features, penalty: str, cs, folds: int,
                   seed: int, metric: str, tag: str):
    """Search C, refit, score the test rows and measure them; writes every step but the report."""
    spark = run.spark
    train = write_and_reload_parquet(train, run.path("evaluation", tag, "train"))
    search, best_c = penalty_search(train, features, cs, folds, seed, metric, penalty)
    search = write_and_reload_parquet(search, run.path("evaluation", tag, "search"))
    model = logistic.fit_logistic(train, features, LABEL, best_c, penalty)
    write_and_reload_parquet(model.coefficients(spark), run.path("evaluation", tag, "coefficients"))
    rows = write_and_reload_csv(test.withColumn("Y_prob", model.probability()),
                                run.path("evaluation", tag, "test_rows"))
    scored = _scored(rows)
    counts = metrics.confusion_counts(scored)
    row = {"c": float(best_c), "train_rows": train.count(), "test_rows": scored.count(),
           "roc_auc": metrics.roc_auc(scored), "pr_auc": metrics.pr_auc(scored),
           **metrics.classification_metrics(counts), **counts}
    return rows, model, search, row


def _write_report(run: PropensityRun, row: dict, columns: str, tag: str) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]
    report = run.spark.createDataFrame([tuple(row[n] for n in names)], columns)
    return write_and_reload_parquet(report, run.path("evaluation", tag, "report"))


_QUALITY = ("roc_auc double, pr_auc double, recall double, accuracy double, precision double, "
            "log_loss double, tn long, fp long, fn long, tp long")
REPORT_COLUMNS = f"c double, train_rows long, test_rows long, {_QUALITY}"
LEAK_FREE_COLUMNS = f"c double, train_rows long, test_members long, test_rows long, {_QUALITY}"


def model_inputs(run: PropensityRun) -> tuple[DataFrame, DataFrame]:
    """The training matrix and its principal components; saves all fitted state."""
    matrix = prep.fit_training_matrix(run, "54")
    fit = prep.fit_projection(run, matrix)
    return matrix, write_and_reload_csv(
        matrix.select("member_id", *fit.component_exprs(), LABEL), run.path(TRAINING, "components"))


def evaluate(run: PropensityRun, mode="normal", sampler="undersample", penalty="l2",
             folds=config.CV_FOLDS, cs=None, seed=config.SEED, metric="roc_auc", inputs=None) -> HoldoutResult:
    """The holdout evaluation on the features or, in mode "pca", on the components of ``inputs``."""
    matrix, components = inputs or model_inputs(run)
    data, features = ((components, config.component_columns()) if mode == "pca"
                      else (matrix, config.feature_columns()))
    tag = "_".join([mode, sampler, penalty, metric])
    return holdout_report(run, data, features, sampler, penalty, cs, folds, seed, metric, tag)


def holdout_evaluation(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                       folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED,
                       out_dir=None) -> DataFrame:
    """Balanced, cross-validated L2 model on 80% of the matrix; test-set quality in one row."""
    return evaluate(PropensityRun(spark, source_dir, as_of, out_dir), folds=folds, cs=cs, seed=seed).report


def holdout_evaluation_pca(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                           folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED,
                           out_dir=None) -> DataFrame:
    """The holdout evaluation trained on the 20 principal components."""
    return evaluate(PropensityRun(spark, source_dir, as_of, out_dir), mode="pca", folds=folds, cs=cs,
                     seed=seed).report


def holdout_evaluation_unbalanced(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                                  folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED,
                                  out_dir=None) -> DataFrame:
    """The holdout evaluation without resampling the training rows."""
    return evaluate(PropensityRun(spark, source_dir, as_of, out_dir), sampler="none", folds=folds, cs=cs,
                     seed=seed).report


def holdout_evaluation_l1(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                          folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED,
                          out_dir=None) -> DataFrame:
    """The holdout evaluation with the L1-penalised model."""
    return evaluate(PropensityRun(spark, source_dir, as_of, out_dir), penalty="l1", folds=folds, cs=cs,
                     seed=seed).report


def holdout_evaluation_smote(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                             folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED,
                             out_dir=None) -> DataFrame:
    """The holdout evaluation with synthetic minority oversampling instead of undersampling."""
    return evaluate(PropensityRun(spark, source_dir, as_of, out_dir), sampler="smote", folds=folds, cs=cs,
                     seed=seed).report


def leak_free_evaluation(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                         folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED,
                         out_dir=None) -> DataFrame:
    """Test quality on members that no encoding, bound or model has seen; log loss of probabilities.

    Members are held out with all their rows before anything is fitted. The state fitted without them
    is kept apart from the state that scoring uses.
    """
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    wide = run.write_wide(TRAINING)
    members = write_and_reload_parquet(
        sampling.holdout_split(wide.select("member_id").distinct(), config.TEST_SHARE, seed),
        run.path("evaluation", "leak_free", "members"))
    held_out = members.where("is_test")
    apart = PropensityRun(spark, source_dir, as_of, run.path("evaluation", "leak_free"))
    train = prep.fit_training_matrix(apart, wide=wide.join(held_out, "member_id", "left_anti"))
    test = prep.apply_scoring_matrix(apart, wide=wide.join(held_out, "member_id", "left_semi"), label=LABEL)
    rows, _, _, row = _fit_and_score(run, sampling.random_undersample(train, LABEL, seed), test,
                                     config.feature_columns(), "l2", cs, folds, seed, "roc_auc", "leak_free")
    row |= {"test_members": held_out.count(), "log_loss": metrics.log_loss(_scored(rows))}
    return _write_report(run, row, LEAK_FREE_COLUMNS, "leak_free")


def _search_only(spark, source_dir, as_of, out_dir, metric, folds, cs, seed):
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    matrix = prep.fit_training_matrix(run, "54")
    train = write_and_reload_parquet(sampling.random_undersample(matrix, LABEL, seed),
                                     run.path("evaluation", f"search_{metric}", "train"))
    features = config.feature_columns()
    search, best_c = penalty_search(train, features, cs, folds, seed, metric, "l2")
    model = logistic.fit_logistic(train, features, LABEL, best_c, "l2")
    write_and_reload_parquet(model.coefficients(spark),
                             run.path("evaluation", f"search_{metric}", "coefficients"))
    return write_and_reload_parquet(search, run.path("evaluation", f"search_{metric}", "search"))


def cross_validated_logistic(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                             folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED,
                             out_dir=None) -> DataFrame:
    """Mean validation ROC area of every C over stratified folds of the balanced sample."""
    return _search_only(spark, source_dir, as_of, out_dir, "roc_auc", folds, cs, seed)


def cv_search_average_precision(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                                folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED,
                                out_dir=None) -> DataFrame:
    """The same search scored by average precision."""
    return _search_only(spark, source_dir, as_of, out_dir, "average_precision", folds, cs, seed)


def rank_by_score(scored: DataFrame, score: str = "y_prob") -> DataFrame:
    """``position`` 1..n by descending score, then ascending member id."""
    return global_row_number(scored, [(score, False), ("member_id", True)], "position").select(
        "member_id", score, "position")


def rank_recent_signups(run: PropensityRun, model: logistic.LogisticModel, mode: str = "normal") -> DataFrame:
    """Recent signups ranked by ``model``, written under the run; features come from the run's saved state."""
    target = prep.apply_scoring_matrix(run, "54")
    if mode == "pca":
        target = prep.pca_project(target, prep.load_projection(run))
    ranked = rank_by_score(target.select("member_id", model.probability().alias("y_prob")))
    return write_and_reload_csv(ranked, run.path(SCORING, f"ranked_{mode}"))


def _rank(run: PropensityRun, mode, folds, cs, seed) -> DataFrame:
    return rank_recent_signups(run, evaluate(run, mode=mode, folds=folds, cs=cs, seed=seed).model, mode)


def recent_signup_ranking(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                          folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED,
                          out_dir=None) -> DataFrame:
    """Recent signups ranked by the probability of applying (54-feature model)."""
    return _rank(PropensityRun(spark, source_dir, as_of, out_dir), "normal", folds, cs, seed)


def recent_signup_ranking_pca(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                              folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED,
                              out_dir=None) -> DataFrame:
    """Recent signups ranked by the model trained on principal components."""
    return _rank(PropensityRun(spark, source_dir, as_of, out_dir), "pca", folds, cs, seed)


def propensity_end_to_end(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                          mode: str = "normal", folds: int = config.CV_FOLDS, cs=None,
                          seed: int = config.SEED, out_dir=None) -> DataFrame:
    """The whole run: extracts, wide tables, matrices and state, components, evaluation, ranking.

    Every output is written under the run folder; a rerun writes new versions.
    """
    return _rank(PropensityRun(spark, source_dir, as_of, out_dir), mode, folds, cs, seed)


def outcome_by_decile(ranked: DataFrame, applications: DataFrame, cutoff: str) -> DataFrame:
    """Per tenth of the ranking, the most probable first: rows, mean probability and applicants
    before and from the midnight of ``cutoff``. Applications without a time count in neither."""
    n, midnight = ranked.count(), timestamp_literal(cutoff)
    applied = applications.groupBy("member_id").agg(
        F.max((F.col("created") < midnight).cast("int")).alias("before"),
        F.max((F.col("created") >= midnight).cast("int")).alias("later"))
    decile = F.ceil(F.col("position") * 10 / F.lit(max(n, 1))).cast("int")
    return (ranked.join(applied, "member_id", "left").groupBy(decile.alias("decile"))
            .agg(F.count("*").alias("rows"), F.avg("y_prob").alias("mean_y_prob"),
                 F.coalesce(F.sum("before"), F.lit(0)).alias("applied_before"),
                 F.coalesce(F.sum("later"), F.lit(0)).alias("applied_later")))


def ranking_backtest(spark: SparkSession, source_dir: str, cutoff: str = config.BACKTEST_CUTOFF,
                     folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED, out_dir=None) -> DataFrame:
    """Replay the ranking as of a past day and count by decile who applied afterwards.

    The replay sees no application or page view from the cutoff on, and keeps its outputs and state
    apart from those of ordinary runs.
    """
    apart = f"{run_dir(spark, source_dir, cutoff, out_dir)}/backtest-{cutoff}"
    ranked = _rank(PropensityRun(spark, source_dir, cutoff, apart, before=cutoff), "normal", folds, cs, seed)
    return outcome_by_decile(ranked, Sources(spark, source_dir).applications, cutoff)
