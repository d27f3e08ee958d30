"""Evaluation of a scored set: ROC and precision-recall curves, areas and threshold metrics.

Every function takes a DataFrame with a 0/1 label column and a numeric score column. Curves are
built from one row per distinct score (a grouped aggregation), and the running counts over the
descending score order come from the bucketed prefix sums of :mod:`propensity.functions.ordering`,
so no step needs a single-partition window over the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity import config
from propensity.functions.ordering import global_next, global_prefix_sums, global_row_number


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score with its positive and negative counts."""
    y = F.col(label).cast("long")
    return (scored.groupBy(F.col(score).cast("double").alias("score"))
                  .agg(F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg")))


def _totals(counts: DataFrame):
    row = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    p, n = int(row["p"] or 0), int(row["n"] or 0)
    if p == 0 or n == 0:
        raise ValueError("the scored set needs both labels")
    return p, n


def cumulative_counts(scored: DataFrame, label: str = "label", score: str = "score"):
    """Distinct scores in descending order with tp/fp = rows of each label scoring at least it."""
    counts = score_counts(scored, label, score)
    p, n = _totals(counts)
    cum = global_prefix_sums(counts, [("score", False)], ["pos", "neg"])
    cum = cum.withColumnRenamed("pos_cum", "tp").withColumnRenamed("neg_cum", "fp")
    return cum, p, n


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score",
              drop_intermediate: bool = True) -> DataFrame:
    """(point, fpr, tpr, threshold) from (0, 0) through every kept distinct score.

    With ``drop_intermediate`` a point is kept when it is first, last, or the second difference of
    fp or tp at it is non-zero, which reduces to a change in the per-score counts at the next score.
    """
    cum, p, n = cumulative_counts(scored, label, score)
    order = [("score", False)]
    if drop_intermediate:
        top = cum.agg(F.max("score")).first()[0]
        nxt = global_next(cum, order, ["pos", "neg"])
        keep = ((F.col("score") == F.lit(top)) | F.col("next_pos").isNull()
                | (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg")))
        cum = nxt.where(keep).drop("next_pos", "next_neg")
    points = global_row_number(cum, order, "point")
    body = points.select(F.col("point").cast("int").alias("point"),
                         (F.col("fp") / F.lit(float(n))).alias("fpr"),
                         (F.col("tp") / F.lit(float(p))).alias("tpr"),
                         F.col("score").alias("threshold"))
    origin = scored.sparkSession.createDataFrame(
        [(0, 0.0, 0.0, None)], "point int, fpr double, tpr double, threshold double")
    return origin.unionByName(body)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> float:
    """Trapezoid area under the ROC curve (ties count one half)."""
    counts = score_counts(scored, label, score)
    p, n = _totals(counts)
    cum = global_prefix_sums(counts, [("score", False)], ["pos"])
    area = cum.agg(F.sum(F.col("neg") * (F.lit(2.0) * F.col("pos_cum") - F.col("pos")))).first()[0]
    return float(area) / (2.0 * p * n)


def roc_auc_binned(scored: DataFrame, label: str = "label", score: str = "score",
                   bins: int = 1000, rel_err: float = 1e-4) -> float:
    """Approximate ROC area from at most ``2 * bins`` score bins.

    Cut points come from ``approxQuantile``; each bin is summarised by its label counts in one
    aggregation, and only the bin table reaches the driver. Pairs falling in the same bin count
    one half, so the error is bounded by the share of pairs sharing a bin.
    """
    s = F.col(score).cast("double")
    probs = [i / bins for i in range(1, bins)]
    cuts = sorted({c for c in scored.select(s.alias("_s")).approxQuantile("_s", probs, rel_err)
                   if c is not None})
    arr = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else None
    below = F.size(F.filter(arr, lambda x: x < s)) if cuts else F.lit(0)
    is_cut = F.when(s.isin(*[F.lit(float(c)) for c in cuts]), 1).otherwise(0) if cuts else F.lit(0)
    y = F.col(label).cast("long")
    table = (scored.select((below * 2 + is_cut).alias("bin"), y.alias("y"))
                   .groupBy("bin").agg(F.sum("y").alias("pos"), F.sum(F.lit(1) - F.col("y")).alias("neg"))
                   .orderBy("bin").collect())
    p = sum(r["pos"] for r in table)
    n = sum(r["neg"] for r in table)
    if p == 0 or n == 0:
        raise ValueError("the scored set needs both labels")
    area, neg_below = 0.0, 0
    for r in table:
        area += r["pos"] * (neg_below + 0.5 * r["neg"])
        neg_below += r["neg"]
    return area / (p * n)


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(point, recall, precision, threshold): (0, 1) first, then every distinct score descending."""
    cum, p, n = cumulative_counts(scored, label, score)
    points = global_row_number(cum, [("score", False)], "point")
    body = points.select(F.col("point").cast("int").alias("point"),
                         (F.col("tp") / F.lit(float(p))).alias("recall"),
                         (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                         F.col("score").alias("threshold"))
    origin = scored.sparkSession.createDataFrame(
        [(0, 0.0, 1.0, None)], "point int, recall double, precision double, threshold double")
    return origin.unionByName(body)


def _pr_terms(scored, label, score):
    cum, p, n = cumulative_counts(scored, label, score)
    prev_tp = F.col("tp") - F.col("pos")
    prev_fp = F.col("fp") - F.col("neg")
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_prec = F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(prev_tp / (prev_tp + prev_fp))
    return cum, p, prec, prev_prec


def pr_auc(scored: DataFrame, label: str = "label", score: str = "score") -> float:
    """Trapezoid area under the precision-recall points, starting at recall 0, precision 1."""
    cum, p, prec, prev_prec = _pr_terms(scored, label, score)
    area = cum.agg(F.sum(F.col("pos") / F.lit(float(p)) * (prec + prev_prec) / 2.0)).first()[0]
    return float(area)


def average_precision(scored: DataFrame, label: str = "label", score: str = "score") -> float:
    """Sum over distinct scores of the recall step times the precision at that score."""
    cum, p, prec, _ = _pr_terms(scored, label, score)
    return float(cum.agg(F.sum(F.col("pos") / F.lit(float(p)) * prec)).first()[0])


def confusion_counts(scored: DataFrame, label: str = "label", score: str = "score",
                     threshold: float = config.DECISION_THRESHOLD) -> dict:
    """tn, fp, fn, tp at ``score > threshold`` from one aggregation."""
    y = F.col(label).cast("int")
    pred = (F.col(score) > F.lit(threshold))
    row = scored.agg(
        F.count_if((y == 0) & ~pred).alias("tn"), F.count_if((y == 0) & pred).alias("fp"),
        F.count_if((y == 1) & ~pred).alias("fn"), F.count_if((y == 1) & pred).alias("tp")).first()
    return {k: int(row[k] or 0) for k in ("tn", "fp", "fn", "tp")}


def confusion_matrix(scored: DataFrame, label: str = "label", score: str = "score",
                     threshold: float = config.DECISION_THRESHOLD) -> DataFrame:
    """(actual, predicted, rows) for all four cells, empty cells as 0."""
    c = confusion_counts(scored, label, score, threshold)
    rows = [(0, 0, c["tn"]), (0, 1, c["fp"]), (1, 0, c["fn"]), (1, 1, c["tp"])]
    return scored.sparkSession.createDataFrame(rows, "actual int, predicted int, rows long")


def _ratio(a, b):
    return a / b if b else 0.0


def classification_metrics(counts: dict) -> dict:
    """Recall, accuracy and precision of the positive label; a zero denominator gives 0.0."""
    tn, fp, fn, tp = counts["tn"], counts["fp"], counts["fn"], counts["tp"]
    return {"recall": _ratio(tp, tp + fn), "accuracy": _ratio(tp + tn, tn + fp + fn + tp),
            "precision": _ratio(tp, tp + fp)}


def hard_label_log_loss(scored: DataFrame, label: str = "label", score: str = "score",
                        threshold: float = config.DECISION_THRESHOLD,
                        eps: float = config.LOG_LOSS_EPS) -> float:
    """Mean cross-entropy of the hard 0/1 predictions, clipped to [eps, 1 - eps]."""
    y = F.col(label).cast("double")
    p = F.when(F.col(score) > F.lit(threshold), F.lit(1.0 - eps)).otherwise(F.lit(eps))
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return float(scored.agg(F.avg(loss)).first()[0])


def log_loss(scored: DataFrame, label: str = "label", score: str = "score",
             eps: float = config.LOG_LOSS_EPS) -> float:
    """Mean cross-entropy of the predicted probabilities, clipped to [eps, 1 - eps]."""
    y = F.col(label).cast("double")
    p = F.greatest(F.least(F.col(score), F.lit(1.0 - eps)), F.lit(eps))
    return float(scored.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0])


def one_value(spark, name: str, value: float) -> DataFrame:
    return spark.createDataFrame([(float(value),)], T.StructType([T.StructField(name, T.DoubleType())]))
