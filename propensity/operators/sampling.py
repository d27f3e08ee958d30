"""Seeded, exact-count sampling: holdout split, undersampling and stratified folds.

Every row gets a 64-bit key: ``xxhash64`` of the seed, the step name and all of the row's columns.
Ranking rows by that key is a uniformly random order that is the same on every run and every
retry, and the bucketed row numbers of :mod:`propensity.functions.ordering` turn it into exact
counts (``ceil(share * n)`` test rows, equal class sizes) without a single-partition window.
Rows that tie on the key are identical, so any order among them gives the same multiset.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity import config
from propensity.functions.ordering import global_row_number

_KEY = "_sample_key"


def with_sample_key(df: DataFrame, seed: int, step: str) -> DataFrame:
    cols = [F.col(c) for c in df.columns]
    return df.withColumn(_KEY, F.xxhash64(F.lit(int(seed)), F.lit(step), *cols))


def _order(df: DataFrame, id_col: str):
    return [(_KEY, True), (id_col, True)] if id_col in df.columns else [(_KEY, True)]


def test_count(n: int, share: float) -> int:
    """``ceil(share * n)`` computed exactly from the decimal share."""
    return math.ceil(Fraction(str(share)) * n)


def holdout_split(df: DataFrame, test_share: float = config.TEST_SHARE, seed: int = config.SEED,
                  id_col: str = "member_id", out_col: str = "is_test") -> DataFrame:
    """Adds ``is_test``: exactly ``ceil(test_share * n)`` rows, each equally likely, unstratified."""
    n = df.count()
    k = test_count(n, test_share)
    keyed = with_sample_key(df, seed, "holdout")
    numbered = global_row_number(keyed, _order(keyed, id_col), "_rn")
    return numbered.withColumn(out_col, F.col("_rn") <= F.lit(k)).drop("_rn", _KEY)


def class_counts(df: DataFrame, label: str = config.LABEL) -> dict:
    return {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def random_undersample(df: DataFrame, label: str = config.LABEL, seed: int = config.SEED,
                       id_col: str = "member_id") -> DataFrame:
    """Every minority-label row plus as many majority rows, drawn without replacement."""
    counts = class_counts(df, label)
    if len(counts) < 2:
        raise ValueError("undersampling needs both labels")
    keep = min(counts.values())
    keyed = with_sample_key(df, seed, "undersample")
    numbered = global_row_number(keyed, _order(keyed, id_col), "_rn", partition_cols=(label,))
    return numbered.where(F.col("_rn") <= F.lit(keep)).drop("_rn", _KEY)


def stratified_folds(df: DataFrame, folds: int = config.CV_FOLDS, label: str = config.LABEL,
                     seed: int = config.SEED, id_col: str = "member_id",
                     out_col: str = "fold") -> DataFrame:
    """Adds ``fold`` in 0..folds-1; within each label, fold sizes differ by at most one."""
    counts = class_counts(df, label)
    if len(counts) < 2 or folds > min(counts.values()):
        raise ValueError(f"{folds} folds need at least that many rows of each label; have {counts}")
    keyed = with_sample_key(df, seed, "folds")
    numbered = global_row_number(keyed, _order(keyed, id_col), "_rn", partition_cols=(label,))
    return numbered.withColumn(out_col, ((F.col("_rn") - 1) % F.lit(folds)).cast("int")).drop(
        "_rn", _KEY)
