"""Jobs that hand scores on: CSV files under fixed names, nightly scores and a forecast of applicants.

Like every job that searches the penalty by cross-validation, they fail if a label has fewer training rows
than there are folds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity import config
from propensity.functions.ordering import global_row_number
from propensity.functions.time import timestamp_literal
from propensity.operators.logistic import LogisticModel
from propensity.plans import modelling
from propensity.plans import preprocess as prep
from propensity.plans.run import SCORING, PropensityRun
from propensity.sources import run_dir
from propensity.sources.storage import latest_versions, new_version, put_in_place, write_and_reload_parquet, write_once

AS_OF = config.DEFAULT_AS_OF
LABEL = config.LABEL


# --- forecast ------------------------------------------------------------------------------------

def undo_balancing(y_prob: Column, applied: int, others: int) -> Column:
    """Probability at the real share of applicants, from a model that saw both labels equally often."""
    return y_prob * applied / (y_prob * applied + (1 - y_prob) * others)


def forecast_by_signup_date(ranked: DataFrame, cohort: DataFrame, applications: DataFrame, as_of: str) -> DataFrame:
    """Ranked members, expected applicants and members who have applied before ``as_of``, by signup date.

    ``ranked`` has ``member_id`` and ``p``; a member with several rows counts once, with the mean.
    """
    members = ranked.groupBy("member_id").agg(F.avg("p").alias("p"))
    applied = (applications.where(F.col("created") < timestamp_literal(as_of))
               .select("member_id", F.lit(True).alias("applied")).distinct())
    return (cohort.join(members, "member_id").join(applied, "member_id", "left")
            .groupBy(F.to_date("created").alias("signup_date"))
            .agg(F.count("*").alias("members"), F.sum("p").alias("expected_applicants"),
                 F.count("applied").alias("applied_so_far")))


def applicant_forecast(spark: SparkSession, source_dir: str, as_of: str = AS_OF, folds: int = config.CV_FOLDS,
                       cs=None, seed: int = config.SEED, out_dir: str | None = None) -> DataFrame:
    """How many of each day's recent signups will ever apply, those who already have included.

    The model learns from as many applicants as others, which inflates its probabilities; the forecast brings
    them back to the real shares. ``forecast/check`` compares the same sum with the applicants among the
    held-out members.
    """
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    result = modelling.evaluate(run, folds=folds, cs=cs, seed=seed)
    counts = dict(map(tuple, result.learned_from.groupBy(LABEL).count().collect()))
    applied, others = counts[1], counts[0]
    held_out = result.test_rows.agg(F.count("*").alias("test_rows"),
                                    F.sum(undo_balancing(F.col("Y_prob"), applied, others)).alias("expected_applicants"),
                                    F.sum(LABEL).alias("applicants"))
    write_and_reload_parquet(held_out, run.path("forecast", "check"))
    ranked = modelling.rank_recent_signups(run, result.model)
    return write_and_reload_parquet(
        forecast_by_signup_date(ranked.select("member_id", undo_balancing(F.col("y_prob"), applied, others).alias("p")),
                                run.cohort(SCORING), run.src.applications, as_of),
        run.path("forecast", "by_signup_date"))


# --- CSV delivery --------------------------------------------------------------------------------

def deliver_csv(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as header CSV to ``<folder>/<name>.csv``, a folder of part files; returns the paths.

    Nothing is replaced before all tables are written.
    """
    finished = {}
    for name, table in tables.items():
        path = f"{folder}/{name}.csv"
        finished[path] = new_version(path)
        table.write.option("header", True).csv(finished[path])
    put_in_place(spark, finished)
    return dict(zip(tables, finished))


def csv_delivery(spark: SparkSession, source_dir: str, as_of: str = AS_OF, folds: int = config.CV_FOLDS,
                 cs=None, seed: int = config.SEED, out_dir: str | None = None,
                 csv_dir: str | None = None) -> DataFrame:
    """Prepare, train and score, and leave matrices, components, test rows and ranking as CSV for other tools.

    The files lie in ``csv_dir``, by default the run's folder ``delivery``, always under the same names. Returns
    the rows and columns that reading each of them back gives.
    """
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    matrix, components = modelling.model_inputs(run)
    result = modelling.evaluate(run, folds=folds, cs=cs, seed=seed, inputs=(matrix, components))
    target = prep.apply_scoring_matrix(run)
    ranked = global_row_number(target.withColumn("y_prob", result.model.probability()),
                               [("y_prob", False), ("member_id", True)], "position")
    paths = deliver_csv(spark, {
        "preprocess": matrix,
        "preprocess_pca": components,
        "preprocess_scoring": target,
        "preprocess_scoring_pca": prep.pca_project(target, prep.load_projection(run)),
        "holdout": result.test_rows.withColumnRenamed("Y_prob", "y_prob"),
        "scored_target": ranked.orderBy("position"),
    }, csv_dir or run.path("delivery"))
    read = {name: spark.read.option("header", True).csv(path) for name, path in paths.items()}
    return spark.createDataFrame([(name, table.count(), len(table.columns)) for name, table in read.items()],
                                 "output string, row_count long, column_count int")


# --- nightly scores ------------------------------------------------------------------------------

def train_once(run: PropensityRun, folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED) -> None:
    """Train the holdout evaluation's model and save it with its encodings and bounds, unless one is saved."""
    if run.has(f"{run.state('state', 'model')}/model"):
        return
    model = modelling.evaluate(run, folds=folds, cs=cs, seed=seed).model
    write_once(model.coefficients(run.spark), f"{run.state('state', 'bounds')}/model")
    run.publish_state("state", "model")


def score_night(run: PropensityRun) -> DataFrame:
    """Score the recent signups of the run's date that no other night has scored, with the saved model.

    A member without a feature row stays unscored and is tried again on the next night. Repeating a night
    replaces its scores by the same ones.
    """
    state = run.keep_state("state", "model")
    if not run.has(f"{state}/model"):
        raise prep.MissingStateError(f"no saved model under {state}; train one first")
    model = LogisticModel.from_table(run.spark.read.parquet(f"{state}/model"))
    due = run.write_wide(SCORING)
    nights = latest_versions(run.spark, run.path("scores"))
    others = [version for night, version in nights.items() if night != run.as_of]
    if others:
        due = due.join(run.spark.read.parquet(*others).select("member_id"), "member_id", "left_anti")
    matrix = prep.apply_scoring_matrix(run, wide=due, out_name="newly_due")
    return write_and_reload_parquet(
        matrix.select(F.lit(run.as_of).cast("date").alias("scored_on"), "member_id",
                      model.probability().alias("y_prob")), run.path("scores", run.as_of))


def nightly_scoring(spark: SparkSession, source_dir: str, first_day: str = "2024-12-26", last_day: str = AS_OF,
                    folds: int = config.CV_FOLDS, cs=None, seed: int = config.SEED,
                    out_dir: str | None = None) -> DataFrame:
    """Train on the first day, then score every night the signups that have newly become due.

    Each night sees only applications and page views from before its midnight. The schedule keeps its model
    and scores in a folder of its own, so it can go on where it stopped.
    """
    folder = f"{run_dir(spark, source_dir, first_day, out_dir)}/nightly-{first_day}"
    first, last = dt.date.fromisoformat(str(first_day)), dt.date.fromisoformat(str(last_day))
    days = [str(first + dt.timedelta(days=n)) for n in range((last - first).days + 1)]
    nights = [PropensityRun(spark, source_dir, day, folder, before=day) for day in days]
    train_once(nights[0], folds, cs, seed)
    for night in nights:
        score_night(night)
    scores = latest_versions(spark, nights[0].path("scores"))
    return spark.read.parquet(*[scores[day] for day in days])
