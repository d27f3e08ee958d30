"""Cohort selection and conversion labels.

The training cohort is old enough for conversion to be judged; the scoring cohort is the recent
signups to rank. Bounds are inclusive midnights derived from the run date ``as_of`` and become
literal predicates that reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity import config
from propensity.functions.time import boundary_diff, midnight_days_before, timestamp_literal


def training_cohort(members: DataFrame, as_of: str, start: str = config.TRAINING_START,
                    maturity_days: int = config.MATURITY_DAYS,
                    media_id: int = config.TARGET_MEDIA_ID) -> DataFrame:
    """Members of the channel who signed up between ``start`` and ``as_of - maturity_days``."""
    return (members
            .where((F.col("media_id") == F.lit(media_id))
                   & F.col("created").between(timestamp_literal(start),
                                              midnight_days_before(as_of, maturity_days)))
            .select(F.col("id").alias("member_id"), "created"))


def exclude_members(cohort: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti join: drops every listed member, however often listed."""
    return cohort.join(excluded.select("member_id"), "member_id", "left_anti")


def scoring_cohort(members: DataFrame, excluded: DataFrame, as_of: str,
                   max_days: int = config.SCORING_MAX_DAYS, min_days: int = config.SCORING_MIN_DAYS,
                   media_id: int = config.TARGET_MEDIA_ID) -> DataFrame:
    """Distinct recent signups of the channel aged ``min_days`` to ``max_days``, unlisted ones only.

    Members who already applied stay in: the ranking is of everyone recent.
    """
    recent = (members
              .where((F.col("media_id") == F.lit(media_id))
                     & F.col("created").between(midnight_days_before(as_of, max_days),
                                                midnight_days_before(as_of, min_days)))
              .select(F.col("id").alias("member_id"), "created")
              .distinct())
    return exclude_members(recent, excluded)


def _application_pairs(cohort: DataFrame, applications: DataFrame, excluded: DataFrame,
                       exclusion_days: int) -> DataFrame:
    """Cohort × applications (left), flagging pairs the exclusion rule removes.

    A pair is removed when the member is listed and the application's calendar date is at most
    ``exclusion_days`` after the signup date (earlier dates included). A NULL application time
    removes nothing.
    """
    listed = excluded.select("member_id").distinct().withColumn("_listed", F.lit(True))
    apps = applications.select(F.col("id").alias("application_id"), "member_id",
                               F.col("created").alias("applied"))
    pairs = (cohort.join(apps, "member_id", "left")
                   .join(listed, "member_id", "left"))
    removed = (F.coalesce(F.col("_listed"), F.lit(False))
               & (boundary_diff("DAY", "created", "applied") <= F.lit(exclusion_days)))
    return pairs.withColumn("_removed", F.coalesce(removed, F.lit(False)))


def conversion_labels(cohort: DataFrame, applications: DataFrame, excluded: DataFrame,
                      exclusion_days: int = config.EXCLUSION_DAYS) -> DataFrame:
    """``entry_flg`` = 1 if the member ever applied, after the exclusion rule.

    A listed member who never applied keeps label 0; a listed member whose every application came
    within ``exclusion_days`` of signup is dropped; any other application gives label 1.
    """
    pairs = _application_pairs(cohort, applications, excluded, exclusion_days)
    kept = ~F.col("_removed")
    return (pairs.groupBy("member_id", "created")
                 .agg(F.max(F.when(kept, F.lit(1))).alias("_survives"),
                      F.max(F.when(kept & F.col("application_id").isNotNull(), F.lit(1))
                            .otherwise(F.lit(0))).cast("int").alias(config.LABEL))
                 .where(F.col("_survives") == 1)
                 .drop("_survives"))


def labels_within(cohort: DataFrame, applications: DataFrame, excluded: DataFrame,
                  horizon_days: int) -> DataFrame:
    """``entry_flg`` = 1 if an unlisted member applied within ``horizon_days`` calendar days of signup.

    Every member gets the same time to apply, so early and late signups compare fairly. Applications
    dated before signup count; those without a time do not.
    """
    in_time = boundary_diff("DAY", "created", "applied") <= F.lit(horizon_days)
    applied = applications.select("member_id", F.col("created").alias("applied"))
    return (exclude_members(cohort, excluded).join(applied, "member_id", "left")
            .groupBy("member_id", "created")
            .agg(F.max(F.coalesce(in_time, F.lit(False)).cast("int")).alias(config.LABEL)))


def dropped_early_converters(cohort: DataFrame, applications: DataFrame, excluded: DataFrame,
                             exclusion_days: int = config.EXCLUSION_DAYS) -> DataFrame:
    """Cohort members the exclusion rule removes, with their number of application rows."""
    pairs = _application_pairs(cohort, applications, excluded, exclusion_days)
    return (pairs.groupBy("member_id", "created")
                 .agg(F.max(F.when(~F.col("_removed"), F.lit(1))).alias("_survives"),
                      F.count("application_id").alias("applications"))
                 .where(F.col("_survives").isNull())
                 .drop("_survives"))
