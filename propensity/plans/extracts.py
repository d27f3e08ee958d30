"""Extract jobs: cohorts, labels, early page views, engagement and profile tables.

Each job takes ``(spark, source_dir)`` plus the run date ``as_of`` and returns a DataFrame. Jobs
that hand a table to a later stage write it under the run's output folder as header CSV and
return it read back with its declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity import config
from propensity.operators import cohorts, engagement, profile
from propensity.plans.run import SCORING, TRAINING, PropensityRun
from propensity.sources import Sources

AS_OF = config.DEFAULT_AS_OF


def training_cohort(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Channel-8 members old enough to judge conversion."""
    return PropensityRun(spark, source_dir, as_of).training_cohort()


def scoring_cohort(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recent channel-8 signups, 3 to 90 days old, not excluded."""
    return PropensityRun(spark, source_dir, as_of).scoring_cohort()


def training_labels(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Training cohort labelled by whether each member ever applied, after exclusions."""
    return PropensityRun(spark, source_dir, as_of).training_labels()


def dropped_early_converters(spark: SparkSession, source_dir: str, as_of: str = AS_OF
                             ) -> DataFrame:
    """Listed training members removed because every application came within 90 days."""
    r = PropensityRun(spark, source_dir, as_of)
    return cohorts.dropped_early_converters(r.training_cohort(), r.src.applications,
                                            r.src.excluded_members)


def labels_within_90_days(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                          horizon_days: int = 90) -> DataFrame:
    """Unlisted training members labelled by whether they applied within ``horizon_days`` of signup."""
    r = PropensityRun(spark, source_dir, as_of)
    return cohorts.labels_within(r.training_cohort(), r.src.applications, r.src.excluded_members, horizon_days)


def cohort_early_hits(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct early page views with scroll depth of the labelled training members."""
    return PropensityRun(spark, source_dir, as_of).early_hits(TRAINING)


def hit_gaps(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Early page views with the seconds since the previous one anywhere in the cohort."""
    return PropensityRun(spark, source_dir, as_of).hit_gaps(TRAINING)


def post_signup_engagement(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Training engagement without the page views from before the hour of signup."""
    return PropensityRun(spark, source_dir, as_of).engagement(TRAINING, min_hours=0)


def member_scroll_profile(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Median and maximum scroll depth of each training member's early page views by category."""
    return engagement.scroll_profile(PropensityRun(spark, source_dir, as_of).early_hits(TRAINING))


def page_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page view with its model page category."""
    return engagement.classify_page_views(
        Sources(spark, source_dir).table("access_logs", ["access_id", "page_type", "url"]))


def device_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page view with its device class."""
    return profile.classify_devices(
        Sources(spark, source_dir).table("access_logs", ["access_id", "user_agent", "os"]))


def mail_domain_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every member state row with its mail provider family."""
    return profile.classify_mail_domains(Sources(spark, source_dir).member_states)


def first_landing_pages(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Landing pages of the first sessions linked to each labelled training member."""
    r = PropensityRun(spark, source_dir, as_of)
    return profile.first_landing_pages(r.training_labels(), r.src.users, r.src.sessions)


def first_visit_device(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Greatest first-visit device of each labelled training member."""
    r = PropensityRun(spark, source_dir, as_of)
    return profile.first_visit_device(
        r.training_labels(),
        r.src.table("access_logs", ["media_user_id", "visit_num", "user_agent", "os"]))


def first_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's location rows with the lowest row id."""
    return profile.first_location(Sources(spark, source_dir).member_locations)


def primary_occupation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupation rows ranked first."""
    return profile.primary_occupation(Sources(spark, source_dir).member_occupations)


def signup_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age at signup by calendar year and its five-year bucket."""
    return profile.signup_ages(Sources(spark, source_dir).members)


def training_engagement(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Training extract one, written as header CSV."""
    return PropensityRun(spark, source_dir, as_of, out_dir).write_engagement(TRAINING)


def scoring_engagement(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Scoring extract one, written as header CSV."""
    return PropensityRun(spark, source_dir, as_of, out_dir).write_engagement(SCORING)


def training_profile(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Training extract two (label and profile), written as header CSV."""
    return PropensityRun(spark, source_dir, as_of, out_dir).write_profile(TRAINING)


def scoring_profile(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Scoring extract two (profile), written as header CSV."""
    return PropensityRun(spark, source_dir, as_of, out_dir).write_profile(SCORING)


def extract_export_and_reload(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """Write both training extracts as header CSV and return the profile read back typed."""
    r = PropensityRun(spark, source_dir, as_of, out_dir)
    r.write_engagement(TRAINING)
    r.write_profile(TRAINING)
    return r.read_profile(TRAINING)


def engagement_pivot(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Training engagement pivoted to one row per member and 54 measure columns."""
    from propensity.operators.features import pivot_engagement

    r = PropensityRun(spark, source_dir, as_of, out_dir)
    return pivot_engagement(r.write_engagement(TRAINING))


def training_wide(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Pivoted training engagement joined with the labelled profile, written as CSV."""
    return PropensityRun(spark, source_dir, as_of, out_dir).write_wide(TRAINING)


def scoring_wide(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                 out_dir: str | None = None) -> DataFrame:
    """Pivoted scoring engagement joined with the scoring profile, written as CSV."""
    return PropensityRun(spark, source_dir, as_of, out_dir).write_wide(SCORING)
