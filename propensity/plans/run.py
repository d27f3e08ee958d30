"""One run over a snapshot: the cohorts, extracts and wide tables of the training and scoring stages.

``PropensityRun`` builds each derived table lazily from the source folder and knows where its
outputs and fitted state live. Jobs in the sibling modules call it, write what they produce and
read the written tables back, which cuts long lineages and lets a retried stage start from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity import config
from propensity.functions.time import midnight_days_before
from propensity.operators import cohorts, engagement, features, profile
from propensity.sources import Sources, run_dir, write_and_reload_csv, write_and_reload_parquet
from propensity.sources.storage import csv_scan, exists, exists_any, latest_version, new_version, point_to

TRAINING, SCORING = "training", "scoring"

ENGAGEMENT_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()), T.StructField("page_type", T.StringType()),
    T.StructField("hit", T.LongType()), T.StructField("trajectory", T.LongType()),
    T.StructField("stay", T.LongType()),
])
_PROFILE_FIELDS = [
    T.StructField("landing_page_type", T.StringType()), T.StructField("os", T.StringType()),
    T.StructField("pref_id", T.IntegerType()), T.StructField("occupation_id", T.IntegerType()),
    T.StructField("age", T.IntegerType()), T.StructField("mail_domain_type", T.StringType()),
]


def profile_schema(stage: str) -> T.StructType:
    head = [T.StructField("member_id", T.LongType())]
    if stage == TRAINING:
        head.append(T.StructField(config.LABEL, T.IntegerType()))
    return T.StructType(head + _PROFILE_FIELDS)


class PropensityRun:
    """Derived tables of one (snapshot, run date) pair."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: str = config.DEFAULT_AS_OF,
                 out_dir: str | None = None, before: str | None = None):
        self.spark = spark
        self.as_of = str(as_of)
        self.src = Sources(spark, source_dir, before)
        self.source_dir = source_dir
        self._out_dir = out_dir
        self._written: dict = {}

    # -- locations ---------------------------------------------------------------------------
    @property
    def out_dir(self) -> str:
        return run_dir(self.spark, self.source_dir, self.as_of, self._out_dir)

    def path(self, *parts: str) -> str:
        return os.path.join(self.out_dir, *parts)

    def new_state(self, name: str) -> str:
        """Folder for all state that this run fits under ``name``; later steps of the run use it too."""
        self._written[("state", name)] = new_version(self.path(name))
        return self._written[("state", name)]

    def publish_state(self, name: str, last_part: str) -> None:
        """Let later runs that need the state up to ``last_part`` use what this run has saved."""
        point_to(self.spark, self.path(f"{name}-{last_part}"), self._written[("state", name)])

    def state(self, name: str, last_part: str) -> str:
        """The run's own state folder, or the latest one published with ``last_part``."""
        own = self._written.get(("state", name))
        return own or latest_version(self.spark, self.path(f"{name}-{last_part}"))

    def keep_state(self, name: str, last_part: str) -> str:
        """Tie all later steps of this run to the state now published with ``last_part``."""
        self._written[("state", name)] = self.state(name, last_part)
        return self._written[("state", name)]

    def has(self, path: str) -> bool:
        return exists(self.spark, path)

    def has_any(self, path: str) -> bool:
        return exists_any(self.spark, path)

    # -- cohorts -----------------------------------------------------------------------------
    def training_cohort(self) -> DataFrame:
        return cohorts.training_cohort(self.src.table("members", ["id", "created", "media_id"]),
                                       self.as_of)

    def training_labels(self) -> DataFrame:
        return cohorts.conversion_labels(self.training_cohort(), self.src.applications,
                                         self.src.excluded_members)

    def scoring_cohort(self) -> DataFrame:
        return cohorts.scoring_cohort(self.src.table("members", ["id", "created", "media_id"]),
                                      self.src.excluded_members, self.as_of)

    def cohort(self, stage: str) -> DataFrame:
        """The stage's cohort, written once per run and read back by every later step."""
        key = ("cohort", stage)
        if key not in self._written:
            df = self.training_labels() if stage == TRAINING else self.scoring_cohort()
            self._written[key] = write_and_reload_parquet(df, self.path(stage, "cohort"))
        return self._written[key]

    def latest_signup(self, stage: str):
        days = config.MATURITY_DAYS if stage == TRAINING else config.SCORING_MIN_DAYS
        return midnight_days_before(self.as_of, days)

    def prepare_both_stages(self) -> None:
        """Write the early page views and profiles of both cohorts from one pass over the source tables.

        For jobs that need both stages: the extracts of each stage then come from its part of what is written.
        """
        training, scoring = [self.cohort(s).withColumn("stage", F.lit(s)) for s in (TRAINING, SCORING)]
        both = training.unionByName(scoring, allowMissingColumns=True)
        hits = engagement.categorised(self.early_hits(SCORING, cohort=both, keep=("stage",)), ("stage",))
        hits = write_and_reload_parquet(hits, self.path("categorised_hits"), ["stage"])
        profiles = write_and_reload_parquet(self._profile(both, ("stage", config.LABEL)), self.path("profiles"))
        for stage in (TRAINING, SCORING):
            self._written[("hits", stage)] = hits.where(F.col("stage") == stage).drop("stage")
            self._written[("profile", stage)] = profiles.where(F.col("stage") == stage)

    # -- engagement ----------------------------------------------------------------------------
    def early_hits(self, stage: str, cohort: DataFrame | None = None,
                   access_logs: DataFrame | None = None, scrolls: DataFrame | None = None,
                   min_hours: int | None = None, keep=()) -> DataFrame:
        return engagement.early_hits(
            self.cohort(stage) if cohort is None else cohort,
            self.src.table("users", ["user_id", "media_user_id"]),
            self.src.access_logs if access_logs is None else access_logs,
            self.src.event_scroll_summaries if scrolls is None else scrolls,
            latest_signup=self.latest_signup(stage), min_hours=min_hours, keep=keep)

    def hit_gaps(self, stage: str, **kw) -> DataFrame:
        """Gaps over the early page views, which are written first: the gap order reads them
        twice (per-slice windows and the slice carry), and the written table spares recomputing
        the page-view joins."""
        early = write_and_reload_parquet(self.early_hits(stage, **kw),
                                         self.path(stage, "early_hits"))
        return engagement.hit_gaps(early)

    def engagement(self, stage: str, **kw) -> DataFrame:
        """Engagement over the early page views, which are written without the long page columns."""
        if not kw and ("hits", stage) in self._written:
            early = self._written[("hits", stage)]
        else:
            early = write_and_reload_parquet(engagement.categorised(self.early_hits(stage, **kw)),
                                             self.path(stage, "categorised_hits"))
        return engagement.page_engagement(engagement.hit_gaps(early))

    # -- profile -------------------------------------------------------------------------------
    def profile(self, stage: str) -> DataFrame:
        if ("profile", stage) in self._written:
            return self._written[("profile", stage)].select(*[f.name for f in profile_schema(stage).fields])
        return self._profile(self.cohort(stage), (config.LABEL,) if stage == TRAINING else ())

    def _profile(self, cohort: DataFrame, keep) -> DataFrame:
        s = self.src
        return profile.member_profile(
            cohort, s.table("members", ["id", "created", "birthday"]),
            s.table("users", ["master_user_id", "media_user_id"]), s.sessions,
            s.table("access_logs", ["media_user_id", "visit_num", "user_agent", "os"]),
            s.member_states, s.member_locations, s.member_occupations, keep=keep)

    # -- written extracts ------------------------------------------------------------------------
    def write_engagement(self, stage: str) -> DataFrame:
        """Extract one of the stage, written as header CSV and read back with its schema."""
        df = self.engagement(stage).select(*[f.name for f in ENGAGEMENT_SCHEMA.fields])
        return write_and_reload_csv(df, self.path(stage, "engagement"))

    def write_profile(self, stage: str) -> DataFrame:
        """Extract two of the stage, written as header CSV and read back with its schema."""
        schema = profile_schema(stage)
        df = self.profile(stage).select(*[f.name for f in schema.fields])
        return write_and_reload_csv(df, self.path(stage, "profile"))

    def read_engagement(self, stage: str) -> DataFrame:
        return csv_scan(self.spark, self.path(stage, "engagement"), ENGAGEMENT_SCHEMA)

    def read_profile(self, stage: str) -> DataFrame:
        return csv_scan(self.spark, self.path(stage, "profile"), profile_schema(stage))

    def write_wide(self, stage: str, eng: DataFrame | None = None,
                   prof: DataFrame | None = None) -> DataFrame:
        """Pivoted engagement joined with the profile, written flat as header CSV."""
        eng = self.write_engagement(stage) if eng is None else eng
        prof = self.write_profile(stage) if prof is None else prof
        label = config.LABEL if stage == TRAINING else None
        flat = features.merge_features(features.pivot_engagement(eng), prof, label)
        return features.nest_profile(write_and_reload_csv(flat, self.path(stage, "wide")))
