"""Training labels kept current while applications arrive as a stream.

Each micro-batch only lands its applications, in a folder named by the batch; a replayed batch replaces its
folder. Once a run has caught up, everything landed is joined with the static training cohort (and its
exclusion flag) and counted, once however many files arrived: per cohort member the applications and those
that survive the exclusion rule. The labels are the cohort joined with those counts: a late application can
turn 0 into 1 or, for a listed member, remove or restore the member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity import config
from propensity.functions.time import boundary_diff
from propensity.plans.run import PropensityRun
from propensity.sources.storage import write_and_reload_parquet
from propensity.sources.tables import table_stream

LABEL = config.LABEL


def cohort_with_listing(run: PropensityRun) -> DataFrame:
    listed = run.src.excluded_members.select("member_id").distinct().withColumn("listed", F.lit(True))
    return (run.training_cohort().join(listed, "member_id", "left")
               .select("member_id", "created", F.coalesce("listed", F.lit(False)).alias("listed")))


def application_counts(applications: DataFrame, cohort: DataFrame,
                       exclusion_days: int = config.EXCLUSION_DAYS) -> DataFrame:
    """Per cohort member: applications and applications the exclusion rule keeps."""
    apps = applications.select("member_id", F.col("created").alias("applied"))
    pairs = apps.join(cohort, "member_id", "inner")
    removed = F.coalesce(F.col("listed") & (boundary_diff("DAY", "created", "applied")
                                            <= F.lit(exclusion_days)), F.lit(False))
    return pairs.groupBy("member_id").agg(F.count(F.lit(1)).alias("applications"),
                                          F.count_if(~removed).alias("kept"))


def labels_from_counts(cohort: DataFrame, counts: DataFrame) -> DataFrame:
    """Cohort members that survive the exclusion rule, labelled by a kept application."""
    joined = cohort.join(counts, "member_id", "left")
    survives = (~F.col("listed")) | F.col("applications").isNull() | (F.col("kept") > 0)
    return joined.where(survives).select(
        "member_id", "created",
        F.when(F.coalesce(F.col("kept"), F.lit(0)) > 0, 1).otherwise(0).cast("int").alias(LABEL))


def streaming_conversion_labels(spark: SparkSession, source_dir: str,
                                as_of: str = config.DEFAULT_AS_OF, out_dir: str | None = None,
                                max_files_per_trigger: int = 1) -> DataFrame:
    """Read applications as a stream until caught up, then return the current labels.

    Progress lives in ``<run>/streaming/labels/applications-checkpoint``; a stopped job resumes from it
    without losing or double-counting applications.
    """
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    cohort = cohort_with_listing(run)
    base = run.path("streaming", "labels")

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/applications/batch_id={batch_id}")

    stream = table_stream(spark, source_dir, "applications", max_files_per_trigger).select("member_id", "created")
    query = (stream.writeStream.foreachBatch(land)
             .option("checkpointLocation", f"{base}/applications-checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if run.has_any(f"{base}/applications"):
        landed = spark.read.parquet(f"{base}/applications")
    else:
        landed = run.src.applications.limit(0)
    counts = write_and_reload_parquet(application_counts(landed, cohort), f"{base}/application_counts")
    return labels_from_counts(cohort, counts)
