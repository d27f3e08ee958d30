"""Scoring engagement kept current while page views and scroll summaries arrive as streams.

Both sources are read as file streams in arrival order, which is not time order. Each micro-batch
lands its rows under ``<run>/streaming/engagement/landing/<source>/batch_id=<n>``, overwriting that
batch's folder, so a replayed batch never duplicates rows. Page views are cut down as they land to the
needed columns and the times the cohort can still reach.

Once a run has caught up, it joins everything landed so far with the cohort and computes the engagement
table with the same operators as the batch extract: once per run, however many files arrived. The time-on-page gap
depends on the whole cohort's page views in time order, so a late page view changes the gap of the next
view, possibly another member's; going over all landed (already filtered) rows keeps that order exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity import config
from propensity.functions.time import shift_hours
from propensity.operators import engagement
from propensity.plans.run import ENGAGEMENT_SCHEMA, SCORING, PropensityRun
from propensity.sources.storage import parquet_scan, write_and_reload_parquet
from propensity.sources.tables import table_stream

VIEW_COLUMNS = ["access_id", "user_id", "page_type", "url", "hit_time"]


def _land(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def refresh_engagement(run: PropensityRun, base: str) -> DataFrame:
    """Engagement over every page view and scroll row landed under ``base``, written as its newest result."""
    spark = run.spark
    views_path, scrolls_path, out_path = f"{base}/landing/views", f"{base}/landing/scrolls", f"{base}/result"
    if not (run.has_any(views_path) and run.has_any(scrolls_path)):
        empty = spark.createDataFrame([], ENGAGEMENT_SCHEMA)
        return write_and_reload_parquet(empty, out_path)
    early = write_and_reload_parquet(
        run.early_hits(SCORING, cohort=run.scoring_cohort(), access_logs=parquet_scan(spark, views_path),
                       scrolls=parquet_scan(spark, scrolls_path)), f"{base}/early_hits")
    result = engagement.page_engagement(engagement.hit_gaps(early)).select(
        *[f.name for f in ENGAGEMENT_SCHEMA.fields])
    return write_and_reload_parquet(result, out_path)


def streaming_scoring_engagement(spark: SparkSession, source_dir: str,
                                 as_of: str = config.DEFAULT_AS_OF, out_dir: str | None = None,
                                 max_files_per_trigger: int = 1) -> DataFrame:
    """Stream both sources until caught up and return the scoring engagement.

    Checkpoints under ``<run>/streaming/engagement`` let a stopped job resume without losing or
    double-counting rows; the result equals the batch scoring engagement once all input arrived.
    """
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    base = run.path("streaming", "engagement")
    latest = shift_hours(run.latest_signup(SCORING), config.OBSERVATION_HOURS + 1)

    views = (table_stream(spark, source_dir, "access_logs", max_files_per_trigger)
             .select(*VIEW_COLUMNS)
             .where(F.col("hit_time") < latest))
    scrolls = table_stream(spark, source_dir, "event_scroll_summaries", max_files_per_trigger)

    for stream, name in ((scrolls, "scrolls"), (views, "views")):
        def land(batch: DataFrame, batch_id: int, name=name) -> None:
            _land(batch, f"{base}/landing/{name}", batch_id)

        q = (stream.writeStream.foreachBatch(land)
             .option("checkpointLocation", f"{base}/checkpoint/{name}")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return refresh_engagement(run, base)
