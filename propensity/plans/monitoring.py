"""Jobs that watch the data and the scoring: lost links, time to application, feature drift, missing scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity import config
from propensity.operators import conversion, drift, links
from propensity.plans import preprocess as prep
from propensity.plans.run import SCORING, PropensityRun
from propensity.sources.storage import write_and_reload_parquet

AS_OF = config.DEFAULT_AS_OF

TIME_TO_APPLICATION_SQL = """
WITH first AS (
    SELECT member_id, min(created) AS applied_at FROM applications
    WHERE created < TIMESTAMP '2025-01-01' GROUP BY member_id
), observed AS (
    SELECT media_id, applied_at IS NOT NULL AS applied,
           greatest(0, date_diff('day', created::DATE, coalesce(applied_at::DATE, DATE '2024-12-31'))) AS day
    FROM members LEFT JOIN first ON member_id = id
    WHERE created < TIMESTAMP '2025-01-01' AND id NOT IN (SELECT member_id FROM excluded_members WHERE member_id IS NOT NULL)
), steps AS (
    SELECT e.media_id, e.day, e.applied,
           (SELECT count(*) FROM observed o WHERE o.media_id IS NOT DISTINCT FROM e.media_id AND o.day >= e.day) AS at_risk
    FROM (SELECT media_id, day, count(*) AS applied FROM observed WHERE applied GROUP BY ALL) e
)
SELECT media_id, day::INT AS day, at_risk, applied,
       1 - product(1 - applied / at_risk) OVER (PARTITION BY media_id ORDER BY day) AS share_applied
FROM steps
"""

LOST_LINKS_SQL = " UNION ALL ".join(f"""
SELECT '{source}.{column}' AS source, '{target}.{key}' AS target, count(*) AS row_count,
       count(*) - count({column}) AS null_rows,
       count({column}) FILTER (WHERE NOT found) AS missing_rows,
       count(DISTINCT {column}) FILTER (WHERE NOT found) AS missing_values
FROM (SELECT {column}, {column} IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL) AS found FROM {source})
""" for source, column, target, key in links.LINKS)


def feature_drift(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Distance between training members and recent signups for each of the 54 unscaled features."""
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    run.prepare_both_stages()
    features = config.feature_columns()
    training, encodings = prep.encode_training_rows(run)
    counts = drift.value_counts(training, prep.scoring_rows(run, encodings), features)
    return drift.drift(write_and_reload_parquet(counts, run.path("monitoring", "value_counts")), features)


def unscored_recent_signups(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """Recent signups without a scoring row, the step that loses them and their unseen categories.

    ``reason`` is ``no_hits`` without early page views, ``no_measure`` if scroll depth or time is missing
    everywhere, and ``unseen_category`` if every row has a category that training never saw.
    """
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    prep.ensure_state(run)
    engagement = run.write_engagement(SCORING)
    rows = prep.scoring_rows(run, prep.load_state(run)[0], run.write_wide(SCORING, engagement), unseen="null")
    lacks = {a: F.col(f"{a}_encode").isNull() for a in config.CATEGORY_ATTRIBUTES}
    members = rows.groupBy("member_id").agg(
        F.min(F.greatest(*[c.cast("int") for c in lacks.values()])).alias("lost"),
        F.array_compact(F.array(*[F.when(F.max(c), F.lit(a)) for a, c in lacks.items()])).alias("unseen"))
    active = engagement.select("member_id", F.lit(True).alias("active")).distinct()
    reason = (F.when(F.col("active").isNull(), "no_hits").when(F.col("lost").isNull(), "no_measure")
              .otherwise("unseen_category"))
    return (run.cohort(SCORING).join(active, "member_id", "left").join(members, "member_id", "left")
            .where(F.coalesce("lost", F.lit(1)) == 1)
            .select("member_id", "created", reason.alias("reason"),
                    F.coalesce("unseen", F.array().cast("array<string>")).alias("unseen")))


def lost_links(spark: SparkSession, source_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Per link between the source tables: rows, rows without a value and rows without a partner.

    The rows without a partner are set aside, one table per link under ``monitoring/lost_links``, for whoever
    has to mend the source. A rerun replaces them.
    """
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    tables = {name: run.src.table(name) for link in links.LINKS for name in (link[0], link[2])}
    counted, counts = links.source_counts(tables), []
    for (source, column, target, key), lost in zip(links.LINKS, links.values_without_partner(tables), strict=True):
        missing = write_and_reload_parquet(
            links.rows_without_partner(tables[source], column, tables[target], key, lost),
            run.path("monitoring", "lost_links", f"{source}.{column}-{target}.{key}"))
        counts.append(links.link_counts(tables[source], missing, column, counted[source, column]).select(
            F.lit(f"{source}.{column}").alias("source"), F.lit(f"{target}.{key}").alias("target"), "*"))
    return reduce(DataFrame.union, counts)


def time_to_application(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Share of each channel's members that has applied by each day after signup.

    It shows whether a cohort is old enough to be labelled: few first applications should come after the
    maturity period. Members who have not applied yet count for as long as they could be watched.
    """
    src = PropensityRun(spark, source_dir, as_of).src
    return conversion.share_applied(conversion.days_observed(
        src.table("members", ["id", "created", "media_id"]), src.applications, src.excluded_members, as_of))
