"""Early engagement: page views, scroll depth and time per member and page category.

A cohort member's page views are found through every tracking identity that logged in as the
member, kept up to ``hours`` hour boundaries after signup (no lower bound: browsing before signup
counts) and only when a scroll summary exists. Time on page is the gap to the previous early page
view anywhere in the cohort, the cohort-wide measure the model was designed around.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity import config
from propensity.functions.classify import page_category
from propensity.functions.ordering import checked_broadcast, previous_time
from propensity.functions.time import shift_hours, truncate

HIT_KEYS = ("member_id", "access_id", "page_type", "url", "max_py", "hit_time")
# Total order of early page views: time, then the remaining keys, NULLs first.
HIT_ORDER = [("hit_time", True), ("access_id", True), ("member_id", True), ("max_py", True),
             ("page_type", True), ("url", True)]
# Most tracking identities of a cohort that are sent to every task; more are shuffled with the page views.
MAX_BROADCAST_IDENTITIES = 2_000_000


def cohort_identities(cohort: DataFrame, users: DataFrame, keep=()) -> DataFrame:
    """(member_id, created, user_id) for every tracking identity logged in as a cohort member."""
    ids = users.select("user_id", F.col("media_user_id").alias("member_id"))
    return cohort.select("member_id", "created", *keep).join(ids, "member_id", "inner")


def early_hits(cohort: DataFrame, users: DataFrame, access_logs: DataFrame, scrolls: DataFrame,
               latest_signup=None, hours: int = config.OBSERVATION_HOURS,
               min_hours: int | None = None, keep=()) -> DataFrame:
    """Distinct (member_id, access_id, page_type, url, max_py, hit_time) of early page views.

    ``latest_signup`` (a timestamp Column literal, the cohort's upper signup bound) adds the
    implied predicate ``hit_time < latest_signup + hours + 1h`` on the page-view scan, so a
    time-ordered log skips the row groups no cohort member can reach. ``min_hours`` sets the first
    hour boundary that counts: 0 leaves out browsing before the hour of signup. ``keep`` carries cohort
    columns along.
    """
    hits = access_logs.select("access_id", "user_id", "page_type", "url", "hit_time")
    if latest_signup is not None:
        hits = hits.where(F.col("hit_time") < shift_hours(latest_signup, hours + 1))
    window_end = shift_hours(truncate("hour", "created"), hours + 1)
    identities = checked_broadcast(cohort_identities(cohort, users, keep), MAX_BROADCAST_IDENTITIES)
    joined = (identities
              .join(hits, "user_id", "inner")
              .where(F.col("hit_time") < window_end))
    if min_hours is not None:
        joined = joined.where(F.col("hit_time") >= shift_hours(truncate("hour", "created"), min_hours))
    joined = joined.join(scrolls.select("access_id", "max_py"), "access_id", "inner")
    return joined.select(*HIT_KEYS, *keep).distinct()


def hit_gaps(hits: DataFrame, scope: str = "global", bucket_seconds: int = 3600) -> DataFrame:
    """Adds ``gap_seconds``: whole seconds since the previous early page view.

    ``scope="global"`` orders the whole cohort's page views (the previous view may be another
    member's); ``scope="member"`` restarts the order for each member. NULL for the first view. Takes the
    rows of :func:`categorised` too.
    """
    parts = ("member_id",) if scope == "member" else ()
    order = [*HIT_ORDER[:4], ("place", True)] if "place" in hits.columns else HIT_ORDER
    prev = previous_time(hits, "hit_time", order, "_prev_time", bucket_seconds, parts)
    gap = F.timestamp_diff("SECOND", truncate("second", "_prev_time"), truncate("second", "hit_time"))
    return prev.withColumn("gap_seconds", gap).drop("_prev_time")


def categorised(hits: DataFrame, keep=()) -> DataFrame:
    """Page views with ``category`` and ``place`` instead of page type and URL, which are long.

    ``place`` numbers the views that :data:`HIT_ORDER` tells apart by page type or URL only, in that order.
    Rows that differ in the ``keep`` columns are numbered apart.
    """
    same = Window.partitionBy(*keep, "access_id", "hit_time", "member_id", "max_py")
    order = [F.col(c).asc_nulls_first() for c in ("page_type", "url")]
    return hits.select("member_id", "access_id", "max_py", "hit_time",
                       page_category("page_type", "url").alias("category"),
                       F.row_number().over(same.orderBy(*order)).alias("place"), *keep)


def page_engagement(gaps: DataFrame) -> DataFrame:
    """Per member and page category: distinct views, summed scroll depth and summed gaps.

    A view with two recorded depths counts once in ``hit`` and twice in ``trajectory``.
    """
    if "category" not in gaps.columns:
        gaps = gaps.withColumn("category", page_category("page_type", "url"))
    return (gaps.groupBy("member_id", F.col("category").alias("page_type"))
                .agg(F.count_distinct("access_id").alias("hit"),
                     F.sum("max_py").alias("trajectory"),
                     F.sum("gap_seconds").alias("stay")))


def scroll_profile(hits: DataFrame) -> DataFrame:
    """Per member and page category: exact median and maximum of the recorded scroll depths.

    The median keeps a count per distinct depth, and those are bounded by the length of a page.
    """
    return (hits.groupBy("member_id", page_category("page_type", "url").alias("page_type"))
                .agg(F.median("max_py").alias("median_depth"), F.max("max_py").alias("max_depth")))


def classify_page_views(access_logs: DataFrame) -> DataFrame:
    """Every page view with its model page category."""
    return access_logs.select("access_id", "page_type", "url",
                              page_category("page_type", "url").alias("page_category"))
