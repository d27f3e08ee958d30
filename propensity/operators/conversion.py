"""How fast members convert: the share that has applied by each day after signup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity.functions.time import boundary_diff, midnight_days_before, timestamp_literal
from propensity.operators.cohorts import exclude_members


def days_observed(members: DataFrame, applications: DataFrame, excluded: DataFrame, as_of: str) -> DataFrame:
    """(media_id, day, applied) per unlisted member who signed up before the midnight of ``as_of``.

    ``day`` counts calendar days from signup to the first application, at least 0, or to the last day before
    ``as_of`` for those who have not applied. Applications without a time do not count.
    """
    midnight = timestamp_literal(as_of)
    first = (applications.where(F.col("created") < midnight)
             .groupBy("member_id").agg(F.min("created").alias("_first")))
    signups = members.where(F.col("created") < midnight).select(
        F.col("id").alias("member_id"), F.col("created").alias("_signup"), "media_id")
    end = F.coalesce("_first", midnight_days_before(as_of, 1))
    return exclude_members(signups, excluded).join(first, "member_id", "left").select(
        "media_id", F.greatest(boundary_diff("DAY", "_signup", end), F.lit(0)).cast("int").alias("day"),
        F.col("_first").isNotNull().alias("applied"))


def share_applied(observed: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per channel: one row per day on which someone applied for the first time.

    ``at_risk`` members were watched at least until that day without an application before it. Members are
    counted per channel and day first, so the windows run over days, not over members.
    """
    days = observed.groupBy("media_id", "day").agg(F.count("*").alias("_ended"), F.count_if("applied").alias("applied"))
    channel = Window.partitionBy("media_id").orderBy("day")
    at_risk = F.sum("_ended").over(channel.rowsBetween(0, Window.unboundedFollowing))
    steps = days.withColumn("at_risk", at_risk).where(F.col("applied") > 0)
    still_without = F.product(1 - F.col("applied") / F.col("at_risk")).over(
        channel.rowsBetween(Window.unboundedPreceding, 0))
    return steps.select("media_id", "day", "at_risk", "applied", (1 - still_without).alias("share_applied"))
