"""Member profile attributes: landing page, first-visit device, location, occupation, age, mail.

Each attribute is reduced to member grain (or filtered to its defining rows) before the star join,
so the large tables are aggregated with map-side partial aggregation and only small per-member
rows are shuffled into the join. Several matches per member multiply profile rows on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity import config
from propensity.functions.classify import device, mail_domain_type
from propensity.functions.time import age_at_signup, age_bucket

PROFILE_ATTRIBUTES = config.CATEGORY_ATTRIBUTES


def first_landing_pages(cohort: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct landing page categories of the first sessions linked to each cohort member.

    Identities of a member give cross-device ids; any first session of those ids counts.
    """
    members = cohort.select("member_id")
    ids = (users.select(F.col("media_user_id").alias("member_id"), "master_user_id")
                .join(members, "member_id", "left_semi")
                .distinct())
    first = sessions.where(F.col("session_num") == 1).select("master_user_id", "landing_page_type")
    return ids.join(first, "master_user_id", "inner").select(
        "member_id", "landing_page_type").distinct()


def classify_devices(access_logs: DataFrame) -> DataFrame:
    return access_logs.select("access_id", "user_agent", "os",
                              device("user_agent", "os").alias("device"))


def first_visit_device(cohort: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Greatest (binary order) device over a member's first-visit page views, at any time.

    Page views are linked by their logged-in member id; tracking identities are not consulted.
    """
    first_visits = (access_logs.where(F.col("visit_num") == 1)
                    .select(F.col("media_user_id").alias("member_id"),
                            device("user_agent", "os").alias("device")))
    return (first_visits.join(cohort.select("member_id"), "member_id", "left_semi")
                        .groupBy("member_id").agg(F.max("device").alias("os")))


def first_location(locations: DataFrame) -> DataFrame:
    """Each member's location rows with the lowest row id (all of them when ids repeat)."""
    w = Window.partitionBy("member_id").orderBy("id")
    return (locations.withColumn("_rank", F.rank().over(w))
                     .where(F.col("_rank") == 1)
                     .select("member_id", "id", "pref_id"))


def primary_occupation(occupations: DataFrame) -> DataFrame:
    """Occupation rows ranked first; a member with none has no row."""
    return occupations.where(F.col("rank") == 1).select("member_id", "occupation_id")


def classify_mail_domains(member_states: DataFrame) -> DataFrame:
    return member_states.select("member_id", "mail_domain",
                                mail_domain_type("mail_domain").alias("mail_domain_type"))


def signup_ages(members: DataFrame, width: int = config.AGE_BUCKET_YEARS) -> DataFrame:
    age = age_at_signup("created", "birthday")
    return members.select(F.col("id").alias("member_id"), age.alias("age"),
                          age_bucket(age, width).alias("age_bucket"))


def member_profile(cohort: DataFrame, members: DataFrame, users: DataFrame, sessions: DataFrame,
                   access_logs: DataFrame, member_states: DataFrame, locations: DataFrame,
                   occupations: DataFrame, keep=()) -> DataFrame:
    """Star join of the six attributes onto the cohort; ``keep`` carries cohort columns along.

    A missing attribute is NULL; several matches multiply the member's rows, repeats included.
    """
    base = cohort.select("member_id", *keep)
    age = members.select(F.col("id").alias("member_id"), age_at_signup().alias("age"))
    landing = first_landing_pages(cohort, users, sessions)
    os_ = first_visit_device(cohort, access_logs)
    loc = first_location(locations.join(cohort.select("member_id"), "member_id", "left_semi")) \
        .select("member_id", "pref_id")
    occ = primary_occupation(occupations)
    mail = classify_mail_domains(member_states).select("member_id", "mail_domain_type")
    out = (base.join(age, "member_id", "inner")
               .join(landing, "member_id", "left")
               .join(os_, "member_id", "left")
               .join(loc, "member_id", "left")
               .join(occ, "member_id", "left")
               .join(mail, "member_id", "left"))
    return out.select("member_id", *keep, "landing_page_type", "os", "pref_id",
                      "occupation_id", "age", "mail_domain_type")
