"""Hand-worked cases for the semantics that an obvious translation gets wrong."""

from __future__ import annotations

import datetime as dt


from propensity.functions import classify
from propensity.functions.time import age_at_signup, age_bucket, boundary_diff
from propensity.operators import cohorts, engagement, features

T = dt.datetime


def _members(spark, rows):
    return spark.createDataFrame(rows, "id long, created timestamp_ntz, media_id int, birthday date")


def test_exclusion_rule_and_labels(spark):
    d0 = T(2024, 1, 1)
    members = _members(spark, [(i, d0, 8, None) for i in (1, 2, 3, 4, 5)])
    apps = spark.createDataFrame(
        [(10, 1, d0 + dt.timedelta(days=200)), (11, 3, d0 + dt.timedelta(days=10)),
         (12, 4, d0 + dt.timedelta(days=10)), (13, 4, d0 + dt.timedelta(days=200)),
         (14, 5, None)], "id long, member_id long, created timestamp_ntz")
    excluded = spark.createDataFrame([(2,), (3,), (4,), (4,), (5,)], "member_id long")
    cohort = cohorts.training_cohort(members, "2025-01-01")
    got = {r["member_id"]: r["entry_flg"] for r in
           cohorts.conversion_labels(cohort, apps, excluded).collect()}
    assert got == {1: 1, 2: 0, 4: 1, 5: 1}
    dropped = cohorts.dropped_early_converters(cohort, apps, excluded).collect()
    assert [(r["member_id"], r["applications"]) for r in dropped] == [(3, 1)]
    scoring = cohorts.scoring_cohort(members, excluded, "2024-01-04").collect()
    assert sorted(r["member_id"] for r in scoring) == [1]


def test_cohort_bounds_meet_at_midnight(spark):
    members = _members(spark, [(1, T(2024, 1, 21), 8, None), (2, T(2024, 1, 21, 0, 0, 1), 8, None),
                               (3, T(2024, 1, 21), None, None)])
    train = {r["member_id"] for r in cohorts.training_cohort(members, "2024-04-20").collect()}
    none = spark.createDataFrame([], "member_id long")
    score = {r["member_id"] for r in cohorts.scoring_cohort(members, none, "2024-04-20").collect()}
    assert train == {1} and score == {1, 2}


def test_observation_window_counts_hour_boundaries(spark):
    cohort = spark.createDataFrame([(1, T(2024, 1, 1, 10, 59))], "member_id long, created timestamp_ntz")
    users = spark.createDataFrame([(7, 1)], "user_id long, media_user_id long")
    logs = spark.createDataFrame(
        [(1, 7, "detail", "/a", T(2023, 12, 1)), (2, 7, "detail", "/a", T(2024, 1, 4, 10, 59, 59)),
         (3, 7, "detail", "/a", T(2024, 1, 4, 11)), (4, 7, "detail", "/a", None)],
        "access_id long, user_id long, page_type string, url string, hit_time timestamp_ntz")
    scrolls = spark.createDataFrame([(1, 100), (1, 100), (1, 250), (2, 5), (3, 5), (4, 5)],
                                    "access_id long, max_py long")
    hits = engagement.early_hits(cohort, users, logs, scrolls)
    assert sorted(r["access_id"] for r in hits.collect()) == [1, 1, 2]
    eng = engagement.page_engagement(engagement.hit_gaps(hits)).collect()
    assert [(r["hit"], r["trajectory"]) for r in eng] == [(2, 355)]


def test_gaps_are_cohort_wide_and_tie_broken(spark):
    hits = spark.createDataFrame(
        [(1, 1, "detail", "/", 0, T(2024, 1, 1, 10)), (2, 2, "detail", "/", 0, T(2024, 1, 1, 10, 0, 10)),
         (1, 3, "detail", "/", 0, T(2024, 1, 1, 10, 0, 30)), (1, 4, "detail", "/", 0, T(2024, 1, 3)),
         (2, 5, "detail", "/", 0, T(2024, 1, 3))],
        "member_id long, access_id long, page_type string, url string, max_py long, hit_time timestamp_ntz")
    g = {r["access_id"]: r["gap_seconds"] for r in engagement.hit_gaps(hits).collect()}
    assert g == {1: None, 2: 10, 3: 20, 4: 2 * 86400 - 36030, 5: 0}
    m = {r["access_id"]: r["gap_seconds"] for r in engagement.hit_gaps(hits, scope="member").collect()}
    assert m[1] is None and m[2] is None and m[3] == 30 and m[5] == 2 * 86400 - 36010


def test_classifiers(spark):
    df = spark.createDataFrame(
        [("edit", "/resume/scout"), ("mypage", "/scout/index"), ("edit", None), ("Detail", "/"),
         (None, "/x"), ("detail ", "/")], "page_type string, url string")
    got = [r[0] for r in df.select(classify.page_category()).collect()]
    assert got == ["edit_resume", "mypage_scout", "else", "else", "else", "else"]
    dev = spark.createDataFrame(
        [("Android 9 Mobile", "Linux"), (None, "iPhone"), ("Android 9", "x"), ("UA", "WINDOWS"),
         ("UA", "iphone"), (None, None)], "user_agent string, os string")
    assert [r[0] for r in dev.select(classify.device()).collect()] == [
        "smartphone", "smartphone", "AndroidTablet", "windows", "iphone", None]
    mail = spark.createDataFrame([("GMAIL.example",), (None,), (" gmail.example ",), ("",),
                                  ("i.softbank.example",)], "mail_domain string")
    assert [r[0] for r in mail.select(classify.mail_domain_type()).collect()] == [
        "other", "other", "gmail", "other", "softbank"]


def test_age_and_day_boundaries(spark):
    df = spark.createDataFrame([(T(2024, 1, 1), dt.date(1999, 12, 31)), (T(2024, 1, 1), dt.date(2025, 6, 1))],
                               "created timestamp_ntz, birthday date")
    rows = df.select(age_at_signup().alias("a"), age_bucket(age_at_signup()).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in rows] == [(25, 25), (-1, -5)]
    t = spark.createDataFrame([(T(2024, 1, 1, 10, 59), T(2024, 1, 4, 11, 0))], "a timestamp_ntz, b timestamp_ntz")
    r = t.select(boundary_diff("hour", "a", "b").alias("h"), boundary_diff("day", "a", "b").alias("d")).first()
    assert (r["h"], r["d"]) == (73, 3)


def test_pivot_keeps_every_column_and_drops_all_null_measures(spark):
    eng = spark.createDataFrame([(1, "detail", 2, 10, None), (2, "detail", 1, 5, 30), (2, "login", 1, None, 4)],
                                "member_id long, page_type string, hit long, trajectory long, stay long")
    wide = features.pivot_engagement(eng)
    assert len(wide.columns) == 55
    rows = wide.collect()
    assert [r["member_id"] for r in rows] == [2]
    assert rows[0]["login_stay"] == 4.0 and rows[0]["edit_hope_hit"] is None


def test_minmax_constant_feature_is_zero():
    assert features.minmax_expr("x", 3.0, 3.0)._jc.toString() == "0.0"


def test_engagement_needs_no_urls_after_classification(spark):
    rows = [(1, 10, "edit", "/edit/hope/", 5, 0), (1, 10, "detail", None, 5, 0), (1, 10, None, "/a", 5, 0),
            (2, 10, "detail", "/b", 7, 0), (2, 11, "detail", "/b", None, 90), (1, 9, "login", "/c", 3, 90),
            (1, 9, "detail", "/c", 3, 90), (2, 12, "detail", "/d", 1, 4000)]
    hits = (spark.createDataFrame(rows, "member_id long, access_id long, page_type string, url string, max_py long, s int")
            .selectExpr("* except (s)", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, s) as hit_time"))
    short = engagement.categorised(hits)
    assert not {"page_type", "url"} & set(short.columns)
    expected = engagement.page_engagement(engagement.hit_gaps(hits)).collect()
    assert sorted(engagement.page_engagement(engagement.hit_gaps(short)).collect()) == sorted(expected)
    assert sum(r["stay"] or 0 for r in expected) == 4000
