"""Profile attributes, encodings, scaling and both feature matrices against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from propensity import config
from propensity.operators import features, profile
from propensity.operators.logistic import LogisticModel
from propensity.plans import preprocess
from propensity.plans.run import PropensityRun

LOGS = "media_user_id long, visit_num int, user_agent string, os string"
PROFILE = ("member_id long, entry_flg int, landing_page_type string, os string, pref_id int, "
           "occupation_id int, age int, mail_domain_type string")
ENGAGEMENT = "member_id long, page_type string, hit long, trajectory long, stay long"


@pytest.fixture(scope="module")
def cohort(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "member_id long, entry_flg int")


@pytest.fixture(scope="module")
def tables(spark):
    """Sources of the profile: member 1 has repeated and double rows, member 2 one of each, member 3 none."""
    frame = spark.createDataFrame
    return {
        "members": frame([(i, dt.datetime(2024, 5, 1), dt.date(2000, 12, 31) if i < 3 else None)
                          for i in (1, 2, 3, 4)], "id long, created timestamp_ntz, birthday date"),
        "users": frame([(70, 1), (71, 1), (70, 1), (72, 2), (73, None), (74, 4)],
                       "master_user_id long, media_user_id long"),
        "sessions": frame([(70, 1, "top"), (70, 1, "top"), (71, 1, "detail"), (71, 2, "login"), (72, 1, None),
                           (73, 1, "entry"), (74, 1, "top")],
                          "master_user_id long, session_num int, landing_page_type string"),
        "access_logs": frame([(1, 1, "UA", "Mac OSX"), (1, 1, "UA", "iPhone"), (1, 2, "UA", "windows 10"),
                              (2, 1, None, None), (None, 1, "UA", "iPhone"), (4, 1, "UA", "iPhone")], LOGS),
        "member_states": frame([(1, "gmail.example"), (2, "corp.example"), (4, "gmail.example")],
                               "member_id long, mail_domain string"),
        "locations": frame([(9, 1, 13), (5, 1, 27), (8, 2, None)], "id long, member_id long, pref_id int"),
        "occupations": frame([(1, 5, 1), (1, 6, 2), (2, 7, 2), (2, 8, None)],
                             "member_id long, occupation_id int, rank int"),
    }


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landing_pages_are_those_of_any_first_session(cohort, tables):
    got = profile.first_landing_pages(cohort, tables["users"], tables["sessions"])
    assert _rows(got) == [(1, "detail"), (1, "top"), (2, None)]


def test_device_is_the_greatest_of_the_first_visit(cohort, tables):
    got = profile.first_visit_device(cohort, tables["access_logs"])
    assert _rows(got) == [(1, "smartphone"), (2, None)]


def test_first_location_and_primary_occupation(tables):
    assert _rows(profile.first_location(tables["locations"])) == [(1, 5, 27), (2, 8, None)]
    assert _rows(profile.primary_occupation(tables["occupations"])) == [(1, 5)]


def test_profile_has_a_row_for_every_match(cohort, tables):
    got = profile.member_profile(cohort, tables["members"], tables["users"], tables["sessions"],
                                 tables["access_logs"], tables["member_states"], tables["locations"],
                                 tables["occupations"], keep=("entry_flg",))
    assert _rows(got) == [(1, 1, "detail", "smartphone", 27, 5, 24, "gmail"),
                          (1, 1, "top", "smartphone", 27, 5, 24, "gmail"),
                          (2, 0, None, None, None, None, 24, "other"),
                          (3, 0, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def wide(spark):
    """Three members with page views and four profile rows; member 4 has no page views, 5 no profile."""
    engagement = spark.createDataFrame(
        [(1, "detail", 1, 9, 5), (2, "detail", 3, 99, 5), (3, "detail", 7, 999, 5), (5, "detail", 1, 1, 1)],
        ENGAGEMENT)
    rows = spark.createDataFrame(
        [(1, 1, "top", "windows", 13, 5, 23, "gmail"), (2, 0, "top", None, None, 5, 24, "other"),
         (3, 1, "detail", "windows", 13, None, None, "other"), (3, 1, "top", "windows", 13, None, None, "other"),
         (4, 0, "top", "windows", 13, 5, 23, "gmail")], PROFILE)
    return features.nest_profile(features.merge_features(features.pivot_engagement(engagement), rows))


def test_merge_keeps_members_of_both_sides(wide):
    got = wide.select("member_id", "detail_hit", "login_hit", "entry_flg", "profile.landing_page_type")
    assert _rows(got) == [(1, 1.0, None, 1, "top"), (2, 3.0, None, 0, "top"), (3, 7.0, None, 1, "detail"),
                          (3, 7.0, None, 1, "top")]


def test_prepared_rows_fill_cast_and_take_logs(wide):
    prepared = features.prepare_rows(wide, ["detail_hit", "login_hit", "detail_stay"], ["detail_hit", "login_hit"])
    got = prepared.where("member_id = 2").first()
    assert got["detail_hit"] == pytest.approx(math.log(4)) and got["login_hit"] == 0.0 and got["detail_stay"] == 5.0
    assert [got[f"{a}_category"] for a in config.CATEGORY_ATTRIBUTES] == ["top", "0", "5", "0", "other", "20"]


def test_encodings_are_mean_labels_over_all_rows(wide):
    prepared = features.prepare_rows(wide, [], [])
    got = {(r["feature"], r["category"]): (round(r["encoded"], 9), r["rows"])
           for r in features.target_encoding_fit(prepared).collect()}
    third = round(2 / 3, 9)
    assert got == {("landing_page_type", "top"): (third, 3), ("landing_page_type", "detail"): (1, 1),
                   ("pref_id", "13"): (1, 3), ("pref_id", "0"): (0, 1), ("occupation_id", "5"): (0.5, 2),
                   ("occupation_id", "0"): (1, 2), ("os", "windows"): (1, 3), ("os", "0"): (0, 1),
                   ("mail_domain_type", "gmail"): (1, 1), ("mail_domain_type", "other"): (third, 3),
                   ("age", "20"): (0.5, 2), ("age", "0"): (1, 2)}


def test_encodings_of_unseen_categories(spark, wide):
    encodings = spark.createDataFrame([("os", "windows", 0.75, 3), ("os", "iphone", 0.25, 1)],
                                      "feature string, category string, encoded double, rows long")
    prepared = features.prepare_rows(wide, [], [])

    def encoded(unseen):
        out = features.target_encoding_apply(prepared, encodings, ["os"], unseen)
        return _rows(out.select("member_id", "os_encode"))

    seen = [(1, 0.75), (3, 0.75), (3, 0.75)]
    assert encoded("drop") == seen
    assert encoded("null") == [seen[0], (2, None), *seen[1:]]
    assert encoded("prior") == [seen[0], (2, 0.625), *seen[1:]]


def test_bounds_are_the_extremes(spark):
    df = spark.createDataFrame([(3.0, 1.0), (-1.0, 1.0), (7.0, 1.0)], "a double, b double")
    assert _rows(features.minmax_fit(df, ["a", "b"])) == [("a", -1.0, 7.0), ("b", 1.0, 1.0)]
    assert _rows(df.select(features.minmax_expr("a", -1.0, 7.0))) == [(0.0,), (0.5,), (1.0,)]


def test_matrices_of_training_and_scoring(spark, wide, out_dir):
    run = PropensityRun(spark, out_dir, out_dir=out_dir)
    columns = ["member_id", "detail_hit", "detail_trajectory", "detail_stay", "login_hit", "landing_page_type_encode",
               "occupation_id_encode", "os_encode", "age_encode"]
    training = preprocess.fit_training_matrix(run, wide=wide)
    got = np.array(sorted(_rows(training.select(*columns, "entry_flg"))), dtype=float)
    assert got == pytest.approx(np.array([[1, 0, 0, 0, 0, 0, 0, 1, 0, 1], [2, 0.5, 0.5, 0, 0, 0, 0, 0, 0, 0],
                                          [3, 1, 1, 0, 0, 0, 1, 1, 1, 1], [3, 1, 1, 0, 0, 1, 1, 1, 1, 1]]))
    engagement = spark.createDataFrame([(8, "detail", 1, 9, 5), (9, "detail", 15, 0, 6)], ENGAGEMENT)
    recent = spark.createDataFrame([(8, 0, "top", "iphone", 13, 5, 23, "gmail"),
                                    (9, 0, "detail", "windows", 13, 5, 23, "gmail")], PROFILE)
    target = features.nest_profile(features.merge_features(features.pivot_engagement(engagement), recent, None))
    scoring = preprocess.apply_scoring_matrix(PropensityRun(spark, out_dir, out_dir=out_dir), wide=target)
    got = np.array(_rows(scoring.select(*columns)), dtype=float)
    assert got == pytest.approx(np.array([[9, 1.5, -0.5, 0, 0, 1, 0, 1, 0]]))


def test_model_probability_and_coefficients(spark):
    model = LogisticModel(["a", "b"], np.array([2.0, 0.0]), -1.0, 1.0)
    df = spark.createDataFrame([(0.5, 9.0), (1.0, 9.0)], "a double, b double")
    got = [r[0] for r in df.select(model.probability()).collect()]
    assert got == pytest.approx([0.5, 1 / (1 + math.exp(-1))])
    assert _rows(model.coefficients(spark)) == [("a", 2.0), ("b", 0.0), ("intercept", -1.0)]
