"""Forecast, CSV files under fixed names and nightly scores."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from propensity.plans import delivery, preprocess
from propensity.plans.run import PropensityRun
from propensity.sources.storage import parquet_scan, put_in_place

T = dt.datetime
SMALL = {"folds": 3, "cs": [1e-2, 1.0, 1e2]}


def test_forecast_counts_a_member_once(spark):
    ranked = spark.createDataFrame([(1, 0.2), (1, 0.4), (2, 0.5), (3, 0.1)], "member_id long, p double")
    cohort = spark.createDataFrame([(1, T(2024, 12, 1)), (2, T(2024, 12, 1, 23)), (3, T(2024, 12, 2)), (4, T(2024, 12, 3))],
                                   "member_id long, created timestamp_ntz")
    applications = spark.createDataFrame([(1, T(2024, 12, 5)), (1, T(2024, 12, 6)), (2, T(2025, 1, 1)), (3, None)],
                                         "member_id long, created timestamp_ntz")
    got = sorted(delivery.forecast_by_signup_date(ranked, cohort, applications, "2025-01-01").collect())
    assert [(str(r[0]), r[1], r[3]) for r in got] == [("2024-12-01", 2, 1), ("2024-12-02", 1, 0)]
    assert [r[2] for r in got] == pytest.approx([0.8, 0.1])
    even = spark.range(1).select(delivery.undo_balancing(delivery.F.lit(0.5), 10, 30)).first()[0]
    assert even == pytest.approx(0.25)


def test_forecast_stays_near_the_applicants(spark, sf001, out_dir):
    rows = delivery.applicant_forecast(spark, sf001, out_dir=out_dir, **SMALL).collect()
    scored = parquet_scan(spark, f"{out_dir}/scoring/matrix_54").select("member_id").distinct().count()
    assert sum(r["members"] for r in rows) == scored
    assert all(0 <= r["expected_applicants"] <= r["members"] and r["applied_so_far"] <= r["members"] for r in rows)
    check = parquet_scan(spark, f"{out_dir}/forecast/check").first()
    assert 0.5 * check["applicants"] < check["expected_applicants"] < 2 * check["applicants"]


def test_folders_move_together_or_not_at_all(spark, tmp_path):
    for name in ("a", "b", "new-a"):
        (tmp_path / name).mkdir()
        (tmp_path / name / name).touch()
    with pytest.raises(Exception):
        put_in_place(spark, {f"{tmp_path}/a": f"{tmp_path}/new-a", f"{tmp_path}/b": f"{tmp_path}/absent"})
    assert sorted(os.listdir(tmp_path)) == ["a", "b", "new-a"]
    assert os.listdir(tmp_path / "a") == ["a"] and os.listdir(tmp_path / "b") == ["b"]
    put_in_place(spark, {f"{tmp_path}/a": f"{tmp_path}/new-a"})
    assert os.listdir(tmp_path / "a") == ["new-a"]


def test_csv_files_keep_their_names_and_every_digit(spark, sf001, out_dir):
    found = {r["output"]: tuple(r)[1:] for r in delivery.csv_delivery(spark, sf001, out_dir=out_dir, **SMALL).collect()}
    assert [c for _, c in found.values()] == [56, 22, 55, 21, 57, 57]
    rows = {name: n for name, (n, _) in found.items()}
    assert rows["preprocess"] == rows["preprocess_pca"] == parquet_scan(spark, f"{out_dir}/training/matrix_54").count()
    assert rows["holdout"] == math.ceil(0.2 * rows["preprocess"])
    assert rows["scored_target"] == rows["preprocess_scoring"] == rows["preprocess_scoring_pca"]
    matrix = parquet_scan(spark, f"{out_dir}/training/matrix_54")
    read = spark.read.schema(matrix.schema).option("header", True).csv(f"{out_dir}/delivery/preprocess.csv")
    assert read.exceptAll(matrix).isEmpty() and matrix.exceptAll(read).isEmpty()
    ranked = spark.read.option("header", True).option("inferSchema", True).csv(f"{out_dir}/delivery/scored_target.csv")
    probabilities = [r["y_prob"] for r in ranked.orderBy("position").select("y_prob").collect()]
    assert probabilities == sorted(probabilities, reverse=True)


def test_nights_score_each_member_once(spark, sf001, out_dir):
    with pytest.raises(preprocess.MissingStateError):
        delivery.score_night(PropensityRun(spark, sf001, "2024-12-30", f"{out_dir}/untrained"))
    days = ("2024-12-30", "2024-12-31")
    scores = delivery.nightly_scoring(spark, sf001, *days, out_dir=out_dir, **SMALL)
    rows = sorted(map(tuple, scores.collect()))
    nights = {}
    for day, member, p in rows:
        nights.setdefault(member, set()).add(day)
        assert 0 <= p <= 1
    assert all(len(on) == 1 for on in nights.values())
    assert {str(day) for day, _, _ in rows} > {days[0]}
    folder = f"{out_dir}/nightly-{days[0]}"
    models = [f for f in os.listdir(folder) if f.startswith("state.")]
    again = delivery.score_night(PropensityRun(spark, sf001, "2024-12-30", folder, before="2024-12-30"))
    assert sorted(map(tuple, again.collect())) == [r for r in rows if str(r[0]) == "2024-12-30"]
    delivery.train_once(PropensityRun(spark, sf001, days[0], folder))
    assert [f for f in os.listdir(folder) if f.startswith("state.")] == models
