"""Drift, unscored signups, alternative labels and windows, and the backtest by decile."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from compare import rows_of_spark
from propensity.functions import ordering
from propensity.operators import cohorts, drift, engagement
from propensity.plans import extracts, modelling, monitoring, preprocess
from propensity.plans.run import SCORING, TRAINING, PropensityRun
from propensity.sources import Sources
from propensity.sources.storage import parquet_scan
from propensity.sources.tables import SOURCE_SCHEMAS, table_path

T = dt.datetime
SMALL_GRID = [1e-2, 1.0, 1e2]


def test_drift_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 20)
    rng = np.random.default_rng(3)
    a = pd.DataFrame({"same": rng.integers(0, 9, 200) / 3, "moved": rng.normal(size=200), "flat": np.ones(200)})
    b = pd.DataFrame({"same": a["same"][::2], "moved": rng.normal(1, 2, 100), "flat": np.ones(100)})
    counts = drift.value_counts(spark.createDataFrame(a), spark.createDataFrame(b), list(a)).persist()
    got = {r["feature"]: r for r in drift.drift(counts, list(a)).collect()}
    assert set(got) == set(a)
    for f in a:
        at = np.union1d(a[f], b[f])
        below = [(x.to_numpy()[:, None] <= at).mean(0) for x in (a[f], b[f])]
        assert got[f]["distance"] == pytest.approx(np.abs(below[0] - below[1]).max())
        assert got[f]["outside_share"] == pytest.approx(((b[f] < a[f].min()) | (b[f] > a[f].max())).mean())
        assert (got[f]["training_mean"], got[f]["scoring_mean"]) == pytest.approx((a[f].mean(), b[f].mean()))
    none = drift.drift(drift.value_counts(spark.createDataFrame(a), spark.createDataFrame(b).limit(0), list(a)), list(a))
    assert {tuple(r)[2:] for r in none.collect()} == {(None, None, None)}


def test_labels_within_horizon(spark):
    d0 = T(2024, 1, 1, 23)
    cohort = spark.createDataFrame([(i, d0) for i in range(1, 7)], "member_id long, created timestamp_ntz")
    apps = spark.createDataFrame(
        [(1, 1, T(2024, 3, 31, 23, 59)), (2, 2, T(2024, 4, 1)), (3, 3, T(2023, 5, 1)), (4, 4, None),
         (5, 5, d0), (6, 1, d0)], "id long, member_id long, created timestamp_ntz")
    excluded = spark.createDataFrame([(5,), (5,)], "member_id long")
    got = {r["member_id"]: r["entry_flg"] for r in cohorts.labels_within(cohort, apps, excluded, 90).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 0, 6: 0}


def test_window_from_signup_and_scroll_profile(spark):
    cohort = spark.createDataFrame([(1, T(2024, 1, 1, 10, 59))], "member_id long, created timestamp_ntz")
    users = spark.createDataFrame([(7, 1)], "user_id long, media_user_id long")
    times = [T(2024, 1, 1, 9, 59, 59), T(2024, 1, 1, 10), T(2024, 1, 4, 10, 59), T(2024, 1, 4, 11)]
    logs = spark.createDataFrame([(i, 7, "detail", "/a", t) for i, t in enumerate(times)],
                                 "access_id long, user_id long, page_type string, url string, hit_time timestamp_ntz")
    scrolls = spark.createDataFrame([(0, 0), (1, 100), (1, 100), (1, 900), (2, 400), (2, None), (3, 7)],
                                    "access_id long, max_py long")
    after = engagement.early_hits(cohort, users, logs, scrolls, min_hours=0)
    assert {r["access_id"] for r in after.collect()} == {1, 2}
    hits = engagement.early_hits(cohort, users, logs, scrolls)
    assert [tuple(r) for r in engagement.scroll_profile(hits).collect()] == [(1, "detail", 250.0, 900)]


def test_gaps_with_most_rows_at_one_instant(spark):
    t0 = T(1970, 1, 1)
    rows = [(1, i, "detail", None, None, t0) for i in range(500)] + [(2, 900, "detail", "/", 1, T(2024, 1, 1))]
    hits = spark.createDataFrame(
        rows, "member_id long, access_id long, page_type string, url string, max_py long, hit_time timestamp_ntz")
    out = engagement.hit_gaps(hits)
    assert out.columns == [*hits.columns, "gap_seconds"]
    got = {r["access_id"]: r["gap_seconds"] for r in out.collect()}
    assert got == {0: None, **dict.fromkeys(range(1, 500), 0), 900: int((T(2024, 1, 1) - t0).total_seconds())}


def test_outcomes_by_decile(spark):
    ranked = spark.createDataFrame([(i % 20, 1 - i / 25, i) for i in range(1, 26)],
                                   "member_id long, y_prob double, position long")
    apps = spark.createDataFrame([(1, T(2024, 9, 30, 23)), (1, T(2024, 10, 1)), (1, T(2024, 12, 1)), (2, None)],
                                 "member_id long, created timestamp_ntz")
    rows = sorted(modelling.outcome_by_decile(ranked, apps, "2024-10-01").collect())
    assert [r["rows"] for r in rows] == [2, 3] * 5
    assert [(r["decile"], r["applied_before"], r["applied_later"]) for r in rows if r["applied_later"]] == [
        (1, 1, 1), (9, 1, 1)]
    assert all(r["applied_before"] == 0 for r in rows if r["decile"] not in (1, 9))


def test_unscored_and_scored_members_are_the_cohort(spark, sf001, out_dir):
    lost = monitoring.unscored_recent_signups(spark, sf001, out_dir=out_dir).collect()
    scored = {r[0] for r in preprocess.scoring_feature_matrix(spark, sf001, out_dir=out_dir).select("member_id").collect()}
    cohort = {r[0] for r in extracts.scoring_cohort(spark, sf001).select("member_id").collect()}
    ids = [r["member_id"] for r in lost]
    assert len(set(ids)) == len(ids) and set(ids) | scored == cohort and not set(ids) & scored
    active = {r[0] for r in extracts.scoring_engagement(spark, sf001, out_dir=out_dir).select("member_id").collect()}
    for r in lost:
        assert (r["reason"] == "no_hits") == (r["member_id"] not in active)
        assert bool(r["unseen"]) == (r["reason"] == "unseen_category")


def test_drift_job_covers_all_features(spark, sf001, out_dir):
    rows = monitoring.feature_drift(spark, sf001, out_dir=out_dir).collect()
    assert len(rows) == 54
    assert all(0 <= r["distance"] <= 1 and 0 <= r["outside_share"] <= 1 for r in rows)
    assert all(r["outside_share"] == 0 for r in rows if r["feature"].endswith("_encode"))


def test_both_stages_share_one_pass_over_the_sources(spark, out_dir):
    # Member 3 is in both cohorts, 4 signed up twice, 5 has no page views.
    old, edge, new = T(2024, 1, 1), T(2024, 10, 3), T(2024, 12, 1, 10, 30)
    rows = {
        "members": [(1, old, 8, None), (2, new, 8, dt.date(1990, 5, 1)), (3, edge, 8, None), (4, old, 8, None),
                    (4, new, 8, None), (5, new, 8, None)],
        "applications": [(1, 1, new)], "excluded_members": [(9,)],
        "users": [(10, 100, 1), (11, 100, 1), (20, 200, 2), (30, 300, 3), (40, 400, 4), (50, None, None)],
        "access_logs": [(i, u, u // 10, t, page, url, "iPhone", "iOS", 1) for i, (u, t, page, url) in enumerate([
            (10, old, "detail", "/a"), (11, old, None, None), (20, new, "mypage", "/scout"), (20, None, "detail", "/a"),
            (30, edge, "detail", ""), (40, old, "login", "/"), (40, new, "login", "/"), (50, old, "detail", "/a")])] * 2,
        "event_scroll_summaries": [(i, d) for i in range(8) for d in (i * 100, None)],
        "sessions": [(100, 1, "top"), (100, 1, "detail"), (200, 1, None)],
        "member_states": [(1, "gmail.com"), (2, None), (2, None)], "member_locations": [(1, 2, 13), (1, 2, 14)],
        "member_occupations": [(1, 5, 1), (1, 6, None), (3, None, 1)],
    }
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(table_path(f"{out_dir}/source", name))
    apart, shared = (PropensityRun(spark, f"{out_dir}/source", out_dir=f"{out_dir}/{x}") for x in ("apart", "shared"))
    shared.prepare_both_stages()
    for stage in (TRAINING, SCORING):
        for part in ("engagement", "profile"):
            want, got = (getattr(run, part)(stage) for run in (apart, shared))
            assert got.columns == want.columns and rows_of_spark(got) == rows_of_spark(want) != {}
            assert not [f for f in got.inputFiles() if "/source/" in f]


def test_drift_job_finds_early_page_views_once(spark, sf001, out_dir, monkeypatch):
    found, early_hits = [], engagement.early_hits
    monkeypatch.setattr(engagement, "early_hits", lambda *a, **kw: found.append(1) or early_hits(*a, **kw))
    monitoring.feature_drift(spark, sf001, out_dir=out_dir)
    assert len(found) == 1


def test_full_rank_components_keep_distances(spark, sf001, out_dir):
    pc = np.stack(preprocess.training_components_60(spark, sf001, out_dir=out_dir).toPandas()["pc"])
    assert pc.shape[1] == 60 and np.abs(pc.mean(0)).max() < 1e-9
    spread = pc.var(0)
    assert (np.diff(spread) <= 1e-9).all()
    assert np.abs(np.cov(pc.T) - np.diag(pc.var(0, ddof=1))).max() < 1e-9


def test_leak_free_members_are_on_one_side(spark, sf001, out_dir):
    row = modelling.leak_free_evaluation(spark, sf001, folds=3, cs=SMALL_GRID, out_dir=out_dir).first()
    members = parquet_scan(spark, f"{out_dir}/evaluation/leak_free/members")
    test = parquet_scan(spark, f"{out_dir}/evaluation/leak_free/test_rows")
    assert row["test_rows"] == test.count() == row["tn"] + row["fp"] + row["fn"] + row["tp"]
    assert row["test_members"] == -(-members.count() // 5)
    assert not test.join(members.where("not is_test"), "member_id", "left_semi").count()
    y, p = np.array(test.select("entry_flg", "Y_prob").collect()).T
    assert row["log_loss"] == pytest.approx(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def test_backtest_sees_nothing_from_the_cutoff_on(spark, sf001, out_dir):
    past = Sources(spark, sf001, before="2024-10-01")
    assert past.applications.where("created is null or created >= '2024-10-01'").isEmpty()
    assert past.table("access_logs", ["access_id"]).columns == ["access_id"]
    rows = sorted(modelling.ranking_backtest(spark, sf001, folds=3, cs=SMALL_GRID, out_dir=out_dir).collect())
    assert [r["decile"] for r in rows] == sorted({r["decile"] for r in rows})
    probs = [r["mean_y_prob"] for r in rows]
    assert probs == sorted(probs, reverse=True)
