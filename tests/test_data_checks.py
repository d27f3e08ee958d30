"""Lost links and time to application: hand-worked rows, and the whole jobs against their statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from propensity.operators import conversion, links
from propensity.plans import monitoring
from propensity.sources.storage import parquet_scan

T = dt.datetime


def test_rows_without_partner(spark):
    source = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e"), (3, "e")], "k long, note string")
    target = spark.createDataFrame([(2,), (2,), (None,)], "id long")
    missing = links.rows_without_partner(source, "k", target, "id")
    assert sorted(map(tuple, missing.collect())) == [(1, "a"), (1, "b"), (3, "e"), (3, "e")]
    assert [tuple(r) for r in links.link_counts(source, missing, "k").collect()] == [(6, 1, 4, 2)]
    none = links.rows_without_partner(source.limit(0), "k", target, "id")
    assert [tuple(r) for r in links.link_counts(source.limit(0), none, "k").collect()] == [(0, 0, 0, 0)]
    assert links.rows_without_partner(source, "k", target.limit(0), "id").count() == 5


def test_links_between_the_same_tables_share_one_pass(spark, out_dir):
    rows = {"visits": "id long, user long", "users": "id long, visit long"}
    data = {"visits": [(1, 7), (1, 7), (2, None), (None, 9), (3, 1)], "users": [(7, 1), (8, 4), (None, None), (1, 4)]}
    for name, schema in rows.items():
        spark.createDataFrame(data[name], schema).write.parquet(f"{out_dir}/{name}")
    tables = {name: spark.read.parquet(f"{out_dir}/{name}") for name in rows}
    both = [("visits", "user", "users", "id"), ("users", "visit", "visits", "id"), ("visits", "id", "users", "visit")]
    lost = links.values_without_partner(tables, both)
    assert [sorted(r[0] for r in values.collect()) for values in lost] == [[9], [4], [2, 3]]
    assert [values.columns for values in lost] == [["user"], ["visit"], ["id"]]
    assert links.source_counts(tables, both) == {("visits", "user"): (5, 1), ("visits", "id"): (5, 1), ("users", "visit"): (4, 1)}


def test_share_applied_by_day(spark):
    signups = [(1, 20, 8), (2, 20, 8), (3, 30, 8), (4, 26, 8), (5, 20, 8), (6, 25, None), (7, 20, 8)]
    members = spark.createDataFrame([(i, T(2024, 12, d, 23), m) for i, d, m in signups],
                                    "id long, created timestamp_ntz, media_id int")
    # Member 1 applied before signup, 2 on the second day, 5 and 7 are listed or from the last midnight on.
    applications = spark.createDataFrame(
        [(1, T(2024, 12, 1)), (2, T(2024, 12, 22)), (2, T(2024, 12, 25)), (3, T(2025, 1, 1)), (4, None),
         (5, T(2024, 12, 20)), (6, T(2024, 12, 25, 23, 30))], "member_id long, created timestamp_ntz")
    excluded = spark.createDataFrame([(5,), (5,), (7,)], "member_id long")
    observed = conversion.days_observed(members, applications, excluded, "2025-01-01")
    got = {tuple(r)[:4]: r["share_applied"] for r in conversion.share_applied(observed).collect()}
    assert got == {(8, 0, 4, 1): pytest.approx(0.25), (8, 2, 2, 1): pytest.approx(0.625), (None, 0, 1, 1): 1.0}


def test_time_to_application_job(spark, sf001, duck001):
    assert_same(monitoring.time_to_application(spark, sf001), duck001, monitoring.TIME_TO_APPLICATION_SQL)


def test_lost_links_job_sets_the_rows_aside(spark, sf001, duck001, out_dir):
    for _ in range(2):
        found = monitoring.lost_links(spark, sf001, out_dir=out_dir)
        assert_same(found, duck001, monitoring.LOST_LINKS_SQL)
    for r in found.collect():
        aside = parquet_scan(spark, f"{out_dir}/monitoring/lost_links/{r['source']}-{r['target']}")
        assert aside.count() == r["missing_rows"]


def test_source_rows_stay_in_place_when_links_are_checked(spark):
    source = spark.range(2000).select((F.col("id") % 50).alias("k"), F.col("id").alias("other"))
    missing = links.rows_without_partner(source, "k", spark.range(1, 50), "id")
    assert missing.count() == 40
    plan = missing._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
