"""A micro-batch costs what its own file costs: it lands its rows as they are, without a join or a running total."""

from __future__ import annotations

import datetime as dt

import pytest

from propensity.sources.tables import SOURCE_SCHEMAS
from propensity.streaming.engagement import streaming_scoring_engagement
from propensity.streaming.labels import streaming_conversion_labels

T = dt.datetime
ROWS = {
    "members": [(1, T(2024, 12, 1), 8), (2, T(2020, 1, 1), 8)],
    "excluded_members": [],
    "users": [(7, 70, 1)],
    "access_logs": [(i, i % 2 + 7, None, T(2024, 12, 1, 1, i), "detail") for i in range(6)],
    "event_scroll_summaries": [(i, 10) for i in range(6)],
    "applications": [(i, 2, T(2021, 1, 1)) for i in range(6)],
}


def _landed(spark, path):
    return {(r["batch_id"], r["count"]) for r in spark.read.parquet(path).groupBy("batch_id").count().collect()}


@pytest.mark.parametrize("job, landing, found", [
    (streaming_conversion_labels, "labels/applications", [(2, T(2020, 1, 1), 1)]),
    (streaming_scoring_engagement, "engagement/landing/views", [(1, "detail", 3, 30, 240)]),
])
def test_batches_land_their_own_rows(spark, out_dir, job, landing, found):
    for table, rows in ROWS.items():
        width = len(SOURCE_SCHEMAS[table].fields)
        full = [(*r, *[None] * (width - len(r))) for r in rows]
        for part in (full[:4], full[4:]):
            spark.createDataFrame(part, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(
                f"{out_dir}/{table}.parquet")
    got = [tuple(r) for r in job(spark, out_dir, out_dir=f"{out_dir}/run").collect()]
    assert got == found
    counts = _landed(spark, f"{out_dir}/run/streaming/{landing}")
    assert sum(n for _, n in counts) == 6 and len(counts) == 2
