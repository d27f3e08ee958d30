"""Bucketed whole-table order agrees with a brute-force sort, hot values included."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from propensity.functions import ordering


@pytest.fixture()
def small_buckets(monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 7)


def _frame(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    score = rng.integers(0, 40, n).astype(float)
    score[: n // 3] = 5.0  # a third of the rows share one value
    pdf = pd.DataFrame({"id": np.arange(n), "score": score, "v": rng.integers(0, 3, n)})
    return pdf, spark.createDataFrame(pdf).repartition(5)


def test_row_number_matches_sort(spark, small_buckets):
    pdf, df = _frame(spark)
    got = {r["id"]: r["rn"] for r in ordering.global_row_number(
        df, [("score", False), ("id", True)], "rn").collect()}
    want = pdf.sort_values(["score", "id"], ascending=[False, True]).reset_index(drop=True)
    assert all(got[i] == pos + 1 for pos, i in enumerate(want["id"]))


def test_one_value_on_most_rows_is_split(spark, small_buckets):
    """Also where no further column tells the rows apart, and with nulls at the end."""
    df = spark.createDataFrame([(i, None if i > 380 else 5.0 if i > 20 else float(i), 1) for i in range(400)],
                               "id long, score double, one long").repartition(4)
    placed = ordering.add_order_buckets(df, [("score", False)])
    assert placed.groupBy("_bucket").count().agg({"count": "max"}).first()[0] <= 40
    assert "array(" not in placed._jdf.queryExecution().toString()
    got = ordering.global_row_number(df, [("score", False)], "rn").orderBy("rn").collect()
    assert [r["rn"] for r in got] == list(range(1, 401))
    assert [r["score"] for r in got] == [20.0 - i for i in range(15)] + [5.0] * 361 + [4.0, 3.0, 2.0, 1.0, 0.0] + [None] * 19
    sums = ordering.global_prefix_sums(df, [("score", False), ("id", True)], ["one"]).collect()
    assert sorted(r["one_cum"] for r in sums) == list(range(1, 401))


def test_row_number_within_partitions(spark, small_buckets):
    pdf, df = _frame(spark)
    got = ordering.global_row_number(df, [("score", True), ("id", True)], "rn",
                                     partition_cols=("v",)).toPandas()
    for v, part in got.groupby("v"):
        expect = pdf[pdf.v == v].sort_values(["score", "id"])["id"].tolist()
        assert part.sort_values("rn")["id"].tolist() == expect


def test_prefix_sums_and_next(spark, small_buckets):
    pdf, df = _frame(spark)
    counts = df.groupBy("score").count()
    cum = ordering.global_prefix_sums(counts, [("score", False)], ["count"]).toPandas()
    ref = pdf.groupby("score").size().sort_index(ascending=False).cumsum()
    assert dict(zip(cum["score"], cum["count_cum"])) == ref.to_dict()
    nxt = ordering.global_next(counts, [("score", False)], ["count"]).toPandas()
    order = pdf.groupby("score").size().sort_index(ascending=False)
    expect = dict(zip(order.index, list(order.values[1:]) + [None]))
    for s, n in zip(nxt["score"], nxt["next_count"]):
        assert (n is None or pd.isna(n)) if expect[s] is None else n == expect[s]


def test_previous_time_crosses_empty_slices(spark):
    base = dt.datetime(2024, 1, 1, 23, 59, 50)
    times = [base, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3, 5)]
    df = spark.createDataFrame(pd.DataFrame({"t": times, "id": [1, 2, 3, 4]})).selectExpr(
        "cast(t as timestamp_ntz) as t", "id")
    out = ordering.previous_time(df, "t", [("t", True), ("id", True)], "prev").orderBy("id").collect()
    assert out[0]["prev"] is None
    assert out[1]["prev"] == base
    assert out[2]["prev"] == dt.datetime(2024, 1, 3)
    assert out[3]["prev"] == dt.datetime(2024, 1, 3)
