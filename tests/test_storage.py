"""Written tables: text survives a CSV export, and no job breaks the result of another."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from propensity.plans import extracts, preprocess
from propensity.plans.run import PropensityRun
from propensity.sources.storage import (csv_scan, csv_sink, exists, latest_version, parquet_scan, point_to,
                                        write_and_reload_parquet)
from propensity.streaming.labels import streaming_conversion_labels


def test_csv_returns_every_text_unchanged(spark, out_dir):
    texts = [None, "", " lead", "trail ", "\t", 'a "quoted", text', "two\nlines", "\\N", "\\", "a\\b", "日本語", "NULL", "#x"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "id long, a string, b string")
    csv_sink(df, f"{out_dir}/table")
    assert sorted(csv_scan(spark, f"{out_dir}/table", df.schema).collect()) == sorted(df.collect())


def test_versions_do_not_replace_each_other(spark, out_dir):
    path = f"{out_dir}/table"
    assert not exists(spark, path)
    first = write_and_reload_parquet(spark.range(3), path)
    write_and_reload_parquet(spark.range(5), path)
    assert first.count() == 3 and parquet_scan(spark, path).count() == 5 and exists(spark, path)


def test_a_later_job_leaves_an_earlier_result_readable(spark, sf001, out_dir):
    gaps = extracts.hit_gaps(spark, sf001)
    extracts.training_engagement(spark, sf001)
    assert gaps.count() > 0


def test_the_fixed_name_leads_to_the_newest_complete_export(spark, out_dir):
    path = f"{out_dir}/table"
    csv_sink(spark.range(3), path)
    earlier = csv_scan(spark, path, spark.range(1).schema)
    csv_sink(spark.range(5), path)
    with open(f"{path}-csv.latest") as pointer:
        folder = os.path.join(out_dir, pointer.read())
    assert spark.read.option("header", True).csv(folder).count() == 5 and earlier.count() == 3
    try:
        csv_sink(spark.range(4).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), path)
    except Exception:
        pass
    assert latest_version(spark, f"{path}-csv") == folder


def test_a_pointer_is_replaced_without_leftovers(spark, out_dir):
    for name in ("a.1", "a.2", "a.3"):
        point_to(spark, f"{out_dir}/a", f"{out_dir}/{name}")
        assert latest_version(spark, f"{out_dir}/a") == f"{out_dir}/{name}"
    assert os.listdir(out_dir) == ["a.latest"]


def test_results_survive_later_jobs_over_the_same_folder(spark, sf001, out_dir):
    exported = extracts.extract_export_and_reload(spark, sf001, out_dir=out_dir)
    labels = streaming_conversion_labels(spark, sf001, out_dir=out_dir)
    matrix = preprocess.training_feature_matrix(spark, sf001, out_dir=out_dir)
    counts = [df.count() for df in (exported, labels, matrix)]
    extracts.training_profile(spark, sf001, out_dir=out_dir)
    extracts.extract_export_and_reload(spark, sf001, out_dir=out_dir)
    preprocess.training_feature_matrix(spark, sf001, out_dir=out_dir)
    streaming_conversion_labels(spark, sf001, out_dir=out_dir)
    assert [df.count() for df in (exported, labels, matrix)] == counts
    path = PropensityRun(spark, sf001, out_dir=out_dir).path("training", "matrix_54")
    assert sorted(csv_scan(spark, path, matrix.schema).collect()) == sorted(matrix.collect())
