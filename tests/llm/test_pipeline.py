"""The corpus pipeline, stage by stage, on small made-up tables with null and repeated ids."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, shard string, size string"


def _texts(seed, n, words=30):
    rng = np.random.default_rng(seed)
    return [" ".join(f"word{i}" for i in rng.integers(0, 5000, words)) + "." for _ in range(n)]


@pytest.fixture()
def folder(spark, out_dir):
    """Made-up labels and a benchmark of one item."""
    spark.createDataFrame([(i, 1) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, quality int"
                          ).write.parquet(f"{out_dir}/labels.parquet")
    spark.createDataFrame([(1, _texts(9, 1)[0]), (None, None)], "item_id long, text string"
                          ).write.parquet(f"{out_dir}/benchmark.parquet")
    return out_dir


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, None, None, "x", "y") for i, t in rows], SCHEMA).repartition(3)


def _pairs(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_of_each_group_stays_whatever_the_ids(spark, folder):
    a, b, c, d = _texts(1, 4)
    rows = [(1, a), (2, a), (2, b), (2, b), (None, c), (None, d), (None, d)]
    kept = corpus_pipeline.keep_one_of_each(spark, _docs(spark, rows), folder)
    assert sorted(r["text"] for r in kept.collect()) == sorted([a, b, c, d])
    assert kept.columns == _docs(spark, rows).columns


def test_only_rows_with_a_benchmark_passage_go(spark, folder):
    clean, item = _texts(2, 1)[0], _texts(9, 1)[0]
    rows = [(1, clean), (1, f"{clean} {item}"), (None, item), (None, clean), (2, None), (3, "")]
    kept = corpus_pipeline.keep_uncontaminated(spark, _docs(spark, rows), folder)
    assert _pairs(kept) == sorted([(1, clean), (None, clean), (2, None), (3, "")], key=str)


def test_noise_goes_and_clean_text_stays(spark, folder):
    good = list(enumerate(_texts(3, 300)))
    noise = [(1000 + i, t.replace(" ", "### ")) for i, t in enumerate(_texts(4, 60))]
    kept = corpus_pipeline.keep_good(spark, _docs(spark, good + noise), folder)
    assert _pairs(kept) == sorted(good, key=str)


def test_rows_that_differ_only_in_where_a_null_stands_are_told_apart(spark, folder):
    rows = spark.createDataFrame([(None, "a"), ("a", None), (None, "a")], "text string, _row string")
    keyed, key = corpus_pipeline._with_row_key(rows)
    assert key != "_row" and keyed.select(key).distinct().count() == 2
    assert corpus_pipeline.keep_uncontaminated(spark, rows, folder).columns == rows.columns


def test_run_shards_the_mix_and_passes_empty_tables(spark, folder):
    docs = _docs(spark, list(enumerate(_texts(5, 200))) + [(None, None), (7, ""), (None, "word " * 20_000)])
    docs.write.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "shard", "slot"} <= set(out.columns) and out.count() >= 200
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
