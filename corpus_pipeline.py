"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the stages in order. Each is a function of the session, the documents that the stage
before it kept, and the snapshot folder with the labels and the benchmark. ``run`` writes the result of
every stage as Parquet before the next one reads it, so that a failed run loses one stage at most.

Nulls may stand in any column, and an empty table passes through. Rows are told apart by all their
columns, not by ``doc_id``: a null or repeated id neither saves a bad document nor drops a good one.
Without trusted labels or without a benchmark, their stages keep everything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm import decontamination, mixing, quality, sharding, simhash
from propensity.llm.text import free_names, new_folder, read_table

QUALITY_THRESHOLD = 0.3
SHARDS = 24


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a hash of the whole row, nulls included, and return its column name with the table."""
    key, = free_names(docs, "_row")
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in docs.columns])
    return docs.withColumn(key, F.xxhash64(*docs.columns, nulls)), key


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    trusted = quality.trusted_documents(read_table(spark, sf_dir, "labels"))
    model = quality.fit_quality_model(docs, trusted)
    score, = free_names(docs, "_quality")
    return quality.with_quality(docs, model, score_col=score).where(F.col(score) >= QUALITY_THRESHOLD).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of those that repeat."""
    rows, key = _with_row_key(docs)
    groups = simhash.near_duplicates(rows, max_bits=3, shingle=3, id_col=key)
    first = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    # Among very many rows two different ones may share a key; a second hash keeps both.
    second, = free_names(rows, "_second")
    return (rows.join(first, key, "left_semi").withColumn(second, F.xxhash64(F.lit(1), *docs.columns))
                .dropDuplicates([key, second]).drop(key, second))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    rows, key = _with_row_key(docs)
    found = decontamination.find_contamination(rows, read_table(spark, sf_dir, "benchmark"), id_col=key)
    hit = found.where(F.col("n_hit") > 0).select(key).distinct()
    return rows.join(hit, key, "left_anti").drop(key)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    copy, = free_names(docs, "_copy")
    mixed = mixing.mix_sources(docs, mixing.cycled(5, 2, 1))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats"))).alias(copy)
    return mixed.select(*docs.columns, copies).drop(copy)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the mix in shards of nearly equal size."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a snapshot folder and return the sharded mix."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
