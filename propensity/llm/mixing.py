"""Mixing sources to target weights without repeating any of them too often.

Each source gets a share of the budget by its weight. A small source cannot fill a large share, so
shares are capped at a number of passes over the source and the excess flows to the others by their
weights, until no source is above its cap. A source is then taken whole as often as it fits, and a
repeatable part of its documents once more.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.llm.text import free_names, hash_share, own_id, read_table

# Slices of the order in which a source's documents are drawn; the cut is searched within one slice.
SLICES = 1024
MAX_BROADCAST_SOURCES = 100_000


def by_code_point(sources) -> list[str | None]:
    """Source names in code point order, null last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def water_fill(sizes: dict, weights: dict, budget: float, max_epochs: float) -> dict:
    """Target size of each source; the sum is ``budget`` unless every source reaches its cap."""
    targets, open_ = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights.get(s, 0) > 0}
    left = float(budget)
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total >= max_epochs * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        for s in full:
            targets[s] = float(max_epochs * sizes[s])
            left -= targets[s]
        open_ -= full
    return targets


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: Callable[[list], dict], budget_share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 0, source_col: str = "source",
                id_col: str = "doc_id", size: Column | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``repeats``, the times the mix takes a document.

    ``weights`` maps the list of sources, in code point order with null last, to their weights; a
    source without one is not taken. ``size`` defaults to the words of ``text``. The budget is
    ``budget_share`` of the summed sizes. All rows and columns stay, but columns that already have one
    of the four names are replaced; ``repeats`` may be 0. Null is a source of its own. Rows that
    repeat an id are drawn together, and so are rows without an id that agree in all columns. An empty
    table gives an empty result.

    The driver sees one number per source, as it does the weights.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "repeats")
    draw = hash_share(F.lit(seed), *own_id(docs, id_col))
    drawn, of, whole_passes, last_draw = free_names(docs, "_drawn", "_of", "_whole", "_cut")
    docs = docs.withColumn(drawn, draw).withColumn(
        "size", word_count(F.col("text")) if size is None else size)
    draw = F.col(drawn)
    slice_ = F.floor(draw * SLICES).cast("int")
    slices = (docs.groupBy(F.col(source_col).alias("_source"), slice_.alias("_slice"))
                  .agg(F.sum("size").alias("_size")).checkpoint())
    sizes = dict(slices.groupBy("_source").agg(F.sum("_size")).collect())
    targets = water_fill(sizes, weights(by_code_point(sizes)), budget_share * sum(sizes.values()), max_epochs)
    plan = []
    for source, total in sizes.items():
        whole = int(targets[source] // total) if total else 0
        plan.append((source, total, targets[source], whole, targets[source] - whole * total))
    rates = spark.createDataFrame(
        plan, "_source string, source_size long, target double, _whole int, _part double")

    # The slice in which the running size reaches the part to draw, and the size before that slice.
    upto = F.sum("_size").over(Window.partitionBy("_source").orderBy("_slice"))
    cut_slice = (slices.withColumn("_upto", upto).alias("s")
                 .join(rates.alias("r"), F.col("s._source").eqNullSafe(F.col("r._source")))
                 .where((F.col("_part") > 0) & (F.col("_upto") >= F.col("_part"))
                        & (F.col("_upto") - F.col("_size") < F.col("_part")))
                 .select("s._source", "_slice", (F.col("_part") - F.col("_upto") + F.col("_size")).alias("_rest")))
    # Within it, the draw at which the size taken comes nearest to the rest.
    near = (docs.select(F.col(source_col).alias("_of"), draw.alias("_draw"), slice_.alias("_in"), "size")
            .join(_small(cut_slice, len(plan)),
                  F.col("_of").eqNullSafe(F.col("_source")) & (F.col("_in") == F.col("_slice")))
            .withColumn("_upto", F.sum("size").over(Window.partitionBy("_of").orderBy("_draw"))))
    none = cut_slice.select("_source", (F.col("_slice") / SLICES - 1e-12).alias("_draw"), F.col("_rest").alias("_off"))
    cuts = (near.select("_source", "_draw", F.abs(F.col("_upto") - F.col("_rest")).alias("_off"))
                .unionByName(none).groupBy("_source")
                .agg(F.min(F.struct("_off", "_draw"))["_draw"].alias("_cut")))
    found = dict(cuts.collect())
    final = spark.createDataFrame(
        [(s, total, target, whole, found.get(s, -1.0)) for s, total, target, whole, _ in plan],
        f"{of} string, source_size long, target double, {whole_passes} int, {last_draw} double")
    return (docs.join(_small(final, len(plan)), F.col(source_col).eqNullSafe(F.col(of)))
                .withColumn("repeats", F.col(whole_passes) + (draw <= F.col(last_draw)).cast("int"))
                .drop(drawn, of, whole_passes, last_draw))


def _small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= MAX_BROADCAST_SOURCES else table


def cycled(*values: float) -> Callable[[list], dict]:
    """Weights that repeat over the ordered sources."""
    return lambda sources: dict(zip(sources, cycle(values), strict=False))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents to 150% of their words, with source weights 5, 2, 1 and at most two passes."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, cycled(5, 2, 1)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
