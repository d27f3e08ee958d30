"""Shards of nearly equal size that never split a group of equal texts.

Texts are placed on a line by their hash, which keeps equal texts together, and the line is cut into
contiguous shards. The cuts minimise the largest shard: the smallest capacity for which a greedy pass
over the groups needs no more than the given number of shards is found by binary search.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.llm.text import free_names, own_id, read_table

# Cells of the hash line. A cell is the unit that is never split: the driver sees this many sizes at
# most, whatever the corpus holds, and a shard can miss its ideal size by one cell.
CELL_BITS = 16
# Rows that are numbered together within a shard.
ROWS_PER_COUNT = 1_000_000
MAX_BROADCAST_COUNTS = 2_000_000


def _cut(ends: np.ndarray, shards: int, capacity: int) -> list[int] | None:
    """First group of each shard after the first in a greedy pass, or None if it needs more shards."""
    cuts, start, before = [], 0, 0
    for _ in range(shards):
        start = int(np.searchsorted(ends, before + capacity, side="right"))
        if start == len(ends):
            return cuts
        cuts.append(start)
        before = int(ends[start - 1]) if start else 0
    return None


def minimax_cuts(sizes, shards: int) -> list[int]:
    """Indices at which to cut the ordered ``sizes`` so that the largest sum is as small as possible.

    Returns at most ``shards - 1`` indices; fewer if fewer shards reach the same capacity.
    """
    sizes = np.asarray(sizes, np.int64)
    if not len(sizes):
        return []
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _cut(ends, shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    return _cut(ends, shards, low)


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text and eight for its length."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def assign_shards(docs: DataFrame, shards: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot``, the gapless row number within the shard.

    Equal texts share a shard; a null text counts as an empty one. A group larger than an even share fills a
    shard of its own. All rows and other columns stay; columns that already have one of the three names
    are replaced. Repeated ids get slots of their own. An empty table gives an empty result.
    """
    cell = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), 64 - CELL_BITS)
    docs = docs.drop("shard", "slot").withColumn("size", text_size(F.col(text_col)))
    cells = sorted(docs.groupBy(cell.alias("cell")).agg(F.sum("size"), F.count("*")).collect())
    cuts = minimax_cuts([size for _, size, _ in cells], shards)
    shard = F.lit(0)
    for at in cuts:
        shard = shard + (cell >= cells[at][0]).cast("int")

    group, earlier, number = free_names(docs, "_group", "_before", "_row")
    groups = max(64, sum(n for _, _, n in cells) // ROWS_PER_COUNT)
    placed = docs.withColumn("shard", shard).withColumn(
        group, F.pmod(F.xxhash64(*own_id(docs, id_col)), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    counts = (placed.groupBy("shard", group).count()
                    .select("shard", group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(earlier)))
    if shards * groups <= MAX_BROADCAST_COUNTS:
        counts = F.broadcast(counts)
    row = F.row_number().over(Window.partitionBy("shard", group).orderBy(id_col))
    return (placed.withColumn(number, row).join(counts, ["shard", group])
                  .withColumn("slot", F.col(earlier) + F.col(number) - 1)
                  .drop(group, earlier, number))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """Place all documents in shards of nearly equal bytes."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
