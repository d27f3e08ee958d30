"""Shared pieces for text operations: table access, Arrow text buffers and native expressions."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.sources.storage import shared_work_dir

# Bytes of text that a task turns into NumPy arrays at once. A longer text forms a block of its own.
BLOCK_BYTES = 4 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a snapshot folder."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new folder in the cluster's shared work folder (``spark.checkpoint.dir``)."""
    return os.path.join(shared_work_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores in front as it takes to differ from every column."""
    taken, free = {c.lower() for c in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        free.append(name)
    return free


def own_id(docs: DataFrame, id_col: str) -> list[Column]:
    """Columns to hash in place of an id: the id, or where it is null a hash of the row (but for maps)."""
    row = [f.name for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    return [F.col(id_col), F.when(F.col(id_col).isNull(), F.xxhash64(*row))]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` mentions it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hash_share(*columns) -> Column:
    """A repeatable pseudo-random number in [0, 1) that depends on the columns' values only."""
    return (F.xxhash64(*columns).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52)))


def text_blocks(texts, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, offsets, bytes)`` over an Arrow string array, without copying the text.

    ``bytes[offsets[i]:offsets[i + 1]]`` is the UTF-8 text of row ``first row + i``; a null row has
    no bytes. Blocks hold whole rows and about ``block_bytes`` bytes.
    """
    n = len(texts)
    if not n:
        return
    wide = str(texts.type).startswith("large")
    _, positions, data = texts.buffers()
    offsets = np.frombuffer(positions, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(n, max(end, row + 1))
        part = offsets[row:end + 1]
        yield row, part - part[0], data[part[0]:part[-1]]
        row = end


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets, along the first axis; 0 for empty rows."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[filled], axis=0, dtype=np.float64)
    return out
