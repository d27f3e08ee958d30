"""Exact nearest neighbours among many vectors, without comparing all pairs.

1. Some of the vectors, at most ``MAX_CENTRES``, serve as centres. Every vector belongs to its nearest one.
2. The vectors, ordered by centre and by distance from it, are cut into pieces of about ``ROWS_PER_PIECE``.
   Comparing the vectors of a piece with each other bounds the distance within which the neighbours of
   each one lie.
3. Distances to the centres then tell which other pieces can hold a vector within that bound: the triangle
   inequality gives the shells around a centre, the plane halfway between two centres the rest. Only those
   pieces are compared.

Pieces are compared by tiles of ``PIECES_PER_TILE``: a task holds two tiles at a time and keeps the nearest
vectors of each pair of tiles. So neither memory nor the rows sent between tasks depend on how many vectors
have to be compared. The work follows how well the vectors cluster: for spread-out vectors of many dimensions
no bound rules out much.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity import config
from propensity.functions.ordering import global_row_number

# Most centres; they travel to every task, with 60 features about one megabyte.
MAX_CENTRES = 2048
VECTORS_PER_CENTRE = 16
ROWS_PER_PIECE = 64
PIECES_PER_TILE = 256
# Pieces whose bounds one call works out.
PIECES_PER_BOUND = 16
# Vectors whose distances to all centres are held at once.
_CHUNK = 1000
# Vectors that are compared with a whole tile at once, and pairs whose exact distances are held at once.
_COMPARED_AT_ONCE = 32
_PAIRS_AT_ONCE = 50_000
# Allowance for rounding when a bound decides whether to compare.
_SLACK = 1e-9


def _to_centres(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((x - c) ** 2).sum(axis=1)) for c in centres], axis=1)


def in_chain(centres: np.ndarray) -> np.ndarray:
    """The centres, each followed by the nearest one left, so that vectors close in order are close in space."""
    left, chain = np.ones(len(centres), dtype=bool), [0]
    for _ in range(len(centres) - 1):
        left[chain[-1]] = False
        gaps = ((centres - centres[chain[-1]]) ** 2).sum(axis=1)
        chain.append(int(np.where(left, gaps, np.inf).argmin()))
    return centres[chain]


def _chunks(batches):
    for batch in batches:
        for start in range(0, len(batch), _CHUNK):
            yield batch.iloc[start:start + _CHUNK]


def _pieces(vectors: DataFrame, centres: np.ndarray, k: int) -> DataFrame:
    """Adds ``cell`` (nearest centre), ``depth`` (distance from it) and ``piece``."""
    def assign(batches):
        for rows in _chunks(batches):
            gaps = _to_centres(np.stack(rows["x"]), centres)
            cell = gaps.argmin(axis=1)
            yield rows.assign(cell=cell.astype("int32"), depth=gaps[np.arange(len(rows)), cell])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    placed = vectors.mapInPandas(assign, f"{fields}, cell int, depth double").checkpoint()
    placed = global_row_number(placed, [("cell", True), ("depth", True), ("vid", True)], "pos")
    size = max(ROWS_PER_PIECE, k + 1)
    last = max(vectors.count() // size - 1, 0)
    piece = F.least(F.floor((F.col("pos") - 1) / F.lit(size)), F.lit(last)).cast("long")
    return placed.withColumn("piece", piece).drop("pos").checkpoint()


def _bounds(rows: pd.DataFrame) -> pd.DataFrame:
    """Adds ``r``: the neighbours of a vector within its own piece are at most so far away."""
    done = []
    for _, piece in rows.groupby("piece"):
        x, count = np.stack(piece["x"]), piece["c"].to_numpy()
        gaps = _to_centres(x, x)
        np.fill_diagonal(gaps, np.inf)
        order = gaps.argsort(axis=1)
        enough = count[order].cumsum(axis=1) >= piece["need"].to_numpy()[:, None]
        last = order[np.arange(len(x)), enough.argmax(axis=1)]
        done.append(piece.assign(r=gaps[np.arange(len(x)), last]))
    return pd.concat(done)


def _reached(x: np.ndarray, own: np.ndarray, r: np.ndarray, centres: np.ndarray, shells: pd.DataFrame) -> np.ndarray:
    """Whether each shell (cell, lo, hi) may hold a vector within ``r`` of each row of ``x``, which lies in cell ``own``."""
    cells, of_shell = np.unique(shells["cell"], return_inverse=True)
    homes, of_row = np.unique(own, return_inverse=True)
    gaps, r = _to_centres(x, centres[cells]), r[:, None]
    nearest = ((x - centres[own]) ** 2).sum(axis=1)[:, None]
    between = _to_centres(centres[homes], centres[cells])[of_row]
    near = gaps ** 2 - nearest <= 2 * between * r + _SLACK * (1 + gaps ** 2)
    q = gaps[:, of_shell]
    return near[:, of_shell] & (q - shells["hi"].to_numpy() <= r + _SLACK) & (shells["lo"].to_numpy() - q <= r + _SLACK)


def visits(a: DataFrame, shells: pd.DataFrame, centres: np.ndarray) -> DataFrame:
    """One row per vector and tile (``other``) that may hold one within ``r`` of it; ``shells`` has each tile's cells."""
    shells = shells.sort_values("tile")
    tiles, starts = np.unique(shells["tile"], return_index=True)

    def reach(batches):
        for rows in _chunks(batches):
            near = _reached(np.stack(rows["xa"]), rows["cell"].to_numpy(), rows["r"].to_numpy(), centres, shells)
            for tile, wanted in zip(tiles, np.logical_or.reduceat(near, starts, axis=1).T):
                if wanted.any():
                    yield rows[wanted].assign(other=tile)

    fields = "a long, xa array<double>, need long, cell int, tile long, r double"
    return a.select("a", "xa", "need", "cell", "tile", "r").mapInPandas(reach, f"{fields}, other long")


def comparisons(a: pd.DataFrame, b: pd.DataFrame, centres: np.ndarray):
    """Slices of ``a`` (sorted by cell), each with the rows of ``b`` (sorted by piece) that it has to be compared with."""
    xa, own, r = np.stack(a["xa"]), a["cell"].to_numpy(), a["r"].to_numpy()
    shells = b.groupby(["piece", "cell"], as_index=False).agg(lo=("depth", "min"), hi=("depth", "max"))
    pieces, starts = np.unique(shells["piece"], return_index=True)
    of_row = np.searchsorted(pieces, b["piece"])
    for start in range(0, len(a), _COMPARED_AT_ONCE):
        part = slice(start, start + _COMPARED_AT_ONCE)
        near = np.logical_or.reduceat(_reached(xa[part], own[part], r[part], centres, shells).any(axis=0), starts)
        if near.any():
            yield part, np.nonzero(near[of_row])[0]


def _nearest_in_tile(a: pd.DataFrame, b: pd.DataFrame, k: int, centres: np.ndarray):
    """Batches of the ``k`` nearest rows of ``b`` within ``r`` of each row of ``a``.

    Inner products give the distances well enough to leave out most rows; the rest get exact ones.
    """
    a, b = a.sort_values(["cell", "a"]), b.sort_values("piece")
    xb, ids = np.stack(b["xb"]), b["b"].to_numpy()
    middle = xb.mean(axis=0)
    norms = ((xb - middle) ** 2).sum(axis=1)
    for part, chosen in comparisons(a, b, centres):
        rows = a.iloc[part]
        x, r = np.stack(rows["xa"]), rows["r"].to_numpy()
        size = ((x - middle) ** 2).sum(axis=1)
        gaps = size[:, None] + norms[chosen] - 2 * (x - middle) @ (xb[chosen] - middle).T
        gaps[rows["a"].to_numpy()[:, None] == ids[chosen]] = np.inf
        limit = (r + _SLACK) ** 2
        if len(chosen) > k:
            limit = np.minimum(limit, np.partition(gaps, k - 1, axis=1)[:, k - 1])
        i, j = np.nonzero(gaps <= (limit + 1e-12 * (size + norms.max()))[:, None])
        j = chosen[j]
        dist = np.concatenate([np.sqrt(((x[i[s:s + _PAIRS_AT_ONCE]] - xb[j[s:s + _PAIRS_AT_ONCE]]) ** 2).sum(axis=1))
                               for s in range(0, max(len(i), 1), _PAIRS_AT_ONCE)])
        order = np.lexsort((ids[j], dist, i))
        i, j, dist = i[order], j[order], dist[order]
        first = np.arange(len(i)) - np.searchsorted(i, i) < k
        yield pd.DataFrame({"a": rows["a"].to_numpy()[i], "need": rows["need"].to_numpy()[i], "b": ids[j],
                            "cb": b["cb"].to_numpy()[j], "dist": dist})[first]


def candidate_pairs(vectors: DataFrame, k: int, seed: int = config.SEED) -> DataFrame:
    """The pairs (a, b) among which the ``k`` nearest rows of every vector are: the nearest ones of each tile.

    ``vectors``: (vid long, x array<double>, c long = rows equal to it, need long = neighbours it lacks after
    its own copies), one row per distinct vector. Returns (a, need, b, cb, dist).
    """
    n = vectors.count()
    m = min(MAX_CENTRES, max(n // VECTORS_PER_CENTRE, 1))
    chosen = vectors.orderBy(F.xxhash64(F.lit(int(seed)), "vid"), "vid").limit(m).collect()
    centres = np.array([row["x"] for row in chosen], dtype=float)
    centres = in_chain(centres) if len(centres) else centres
    base = _pieces(vectors, centres, k).withColumn("tile", F.floor(F.col("piece") / F.lit(PIECES_PER_TILE)))
    b = base.select(F.col("vid").alias("b"), F.col("x").alias("xb"), F.col("c").alias("cb"), "cell", "depth",
                    "piece", "tile")
    shells = base.groupBy("tile", "cell").agg(F.min("depth").alias("lo"), F.max("depth").alias("hi")).toPandas()
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in base.schema.fields)
    bounded = base.groupBy(F.floor(F.col("piece") / F.lit(PIECES_PER_BOUND))).applyInPandas(_bounds, f"{fields}, r double")
    a = bounded.where(F.col("need") > 0).withColumnsRenamed({"vid": "a", "x": "xa"})
    visitors = visits(a, shells, centres)
    tiles = F.sequence(F.lit(0), F.lit(int(shells["tile"].max()) if len(shells) else 0)).cast("array<long>")
    hosts = b.withColumnRenamed("tile", "other").withColumn("tile", F.explode(tiles))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = list(_nearest_in_tile(a, b, k, centres)) if len(a) and len(b) else []
        return pd.concat(found) if found else pd.DataFrame(columns=["a", "need", "b", "cb", "dist"])

    keys = ["tile", "other"]
    return visitors.groupBy(*keys).cogroup(hosts.groupBy(*keys)).applyInPandas(
        compare, "a long, need long, b long, cb long, dist double")


def nearest_neighbours(vectors: DataFrame, k: int, seed: int = config.SEED) -> DataFrame:
    """Neighbour slots of each distinct vector among all other rows.

    ``vectors``: (vid long, x array<double>, c long = rows equal to it). Returns (vid, nid, first, last): slots
    ``first..last`` of the vid's ``k`` neighbour rows (counted from 1, after its own ``c - 1`` copies) belong to
    rows equal to vector ``nid``. Equal distances are ordered by ``vid``. With fewer than ``k`` other rows, all
    of them are neighbours; a table without rows has none.
    """
    total = vectors.agg(F.sum("c")).first()[0] or 0
    k = int(min(k, max(total - 1, 0)))
    need = (F.lit(k) - (F.col("c") - 1)).cast("long")
    if total == 0:
        return vectors.select("vid", F.col("vid").alias("nid"), F.col("c").alias("first"), F.col("c").alias("last"))
    near = candidate_pairs(vectors.select("vid", "x", "c", need.alias("need")), k, seed)
    w = Window.partitionBy("a").orderBy("dist", "b").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (near.withColumn("upto", F.sum("cb").over(w))
                  .withColumn("before", F.col("upto") - F.col("cb"))
                  .where(F.col("before") < F.col("need")))
    copies = F.lit(k) - F.col("need")
    return ranked.select(F.col("a").alias("vid"), F.col("b").alias("nid"),
                         (copies + F.col("before") + 1).alias("first"),
                         F.least(copies + F.col("upto"), F.lit(k)).alias("last"))
