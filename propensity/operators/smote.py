"""Synthetic minority oversampling (SMOTE) with an exact k-nearest-neighbour search.

Each synthetic row is ``a + u * (b - a)``: ``a`` a minority row, ``b`` one of its ``k`` nearest other
minority rows by Euclidean distance, ``u`` uniform in [0, 1). Choices are seeded hashes, so a rerun
produces the same rows.

Identical minority vectors are collapsed into one with a count, so a heavily repeated vector costs one
row, and its own copies are its nearest neighbours at distance 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity import config
from propensity.functions.ordering import global_row_number
from propensity.operators.neighbours import nearest_neighbours
from propensity.operators.sampling import class_counts

_U_SCALE = float(2 ** 53)


def _uniform(seed: int, step: str, *cols):
    h = F.xxhash64(F.lit(int(seed)), F.lit(step), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_U_SCALE)


def smote_oversample(df: DataFrame, features, label: str = config.LABEL, k: int = 5,
                     seed: int = config.SEED, id_col: str = "member_id") -> DataFrame:
    """All input rows (``synthetic`` false) plus synthetic minority rows up to equal class sizes.

    Synthetic rows have a NULL ``id_col``. The ``s``-th synthetic row starts from minority row
    ``s mod n_min`` (in seeded order), so every minority row seeds nearly the same number.
    """
    counts = class_counts(df, label)
    if len(counts) < 2:
        raise ValueError("oversampling needs both labels")
    minority = min(counts, key=lambda c: (counts[c], c))
    n_min = counts[minority]
    n_syn = max(counts.values()) - n_min
    original = df.withColumn("synthetic", F.lit(False))
    if n_syn == 0 or n_min < 2:
        return original
    feats = list(features)
    x = F.array(*[F.col(f).cast("double") for f in feats])
    rows = df.where(F.col(label) == F.lit(minority)).withColumn("x", x)
    rows = rows.withColumn("_key", F.xxhash64(F.lit(int(seed)), F.lit("smote"), *[F.col(c) for c in df.columns]))
    rows = global_row_number(rows, [("_key", True)], "rid")
    vid = F.xxhash64(F.lit(int(seed)), F.lit("vector"), F.col("x"))
    rows = rows.withColumn("vid", vid)
    vectors = rows.groupBy("vid").agg(F.first("x").alias("x"), F.count(F.lit(1)).alias("c"))
    k_eff = int(min(k, n_min - 1))
    slots = nearest_neighbours(vectors, k, seed)
    per_row, extra = divmod(n_syn, n_min)
    reps = F.lit(per_row) + F.when(F.col("rid") <= F.lit(extra), 1).otherwise(0)
    seeds = (rows.select("rid", "vid", "x", reps.alias("reps")).where(F.col("reps") > 0)
                 .withColumn("rep", F.explode(F.sequence(F.lit(1), F.col("reps"))))
                 .withColumn("slot", (F.floor(_uniform(seed, "slot", "rid", "rep") * k_eff) + 1)
                             .cast("long"))
                 .withColumn("u", _uniform(seed, "gap", "rid", "rep")))
    vx = vectors.select(F.col("vid").alias("nid"), F.col("x").alias("xb"))
    chosen = (seeds.join(slots.withColumnRenamed("first", "s0").withColumnRenamed("last", "s1"),
                         (seeds["vid"] == slots["vid"]) & (F.col("slot") >= F.col("s0"))
                         & (F.col("slot") <= F.col("s1")), "left")
                   .drop(slots["vid"]))
    chosen = chosen.join(vx, "nid", "left")
    xb = F.coalesce(F.col("xb"), F.col("x"))
    synth = chosen.select(
        F.lit(None).cast(df.schema[id_col].dataType).alias(id_col) if id_col in df.columns else F.lit(None),
        *[(F.col("x")[i] + F.col("u") * (xb[i] - F.col("x")[i])).alias(f) for i, f in enumerate(feats)],
        F.lit(minority).cast(df.schema[label].dataType).alias(label),
        F.lit(True).alias("synthetic"))
    keep = [c for c in original.columns]
    return original.select(*keep).unionByName(synth.select(*[c for c in keep if c in synth.columns]),
                                              allowMissingColumns=True)
