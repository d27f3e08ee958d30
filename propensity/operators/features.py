"""Feature preparation: pivot, wide table, target encoding, log and min-max scaling.

Fitting (encodings, bounds) produces small tables keyed by feature; applying them is a broadcast
join or literal arithmetic in one ``select``, so the wide table is scanned once per step and stays
inside whole-stage codegen.

As in the original design, encodings and bounds are fitted on the whole training table before any
holdout split, so holdout metrics include that leakage and read optimistic.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity import config
from propensity.functions.time import age_bucket

# Largest number of categories per attribute that is broadcast to every task.
MAX_BROADCAST_CATEGORIES = 1_000_000


def pivot_engagement(engagement: DataFrame, categories=config.PAGE_CATEGORIES,
                     measures=config.MEASURES) -> DataFrame:
    """Long engagement to one row per member with a DOUBLE column per category and measure.

    One grouped aggregation with a conditional ``max`` per declared (category, measure) cell, so
    every column exists even when no member has the category. The same aggregation counts the
    non-NULL cells of each measure; a member whose values for one measure are all NULL is dropped,
    as a per-measure pivot followed by inner merges would drop it.
    """
    cells = [F.max(F.when(F.col("page_type") == F.lit(c), F.col(m))).cast("double").alias(f"{c}_{m}")
             for m in measures for c in categories]
    present = [F.count(F.when(F.col("page_type").isin(*categories), F.col(m))).alias(f"_n_{m}")
               for m in measures]
    wide = engagement.groupBy("member_id").agg(*cells, *present)
    keep = None
    for m in measures:
        cond = F.col(f"_n_{m}") > 0
        keep = cond if keep is None else keep & cond
    return wide.where(keep).select("member_id", *[f"{c}_{m}" for m in measures for c in categories])


def merge_features(pivoted: DataFrame, profile: DataFrame, label: str | None = config.LABEL
                   ) -> DataFrame:
    """Inner join of the pivot with the profile: one row per (pivot row, profile row) pair.

    The result is flat (the six attributes are top-level columns), ready to be written; use
    :func:`nest_profile` for the struct view.
    """
    head = [label] if label else []
    prof = profile.select("member_id", *head, *config.PROFILE_ATTRIBUTES)
    measure_cols = [c for c in pivoted.columns if c != "member_id"]
    return pivoted.join(prof, "member_id", "inner").select(
        "member_id", *measure_cols, *head, *config.PROFILE_ATTRIBUTES)


def nest_profile(flat: DataFrame) -> DataFrame:
    cols = [c for c in flat.columns if c not in config.PROFILE_ATTRIBUTES]
    attrs = F.struct(*[F.col(a) for a in config.PROFILE_ATTRIBUTES]).alias("profile")
    return flat.select(*cols, attrs)


def category_strings(wide: DataFrame, age_width: int = config.AGE_BUCKET_YEARS) -> dict:
    """The six category attributes as strings; missing is ``"0"`` and ages are bucketed."""
    p = "profile."
    missing = F.lit(config.MISSING_CATEGORY)
    return {
        "landing_page_type": F.coalesce(F.col(p + "landing_page_type"), missing),
        "pref_id": F.coalesce(F.col(p + "pref_id").cast("string"), missing),
        "occupation_id": F.coalesce(F.col(p + "occupation_id").cast("string"), missing),
        "os": F.coalesce(F.col(p + "os"), missing),
        "mail_domain_type": F.coalesce(F.col(p + "mail_domain_type"), missing),
        "age": F.coalesce(age_bucket(F.col(p + "age"), age_width).cast("string"), missing),
    }


def prepare_rows(wide: DataFrame, measure_cols, logged_cols, label: str | None = config.LABEL
                 ) -> DataFrame:
    """Zero-fill the measures, log ``ln(1 + x)`` the ``logged_cols`` and add category strings."""
    cats = category_strings(wide)
    logged = set(logged_cols)
    cols = []
    for c in measure_cols:
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        cols.append((F.log1p(v) if c in logged else v).alias(c))
    head = [F.col(label)] if label else []
    return wide.select("member_id", *cols, *head,
                       *[e.alias(f"{a}_category") for a, e in cats.items()])


def target_encoding_fit(prepared: DataFrame, attributes=config.CATEGORY_ATTRIBUTES,
                        label: str = config.LABEL) -> DataFrame:
    """(feature, category, encoded, rows): the mean label of every category string, unsmoothed.

    One pass: the attributes are unpivoted and averaged together, each row counted, so fan-out
    rows weigh as in the training table.
    """
    stacked = prepared.select(label, F.explode(F.array(*[
        F.struct(F.lit(a).alias("feature"), F.col(f"{a}_category").alias("category"))
        for a in attributes])).alias("_s"))
    return (stacked.groupBy(F.col("_s.feature").alias("feature"),
                            F.col("_s.category").alias("category"))
                   .agg(F.avg(F.col(label).cast("double")).alias("encoded"),
                        F.count(label).alias("rows")))


def _checked_broadcast(table: DataFrame, limit: int = MAX_BROADCAST_CATEGORIES) -> DataFrame:
    n = table.count()
    return F.broadcast(table) if n <= limit else table


def target_encoding_apply(prepared: DataFrame, encodings: DataFrame,
                          attributes=config.CATEGORY_ATTRIBUTES, unseen: str = "drop") -> DataFrame:
    """Adds ``{attribute}_encode`` from the saved encodings.

    ``unseen="drop"`` removes a row with any category the encodings lack (inner joins);
    ``unseen="prior"`` keeps it and uses the mean label of all training rows; ``unseen="null"`` keeps it
    with a NULL encoding.
    """
    enc = _checked_broadcast(encodings.select("feature", "category", "encoded", "rows"))
    out = prepared
    for a in attributes:
        table = enc.where(F.col("feature") == F.lit(a)).select(
            F.col("category").alias(f"{a}_category"), F.col("encoded").alias(f"{a}_encode"))
        if unseen == "drop":
            out = out.join(table, f"{a}_category", "inner")
        elif unseen == "null":
            out = out.join(table, f"{a}_category", "left")
        else:
            prior = enc.where(F.col("feature") == F.lit(a)).agg(
                F.sum(F.col("encoded") * F.col("rows")) / F.sum("rows")).first()[0]
            out = out.join(table, f"{a}_category", "left").withColumn(
                f"{a}_encode", F.coalesce(F.col(f"{a}_encode"), F.lit(prior)))
    return out


def minmax_fit(df: DataFrame, features) -> DataFrame:
    """(feature, min, max) of each feature in one aggregation."""
    row = df.agg(*[F.min(c).alias(f"min_{i}") for i, c in enumerate(features)],
                 *[F.max(c).alias(f"max_{i}") for i, c in enumerate(features)]).first()
    rows = [(c, float(row[f"min_{i}"]), float(row[f"max_{i}"])) for i, c in enumerate(features)]
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("min", T.DoubleType()),
                           T.StructField("max", T.DoubleType())])
    return df.sparkSession.createDataFrame(rows, schema)


def bounds_dict(bounds: DataFrame) -> dict:
    """The fitted bounds as a driver-side dict; one row per feature, so its size is fixed."""
    return {r["feature"]: (r["min"], r["max"]) for r in bounds.collect()}


def minmax_expr(col: str, lo: float, hi: float):
    """``(x - min) / (max - min)`` with literal bounds; a constant feature gives 0.0. Unclipped."""
    if hi is None or lo is None or not math.isfinite(hi - lo) or hi == lo:
        return F.lit(0.0)
    return (F.col(col) - F.lit(lo)) / F.lit(hi - lo)
