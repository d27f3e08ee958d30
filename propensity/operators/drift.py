"""How far one population's feature values have moved from another's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity.functions.ordering import global_prefix_sums


def value_counts(training: DataFrame, scoring: DataFrame, features) -> DataFrame:
    """(index, value, training, scoring): rows of each population per feature and distinct value."""
    def stacked(df: DataFrame, training_rows: int, scoring_rows: int) -> DataFrame:
        values = F.array(*[F.struct(F.lit(i).alias("index"), F.col(f).cast("double").alias("value"))
                           for i, f in enumerate(features)])
        return df.select(F.inline(values)).select(
            "index", "value", F.lit(training_rows).alias("training"), F.lit(scoring_rows).alias("scoring"))

    return (stacked(training, 1, 0).unionByName(stacked(scoring, 0, 1))
            .groupBy("index", "value").agg(F.sum("training").alias("training"), F.sum("scoring").alias("scoring")))


def drift(counts: DataFrame, features) -> DataFrame:
    """Per feature: both means, the largest distance between the two distribution functions, and the
    share of scoring rows outside the training range. Without scoring rows the last three are NULL.

    ``counts`` comes from :func:`value_counts`; write it first, as it is read several times. The running
    counts go over all features in one bucketed order, so no task holds all values of a feature.
    """
    value, seen = F.col("value"), F.col("training") > 0
    totals = counts.groupBy("index").agg(
        F.sum("training").alias("n_t"), F.sum("scoring").alias("n_s"),
        F.sum(value * F.col("training")).alias("sum_t"), F.sum(value * F.col("scoring")).alias("sum_s"),
        F.min(F.when(seen, value)).alias("lo"), F.max(F.when(seen, value)).alias("hi"))
    earlier = Window.partitionBy().orderBy("index").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumns({f"before_{p}": F.coalesce(F.sum(f"n_{p}").over(earlier), F.lit(0))
                                 for p in ("t", "s")})
    running = (global_prefix_sums(counts, [("index", True), ("value", True)], ["training", "scoring"])
               .join(F.broadcast(totals), "index"))  # one row per feature
    gap = F.abs(F.try_divide(F.col("training_cum") - F.col("before_t"), F.col("n_t"))
                - F.try_divide(F.col("scoring_cum") - F.col("before_s"), F.col("n_s")))
    outside = F.when((value < F.col("lo")) | (value > F.col("hi")), F.col("scoring")).otherwise(0)
    name = F.element_at(F.array(*[F.lit(f) for f in features]), F.col("index") + 1)
    return running.groupBy("index", "n_t", "n_s", "sum_t", "sum_s").agg(
        F.max(gap).alias("distance"), F.sum(outside).alias("outside")).select(
        name.alias("feature"), F.try_divide("sum_t", "n_t").alias("training_mean"),
        F.try_divide("sum_s", "n_s").alias("scoring_mean"), "distance",
        F.try_divide("outside", "n_s").alias("outside_share"))
