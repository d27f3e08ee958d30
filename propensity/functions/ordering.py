"""Whole-table order without a single-partition window.

A lag, row number or running sum over a whole table is the textbook single-partition window: every
row goes through one task. The helpers here partition the rows by ranges of the sort key, run the window
inside each range in parallel, summarise each range into one row and add what the preceding ranges
carry over. Ranges follow all sort columns, so a value that fills most of the table is split as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"
# Target rows per range of the order; the number of ranges is the row count divided by this (at least 1).
ROWS_PER_BUCKET = 50_000
# Largest carry table (one row per time slice) that is broadcast; larger ones are shuffle-joined.
MAX_BROADCAST_SLICES = 2_000_000


def checked_broadcast(table: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``table`` only when a count shows it is within ``limit`` rows."""
    return F.broadcast(table) if table.count() <= limit else table


def _order_cols(order):
    """``order``: list of (column name, ascending). NULLs sort first ascending, last descending."""
    out = []
    for name, asc in order:
        c = F.col(name)
        out.append(c.asc_nulls_first() if asc else c.desc_nulls_last())
    return out


def add_order_buckets(df: DataFrame, order) -> DataFrame:
    """Add ``_bucket``, the number of the range of ``order`` that a row lies in.

    The number of ranges grows with the data (about ``ROWS_PER_BUCKET`` rows each). Rows that tie in all
    columns of ``order`` may be split between neighbouring ranges. The ranges are checkpointed: computed
    anew, after the loss of an executor for instance, their limits could differ.
    """
    ranges = -(-df.count() // ROWS_PER_BUCKET)
    if ranges <= 1:
        return df.withColumn(_B, F.lit(0))
    placed = df.repartitionByRange(ranges, *_order_cols(order), F.xxhash64(*df.columns))
    return placed.withColumn(_B, F.spark_partition_id()).checkpoint()


def global_row_number(df: DataFrame, order, out_col: str = "row_number",
                      partition_cols=()) -> DataFrame:
    """Row number 1..n over ``order`` (within each ``partition_cols`` group), computed in parallel.

    Ties beyond the listed order columns are broken arbitrarily, as a row number must.
    """
    parts = list(partition_cols)
    b = add_order_buckets(df, order)
    keys = [*parts, _B]
    counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w_off = (Window.partitionBy(*parts) if parts else Window.partitionBy()).orderBy(_B)
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(w_off.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).drop("_n")
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*_order_cols(order)))
    return (b.withColumn("_local", local)
             .join(offsets, keys, "inner")
             .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
             .drop("_local", "_offset", _B))


def global_prefix_sums(df: DataFrame, order, value_cols, suffix: str = "_cum",) -> DataFrame:
    """Inclusive running sums of ``value_cols`` over ``order``, one new column per value column."""
    b = add_order_buckets(df, order)
    keys = [_B]
    totals = b.groupBy(*keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    w_tot = Window.partitionBy().orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[
        F.coalesce(F.sum(f"_t_{c}").over(w_tot), F.lit(0)).alias(f"_o_{c}") for c in value_cols])
    w_loc = (Window.partitionBy(*keys).orderBy(*_order_cols(order))
             .rowsBetween(Window.unboundedPreceding, 0))
    out = b.select("*", *[F.sum(c).over(w_loc).alias(f"_l_{c}") for c in value_cols])
    out = out.join(offsets, keys, "inner")
    for c in value_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.col(f"_l_{c}"))
    return out.drop(*keys, *[f"_o_{c}" for c in value_cols], *[f"_l_{c}" for c in value_cols])


def global_next(df: DataFrame, order, value_cols, prefix: str = "next_") -> DataFrame:
    """Values of ``value_cols`` in the following row of ``order`` (NULL for the last row)."""
    b = add_order_buckets(df, order)
    keys = [_B]
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
    firsts = (b.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
               .select(*keys, *[F.col(c).alias(f"_f_{c}") for c in value_cols]))
    w_next = Window.partitionBy().orderBy(*keys)
    carry = firsts.select(*keys, *[F.lead(f"_f_{c}").over(w_next).alias(f"_c_{c}")
                                   for c in value_cols])
    out = b.select("*", *[F.lead(c).over(w).alias(f"_l_{c}") for c in value_cols],
                   F.lead(F.lit(1)).over(w).alias("_has_next"))
    out = out.join(carry, keys, "inner")
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_has_next").isNotNull(),
                                                    F.col(f"_l_{c}")).otherwise(F.col(f"_c_{c}")))
    return out.drop(*keys, "_has_next", *[f"_l_{c}" for c in value_cols],
                    *[f"_c_{c}" for c in value_cols])


def previous_time(df: DataFrame, time_col: str, order, out_col: str,
                  bucket_seconds: int = 3600, partition_cols=()) -> DataFrame:
    """``time_col`` of the preceding row in ``order``: ``time_col`` first, then columns that break ties.

    All columns ascend, NULLs first, and together they tell rows apart. Among rows of one instant only
    the first has an earlier predecessor, so the lag runs over distinct instants. An hour that holds
    most rows, or a default timestamp on millions of them, thus costs one row per instant. Instants are
    lagged within fixed time slices; the first of a slice takes the latest one of the nearest earlier
    slice. That carry table has one row per slice: the time span bounds it, not the number of rows.
    Rows without a time are left out.
    """
    parts = list(partition_cols)
    rest = F.struct(*[F.col(name) for name, _ in order if name != time_col])
    epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                             F.col(time_col))
    instants = (df.groupBy(*parts, time_col).agg(F.min(rest).alias("_first"))
                  .withColumn(_B, F.floor(epoch / F.lit(bucket_seconds)).cast("long")))
    keys = parts + [_B]
    last = instants.groupBy(*keys).agg(F.max(time_col).alias("_last"))
    w_prev = (Window.partitionBy(*parts) if parts else Window.partitionBy()).orderBy(_B)
    carry = last.select(*keys, F.lag("_last").over(w_prev).alias("_carry"))
    lagged = instants.withColumn("_lag", F.lag(time_col).over(Window.partitionBy(*keys).orderBy(time_col)))
    before = (lagged.join(checked_broadcast(carry, MAX_BROADCAST_SLICES), keys)
                    .select(*parts, time_col, "_first", F.coalesce("_lag", "_carry").alias("_before")))
    previous = F.when(rest.eqNullSafe(F.col("_first")), F.col("_before")).otherwise(F.col(time_col))
    return df.join(before, [*parts, time_col]).select(*df.columns, previous.alias(out_col))
