"""Rows whose partner row is missing: what inner joins lose and left joins leave blank without notice."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.functions.ordering import checked_broadcast

# Most values without a partner that are broadcast; more are joined by a shuffle.
MAX_BROADCAST_VALUES = 2_000_000

# (source table, column, target table, column that should hold the source's values)
LINKS = (
    ("applications", "member_id", "members", "id"),
    ("excluded_members", "member_id", "members", "id"),
    ("member_states", "member_id", "members", "id"),
    ("member_locations", "member_id", "members", "id"),
    ("member_occupations", "member_id", "members", "id"),
    ("users", "media_user_id", "members", "id"),
    ("access_logs", "media_user_id", "members", "id"),
    ("access_logs", "user_id", "users", "user_id"),
    ("sessions", "master_user_id", "users", "master_user_id"),
    ("access_logs", "access_id", "event_scroll_summaries", "access_id"),
    ("event_scroll_summaries", "access_id", "access_logs", "access_id"),
)


def values_without_partner(tables: dict[str, DataFrame], links=LINKS) -> list[DataFrame]:
    """Per link, the distinct non-null values of its source column that occur nowhere in its target column.

    One aggregation finds out which columns hold a value, so each table is read and shuffled once for all its links.
    """
    ends = list(dict.fromkeys(end for source, column, target, key in links for end in ((source, column), (target, key))))
    bits = {end: 1 << i for i, end in enumerate(ends)}
    parts = []
    for name in dict.fromkeys(name for name, _ in ends):
        own = {column: bit for (table, column), bit in bits.items() if table == name}
        bit = F.coalesce(*[F.when(F.col("column") == column, bit) for column, bit in own.items()])
        parts.append(tables[name].unpivot([], list(own), "column", "value")
                     .where(F.col("value").isNotNull()).select("value", bit.alias("held_by")))
    holders = reduce(DataFrame.union, parts).groupBy("value").agg(F.bit_or("held_by").alias("held_by"))
    lost = [F.col("held_by").bitwiseAND(bits[source, column] | bits[target, key]) == bits[source, column]
            for source, column, target, key in links]
    holders = holders.where(reduce(or_, lost)).checkpoint()
    return [holders.where(here).select(F.col("value").alias(link[1])) for here, link in zip(lost, links, strict=True)]


def rows_without_partner(source: DataFrame, column: str, target: DataFrame, target_column: str,
                         lost: DataFrame | None = None) -> DataFrame:
    """Rows of ``source`` whose non-null ``column`` occurs nowhere in ``target_column``, all columns kept.

    Only distinct values are compared, so whole rows need not move: the values without a partner, usually few,
    are sent to the source's rows. Repeats in the target change nothing. ``lost`` holds those values if
    :func:`values_without_partner` has found them already.
    """
    if lost is None:
        lost, = values_without_partner({"source": source, "target": target},
                                       [("source", column, "target", target_column)])
    return source.join(checked_broadcast(lost, MAX_BROADCAST_VALUES), column, "left_semi").select(*source.columns)


def source_counts(tables: dict[str, DataFrame], links=LINKS) -> dict[tuple[str, str], tuple[int, int]]:
    """Rows of the table and rows without a value, by (table, column) of each link's source; one pass over each table."""
    columns: dict[str, list[str]] = {}
    for source, column, _, _ in links:
        columns.setdefault(source, []).append(column)
    rows = reduce(DataFrame.union, [
        tables[name].agg(F.lit(name).alias("name"), F.count("*").alias("rows"),
                         F.array(*[F.count_if(F.col(c).isNull()) for c in own]).alias("nulls"))
        for name, own in columns.items()]).collect()
    return {(r["name"], c): (r["rows"], n) for r in rows for c, n in zip(columns[r["name"]], r["nulls"], strict=True)}


def link_counts(source: DataFrame, missing: DataFrame, column: str, counted: tuple[int, int] | None = None) -> DataFrame:
    """One row: rows of the source, rows without a value, rows without a partner and their distinct values.

    ``counted`` gives the first two if :func:`source_counts` has them already.
    """
    if counted is None:
        counted, = source_counts({"source": source}, [("source", column, "", "")]).values()
    rows, nulls = [F.lit(n).cast("long") for n in counted]
    return missing.agg(rows.alias("row_count"), nulls.alias("null_rows"), F.count("*").alias("missing_rows"),
                       F.count_distinct(column).alias("missing_values"))
