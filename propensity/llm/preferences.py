"""Preference pairs as a shared prompt and two masked completions.

Chosen and rejected conversations usually share their first turns. These are rendered once, as the
prompt; what follows is rendered per side, with the character spans a model should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


def gather_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation with its ``turns`` in order.

    Exact repeats of a turn count once. Different rows with one turn number follow each other by role
    and text; turns without a number come first.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return turns.groupBy(id_col).agg(F.sort_array(F.collect_set(turn)).alias("turns")).select(
        id_col, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _render(turns: Column) -> Column:
    """Each turn as its opening marker, its text and its closing marker."""
    return F.transform(turns, lambda t: F.struct(
        F.concat(F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n")).alias("open"),
        F.concat(F.coalesce(t["text"], F.lit("")), F.lit("<|end|>\n")).alias("body"),
        F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learn")))


def _joined(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.concat(p["open"], p["body"])), "")


def _mask(parts: Column) -> Column:
    """Spans of the assistant's words and closing markers, in characters from the completion's start."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["open"])
        end = begin + F.length(part["body"])
        return F.struct(end.alias("at"), F.when(part["learn"], F.concat(
            done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(parts, start, step, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """Replace two columns of turns by a prompt and two completions with their masks.

    The prompt holds the longest common run of first turns, compared by role and text, nulls equal to
    nulls. Adds ``shared_turns``, ``prompt``, ``chosen_text``, ``chosen_mask``, ``rejected_text`` and
    ``rejected_mask``, in place of columns of those names; other columns and all rows stay. A null
    conversation counts as one without turns. Equal conversations yield two empty completions, and
    conversations that part at once an empty prompt.
    """
    empty = F.array().cast(TURNS)
    sides = pairs.withColumns({"_chosen": F.coalesce(F.col(chosen_col), empty),
                               "_rejected": F.coalesce(F.col(rejected_col), empty)})
    shorter = F.least(F.size("_chosen"), F.size("_rejected"))
    parting = F.array_position(F.zip_with("_chosen", "_rejected", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.least(F.when(parting > 0, parting - 1).otherwise(shorter), shorter).cast("int")
    sides = sides.withColumn("shared_turns", shared)
    rest = {name: F.slice(name, F.col("shared_turns") + 1, F.size(name)) for name in ("_chosen", "_rejected")
            } | {"_prompt": F.slice("_chosen", F.lit(1), F.col("shared_turns"))}
    parts = sides.withColumns({name: _render(turns) for name, turns in rest.items()})
    return parts.withColumns({
        "prompt": _joined(F.col("_prompt")),
        "chosen_text": _joined(F.col("_chosen")), "chosen_mask": _mask(F.col("_chosen")),
        "rejected_text": _joined(F.col("_rejected")), "rejected_mask": _mask(F.col("_rejected")),
    }).drop("_chosen", "_rejected", "_prompt", chosen_col, rejected_col)
