"""Repair of conversations: the cheapest edits that make turns alternate between user and assistant.

A repaired conversation is empty or has one optional system turn followed by pairs of a user and an
assistant turn. Its roles are thus one of few strings, one or two per length. The turns are aligned with
each string whose length can still be best (Wagner-Fischer), inside a band around the diagonal that the
lowest cost so far allows (Ukkonen). Every string that ties has its edits traced back, and the first
audit in ASCII order wins.

A long conversation is aligned piece by piece, once for each role that may come before and after a
piece, so the work grows with its length and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, UNMENDED = 3, 3, 4, 3
# Turns aligned at once.
PIECE = 8
_LEGAL = {"su", "ua", "au"}
_SPACE = " \t\n\v\f\r"
_NEVER = float("inf")


def _targets(before: str, after: str) -> Iterator[str]:
    """Role strings in order of length that lead from the role ``before`` to the role ``after``; '' is none."""
    if before == after:
        yield ""
    if before == "" and after == "s":
        yield "s"
    if after not in ("u", "a"):
        return
    heads = [""] if before else ["", "s"]
    length = 1
    while True:
        tail = ("ua" * length)[-length:] if after == "a" else ("au" * length)[-length:]
        if (tail[0] == "a") == (before == "u"):
            yield from (head + tail for head in heads)
        length += 1


def _indels(surplus: int) -> int:
    """Cost of making a string longer by ``surplus`` letters, or shorter by ``-surplus``."""
    return INSERT * surplus if surplus > 0 else -DELETE * surplus


def _align(turns: str, target: str, limit: float) -> tuple[float, str] | None:
    """Cheapest alignment of turns with one role string, if it costs ``limit`` at most, and its audit.

    A turn is the initial of its role, in upper case if its text is truncated.
    """
    n, m = len(turns), len(target)
    # Cells further from the diagonal need more insertions and deletions than the limit pays for.
    band = [d for d in range(-n, m + 1) if _indels(d) + _indels(m - n - d) <= limit]
    if not band:
        return None
    low, high = band[0], band[-1]
    rest: list[dict[int, float]] = [{} for _ in range(n + 2)]

    def choices(i: int, j: int) -> list[tuple[str, float, int, int]]:
        """Edits possible before turn ``i`` and letter ``j``, in ASCII order."""
        out = []
        if i < n:
            out.append(("D", DELETE + rest[i + 1].get(j, _NEVER), i + 1, j))
        if j < m and target[j] != "s":
            out.append(("I", INSERT + rest[i].get(j + 1, _NEVER), i, j + 1))
        if i < n and j < m:
            after = rest[i + 1].get(j + 1, _NEVER) + (UNMENDED if turns[i].isupper() else 0)
            if turns[i].lower() == target[j]:
                out.append(("K", after, i + 1, j + 1))
            if target[j] != "s":
                out.append(("R", REROLE + after, i + 1, j + 1))
        return out

    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            rest[i][j] = 0 if (i, j) == (n, m) else min((c for _, c, _, _ in choices(i, j)), default=_NEVER)
    cost = rest[0].get(0, _NEVER)
    if cost > limit or cost == _NEVER:
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (n, m):
        edit, _, i, j = next(c for c in choices(i, j) if c[1] == rest[i][j])
        audit.append(edit)
    return cost, "".join(audit)


@lru_cache(maxsize=100_000)
def _align_piece(turns: str, before: str, after: str) -> tuple[float, str] | None:
    """Cheapest way, ties by audit, to turn a piece into a legal run of roles between two given ones."""
    best = None
    for target in _targets(before, after):
        surplus = len(target) - len(turns)
        if best and surplus > 0 and _indels(surplus - 1) > best[0]:
            break
        if best and _indels(surplus) > best[0]:
            continue
        found = _align(turns, target, best[0] if best else _NEVER)
        best = min(filter(None, (best, found)), default=None)
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns given by the initials of their roles.

    An upper-case initial marks a truncated text, ``x`` any other role and ``-`` a turn that must go. The
    audit has one letter per edit: Delete, Insert, Keep or Rerole.
    """
    best = {"": (0, "")}
    for at in range(0, max(len(turns), 1), PIECE):
        piece = turns[at:at + PIECE]
        staying = piece.replace("-", "")
        ends = ("", "a") if at + PIECE >= len(turns) else ("", "s", "u", "a")
        ways: dict[str, tuple[int, str]] = {}
        for before, (cost, audit) in best.items():
            for after in ends:
                found = _align_piece(staying, before, after)
                if found:
                    way = (cost + found[0], audit + _with_deletions(piece, found[1]))
                    ways[after] = min(way, ways.get(after, way))
        best = {after: (cost + DELETE * piece.count("-"), audit) for after, (cost, audit) in ways.items()}
    return min(best.values())


def _with_deletions(piece: str, audit: str) -> str:
    """The audit of a piece with the deletions of the turns that must go, each as early as it can stand."""
    out, edits = [], iter(audit)
    for turn in piece:
        if turn == "-":
            out.append("D")
            continue
        for edit in edits:
            out.append(edit)
            if edit != "I":
                break
    return "".join(out) + "".join(edits)


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn after the edits of an audit."""
    source, last = iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(source)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield role, text


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given as roles and texts in order."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    seen, initials = set(), []
    for turn in turns:
        role, text = turn
        words = text.rstrip(_SPACE)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if not words:
            fault, initial = "blank", "-"
        elif turn in seen:
            fault, initial = "duplicate", "-"
        elif words[-1] not in ".!?":
            fault, initial = "truncated", initial.upper()
        else:
            fault = None
        if fault:
            faults[fault] += 1
        seen.add(turn)
        initials.append(initial)
    cost, audit = cheapest_edits("".join(initials))
    illegal = sum(a[0][:1] + b[0][:1] not in _LEGAL for a, b in pairwise(turns))
    return {**faults, "illegal": illegal, "cost": cost, "audit": audit,
            "turns": [{"role": role, "text": text} for role, text in repaired_turns(turns, audit)]}


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation with its faults, the cheapest repair and the repaired ``turns``.

    Rows are taken by turn number, those without a number first and ties by role and text. A row counts
    under its first fault: ``blank`` has no text, ``duplicate`` repeats role and text of an earlier row
    and ``truncated`` does not end in ``.``, ``!`` or ``?``. ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles may not follow each other. ``audit`` has one letter per edit: Delete
    (cost 4, a must for blank and repeated rows), Insert an empty turn (3), Keep (0), Rerole (3); a
    truncated row that stays adds 3.

    Null roles and texts count as empty. Rows without an id form one conversation. Other columns are
    ignored, and an empty table gives an empty result. Conversations are read one after the other, and
    one must fit in a task's memory.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    id_type = rows.schema["id"].dataType
    order = [F.col(c).asc_nulls_first() for c in ("id", "turn", "role", "text")]
    schema = (f"id {id_type.simpleString()}, {', '.join(f'{name} long' for name in _COUNTS)}, audit string, "
              "turns array<struct<role: string, text: string>>")

    def conversation(key, held: list[dict]) -> dict:
        numbers = [r["turn"] for r in held if r["turn"] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        return {"id": key, "gaps": gaps, **repair([(r["role"], r["text"]) for r in held])}

    def run(batches):
        key, held, columns = None, [], None
        for batch in batches:
            columns = pa.schema([batch.schema.field("id"), *[(name, pa.int64()) for name in _COUNTS],
                                 ("audit", pa.string()), ("turns", _TURNS)])
            done = []
            for row in batch.to_pylist():
                if held and row["id"] != key:
                    done.append(conversation(key, held))
                    held = []
                key = row["id"]
                held.append(row)
            yield pa.RecordBatch.from_pylist(done, columns)
        if held:
            yield pa.RecordBatch.from_pylist([conversation(key, held)], columns)

    return (rows.repartition("id").sortWithinPartitions(*order).mapInArrow(run, schema)
                .withColumnRenamed("id", id_col))
