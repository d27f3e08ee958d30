"""Cheapest repairs of made-up conversations, against every possible sequence of edits."""

from __future__ import annotations

import random

import pytest

from propensity.llm import repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns):
    best = (4 * len(turns), "D" * len(turns))

    def go(i, last, cost, audit, inserts):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and last in ("", "a"):
            best = min(best, (cost, audit))
        for role in FOLLOWS[last]:
            if inserts < 4 and role != "s":
                go(i, role, cost + 3, audit + "I", inserts + 1)
        if i < len(turns):
            go(i + 1, last, cost + 4, audit + "D", inserts)
            mend = 3 if turns[i].isupper() else 0
            for role in FOLLOWS[last] if turns[i] != "-" else "":
                if role == turns[i].lower():
                    go(i + 1, role, cost + mend, audit + "K", inserts)
                if role != "s":
                    go(i + 1, role, cost + 3 + mend, audit + "R", inserts)

    go(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("piece", [8, 2])
def test_repairs_equal_exhaustive_search(monkeypatch, piece):
    monkeypatch.setattr(repair, "PIECE", piece)
    rng = random.Random(4)
    for length in range(7):
        for _ in range(60):
            turns = "".join(rng.choice("suaSUAxX-ua") for _ in range(length))
            assert repair.cheapest_edits(turns) == _cheapest(turns), turns


def test_long_conversations_equal_one_alignment(monkeypatch):
    rng = random.Random(5)
    turns = ["".join(rng.choice("uauauasUA-x") for _ in range(20)) for _ in range(10)]
    pieces = [repair.cheapest_edits(t) for t in turns]
    monkeypatch.setattr(repair, "PIECE", 20)
    assert pieces == [repair.cheapest_edits(t) for t in turns]


def test_conversations_with_faults(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "More?"),
            (2, None, None, None), (2, None, "user", " \n"), (3, 2, "assistant", "Yes!"), (3, 1, "user", "Is it"),
            (None, 1, "system", "Be kind."), (4, 1, "tool", "Done.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id int, turn int, role string, text string, id string")
    got = {r["conv_id"]: r for r in repair.repair_conversations(turns.repartition(3)).collect()}
    brief = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in got.items()}
    assert brief == {1: (2, 0, 1, 0, 1, 7, "KKDKI"), 2: (0, 2, 0, 0, 1, 8, "DD"), 3: (0, 0, 0, 1, 0, 3, "KK"),
                     None: (0, 0, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 4, "D")}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "Hi."), ("assistant", "Hello."), ("user", "More?"), ("assistant", "")]
    assert repair.repair_conversations(turns.limit(0)).count() == 0
