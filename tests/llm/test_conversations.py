"""Repaired conversations against a search through all repairs.  All turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
from functools import lru_cache

import numpy as np
import pytest

from fleetrecon.llm import conversations
from fleetrecon.llm.conversations import repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, kind string, cost int"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        words = (text or "").strip(" \t\n\x0b\x0c\r")
        out.append(
            "blank" if not words else "duplicate" if (role, text) in seen
            else None if words[-1] in ".!?" else "truncated"
        )
        seen.add((role, text))
    return out


def best_repair(turns):
    """(cost, audit, repaired turns) by trying every edit everywhere."""
    faults = faults_of(turns)

    @lru_cache(None)
    def rest(i, last, inserts):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def add(cost, edit, turn, *then):
            behind = rest(*then)
            if behind:
                ways.append((cost + behind[0], edit + behind[1], (turn, *behind[2]) if turn else behind[2]))

        made = {"u": "user", "a": "assistant"}[NEXT[last][-1]]
        if inserts:
            add(3, "I", (made, ""), i, made[0], inserts - 1)
        if i < len(turns):
            role, text = turns[i]
            add(4, "D", None, i + 1, last, 2)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] else 0
                add(3 + extra, "R", (made, text), i + 1, made[0], 2)
                if role and role[0] in NEXT[last]:
                    add(extra, "K", (role, text), i + 1, role[0], 2)
        return min(ways) if ways else None

    return rest(0, "", 2)


def report_of(rows):
    rows = sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))
    turns = [r[1:] for r in rows]
    cost, audit, repaired = best_repair(turns)
    faults = faults_of(turns)
    numbers = {r[0] for r in rows} - {None}
    first = [(r or "")[:1] for r, _ in turns]
    text = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(first)), cost, audit,
        hashlib.sha256(text.encode()).hexdigest(),
    )


def made_conversations(n):
    rng = random.Random(5)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "and then", " \n", None, "", "Why? ", "über", "A.\x0b", "nb "]
    return {
        c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts + [f"Text {rng.random()}."] * 9))
            for _ in range(rng.randrange(1, 11))]
        for c in [None, *range(n)]
    }


def reports(spark, rows):
    df = spark.createDataFrame([(c, *r, "x", 1) for c, r in rows], SCHEMA).repartition(3)
    return {r[0]: tuple(r)[1:] for r in repair_reports(repair_conversations(df)).collect()}


def test_reports_match_a_search_through_all_repairs(spark):
    made = made_conversations(300)
    got = reports(spark, [(c, r) for c, turns in made.items() for r in turns])
    assert got == {c: report_of(turns) for c, turns in made.items()}


@pytest.mark.parametrize("block, at_once", [(7, 50), (64, 1)])
def test_blocks_and_batches_change_nothing(monkeypatch, block, at_once):
    rng = np.random.default_rng(3)
    kinds = rng.choice([1, 2, 3, 4, 9, 10, 16], 900)
    begins = np.flatnonzero(rng.random(900) < 0.1)
    begins[0] = 0
    whole = conversations.cheapest_edits(kinds, begins)
    monkeypatch.setattr(conversations, "BLOCK", block)
    for a, b in zip(whole, conversations.cheapest_edits(kinds, begins), strict=True):
        assert (a == b).all()


def test_a_very_long_conversation_and_an_empty_table(spark):
    long = [(i, ("user", "assistant")[i % 2], f"Turn {i}." * 20) for i in range(60_001)]
    got = reports(spark, [(1, r) for r in long] + [(2, (0, "user", "Hello."))])
    assert got[1][:6] == (0, 0, 0, 0, 0, 3) and got[1][6] == "K" * 60_001 + "I"
    assert got[2][6] == "KI"
    assert reports(spark, []) == {}


def test_edits_carry_the_repaired_turns(spark):
    rows = [(1, 0, "tool", "Hi.", "x", 1), (1, 3, "user", " ", "x", 1), (1, 4, "assistant", "Bye", "x", 1)]
    got = [tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [
        ("R", 3, None, 0, "tool", "user", "Hi."),
        ("D", 4, "blank", 3, "user", "user", " "),
        ("K", 3, "truncated", 4, "assistant", "assistant", "Bye"),
    ]
