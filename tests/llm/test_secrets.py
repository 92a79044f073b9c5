"""The combined automaton against the expressions themselves.  All secrets are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fleetrecon.llm import secrets
from fleetrecon.llm.secrets import RULES, Rule, Scanner, combine, find_secrets, run
from tests.llm.rows import documents, odd_documents

PARTS = ("password passwd secret token api_key apikey TOKEN PassWord : = == \" ' AKIA ABCDEFGH12 0123456789abcdef "
         "deadbeef abc . _ - / + é 漢 ghp_ xoxb- glpat- eyJ eyJabc.eyJabc. :// user:pass @ -----BEGIN RSA "
         "PRIVATE KEY----- AIza sk_live_ Zz9").split() + [" ", "  ", "\n", "\t", "x" * 40]


def spans_of(text, rules=RULES):
    found = []
    for i, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
            if len(m[m.re.groups] or "") >= rule.least:
                found.append((m.start(), i, m.end()))
    return [(rules[i].kind, s, e) for s, i, e in sorted(found)]


def made_texts(n):
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(n)]


def test_spans_match_the_expressions(spark):
    texts = made_texts(4000)
    rows = [(i, t, None, None, 0, None, 0) for i, t in enumerate(texts)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(documents(spark, rows)).collect()}
    assert got == {i: spans_of(t) for i, t in enumerate(texts)}
    assert {kind for spans in got.values() for kind, _, _ in spans} >= {"assign", "access", "hex", "github", "jwt"}


def test_odd_rows_and_an_empty_table(spark):
    rows = [*odd_documents(), (None, "token: abcdefghijkl", None, None, 0, None, 0)]
    got = find_secrets(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    assert [[tuple(s) for s in r.spans] for r in got if r.doc_id is None] == [[("assign", 0, 19)]]
    assert find_secrets(documents(spark, [])).count() == 0


@pytest.mark.parametrize("lane", [3, 50, 10**6])
def test_lanes_give_the_states_of_one_pass(monkeypatch, lane):
    monkeypatch.setattr(secrets, "LANE_BYTES", lane)
    automaton = combine([(secrets.first_part(r), r.any_case) for r in RULES])
    data = np.frombuffer("\n".join(made_texts(300)).encode(), np.uint8)
    state, wanted = 0, []
    for byte in data:
        state = automaton.table[state, byte]
        wanted.append(state)
    assert (run(automaton, data) == wanted).all()


def test_automaton_is_met_where_expressions_end():
    patterns = ["ab*c", "a(b|cd)?e", "x{3}", "[a-c]{2,}d", "(ab)+c", r"\x41\.?z"]
    automaton = combine([(p, False) for p in patterns])
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("abcdexA.z", k=rng.randrange(1, 12)))
        state = 0
        for i, byte in enumerate(text.encode(), 1):
            state = automaton.table[state, byte]
            met = {j for j, p in enumerate(patterns) if re.search(f"(?:{p})$", text[:i])}
            assert met == {j for j in range(len(patterns)) if automaton.met[state] >> j & 1}, text[:i]


def test_rules_must_not_match_line_feeds():
    with pytest.raises(ValueError):
        Scanner([Rule("bad", r"a\x0Ab")])
