"""Finding secrets in texts with one automaton for all rules.

The regular expressions of all rules become one deterministic automaton over bytes: a parser gives
a machine with free moves, the subset construction makes it deterministic, and equal states are
merged.  It looks for all rules from every byte on at once, so a text is read once, whatever the
number of rules.  It tells that a rule is met as soon as the first character of its value is read.

Bytes that no rule can match, such as line feeds, bound every match.  They lead to the automaton's
first state from everywhere, so a batch of texts is cut behind some of them into lanes, which step
through the automaton side by side.  Where a rule is met, its expression tells between the bounds
around that place where its matches start and end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 16_000_000  # of text scanned at once
LANE_BYTES = 2_048
FEW_LANES = 48  # below this, lanes are cheaper one by one


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``pattern`` may hold literals, escapes, classes, groups, ``|``, ``?``,
    ``*``, ``+`` and ``{n}`` or ``{n,}``, all of ASCII.  A match counts if its last group, or all of
    it if there is none, has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         12, any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]+", 16),
    # Formats that their issuers publish.
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", 0),
    Rule("github", "(ghp|gho|ghu|ghs|ghr|github_pat)_([A-Za-z0-9_]+)", 36),
    Rule("gitlab", "glpat-([A-Za-z0-9_-]+)", 20),
    Rule("slack", "xox[abprs]-([A-Za-z0-9-]+)", 20),
    Rule("google", "AIza([A-Za-z0-9_-]+)", 35),
    Rule("stripe", "(sk|rk)_live_([A-Za-z0-9]+)", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.([A-Za-z0-9_-]+)", 20),
    Rule("url_login", r"://[A-Za-z0-9._-]+:([A-Za-z0-9!$%*+._~-]+)@", 6),
)


@dataclass
class _Machine:
    """A machine with free moves; state 0 is the first."""

    steps: list[list[tuple[frozenset[int], int]]] = field(default_factory=lambda: [[]])
    free: list[list[int]] = field(default_factory=lambda: [[]])

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1


class _Parser:
    """Adds the machine of a pattern to ``machine``.  Every method takes the state it starts from
    and returns the one it ends in."""

    def __init__(self, machine: _Machine, pattern: str, any_case: bool):
        self.machine, self.text, self.at, self.any_case = machine, pattern, 0, any_case

    def peek(self, *wanted: str) -> bool:
        return self.at < len(self.text) and self.text[self.at] in wanted

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self, start: int) -> int:
        end = self.machine.state()
        while True:
            self.machine.free[self.sequence(start)].append(end)
            if not self.peek("|"):
                return end
            self.take()

    def sequence(self, start: int) -> int:
        while self.at < len(self.text) and not self.peek("|", ")"):
            start = self.repeated(start)
        return start

    def repeated(self, start: int) -> int:
        first = self.at
        free, after = self.machine.free, self.machine.state()
        free[start].append(after)  # a state of its own, so that loops return nowhere else
        end = self.single(after)
        if self.peek("?"):
            self.take()
            free[after].append(end)
        elif self.peek("*", "+"):
            if self.take() == "*":
                free[after].append(end)
            free[end].append(after)
            start, end = end, self.machine.state()
            free[start].append(end)
        elif self.peek("{"):
            behind = self.text.index("}", self.at) + 1
            n, comma, most = self.text[self.at + 1 : behind - 1].partition(",")
            if most:
                raise ValueError(f"no upper bounds in patterns: {self.text}")
            for i in range(int(n) - 1):
                self.at, after = first, end
                end = self.single(end)
            if comma:
                free[end].append(after)
            self.at = behind
        return end

    def single(self, start: int) -> int:
        char = self.take()
        if char == "(":
            end = self.choice(start)
            self.take()
            return end
        end = self.machine.state()
        found = self.byte_class() if char == "[" else {self.byte(char)}
        if self.any_case:
            found |= {ord(chr(x).swapcase()) for x in found if chr(x).isalpha()}
        self.machine.steps[start].append((frozenset(found), end))
        return end

    def byte(self, char: str) -> int:
        if char == "\\":
            char = self.take()
            if char == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
            if char.isalnum():
                raise ValueError(f"unknown escape in {self.text}")
        return ord(char)

    def byte_class(self) -> set[int]:
        found = set()
        while not self.peek("]"):
            low = high = self.byte(self.take())
            if self.peek("-") and self.text[self.at + 1] != "]":
                self.take()
                high = self.byte(self.take())
            found.update(range(low, high + 1))
        self.take()
        return found


@dataclass(frozen=True)
class Automaton:
    """``table[state, byte]`` is the next state and ``met[state]`` has a bit for each rule that is
    met there.  State 0 is the first.  ``resets`` marks the bytes that no rule can match."""

    table: np.ndarray
    met: np.ndarray
    resets: np.ndarray


def combine(patterns: Sequence[tuple[str, bool]]) -> Automaton:
    """The smallest automaton that looks for all patterns, each given with whether the case of
    letters is ignored, from every byte on."""
    machine, ends = _Machine(), {}
    for i, (pattern, any_case) in enumerate(patterns):
        start = machine.state()
        machine.free[0].append(start)
        ends[_Parser(machine, pattern, any_case).choice(start)] = 1 << i

    def reach(states: set[int]) -> frozenset[int]:
        reached, new = set(states), list(states)
        while new:
            for x in machine.free[new.pop()]:
                if x not in reached:
                    reached.add(x)
                    new.append(x)
        return frozenset(x for x in reached if machine.steps[x] or x in ends)

    first = reach({0})
    known, rows, met = {first: 0}, [], []
    todo = [first]
    for states in todo:  # grows as new sets are found
        met.append(sum(ends.get(x, 0) for x in states))
        targets: list[set[int]] = [set() for _ in range(256)]
        for x in states | first:
            for chars, end in machine.steps[x]:
                for char in chars:
                    targets[char].add(end)
        found: dict[frozenset[int], int] = {}
        row = np.zeros(256, np.int64)
        for char in range(128):
            if targets[char]:
                key = frozenset(targets[char])
                if key not in found:
                    closed = reach(key)
                    if closed not in known:
                        known[closed] = len(todo)
                        todo.append(closed)
                    found[key] = known[closed]
                row[char] = found[key]
        rows.append(row)
    used = {char for steps in machine.steps for chars, _ in steps for char in chars}
    table, met = _merged(np.array(rows), np.array(met))
    return Automaton(table, met, ~np.isin(np.arange(256), list(used)))


def _merged(table: np.ndarray, met: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges states that no text can tell apart."""
    block = np.unique(met, return_inverse=True)[1]
    while True:
        new = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
        if new.max() == block.max():
            break
        block = new
    order = np.argsort(np.unique(block, return_index=True)[1])  # number blocks by their first state
    block = np.argsort(order)[block]
    of_block = np.unique(block, return_index=True)[1]
    return block[table[of_block]].astype(np.int32), met[of_block]


def run(automaton: Automaton, data: np.ndarray) -> np.ndarray:
    """The state after every byte of ``data``, from state 0 on."""
    states = np.zeros(len(data), np.int32)
    cuts = np.flatnonzero(automaton.resets[data]) + 1
    wanted = np.searchsorted(cuts, np.arange(LANE_BYTES, len(data), LANE_BYTES))
    starts = np.unique(np.concatenate([[0], cuts[wanted[wanted < len(cuts)]]]))
    sizes = np.diff(starts, append=len(data))
    by_size = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[by_size], sizes[by_size]
    flat, now = automaton.table.ravel(), np.zeros(len(starts), np.int32)
    lanes, step = int((sizes > 0).sum()), 0
    while lanes >= FEW_LANES:
        at = starts[:lanes] + step
        now = flat[now[:lanes] * 256 + data[at]]
        states[at] = now
        step += 1
        lanes = int(np.searchsorted(-sizes, -step))
    rows = automaton.table.tolist() if lanes else []
    for lane in range(lanes):
        at, end, state = starts[lane] + step, starts[lane] + sizes[lane], int(now[lane])
        found = []
        for byte in data[at:end].tobytes():
            state = rows[state][byte]
            found.append(state)
        states[at:end] = found
    return states


def first_part(rule: Rule) -> str:
    """The pattern up to the first character of a value at its end.  A class alone is met at its
    full length, as its first character is almost everywhere."""
    alone = re.fullmatch(r"(\[[^]]*\])\+", rule.pattern)
    if alone:
        return f"{alone[1]}{{{rule.least}}}"
    return re.sub(r"\+(\)?)$", r"\1", rule.pattern)


class Scanner:
    """Finds the spans of all rules in UTF-8 texts."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.automaton = combine([(first_part(r), r.any_case) for r in rules])
        if not self.automaton.resets[10]:
            raise ValueError("no rule may match a line feed, which stands between texts")
        flags = [re.IGNORECASE if r.any_case else 0 for r in rules]
        self.exact = [re.compile(r.pattern.encode(), f) for r, f in zip(rules, flags, strict=True)]

    def spans(self, texts: Sequence[bytes]) -> list[list[tuple[int, int, int]]]:
        """(start, rule, end) of every match in each text, in this order, counted in bytes."""
        whole = b"\n".join([*texts, b""])
        data, found = np.frombuffer(whole, np.uint8), [[] for _ in texts]
        met = self.automaton.met[run(self.automaton, data)]
        hits, bounds = np.flatnonzero(met), np.flatnonzero(self.automaton.resets[data])
        begins = np.cumsum([0, *(len(x) + 1 for x in texts)])
        stretch = np.searchsorted(bounds, hits)
        for i, rule in enumerate(self.rules):
            for s in np.unique(stretch[met[hits] >> i & 1 == 1]):
                start = int(bounds[s - 1]) + 1 if s else 0
                text = int(np.searchsorted(begins, start, "right")) - 1
                shift = int(begins[text])
                for m in self.exact[i].finditer(whole, start, int(bounds[s])):
                    value = m.span(self.exact[i].groups)
                    if value[1] - value[0] >= rule.least:
                        found[text].append((m.start() - shift, i, m.end() - shift))
        return [sorted(x) for x in found]


def find_secrets(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, the (kind, start, end) of every secret by
    start, then in the order of the rules.  Ends are exclusive; both count code points.

    The matches of a rule are the leftmost ones that do not overlap; those whose value is too short
    are then left out.  Different rules may overlap.  A NULL text is empty; repeated rows stay, and
    a NULL id stays NULL."""
    scanner = Scanner(rules)  # compiled once; tasks get the finished tables

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].map(lambda x: (x or "").encode("utf-8", "surrogatepass"))
            for _, part in texts.groupby(texts.map(len).cumsum() // BATCH_BYTES):
                spans = [
                    [{"kind": rules[i].kind, "start": s, "end": e} for s, i, e in _in_characters(x, found)]
                    for x, found in zip(part, scanner.spans(part.tolist()), strict=True)
                ]
                yield pd.DataFrame({"doc_id": batch["doc_id"].loc[part.index], "spans": spans})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )


def _in_characters(text: bytes, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Spans by start, counted in characters instead of bytes.  Matches themselves are ASCII."""
    at, before = 0, 0
    for start, rule, end in spans:
        before += len(text[at:start].decode("utf-8", "surrogatepass"))
        at = start
        yield before, rule, before + end - start
