"""Repairing the structure of conversations with the fewest edits.

A sound conversation may start with a system turn, and then user and assistant take turns, the
assistant last: the initials of the roles read ``(s?(ua)+)?``.  Each turn is kept, given another
role or deleted, and empty turns may be inserted.  Every edit has a cost.  Of the cheapest repairs,
the one whose audit, the initials of its edits in order, comes first is taken.

The turns are sorted within their conversation.  A pass from the last turn to the first gives the
cost of the cheapest rest from every node, which is a place between turns and what may follow there.
The optimal arcs between nodes are the edits that keep to these costs.  Prefix doubling then ranks
the nodes by the first 1, 2, 4, ... edits of their least audit, while it doubles their pointers.
The ranks select the arc of each node, and the doubled pointers give all nodes of the least path.

The audit and the digest of a conversation need its turns in order, so a conversation goes through
one task.  It does so as a stream: texts wait in a file that goes to disk when it grows, and only
some bytes a turn stay in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping a turn has none

# What a node stands behind: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = ((SYSTEM, USER), (USER,), (ASSISTANT,), (USER,))  # the turns that may follow it
MADE = (USER, USER, ASSISTANT, USER)  # the one that an edit can make there
D, I, K, R = range(4)  # edits, in the order of their initials
INITIALS = np.array(list("DIKR"))
NO_ARC = -1

OTHER_ROLE, CUT_OFF, MUST_GO = 4, 8, 16  # kinds of turns: SYSTEM to OTHER_ROLE, CUT_OFF added or not

TURNS_AT_ONCE = 50_000
BLOCK = 65_536  # places whose nodes are ranked together
IN_MEMORY = 64_000_000  # bytes of texts

_TURNS = "conv_id long, turn long, role string, text string"
_EDITS = "conv_id long, edit string, cost int, fault string, turn long, old_role string, role string, text string"


class Arcs:
    """The optimal arcs of all nodes at a place, given the costs at the place behind it.

    Only differences between the costs of a place matter, and few different ones occur.  So each
    tuple of costs has a number, and each step over a turn is worked out once."""

    def __init__(self):
        self.costs: list[tuple[int, ...]] = []
        self.to: list[list[list[int]]] = []
        self.known: dict[tuple[int, int], tuple[int, int]] = {}
        self.end = self._place([[(0, None, None)], [], [], [(0, None, None)]])

    def step(self, behind: int, kind: int) -> tuple[int, int]:
        """The numbers of the costs and of the arcs at the place before a turn."""
        if (behind, kind) not in self.known:
            rest, extra = self.costs[behind], TRUNCATED if kind & CUT_OFF else 0
            ways = []
            for node in range(4):
                ways.append([(DELETE + rest[node], D, node)])
                if kind != MUST_GO:
                    ways[node].append((RELABEL + extra + rest[MADE[node]], R, MADE[node]))
                    if kind % CUT_OFF in KEPT[node]:
                        role = kind % CUT_OFF
                        ways[node].append((extra + rest[role], K, role))
            self.known[behind, kind] = self._place(ways)
        return self.known[behind, kind]

    def _place(self, ways: list[list[tuple]]) -> tuple[int, int]:
        """Adds insertions, which stay at the place, and keeps the cheapest ways of each node."""
        costs = [min((w[0] for w in x), default=1_000) for x in ways]
        for _ in range(4):
            costs = [min(c, INSERT + costs[MADE[node]]) for node, c in enumerate(costs)]
        arcs = np.full((4, 4), NO_ARC)
        for node, cost in enumerate(costs):
            for way_cost, edit, to in [*ways[node], (INSERT + costs[MADE[node]], I, MADE[node])]:
                if way_cost == cost and edit is not None:
                    arcs[node, edit] = to
        self.to.append(arcs.tolist())
        costs = tuple(c - min(costs) for c in costs)
        if costs not in self.costs:
            self.costs.append(costs)
        return self.costs.index(costs), len(self.to) - 1


def least_paths(arcs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least path from every start: the nodes of all paths one after the other, the edit that
    leaves each, and the number of nodes in each path.

    ``arcs[node, edit]`` is where an optimal edit leads, or NO_ARC.  A path ends at a node without
    arcs, which belongs to it."""
    nodes, last = np.arange(len(arcs)), (arcs == NO_ARC).all(axis=1)

    def select(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's arc with the least initial and, behind it, the least rank."""
        keys = np.where(arcs == NO_ARC, 5 * len(arcs), np.arange(4) * len(arcs) + rank[arcs])
        edit = keys.argmin(axis=1)
        return edit, np.where(last, nodes, arcs[nodes, edit])

    edit, jump = select(np.zeros(len(arcs), np.int64))
    rank = np.where(last, 0, edit + 1)
    while not last[jump].all():
        rank = np.unique(rank * (len(arcs) + 5) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    edit, jump = select(rank)
    jumps, steps = [jump], (~last).astype(np.int64)
    while not last[jumps[-1][starts]].all():
        steps = steps + steps[jumps[-1]]
        jumps.append(jumps[-1][jumps[-1]])
    length = steps[starts] + 1
    path = np.repeat(starts, length)
    place = np.arange(len(path)) - np.repeat(np.cumsum(length) - length, length)
    for k, jump in enumerate(jumps):
        here = (place >> k & 1).astype(bool)
        path[here] = jump[path[here]]
    return path, edit[path], length


def cheapest_edits(kinds: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The edits of all conversations in order, each with its place and what it leaves behind.

    ``kinds`` holds the turns of whole conversations and ``begins`` where each one begins.  Places
    count the turns and, behind each conversation, its end."""
    arcs, ends = Arcs(), np.append(begins[1:], len(kinds))
    at_place = np.empty(len(kinds) + len(begins), np.int64)
    place = len(at_place)
    for begin, end in zip(begins[::-1].tolist(), ends[::-1].tolist(), strict=True):
        place -= 1
        costs, at_place[place] = arcs.end
        for kind in kinds[begin:end][::-1].tolist():
            place -= 1
            costs, at_place[place] = arcs.step(costs, kind)
    to, firsts = np.array(arcs.to), begins + np.arange(len(begins))
    found, inside = [], np.empty(0, np.int64)
    for low in range(0, len(at_place), BLOCK):
        high = min(low + BLOCK, len(at_place))
        target = to[at_place[low:high]]
        moved = np.arange(high - low)[:, None, None] + np.array([1, 0, 1, 1])
        target = np.where(target == NO_ARC, NO_ARC, moved * 4 + target).reshape(-1, 4)
        target = np.concatenate([target, np.full((4, 4), NO_ARC)])  # the next block goes on from there
        starts = (firsts[(firsts >= low) & (firsts < high)] - low) * 4 + START
        path, edit, length = least_paths(target, np.concatenate([inside, starts]))
        final = np.cumsum(length) - 1
        leaves = np.ones(len(path), bool)
        leaves[final] = False
        found.append((edit[leaves], path[leaves] // 4 + low, path[1:][leaves[:-1]] % 4))
        inside = path[final[path[final] // 4 == high - low]] % 4
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class _Waiting:
    """Turns of whole conversations that wait for their edits."""

    def __init__(self, schema: pa.Schema):
        self.file = SpooledTemporaryFile(max_size=IN_MEMORY)
        self.writer = pa.ipc.new_stream(self.file, schema)
        self.kinds, self.same, self.begins, self.turns = [], [], [], 0

    def add(self, turns: pa.RecordBatch, begins: np.ndarray) -> None:
        if turns.num_rows:
            self.writer.write_batch(turns.select(["conv_id", "turn", "role", "text"]))
            self.kinds.append(turns["kind"].to_numpy())
            self.same.append(np.frombuffer(b"".join(turns["same"].to_pylist()), np.uint64).reshape(-1, 2))
            self.begins.append(begins)
            self.turns += turns.num_rows

    def edited(self) -> Iterator[pa.RecordBatch]:
        """One row per edit, in order."""
        if not self.turns:
            return
        self.writer.close()
        self.file.seek(0)
        kinds, same, new = (np.concatenate(x) for x in (self.kinds, self.same, self.begins))
        conversation = np.cumsum(new) - 1
        order = np.lexsort((*same.T, conversation))  # stable, so the first of equal turns stays first
        repeated = np.zeros(len(kinds), bool)
        repeated[order[1:]] = (same[order[1:]] == same[order[:-1]]).all(axis=1) & (np.diff(conversation[order]) == 0)
        repeated &= kinds != MUST_GO
        fault = np.select([repeated, kinds == MUST_GO, kinds & CUT_OFF > 0], [2, 1, 3], 0)
        edit, place, behind = cheapest_edits(np.where(repeated, MUST_GO, kinds), np.flatnonzero(new))

        ends = np.append(np.flatnonzero(new)[1:], len(kinds)) + np.arange(new.sum())  # places of ends
        ended = np.searchsorted(ends, place)
        turn = place - ended
        beside = np.where(ends[ended] == place, turn - 1, turn)  # a turn of the same conversation
        cost = np.array([DELETE, INSERT, 0, RELABEL])[edit]
        cost = cost + np.where((edit != I) & (edit != D) & (fault[beside] == 3), TRUNCATED, 0)
        names = pa.array([None, "blank", "duplicate", "truncated"])
        roles = pa.array([None, None, "user", "assistant"])
        low = 0
        for turns in pa.ipc.open_stream(self.file):
            here = slice(*np.searchsorted(beside, [low, low + turns.num_rows]))
            at, made = beside[here] - low, edit[here] == I
            own = pa.array(at, mask=made)
            role = turns["role"].take(own)
            relabelled = made | (edit[here] == R)
            yield pa.RecordBatch.from_arrays([
                turns["conv_id"].take(pa.array(at)), pa.array(INITIALS[edit[here]], pa.string()),
                pa.array(cost[here], pa.int32()), names.take(pa.array(np.where(made, 0, fault[beside[here]]))),
                turns["turn"].take(own), role,
                pc.if_else(pa.array(relabelled), roles.take(pa.array(behind[here])), role),
                pc.if_else(pa.array(made), "", turns["text"].take(own)),
            ], names=[x.split()[0] for x in _EDITS.split(", ")])
            low += turns.num_rows
        self.file.close()


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The edits that repair every conversation, one row each: ``conv_id``; ``edit``, the initial of
    Keep, Relabel, Delete or Insert; its ``cost``; the ``fault`` of the turn ('blank', 'duplicate' of
    an earlier role and text, 'truncated' if it does not end in ``.!?``, or NULL); its number
    ``turn`` and its ``old_role``; and the ``role`` and ``text`` after the edit.

    Rows of a conversation stand together, in order.  Turns are taken by number, NULL first, then
    role and text.  Blank and duplicate turns are deleted; a truncated one that stays costs more.  A
    NULL text is blank and a NULL role is none of the three.  NULL is a conversation of its own."""
    last = F.substring(F.rtrim(F.col(text), F.lit(WHITE)), -1, 1)
    initial = F.substring(role, 1, 1)
    kind = F.when(F.coalesce(last, F.lit("")) == "", MUST_GO).otherwise(
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
        .otherwise(OTHER_ROLE) + F.when(last.isin(*".!?"), 0).otherwise(CUT_OFF)
    )
    content = F.to_json(F.struct(F.col(role).alias("role"), F.col(text).alias("text")))
    ordered = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.col(role).alias("role"), F.col(text).alias("text"),
        kind.cast("int").alias("kind"), F.unhex(F.md5(content)).alias("same"),
    ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, before = None, ()
        for batch in batches:
            ids = batch["conv_id"].to_pylist()
            begins = np.fromiter((x != y for x, y in zip(ids, [before, *ids[:-1]], strict=True)), bool, len(ids))
            before, cut = ids[-1] if ids else before, 0
            if waiting is None:
                waiting = _Waiting(batch.select(["conv_id", "turn", "role", "text"]).schema)
            if waiting.turns >= TURNS_AT_ONCE and begins.any():
                cut = int(begins.argmax())
                waiting.add(batch.slice(0, cut), begins[:cut])
                yield from waiting.edited()
                waiting = _Waiting(batch.select(["conv_id", "turn", "role", "text"]).schema)
            waiting.add(batch.slice(cut), begins[cut:])
        if waiting:
            yield from waiting.edited()

    return ordered.mapInArrow(repair, _EDITS)


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: ``gaps``, the numbers missing between
    the first and the last turn; the turns with each fault; ``illegal``, the pairs of neighbours whose
    roles may not follow each other; the ``cost``; the ``audit``; and ``repaired_sha256``, the digest
    of the repaired turns, written ``role:text`` and joined by line feeds.

    ``edits`` must come straight from the repair, as it relies on the order of its rows."""
    faults = ("blank", "duplicate", "truncated")
    names = ["conv_id", "gaps", *faults, "illegal", "cost", "audit", "repaired_sha256"]

    class Report:
        def __init__(self, conv_id: int | None):
            self.conv_id, self.n, self.illegal, self.cost = conv_id, dict.fromkeys(faults, 0), 0, 0
            self.first = self.last = self.initial = None
            self.numbers, self.audit, self.digest, self.started = 0, [], hashlib.sha256(), False

        def add(self, edit, cost, fault, turn, old_role, role, text) -> None:
            self.audit.append(edit)
            self.cost += cost
            if fault:
                self.n[fault] += 1
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.numbers += 1
            if edit != "I":
                initial = (old_role or "")[:1]
                self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
                self.initial = initial
            if edit != "D":
                self.digest.update(f"{chr(10) * self.started}{role}:{text}".encode("utf-8", "surrogatepass"))
                self.started = True

        def row(self) -> tuple:
            gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
            return (self.conv_id, gaps, *self.n.values(), self.illegal, self.cost, "".join(self.audit),
                    self.digest.hexdigest())

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if report is None or conv_id != report.conv_id:
                    if report:
                        done.append(report.row())
                    report = Report(conv_id)
                report.add(*edit)
            if done:
                yield _rows(done, names)
        if report:
            yield _rows([report.row()], names)

    counts = ", ".join(f"{c} long" for c in names[:-2])
    return edits.mapInArrow(summarise, f"{counts}, audit string, repaired_sha256 string")


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64()] * (len(names) - 2) + [pa.string()] * 2
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names
    )
