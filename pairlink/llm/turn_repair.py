"""Repairing the order of roles in conversations with the cheapest edits.

A well-formed conversation has an optional system turn and then user and assistant turns by
turns. A Viterbi pass over the turns keeps one cheapest edit path, a survivor, for each state
of this grammar. The survivors' steps form a tree that counts what still refers to each step.
Once all survivors share an ancestor, the edits up to it are final: they are written out and
forgotten, so that a conversation of any length needs memory for its unresolved end only.
Paths of equal cost are compared by all their unresolved edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
"""The states and, by role initial, what each turns into; a conversation may end in EMPTY or ASSISTANT."""

ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1
"""What a truncated turn costs beside its edit, unless it is deleted."""

MOST_APART = 5
"""A path that costs more than this above another can't win: inserting two turns, or deleting one and inserting one, makes up for any state."""

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
RESULT = (*COUNTS, "audit", "repaired_sha256")


def turned(state: int) -> int:
    """The state after a user or assistant turn that fits."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """All ways past a turn: state before, state after, cost and edits, with inserted turns after it.

    More than two inserted turns in a row never pay.
    """
    found = []
    for before in FOLLOWS:
        ways = [(before, COSTS[DELETE], DELETE)]
        if fault not in ("blank", "duplicate"):
            extra = CUT_OFF if fault else 0
            ways.append((turned(before), COSTS[REROLE] + extra, REROLE))
            if initial in FOLLOWS[before]:
                ways.append((FOLLOWS[before][initial], COSTS[KEEP] + extra, KEEP))
        for after, cost, edits in ways:
            for _ in range(3):
                found.append((before, after, cost, edits))
                after, cost, edits = turned(after), cost + COSTS[INSERT], edits + INSERT
    return found


@lru_cache(maxsize=1 << 16)
def cheapest(costs: tuple[float, ...], initial: str, fault: str | None) -> dict[int, tuple[float, list[tuple[int, str]]]]:
    """For each state after a turn, the least cost and every (state before, edits) that reaches it."""
    found: dict[int, tuple[float, list[tuple[int, str]]]] = {}
    for before, after, cost, edits in moves(initial, fault):
        total = costs[before] + cost
        least = found.get(after, (float("inf"), []))
        if total < least[0]:
            found[after] = (total, [(before, edits)])
        elif total == least[0] < float("inf"):
            least[1].append((before, edits))
    return found


class Step:
    """One turn's edits in the tree of survivors, and how many steps and survivors refer to it."""

    __slots__ = ("before", "edits", "turn", "depth", "next", "held")

    def __init__(self, before: Step | None, edits: str, turn: tuple[str, str] | None):
        self.before, self.edits, self.turn = before, edits, turn
        self.depth = before.depth + 1 if before else 0
        self.next: set[Step] = set()
        self.held = 0
        if before:
            before.next.add(self)
            before.held += 1

    def release(self) -> None:
        """Drop one reference; steps that nothing refers to any more leave the tree."""
        step: Step | None = self
        while step:
            step.held -= 1
            if step.held or not step.before:
                return
            step.before.next.discard(step)
            step = step.before


def edits_apart(a: Step, b: Step) -> tuple[str, str]:
    """The edits of two paths since their last common step."""
    left, right = [], []
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.edits)
            a = a.before
        else:
            right.append(b.edits)
            b = b.before
    return "".join(reversed(left)), "".join(reversed(right))


class Conversation:
    """What is known of one conversation while its turns stream past in order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(COUNTS, 0)
        self.first_turn = self.last_turn = None
        self.turns = 0
        self.initial: str | None = None
        self.root = Step(None, "", None)
        self.survivors = {EMPTY: self.root}
        self.costs = {EMPTY: 0.0}
        for state, edits in ((USER, INSERT), (ASSISTANT, INSERT * 2)):
            self.survivors[state] = Step(self.root, edits, None)
            self.costs[state] = COSTS[INSERT] * len(edits)
        for step in self.survivors.values():
            step.held += 1
        self.audit: list[str] = []
        self.state, self.digest, self.lines = EMPTY, hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        """Take the next turn."""
        initial = role[:1]
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial

        base = min(self.costs.values())
        known = tuple(self.costs.get(s, float("inf")) - base for s in FOLLOWS)
        survivors = {}
        found = cheapest(known, initial, fault)
        most = min(cost for cost, _ in found.values()) + MOST_APART
        for state, (cost, ways) in found.items():
            if cost > most:
                continue
            before, edits = ways[0]
            for other, others in ways[1:]:
                mine, theirs = edits_apart(self.survivors[before], self.survivors[other])
                if theirs + others < mine + edits:
                    before, edits = other, others
            survivors[state] = Step(self.survivors[before], edits, (role, text))
            survivors[state].held += 1
            self.costs[state] = cost + base
        for step in self.survivors.values():
            step.release()
        self.costs = {s: self.costs[s] for s in survivors}
        self.survivors = survivors
        self.settle()

    def settle(self) -> None:
        """Write out the edits that all survivors have in common."""
        while self.root.held == 1 and self.root.next:
            (step,) = self.root.next
            self.write(step)
            step.before = None
            self.root = step

    def write(self, step: Step) -> None:
        """Add a step's edits to the audit and its turns to the repaired conversation."""
        self.audit.append(step.edits)
        for edit in step.edits:
            if edit == DELETE:
                continue
            role, text = step.turn if edit in (KEEP, REROLE) else ("", "")
            if edit == KEEP:
                self.state = FOLLOWS[self.state][role[:1]]
            else:
                self.state = turned(self.state)
                role = ROLES[self.state]
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def finish(self) -> dict:
        """The conversation's row."""
        ends = [s for s in (EMPTY, ASSISTANT) if s in self.survivors]
        best = min(ends, key=self.costs.__getitem__)
        for state in ends:
            if state != best and self.costs[state] == self.costs[best]:
                mine, theirs = edits_apart(self.survivors[best], self.survivors[state])
                best = state if theirs < mine else best
        path, step = [], self.survivors[best]
        while step is not self.root:
            path.append(step)
            step = step.before
        for step in reversed(path):
            self.write(step)
        if self.turns:
            self.counts["gaps"] = self.last_turn - self.first_turn + 1 - self.turns
        self.counts["cost"] = int(self.costs[best])
        return {**self.counts, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted rows (id, turn, role, text, fault) into one row for each id."""
    now, id, kind = None, None, None
    for batch in batches:
        ids, kind = [], batch.schema.field("id").type
        done = []
        for key, *turn in zip(*(batch.column(c).to_pylist() for c in ("id", "turn", "role", "text", "fault"))):
            if now is None or key != id:
                if now:
                    ids.append(id)
                    done.append(now.finish())
                now, id = Conversation(), key
            now.add(*turn)
        if done:
            yield as_batch(ids, done, kind)
    if now:
        yield as_batch([id], [now.finish()], kind)


def as_batch(ids: list, rows: list[dict], kind: pa.DataType) -> pa.RecordBatch:
    """Result rows as Arrow."""
    columns = [pa.array([r[c] for r in rows], pa.int64() if c in COUNTS else pa.string()) for c in RESULT]
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), *columns], ["id", *RESULT])


def repair_conversations(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Find each conversation's faults and the cheapest edits that give it well-formed roles.

    The first fault of a row counts: blank (nothing but blanks), duplicate (role and text
    occurred before), truncated (the last character that isn't blank is none of ``.!?``).
    Edits: K keeps a row (cost 0), R makes it a user or assistant turn (2), D deletes it (3;
    the only way for blank and duplicate rows), I inserts an empty user or assistant turn (2).
    A truncated row that stays costs 1 more. Of equally cheap edits, those whose letters come
    first in ASCII order are taken.

    Returns one row per id: gaps (turn numbers missing between the first and the last), rows
    with each fault, illegal (neighbouring roles that may not follow each other), cost, audit
    (the edits' letters) and repaired_sha256 (of the repaired ``role:text`` lines). Rows are
    taken by turn, those without one first; rows of the same turn by role and digest of the text. A null
    role or text counts as one space. Rows without an id are one conversation. Other columns
    are ignored. An empty table gives an empty one.

    A conversation's rows are dealt to one task, since its digest needs them in order. They are sorted
    there with spilling to disk and streamed, never held together.
    """
    space = F.lit(" ")
    given = rows.select(
        F.col(id).alias("id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), space).alias("role"), F.coalesce(F.col(text).cast("string"), space).alias("text"),
    )
    given = given.withColumn("digest", F.unhex(F.sha2("text", 256))).repartition("id")
    seen = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy(F.col("turn").asc_nulls_first()))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("seen") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    ordered = given.withColumn("seen", seen).withColumn("fault", fault).sortWithinPartitions(
        F.col("id"), F.col("turn").asc_nulls_first(), "role", "digest", "seen"
    )
    kinds = given.select("id").schema
    for name in RESULT:
        kinds = kinds.add(name, T.LongType() if name in COUNTS else T.StringType())
    found = ordered.select("id", "turn", "role", "text", "fault").mapInArrow(repair, kinds)
    return found.withColumnRenamed("id", id)
