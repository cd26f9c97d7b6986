"""Repaired conversations against trying every edit; all turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

from pairlink.llm.turn_repair import COUNTS, Conversation, repair_conversations

KINDS = "id long, turn long, role string, text string"
TEXTS = ["Yes.", "No!", "Why", " ", "", "Well? ", "a:b\nc."]


def plain_repair(rows):
    """Faults by definition, and the best edits by searching all of them, cheapest and least first."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip("\t\n\x0b\x0c\r ")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    agenda, done = [(0, "", 0, "", ())], set()
    while agenda:
        cost, audit, at, initials, lines = heapq.heappop(agenda)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        state = (at, initials[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add(state)
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(agenda, (cost + 3, audit + "D", at + 1, initials, lines))
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                heapq.heappush(agenda, (cost + more, audit + "K", at + 1, initials + (role[:1] or "?"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(agenda, (cost + 2 + more, audit + "R", at + 1, initials + new[0], (*lines, f"{new}:{text}")))
        for new in ("user", "assistant"):
            heapq.heappush(agenda, (cost + 2, audit + "I", at, initials + new[0], (*lines, f"{new}:")))
    turns = {t for t, _, _ in rows if t is not None}
    pairs = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), pairs, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_against_all_edits(spark):
    draw = random.Random(3)
    talks = {}
    for key in range(400):
        roles = draw.choice([["user", "assistant"], ["system", "user", "assistant"], ["user", "assistant", "tool", None, ""]])
        talks[key] = [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice([*TEXTS, None])) for _ in range(draw.randrange(1, 9))]
    talks[None] = [(1, "user", "Hi."), (2, "assistant", "Hi.")]
    rows = spark.createDataFrame([(k, *r) for k, t in talks.items() for r in t], KINDS).selectExpr("*", "1 AS fault", "2 AS seen")
    found = repair_conversations(rows.repartition(5), id="id").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {k: plain_repair(t) for k, t in talks.items()}
    assert repair_conversations(rows.limit(0), id="id").collect() == []


def test_long_conversations_need_little_memory():
    draw, talk, most = random.Random(5), Conversation(), 0
    for k in range(30000):
        talk.add(k, draw.choice(["user", "assistant"]), f"{k}.", draw.choice([None, None, "truncated"]))
        deepest = max(s.depth for s in talk.survivors.values())
        most = max(most, deepest - talk.root.depth)
    assert most < 200
    assert [*talk.finish()] == [*COUNTS, "audit", "repaired_sha256"]
