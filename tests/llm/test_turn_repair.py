"""Conversation repair against a plain shortest-path search over made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from heapq import heappop, heappush

import pytest

from factorlake.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, key string, plan string, copy int"
WHITE = " \t\n\x0b\f\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _cheapest(turns):
    """The least cost, edits and result of ``(role, text, fault)`` turns: the smallest such triple found first."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, state, left = heappop(queue)
        if at == len(turns) and state in ("", "a"):
            return cost, edits, left
        if (at, state) in seen:
            continue
        seen.add((at, state))
        for role in ("user", "assistant"):
            if (state, role[0]) in NEXT:
                heappush(queue, (cost + 5, edits + "I", at, role[0], (*left, (role, ""))))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heappush(queue, (cost + 2, edits + "D", at + 1, state, left))
        if fault not in ("blank", "duplicate"):
            stays = 5 * (fault == "truncated")
            if (state, role[:1]) in NEXT:
                heappush(queue, (cost + stays, edits + "K", at + 1, role[0], (*left, (role, text))))
            for new in ("user", "assistant"):
                if (state, new[0]) in NEXT:
                    heappush(queue, (cost + stays + 1, edits + "R", at + 1, new[0], (*left, (new, text))))


def _expected(rows):
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((turn, role or "", text or ""))
    for conv, turns in groups.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        seen, marked, faults = set(), [], Counter()
        for _, role, text in turns:
            said = text.strip(WHITE)
            fault = ("blank" if not said else "duplicate" if (role, text) in seen
                     else "truncated" if said[-1] not in ".!?" else "")
            seen.add((role, text))
            faults[fault] += 1
            marked.append((role, text, fault))
        numbers = {t for t, *_ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        cost, edits, left = _cheapest(marked)
        yield conv, (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits), left


@pytest.fixture(scope="module")
def rows():
    """Made-up turns: every fault, odd roles, nulls, repeated rows and one long conversation."""
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "So then", "", " \n", None, "Ends. ", "Ünd.", "Yes. \t"]
    roles = ["user", "assistant", "system", "tool", "", None, "unknown"]
    out = [(conv, rng.choice([None, *range(9)]), rng.choices(roles, [9, 9, 3, 1, 1, 1, 1])[0], rng.choice(texts))
           for conv in range(60) for _ in range(rng.randint(1, 9))]
    out += [(100, t, rng.choice(roles[:2]), f"Turn {t % 700}{rng.choice(['.', ''])}") for t in range(0, 3000, 2)]
    out += [(None, 1, "user", "Hi."), (None, 2, "assistant", "Ho."), (101, None, None, None)]
    return [(*r, "x", "y", 7) for r in [*out, out[0], out[-1]]]


def test_repair_is_the_cheapest_and_first_in_order(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = {c: (*plan, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest())
            for c, plan, left in _expected(rows)}
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_audit(turns).collect()}
    assert got == want


def test_repaired_turns_are_well_formed(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = Counter(map(tuple, turn_repair.repaired_turns(turns).collect()))
    assert got == Counter((c, i, *turn) for c, _, left in _expected(rows) for i, turn in enumerate(left))


def test_conversations_without_turns_are_reported(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_audit(none).count() == turn_repair.repaired_turns(none).count() == 0
    ids = spark.createDataFrame([(3, "x"), (3, "y")], "conv_id long, key string")
    assert [tuple(r) for r in turn_repair.repair_audit(none, ids).collect()] == [
        (3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
