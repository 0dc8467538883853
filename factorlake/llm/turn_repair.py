"""Repair of conversation structure: the cheapest edits that make the turns of each conversation alternate.

A conversation is well formed when the initials of its roles read ``(s?(ua)+)?``: at most one system turn, then
user and assistant by turns, or nothing at all.  A turn may be kept (K), given the role user or assistant (R, cost 1)
or deleted (D, cost 2), and an empty user or assistant turn may be inserted anywhere (I, cost 5).  Blank turns and
later copies of a turn must be deleted; a truncated turn that stays costs 5 more.  Of the cheapest edits, those whose
initials come first in ASCII order are taken.

The costs of finishing from each turn on are computed backwards, but only those at about the square root of the
number of turns are stored.  Walking forward, the costs of one stretch at a time are computed again, so a conversation
of any length needs one byte a turn and a few short lists.  Rows are streamed in order: neither the texts of a
conversation nor its rows are ever held together.

Turns come in order of ``turn``, nulls first, then role and text.  Null texts are blank and null roles are neither
user nor assistant.  Repeated rows are copies of each other, so the later ones go.  Rows without an id form one
conversation.  Other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\f\r"
#: Rows handed back to Spark at once.
BATCH_ROWS = 2000

# What was kept last; it decides which role comes next.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_AT_END = (0, 2 * INSERT, INSERT, 0)

# A turn's code is its role's initial (0 other, 1 s, 2 u, 3 a) plus 4 times its first fault.
_SOUND, _BLANK, _DUPLICATE, _CUT = range(4)


def _kept(state: int, initial: int) -> int | None:
    """The state after keeping a turn of this role, or None where it may not stand."""
    return initial if initial == _NEXT[state] or (initial, state) == (_SYSTEM, _NOTHING) else None


def _before(after: tuple, code: int) -> tuple:
    """The least cost of finishing from each state before a turn, given the costs after it."""
    fault, initial = divmod(code, 4)
    costs = [DELETE + c for c in after]
    if fault in (_SOUND, _CUT):
        more = TRUNCATED if fault == _CUT else 0
        for state in _STATES:
            costs[state] = min(costs[state], more + REROLE + after[_NEXT[state]])
            stay = _kept(state, initial)
            if stay is not None:
                costs[state] = min(costs[state], more + after[stay])
    once = [min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(min(c, INSERT + once[_NEXT[s]]) for s, c in enumerate(costs))


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation and the initials of its edits, the least in ASCII order."""
    step = isqrt(len(codes)) + 1
    costs, stored = _AT_END, {}
    for at in range(len(codes) - 1, -1, -1):
        if (at + 1) % step == 0:
            stored[at + 1] = costs
        costs = _before(costs, codes[at])
    edits, state = [], _NOTHING
    for begin in range(0, len(codes), step):
        block = codes[begin:begin + step]
        left = [stored.get(begin + step, _AT_END)]
        for code in reversed(block):
            left.append(_before(left[-1], code))
        for code in block:
            now, after = left.pop(), left[-1]
            fault, initial = divmod(code, 4)
            while now[state] != DELETE + after[state] and now[state] == INSERT + now[_NEXT[state]]:
                edits.append("I")
                state = _NEXT[state]
            stay = _kept(state, initial)
            more = TRUNCATED if fault == _CUT else 0
            if now[state] == DELETE + after[state]:
                edits.append("D")
            elif stay is not None and now[state] == more + after[stay]:
                edits.append("K")
                state = stay
            else:
                edits.append("R")
                state = _NEXT[state]
    while _AT_END[state]:
        edits.append("I")
        state = _NEXT[state]
    return costs[_NOTHING], "".join(edits)


def edited(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The roles and texts that ``edits`` make of ``turns``."""
    turns, state = iter(turns), _NOTHING
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            state = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}[role[0]]
        else:
            state = _NEXT[state]
            role = _ROLE[state]
        yield role, text


def _marked(turns: DataFrame, conversations: DataFrame | None, key: str) -> DataFrame:
    """Every turn with its code, all turns of a conversation in one partition.

    ``copy`` numbers equal turns; it is 0 for the rows that only name a conversation.
    """
    rows = turns.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        F.lit(True).alias("said"))
    if conversations is not None:
        empty = F.lit("")
        rows = rows.unionByName(conversations.select(F.col(key).alias("key")).distinct().select(
            "key", F.lit(None).cast("long").alias("turn"), empty.alias("role"), empty.alias("text"),
            F.lit(False).alias("said")))
    same = Window.partitionBy("key", "said", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(trimmed == "", _BLANK).when(F.col("copy") > 1, _DUPLICATE)
             .when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), _SOUND).otherwise(_CUT))
    initial = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    return (rows.repartition("key").withColumn("copy", F.when(F.col("said"), F.row_number().over(same)).otherwise(0))
            .withColumn("code", 4 * fault + F.when(F.col("role") == "", 0).otherwise(initial)))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.sortWithinPartitions("key", *first, F.col("turn").asc_nulls_first(), "role", "text", "copy")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and an iterator over its rows."""
    return groupby((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), itemgetter(0))


def _streamed(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """``work`` over the conversations of each partition; it yields rows of an id and ``columns``."""
    schema = StructType([rows.schema["key"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = work(_conversations(batches))
        while some := list(islice(done, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)
    return rows.mapInArrow(run, schema)


_LEGAL = {(_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)}
_PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _planned(conversations: Iterator[tuple]) -> Iterator[tuple]:
    """The counts and the cheapest edits of each conversation."""
    for key, rows in conversations:
        codes, first, last, distinct = bytearray(), None, None, 0
        for _, turn, copy, code in rows:
            if copy:
                codes.append(code)
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
        gaps = last - first + 1 - distinct if distinct else 0
        faults = bytes(code // 4 for code in codes)
        initials = bytes(code % 4 for code in codes)
        illegal = sum(pair not in _LEGAL for pair in zip(initials, initials[1:]))
        yield (key, gaps, *map(faults.count, (_BLANK, _DUPLICATE, _CUT)), illegal, *cheapest_edits(bytes(codes)))


def _with_plans(turns: DataFrame, conversations: DataFrame | None, key: str) -> DataFrame:
    """The turns in order, led by a row that holds the counts and edits of their conversation as ``plan``."""
    marked = _marked(turns, conversations, key)
    plans = _streamed(_in_order(marked).select("key", "turn", "copy", "code"), _planned, _PLAN)
    said = marked.filter("copy > 0").select("key", "turn", "role", "text", "copy")
    leading = plans.select("key", F.lit(0).alias("copy"), F.struct(*StructType.fromDDL(_PLAN).names).alias("plan"))
    both = said.unionByName(leading, allowMissingColumns=True).repartition("key")
    return _in_order(both, F.col("copy") > 0).select("key", "role", "text", "plan")


def repaired_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns left after the cheapest repair: ``key``, ``position`` from 0, ``role`` and ``text``."""
    def work(conversations: Iterator[tuple]) -> Iterator[tuple]:
        for of, rows in conversations:
            plan = next(rows)[-1]
            for position, (role, text) in enumerate(edited(plan["audit"], (row[1:3] for row in rows))):
                yield of, position, role, text
    return _streamed(_with_plans(turns, None, key), work, "position long, role string, text string") \
        .withColumnRenamed("key", key)


def repair_audit(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """Faults, cost and edits of each conversation, and a digest of its repaired turns.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, and ``illegal`` the neighbours whose roles may not follow each other.
    ``audit`` holds the initials of the edits and ``repaired_sha256`` digests ``role:text`` of the turns left, joined
    by line feeds.  Ids in ``conversations`` that have no turn get zeros and empty texts.
    """
    def work(groups: Iterator[tuple]) -> Iterator[tuple]:
        for of, rows in groups:
            plan, digest = next(rows)[-1], hashlib.sha256()
            for position, (role, text) in enumerate(edited(plan["audit"], (row[1:3] for row in rows))):
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield of, *plan.values(), digest.hexdigest()
    return _streamed(_with_plans(turns, conversations, key), work, f"{_PLAN}, repaired_sha256 string") \
        .withColumnRenamed("key", key)
