"""Repair of broken conversations by the cheapest edits to their turns.

A sound conversation is empty or has an optional system turn and then pairs of a user and an assistant turn.  The edits
form a lattice: a node is a number of turns read together with the role written last, an edge keeps, reroles or deletes
the next turn or inserts an empty one.  Two searches by least cost, one from either end, meet inside the lattice.  All
crossings of equal cost are finished; of these the edits whose initials read least in ASCII order win.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
_SPACES = " \t\n\v\f\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # the role written last
_ENDS = (_START, _ASSISTANT)
_AFTER_KEEP = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_WRITTEN = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}  # by rerole and insert
_SEARCHED = 128  # turns in one search; longer conversations are put together from several

RESULT = ("turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role string, text string>>")


@lru_cache(maxsize=None)
def _edges(code: str) -> list[tuple[int, int, int, str]]:
    """(role before, role after, cost, edit) for one turn: its role's initial, in capitals if truncated, or x if it must go."""
    found = [(q, q, COST[DELETE], DELETE) for q in range(4)]
    if code != "x":
        extra = TRUNCATED_COST if code.isupper() else 0
        found += [(q, r, COST[KEEP] + extra, KEEP) for q, r in _AFTER_KEEP.get(code.lower(), {}).items()]
        found += [(q, r, COST[REROLE] + extra, REROLE) for q, r in _WRITTEN.items()]
    return found


@lru_cache(maxsize=1 << 14)
def _search(codes: str, starts: tuple[int, ...], ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cheapest (cost, edits) that lead from one of ``starts`` to one of ``ends`` over all turns."""
    n = len(codes)
    best: tuple[int, str] | None = None
    # Side 0 reads forwards, side 1 backwards.  Labels hold the cheapest, then least, edits known for a node.
    labels: list[dict] = [{}, {}]
    heaps: list[list] = [[], []]
    done: list[set] = [set(), set()]

    def reach(side: int, i: int, q: int, cost: int, edits: str) -> None:
        nonlocal best
        known = labels[side].get((i, q))
        if known is not None and known <= (cost, edits):
            return
        labels[side][i, q] = cost, edits
        heapq.heappush(heaps[side], (cost, -i if side else i, edits, q))
        met = labels[1 - side].get((i, q))
        if met is not None:
            whole = cost + met[0], met[1] + edits if side else edits + met[1]
            if best is None or whole < best:
                best = whole

    for q in starts:
        reach(0, 0, q, 0, "")
    for q in ends:
        reach(1, n, q, 0, "")
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, i, edits, q = heapq.heappop(heaps[side])
        i = abs(i)
        if (i, q) in done[side]:
            continue
        done[side].add((i, q))
        if side == 0:
            reach(0, i, _WRITTEN[q], cost + COST[INSERT], edits + INSERT)
            for before, after, more, edit in _edges(codes[i]) if i < n else ():
                if before == q:
                    reach(0, i + 1, after, cost + more, edits + edit)
        else:
            for before, after in _WRITTEN.items():
                if after == q:
                    reach(1, i, before, cost + COST[INSERT], INSERT + edits)
            for before, after, more, edit in _edges(codes[i - 1]) if i else ():
                if after == q:
                    reach(1, i - 1, before, cost + more, edit + edits)
    return best


def _between(codes: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest (cost, edits) between every two roles before and after the turns."""
    if len(codes) <= _SEARCHED:
        found = {(p, q): _search(codes, (p,), (q,)) for p in range(4) for q in range(4)}
        return {k: v for k, v in found.items() if v is not None}
    half = len(codes) // 2 // _SEARCHED * _SEARCHED or _SEARCHED
    left, right = _between(codes[:half]), _between(codes[half:])
    out: dict = {}
    for (p, m), (cost, edits) in left.items():
        for q in range(4):
            if (m, q) in right:
                whole = cost + right[m, q][0], edits + right[m, q][1]
                out[p, q] = min(out.get((p, q), whole), whole)
    return out


def cheapest_edits(codes: str) -> tuple[int, str]:
    """(cost, initials of the edits) that make a conversation sound; ``codes`` has one letter for each turn, see ``turn_codes``."""
    if len(codes) <= _SEARCHED:
        return _search(codes, (_START,), _ENDS)
    table = _between(codes)
    return min(table[_START, q] for q in _ENDS if (_START, q) in table)


def turn_codes(turns: list[tuple[str | None, str | None]]) -> tuple[str, dict[str, int]]:
    """One letter for each (role, text), and how many turns are blank, duplicate or truncated.  The first fault that applies counts."""
    seen, codes = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        end = (text or "").rstrip(_SPACES)[-1:]
        code = (role or "")[:1]
        code = code if code in ("s", "u", "a") else "o"
        if not end:
            fault, code = "blank", "x"
        elif (role, text) in seen:
            fault, code = "duplicate", "x"
        elif end not in ".!?":
            fault, code = "truncated", code.upper()
        else:
            fault = None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        codes.append(code)
    return "".join(codes), faults


def repaired_turns(turns: list[tuple[str | None, str | None]], edits: str) -> list[tuple[str | None, str | None]]:
    """The (role, text) of every turn after the edits."""
    out, i, last = [], 0, _START
    for edit in edits:
        role, text = (None, "") if edit == INSERT else turns[i]
        i += edit != INSERT
        if edit == DELETE:
            continue
        if edit == KEEP:
            last = _AFTER_KEEP[role[:1]][last]
        else:
            last = _WRITTEN[last]
            role = "user" if last == _USER else "assistant"
        out.append((role, text))
    return out


def _repair(rows: list[tuple]) -> dict:
    numbers = {r[1] for r in rows if r[1] is not None}
    turns = [(r[2], r[3]) for r in rows]
    codes, faults = turn_codes(turns)
    cost, edits = cheapest_edits(codes)
    initials = [(role or " ")[:1] for role, _ in turns]
    return {"turns": len(rows), "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": edits,
            "repaired": [{"role": role, "text": text} for role, text in repaired_turns(turns, edits)]}


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: what is wrong with its turns, the cheapest edits, and the repaired turns.

    ``gaps`` counts missing turn numbers, ``blank`` / ``duplicate`` / ``truncated`` the turns with that first fault, ``illegal``
    neighbouring roles that may not follow each other.  ``audit`` has the initial of every edit: Keep, Rerole, Delete, Insert.
    Blank turns and repeats of an earlier role and text must go.  A turn that does not end in ``.``, ``!`` or ``?`` may stay at a price.

    Turns are read by number, null first; equal numbers by role, then text.  A null or empty text is blank, a null or
    unknown role has to be changed.  A null conversation is one of its own.  Other columns play no part.  The turns of one
    conversation meet in one task, as they are stored together in one row.
    """
    kind = rows.schema[conversation].dataType.simpleString()
    ordered = (rows.select(F.col(conversation).alias("id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
               .repartition("id").sortWithinPartitions("id", "turn", "role", "text"))

    result = f"id {kind}, {RESULT}"
    schema = to_arrow_schema(rows.sparkSession.createDataFrame([], result).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        held, size = [], 0
        for key, group in groupby(each, key=lambda row: row[0]):
            held.append({"id": key, **_repair(list(group))})
            size += sum(len(t["text"]) for t in held[-1]["repaired"])
            if len(held) == 1000 or size > 1 << 23:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return ordered.mapInArrow(run, result).withColumnRenamed("id", conversation)
