"""Conversation repair against an exhaustive search.  All conversations are made up for the tests."""

import random
import re

import pytest

from starloom.llm.conversation_repair import _search, cheapest_edits, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def exhaustive(codes, inserts=2):
    """Every sequence of edits with at most two inserts; the cheapest, then least."""
    best = 2 * len(codes), "D" * len(codes)

    def go(i, written, cost, edits, left):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(codes) and SOUND.match(written):
            best = min(best, (cost, edits))
        if left:
            for role in "ua":
                go(i, written + role, cost + 5, edits + "I", left - 1)
        if i < len(codes):
            go(i + 1, written, cost + 2, edits + "D", left)
            if codes[i] != "x":
                extra = 5 if codes[i].isupper() else 0
                go(i + 1, written + codes[i].lower(), cost + extra, edits + "K", left)
                for role in "ua":
                    go(i + 1, written + role, cost + extra + 1, edits + "R", left)

    go(0, "", 0, "", inserts)
    return best


@pytest.mark.parametrize("length", range(7))
def test_two_sided_search_equals_exhaustive_search(length):
    r = random.Random(length)
    for _ in range(60):
        codes = "".join(r.choice("uasoUASOx") for _ in range(length))
        assert cheapest_edits(codes) == exhaustive(codes), codes


def test_long_conversations_are_put_together_from_parts():
    r = random.Random(1)
    codes = "".join(r.choice("uauauasUAx") for _ in range(500))
    assert cheapest_edits(codes) == _search(codes, (0,), (0, 3))


def test_repairs_worked_out_by_hand(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes! \n"), (1, 3, "assistant", "Yes! \n"),
            (2, 0, "system", "Be kind."), (2, 1, "user", "So"), (2, 2, "assistant", None),
            (3, None, "narrator", "Once."), (3, 5, "assistant", "Done."), (3, 7, None, "End?"), (3, 8, "assistant", "Bye."),
            (None, 0, "user", ""), (4, 0, "assistant", "Alone.")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}

    def seen(key):
        r = got[key]
        return r.turns, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired]

    assert seen(1) == (3, 1, 0, 1, 0, 1, 2, "KKD", [("user", "Hi."), ("assistant", "Yes! \n")])
    assert seen(2) == (3, 0, 1, 0, 1, 0, 6, "DDD", [])
    assert seen(3) == (4, 1, 0, 0, 0, 3, 2, "RKRK", [("user", "Once."), ("assistant", "Done."), ("user", "End?"), ("assistant", "Bye.")])
    assert seen(None) == (1, 0, 1, 0, 0, 0, 2, "D", [])
    assert seen(4) == (1, 0, 0, 0, 0, 0, 2, "D", [])
    assert len(got) == 5


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
