"""Conversation repair against all edits of small conversations, tried one by one."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from marketflow.llm import conversation_repair as C

SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(rows):
    best = None
    options = [[(k, role, cost + 3 * (fault == "truncated" and k != "D")) for k, role, cost in
                [("D", "", 4)] + ([("K", initial, 0), ("R", "u", 3), ("R", "a", 3)] if fault not in ("blank", "duplicate") else [])]
               for initial, fault in rows]
    inserts = [("", "", 0), ("I", "u", 3), ("I", "a", 3)]
    for choice in product(*[x for o in options for x in (inserts, o)], inserts):
        if SOUND.fullmatch("".join(role or "" for _, role, _ in choice)):
            weight = sum(cost for *_, cost in choice), "".join(k for k, *_ in choice)
            best = min(best or weight, weight)
    return best


@pytest.mark.parametrize("at_once", [64, 1, 2])
def test_cheapest_edits(monkeypatch, at_once):
    monkeypatch.setattr(C, "ROWS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    for n in (0, 1, 2, 3, 3, 3, 4) * 6:
        rows = [(rng.choice("suaux "), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]
        assert C.cheapest_edits(rows) == brute_force([(" x"[i == "x"] if i in " x" else i, f) for i, f in rows]), rows


def test_long_conversations_do_not_depend_on_the_block_size(monkeypatch):
    rng = random.Random(5)
    rows = [(rng.choice("uuaas"), rng.choice(["", "", "", "blank", "truncated"])) for _ in range(700)]
    found = C.cheapest_edits(rows)
    for at_once in (1, 7, 1000):
        monkeypatch.setattr(C, "ROWS_AT_ONCE", at_once)
        assert C.cheapest_edits(rows) == found


# Made-up chat turns for this test.
ROWS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 5, "assistant", "He"),
        (3, None, None, None), (3, None, "user", " \n"), (4, 3, "assistant", "Yes!"), (4, 4, "user", "A."), (4, 4, "user", "B."),
        (None, 1, "user", "Alone."), (None, 2, "", "x" * 200_000)]


def test_repairs_and_messages(spark):
    talk = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, audit string").repartition(3)
    repairs = C.conversation_repairs(talk)
    got = {r.conv_id: tuple(r[1:]) for r in repairs.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 0, 1, 1, 1, 7, "KDK"), 3: (0, 2, 0, 0, 1, 8, "DD"),
                   4: (0, 0, 0, 0, 1, 6, "IKKR"), None: (0, 0, 0, 1, 1, 6, "KR")}
    messages = sorted((tuple(r) for r in C.repaired_messages(talk, repairs).where("conv_id < 3").collect()))
    assert messages == [(1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hi?", "K"), (1, 2, "assistant", "Hello.", "K"),
                        (2, 0, "user", "Hi?", "K"), (2, 1, "assistant", "He", "K")]
    sound = C.repaired_messages(talk, repairs).groupBy("conv_id").count().collect()
    assert all(r["count"] % 2 == 0 for r in sound if r.conv_id != 1)


def test_empty_table(spark):
    talk = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = C.conversation_repairs(talk)
    assert repairs.count() == 0 and C.repaired_messages(talk, repairs).count() == 0
