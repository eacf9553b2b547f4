"""Repair of chat conversations whose turns are missing, repeated or out of order.

A sound conversation is empty, or an optional system message followed by
exchanges of a user and an assistant message. The cheapest edits that lead
there are found by lightest derivation: what is known about a conversation are
items with a weight, deductions make new items out of finished ones, and an
agenda finishes items from the lightest on until the goal is reached.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
# What may follow: from each state, the initial of the next role leads to another state.
START, SYSTEM, USER, ASSISTANT = "start", "system", "user", "assistant"
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
# Kinds of items.
STATE, ROW, GOAL = "state", "row", "goal"
# Rows of a conversation that are repaired together; a longer one goes on from the states reached.
ROWS_AT_ONCE = 64

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""


def row_outcomes(initial: str, fault: str) -> dict[str, tuple[int, str]]:
    """What a row can turn into, with cost and edit: the initial of its role, or nothing."""
    outcomes = {"": (COSTS[DELETE], DELETE)}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        outcomes |= {role: (COSTS[REROLE] + extra, REROLE) for role in ROLES}
        if initial in ("s", "u", "a"):
            outcomes[initial] = (COSTS[KEEP] + extra, KEEP)
    return outcomes


def lightest(starts: dict[str, tuple[int, str]], rows: list[tuple[str, str]], to_goal: bool) -> dict:
    """The weight (cost, then edits in ASCII order) of every state after ``rows``, or of the goal.

    Items are ``(i, STATE, state)``, the first ``i`` rows repaired, and
    ``(i, ROW, role)``, the ``i``-th row turned into a role. One of each kind makes the next state;
    an inserted message does so alone. Costs add up and edits are joined, so a
    conclusion is never lighter than its premises, and an item taken from the
    agenda is final.
    """
    agenda = [(cost, edits, (0, STATE, state), edits) for state, (cost, edits) in starts.items()]
    outcomes = [row_outcomes(*row) for row in rows]
    # A row's own edit comes after others not known yet, so it waits by its cost alone.
    agenda += [(cost, "", (i, ROW, role), edit) for i, row in enumerate(outcomes) for role, (cost, edit) in row.items()]
    heapq.heapify(agenda)
    final = {}

    def deduce(i: int, state: str, role: str, cost: int, edits: str) -> None:
        following = NEXT[state].get(role) if role else state
        if following and (i, STATE, following) not in final:
            heapq.heappush(agenda, (cost, edits, (i, STATE, following), edits))

    while agenda:
        cost, _, item, edits = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = (cost, edits)
        i, kind, known = item
        if kind == GOAL:
            return {GOAL: final[item]}
        if kind == ROW:
            for state in NEXT:
                if (i, STATE, state) in final:
                    before = final[i, STATE, state]
                    deduce(i + 1, state, known, before[0] + cost, before[1] + edits)
            continue
        for role in ROLES:
            deduce(i, known, role, cost + COSTS[INSERT], edits + INSERT)
        if i < len(rows):
            for role in outcomes[i]:
                if (i, ROW, role) in final:
                    deduce(i + 1, known, role, cost + final[i, ROW, role][0], edits + final[i, ROW, role][1])
        elif to_goal and known in COMPLETE:
            heapq.heappush(agenda, (cost, edits, (i, GOAL, ""), edits))
    return {state: final[len(rows), STATE, state] for state in NEXT if (len(rows), STATE, state) in final}


def cheapest_edits(rows: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of ``(role initial, fault)`` rows in order."""
    states, settled, waiting = {START: (0, "")}, [], []
    for row in rows:
        if len(waiting) == ROWS_AT_ONCE:
            states, waiting = lightest(states, waiting, to_goal=False), []
            # All states mostly share their first edits, which then need no more comparing.
            shared = os.path.commonprefix([edits for _, edits in states.values()])
            settled.append(shared)
            states = {state: (cost, edits[len(shared):]) for state, (cost, edits) in states.items()}
        waiting.append(row)
    cost, edits = lightest(states, waiting, to_goal=True)[GOAL]
    return cost, "".join(settled) + edits


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def ordered_messages(conversations: DataFrame) -> DataFrame:
    """Messages with what orders them: ``conv_id, turn, role, digest`` and ``text``; NULL role or text is empty."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                role.alias("role"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))


ORDER = ["conv_id", "turn", "role", "digest"]
REPAIR_COLUMNS = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
REPAIR_SCHEMA = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in REPAIR_COLUMNS], ("audit", pa.string())])


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that mend them.

    ``conversations`` holds messages: ``conv_id``, ``turn``, ``role``, ``text``.
    A conversation's messages are taken by turn, NULL first, and those of one
    turn by role and the digest of their text. A message's first fault counts:
    ``blank``, ``duplicate`` of an earlier one, or ``truncated``, not ending in
    ``.``, ``!`` or ``?``.

    One row per ``conv_id`` (NULL is one too): ``gaps`` in the turn numbers, how
    often each fault occurs, ``illegal`` neighbours by role, ``cost``, and
    ``audit``, one letter for each message and insertion: K keep, R give the
    other role, D delete, I insert an empty message. Among equally cheap
    repairs the first in ASCII order is taken. Other columns are ignored.

    Messages flow through a task in order, without their texts, so a long
    conversation is not held in memory.
    """
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    last = F.right(F.regexp_replace("text", r"[\x20\x09-\x0D]+$", ""), F.lit(1))
    marked = ordered_messages(conversations).withColumn("last", last).drop("text")
    fault = (F.when(F.col("last") == "", BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE)
             .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    faults = marked.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions(
        *ORDER, F.col("fault") == DUPLICATE).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")

    def repaired(conv_id: int, rows: Iterator[tuple]) -> tuple:
        counts = dict.fromkeys(REPAIR_COLUMNS, 0)

        def counted() -> Iterator[tuple[str, str]]:
            first = before = turns = initial_before = None
            for _, turn, initial, fault in rows:
                if turn is not None and turn != before:
                    first, before, turns = turn if first is None else first, turn, (turns or 0) + 1
                    counts["gaps"] = before - first + 1 - turns
                if fault:
                    counts[fault] += 1
                if initial_before is not None:
                    counts["illegal"] += (initial_before + initial) not in ("su", "ua", "au")
                initial_before = initial
                yield initial, fault

        counts["cost"], audit = cheapest_edits(counted())
        return (conv_id, *counts.values(), audit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (repaired(conv_id, rows) for conv_id, rows in groupby(_rows(batches), lambda row: row[0]))
        yield from _batches(found, REPAIR_SCHEMA)

    return faults.mapInArrow(run, "conv_id long, " + ", ".join(f"{c} long" for c in REPAIR_COLUMNS) + ", audit string")


def repaired_messages(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id, place, role, text, edit``.

    ``repairs`` is what ``conversation_repairs`` found for them. ``place``
    counts from 0. A conversation of which nothing is left has no rows.
    """
    messages = ordered_messages(conversations).withColumn("audit", F.lit(None).cast("string"))
    # A conversation's edits come before its messages.
    edits = repairs.select("conv_id", *[F.lit(None).cast(messages.schema[c].dataType).alias(c) for c in messages.columns[1:-1]],
                           "audit")
    together = edits.union(messages).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *ORDER[1:]).select("conv_id", "role", "text", "audit")
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("edit", pa.string())])

    def mended(conv_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        state, place = START, 0
        for edit in next(rows)[3]:
            _, role, text, _ = next(rows) if edit != INSERT else (None, None, "", None)
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = ROLES["a" if state == USER else "u"]
            state = NEXT[state][role[0]]
            yield conv_id, place, role, text, edit
            place += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for conv_id, rows in groupby(_rows(batches), lambda row: row[0]) for row in mended(conv_id, rows))
        yield from _batches(found, schema)

    return together.mapInArrow(run, "conv_id long, place long, role string, text string, edit string")
