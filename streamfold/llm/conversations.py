"""Find structural faults in conversations and repair them with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted, or inserted, each at a price. What
the rest of a conversation costs from each of the four states it can be in is a vector of four
numbers; less their minimum, few different vectors exist. For every vector and every block of four
turns a table holds the vector before the block, so that a conversation is priced from its end with
one lookup for each block. A second pass from the beginning expands each block again and picks the
edits. Both passes read sorted rows one by one, so that memory does not follow a conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLOCK = 4  # turns in a block; a block's code has a digit for each

# Roles that may follow in each state: nothing yet, after a system, a user, an assistant turn.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
NAMES = {"u": "user", "a": "assistant"}

# A turn's digit: its role (system, user, assistant, other), plus 4 if its text breaks off.
ROLES = "sua?"
BROKEN, UNFIT, ABSENT = 4, 8, 9  # unfit turns must go; absent ones fill up the last block
REROLE, DELETE, INSERT, BREAK = 1, 2, 5, 5  # what edits cost, and a broken text that stays

EDITS = {"conv_id": pa.int64(), "step": pa.int64(), "edit": pa.string(), "cost": pa.int64(), "role": pa.string(), "text": pa.string()}
DIGESTS = {"conv_id": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}

Costs = tuple[int, ...]


def with_inserts(costs: list[int]) -> Costs:
    """Costs from each state when turns may be inserted first."""
    for _ in FOLLOWS:
        costs = [min([cost, *(INSERT + costs[then] for role, then in FOLLOWS[state].items() if role in NAMES)]) for state, cost in enumerate(costs)]
    return tuple(costs)


AT_END = with_inserts([0 if state in COMPLETE else 99 for state in range(len(FOLLOWS))])


def choices(state: int, digit: int, after: Costs) -> list[tuple[str, int, str, int]]:
    """What can be done with a turn in a state: (edit, cost with all that follows, new role, next state)."""
    found = [("D", DELETE + after[state], "", state)]
    if digit != UNFIT:
        extra = BREAK if digit >= BROKEN else 0
        for role, then in FOLLOWS[state].items():
            if role == ROLES[digit % BROKEN]:
                found.append(("K", extra + after[then], "", then))
            elif role in NAMES:
                found.append(("R", extra + REROLE + after[then], role, then))
    return found


def before(digit: int, after: Costs) -> Costs:
    """Costs from each state before a turn, from those after it."""
    if digit == ABSENT:
        return after
    return with_inserts([min(cost for _, cost, _, _ in choices(state, digit, after)) for state in range(len(FOLLOWS))])


@lru_cache(maxsize=1)
def block_table() -> tuple[list[Costs], np.ndarray]:
    """All cost vectors less their minimum, and for each one and each block the vector before the block."""
    vectors, steps = [AT_END], []
    for vector in vectors:  # grows while new vectors turn up
        row = []
        for digit in range(ABSENT + 1):
            costs = before(digit, vector)
            costs = tuple(cost - min(costs) for cost in costs)
            if costs not in vectors:
                vectors.append(costs)
            row.append(vectors.index(costs))
        steps.append(row)
    one = np.array(steps, np.int16)
    table = one
    for _ in range(BLOCK - 1):
        table = one[table].reshape(len(vectors), -1)
    return vectors, table


def as_batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds.values())], list(kinds))


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks from the last to the first of each conversation: number the vector behind each."""
    _, table = block_table()
    conversation, vector = object(), 0
    for batch in batches:
        ahead = []
        for owner, code in zip(batch["conv_id"].to_pylist(), batch["code"].to_pylist()):
            if owner != conversation:
                conversation, vector = owner, 0
            ahead.append(vector)
            vector = table[vector, code]
        yield batch.append_column("ahead", pa.array(ahead, pa.int32()))


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks from the first to the last: the cheapest edits, of equal ones those first in the alphabet."""
    vectors, _ = block_table()
    out: list[tuple] = []
    conversation, state, step = object(), 0, 0

    def insert() -> None:
        nonlocal state, step
        role = next(role for role in FOLLOWS[state] if role in NAMES)
        out.append((conversation, step, "I", INSERT, NAMES[role], ""))
        state, step = FOLLOWS[state][role], step + 1

    for batch in batches:
        for owner, ahead, turns in zip(*(batch[name].to_pylist() for name in ("conv_id", "ahead", "turns"))):
            if owner != conversation:
                while state not in COMPLETE:
                    insert()
                conversation, state, step = owner, 0, 0
            costs = [vectors[ahead]]
            for turn in reversed(turns):
                costs.append(before(turn["digit"], costs[-1]))
            for turn in turns:
                now = costs.pop()
                while True:
                    found = [choice for choice in choices(state, turn["digit"], costs[-1]) if choice[1] == now[state]]
                    if found and (found[0][0] == "D" or not can_insert(state, now)):
                        break
                    insert()
                edit, cost, role, then = min(found)
                out.append((conversation, step, edit, cost - costs[-1][then], NAMES.get(role, turn["role"]), turn["text"]))
                state, step = then, step + 1
        yield as_batch(out, EDITS)
        out.clear()
    while state not in COMPLETE:
        insert()
    yield as_batch(out, EDITS)


def can_insert(state: int, costs: Costs) -> bool:
    """Whether inserting a turn first is among the cheapest ways on."""
    return any(INSERT + costs[then] == costs[state] for role, then in FOLLOWS[state].items() if role in NAMES)


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their place in the conversation and their first fault.

    Turns are ordered by turn, nulls first, then by role and text. Null roles and texts count as
    empty. Faults are "blank", "duplicate" (role and text were there before), "truncated" (the text
    does not end in . ! or ?) or null.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    shown = F.rtrim("text", F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(shown == "", "blank").when(again, "duplicate").when(~F.substring(shown, -1, 1).isin(*".!?"), "truncated")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.withColumn("fault", fault).withColumn("place", F.row_number().over(order) - 1)


def repair(faults: DataFrame) -> DataFrame:
    """The cheapest edits that make conversations sound: conv_id, step, edit, cost, role, text.

    Takes the rows of ``with_faults``. Edits are K (keep), R (another role), D (delete; blank and
    duplicate turns always go) and I (insert an empty turn); all but D leave a turn with the role and
    text given. Of equally cheap edits the first in alphabetical order are taken. Rows of a
    conversation come out together and in order.
    """
    role = F.position(F.substring("role", 1, 1), F.lit(ROLES[:3]))
    digit = F.when(F.col("fault").isin("blank", "duplicate"), UNFIT).otherwise(
        F.when((role > 0) & (F.col("role") != ""), role - 1).otherwise(3) + F.when(F.col("fault") == "truncated", BROKEN).otherwise(0))
    turns = faults.withColumn("digit", digit).withColumn("block", F.floor(F.col("place") / BLOCK))
    # A block's first turn is the last digit of its code.
    code = 10**BLOCK - 1 - F.sum((ABSENT - F.col("digit")) * F.pow(F.lit(10), F.col("place") % BLOCK))
    turn = F.struct("place", F.col("digit").cast("int"), "role", "text")
    blocks = turns.groupBy("conv_id", "block").agg(code.cast("int").alias("code"), F.array_sort(F.collect_list(turn)).alias("turns"))
    kinds = "conv_id long, block long, code int, turns array<struct<place: int, digit: int, role: string, text: string>>"
    priced = blocks.sortWithinPartitions("conv_id", F.desc("block")).mapInArrow(_price, kinds + ", ahead int")
    ordered = priced.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.mapInArrow(_edit, "conv_id long, step long, edit string, cost long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its edits, which come together and in order."""
    conversation, total, audit, digest = None, 0, [], None
    for batch in batches:
        out = []
        for owner, step, edit, cost, role, text in zip(*(batch[name].to_pylist() for name in EDITS)):
            if step == 0:
                if digest:
                    out.append((conversation, total, "".join(audit), digest.hexdigest()))
                conversation, total, audit, digest, gap = owner, 0, [], hashlib.sha256(), ""
            total += cost
            audit.append(edit)
            if edit != "D":
                digest.update(f"{gap}{role}:{text}".encode())
                gap = "\n"
        yield as_batch(out, DIGESTS)
    if digest:
        yield as_batch([(conversation, total, "".join(audit), digest.hexdigest())], DIGESTS)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct conv_id of ``conversations``: its faults, the edits and a digest.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles may not follow each
    other. ``audit`` has the initials of the edits; ``repaired_sha256`` digests the repaired turns as
    lines "role:text". A conversation without turns has zeros and the digest of nothing. The digest
    reads a conversation's turns in order, so one task does so for each conversation.
    """
    faults = with_faults(turns)
    order = Window.partitionBy("conv_id").orderBy("place")
    initial = F.substring("role", 1, 1)
    marked = faults.withColumn("pair", F.concat(F.lag(initial).over(order), initial)).withColumn("new", ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
    times = lambda condition: F.count(F.when(condition, 1))
    span = F.max("turn") - F.min("turn") + 1 - times(F.col("new") & F.col("turn").isNotNull())
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"),
        *(times(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        times(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
    )
    digests = repair(faults).mapInArrow(_digest, "conv_id long, cost long, audit string, repaired_sha256 string")
    found = conversations.select("conv_id").distinct().join(counts, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = hashlib.sha256().hexdigest()
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))
