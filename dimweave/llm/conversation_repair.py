"""Cheapest repairs of damaged conversations, found with tables of symbol blocks.

A repaired conversation has the roles ``system``? then ``user``, ``assistant``
in turn, ending with ``assistant``; it may also be empty.  Each row is kept
(K), given the other role (R) or deleted (D), and empty rows may be inserted
(I).  Blank rows and copies of earlier ones must go.

What the rest of a conversation will cost depends only on where the repaired
roles stand (one of four states), and these four costs never differ by more
than a few units.  So there are few cost vectors once their least value is
taken out, and the step over every block of ``BLOCK`` rows is precomputed for
each of them.  A conversation is read block by block from its end; the edits
are then traced from its start, with each block's inner vectors computed again
from the one behind it, taking the least letter that keeps the cost.  That
gives the least audit string of all cheapest repairs.

Rows are ordered by turn (nulls first), then by role and a digest of the text.
A null role or text counts as empty; rows without a conversation id form one
conversation.  A single path of edits runs through a conversation, so one task
streams its rows; it holds one byte for each, never their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from dimweave.llm.tables import batch_of

DELETE, INSERT, RELABEL, UNFINISHED = 4, 3, 3, 3
BLOCK = 4

# States: nothing yet, after a system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where an inserted or relabelled row leads, and its role.
THEN = [USER, USER, ASSISTANT, USER]
ROLES = [None, "system", "user", "assistant"]
# Cost of ending in each state: the rows still to insert.
AT_END = (0, 2 * INSERT, INSERT, 0)

# A row's code is 4 * fault + initial of its role (s, u, a or another).
SOUND, BLANK, COPY, TRUNCATED = range(4)
INITIALS = ["s", "u", "a"]

REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def _edits(code: int, state: int) -> list[tuple[str, int, int]]:
    """The letter, cost and next state of each edit that uses up the row."""
    fault, initial = divmod(code, 4)
    found = [("D", DELETE, state)]
    if fault in (BLANK, COPY):
        return found
    extra = UNFINISHED if fault == TRUNCATED else 0
    if initial == 0 and state == START:
        found.append(("K", extra, SYSTEM))
    if initial in (1, 2) and THEN[state] == initial + 1:
        found.append(("K", extra, initial + 1))
    return [*found, ("R", RELABEL + extra, THEN[state])]


def _step(after: tuple[int, ...], code: int) -> tuple[int, ...]:
    """The cost from each state before a row, given the costs after it."""
    used = [min(cost + after[then] for _, cost, then in _edits(code, state)) for state in range(4)]
    once = [min(used[state], INSERT + used[THEN[state]]) for state in range(4)]
    return tuple(min(used[state], INSERT + once[THEN[state]]) for state in range(4))


class BlockTables:
    """For each cost vector and each block of rows, the vector before the block and what was taken out."""

    def __init__(self) -> None:
        self.vectors = [AT_END]
        number, then, taken = {AT_END: 0}, [], []
        for vector in self.vectors:
            steps = [_step(vector, code) for code in range(16)]
            taken.append([min(step) for step in steps])
            scaled = [tuple(cost - min(step) for cost in step) for step in steps]
            for step in scaled:
                if step not in number:
                    number[step] = len(number)
                    self.vectors.append(step)
            then.append([number[step] for step in scaled])
        self.then, self.taken = np.array(then), np.array(taken)
        # Rows are read from the end, so a longer block puts its new row in front.
        block_then, block_taken = self.then, self.taken
        for _ in range(BLOCK - 1):
            block_taken = np.concatenate([block_taken + self.taken[block_then, c] for c in range(16)], 1)
            block_then = np.concatenate([self.then[block_then, c] for c in range(16)], 1)
        self.block_then, self.block_taken = block_then, block_taken
        self.trace = cache(self._trace)

    def _trace(self, behind: int, rows: bytes, state: int) -> tuple[str, int]:
        """The least cheapest edits of a few rows from a state, given the vector behind them."""
        costs = [list(self.vectors[behind])]
        for code in reversed(rows):
            number = self.vectors.index(tuple(cost - min(costs[-1]) for cost in costs[-1]))
            base = min(costs[-1]) + int(self.taken[number, code])
            costs.append([base + cost for cost in self.vectors[self.then[number, code]]])
        costs.reverse()
        letters = []
        for at, code in enumerate(rows):
            while True:
                now, later = costs[at], costs[at + 1]
                options = [(letter, then) for letter, cost, then in _edits(code, state) if cost + later[then] == now[state]]
                if INSERT + now[THEN[state]] == now[state]:
                    options.append(("I", THEN[state]))
                letter, state = min(options)
                letters.append(letter)
                if letter != "I":
                    break
        return "".join(letters), state

    def repair(self, codes: bytes) -> tuple[int, str]:
        """The cost of the cheapest repair of these rows, and its least audit string."""
        odd = len(codes) % BLOCK
        vector, cost, behind = 0, 0, []
        blocks = np.frombuffer(codes[odd:], np.uint8).reshape(-1, BLOCK).astype(np.int64)
        for block in (blocks @ 16 ** np.arange(BLOCK)[::-1])[::-1].tolist():
            behind.append(vector)
            cost += int(self.block_taken[vector, block])
            vector = int(self.block_then[vector, block])
        behind.append(vector)
        for code in reversed(codes[:odd]):
            cost += int(self.taken[vector, code])
            vector = int(self.then[vector, code])
        cost += self.vectors[vector][START]
        letters, state = self.trace(behind.pop(), codes[:odd], START)
        parts = [letters]
        for at in range(odd, len(codes), BLOCK):
            letters, state = self.trace(behind.pop(), codes[at : at + BLOCK], state)
            parts.append(letters)
        return cost, "".join(parts) + "I" * (AT_END[state] // INSERT)


@cache
def tables() -> BlockTables:
    """The tables, built once in each process."""
    return BlockTables()


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _coded(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, code)`` in order, each conversation in one partition."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    ending = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    rows = conversations.select(
        "conv_id",
        "turn",
        role.alias("role"),
        _digest(text).alias("digest"),
        (ending == "").alias("blank"),
        ending.isin(".", "!", "?").alias("finished"),
    )
    # The window and the sort both work within these partitions.
    rows = rows.repartition("conv_id")
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    rows = rows.withColumn("time", F.row_number().over(seen))
    fault = (
        F.when(F.col("blank"), BLANK)
        .when(F.col("time") > 1, COPY)
        .when(~F.col("finished"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.lit(len(INITIALS))
    for number, letter in enumerate(INITIALS):
        initial = F.when(F.startswith("role", F.lit(letter)), number).otherwise(initial)
    return rows.sortWithinPartitions("conv_id", "turn", "role", "digest", "time").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), (fault * 4 + initial).cast("int").alias("code")
    )


def _report(codes: bytes, turns: tuple[int, int, int] | None) -> tuple:
    faults, initials = (np.frombuffer(codes, np.uint8) // 4, np.frombuffer(codes, np.uint8) % 4)
    pairs = initials[:-1] * 4 + initials[1:]
    legal = np.isin(pairs, [1, 6, 9])  # su, ua, au
    counts = [int((faults == fault).sum()) for fault in (BLANK, COPY, TRUNCATED)]
    gaps = 0 if turns is None else turns[1] - turns[0] + 1 - turns[2]
    return gaps, *counts, int((~legal).sum()), *tables().repair(codes)


def _runs(keys: list) -> Iterator[tuple[int, int]]:
    """First and last position of each run of equal keys."""
    first = 0
    for at in range(1, len(keys) + 1):
        if at == len(keys) or keys[at] != keys[first]:
            yield first, at
            first = at


def repair_reports(conversations: DataFrame) -> DataFrame:
    """Per conversation, its faults, the cost of its cheapest repair and the edits that make it.

    ``conversations``: ``(conv_id, turn, role, text)``.  ``gaps`` counts turn
    numbers missing between the first and the last; ``blank``, ``duplicate``
    and ``truncated`` count rows by their first fault; ``illegal`` counts
    neighbours whose roles do not follow each other.
    """
    rows = _coded(conversations)
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(REPORT).fields])
    out = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, codes, turns = None, bytearray(), None
        for batch in batches:
            done = []
            keys, numbers, new = batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_numpy()
            for first, last in _runs(keys):
                if codes and keys[first] != key:
                    done.append((key, *_report(bytes(codes), turns)))
                    codes, turns = bytearray(), None
                key = keys[first]
                codes += new[first:last].astype(np.uint8).tobytes()
                known = numbers.slice(first, last - first).drop_null().to_numpy()
                if len(known):
                    low, high, n = turns or (int(known[0]), int(known[0]), 1)
                    n += int((np.diff(known, prepend=high) != 0).sum())
                    turns = low, int(known[-1]), n
            yield batch_of(done, out)
        if codes:
            yield batch_of([(key, *_report(bytes(codes), turns))], out)

    return rows.mapInArrow(read, schema)


def repaired_rows(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """The rows ``(conv_id, role, text)`` that the edits of ``reports`` leave or make.

    The rows of a conversation lie together and in order in one partition,
    for a reader that streams them.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), _digest(text).alias("digest"))
    rows = (
        rows.unionByName(reports.select("conv_id", "audit"), allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
        .select("conv_id", "audit", "role", "text")
    )
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL("role string, text string").fields])
    result = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, audit, at, state = None, "", 0, START
        for batch in batches:
            out: list[tuple] = []

            def insert() -> None:
                nonlocal at, state
                while audit[at : at + 1] == "I":
                    at, state = at + 1, THEN[state]
                    out.append((key, ROLES[state], ""))

            for new_key, new_audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if new_audit is not None:
                    key, audit, at, state = new_key, new_audit, 0, START
                    insert()
                    continue
                letter, at = audit[at], at + 1
                if letter == "K":
                    state = INITIALS.index(role[0]) + 1
                    out.append((key, role, text))
                elif letter == "R":
                    state = THEN[state]
                    out.append((key, ROLES[state], text))
                insert()
            yield batch_of(out, result)

    return rows.mapInArrow(apply, schema)
