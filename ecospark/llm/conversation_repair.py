"""Repair of damaged conversations at least cost.

A repaired conversation is empty or an optional system turn followed by pairs of
user and assistant turns. Rows may be kept, given the other role or deleted, and
empty turns may be put in between. The cheapest edits are found by depth-first
branch and bound over one byte a row; texts only stream past, in order, once the
edits are known.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Costs of the edits, and of a truncated row that stays.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What the last turn so far was: nothing yet, or a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
#: The turn that must follow, unless a system turn opens the conversation.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
#: A row as one byte: its role (START: none of the three), whether it was cut short, or that it has to go.
CUT, GONE = 4, 8

WHITE_SPACE = " \t\n\v\f\r"
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
PLAN_FIELDS = [part.split()[0] for part in PLAN.split(", ")]


def edits_of(row: int, last: int) -> list[tuple[str, int, int]]:
    """(edit, cost, last turn afterwards) of every edit of ``row``, by letter."""
    edits = [("D", DELETE, last)]
    if row != GONE:
        role, extra = row & 3, TRUNCATED if row & CUT else 0
        if role and (role == NEXT[last] or (role == SYSTEM and last == START)):
            edits.append(("K", extra, role))
        edits.append(("R", REROLE + extra, NEXT[last]))
    return edits


def suffix_bounds(rows: bytes) -> list[array]:
    """Least cost of the rows from i on, for each last turn: bounds[last][i]."""
    bounds = [array("q", bytes(8 * (len(rows) + 1))) for _ in range(4)]
    options = {(row, last): edits_of(row, last) for row in set(rows) for last in range(4)}
    for i in range(len(rows), -1, -1):
        if i == len(rows):
            costs = [0 if last in COMPLETE else 2 * INSERT for last in range(4)]
        else:
            costs = [min(cost + bounds[after][i + 1] for _, cost, after in options[rows[i], last]) for last in range(4)]
        for _ in range(2):  # two inserted turns lead back to where they began
            costs = [min(costs[last], INSERT + costs[NEXT[last]]) for last in range(4)]
        for last in range(4):
            bounds[last][i] = costs[last]
    return bounds


def cheapest_edits(rows: bytes) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair, the ASCII-least edits on a tie.

    Of the ways on from a row, the most promising is tried first, by letter on a
    tie. Whatever reaches the same row and last turn later at no lower cost, or
    can't undercut the best repair found, is given up; once the stack is empty
    that repair is the cheapest.
    """
    bounds = suffix_bounds(rows)
    reached = [array("q", [-1]) * (len(rows) + 1) for _ in range(4)]
    best, best_path, path = None, "", bytearray()
    stack = [(0, START, 0, 0, "")]  # rows done, last turn, cost, edits before this one, this edit
    while stack:
        i, last, cost, before, edit = stack.pop()
        if 0 <= reached[last][i] <= cost or best is not None and cost + bounds[last][i] >= best:
            continue
        reached[last][i] = cost
        path[before:] = edit.encode()
        if i == len(rows) and last in COMPLETE:
            best, best_path = cost, path.decode()
            continue
        ways = [("I", INSERT, NEXT[last], i)]
        if i < len(rows):
            ways += [(letter, extra, after, i + 1) for letter, extra, after in edits_of(rows[i], last)]
        ways.sort(key=lambda w: (w[1] + bounds[w[2]][w[3]], w[0]), reverse=True)
        stack += [(to, after, cost + extra, len(path), letter) for letter, extra, after, to in ways]
    return best, best_path


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _as_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= size or chars > 8_000_000:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, chars = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


PLAN_SCHEMA = pa.schema([("conv_id", pa.int64()), *((f, pa.string() if f == "audit" else pa.int64()) for f in PLAN_FIELDS)])


def _plan(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One plan for each conversation of rows (conv_id, turn, role, fault) in order."""
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        codes, faults, illegal = bytearray(), dict.fromkeys(("blank", "duplicate", "truncated", None), 0), 0
        first = before = initial_before = None
        distinct = 0
        for _, turn, role, fault in turns:
            if turn is not None and (turn != before or not distinct):
                first, distinct, before = turn if first is None else first, distinct + 1, turn
            initial = role[:1]
            illegal += bool(codes) and initial_before + initial not in LEGAL_NEIGHBOURS
            initial_before = initial
            faults[fault] += 1
            codes.append(GONE if fault in ("blank", "duplicate") else ROLES.get(initial, START) | CUT * (fault == "truncated"))
        gaps = before - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits(bytes(codes))


def _rows(conversations: DataFrame) -> DataFrame:
    """Turns with null roles and texts as one space, and a digest of the two."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = conversations.select("conv_id", F.col("turn").cast("long"), role, text)
    return rows.withColumn("digest", F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of (conv_id, turn, role, text).

    Turns are taken in order, missing ones first; rows of the same turn by role
    and then in an order that only depends on their content. A row's first
    fault counts: blank, duplicate (role and text came earlier in the
    conversation) or truncated (doesn't end in ``.``, ``!`` or ``?``). Returns
    conv_id; gaps, the turn numbers missing between the first and the last; the
    three counts; illegal, the neighbouring roles that may not follow each
    other; cost; and audit, one letter an edit in order: Keep, Rerole, Delete,
    Insert. Null roles and texts are one space; rows without a conv_id make one
    conversation. Texts don't leave their task here.
    """
    slim = _rows(conversations).select("conv_id", "turn", "role", "digest",
                                       F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("end"))
    earlier = F.expr("row_number() OVER (PARTITION BY conv_id, digest ORDER BY turn) > 1")
    fault = (F.when(F.col("end") == "", "blank").when(F.col("earlier"), "duplicate")
             .when(~F.col("end").isin(*".!?"), "truncated"))
    turns = (slim.withColumn("earlier", earlier).withColumn("fault", fault).repartition("conv_id")
             .sortWithinPartitions("conv_id", "turn", "role", "digest", "earlier")
             .select("conv_id", "turn", "role", "fault"))
    return turns.mapInArrow(lambda batches: _as_batches(_plan(_in_order(batches)), PLAN_SCHEMA), f"conv_id long, {PLAN}")


def _edited(edits: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns that ``edits`` make of rows (conv_id, turn, role, text, ...)."""
    last = START
    for edit in edits:
        if edit == "I":
            last = NEXT[last]
            yield ROLE_NAMES[last], ""
            continue
        _, _, role, text, *_ = next(rows)
        if edit == "K":
            last = ROLES[role[:1]]
            yield role, text
        elif edit == "R":
            last = NEXT[last]
            yield ROLE_NAMES[last], text


def _with_plans(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in order, behind a row that holds its plan."""
    heads = plan_repairs(conversations).withColumn("is_turn", F.lit(False))
    return (_rows(conversations).withColumn("is_turn", F.lit(True))
            .unionByName(heads, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest")
            .select("conv_id", "turn", "role", "text", *PLAN_FIELDS))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations as (conv_id, turn, role, text), turns from 0."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            yield from ((conv_id, n, *turn) for n, turn in enumerate(_edited(next(turns)[-1], turns)))

    return _with_plans(conversations).mapInArrow(
        lambda batches: _as_batches(repair(_in_order(batches)), schema), "conv_id long, turn long, role string, text string")


def repair_report(conversations: DataFrame, expected: DataFrame) -> DataFrame:
    """``plan_repairs`` and repaired_sha256, the digest of the repaired turns as
    lines of ``role:text``, for each conv_id of ``expected``; those without a
    row in ``conversations`` have zeros and the digest of an empty text.

    A digest is read from front to back, so the texts of a conversation pass
    through one task, one after the other; they are never held together.
    """
    schema = PLAN_SCHEMA.append(pa.field("repaired_sha256", pa.string()))

    def report(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            plan, digest, between = next(turns)[4:], hashlib.sha256(), ""
            for role, text in _edited(plan[-1], turns):
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, *plan, digest.hexdigest()

    reports = _with_plans(conversations).mapInArrow(
        lambda batches: _as_batches(report(_in_order(batches)), schema), f"conv_id long, {PLAN}, repaired_sha256 string")
    ids = expected.select(F.col("conv_id").alias("expected_id")).distinct()
    nothing = {**dict.fromkeys(PLAN_FIELDS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (ids.join(reports, F.equal_null("expected_id", "conv_id"), "left")
            .select(F.col("expected_id").alias("conv_id"), *PLAN_FIELDS, "repaired_sha256").fillna(nothing))
