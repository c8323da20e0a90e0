"""Repairing the structure of conversations with the cheapest edits.

A conversation should be an optional system message, then user and assistant in turn. Its rows are
read as letters for what is wrong with them, and a path through four states (nothing yet, system,
user or assistant last) is sought that costs least. Hirschberg's method finds it: the costs from the
start and from the end meet in the middle, the best crossing is fixed, and both halves are solved alike.
So a long conversation needs no table of all rows, only two vectors of four costs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgerflow.llm.texts import WORD

# States: what the repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
# What may follow in each state, and the state after it.
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 3, 4, 3, 3

# A row's letter: its role's initial (s, u, a, or o for any other), in upper case if its text is
# truncated; x if it must be deleted; $ for the end of the conversation.
END = "$"

# A text whose last character beside white space ends a sentence.
COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"


@lru_cache(None)
def steps(row: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest way past one row from each state to each other: (cost, edits).

    Edits are K(eep), R(erole), D(elete), and I(nsert) for a message put in before the row. Of equally
    cheap ways the first by alphabet counts.
    """
    ways: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(start: int, end: int, cost: int, edits: str) -> None:
        ways[start, end] = min(ways.get((start, end), (cost, edits)), (cost, edits))

    for start, inserted in product(STATES, range(3)):
        state = start
        for _ in range(inserted):
            state = ASSISTANT if state == USER else USER
        cost, edits = INSERT * inserted, "I" * inserted
        if row == END:
            if state in (NOTHING, ASSISTANT):
                offer(start, NOTHING, cost, edits)
            continue
        offer(start, state, cost + DELETE, edits + "D")
        if row != "x":
            cost += KEEP_TRUNCATED if row.isupper() else 0
            for role, after in FOLLOWS[state].items():
                if role == row.lower():
                    offer(start, after, cost, edits + "K")
                elif role != "s":
                    offer(start, after, cost + REROLE, edits + "R")
    return ways


@lru_cache(100_000)
def forward(costs: tuple, row: str) -> tuple[int, tuple]:
    """Carry a cost vector past one row: what the least cost grew by, and the new vector.

    The vector holds, for each state that can be reached, (cost above the least, place of its edits in
    alphabetical order), else None. Edits that end in different states are never a prefix of each other, so
    their order is settled once and for all.
    """
    best = {}
    for (start, end), (cost, edits) in steps(row).items():
        if costs[start] is not None:
            offered = (costs[start][0] + cost, costs[start][1], edits)
            best[end] = min(best.get(end, offered), offered)
    least = min(cost for cost, _, _ in best.values())
    order = sorted(best, key=lambda state: best[state][1:])
    return least, tuple((best[s][0] - least, order.index(s)) if s in best else None for s in STATES)


@lru_cache(100_000)
def backward(costs: tuple, row: str) -> tuple:
    """Carry the vector of costs to the end back over one row; None where the end can't be reached."""
    best = [None] * 4
    for (start, end), (cost, _) in steps(row).items():
        if costs[end] is not None and (best[start] is None or costs[end] + cost < best[start]):
            best[start] = costs[end] + cost
    least = min(c for c in best if c is not None)
    return tuple(None if c is None else c - least for c in best)


def crossing(rows: str, first: int, middle: int, last: int, start: int, end: int) -> int:
    """The state in which the best path from ``start`` to ``end`` passes the middle."""
    ahead = tuple((0, 0) if s == start else None for s in STATES)
    for i in range(first, middle):
        ahead = forward(ahead, rows[i])[1]
    behind = tuple(0 if s == end else None for s in STATES)
    for i in range(last - 1, middle - 1, -1):
        behind = backward(behind, rows[i])
    return min((a[0] + b, a[1], s) for s, a, b in zip(STATES, ahead, behind) if a is not None and b is not None)[2]


def cheapest_edits(rows: str) -> list[str]:
    """The edits for each row, and at last for the end; see :func:`steps`."""
    rows += END
    edits = [""] * len(rows)
    todo = [(0, len(rows), NOTHING, NOTHING)]
    while todo:
        first, last, start, end = todo.pop()
        if last - first == 1:
            edits[first] = steps(rows[first])[start, end][1]
            continue
        middle = (first + last) // 2
        state = crossing(rows, first, middle, last, start, end)
        todo += [(first, middle, start, state), (middle, last, state, end)]
    return edits


@lru_cache(100_000)
def _plan(rows: str) -> dict:
    edits = cheapest_edits(rows)
    state, cost, messages = NOTHING, 0, []
    for i, letters in enumerate(edits):
        for edit in letters:
            if edit == "D":
                cost += DELETE
                continue
            kept = edit == "K"
            state = FOLLOWS[state][rows[i].lower()] if kept else ASSISTANT if state == USER else USER
            cost += 0 if kept else INSERT if edit == "I" else REROLE
            cost += KEEP_TRUNCATED if edit != "I" and rows[i].isupper() else 0
            messages.append({"row": None if edit == "I" else i, "role": None if kept else ROLES[state]})
    return {"cost": cost, "audit": "".join(edits), "messages": messages}


MESSAGE = pa.struct([("row", pa.int32()), ("role", pa.string())])
PLAN = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("messages", pa.list_(MESSAGE))])


@F.arrow_udf(from_arrow_type(PLAN))
def repair_plan(rows: pa.Array) -> pa.Array:
    """How to repair conversations given as letters: cost, edits and the messages that result."""
    return pa.array([_plan(r) if len(r) < 100 else _plan.__wrapped__(r) for r in rows.to_pylist()], PLAN)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair every conversation of ``rows`` (conv_id, turn, role, text; other columns are ignored).

    A conversation's rows are taken by turn (null first), then role and text. A row is at fault if its
    text is blank or null, else if role and text stood earlier in the conversation, else if the text does
    not end in ``.``, ``!`` or ``?``. Blank and repeated rows are deleted. Beyond that the edits are those that cost
    least: a deletion 4, a new role or an inserted empty message 3, a truncated text that stays 3.

    Returns one row per conv_id (null is one, too): ``gaps`` (turns missing between the first and last),
    the rows at fault as ``blank``, ``duplicate`` and ``truncated``, ``illegal`` (neighbouring rows whose roles
    can't follow each other), ``cost``, ``audit`` (the edits in order: K, R, D, I) and ``repaired``, the messages
    as an array of (role, text). A conversation is one record here, so it must fit into a row.
    """
    rows = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # One shuffle by conversation serves the window and the grouping.
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(earlier) > 1)
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = F.when(~F.col("text").rlike(WORD), "blank").when(F.col("copy"), "duplicate").when(~F.col("text").rlike(COMPLETE), "truncated")
    letter = F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(letter)).otherwise(letter)
    whole = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", letter.alias("letter")))).alias("rows"),
        (F.max("turn") - F.min("turn") + 1).alias("span"),
        *[F.count_if(fault == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    whole = whole.withColumn("plan", repair_plan(F.array_join("rows.letter", "")))
    return whole.select(
        "conv_id",
        F.expr("coalesce(span - size(array_distinct(filter(rows.turn, t -> t is not null))), 0)").alias("gaps"),
        "blank", "duplicate", "truncated",
        F.expr(
            "cast(size(filter(transform(rows, (r, i) -> left(r.role, 1) || left(rows[greatest(i - 1, 0)].role, 1) || if(i = 0, '-', '')), "
            "p -> p not in ('us', 'au', 'ua') and p not like '%-')) as long)"
        ).alias("illegal"),
        "plan.cost", "plan.audit",
        F.expr("transform(plan.messages, m -> struct(coalesce(m.role, rows[m.row].role) as role, if(m.row is null, '', rows[m.row].text) as text))").alias("repaired"),
    )
