"""Open items: debits and credits settled oldest first; all lines are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from ledgerflow.operators.ordered import in_order, next_value
from ledgerflow.plans.open_items import open_items
from ledgerflow.schemas import MOVE_LINES_SCHEMA

T0 = dt.datetime(2025, 1, 1)
AS_OF = dt.date(2025, 12, 31)


def _line(line_id, balance, date, account=7, written=T0, company=1):
    return (line_id, date, "JE", account, company, "posted", max(balance, 0.0), max(-balance, 0.0), balance, written)


def settled(lines):
    """The same by queues: the oldest debit meets the oldest credit until one side is empty."""
    current = {}
    for line in sorted(lines, key=lambda x: x[9]):
        current[line[0]] = line
    accounts = defaultdict(lambda: ([], []))
    for line_id, date, _, account, company, _, _, _, balance, _ in current.values():
        day = dt.date.fromisoformat(date) if date and date[:2] == "20" else None
        if balance and (day is None or day <= AS_OF):
            accounts[company, account][balance < 0].append([day or dt.date.min, line_id, Decimal(repr(abs(balance))), day])
    rows = set()
    days = lambda a, b: abs((a - b).days) if a and b else None
    for (company, account), (debits, credits) in accounts.items():
        debits.sort()
        credits.sort()
        while debits and credits:
            amount = min(debits[0][2], credits[0][2])
            rows.add((company, account, debits[0][1], credits[0][1], float(amount), days(debits[0][3], credits[0][3])))
            for side in (debits, credits):
                side[0][2] -= amount
                if not side[0][2]:
                    side.pop(0)
        rows |= {(company, account, d[1], None, float(d[2]), days(AS_OF, d[3])) for d in debits}
        rows |= {(company, account, None, c[1], float(c[2]), days(AS_OF, c[3])) for c in credits}
    return rows


def test_by_hand(spark):
    lines = [
        _line(1, 100.0, "2025-12-01"), _line(2, -30.0, "2025-12-11"), _line(3, -80.0, "2025-12-21"), _line(4, 5.0, "n/a"),
        _line(5, 9.0, "2026-01-01"), _line(6, 0.0, "2025-12-01"), _line(7, 1.0, "2025-12-30", None),
        _line(7, 2.0, "2025-12-30", None, T0 + dt.timedelta(days=1)),
    ]
    got = {tuple(r) for r in open_items(spark.createDataFrame(lines, MOVE_LINES_SCHEMA), AS_OF).collect()}
    assert got == {
        (1, 7, 4, 2, 5.0, None), (1, 7, 1, 2, 25.0, 10), (1, 7, 1, 3, 75.0, 20), (1, 7, None, 3, 5.0, 10), (1, None, 7, None, 2.0, 1),
    }


def test_accounts_that_fill_many_tasks(spark):
    rng = random.Random(4)
    day = lambda: rng.choice([None, "31/02/2025", *[(dt.date(2025, 6, 1) + dt.timedelta(days=i)).isoformat() for i in range(300)]])
    lines = [_line(i % 1500, rng.choice([0.1, 0.2, 0.3, 1e8, 12.34]) * rng.choice([1, -1]), day(), rng.choice([1, 1, 1, 2, None]), T0 + dt.timedelta(days=i)) for i in range(2000)]
    lines = [(*x[:8], round(x[8], 2), x[9]) for x in lines]
    got = open_items(spark.createDataFrame(lines, MOVE_LINES_SCHEMA), AS_OF, tasks=9).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == settled(lines)


def test_next_value_goes_through_a_large_group_once(spark):
    values = [None if i % 5 else i for i in range(43)]
    rows = spark.createDataFrame([(1 + i % 2, i if i > 1 else None, v) for i, v in enumerate(values)], "k long, at long, v long")
    got = next_value(in_order(rows, ["k"], ["at"], 4), ["k"], ["at"], "v", "next")
    want = {(1 + i % 2, i if i > 1 else None): next((v for v in values[i::2] if v is not None), None) for i in range(43)}
    assert {(r["k"], r["at"]): r["next"] for r in got.collect()} == want
    # A frame from each row to the group's end takes time with the square of the rows.
    assert "(RowFrame, currentrow$(), unboundedfollowing$())" not in got._jdf.queryExecution().toString()


def test_no_lines(spark):
    assert open_items(spark.createDataFrame([], MOVE_LINES_SCHEMA), AS_OF).count() == 0
