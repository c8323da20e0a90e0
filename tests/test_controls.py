"""Jobs that check the journal and plans before publication; all rows are made up and results worked out by hand or plainly."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import ROUND_FLOOR, ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from ledgerflow.operators.reshape import unpivot_periods
from ledgerflow.plans.actuals import classify_actuals
from ledgerflow.plans.anomalies import repeated_postings, unusual_amounts
from ledgerflow.plans.chart_tree import chart_subtotals
from ledgerflow.plans.differences import export_differences
from ledgerflow.plans.plan_rounding import rounded_plan
from ledgerflow.plans.reports import statement_sheet
from ledgerflow.schemas import CHART_SCHEMA, MOVE_LINES_SCHEMA
from tests import golden
from tests.test_bad_input import ACCOUNTS

T0 = dt.datetime(2025, 1, 1)


def _line(line_id, balance, date="2025-01-10", account=7, written=T0, company=1, name="JE"):
    return (line_id, date, name, account, company, "posted", max(balance, 0.0), max(-balance, 0.0), balance, written)


def _journal(spark, *lines):
    return spark.createDataFrame(list(lines), MOVE_LINES_SCHEMA)


def test_differences_between_exports(spark):
    late = T0 + dt.timedelta(days=9)
    before = _journal(spark, _line(1, 1.0), _line(2, 2.0, name=None), _line(3, 3.0), _line(4, 4.0, account=None, name=""), _line(5000, 5.0))
    after = _journal(spark, _line(1, 1.0, written=late), _line(2, 2.5, name=""), _line(4, 4.0, name=None), _line(5000, 5.0), _line(6000, 6.0))
    expected = {
        (2, "changed", ("name", "debit", "balance"), 2.0, 2.5), (3, "removed", (), 3.0, None),
        (4, "changed", ("name", "account_id"), 4.0, 4.0), (6000, "added", (), None, 6.0),
    }
    rows = lambda df: {(r[0], r[1], tuple(r[2]), r[3], r[4]) for r in df.collect()}
    assert rows(export_differences(before, after)) == expected
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert rows(export_differences(after, before)) == {(i, turned[c], d, b, a) for i, c, d, a, b in expected}
    assert export_differences(before, before.orderBy(F.desc("id"))).count() == 0
    assert export_differences(before.limit(0), before).count() == 5


def _rounded(cells: list) -> list:
    exact = [None if c is None or math.isnan(c) else Decimal(repr(c)) for c in cells]
    cent = Decimal("0.01")
    low = [None if e is None else e.quantize(cent, ROUND_FLOOR) for e in exact]
    filled = [i for i, e in enumerate(exact) if e is not None]
    missing = (sum(exact[i] for i in filled) or Decimal(0)).quantize(cent, ROUND_HALF_EVEN) - sum(low[i] for i in filled)
    for i in sorted(filled, key=lambda i: (low[i] - exact[i], i))[: int(missing * 100)]:
        low[i] += cent
    return [None if x is None else float(x) for x in low]


def test_rounded_months_add_up_to_the_year(spark):
    rng = random.Random(6)
    months = ["m2025_02", "m2025_01", "m2025_12", "m2026_01", "m2026_02"]
    draw = lambda: rng.choice([None, math.nan, 0.0, -1.234, 0.005, 1e9 + 0.125, round(rng.uniform(-50, 50), 3), round(rng.uniform(-50, 50), 4)])
    rows = [(str(i), *[draw() for _ in months]) for i in range(300)] + [("x", 0.005, 0.005, 0.005, 0.005, None)]
    got = defaultdict(dict)
    for r in rounded_plan(spark.createDataFrame(rows, f"id string, {', '.join(f'{m} double' for m in months)}"), "Budget").collect():
        got[r["id"]][r["date"].isoformat()[:7]] = r["rounded"]
    for row in rows:
        cell = dict(zip(months, row[1:]))
        for year in (["m2025_01", "m2025_02", "m2025_12"], ["m2026_01", "m2026_02"]):
            assert [got[row[0]][m[1:].replace("_", "-")] for m in year] == _rounded([cell[m] for m in year]), row


def test_repeated_postings(spark):
    lines = [
        _line(9, 5.0, "2025-01-01"), _line(2, 5.0, "2025-01-06"), _line(3, 5.0, "2025-01-11 00:00:00"), _line(4, 5.0, "2025-01-17"),
        _line(5, -5.0, "2025-01-01"), _line(6, 5.0, "2025-01-01", company=2), _line(7, 0.0), _line(8, 0.0), _line(10, 5.0, "n/a"),
        _line(11, 7.0, account=None), _line(12, 7.0, account=None), _line(13, 7.0), _line(13, 7.0, written=T0 + dt.timedelta(days=1)),
    ]
    got = {(r["id"], r["group_id"], r["line_count"]) for r in repeated_postings(_journal(spark, *lines)).collect()}
    assert got == {(9, 2, 3), (2, 2, 3), (3, 2, 3), (11, 11, 2), (12, 11, 2)}


def test_unusual_amounts_against_exact_quartiles(spark):
    rng = random.Random(7)
    lines = [_line(i, round(rng.lognormvariate(4, 1), 2) * rng.choice([1, -1]) * (10**6 if i % 97 == 0 else 1), account=rng.choice([1, 1, 1, 2, None])) for i in range(6000)]
    lines += [_line(9000, 3.0, account=5), _line(9001, 0.0, account=5)]
    amounts = defaultdict(list)
    for line in lines:
        if line[8]:
            amounts[line[3]].append(abs(line[8]))
    got = unusual_amounts(_journal(spark, *lines, *lines[:50])).collect()
    assert len(got) == len({r["id"] for r in got}) and {r["account_id"] for r in got} == {1, 2, None}
    for account, own in amounts.items():
        rows = [r for r in got if r["account_id"] == account]
        for r in rows[:1]:
            share = lambda test: sum(map(test, own)) / len(own)
            assert r["q1"] in own and share(lambda a: a <= r["q1"]) >= 0.24 and share(lambda a: a >= r["q1"]) >= 0.74
            assert r["q3"] in own and share(lambda a: a <= r["q3"]) >= 0.74 and share(lambda a: a >= r["q3"]) >= 0.24
            spread = max(2, r["q3"] / r["q1"])
            assert math.isclose(r["low"], r["q1"] / spread**3) and math.isclose(r["high"], r["q3"] * spread**3)
            assert sorted(x["amount"] for x in rows) == sorted(a for a in own if a < r["low"] or a > r["high"])


def test_subtotals_of_the_chart(spark):
    chart = spark.createDataFrame([(n, "Bilan", None, None, None, None) for n in (6, 606, 6061, 60611, 7)], CHART_SCHEMA)
    accounts = spark.createDataFrame([(7, "606110", "a", "t", 1, False), (8, "606900", "b", "t", 1, False), (9, "512000", "c", "t", 1, False)], ACCOUNTS)
    journal = _journal(spark, _line(1, -10.0), _line(1, -10.0), _line(2, -5.0, account=8), _line(3, -1.0, "n/a", account=9))
    plan = "id string, statement string, account_number_pcg long, description string, m2025_01 double"
    forecast = spark.createDataFrame([("a", None, 6061, None, 3.0), ("b", None, 60, None, 2.0), ("c", None, 7, None, None)], plan)
    got = {tuple(r) for r in chart_subtotals(journal, accounts, forecast, forecast.limit(0), chart).collect()}
    jan = dt.date(2025, 1, 1)
    assert got == {
        (60611, 6061, jan, "Actuals", 1, 10.0), (6061, 606, jan, "Actuals", 1, 10.0), (606, 6, jan, "Actuals", 2, 15.0), (6, None, jan, "Actuals", 2, 15.0),
        (None, None, None, "Actuals", 1, 1.0), (6061, 606, jan, "Forecast", 1, 3.0), (606, 6, jan, "Forecast", 1, 3.0), (6, None, jan, "Forecast", 1, 3.0),
        (None, None, jan, "Forecast", 1, 2.0), (7, None, jan, "Forecast", 1, None),
    }


def test_a_statement_sheet_unpivots_to_the_monthly_totals(spark):
    chart, accounts, journal, _, _ = golden.frames(spark)
    ledger = classify_actuals(journal, accounts, chart)
    sheet = statement_sheet(ledger, 2024, 2025)
    assert sheet.columns[4] == "m2024_01" and sheet.columns[-2:] == ["m2025_12", "other"]
    long = unpivot_periods(sheet.drop("other"), ["statement"]).where("balance is not null").groupBy("statement", "date").agg(F.sum("balance").alias("total"))
    inside = ledger.where("statement in ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan') and year(date) in (2024, 2025)")
    monthly = inside.groupBy("statement", F.trunc("date", "month").cast("string").alias("date")).agg(F.sum("balance").alias("total"))
    rows = lambda df: {(r["statement"], r["date"]): round(r["total"], 6) for r in df.collect()}
    assert rows(long) == rows(monthly) != {}
