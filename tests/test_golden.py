"""The hand-worked case end to end: classification, plans, ledger and statements."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans.actuals import classify_actuals, legacy_labelled_actuals
from ledgerflow.plans.ledger import build_ledger, plan_rows
from ledgerflow.plans.statements import statements
from ledgerflow.schemas import LEDGER_COLUMNS, STATEMENT_COLUMNS
from tests import golden


@pytest.fixture(scope="module")
def case(spark):
    return golden.frames(spark)


def test_classified_actuals(case):
    chart, accounts, journal, _, _ = case
    rows = classify_actuals(journal, accounts, chart).collect()
    assert len(rows) == len(golden.LINES)
    got = {r["id"]: (r["statement"], r["category"], r["sub_category"], r["description"], r["balance"]) for r in rows}
    assert got == golden.CLASSIFIED
    zero = next(r for r in rows if r["id"] == "10")["balance"]
    assert math.copysign(1.0, zero) == 1.0, "a zero balance must flip to 0.0, not -0.0"
    bad_date = next(r for r in rows if r["id"] == "6")
    assert bad_date["date"] is None


def test_classified_columns(case):
    chart, accounts, journal, _, _ = case
    df = classify_actuals(journal, accounts, chart)
    assert df.columns == list(LEDGER_COLUMNS)
    assert dict(df.dtypes)["date"] == "date"


def test_legacy_labels_reproduce_old_damage(case):
    chart, accounts, journal, _, _ = case
    rows = {r["id"]: r for r in legacy_labelled_actuals(journal, accounts, chart).collect()}
    assert rows["3"]["sub_category"] == "Part bénéfinanciaire"
    assert rows["7"]["sub_category"] == "Maintece"
    assert rows["7"]["description"] == "Frais ficiers"
    assert rows["7"]["category"] == "Charges financières"


def test_plan_lines(case):
    chart, _, _, forecast, budget = case
    rows = plan_rows(forecast, budget, chart).collect()
    assert len(rows) == 10
    assert sum(r["statement"] is not None for r in rows) == 6
    fc1 = sorted((r["date"].isoformat(), r["balance"]) for r in rows if r["id"] == "FC1")
    assert fc1 == [("2024-01-01", 450.0), ("2024-02-01", 470.126)]
    assert all(r["statement"] == "Compte de résultats" for r in rows if r["id"] == "FC1")
    b1 = [r for r in rows if r["id"] == "B1"]
    assert any(r["balance"] is None for r in b1), "an empty cell still makes a row"
    assert all(r["account_id"] is None and r["debit"] is None for r in rows)
    assert {r["account_code"] for r in rows if r["id"] == "FC3"} == {"706000"}


def test_ledger_and_statements(case):
    chart, accounts, journal, forecast, budget = case
    ledger = build_ledger(journal, accounts, forecast, budget, chart)
    counts = {r["version"]: r["count"] for r in ledger.groupBy("version").count().collect()}
    assert counts == {"Actuals": 11, "Forecast": 2, "Budget": 4}
    expected = {
        "profit_and_loss": (9, -120.0, 1270.126),
        "cash_flow": (3, 610.0, -360.0),
        "cumulative_debt": (1, None, 1000.0),
        "balance_sheet": (1, None, -990.0),
    }
    for table, df in statements(ledger).items():
        assert df.columns == list(STATEMENT_COLUMNS)
        row = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("budget").cast("decimal(20,4)")).alias("budget"),
            F.sum(F.col("actuals_forecast").cast("decimal(20,4)")).alias("af"),
        ).first()
        n, b, a = expected[table]
        assert row["n"] == n, table
        assert (None if row["budget"] is None else float(row["budget"])) == b, table
        assert float(row["af"]) == pytest.approx(a), table


def test_as_of_drops_past_forecasts(case):
    chart, accounts, journal, forecast, budget = case
    ledger = build_ledger(journal, accounts, forecast, budget, chart, as_of="2024-02-01")
    assert ledger.count() == 16
    assert statements(ledger)["profit_and_loss"].count() == 8


def test_rounding_applies_to_plans_only(case):
    chart, accounts, journal, forecast, budget = case
    rounded = build_ledger(journal, accounts, forecast, budget, chart, scale=2)
    fc1 = sorted(r["balance"] for r in rounded.where("id = 'FC1'").collect())
    assert fc1 == [450.0, 470.13]
    actual = rounded.where("version = 'Actuals'").agg(F.sum(F.col("balance").cast("decimal(20,4)"))).first()[0]
    assert float(actual) == -(100 + 40 - 500 + 360 - 1000 + 990 + 10 + 5 - 5 + 0 + 7)


def test_empty_journal_gives_plan_rows_only(case):
    chart, accounts, journal, forecast, budget = case
    empty = journal.limit(0)
    ledger = build_ledger(empty, accounts, forecast, budget, chart)
    assert ledger.count() == 6
    assert {r["version"] for r in ledger.collect()} == {"Forecast", "Budget"}
