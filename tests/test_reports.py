"""Reports on the golden case, each result worked out by hand from its rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.operators.lookup import expand_relation
from ledgerflow.plans import reports
from ledgerflow.plans.actuals import prefix_candidates
from ledgerflow.plans.ledger import build_ledger, plan_rows
from ledgerflow.schemas import ACCOUNTS_SCHEMA, MOVE_LINES_SCHEMA
from tests import golden

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
PNL, CASH, DEBT, SHEET = "Compte de résultats", "Trésorerie", "Dette cumulée", "Bilan"


@pytest.fixture(scope="module")
def case(spark):
    chart, accounts, journal, forecast, budget = golden.frames(spark)
    return {"chart": chart, "accounts": accounts, "journal": journal, "forecast": forecast, "budget": budget}


@pytest.fixture(scope="module")
def ledger(case):
    return build_ledger(case["journal"], case["accounts"], case["forecast"], case["budget"], case["chart"])


def rows(df):
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_dropped_plan_lines(case):
    plans = plan_rows(case["forecast"], case["budget"], case["chart"], keep_match=True)
    assert rows(reports.dropped_plan_lines(plans)) == {
        ("Forecast", "FC2", "606", JAN, -30.0, "no_statement"), ("Forecast", "FC2", "606", FEB, -35.0, "no_statement"),
        ("Forecast", "FC3", "706000", JAN, 1.0, "no_chart_row"), ("Forecast", "FC3", "706000", FEB, 2.0, "no_chart_row"),
    }


def test_monthly_totals(ledger):
    assert rows(reports.statement_monthly_totals(ledger)) == {
        (PNL, JAN, "Actuals", 3, None, 360.0), (PNL, FEB, "Actuals", 2, None, -10.0), (PNL, JAN, "Forecast", 1, None, 450.0),
        (PNL, FEB, "Forecast", 1, None, 470.126), (PNL, JAN, "Budget", 1, -120.0, None), (PNL, FEB, "Budget", 1, None, None),
        (CASH, JAN, "Actuals", 1, None, -360.0), (CASH, JAN, "Budget", 1, 300.0, None), (CASH, FEB, "Budget", 1, 310.0, None),
        (DEBT, FEB, "Actuals", 1, None, 1000.0), (SHEET, None, "Actuals", 1, None, -990.0),
    }


def test_variance(ledger):
    assert rows(reports.statement_variance(ledger)) == {
        (PNL, "Énergie", JAN, -100.0, None, None, -100.0), (PNL, "Achats", JAN, -40.0, None, -120.0, 80.0), (PNL, "Ventes", JAN, 500.0, 450.0, None, 500.0),
        (PNL, "Ventes", FEB, None, 470.126, None, 0.0), (PNL, "Achats", FEB, 0.0, None, None, 0.0), (PNL, "Charges financières", FEB, -10.0, None, None, -10.0),
        (CASH, "Banques", JAN, -360.0, None, 300.0, -660.0), (CASH, "Banques", FEB, None, None, 310.0, -310.0),
        (DEBT, "Emprunts", FEB, 1000.0, None, None, 1000.0), (SHEET, "Immobilisations", None, -990.0, None, None, -990.0),
    }


def test_past_forecasts(ledger):
    got = reports.past_forecast_rows(ledger, "2024-02-01").select("statement_table", "id", "date", "actuals_forecast")
    assert rows(got) == {("profit_and_loss", "FC1", JAN, 450.0)}


def test_running_debt(spark, case):
    more = [(20, "2024-04-30", "JE", 104, 1, "posted", 250.0, 0.0, 250.0, golden.WRITTEN), (21, "n/a", "JE", 104, 1, "posted", 9.0, 0.0, 9.0, golden.WRITTEN)]
    journal = case["journal"].unionByName(spark.createDataFrame(more, MOVE_LINES_SCHEMA))
    ledger = build_ledger(journal, case["accounts"], case["forecast"], case["budget"], case["chart"])
    assert rows(reports.debt_running_balance(ledger)) == {(FEB, 1000.0, 1000.0), (dt.date(2024, 4, 1), -250.0, 750.0)}


def test_totals_by_company_and_posting_state(spark, case):
    draft = [(30, "2024-02-20", "JE", 106, 2, "draft", 1.5, 0.0, 1.5, golden.WRITTEN)]
    journal = case["journal"].unionByName(spark.createDataFrame(draft, MOVE_LINES_SCHEMA))
    assert rows(reports.posting_state_totals(journal, case["accounts"], case["chart"])) == {
        ("posted", PNL, 5, 350.0), ("posted", CASH, 1, -360.0), ("posted", DEBT, 1, 1000.0), ("posted", SHEET, 1, -990.0),
        ("posted", "", 2, 0.0), ("posted", "Hors bilan", 1, -7.0), ("draft", PNL, 1, -1.5),
    }
    assert rows(reports.company_statement_totals(journal, case["accounts"], case["chart"])) == {
        (1, PNL, JAN, 3, 360.0), (1, PNL, FEB, 2, -10.0), (1, CASH, JAN, 1, -360.0), (1, DEBT, FEB, 1, 1000.0), (1, SHEET, None, 1, -990.0),
        (1, "", FEB, 2, 0.0), (1, "Hors bilan", FEB, 1, -7.0), (2, PNL, FEB, 1, -1.5),
    }


def test_accounts_to_look_at(spark, case):
    # Made-up accounts: unused and used ones with codes that have no numeric prefix.
    others = spark.createDataFrame([(1, "6A0000", "x", "t", 1, True), (2, "", "y", "t", 1, True), (3, "9", "z", "t", 1, False)], ACCOUNTS_SCHEMA)
    accounts = case["accounts"].unionByName(others)
    used = spark.createDataFrame([(i, None, None, 1, 1, "posted", 0.0, 0.0, 0.0, golden.WRITTEN) for i in (40, 41)], MOVE_LINES_SCHEMA)
    assert rows(reports.account_code_errors(accounts, used)) == {(1, "6A0000", True, 2), (2, "", True, 0)}
    got = reports.unclassified_accounts(accounts.where("id > 2"), case["journal"], case["chart"])
    assert rows(got) == {(107, "999999", "Compte 7", 1, -5.0), (108, None, "Compte 8", 1, 5.0), (3, "9", "z", 0, None)}


def test_following_a_reference_keeps_every_row(spark, case):
    lines = spark.createDataFrame([(1, 100), (2, None), (3, 9999), (4, 100)], "id long, account_id long")
    for broadcast in (True, False):
        got = expand_relation(lines, case["accounts"], "account_id", {"code": "account_code", "name": "account_name"}, broadcast=broadcast)
        assert rows(got) == {(1, 100, "606110", "Compte 0"), (2, None, None, None), (3, 9999, None, None), (4, 100, "606110", "Compte 0")}


def test_candidates_at_every_prefix_length(case):
    journal = case["journal"].where("id in (1, 9, 10)")
    got = rows(prefix_candidates(journal, case["accounts"], case["chart"]).select("id", "level", "chart_key", "statement", "category"))
    assert got == {
        (1, 2, 60, PNL, "Achats"), (1, 3, 606, None, None), (1, 4, 6061, None, "Énergie"), (1, 5, 60611, None, ""),
        *[(9, n, None, None, None) for n in (2, 3, 4, 5)], *[(10, n, 60, PNL, "Achats") for n in (2, 3, 4, 5)],
    }
