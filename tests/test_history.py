"""Versions of journal lines, changed charts and proposed forecasts; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from ledgerflow.operators.current import latest_versions
from ledgerflow.plans.actuals import classify_actuals
from ledgerflow.plans.chart_change import chart_change_impact, corrected_statements
from ledgerflow.plans.forecast_proposal import forecast_proposal
from ledgerflow.plans.history import actuals_at, merge_history
from ledgerflow.schemas import CHART_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA, MOVE_LINES_SCHEMA
from ledgerflow.sinks.versions import VersionedFolder
from tests.compare import normalized
from tests.test_controls import _journal, _line
from tests.test_revisions import _sides

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)


def test_history_in_any_order(spark, scratch):
    accounts, chart = _sides(spark)
    rng = random.Random(8)
    # Several versions of 12 lines, some of them exported twice.
    versions = [_line(i % 12, float(i), account=rng.choice([7, 8]), written=(T0 + dt.timedelta(days=i)).replace(tzinfo=None)) for i in range(40)]
    batches = [versions[20:30], versions[:20] + versions[25:28], versions[30:] + versions[:3]]
    folder = VersionedFolder(spark, scratch)
    for batch in batches:
        merge_history(folder, _journal(spark, *batch), accounts, chart, lines_per_part=5)
    history = folder.read("history")
    assert history.count() == 40 and history.columns == [*LEDGER_COLUMNS, "valid_from", "valid_to"]
    for day in (0, 7, 25, 60):
        then = _journal(spark, *versions[: day + 1])
        expected = classify_actuals(latest_versions(then), accounts, chart).collect()
        assert normalized(actuals_at(history, T0 + dt.timedelta(days=day)).collect()) == normalized(expected)
    before = normalized(history.collect())
    merge_history(folder, _journal(spark, *batches[1]), accounts, chart, lines_per_part=5)
    assert normalized(folder.read("history").collect()) == before


def test_corrected_labels(spark):
    labels = ["Bilan ", "bilan", "COMPTE DE RÉSULTATS", "Trésorerie", " Hors bilan\n", "Bilans", " \t", "", None, "Bilan"]
    chart = spark.createDataFrame([(i, label, None, None, None, None) for i, label in enumerate(labels)], CHART_SCHEMA)
    got = [r["statement"] for r in corrected_statements(chart).orderBy("account_number").collect()]
    assert got == ["Bilan", "Bilan", "Compte de résultats", "Trésorerie", "Hors bilan", "Bilans", "", "", None, "Bilan"]


def test_what_a_changed_chart_moves(spark):
    accounts, _ = _sides(spark)
    chart = lambda *labels: spark.createDataFrame([(n, label, None, None, None, None) for n, label in zip((51, 60), labels)], CHART_SCHEMA)
    old, new = chart("bilan", "Hors bilan"), chart("Bilan", "Hors bilan")
    journal = _journal(spark, _line(1, 4.0), _line(1, 5.0, written=dt.datetime(2026, 1, 1)), _line(2, 1.0, "n/a"), _line(3, 1.0, account=8))
    plan = spark.createDataFrame([("a", None, 51, None, 3.0), ("b", None, 9, None, 2.0)], "id string, statement string, account_number_pcg long, description string, m2025_01 double")
    jan = dt.date(2025, 1, 1)
    impact = lambda a, b: {tuple(r) for r in chart_change_impact(journal, accounts, plan, plan.limit(0), a, b).collect()}
    moved = {("Actuals", jan, 1, -5.0), ("Actuals", None, 1, -1.0), ("Forecast", jan, 1, 3.0)}
    assert impact(old, new) == {("bilan", "Bilan", *row) for row in moved}
    assert impact(new, old) == {("Bilan", "bilan", *row) for row in moved}
    assert impact(old, old) == set()


def test_a_proposal_repeats_last_year_with_its_growth(spark):
    def row(category, year, month, balance, version="Actuals"):
        values = {"date": dt.date(year, month, 3), "balance": balance, "statement": "Bilan", "category": category, "version": version}
        return tuple(values.get(c) for c in LEDGER_COLUMNS)

    rows = [row("a", 2024, 7, 100.0), row("a", 2025, 1, 90.0), row("a", 2025, 1, 30.0), row("a", 2025, 7, 999.0), row("b", 2025, 6, -5.0), row("c", 2024, 3, 8.0), row("b", 2025, 2, 7.0, "Budget")]
    rows += [row("a", 2023, 8, 110.0)]
    got = {(r["category"], r["month"].isoformat()[:7]): (r["last_year"], r["growth"], r["proposal"]) for r in forecast_proposal(spark.createDataFrame(rows, LEDGER_SCHEMA), "2025-06-30").collect()}
    assert len(got) == 24 and {c for c, _ in got} == {"a", "b"}
    assert got["a", "2025-07"] == (100.0, 2.0, 200.0) and got["a", "2026-01"] == (120.0, 2.0, 240.0) and got["a", "2026-06"] == (0.0, 2.0, 0.0)
    assert got["b", "2026-06"] == (-5.0, 1.0, -5.0)
