"""Lines exported again, merged into the ledger and compared with what was published; amounts in euros."""

from __future__ import annotations

import datetime as dt

from ledgerflow.plans.currency import in_group_currency
from ledgerflow.plans.revisions import dated_actuals, publish_ledger, refresh_ledger, restated_months
from ledgerflow.schemas import LEDGER_COLUMNS, MOVE_LINES_SCHEMA
from ledgerflow.sinks.versions import VersionedFolder
from tests.compare import normalized
from tests.test_bad_input import ACCOUNTS, CHART

OLD, NEW = dt.datetime(2025, 2, 1), dt.datetime(2025, 6, 1)


def _line(line_id, account, date, balance, written):
    return (line_id, date, "JE", account, 1, "posted", max(balance, 0.0), max(-balance, 0.0), balance, written)


# Line 1 moves to another month and account, line 2 is repeated, line 3 is new and has no valid date.
FIRST = [_line(1, 7, "2025-01-10", 10.0, OLD), _line(2, 7, "2025-01-11", 4.0, OLD), _line(2, 7, "2025-01-11", 4.0, OLD)]
SECOND = [_line(1, 8, "2025-02-10", 11.0, NEW), _line(3, None, "n/a", 1.0, NEW)]


def _sides(spark):
    chart = spark.createDataFrame([(51, "Bilan", None, None, None), (60, "Hors bilan", None, None, None)], CHART)
    return spark.createDataFrame([(7, "512100", "Bank", "t", 1, False), (8, "600000", "Buy", "t", 1, False)], ACCOUNTS), chart


def test_refreshing_equals_one_run_and_repeats_safely(spark, scratch):
    accounts, chart = _sides(spark)
    first, second = (spark.createDataFrame(x, MOVE_LINES_SCHEMA) for x in (FIRST, SECOND))
    published = dated_actuals(first, accounts, chart)
    # A made-up plan row whose id equals that of a revised line must stay.
    plan = published.where("id = '1'").selectExpr(*["'Budget' as version" if c == "version" else c for c in LEDGER_COLUMNS])
    folder = VersionedFolder(spark, scratch)
    publish_ledger(folder, published, plan, lines_per_part=2)
    refresh_ledger(folder, second, accounts, chart, lines_per_part=2)
    ledger = folder.read("ledger")
    got = {(r["id"], r["version"]): (r["date"], r["statement"], r["balance"]) for r in ledger.collect()}
    assert got == {
        ("1", "Actuals"): (dt.date(2025, 2, 10), "Hors bilan", -11.0),
        ("1", "Budget"): (dt.date(2025, 1, 10), "Bilan", -10.0),
        ("2", "Actuals"): (dt.date(2025, 1, 11), "Bilan", -4.0),
        ("3", "Actuals"): (None, "", -1.0),
    }
    for merged in (first, second):
        refresh_ledger(folder, merged, accounts, chart, lines_per_part=2)
        assert normalized(folder.read("ledger").collect()) == normalized(ledger.collect())


def test_a_refresh_leaves_other_files_alone(spark, scratch):
    accounts, chart = _sides(spark)
    lines = spark.createDataFrame([_line(i, 7, "2025-01-10", 1.0, OLD) for i in range(40)], MOVE_LINES_SCHEMA)
    folder = VersionedFolder(spark, scratch)
    actuals = dated_actuals(lines, accounts, chart)
    publish_ledger(folder, actuals, actuals.drop("write_date").limit(3), lines_per_part=10)
    before = set(folder.read("ledger").inputFiles())
    refresh_ledger(folder, spark.createDataFrame([_line(25, 8, "2025-01-10", 5.0, NEW), _line(41, 8, "2025-01-10", 5.0, NEW)], MOVE_LINES_SCHEMA), accounts, chart, lines_per_part=10)
    after = set(folder.read("ledger").inputFiles())
    assert len(before - after) == 1 and "part=2" in (before - after).pop()
    assert len(after - before) == 2 and folder.read("ledger").count() == 44


def test_restated_months(spark):
    lines = spark.createDataFrame(FIRST + SECOND, MOVE_LINES_SCHEMA)
    got = restated_months(lines, *_sides(spark), dt.datetime(2025, 3, 1, tzinfo=dt.UTC)).collect()
    assert {tuple(r) for r in got} == {
        ("Bilan", dt.date(2025, 1, 1), 2, 1, -14.0, -4.0, 10.0),
        ("Hors bilan", dt.date(2025, 2, 1), 0, 1, 0.0, -11.0, -11.0),
        ("", None, 0, 1, 0.0, -1.0, -1.0),
    }


def test_a_line_takes_the_latest_rate_up_to_its_date(spark):
    day = lambda d: dt.date(2025, 1, d)
    rates = spark.createDataFrame([("NOK", day(3), 0.1), ("NOK", day(6), 0.2), ("EUR", day(3), 9.0)], "currency string, rate_date date, eur_per_unit double")
    companies = spark.createDataFrame([(1, "A", "EUR"), (2, "B", "NOK"), (3, "C", None)], "company_id long, name string, currency string")
    cases = [(2, day(2), None), (2, day(3), 0.1), (2, day(5), 0.1), (2, day(6), 0.2), (2, day(30), 0.2), (2, None, None), (1, None, 1.0), (3, day(5), None), (9, day(5), None)]
    rows = [(str(i), d, c, "", "", "", "", 10.0) for i, (c, d, _) in enumerate(cases)]
    lines = spark.createDataFrame(rows, "id string, date date, company_id long, statement string, category string, sub_category string, description string, balance double")
    got = {int(r["id"]): (r["rate"], r["balance_eur"]) for r in in_group_currency(lines, companies, rates).collect()}
    assert got == {i: (rate, rate and 10.0 * rate) for i, (_, _, rate) in enumerate(cases)}
