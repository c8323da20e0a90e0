"""Input that must fail a job, or must not change what it returns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.codes import code_prefix
from ledgerflow.functions.dates import parse_date
from ledgerflow.operators.lookup import any_level_matched, lookup_levels, prefix_key_columns
from ledgerflow.plans.actuals import classify_actuals
from ledgerflow.plans.reports import trial_balance
from ledgerflow.plans.statements import statement_table
from ledgerflow.schemas import MOVE_LINES_SCHEMA, SHEET_ROWS_SCHEMA
from ledgerflow.sources.workbooks import plan_cells
from tests.conftest import job_fails

CHART = "account_number long, statement string, category string, sub_category string, description string"
ACCOUNTS = "id long, code string, name string, account_type string, company_id long, deprecated boolean"


def _line(line_id, account, date="2025-01-10", debit=0.0, credit=0.0, written=dt.datetime(2025, 2, 1)):
    return (line_id, date, "JE", account, 1, "posted", debit, credit, debit - credit, written)


@pytest.mark.parametrize("broadcast", [True, False])
def test_a_code_matches_at_any_level_however_the_chart_is_joined(spark, broadcast):
    chart = spark.createDataFrame([(606, "S", None, None, None)], CHART)
    codes = spark.createDataFrame([("606110",), ("707000",)], "code string")
    found = lookup_levels(codes.select("code", *prefix_key_columns("code")), chart, broadcast=broadcast)
    assert dict(found.select("code", any_level_matched()).collect()) == {"606110": True, "707000": False}


def test_a_statement_fails_on_a_code_that_the_ledger_rejects(spark):
    chart = spark.createDataFrame([(60, "Bilan", None, None, None)], CHART)
    accounts = spark.createDataFrame([(1, "600000", "A", "t", 1, False), (2, "6A0000", "B", "t", 1, False)], ACCOUNTS)
    used = spark.createDataFrame([_line(1, 1), _line(2, 2)], MOVE_LINES_SCHEMA)
    assert statement_table(classify_actuals(used.where("id = 1"), accounts, chart), "Bilan").count() == 1
    with job_fails("6A0000"):
        statement_table(classify_actuals(used, accounts, chart), "Bilan").collect()


def test_a_final_line_feed_is_no_part_of_a_date_or_code(spark):
    row = spark.createDataFrame([("2025-01-05\n", "60\n")], "day string, code string")
    assert tuple(row.select(parse_date("day"), code_prefix("code", 5, on_error="null")).first()) == (None, None)


def test_workbook_rows_keep_every_month_and_file(spark):
    header = ["ID", "Statement", "AccountNumberPCG", "Description", "2025-01-01", "2025-02-01"]
    rows = [("p/Forecast_v2.xlsx", "Compilation", 0, header), ("p/Forecast_v2.xlsx", "Compilation", 1, ["X", "S", "60", "D", "1"])]
    sheet = spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)
    got = plan_cells(sheet, scenarios={"Forecast_v2.xlsx": "Forecast"}).orderBy("date").select("version", "date", "balance").collect()
    assert [tuple(r) for r in got] == [("Forecast", dt.date(2025, 1, 1), 1.0), ("Forecast", dt.date(2025, 2, 1), None)]
    assert [r["version"] for r in plan_cells(sheet).collect()] == [None, None]
    unnamed = sheet.withColumn("cells", F.when(F.col("row_no") == 0, F.array(*map(F.lit, header[:5]), F.lit(None))).otherwise(F.col("cells")))
    with job_fails("date"):
        plan_cells(unnamed).collect()


def test_trial_balance_counts_each_line_once_in_its_latest_version(spark):
    later = dt.datetime(2025, 3, 1)
    lines = [
        _line(1, 7, debit=10.0), _line(1, 7, debit=10.0), _line(1, 7, debit=12.0, written=later),
        _line(2, 7, "2025-03-02", credit=5.0), _line(3, 7, "n/a", debit=1.0),
    ]
    accounts = spark.createDataFrame([(7, "512100", "Bank", "t", 1, False)], ACCOUNTS)
    got = trial_balance(spark.createDataFrame(lines, MOVE_LINES_SCHEMA), accounts).orderBy(F.asc_nulls_first("month")).collect()
    assert [tuple(r)[2:] for r in got] == [
        (None, "512100", "Bank", 0.0, 1.0, 0.0, 1.0),
        (dt.date(2025, 1, 1), "512100", "Bank", 1.0, 12.0, 0.0, 13.0),
        (dt.date(2025, 3, 1), "512100", "Bank", 13.0, 0.0, 5.0, 8.0),
    ]
