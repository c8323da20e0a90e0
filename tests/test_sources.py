"""Export and workbook readers on small made-up extracts."""

from __future__ import annotations

import pytest

from ledgerflow.schemas import EXPORT_ROWS_SCHEMA, SHEET_ROWS_SCHEMA
from ledgerflow.sources.exports import promote_header, read_account_templates
from ledgerflow.sources.workbooks import plan_cells, read_sheets
from tests.conftest import job_fails


def test_templates_follow_each_files_header_order(spark):
    # Made-up export rows: two files with different field orders, one without a header.
    rows = [
        ("a.json", 0, ["id", "name", "account_type", "chart_template_id", "code"]),
        ("a.json", 1, ["1", "Achats", "expense", "tpl", "601000"]),
        ("a.json", 2, ["1", "Achats", "expense", "tpl", "601000"]),
        ("b.json", 0, ["code", "id", "name", "chart_template_id", "account_type"]),
        ("b.json", 5, ["70", "2", "Ventes", None, "income"]),
        ("c.json", 1, ["3", "x", "y", "z", "1"]),
    ]
    out = read_account_templates(spark.createDataFrame(rows, EXPORT_ROWS_SCHEMA))
    assert out.columns == ["id", "name", "account_type", "chart_template_id", "code"]
    got = sorted(map(tuple, out.collect()), key=repr)
    assert got == sorted(
        [(1, "Achats", "expense", "tpl", "601000"), (1, "Achats", "expense", "tpl", "601000"), (2, "Ventes", "income", None, "70")],
        key=repr,
    )


def test_template_id_that_is_no_integer_fails(spark):
    rows = [("a.json", 0, ["id", "name", "account_type", "chart_template_id", "code"]), ("a.json", 1, ["x1", "n", "t", "c", "1"])]
    with job_fails("not an integer"):
        read_account_templates(spark.createDataFrame(rows, EXPORT_ROWS_SCHEMA)).collect()


def test_promote_header_drops_cells_beyond_the_header(spark):
    rows = [("a.json", 0, ["id", "name"]), ("a.json", 1, ["1", None, "extra"])]
    got = [tuple(r) for r in promote_header(spark.createDataFrame(rows, EXPORT_ROWS_SCHEMA)).orderBy("position").collect()]
    assert got == [("a.json", 1, 1, "id", "1"), ("a.json", 1, 2, "name", None)]


def test_workbooks_with_different_periods(spark):
    # Made-up workbook rows: two entities whose plans cover different months.
    rows = [
        ("p/e1/forecast.xlsx", "Compilation", 0, ["ID", "Statement", "AccountNumberPCG", "Description", "2025-01-01", "2025-02-01"]),
        ("p/e1/forecast.xlsx", "Compilation", 1, ["F1", "x", "60", "Achats", "1.5", ""]),
        ("p/e2/budget.xlsx", "Compilation", 0, ["ID", "Statement", "AccountNumberPCG", "Description", "2026-03-01 00:00:00"]),
        ("p/e2/budget.xlsx", "Compilation", 1, ["B1", "x", "51", "Banque", "-2"]),
        ("p/e2/budget.xlsx", "Notes", 0, ["Commentaire"]),
        ("p/e3/forecast.xlsx", "Compilation", 1, ["F9", "x", "60", "no header", "1"]),
    ]
    df = spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)
    got = sorted((r["version"], r["id"], r["date"].isoformat(), r["balance"]) for r in plan_cells(df).collect())
    assert got == [("Budget", "B1", "2026-03-01", -2.0), ("Forecast", "F1", "2025-01-01", 1.5), ("Forecast", "F1", "2025-02-01", None)]
    sheets = read_sheets(df).collect()
    assert sorted(r["workbook"] for r in sheets) == ["p/e1/forecast.xlsx", "p/e2/budget.xlsx"]
    assert [r["cells"] for r in sheets if r["workbook"] == "p/e1/forecast.xlsx"][0][-1] is None
