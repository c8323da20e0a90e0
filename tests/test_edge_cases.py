"""One test per edge case of codes, labels, the chart, plan cells and headers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.codes import code_prefix
from ledgerflow.operators.chart import chart_problems, require_valid_chart, validated_chart
from ledgerflow.plans.actuals import classify_actuals
from ledgerflow.schemas import SHEET_ROWS_SCHEMA
from ledgerflow.sources import workbooks
from tests import golden
from tests.conftest import job_fails


def _classify(spark, lines, chart=golden.CHART):
    chart_df, accounts, journal, _, _ = golden.frames(spark, lines=lines, chart=chart)
    return classify_actuals(journal, accounts, chart_df)


def _line(code, line_id=1):
    return (line_id, "2024-01-10", code, 1.0, 0.0, 1.0)


@pytest.mark.parametrize("code", ["6A0000", "", "4O1000", "XX-TMP"])
def test_used_code_without_numeric_prefix_fails(spark, code):
    with job_fails("numeric prefix"):
        _classify(spark, [_line(code)]).collect()


def test_unused_bad_code_does_not_fail(spark):
    chart, accounts, journal, _, _ = golden.frames(spark, lines=[_line("606110")])
    extra = spark.createDataFrame([(999, "6A0000", "junk", "x", 1, True)], accounts.schema)
    rows = classify_actuals(journal, accounts.unionByName(extra), chart).collect()
    assert len(rows) == 1


def test_unused_bad_code_does_not_fail_filtered_statements(spark):
    from ledgerflow.plans.ledger import build_ledger
    from ledgerflow.plans.statements import statements

    chart, accounts, journal, forecast, budget = golden.frames(spark)
    extra = spark.createDataFrame([(999, "4O1000", "junk", "x", 1, True)], accounts.schema)
    ledger = build_ledger(journal, accounts.unionByName(extra), forecast, budget, chart)
    for df in statements(ledger).values():
        df.collect()


def test_bad_prefix_is_null_when_asked(spark):
    df = spark.createDataFrame([("6A0000",), ("",), ("061000",), ("60",), (None,)], "code string")
    rows = df.select(*[code_prefix("code", n, on_error="null").alias(f"k{n}") for n in (2, 3, 4, 5)]).collect()
    assert tuple(rows[0]) == (None, None, None, None)
    assert tuple(rows[1]) == (None, None, None, None)
    assert tuple(rows[2]) == (6, 61, 610, 6100)
    assert tuple(rows[3]) == (60, 60, 60, 60)
    assert tuple(rows[4]) == (None, None, None, None)


def test_prefix_raises_by_default(spark):
    df = spark.createDataFrame([("6A0000",)], "code string")
    with job_fails("numeric prefix"):
        df.select(code_prefix("code", 2)).collect()


def test_one_and_six_digit_keys_never_match_a_six_digit_code(spark):
    chart = [(6, "Bilan", "a", "b", "c", "1"), (606110, "Bilan", "a", "b", "c", "2")]
    row = _classify(spark, [_line("606110")], chart=chart).first()
    assert (row["statement"], row["category"], row["sub_category"], row["description"]) == ("", "", "", "")


def test_single_space_label_wins(spark):
    chart = [(60, "Compte de résultats", "Achats", "Divers", "Achats", "1"), (60611, " ", None, None, None, "2")]
    row = _classify(spark, [_line("606110")], chart=chart).first()
    assert row["statement"] == " "
    assert row["category"] == "Achats"


def test_labels_are_not_trimmed_or_case_folded(spark):
    chart = [(60, "Bilan ", "achats", "Divers", "x", "1")]
    row = _classify(spark, [_line("600000")], chart=chart).first()
    assert (row["statement"], row["category"]) == ("Bilan ", "achats")


def test_repeated_chart_key_fails(spark):
    chart = golden.CHART + [golden.CHART[0]]
    with job_fails("repeats"):
        _classify(spark, [_line("164000")], chart=chart).collect()


def test_chart_problems_lists_null_and_repeated_keys(spark):
    from ledgerflow.schemas import CHART_SCHEMA

    rows = golden.CHART + [golden.CHART[0], golden.CHART[0], (None, "x", "x", "x", "x", "x")]
    chart = spark.createDataFrame(rows, CHART_SCHEMA)
    problems = {r["account_number"]: r["row_count"] for r in chart_problems(chart).collect()}
    assert problems == {16: 3, None: 1}
    with pytest.raises(ValueError, match="repeats"):
        require_valid_chart(chart)
    with job_fails("repeats|NULL account number"):
        validated_chart(chart).collect()


def _sheet(spark, header, cells):
    rows = [("plans/a/forecast.xlsx", "Compilation", 0, header), ("plans/a/forecast.xlsx", "Compilation", 1, cells)]
    return spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)


def test_month_header_that_is_no_date_fails(spark):
    rows = _sheet(spark, ["ID", "Statement", "AccountNumberPCG", "Description", "Total"], ["F1", "x", "60", "d", "1"])
    with job_fails("not a date"):
        workbooks.plan_cells(rows).collect()
    with job_fails("not a date"):
        workbooks.month_headers(rows).collect()


def test_plan_cell_that_is_no_number_fails(spark):
    rows = _sheet(spark, ["ID", "Statement", "AccountNumberPCG", "Description", "2025-01-01"], ["F1", "x", "60", "d", "abc"])
    with job_fails("not a number"):
        workbooks.plan_cells(rows).collect()


def test_missing_cells_are_null(spark):
    header = ["ID", "Statement", "AccountNumberPCG", "Description"] + [f"2025-0{m}-01 00:00:00" for m in range(1, 7)]
    cells = ["F1", "x", "", "d", "N/A", "#DIV/0!", "#REF!", "NULL", "#N/A", "-1.5"]
    rows = workbooks.plan_cells(_sheet(spark, header, cells)).orderBy("date").collect()
    assert [r["balance"] for r in rows] == [None, None, None, None, None, -1.5]
    assert all(r["account_code"] is None for r in rows)
    assert rows[0]["date"].isoformat() == "2025-01-01"


def test_normalized_names_collide(spark):
    rows = _sheet(spark, ["ID", "id", "AccountNumberPCG"], ["a", "b", "c"])
    cells = workbooks.header_cells(rows)
    with job_fails("collide"):
        workbooks.normalized_headers(cells).collect()


def test_lock_files_are_skipped(spark):
    rows = spark.createDataFrame(
        [
            ("plans/a/~$forecast.xlsx", "Compilation", 0, ["ID", "S", "A", "D", "2025-01-01"]),
            ("plans/a/~$forecast.xlsx", "Compilation", 1, ["X", "S", "60", "D", "1"]),
        ],
        SHEET_ROWS_SCHEMA,
    )
    assert workbooks.read_sheets(rows).count() == 0
    assert workbooks.plan_cells(rows).count() == 0


def test_date_parsing_is_strict_iso(spark):
    from ledgerflow.functions.dates import parse_date

    texts = ["2025-01-05", "2025-01-05 00:00:00", " 2025-01-05", "2025-1-5", "2025-02-30", "2025-13-01", "31/02/2025", "n/a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    parsed = [r[0] for r in df.select(parse_date("d")).collect()]
    assert [p.isoformat() if p else None for p in parsed] == ["2025-01-05", "2025-01-05"] + [None] * 8
    with job_fails("not a date"):
        df.select(parse_date(F.col("d"), on_error="raise")).collect()


def test_plan_sheet_column_that_is_no_month_fails(spark):
    from ledgerflow.plans.plan_lines import prepare_plan
    from ledgerflow.schemas import CHART_SCHEMA

    wide = spark.createDataFrame(
        [("FC1", "Bilan", 70, "Ventes", 1.0, 2.0)],
        "id string, statement string, account_number_pcg bigint, description string, m2024_01 double, Total double",
    )
    chart = spark.createDataFrame(golden.CHART, CHART_SCHEMA)
    with pytest.raises(ValueError, match="Total"):
        prepare_plan(wide, chart, "Forecast")
