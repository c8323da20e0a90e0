"""Reading plan workbooks from .xlsx files, on workbooks the test writes itself."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from ledgerflow.plans.reports import workbook_file_lines
from ledgerflow.sources.workbook_files import read_sheet_of_files, read_workbook_files
from ledgerflow.sources.workbooks import plan_cells
from ledgerflow.sources.xlsx import workbook_rows
from tests.conftest import job_fails
from tests.test_bad_input import CHART

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _serial(day: dt.date) -> int:
    return (day - dt.date(1899, 12, 30)).days


def _write_workbook(path: str, sheets: dict[str, str], shared: list[str], settings: str = "") -> None:
    """A minimal workbook: the parts a spreadsheet program writes, nothing more."""
    names = list(sheets)
    workbook = f'<workbook {_NS} {_R}>{settings}<sheets>' + "".join(
        f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names)
    ) + "</sheets></workbook>"
    rels = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
        f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(names))
    ) + "</Relationships>"
    strings = f"<sst {_NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    styles = f'<styleSheet {_NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr("xl/_rels/workbook.xml.rels", rels)
        archive.writestr("xl/sharedStrings.xml", strings)
        archive.writestr("xl/styles.xml", styles)
        for i, name in enumerate(names):
            archive.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {_NS}><sheetData>{sheets[name]}</sheetData></worksheet>")


def _plan_workbook(path: str, first_month: dt.date) -> None:
    # Made-up plan: a header with two date-formatted months, then two plan lines.
    second = dt.date(first_month.year + (first_month.month == 12), first_month.month % 12 + 1, 1)
    shared = ["ID", "Statement", "AccountNumberPCG", "Description", "Trésorerie", "Emprunts prévus"]
    compilation = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
        f'<c r="D1" t="s"><v>3</v></c><c r="E1" s="1"><v>{_serial(first_month)}</v></c>'
        f'<c r="F1" s="1"><v>{_serial(second)}</v></c></row>'
        '<row r="2"><c r="A2" t="inlineStr"><is><t>F0-0001</t></is></c><c r="B2" t="s"><v>4</v></c>'
        '<c r="C2"><v>2717</v></c><c r="D2" t="s"><v>5</v></c><c r="E2"><v>-2225.96</v></c>'
        '<c r="F2" t="e"><v>#DIV/0!</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>F0-0002</t></is></c><c r="C3"><v>51</v></c>'
        '<c r="E3"><v>1E-3</v></c><c r="F3"><v>12</v></c></row>'
    )
    notes = '<row r="1"><c r="A1" t="inlineStr"><is><t>Commentaire</t></is></c></row>'
    _write_workbook(path, {"Compilation": compilation, "Notes": notes}, shared)


def test_decoder_renders_cells_as_text(scratch):
    path = os.path.join(scratch, "forecast.xlsx")
    _plan_workbook(path, dt.date(2025, 8, 1))
    with open(path, "rb") as f:
        rows = list(workbook_rows(f.read()))
    assert rows[0] == ("Compilation", 0, ["ID", "Statement", "AccountNumberPCG", "Description", "2025-08-01 00:00:00", "2025-09-01 00:00:00"])
    assert rows[1] == ("Compilation", 1, ["F0-0001", "Trésorerie", "2717", "Emprunts prévus", "-2225.96", "#DIV/0!"])
    assert rows[2] == ("Compilation", 2, ["F0-0002", None, "51", None, "0.001", "12"])
    assert rows[3] == ("Notes", 0, ["Commentaire"])


def test_folder_of_workbooks_feeds_the_plan_jobs(spark, scratch):
    for entity, month in (("e1", dt.date(2025, 8, 1)), ("e2", dt.date(2025, 12, 1))):
        os.makedirs(os.path.join(scratch, "plans", entity))
        _plan_workbook(os.path.join(scratch, "plans", entity, "forecast.xlsx"), month)
    # Made-up lock file: what an editor leaves beside an open workbook, not a zip archive.
    with open(os.path.join(scratch, "plans", "e1", "~$forecast.xlsx"), "wb") as f:
        f.write(b"owner file")
    rows = read_workbook_files(spark, os.path.join(scratch, "plans"))
    assert rows.count() == 8
    cells = plan_cells(rows).collect()
    got = sorted((r["workbook"].split("/plans/")[1], r["id"], r["date"].isoformat(), r["balance"]) for r in cells)
    assert got == [
        ("e1/forecast.xlsx", "F0-0001", "2025-08-01", -2225.96),
        ("e1/forecast.xlsx", "F0-0001", "2025-09-01", None),
        ("e1/forecast.xlsx", "F0-0002", "2025-08-01", 0.001),
        ("e1/forecast.xlsx", "F0-0002", "2025-09-01", 12.0),
        ("e2/forecast.xlsx", "F0-0001", "2025-12-01", -2225.96),
        ("e2/forecast.xlsx", "F0-0001", "2026-01-01", None),
        ("e2/forecast.xlsx", "F0-0002", "2025-12-01", 0.001),
        ("e2/forecast.xlsx", "F0-0002", "2026-01-01", 12.0),
    ]


def test_files_give_labelled_plan_rows_by_folder(spark, scratch):
    path = os.path.join(scratch, "by-folder.xlsx")
    _plan_workbook(path, dt.date(2025, 8, 1))
    with open(path, "rb") as f:
        content = f.read()
    files = lambda *rows: read_sheet_of_files(spark.createDataFrame(rows, "path string, content binary"))
    chart = spark.createDataFrame([(2717, "Trésorerie", "C", None, None)], CHART)
    # The second file is made up: an editor's lock, which is no workbook.
    rows = files(("p/e1/Forecast/a b.xlsx", content), ("p/e1/Forecast/~$a b.xlsx", b"lock"))
    got = workbook_file_lines(rows, chart, {"Forecast": "Forecast"}).collect()
    assert {(r["id"], r["date"].month, r["name"], r["account_code"], r["balance"], r["statement"], r["version"]) for r in got} == {
        ("F0-0001", 8, "00-Forecast", "2717", -2225.96, "Trésorerie", "Forecast"),
        ("F0-0001", 9, "00-Forecast", "2717", None, "Trésorerie", "Forecast"),
        ("F0-0002", 8, "00-Forecast", "51", 0.001, None, "Forecast"),
        ("F0-0002", 9, "00-Forecast", "51", 12.0, None, "Forecast"),
    }
    with job_fails("no scenario"):
        workbook_file_lines(rows, chart, {"Budget": "Budget"}).collect()
    with job_fails("not a readable workbook"):
        files(("p/e1/Forecast/a.xlsx", b"made up")).collect()


def _one_line(path: str, account: str, last_cell: str = "", settings: str = "") -> bytes:
    """A made-up plan with one month and a column that has a formatted but empty header."""
    names = "".join(f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in ("ID", "Statement", "AccountNumberPCG", "Description"))
    header = f'<row r="1">{names}<c r="E1" s="1"><v>{_serial(dt.date(2025, 8, 1))}</v></c><c r="F1" s="1"/></row>'
    line = f'<row r="2"><c r="A2" t="inlineStr"><is><t>a</t></is></c><c r="C2"><v>{account}</v></c><c r="E2"><v>5</v></c>{last_cell}</row>'
    _write_workbook(path, {"Compilation": header + line}, [], settings)
    with open(path, "rb") as f:
        return f.read()


def test_unusual_workbooks(spark, scratch):
    chart = spark.createDataFrame([(60, "Bilan", None, None, None)], CHART)

    def lines(*details):
        rows = spark.createDataFrame([("p/Budget/a.xlsx", _one_line(os.path.join(scratch, "a.xlsx"), *details))], "path string, content binary")
        return [(r["date"].isoformat(), r["account_code"], r["balance"]) for r in workbook_file_lines(read_sheet_of_files(rows), chart, {"Budget": "Budget"}).collect()]

    assert lines("60") == [("2025-08-01", "60", 5.0)]
    # The same day number counts from 1904 where the workbook says so.
    assert lines("60", "", '<workbookPr date1904="1"/>') == [("2029-08-02", "60", 5.0)]
    with job_fails("not whole"):
        lines("60.5")
    with job_fails("not a date"):
        lines("60", '<c r="F2"><v>7</v></c>')
