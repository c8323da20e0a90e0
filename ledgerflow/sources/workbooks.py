"""Plan workbooks landed as decoded sheet rows.

Each row holds one workbook sheet row as text cells; ``row_no`` 0 of a sheet is
its header. Workbooks in one folder may cover different months, so every row
is read with its own workbook's header. Headers are one row per sheet, a small
lookup table joined back to the data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codes import fail_on
from ledgerflow.functions.dates import parse_date
from ledgerflow.operators.columns import cell_as_number, missing_cell
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.schemas import BUDGET, FORECAST, PLAN_HEADER

# Sheet that holds the plan lines of a plan workbook.
PLAN_SHEET = "Compilation"

# Scenario of a plan workbook, by file name.
PLAN_FILES = {"forecast.xlsx": FORECAST, "budget.xlsx": BUDGET}

# 1-based position of the first month cell of a plan sheet row.
FIRST_MONTH = 5


# What a spreadsheet program shows for a formula that failed, such as '#VALUE!' or '#NAME?'.
ERROR_CELL = r"^#[A-Z0-9/_]+[!?]\z"


def file_name(path: F.Column) -> F.Column:
    """The text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def is_lock_file(path: F.Column) -> F.Column:
    """True for an editor lock file, whose name starts with '~$'."""
    return file_name(path).startswith("~$")


def sheet_rows_of(rows: DataFrame, sheet: str, *, skip_lock_files: bool = True) -> DataFrame:
    """Rows of the sheet named ``sheet`` (exact, case-sensitive)."""
    out = rows.where(F.col("sheet") == F.lit(sheet))
    if skip_lock_files:
        out = out.where(~is_lock_file(F.col("workbook")))
    return out


def with_sheet_header(rows: DataFrame) -> DataFrame:
    """Data rows (``row_no > 0``) of one sheet with the header of their workbook."""
    headers = rows.where(F.col("row_no") == 0).select("workbook", F.col("cells").alias("header"))
    data = rows.where(F.col("row_no") > 0)
    return lookup_join(data, headers, "workbook").where(F.col("header").isNotNull())


def blank_missing(cells: F.Column) -> F.Column:
    """Cells with every missing value (NULL, '' or an error token) as NULL."""
    return F.transform(cells, lambda c: F.when(missing_cell(c), F.lit(None).cast("string")).otherwise(c))


def read_sheets(rows: DataFrame, sheet: str = PLAN_SHEET) -> DataFrame:
    """One named sheet of every workbook: workbook, row_no, header and cells.

    Lock files are skipped, and a sheet without a header row contributes
    nothing. Missing cells are NULL; other text is kept exactly.
    """
    rows = sheet_rows_of(rows, sheet)
    return with_sheet_header(rows).select("workbook", "row_no", "header", blank_missing(F.col("cells")).alias("cells"))


def header_cells(rows: DataFrame, sheet: str = PLAN_SHEET, *, skip_lock_files: bool = False) -> DataFrame:
    """Header cells of a sheet in every workbook: workbook, position (0-based) and name."""
    headers = sheet_rows_of(rows, sheet, skip_lock_files=skip_lock_files).where(F.col("row_no") == 0)
    return headers.select("workbook", F.posexplode("cells").alias("position", "name")).withColumn(
        "position", F.col("position").cast("int")
    )


def normalized_headers(cells: DataFrame) -> DataFrame:
    """Header cells with ``normalized``, the name lower-cased and nothing else changed.

    Two names of one workbook that become equal fail the job. NULL names stay
    NULL and never collide. Headers are one row per sheet, so the check is a
    window over a small table.
    """
    normalized = F.lower(F.col("name"))
    same = F.count(F.lit(1)).over(Window.partitionBy("workbook", normalized))
    problem = F.when(
        normalized.isNotNull() & (same > 1),
        F.concat(F.lit("header names collide when lower-cased in "), F.col("workbook"), F.lit(": "), normalized),
    )
    return (
        cells.select("workbook", "position", "name", normalized.alias("normalized"), problem.alias("_problem"))
        .where(fail_on("_problem"))
        .drop("_problem")
    )


def month_headers(rows: DataFrame, sheet: str = PLAN_SHEET, *, skip_lock_files: bool = False) -> DataFrame:
    """Month header cells (position 5 on, 1-based) with their date; a header that
    is not a date fails the job."""
    cells = header_cells(rows, sheet, skip_lock_files=skip_lock_files)
    return cells.where(F.col("position") >= FIRST_MONTH - 1).select(
        "workbook",
        (F.col("position") + 1).cast("int").alias("position"),
        F.col("name").alias("header"),
        parse_date("name", on_error="raise").alias("period"),
    )


def month_cells(rows: DataFrame, sheet: str = PLAN_SHEET) -> DataFrame:
    """Month cells of the data rows as numbers: workbook, row_no, position (1-based), value.

    Missing cells are NULL; other text that is not a decimal number fails the job.
    """
    data = sheet_rows_of(rows, sheet).where(F.col("row_no") > 0)
    exploded = data.select("workbook", "row_no", F.posexplode("cells").alias("pos", "cell"))
    where = F.concat(F.col("workbook"), F.lit(" row "), F.col("row_no").cast("string"))
    return exploded.where(F.col("pos") >= FIRST_MONTH - 1).select(
        "workbook",
        "row_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        cell_as_number(F.col("cell"), where).alias("value"),
    )


def plan_cells(rows: DataFrame, sheet: str = PLAN_SHEET, *, scenarios: dict[str, str] = PLAN_FILES) -> DataFrame:
    """Plan workbook lines, one row per data row and month of the sheet's header.

    Columns: workbook, version (``scenarios`` by file name; NULL for other names),
    id, account_code (NULL when missing), account_name, date (the month
    header's date) and balance (the cell as a number, NULL when missing or when
    the row is shorter than its header). Fails the job on a month header that is
    no date, a NULL one included, or a cell that is no number.
    """
    scenario = F.coalesce(*[F.when(file_name(F.col("workbook")) == F.lit(f), F.lit(v)) for f, v in scenarios.items()])
    data = with_sheet_header(sheet_rows_of(rows, sheet))
    exploded = data.select(
        "workbook",
        scenario.alias("version"),
        "row_no",
        "cells",
        F.posexplode("header").alias("pos", "month"),
    ).where(F.col("pos") >= FIRST_MONTH - 1)
    where = F.concat(F.col("workbook"), F.lit(" row "), F.col("row_no").cast("string"))
    code = F.get(F.col("cells"), 2)
    return exploded.select(
        "workbook",
        "version",
        F.get(F.col("cells"), 0).alias("id"),
        F.when(~missing_cell(code), code).alias("account_code"),
        F.get(F.col("cells"), 3).alias("account_name"),
        parse_date(F.coalesce("month", F.lit("")), on_error="raise").alias("date"),
        cell_as_number(F.get(F.col("cells"), F.col("pos")), where).alias("balance"),
    )


def named_plan_cells(rows: DataFrame, scenarios: dict[str, str]) -> DataFrame:
    """Plan lines of sheet rows with their header, whose columns may be in any order.

    One row per data row and month: workbook, version, id, account_number, account_name, date and
    balance. ``scenarios`` gives the version by the name of the workbook's folder. Every header other
    than the four named ones is a month; a column without header and without values is none. Missing cells and
    spreadsheet errors are NULL. Fails the job on another folder, a missing named column, a month that is no
    date, a number that is none or an account number that is not whole.
    """
    folder = F.substring_index(F.substring_index("workbook", "/", -2), "/", 1)
    unknown = F.raise_error(F.concat(F.lit("no scenario for the folder of "), F.col("workbook")))
    version = F.coalesce(*[F.when(folder == F.lit(f), F.lit(v)) for f, v in scenarios.items()], unknown)
    where = F.concat(F.col("workbook"), F.lit(" row "), F.col("row_no").cast("string"))
    value = lambda cell: F.when(~missing_cell(cell) & ~cell.rlike(ERROR_CELL), cell)

    def named(column: str) -> F.Column:
        place = F.array_position("header", F.lit(column))
        absent = F.raise_error(F.concat(F.lit(f"no column {column} in "), F.col("workbook")))
        return F.when(place == 0, absent).otherwise(value(F.get("cells", (place - 1).cast("int"))))

    account = cell_as_number(named("AccountNumberPCG"), where)
    broken = F.raise_error(F.concat(F.lit("account number is not whole: "), account.cast("string"), F.lit(" at "), where))
    lines = rows.select(
        "workbook",
        version.alias("version"),
        named("ID").alias("id"),
        F.when(account != F.floor(account), broken).otherwise(account.cast("long")).alias("account_number"),
        named("Description").alias("account_name"),
        where.alias("place"),
        "cells",
        F.posexplode("header").alias("pos", "month"),
    )
    cell = value(F.get("cells", F.col("pos")))
    unnamed = F.trim(F.coalesce("month", F.lit(""))) == ""
    months = lines.where(~F.coalesce(F.col("month").isin(*PLAN_HEADER), F.lit(False)) & ~(unnamed & cell.isNull()))
    return months.select(
        "workbook", "version", "id", "account_number", "account_name",
        parse_date(F.coalesce("month", F.lit("")), on_error="raise").alias("date"),
        cell_as_number(cell, F.col("place")).alias("balance"),
    )
