"""Schemas, column orders and fixed labels shared by every job.

Inputs are read with declared schemas so that no job depends on inference, and
every pipeline ends with an explicit ``select`` in the order given here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four labels a chart row gives an account, from the broadest to the finest.
LABELS = ("statement", "category", "sub_category", "description")

# Prefix lengths of an account code that are looked up in the chart, shallowest first.
PREFIX_LENGTHS = (2, 3, 4, 5)

# Scenario tags of ledger rows.
ACTUALS = "Actuals"
FORECAST = "Forecast"
BUDGET = "Budget"

# Entry names given to plan rows of each scenario.
PLAN_ENTRY_NAMES = {FORECAST: "00-Forecast", BUDGET: "00-Budget"}

# The published statements: table name and the exact statement label it takes.
STATEMENTS = {
    "profit_and_loss": "Compte de résultats",
    "cash_flow": "Trésorerie",
    "cumulative_debt": "Dette cumulée",
    "balance_sheet": "Bilan",
}

# The off-balance statement label, which no published table takes.
OFF_BALANCE = "Hors bilan"

# Workbook cell texts that mean "no value".
MISSING_CELLS = ("", "N/A", "#N/A", "NULL", "#DIV/0!", "#REF!")

# Fixed leading columns of a plan sheet, in workbook header spelling.
PLAN_HEADER = ("ID", "Statement", "AccountNumberPCG", "Description")

# Fields of an exported account template, in output order.
TEMPLATE_FIELDS = ("id", "name", "account_type", "chart_template_id", "code")

LEDGER_COLUMNS = (
    "id",
    "date",
    "name",
    "account_id",
    "account_name",
    "account_code",
    "debit",
    "credit",
    "balance",
    "statement",
    "category",
    "sub_category",
    "description",
    "version",
)

# A statement has the ledger's columns with `budget` in place of `balance`
# and `actuals_forecast` appended.
STATEMENT_COLUMNS = tuple("budget" if c == "balance" else c for c in LEDGER_COLUMNS) + (
    "actuals_forecast",
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("account_code", T.StringType()),
        T.StructField("debit", T.DoubleType()),
        T.StructField("credit", T.DoubleType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("statement", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)

CHART_SCHEMA = T.StructType(
    [
        T.StructField("account_number", T.LongType()),
        T.StructField("statement", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("sorting_key", T.StringType()),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("deprecated", T.BooleanType()),
    ]
)

MOVE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("parent_state", T.StringType()),
        T.StructField("debit", T.DoubleType()),
        T.StructField("credit", T.DoubleType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("write_date", T.TimestampType()),
    ]
)

EXPORT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

TEMPLATES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("chart_template_id", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)

# Landed tables with a fixed schema. The wide plan sheets are absent: their
# month columns depend on the sheet, so they are read with the file's schema.
TABLE_SCHEMAS = {
    "account_chart": CHART_SCHEMA,
    "erp_accounts": ACCOUNTS_SCHEMA,
    "move_lines": MOVE_LINES_SCHEMA,
    "template_rows": EXPORT_ROWS_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
}
