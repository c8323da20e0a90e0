"""ERP exports landed as rows of text cells, the first row of each file a header.

An export file names its fields in its header row (``row_no`` 0), in an order
that may differ between files. Headers are one row per file, so they are
collected into a small lookup table and joined back to the data rows; the data
rows themselves never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.lookup import expand_relation, lookup_join
from ledgerflow.schemas import TEMPLATE_FIELDS

# Journal fields extracted for each line, in output order.
JOURNAL_FIELDS = (
    "id",
    "date",
    "name",
    "account_id",
    "account_name",
    "account_code",
    "debit",
    "credit",
    "balance",
)


def export_headers(rows: DataFrame, file_col: str = "export_file") -> DataFrame:
    """The header cells of each export file: (file, header)."""
    return rows.where(F.col("row_no") == 0).select(file_col, F.col("cells").alias("header"))


def with_header(rows: DataFrame, file_col: str = "export_file") -> DataFrame:
    """Data rows (``row_no > 0``) with their file's header; files without one drop out."""
    data = rows.where(F.col("row_no") > 0)
    return lookup_join(data, export_headers(rows, file_col), file_col).where(F.col("header").isNotNull())


def promote_header(rows: DataFrame, file_col: str = "export_file") -> DataFrame:
    """One row per data row and cell position, named by the file's header.

    Columns: file, row_no, position (1-based), column_name and value. Cells
    beyond the header's length are dropped; NULL cells are kept.
    """
    exploded = with_header(rows, file_col).select(
        file_col, "row_no", "header", F.posexplode("cells").alias("pos", "value")
    )
    return exploded.where(F.col("pos") < F.size("header")).select(
        file_col,
        "row_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.get(F.col("header"), F.col("pos")).alias("column_name"),
        "value",
    )


def field_cell(name: str) -> F.Column:
    """The cell of a data row under header field ``name`` (NULL when the file lacks it)."""
    position = F.array_position(F.col("header"), F.lit(name))
    return F.when(position > 0, F.get(F.col("cells"), (position - 1).cast("int")))


def integer_cell(cell: F.Column, what: str) -> F.Column:
    """A text cell as a bigint; text that is not an integer fails the job. NULL stays NULL."""
    return (
        F.when(cell.isNull(), F.lit(None).cast("long"))
        .when(cell.rlike(r"^[+-]?[0-9]+\z"), cell.cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not an integer: '"), cell, F.lit("'"))))
    )


def read_account_templates(rows: DataFrame) -> DataFrame:
    """Account templates from export rows: id, name, account_type, chart_template_id, code.

    Fields are matched by header name. Nothing is filtered, trimmed or
    deduplicated: a template exported twice gives two rows.
    """
    out = {f: field_cell(f) for f in TEMPLATE_FIELDS}
    out["id"] = integer_cell(out["id"], "template id")
    return with_header(rows).select(*[out[f].alias(f) for f in TEMPLATE_FIELDS])


def read_journal(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Journal lines with their account's name and code, unfiltered.

    Every line is kept whatever its state, company or date; the date stays text.
    """
    expanded = expand_relation(lines, accounts, "account_id", {"name": "account_name", "code": "account_code"})
    return expanded.select(*JOURNAL_FIELDS)
