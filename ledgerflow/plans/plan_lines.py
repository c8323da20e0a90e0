"""Forecast and budget sheets as dated, classified ledger rows.

Plans match the chart exactly on their account number: there is no prefix
fallback and no inheritance, so a number that is not a chart key gives NULL
labels, and the ledger later drops the row. The sheet's own statement is
ignored in favour of the chart's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import round_amount
from ledgerflow.operators.chart import checked_chart
from ledgerflow.operators.lookup import chart_side, lookup_chart, lookup_exact
from ledgerflow.operators.reshape import period_columns, unpivot_periods
from ledgerflow.schemas import LABELS, LEDGER_COLUMNS, PLAN_ENTRY_NAMES

# Identifying columns of a wide plan sheet.
PLAN_IDS = ["id", "statement", "account_number_pcg", "description"]


def prepare_plan(
    wide: DataFrame,
    chart: DataFrame,
    version: str,
    *,
    scale: int | None = None,
    keep_match: bool = False,
    broadcast_chart: bool | None = None,
) -> DataFrame:
    """Ledger rows of one wide plan sheet: one per sheet row and month column.

    The chart labels are attached before unpivoting, so the lookup runs once
    per sheet row rather than once per month. ``balance`` is the cell, sign
    kept; ``scale`` rounds it (see :func:`ledgerflow.functions.round_amount`).
    account_code is the account number as text, account_name the sheet's
    description; account_id, debit and credit are NULL. ``keep_match`` adds
    ``chart_match``, true when a chart row has the sheet's account number.
    A column that is neither an identifier nor a month fails at once.
    """
    if version not in PLAN_ENTRY_NAMES:
        raise ValueError(f"unknown plan scenario: {version!r}")
    periods = period_columns(wide)
    unexpected = [c for c in wide.columns if c not in PLAN_IDS and c not in periods]
    if unexpected or not periods:
        raise ValueError(f"plan sheet columns must be {PLAN_IDS} and months mYYYY_MM; also found {unexpected}")
    if broadcast_chart is None:
        broadcast_chart = checked_chart(chart)
    labelled = lookup_chart(
        wide.select(*PLAN_IDS, *periods).withColumnRenamed("statement", "sheet_statement"),
        chart_side(chart),
        "account_number_pcg",
        "_chart",
        broadcast=broadcast_chart,
    )
    ids = ["id", "account_number_pcg", "description", *[f"{label}_chart" for label in (*LABELS, "matched")]]
    long = unpivot_periods(labelled, ids, periods)
    balance = F.col("balance") if scale is None else round_amount("balance", scale)
    values = {
        "id": F.col("id").cast("string"),
        "date": F.to_date("date"),
        "name": F.lit(PLAN_ENTRY_NAMES[version]),
        "account_id": F.lit(None).cast("long"),
        "account_name": F.col("description"),
        "account_code": F.col("account_number_pcg").cast("string"),
        "debit": F.lit(None).cast("double"),
        "credit": F.lit(None).cast("double"),
        "balance": balance,
        "version": F.lit(version),
        **{label: F.col(f"{label}_chart") for label in LABELS},
    }
    extra = [F.coalesce(F.col("matched_chart"), F.lit(False)).alias("chart_match")] if keep_match else []
    return long.select(*[values[c].alias(c) for c in LEDGER_COLUMNS], *extra)


def wide_plan_with_labels(wide: DataFrame, chart: DataFrame) -> DataFrame:
    """Sheet rows with the labels and sorting key of the exactly matching chart row.

    Columns: id, account_number_pcg, plan_statement (the sheet's own), and the
    chart's statement, category, sub_category, description and sorting_key,
    all NULL when nothing matches.
    """
    chart_columns = (*LABELS, "sorting_key")
    labelled = lookup_exact(
        wide.select("id", "account_number_pcg", F.col("statement").alias("plan_statement")),
        chart,
        "account_number_pcg",
        labels=chart_columns,
        broadcast=checked_chart(chart),
    )
    return labelled.select("id", "account_number_pcg", "plan_statement", *chart_columns)
