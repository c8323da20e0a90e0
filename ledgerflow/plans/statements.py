"""The published statements: row filters of the ledger with the amount split by scenario.

Nothing is aggregated; a statement is the ledger's rows of one exact statement
label, with ``budget`` holding Budget amounts and ``actuals_forecast`` holding
Actuals and Forecast amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.operators.filters import select_statement
from ledgerflow.operators.reshape import split_measures
from ledgerflow.schemas import STATEMENTS


def statement_table(ledger: DataFrame, label: str) -> DataFrame:
    """Rows of one statement label, amounts split into budget and actuals_forecast."""
    return split_measures(select_statement(ledger, label))


def statements(ledger: DataFrame) -> dict[str, DataFrame]:
    """The four published statements by table name."""
    return {table: statement_table(ledger, label) for table, label in STATEMENTS.items()}


def unrouted(ledger: DataFrame) -> DataFrame:
    """Ledger rows that no published statement takes."""
    return ledger.where(~ledger["statement"].isin(*STATEMENTS.values()))
