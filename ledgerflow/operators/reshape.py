"""Reshaping: wide plan sheets to dated rows, and splitting the amount by scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import nan_to_null
from ledgerflow.functions.dates import is_period_column, period_start
from ledgerflow.schemas import ACTUALS, BUDGET, FORECAST, STATEMENT_COLUMNS


def period_columns(df: DataFrame) -> list[str]:
    """Month columns of a wide plan (``mYYYY_MM``), in sheet order."""
    return [c for c in df.columns if is_period_column(c)]


def unpivot_periods(
    df: DataFrame,
    ids: list[str],
    periods: list[str] | None = None,
    *,
    date_col: str = "date",
    value_col: str = "balance",
) -> DataFrame:
    """One row per input row and month column: ``ids``, the month and its amount.

    ``date_col`` is the month's first day as 'yyyy-MM-dd' text; ``value_col``
    is the cell as a double, NaN turned into NULL. Empty cells still give a
    row. Repeated input rows repeat. Plain Spark ``unpivot`` (an Expand node):
    no shuffle, one pass.
    """
    periods = period_columns(df) if periods is None else list(periods)
    if not periods:
        raise ValueError("the plan has no month columns")
    renamed = df.select(
        *[F.col(c) for c in ids],
        *[F.col(c).cast("double").alias(period_start(c).isoformat()) for c in periods],
    )
    long = renamed.unpivot(ids, [period_start(c).isoformat() for c in periods], date_col, value_col)
    return long.withColumn(value_col, nan_to_null(value_col))


def split_measures(ledger: DataFrame) -> DataFrame:
    """Move each row's balance to ``budget`` (Budget rows) or ``actuals_forecast``
    (Actuals and Forecast rows). The other column is NULL; rows are not merged."""
    version = F.col("version")
    measures = {
        "budget": F.when(version == BUDGET, F.col("balance")),
        "actuals_forecast": F.when(version.isin(ACTUALS, FORECAST), F.col("balance")),
    }
    return ledger.select(*[measures.get(c, F.col(c)).alias(c) for c in STATEMENT_COLUMNS])
