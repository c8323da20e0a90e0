"""Row filters over plan rows and the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_of_date
from ledgerflow.schemas import FORECAST


def with_statement(df: DataFrame) -> DataFrame:
    """Rows whose statement is present. '' and ' ' are present; only NULL is removed."""
    return df.where(F.col("statement").isNotNull())


def select_versions(df: DataFrame, *versions: str) -> DataFrame:
    """Rows of the given scenarios."""
    return df.where(F.col("version").isin(*versions))


def select_statement(df: DataFrame, label: str) -> DataFrame:
    """Rows whose statement equals ``label`` exactly: a binary compare, so case,
    accents, blanks and Unicode form all matter."""
    return df.where(F.col("statement") == F.lit(label))


def cut_forecast(df: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Drop Forecast rows dated before ``as_of`` (today when None).

    Actuals and Budget rows stay whatever their date, and so does a row whose
    date is NULL.
    """
    past_forecast = (F.col("version") == F.lit(FORECAST)) & (F.col("date") < as_of_date(as_of))
    return df.where(~F.coalesce(past_forecast, F.lit(False)))


def past_forecast(df: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """The Forecast rows dated before ``as_of``: the rows :func:`cut_forecast` drops."""
    past = (F.col("version") == F.lit(FORECAST)) & (F.col("date") < as_of_date(as_of))
    return df.where(F.coalesce(past, F.lit(False)))
