"""Proposing a forecast from past actuals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_of_date
from ledgerflow.operators.filters import select_versions
from ledgerflow.schemas import ACTUALS, STATEMENTS

LINE = ("statement", "category", "sub_category")


def forecast_proposal(ledger: DataFrame, as_of: str | dt.date, *, months: int = 12, max_growth: float = 2.0) -> DataFrame:
    """A forecast of every statement line for the ``months`` after that of ``as_of``, a start for the forecast sheet.

    A month is expected to be what it was a year before, times the line's growth: its last twelve months over the
    twelve before, at most ``max_growth`` and at least its inverse. Growth is 1 where there is nothing to compare or the
    sign changed. A line without any actuals in the year before ``as_of`` is not proposed. Returns statement, category,
    sub_category, month, last_year (the actuals it starts from, 0 if none), growth and proposal, rounded to cents.
    """
    closed = F.trunc(as_of_date(as_of), "month")
    age = (F.months_between(closed, F.trunc("date", "month"))).cast("int")
    rows = select_versions(ledger, ACTUALS).where(F.col("statement").isin(*STATEMENTS.values()) & F.col("date").isNotNull())
    monthly = rows.withColumn("age", age).where("age between 0 and 23").groupBy(*LINE, "age").agg(F.sum("balance").alias("total"))
    recent = F.sum(F.when(F.col("age") < 12, F.col("total")))
    lines = monthly.groupBy(*LINE).agg(
        recent.alias("recent"), F.sum(F.when(F.col("age") >= 12, F.col("total"))).alias("earlier"),
        F.map_from_entries(F.collect_list(F.when(F.col("age") < 12, F.struct("age", "total")))).alias("by_age"),
    ).where("recent is not null")
    ratio = F.least(F.greatest(F.col("recent") / F.nullif("earlier", F.lit(0.0)), F.lit(1 / max_growth)), F.lit(max_growth))
    growth = F.round(F.when(F.col("recent") * F.col("earlier") > 0, ratio).otherwise(1.0), 4)
    ahead = lines.withColumn("growth", growth).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(months))))
    last_year = F.coalesce(F.try_element_at("by_age", F.pmod(12 - F.col("n"), F.lit(12))), F.lit(0.0))
    return ahead.select(
        *LINE, F.add_months(closed, F.col("n")).alias("month"), F.round(last_year, 2).alias("last_year"), "growth",
        (F.round(last_year * F.col("growth"), 2) + F.lit(0.0)).alias("proposal"),
    )
