"""Rounding plan amounts to cents so that the months still add up to the year."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import nan_to_null
from ledgerflow.functions.dates import period_start
from ledgerflow.operators.reshape import period_columns

# Exact amounts: 18 digits before the point and 12 after it.
EXACT = "decimal(30,12)"


def rounded_year(months: list[str]) -> Column:
    """The months of one calendar year as an array of (date, balance, rounded).

    Every month is lowered to a whole cent. The cents that the rounded year then has more go one each to the
    months that were lowered most, the earlier one first.
    """
    cell = lambda c: F.struct(F.lit(period_start(c)).alias("date"), nan_to_null(c).alias("balance"), nan_to_null(c).cast("string").cast(EXACT).alias("exact"))
    cells = F.array(*[cell(c) for c in sorted(months)])
    lowered = F.transform(cells, lambda m: F.struct(m["date"], m["balance"], F.floor(m["exact"], F.lit(2)).alias("cents"), (m["exact"] - F.floor(m["exact"], F.lit(2))).alias("rest")))
    zero = F.lit(0).cast(EXACT)
    rest = F.aggregate(lowered, zero, lambda total, m: (total + F.coalesce(m["rest"], zero)).cast(EXACT))
    whole = F.aggregate(lowered, zero, lambda total, m: (total + F.coalesce(m["cents"], zero)).cast(EXACT))
    missing = (F.bround((whole + rest).cast(EXACT), 2) - whole) * 100
    before = lambda m: F.size(F.filter(lowered, lambda o: (o["rest"] > m["rest"]) | ((o["rest"] == m["rest"]) & (o["date"] < m["date"]))))
    cent = lambda m: F.when(before(m) < missing, F.lit(0.01).cast("decimal(3,2)")).otherwise(F.lit(0).cast("decimal(3,2)"))
    return F.transform(lowered, lambda m: F.struct(m["date"].alias("date"), m["balance"].alias("balance"), (m["cents"] + cent(m)).cast("double").alias("rounded")))


def rounded_plan(wide: DataFrame, version: str) -> DataFrame:
    """One row per sheet row and month of a plan sheet: id, version, date, balance and rounded.

    Amounts count as their shortest decimal text. The year is rounded to the cent, exact halves to the even one; each
    rounded month differs from its balance by less than a cent. Empty cells stay NULL. A sheet row is rounded where
    it lies, so nothing is shuffled.
    """
    years = [rounded_year(list(months)) for _, months in groupby(sorted(period_columns(wide)), key=lambda c: period_start(c).year)]
    return wide.select("id", F.lit(version).alias("version"), F.inline(F.concat(*years)))
