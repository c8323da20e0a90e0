"""Amounts of companies with different currencies in the currency of the group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.lookup import lookup_join
from ledgerflow.schemas import LABELS

GROUP_CURRENCY = "EUR"


def daily_rates(rates: DataFrame) -> DataFrame:
    """One rate for every day from a currency's first quote to its last: ``quote`` (currency, day) and ``rate``.

    A day without a quote has the rate of the latest quote before it.
    """
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    quotes = rates.withColumn("until", F.coalesce(F.date_sub(following, 1), F.col("rate_date")))
    days = quotes.select("currency", F.explode(F.sequence("rate_date", "until")).alias("day"), F.col("eur_per_unit").alias("rate"))
    return days.select(F.struct("currency", "day").alias("quote"), "rate")


def in_group_currency(lines: DataFrame, companies: DataFrame, rates: DataFrame) -> DataFrame:
    """Ledger rows with their company's currency, and their balance in euros.

    A line takes the latest rate quoted on or before its date. It has no rate, and no balance in
    euros, if there is none, or if its date or currency is unknown; amounts in euros need no rate.
    Filling the days between quotes makes this a lookup by currency and day, so the lines are
    neither shuffled nor compared with ranges of dates.
    """
    last = rates.groupBy("currency").agg(F.max("rate_date").alias("last_quote"))
    currencies = companies.select("company_id", "currency").join(last, "currency", "left")
    placed = lookup_join(lines, currencies, "company_id")
    day = F.when(F.col("date") > F.col("last_quote"), F.col("last_quote")).otherwise(F.col("date"))
    quoted = lookup_join(placed.withColumn("quote", F.struct("currency", day.alias("day"))), daily_rates(rates), "quote")
    rate = F.when(F.col("currency") == GROUP_CURRENCY, 1.0).otherwise(F.col("rate"))
    return quoted.withColumn("rate", rate).select(
        "id", "date", "company_id", "currency", *LABELS, "balance", "rate", (F.col("balance") * F.col("rate")).alias("balance_eur")
    )
