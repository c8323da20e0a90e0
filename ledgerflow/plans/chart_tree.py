"""Totals at every depth of the chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import flip_sign
from ledgerflow.functions.dates import parse_date
from ledgerflow.operators.chart import checked_inputs
from ledgerflow.operators.current import latest_versions
from ledgerflow.operators.lookup import lookup_levels, prefix_key_columns
from ledgerflow.plans.actuals import labelled_lines
from ledgerflow.plans.ledger import plan_rows
from ledgerflow.schemas import ACTUALS, PREFIX_LENGTHS


def chart_ancestors(chart: DataFrame) -> DataFrame:
    """Every chart number with each chart number that its digits begin with, itself included.

    Columns: own_number, account_number, and parent_number, the longest other one above account_number. Levels
    that the chart leaves out are skipped, so the size is at most the chart's times the digits of its longest number.
    """
    digits = F.col("account_number").cast("string")
    starts = chart.select(
        F.col("account_number").alias("own_number"), F.explode(F.expr("transform(sequence(1, length(string(account_number))), n -> left(string(account_number), n))")).alias("begin")
    )
    above = starts.join(chart.select(digits.alias("begin"), "account_number"), "begin").select("own_number", "account_number")
    shorter = Window.partitionBy("own_number").orderBy("account_number")
    return above.withColumn("parent_number", F.lag("account_number").over(shorter))


def own_totals(journal: DataFrame, accounts: DataFrame, forecast: DataFrame, budget: DataFrame, chart: DataFrame) -> DataFrame:
    """Rows and amounts by their own chart account, month and version, before any roll-up.

    An actual belongs to the deepest chart account that its account code begins with, a plan row to the one with
    its account number; rows without one have a null own_number. The journal is summed by account before any lookup.
    """
    broadcast_chart, broadcast_accounts = checked_inputs(chart, accounts)
    lines = latest_versions(journal.select("id", "account_id", "date", "balance", "write_date"))
    month = F.trunc(parse_date("date"), "month").alias("month")
    actuals = lines.groupBy("account_id", month).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("row_count"), F.sum(flip_sign("balance")).alias("total")
    )
    actuals = labelled_lines(actuals, accounts, chart, broadcast=broadcast_accounts, broadcast_chart=broadcast_chart)
    keyed = actuals.select("month", "row_count", "total", *prefix_key_columns("account_code"))
    found = lookup_levels(keyed, chart, labels=(), broadcast=broadcast_chart)
    deepest = F.coalesce(*[F.when(F.col(f"matched_{n}"), F.col(f"key_{n}")) for n in sorted(PREFIX_LENGTHS, reverse=True)])
    plans = plan_rows(forecast, budget, chart, keep_match=True, broadcast_chart=broadcast_chart)
    own = F.when(F.col("chart_match"), F.col("account_code").cast("long")).alias("own_number")
    plans = plans.groupBy(own, F.trunc("date", "month").alias("month"), "version").agg(F.count(F.lit(1)).alias("row_count"), F.sum("balance").alias("total"))
    return found.select(deepest.alias("own_number"), "month", F.lit(ACTUALS).alias("version"), "row_count", "total").unionByName(plans)


def chart_subtotals(journal: DataFrame, accounts: DataFrame, forecast: DataFrame, budget: DataFrame, chart: DataFrame) -> DataFrame:
    """Monthly totals of every chart account with all accounts below it, by version.

    Each journal line counts in its latest version, once in its own account and once in each account above it.
    Columns: account_number (null for rows that belong to no chart account), parent_number, month (null for undated
    rows), version, row_count and total (null if no row has an amount).
    """
    own = own_totals(journal, accounts, forecast, budget, chart)
    rolled = own.join(chart_ancestors(chart), "own_number", "left")
    return rolled.groupBy("account_number", "parent_number", "month", "version").agg(F.sum("row_count").alias("row_count"), F.sum("total").alias("total"))
