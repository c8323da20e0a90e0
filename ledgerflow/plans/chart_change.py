"""What a changed chart of accounts would move before it goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import flip_sign
from ledgerflow.functions.dates import parse_date
from ledgerflow.operators.chart import checked_inputs
from ledgerflow.operators.current import latest_versions
from ledgerflow.operators.lookup import lookup_exact
from ledgerflow.plans.actuals import labelled_lines
from ledgerflow.plans.ledger import plan_rows
from ledgerflow.schemas import ACTUALS, OFF_BALANCE, STATEMENTS

# White space of any script at either end of a label.
_ENDS = r"^[\s\p{Z}]+|[\s\p{Z}]+\z"


def corrected_statements(chart: DataFrame) -> DataFrame:
    """The chart with misspelt statement labels put right.

    A label that equals one of the five statements but for case, accents, Unicode form or white space at its ends
    becomes that label; one of white space alone becomes ''; all others stay.
    """
    label = F.regexp_replace("statement", _ENDS, "")
    plain = F.collate(label, "UNICODE_CI_AI")
    known = [F.when(plain == F.collate(F.lit(name), "UNICODE_CI_AI"), F.lit(name)) for name in (*STATEMENTS.values(), OFF_BALANCE)]
    return chart.withColumn("statement", F.coalesce(F.when(label == "", F.lit("")), *known, F.col("statement")))


def chart_change_impact(journal: DataFrame, accounts: DataFrame, forecast: DataFrame, budget: DataFrame, chart: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows and amounts that ``changed`` moves from one statement to another, by version and month.

    Covers each journal line in its latest version and all plan rows. Statements compare exactly, and NULL (a plan row
    without one) differs from ''. The journal is summed by account and month first, so both charts are looked up for
    sums, not for lines.
    """
    broadcast_chart, broadcast = checked_inputs(chart, accounts)
    broadcast_changed, _ = checked_inputs(changed, accounts)
    month = F.trunc(parse_date("date"), "month").alias("month")
    lines = latest_versions(journal.select("id", "account_id", "date", "balance", "write_date"))
    sums = lines.groupBy("account_id", month).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("row_count"), F.sum(flip_sign("balance")).alias("total"))
    key = ["id", "account_id", "month", "row_count", "total"]
    before = labelled_lines(sums, accounts, chart, broadcast=broadcast, broadcast_chart=broadcast_chart).select(*key, F.col("statement").alias("statement_before"))
    both = labelled_lines(before, accounts, changed, broadcast=broadcast, broadcast_chart=broadcast_changed)
    columns = ["statement_before", F.col("statement").alias("statement_after"), "version", "month", "row_count", "total"]
    actuals = both.withColumn("version", F.lit(ACTUALS)).select(*columns)

    plans = plan_rows(forecast, budget, chart, broadcast_chart=broadcast_chart)
    number = F.col("account_code").cast("long").alias("account_number")
    plans = plans.groupBy(F.col("statement").alias("statement_before"), number, "version", F.trunc("date", "month").alias("month"))
    plans = plans.agg(F.count(F.lit(1)).alias("row_count"), F.sum("balance").alias("total"))
    plans = lookup_exact(plans, changed, "account_number", labels=("statement",), broadcast=broadcast_changed).select(*columns)
    moved = actuals.unionByName(plans).where(~F.col("statement_before").eqNullSafe(F.col("statement_after")))
    return moved.groupBy("statement_before", "statement_after", "version", "month").agg(F.sum("row_count").alias("row_count"), F.sum("total").alias("total"))
