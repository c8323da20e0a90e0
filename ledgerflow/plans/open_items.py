"""Settling debits against credits, oldest first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import exact_amount
from ledgerflow.functions.dates import as_of_date, parse_date
from ledgerflow.operators.current import latest_versions
from ledgerflow.operators.ordered import in_order, next_value, previous_value, running_total

ACCOUNT = ["company_id", "account_id"]


def open_items(journal: DataFrame, as_of: str | dt.date, *, tasks: int | None = None) -> DataFrame:
    """What each account's debits and credits settle of each other up to ``as_of``, and what stays open.

    Each line counts once, in its latest version, if it has no valid date or one up to ``as_of``. A positive
    balance is a debit. Debits and credits of an account (a null account is one, too) are each taken by date,
    undated lines first, then id, and settle each other in this order. Returns one row for each debit and
    credit that settle each other, with the amount and the days between them, and one for each line that is
    still open in whole or part, with the other id null, the rest and its age in days.

    Laid end to end, the debits of an account cover a stretch, and so do its credits. Both are cut where
    either has a border; every piece then belongs to one debit and one credit. Sums are exact decimals, so no
    false rests appear, and an account that holds much of the journal is spread over many tasks.
    """
    lines = latest_versions(journal.select("id", *ACCOUNT, "date", "balance", "write_date"))
    lines = lines.select(
        "id", *ACCOUNT, parse_date("date").alias("date"), (F.col("balance") > 0).alias("debit"), exact_amount(F.abs("balance")).alias("amount")
    ).where((F.col("amount") > 0) & (F.col("date").isNull() | (F.col("date") <= as_of_date(as_of))))
    side, oldest = [*ACCOUNT, "debit"], ["date", "id"]
    ends = running_total(in_order(lines, side, oldest, tasks), side, oldest, "amount", "upto")

    line = F.struct("id", "date")
    ends = ends.select(*ACCOUNT, "upto", "id", F.when(F.col("debit"), line).alias("debit"), F.when(~F.col("debit"), line).alias("credit"))
    order = ["upto", "id"]
    pieces = in_order(ends, ACCOUNT, order, tasks)
    for value, name in (("debit", "by_debit"), ("credit", "by_credit")):
        pieces = next_value(pieces, ACCOUNT, order, value, name)
    pieces = previous_value(pieces, ACCOUNT, order, "upto", "since")
    size = F.col("upto") - F.coalesce("since", F.lit(0).cast("decimal(38,6)"))
    dates = [F.col("by_debit.date"), F.col("by_credit.date")]
    days = F.when(F.col("by_debit").isNull() | F.col("by_credit").isNull(), F.datediff(as_of_date(as_of), F.coalesce(*dates))).otherwise(F.abs(F.datediff(*dates)))
    return pieces.withColumn("size", size).where("size > 0").select(
        *ACCOUNT, F.col("by_debit.id").alias("debit_id"), F.col("by_credit.id").alias("credit_id"), F.col("size").cast("double").alias("amount"), days.alias("days")
    )
