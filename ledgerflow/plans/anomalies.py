"""Journal lines to look at before the statements go out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_date
from ledgerflow.operators.current import latest_versions
from ledgerflow.operators.lookup import fits_broadcast

ACCOUNT = ["company_id", "account_id"]


def _matched(rows: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``side`` to the rows with equal ``keys``, nulls being equal, too; rows without one are dropped."""
    side = side.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(F.broadcast(side) if fits_broadcast(side) else side, same).drop(*[f"_{k}" for k in keys])


def repeated_postings(journal: DataFrame, max_gap: int = 5) -> DataFrame:
    """Lines that were probably posted twice: the same amount on the same account within a few days.

    Each line counts in its latest version; zero amounts and lines without a valid date are left out. Lines with equal
    company, account and balance, taken by date, form a chain as long as each is at most ``max_gap`` days after the
    one before. Returns the lines of chains of two or more with the chain's smallest line id as ``group_id`` and its
    ``line_count``. Lines are first counted by day, so chains are found among days, not lines.
    """
    alike, day = [*ACCOUNT, "balance"], Window.partitionBy(*ACCOUNT, "balance").orderBy("date")
    lines = latest_versions(journal.select("id", *alike, "date", "parent_state", "write_date")).withColumn("date", parse_date("date"))
    lines = lines.where("balance <> 0 and date is not null").select("id", *alike, "date", "parent_state")
    days = lines.groupBy(*alike, "date").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    starts = F.coalesce(F.datediff("date", F.lag("date").over(day)) > max_gap, F.lit(True))
    days = days.withColumn("starts", starts.cast("int")).withColumn("chain", F.sum("starts").over(day))
    chain = Window.partitionBy(*alike, "chain")
    days = days.withColumn("group_id", F.min("first_id").over(chain)).withColumn("line_count", F.sum("n").over(chain))
    found = days.where("line_count > 1").select(*alike, "date", "group_id", "line_count")
    return _matched(lines, found, [*alike, "date"]).select("id", *alike, "date", "parent_state", "group_id", "line_count")


def unusual_amounts(journal: DataFrame, reach: int = 3) -> DataFrame:
    """Lines whose amount lies far outside what is usual on their account, such as a misplaced decimal point.

    Each line counts in its latest version, by its absolute balance; zeros are left out. ``q1`` and ``q3`` are the
    account's quartiles, from sketches that are merged across tasks (within 0.01% of the ranks), and ``spread``
    is q3 / q1 but at least 2. A line is unusual below ``low`` = q1 / spread**reach or above ``high`` = q3 * spread**reach.
    """
    lines = latest_versions(journal.select("id", *ACCOUNT, "balance", "write_date"))
    lines = lines.select("id", *ACCOUNT, F.abs("balance").alias("amount")).where("amount > 0")
    quartiles = F.percentile_approx("amount", [0.25, 0.75], 10_000)
    usual = lines.groupBy(*ACCOUNT).agg(quartiles.alias("q")).select(*ACCOUNT, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    far = F.pow(F.greatest(F.col("q3") / F.col("q1"), F.lit(2.0)), F.lit(reach))
    usual = usual.withColumn("low", F.col("q1") / far).withColumn("high", F.col("q3") * far)
    return _matched(lines, usual, ACCOUNT).where("amount < low or amount > high").select("id", *ACCOUNT, "amount", "q1", "q3", "low", "high")
