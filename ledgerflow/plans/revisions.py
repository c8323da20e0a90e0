"""Jobs on journal lines that the ERP exports again when they change.

A line counts once, in the version with the latest write date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import flip_sign
from ledgerflow.functions.dates import parse_date
from ledgerflow.operators.current import latest_versions
from ledgerflow.plans.actuals import labelled_lines, to_ledger_rows
from ledgerflow.sinks.versions import Version, VersionedFolder


def dated_actuals(export: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """The latest version of each line of a journal export as ledger rows, with its ``write_date``."""
    return to_ledger_rows(labelled_lines(latest_versions(export), accounts, chart), "write_date")


# Journal lines whose ids lie this close share a part of the published ledger. A part is what a refresh writes anew.
LINES_PER_PART = 1_000_000
PLANS = "plans"


def in_parts(rows: DataFrame, lines_per_part: int = LINES_PER_PART) -> DataFrame:
    """Add ``part``, the range of ids that a journal line belongs to.

    An ERP numbers its lines in order, so those revised lately are mostly the latest and share few parts.
    """
    return rows.withColumn("part", F.floor(F.col("id").cast("long") / lines_per_part))


def publish_ledger(folder: VersionedFolder, actuals: DataFrame, plans: DataFrame, lines_per_part: int = LINES_PER_PART) -> Version:
    """Publish a ledger that :func:`refresh_ledger` can bring up to date.

    ``actuals`` are those of :func:`dated_actuals`; ``plans`` have the ledger's columns.
    """
    lines = folder.write(in_parts(actuals, lines_per_part).repartition("part"), "ledger", "part")
    plans = plans.unionByName(actuals.limit(0), allowMissingColumns=True).select(*actuals.columns)
    return folder.publish(folder.latest(), {"ledger": lines.replacing({PLANS: folder.write(plans, "ledger").parts[""]})})


def refresh_ledger(
    folder: VersionedFolder, export: DataFrame, accounts: DataFrame, chart: DataFrame, lines_per_part: int = LINES_PER_PART
) -> Version:
    """Merge a journal export into the published ledger.

    A line of the export replaces the ledger's row of the same line unless that one is newer, so merging
    an export twice changes nothing. Only parts that the export has lines of are read and written; all others,
    plan rows included, keep their files. Readers see the old ledger until the new one is complete.
    ``lines_per_part`` must be that of the first publication.
    """
    base = folder.latest()
    fresh = in_parts(dated_actuals(export, accounts, chart), lines_per_part)
    touched = {str(row["part"]) for row in in_parts(export.select("id"), lines_per_part).select("part").distinct().collect()}
    old = in_parts(folder.read("ledger", base, touched), lines_per_part)
    merged = latest_versions(old.unionByName(fresh), by="part")
    return folder.publish(base, {"ledger": base.tables["ledger"].replacing(folder.write(merged, "ledger", "part").parts)})


def restated_months(journal: DataFrame, accounts: DataFrame, chart: DataFrame, published_at: dt.datetime) -> DataFrame:
    """How the actual totals of each statement and month changed since ``published_at``.

    Compares the lines as they were then (the latest version written up to that time) with the
    lines as they are now. Both versions of a line come from one shuffle of the journal. A NULL
    date is a month of its own, and '' is the statement of unclassified lines.
    """
    version = F.struct("account_id", "date", "balance")
    earlier = F.when(F.col("write_date") <= F.lit(published_at), F.col("write_date"))
    both = journal.repartition("id").groupBy("id").agg(
        F.max_by(version, "write_date").alias("now"), F.max_by(version, earlier).alias("before")
    )
    state = lambda current, line: F.struct(F.lit(current).alias("current"), F.col(line).alias("line"))
    lines = both.select("id", F.inline(F.array(state(True, "now"), state(False, "before")))).where("line is not null").select("id", "current", "line.*")
    balance = flip_sign("balance")
    totals = (
        labelled_lines(lines, accounts, chart)
        .groupBy("statement", F.trunc(parse_date("date"), "month").alias("month"))
        .agg(
            F.count_if(~F.col("current")).alias("lines_before"),
            F.count_if("current").alias("lines_now"),
            F.sum(F.when(F.col("current"), 0.0).otherwise(balance)).alias("before"),
            F.sum(F.when(F.col("current"), balance).otherwise(0.0)).alias("now"),
        )
    )
    # Adding zero turns a rounded minus zero into zero.
    rounded = lambda amount: F.round(amount, 2) + F.lit(0.0)
    return totals.select(
        "statement", "month", "lines_before", "lines_now",
        rounded(F.col("before")).alias("total_before"), rounded(F.col("now")).alias("total_now"),
        rounded(F.col("now") - F.col("before")).alias("change"),
    )
