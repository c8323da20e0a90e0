"""Every version of each journal line, with the time it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.plans.actuals import labelled_lines, to_ledger_rows
from ledgerflow.plans.revisions import LINES_PER_PART, in_parts
from ledgerflow.schemas import LEDGER_COLUMNS
from ledgerflow.sinks.versions import Version, VersionedFolder


def merge_history(
    folder: VersionedFolder, batch: DataFrame, accounts: DataFrame, chart: DataFrame, lines_per_part: int = LINES_PER_PART
) -> Version:
    """Merge a batch of exported journal lines into the history in ``folder``.

    The history has one row per line and write date: the line as it was classified, ``valid_from`` (its write date) and
    ``valid_to``, the write date of the line's next version (null for the latest). Batches may come in any order: an
    older version is put between its neighbours, and one that is there already changes nothing. Only parts with
    lines of the batch are written. ``lines_per_part`` must stay the same.
    """
    base = folder.latest()
    rows = to_ledger_rows(labelled_lines(batch, accounts, chart), "write_date").withColumnRenamed("write_date", "valid_from")
    if base.tables:
        touched = {str(row["part"]) for row in in_parts(batch.select("id"), lines_per_part).select("part").distinct().collect()}
        rows = folder.read("history", base, touched).drop("valid_to").unionByName(rows)
    one = in_parts(rows, lines_per_part).repartition("part").dropDuplicates(["part", "id", "valid_from"])
    later = F.lead("valid_from").over(Window.partitionBy("part", "id").orderBy("valid_from"))
    new = folder.write(one.withColumn("valid_to", later), "history", "part")
    return folder.publish(base, {"history": base.tables["history"].replacing(new.parts) if base.tables else new})


def actuals_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The classified actuals as they were at ``moment``."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*LEDGER_COLUMNS)
