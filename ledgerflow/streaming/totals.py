"""Statement totals that stay right while journal lines arrive, change and arrive late.

The current version of every line is kept in parts by line id, and beside each part its own totals. A batch writes
only the parts that it has lines of and totals those anew, so nothing is ever subtracted and no rounding error
builds up. Lines and totals become visible together, as one version of their folder. Merging a batch
again changes nothing, so a stream may stop, restart or lose its checkpoint at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.amounts import flip_sign
from ledgerflow.functions.dates import parse_date
from ledgerflow.operators.chart import checked_inputs
from ledgerflow.operators.current import latest_versions
from ledgerflow.plans.actuals import labelled_lines
from ledgerflow.plans.reports import statement_monthly_totals
from ledgerflow.plans.revisions import LINES_PER_PART, in_parts
from ledgerflow.schemas import ACTUALS, STATEMENTS
from ledgerflow.sinks.versions import Table, Version, VersionedFolder

TOTALS = "statement string, month date, row_count long, total double"


def merge_batch(
    folder: VersionedFolder, batch: DataFrame, accounts: DataFrame, chart: DataFrame, lines_per_part: int = LINES_PER_PART, **broadcasts: bool
) -> Version:
    """Bring the totals in ``folder`` up to date with a batch of journal lines.

    ``broadcasts`` are those of :func:`ledgerflow.plans.actuals.labelled_lines`. ``lines_per_part`` must stay the same.
    """
    base = folder.latest()
    journal = latest_versions(batch.select("id", "account_id", "date", "balance", "write_date"))
    fresh = labelled_lines(journal, accounts, chart, **broadcasts).select(
        "id", "write_date", "statement", F.trunc(parse_date("date"), "month").alias("month"), flip_sign("balance").alias("balance")
    )
    touched = {str(row["part"]) for row in in_parts(batch.select("id"), lines_per_part).select("part").distinct().collect()}
    if "lines" in base.tables:
        fresh = fresh.unionByName(folder.read("lines", base, touched))
    lines = folder.write(latest_versions(in_parts(fresh, lines_per_part), by="part"), "lines", "part")
    published = in_parts(folder.read("lines", Version(tables={"lines": lines})), lines_per_part).where(F.col("statement").isin(*STATEMENTS.values()))
    totals = published.groupBy("part", "statement", "month").agg(F.count(F.lit(1)).alias("row_count"), F.sum("balance").alias("total"))
    totals = folder.write(totals.repartition("part"), "totals", "part")
    kept = lambda name, new: base.tables.get(name, Table(new.schema, {})).replacing(new.parts, gone=touched)
    return folder.publish(base, {"lines": kept("lines", lines), "totals": kept("totals", totals)})


def live_totals(folder: VersionedFolder, plans: DataFrame) -> DataFrame:
    """Totals by statement, month and version of all lines merged so far and of ``plans`` (ledger rows).

    Columns are those of :func:`ledgerflow.plans.reports.statement_monthly_totals`. Reads the parts' totals, not the lines.
    """
    version = folder.latest()
    parts = folder.read("totals", version) if version.tables else folder.spark.createDataFrame([], TOTALS)
    actuals = parts.groupBy("statement", "month").agg(F.sum("row_count").alias("row_count"), F.sum("total").alias("actuals_forecast_total"))
    actuals = actuals.select("statement", "month", F.lit(ACTUALS).alias("version"), "row_count", F.lit(None).cast("double").alias("budget_total"), "actuals_forecast_total")
    return actuals.unionByName(statement_monthly_totals(plans))


def start_totals_stream(
    lines: DataFrame, folder: VersionedFolder, accounts: DataFrame, chart: DataFrame, checkpoint: str,
    *, lines_per_part: int = LINES_PER_PART, processing_time: str | None = None,
) -> StreamingQuery:
    """Merge a stream of journal lines into ``folder``: all that has landed, or without end every ``processing_time``."""
    broadcast_chart, broadcast = checked_inputs(chart, accounts)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(folder, batch, accounts, chart, lines_per_part, broadcast=broadcast, broadcast_chart=broadcast_chart)

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**trigger).start()
