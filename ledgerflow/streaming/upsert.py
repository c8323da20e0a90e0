"""Keeping a current-lines table of the journal as revised lines keep arriving.

The ERP exports a line again whenever it changes, with a later write date, and
sometimes exports the same version twice. The current-lines table keeps one
row per line id: the version with the greatest write date seen so far.

Each micro-batch appends the latest versions of its own lines to the table's log, which costs as
much as the batch and not as the table. Readers take the latest version of each line in the log,
so a batch that is replayed after a failure, or by a stream with a new checkpoint, changes nothing.
:func:`compact` writes the current lines as a new log when the old one has grown too long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.current import latest_versions
from ledgerflow.schemas import MOVE_LINES_SCHEMA


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current lines: the latest version of each line that any batch has brought."""
    return latest_versions(spark.read.schema(MOVE_LINES_SCHEMA).parquet(table), "id", "write_date")


def merge_batch(batch: DataFrame, table: str) -> None:
    """Merge one batch into the table at ``table``."""
    latest_versions(batch.select(*MOVE_LINES_SCHEMA.fieldNames()), "id", "write_date").write.mode("append").parquet(table)


def compact(spark: SparkSession, table: str, to: str) -> None:
    """Write the current lines of ``table`` as a new table ``to``, with one row per line."""
    read_current(spark, table).write.mode("errorifexists").parquet(to)


def start_upsert_stream(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge a stream of journal lines into the current-lines table at ``table``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, table)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
