"""Continuous classification of journal lines as they land.

Journal lines arrive as files in a landing folder; each micro-batch is joined
with the static, broadcast account labels and appended to a Parquet table.
The file sink and the checkpoint make every landed line appear exactly once in
the output, whatever the batch sizes, and a restarted stream resumes where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.chart import checked_inputs
from ledgerflow.plans.actuals import classify_actuals
from ledgerflow.schemas import MOVE_LINES_SCHEMA


def read_lines_stream(
    spark: SparkSession,
    path: str,
    *,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Journal lines landing as Parquet files under ``path`` (a folder or a glob), as a stream.

    ``file_filter`` keeps only file names matching a glob (for example one
    table's files in a folder of several tables).
    """
    reader = spark.readStream.schema(MOVE_LINES_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def classify_stream(lines: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Classified actuals of a stream of journal lines; the accounts and chart are static.

    The static sides are checked and sized once when the stream is defined:
    broadcast when small, otherwise a plain stream-static join.
    """
    broadcast_chart, broadcast = checked_inputs(chart, accounts)
    return classify_actuals(lines, accounts, chart, broadcast=broadcast, broadcast_chart=broadcast_chart)


def start_classify_stream(
    classified: DataFrame,
    target: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append the classified stream to the Parquet table at ``target``.

    ``available_now`` processes what has landed and stops; otherwise the query
    runs on a ``processing_time`` trigger until stopped.
    """
    writer = classified.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(target)
