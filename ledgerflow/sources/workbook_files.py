"""Plan workbooks read straight from a folder of .xlsx files.

Spark lists the files (``binaryFile``) and spreads them over the executors;
each task decodes its own workbooks (:mod:`ledgerflow.sources.xlsx`) and emits
one row per sheet row, with the schema of landed sheet rows. A workbook is a
zip archive and cannot be split, so parallelism is across files.

Editor lock files ('~$' names) are kept when they are readable workbooks and
dropped when they are not; the workbook jobs skip them either way.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import SHEET_ROWS_SCHEMA
from ledgerflow.sources.workbooks import PLAN_SHEET, is_lock_file
from ledgerflow.sources.xlsx import workbook_rows

# Sheet rows handed back to Spark per Arrow batch.
_BATCH_ROWS = 10_000


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = path.rsplit("/", 1)[-1]
            try:
                for sheet, row_no, cells in workbook_rows(bytes(content)):
                    out.append((path, sheet, row_no, cells))
                    if len(out) >= _BATCH_ROWS:
                        yield pd.DataFrame(out, columns=SHEET_ROWS_SCHEMA.fieldNames())
                        out = []
            except zipfile.BadZipFile:
                if not name.startswith("~$"):
                    raise ValueError(f"not a readable workbook: {path}") from None
    if out:
        yield pd.DataFrame(out, columns=SHEET_ROWS_SCHEMA.fieldNames())


def _decode_sheet(sheet: str):
    """A task that reads one sheet of each workbook, its first row being the header of the others."""
    columns = ["workbook", "row_no", "header", "cells"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = [(row_no, cells) for name, row_no, cells in workbook_rows(bytes(content)) if name == sheet]
                except (zipfile.BadZipFile, KeyError, SyntaxError) as problem:
                    raise ValueError(f"not a readable workbook: {path}") from problem
                if not rows:
                    raise ValueError(f"no sheet {sheet!r} with a header in workbook {path}")
                header = rows[0][1]
                filled = [(path, row_no, header, cells) for row_no, cells in rows[1:] if any(cells)]
                yield pd.DataFrame(filled, columns=columns)

    return decode


def read_sheet_of_files(files: DataFrame, sheet: str = PLAN_SHEET) -> DataFrame:
    """Rows of one named sheet of every workbook in ``files`` (path, content), with the sheet's header.

    Columns: workbook, row_no, header and cells, as :func:`ledgerflow.sources.workbooks.read_sheets`
    gives them. Editor lock files and wholly empty rows are skipped. A workbook that cannot be read
    or lacks the sheet fails the job. Each file is decoded once, where it lies.
    """
    workbooks = files.where(~is_lock_file(F.col("path"))).select("path", "content")
    return workbooks.mapInPandas(_decode_sheet(sheet), "workbook string, row_no long, header array<string>, cells array<string>")


def read_workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Sheet rows of every workbook under ``folder`` (searched recursively).

    Columns: workbook (the file's path), sheet, row_no (0 is the first row)
    and cells (text, None where a cell is empty).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_decode, SHEET_ROWS_SCHEMA).withColumn("row_no", F.col("row_no").cast("long"))
