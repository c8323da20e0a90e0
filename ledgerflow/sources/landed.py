"""Landed tables: one Parquet dataset per table in a folder.

Tables with a fixed layout are read with their declared schema, so nothing is
inferred and only the columns a job uses are read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of landed table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A glob that matches exactly the location of table ``name`` in ``folder``.

    File streams need a folder or a glob; this one matches the table whether
    it is a single Parquet file or a folder of part files.
    """
    path = f"{table_path(folder, name)}"
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder``."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


class Landed:
    """The landed tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
