"""Intermediate tables in the shared folder, for steps that are used more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import shared_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder in the shared folder, which the file system removes when the application ends."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later steps start from files.

    A lost executor then costs no recomputation of what came before, and what a task
    computed cannot change between two uses.
    """
    path = f"{scratch_path(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
