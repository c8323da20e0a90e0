"""Publishing targets: where result tables are written, each replacing its old content.

A target writes a named table and reads it back. Every write is a full
replacement (drop and recreate), never an append, so publishing again gives
the same tables. No index or row-number column is ever added.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


class Target:
    """A place that holds named tables."""

    # Whether a written table is read back by many tasks at once.
    reads_in_parallel = True

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        raise NotImplementedError


@dataclass(frozen=True)
class FolderTarget(Target):
    """One folder per table under ``root``, in a file format Spark writes natively.

    A folder shared by all executors (a distributed file system or object
    store) makes the tables readable by the whole cluster. Partitioned tables
    keep '' in their data columns; only partition values are path-encoded, so
    partition only by columns that never hold ''.
    """

    root: str
    format: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        writer = df.write.mode("overwrite").format(self.format)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format(self.format).load(self.path(name))


@dataclass(frozen=True)
class CatalogTarget(Target):
    """Managed tables of the session catalog, in ``database``."""

    database: str = "default"
    format: str = "parquet"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        writer = df.write.mode("overwrite").format(self.format)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.table(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.table(name))


@dataclass(frozen=True)
class JdbcTarget(Target):
    """Tables of a database reached over JDBC.

    Each write drops and recreates the table, inserting rows in batches of
    ``batch_size``; ``connections`` caps the number of concurrent writers.
    The rows are repartitioned (not coalesced) to that number, so the work
    that computes them keeps its own parallelism. The JDBC driver must be on
    the cluster's class path.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 10_000
    connections: int = 8
    reads_in_parallel = False

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        options = {**self.properties, "batchsize": str(self.batch_size), "truncate": "false"}
        df.repartition(self.connections).write.jdbc(self.url, name, mode="overwrite", properties=options)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.jdbc(self.url, name, properties=dict(self.properties))


def replace_table(df: DataFrame, target: Target, name: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace table ``name`` of ``target`` with the rows of ``df``."""
    target.write(df, name, partition_by)
