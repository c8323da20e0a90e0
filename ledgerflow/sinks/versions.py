"""Tables in one folder that change for all readers at once.

Data files are never changed. A writer puts new ones beside the old and then creates one small file, the
next version, which names the folders that make up every table. Creating it is a single rename, so readers see
the last version or the new one and nothing in between, and a writer that stops earlier changes nothing.

A table may be kept in parts, such as ranges of line ids. A new version can replace some parts and
go on using the folders of all others.

    <root>/versions/000000000007.json    which folders hold each table in version 7
    <root>/data/<one folder per write>/  Parquet files

Older versions stay readable. Folders that no version in use names can be deleted at any time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.sinks.targets import FolderTarget


class VersionConflict(RuntimeError):
    """Another writer published a version first; nothing was changed."""


@dataclass(frozen=True)
class Table:
    """Where one table's rows are: a folder for each part, named below the root."""

    schema: dict
    parts: dict[str, str]

    def replacing(self, parts: dict[str, str], gone: set[str] = frozenset()) -> Table:
        """The table with new ``parts`` and without those in ``gone`` that are not among them."""
        return Table(self.schema, {k: v for k, v in self.parts.items() if k not in gone} | parts)


@dataclass(frozen=True)
class Version:
    """One published state; number 0 has no tables."""

    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)


class VersionedFolder:
    """The versions under ``root``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}")

    def _files(self):
        return self._path("").getFileSystem(self._conf)

    def _names(self, folder: str) -> list[str]:
        files, path = self._files(), self._path(folder)
        return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []

    def latest(self) -> Version:
        """The last version that was published completely."""
        names = [n for n in self._names("versions") if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return Version()
        stream = self._files().open(self._path(f"versions/{names[-1]}"))
        try:
            tables = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(int(names[-1][: -len(".json")]), {name: Table(**table) for name, table in tables.items()})

    def read(self, name: str, version: Version | None = None, parts: set[str] | None = None) -> DataFrame:
        """A table of ``version`` (the latest if None), whole or only the given parts of it."""
        table = (version or self.latest()).tables[name]
        folders = [f"{self.root}/{folder}" for part, folder in table.parts.items() if parts is None or part in parts]
        schema = StructType.fromJson(table.schema)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def new_target(self) -> FolderTarget:
        """A new folder for tables that readers don't see before :meth:`publish`."""
        return FolderTarget(f"{self.root}/data/{uuid.uuid4().hex}")

    def written(self, target: FolderTarget, name: str, schema: StructType, part_column: str | None = None) -> Table:
        """The table that was written to ``target``, in parts if it was partitioned by ``part_column``."""
        folder = target.path(name)[len(self.root) + 1 :]
        if part_column is None:
            return Table(json.loads(schema.json()), {"": folder})
        schema = StructType([f for f in schema.fields if f.name != part_column])
        parts = [n for n in self._names(folder) if n.startswith(f"{part_column}=")]
        return Table(json.loads(schema.json()), {n[len(part_column) + 1 :]: f"{folder}/{n}" for n in parts})

    def write(self, df: DataFrame, name: str, part_column: str | None = None) -> Table:
        """Write a table, one folder for each value of ``part_column``, for a later :meth:`publish`."""
        target = self.new_target()
        target.write(df, name, () if part_column is None else (part_column,))
        return self.written(target, name, df.schema, part_column)

    def publish(self, base: Version, tables: dict[str, Table]) -> Version:
        """Make ``tables`` the version after ``base``; those of ``base`` that are not among them stay."""
        new = Version(base.number + 1, base.tables | tables)
        text = json.dumps({name: {"schema": t.schema, "parts": t.parts} for name, t in new.tables.items()})
        draft, final = self._path(f"versions/.{uuid.uuid4().hex}"), self._path(f"versions/{new.number:012d}.json")
        files = self._files()
        stream = files.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        options = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            self._hadoop.FileContext.getFileContext(files.getUri(), self._conf).rename(draft, final, options)
        except Py4JJavaError as error:
            files.delete(draft, False)
            if files.exists(final):
                raise VersionConflict(f"version {new.number} of {self.root} was published by another run") from error
            raise
        return new
