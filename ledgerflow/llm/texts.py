"""Words, batches and written intermediate tables shared by the text operators."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import shared_dir

# A word is a run of characters other than blank, tab, line feed, vertical tab, form feed
# and carriage return. The same pattern works in Python and in Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)


def _sizes(column: pa.Array) -> np.ndarray:
    """The bytes of each text, or of all texts in each struct; 0 for what has no text."""
    if pa.types.is_struct(column.type):
        return sum((_sizes(column.field(i)) for i in range(column.type.num_fields)), np.zeros(len(column), np.int64))
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type) or pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.zeros(len(column), np.int64)


def map_texts(
    rows: DataFrame, measure: Callable[[list], dict[str, list | pa.Array]], schema: str, *, text: str = "text", max_bytes: int = 2_000_000, keep_text: bool = False
) -> DataFrame:
    """Add columns computed from the texts of ``rows``, a bounded amount of text at a time.

    ``measure`` takes a list of texts (None where null) and returns the new columns, named and
    typed by ``schema``. The text column itself is dropped unless ``keep_text`` is set; the other columns are kept. Texts
    longer than ``max_bytes`` form a list of their own, so none is ever cut.
    """
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    added = StructType.fromDDL(schema)
    kept = StructType([f for f in rows.schema.fields if keep_text or f.name != text])
    out = StructType([*kept.fields, *added.fields])
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            others = [batch.column(i) for i, n in enumerate(batch.schema.names) if keep_text or n != text]
            ends = np.cumsum(_sizes(texts))
            start = 0
            while start < len(texts):
                before = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
                new = measure(texts.slice(start, end - start).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(start, end - start) for c in others], *[new[f.name] if isinstance(new[f.name], pa.Array) else pa.array(new[f.name], f.type) for f in arrow]],
                    names=out.fieldNames(),
                )
                start = end

    return rows.mapInArrow(run, out)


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


def bucketed(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` to the shared folder in buckets of ``key`` and read it back.

    Joins on ``key`` then leave these rows where they are and shuffle only the other side.
    There are as many buckets as the session has shuffle partitions.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex}".replace("-", "_")
    writer = df.repartition(buckets, key).write.option("compression", "zstd").option("path", f"{scratch_path(spark, name)}/table")
    writer.bucketBy(buckets, key).saveAsTable(table)
    rows = spark.table(table)
    # The catalog entry only tells Spark of the buckets; the files stay until the application ends.
    spark.sql(f"DROP TABLE {table}")
    return rows
