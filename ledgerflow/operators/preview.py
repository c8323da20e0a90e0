"""Previews: the first rows of a table in a repeatable order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, order_by: list[str] | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by ``order_by`` (all columns when None), NULLs first.

    Spark plans this as a top-k: each task keeps its best ``n`` rows and only
    those are merged, so the whole table is never sorted.
    """
    keys = list(df.columns) if order_by is None else list(order_by)
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
