"""Keeping the current version of keyed rows that arrive in revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "id", order: str = "write_date", by: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows that tie on ``(key, order)`` must be copies of each other, so any of
    them is the answer. Almost every key is unique, so the rows are dealt
    out by key first: combining them before the shuffle would only add a sort.
    ``by`` names a column that follows from the key; the rows of one value then stay in one task.
    """
    keys = [key] if by is None else [by, key]
    others = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    return df.repartition(keys[0]).groupBy(*keys).agg(latest).select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns]
    )
