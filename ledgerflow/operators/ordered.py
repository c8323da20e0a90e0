"""Running totals and neighbours within groups that may be too large for one task.

A plain window puts all rows of a group into one task. Here the rows are dealt out in order over many
tasks, so a large group fills several of them. Each task looks at its own rows, and what it needs to know of
the tasks before or after it is one row for each group that goes on there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.staging import written

PART = "_part"


def in_order(df: DataFrame, keys: list[str], order: list[str], tasks: int | None = None) -> DataFrame:
    """Deal the rows out by ``keys`` and ``order`` (nulls first) and number the tasks in column ``_part``.

    ``order`` should tell all rows of a group apart: equal ones share a task. ``tasks`` is
    left to Spark when None.
    """
    columns = [*keys, *order]
    dealt = df.repartitionByRange(*columns) if tasks is None else df.repartitionByRange(tasks, *columns)
    return written(dealt.withColumn(PART, F.spark_partition_id()), "in-order")


def _with_others(rows: DataFrame, keys: list[str], own: Column, others: str, before: bool) -> DataFrame:
    """Add column ``_others``: what the tasks before (or after) a row's own one say of its group.

    ``own`` sums up one task's rows of a group; ``others`` is the window function that joins these. Only groups
    that fill several tasks are looked up, at most two rows for each task, so the table is always small.
    """
    other_parts = Window.partitionBy(*keys).orderBy(PART)
    other_parts = other_parts.rowsBetween(Window.unboundedPreceding, -1) if before else other_parts.rowsBetween(1, Window.unboundedFollowing)
    join = {"sum": F.sum, "first": lambda c: F.first(c, ignorenulls=True), "last": lambda c: F.last(c, ignorenulls=True)}[others]
    edges = rows.groupBy(*keys, PART).agg(own.alias("_own")).withColumn("_others", join("_own").over(other_parts))
    edges = edges.where("_others is not null").select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(PART).alias("_of_part"), "_others")
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col(PART) == F.col("_of_part"))
    return rows.join(F.broadcast(edges), same, "left").drop("_of_part", *[f"_{k}" for k in keys])


def running_total(rows: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to this one. ``rows`` are those of :func:`in_order`."""
    until = Window.partitionBy(*keys, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = _with_others(rows, keys, F.sum(value), "sum", before=True)
    total = F.sum(value).over(until) + F.coalesce("_others", F.lit(0).cast(rows.schema[value].dataType))
    return summed.withColumn(name, total).drop("_others")


def next_value(rows: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the first ``value`` that is not null, from this row on in its group."""
    # Backwards, since Spark goes through all rows of a frame that shrinks anew for every row.
    onwards = Window.partitionBy(*keys, PART).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.struct(*order)
    own = F.min_by(value, F.when(F.col(value).isNotNull(), place))
    known = _with_others(rows, keys, own, "first", before=False)
    return known.withColumn(name, F.coalesce(F.last(value, ignorenulls=True).over(onwards), "_others")).drop("_others")


def previous_value(rows: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the group's row before this one, null for the first."""
    upwards = Window.partitionBy(*keys, PART).orderBy(*order)
    known = _with_others(rows, keys, F.max_by(value, F.struct(*order)), "last", before=True)
    return known.withColumn(name, F.coalesce(F.lag(value).over(upwards), "_others")).drop("_others")
