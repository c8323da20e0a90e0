"""What changed between two full exports of the journal, deletions included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.lookup import fits_broadcast

COMPARED = ("date", "name", "account_id", "company_id", "parent_state", "debit", "credit", "balance")


def _range(ids_per_range: int) -> Column:
    return F.floor(F.col("id") / ids_per_range).alias("range")


def checksums(export: DataFrame, ids_per_range: int) -> DataFrame:
    """How many lines each range of ids has, and a checksum of them that does not depend on their order."""
    line = F.xxhash64("id", *COMPARED, *[F.isnull(c) for c in COMPARED]).cast("decimal(20,0)")
    return export.groupBy(_range(ids_per_range)).agg(F.count(F.lit(1)).alias("n"), F.sum(line).alias("checksum"))


def export_differences(before: DataFrame, after: DataFrame, *, ids_per_range: int = 1_000) -> DataFrame:
    """The lines added, changed or removed between two exports with one row per line id.

    Write dates are not trusted and not compared. Ranges of ids are compared by checksum first, and only lines of
    ranges that differ are joined, so two exports that differ in few places cost little more than reading them.
    Returns id, change ('added', 'removed' or 'changed'), changed_columns (those that differ, in the order of the
    export; empty unless changed), and the balances before and after (null where the line is missing).
    """
    both = checksums(before, ids_per_range).unionByName(checksums(after, ids_per_range))
    # A range is equal when both exports have it and both rows are the same.
    same = (F.count(F.lit(1)) == 2) & (F.min("n") == F.max("n")) & (F.min("checksum") == F.max("checksum"))
    differing = both.groupBy("range").agg(same.alias("same")).where("not same").select("range")
    differing = F.broadcast(differing) if fits_broadcast(differing) else differing
    side = lambda export: export.withColumn("range", _range(ids_per_range)).join(differing, "range", "left_semi").select("id", F.struct(*COMPARED).alias("line"))
    joined = side(before).withColumnRenamed("line", "old").join(side(after).withColumnRenamed("line", "new"), "id", "full")
    differs = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differs) > 0, "changed")
    return joined.withColumn("change", change).where("change is not null").select(
        "id", "change", F.when(F.col("change") == "changed", differs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old.balance").alias("balance_before"), F.col("new.balance").alias("balance_after"),
    )
