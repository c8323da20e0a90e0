"""Stacking tables by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def stack(*dfs: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Union all of ``dfs`` by column name, duplicates kept.

    With ``fill_missing``, a column absent from an input is NULL in its rows;
    otherwise every input must have the same columns.
    """
    if not dfs:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=fill_missing), dfs)
