"""Dimension lookups: the salted shuffle join equals the broadcast join, hot keys included."""

from __future__ import annotations

from ledgerflow.operators.lookup import fits_broadcast, lookup_join, salted_lookup_join


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_salted_join_matches_broadcast_join_with_a_hot_key(spark):
    # Made-up facts: key 1 holds most rows, key None and key 99 match nothing.
    facts = [(i, 1 if i % 3 else (i % 7) + 2) for i in range(600)] + [(1000, None), (1001, 99), (1002, 1), (1002, 1)]
    fact = spark.createDataFrame(facts, "line long, key long")
    dim = spark.createDataFrame([(k, f"label {k}") for k in range(1, 9)], "key long, label string")
    broadcast = lookup_join(fact, dim, "key", broadcast=True)
    salted = salted_lookup_join(fact, dim, "key", rows_per_task=50, hot_keys=4)
    assert salted.columns == broadcast.columns
    assert _rows(salted) == _rows(broadcast)
    assert salted.count() == len(facts)


def test_salted_join_without_hot_keys(spark):
    fact = spark.createDataFrame([(i, i % 5) for i in range(40)], "line long, key long")
    dim = spark.createDataFrame([(k, k * 10) for k in range(5)], "key long, value long")
    assert _rows(salted_lookup_join(fact, dim, "key", rows_per_task=1000)) == _rows(
        lookup_join(fact, dim, "key", broadcast=True)
    )


def test_size_check(spark):
    df = spark.range(10)
    assert fits_broadcast(df, 10)
    assert not fits_broadcast(df, 9)


def test_one_job_checks_the_chart_and_sizes_every_input(spark):
    import pytest

    from ledgerflow.operators.chart import checked_inputs
    from ledgerflow.schemas import CHART_SCHEMA
    from tests import golden

    chart = spark.createDataFrame(golden.CHART, CHART_SCHEMA)
    big = spark.range(50).withColumnRenamed("id", "account_id")
    assert checked_inputs(chart, big) == (True, True)
    assert checked_inputs(chart, big, max_rows=20) == (True, False)
    assert checked_inputs(chart, big, max_bytes=100) == (False, False)
    repeated = spark.createDataFrame(golden.CHART + golden.CHART[:1], CHART_SCHEMA)
    with pytest.raises(ValueError, match="repeats"):
        checked_inputs(repeated, big)
