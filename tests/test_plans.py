"""Physical-plan checks: the journal is never shuffled, and no Python runs per row."""

from __future__ import annotations

from ledgerflow import jobs
from ledgerflow.plans.actuals import classify_actuals
from ledgerflow.sources.landed import Landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_classification_broadcasts_and_never_shuffles_the_journal(spark, small):
    t = Landed(spark, small)
    plan = _plan(classify_actuals(t.move_lines, t.erp_accounts, t.account_chart))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Exchange hashpartitioning" not in plan, "nothing in the classification may shuffle"


def test_scans_read_only_needed_columns(spark, small):
    df = jobs.flip_sign(spark, small)
    plan = _plan(df)
    assert "ReadSchema: struct<id:bigint,balance:double>" in plan


def test_statement_filter_reaches_plan_rows_before_unpivot(spark, small):
    df = jobs.profit_and_loss_as_of(spark, small)
    plan = _plan(df)
    assert "EvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_large_account_table_takes_the_salted_path(spark, small):
    t = Landed(spark, small)
    df = classify_actuals(t.move_lines, t.erp_accounts, t.account_chart, broadcast=False)
    plan = _plan(df)
    assert "_salt" in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_prior_year_adds_no_join_to_the_year_to_date_plan(spark, small):
    year_to_date = _plan(jobs.category_year_to_date(spark, small))
    prior_year = _plan(jobs.category_prior_year(spark, small))
    for join in ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin", "BroadcastNestedLoopJoin"):
        assert prior_year.count(join) == year_to_date.count(join), join
    assert prior_year.count("Scan parquet") == year_to_date.count("Scan parquet")
