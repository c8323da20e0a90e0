"""Publishing: replace semantics, round trips and the reporting run."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from ledgerflow.plans.run import PUBLISHED, publish_reporting, published_counts
from ledgerflow.schemas import CHART_SCHEMA, EXPORT_ROWS_SCHEMA
from ledgerflow.sinks.targets import CatalogTarget, FolderTarget, replace_table
from tests import golden


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_folder_target_replaces_and_keeps_text(spark, scratch):
    df = spark.createDataFrame([(1, ""), (2, "Trésorerie"), (3, None), (4, " Bilan ")], "id long, label string")
    target = FolderTarget(scratch)
    replace_table(df, target, "t")
    replace_table(df, target, "t")
    back = target.read(spark, "t")
    assert back.columns == ["id", "label"]
    assert _rows(back) == _rows(df)


def test_partitioned_table_reads_back_one_partition(spark, scratch):
    df = spark.createDataFrame([(1, "", "Budget"), (2, "x", "Actuals"), (3, "", "Budget")], "id long, statement string, version string")
    target = FolderTarget(scratch)
    replace_table(df, target, "ledger", partition_by=("version",))
    replace_table(df, target, "ledger", partition_by=("version",))
    back = target.read(spark, "ledger").select(*df.columns)
    assert _rows(back) == _rows(df)
    budget = spark.read.parquet(f"{target.path('ledger')}/version=Budget")
    assert sorted(r["statement"] for r in budget.collect()) == ["", ""]


def test_catalog_target_round_trip(spark):
    df = spark.createDataFrame([(1, "é"), (2, "")], "id long, label string")
    target = CatalogTarget("default")
    replace_table(df, target, "ledgerflow_round_trip")
    replace_table(df, target, "ledgerflow_round_trip")
    assert _rows(target.read(spark, "ledgerflow_round_trip")) == _rows(df)


def _templates(spark):
    # Made-up export rows: a header row, then two template records.
    return spark.createDataFrame(
        [
            ("exports/a.json", 0, ["id", "name", "account_type", "chart_template_id", "code"]),
            ("exports/a.json", 1, ["1", "Achats", "expense", "tpl", "601000"]),
            ("exports/a.json", 2, ["2", "Ventes", "income", None, "701000"]),
        ],
        EXPORT_ROWS_SCHEMA,
    )


def test_reporting_run_publishes_six_tables_twice_alike(spark, scratch):
    chart, accounts, journal, forecast, budget = golden.frames(spark)
    target = FolderTarget(scratch)
    inputs = dict(chart=chart, journal=journal, accounts=accounts, forecast=forecast, budget=budget, templates=_templates(spark))
    publish_reporting(spark, target, **inputs)
    first = {r["table_name"]: r["row_count"] for r in published_counts(spark, target).collect()}
    publish_reporting(spark, target, **inputs)
    second = {r["table_name"]: r["row_count"] for r in published_counts(spark, target).collect()}
    assert first == second == {
        "accounts": 2,
        "ledger": 17,
        "profit_and_loss": 9,
        "cash_flow": 3,
        "cumulative_debt": 1,
        "balance_sheet": 1,
    }
    assert set(first) == set(PUBLISHED)


def test_a_target_that_reads_slowly_is_never_read_back(spark, scratch):
    class WriteOnly(FolderTarget):
        reads_in_parallel = False

        def read(self, spark, name):
            raise AssertionError(f"{name} was read back")

    chart, accounts, journal, forecast, budget = golden.frames(spark)
    publish_reporting(spark, WriteOnly(scratch), chart=chart, journal=journal, accounts=accounts, forecast=forecast, budget=budget, templates=_templates(spark))
    counts = {r["table_name"]: r["row_count"] for r in published_counts(spark, FolderTarget(scratch)).collect()}
    assert (counts["ledger"], counts["profit_and_loss"], counts["balance_sheet"]) == (17, 9, 1)


def test_reporting_run_rejects_a_bad_chart_before_writing(spark, scratch):
    _, accounts, journal, forecast, budget = golden.frames(spark)
    chart = spark.createDataFrame(golden.CHART + [golden.CHART[0]], CHART_SCHEMA)
    target = FolderTarget(scratch)
    with pytest.raises(ValueError, match="repeats"):
        publish_reporting(
            spark, target, chart=chart, journal=journal, accounts=accounts, forecast=forecast, budget=budget,
            templates=_templates(spark),
        )
    with pytest.raises(PySparkException):
        target.read(spark, "accounts")
