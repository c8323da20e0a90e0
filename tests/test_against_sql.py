"""Every job with reference SQL returns what the SQL returns on the landed test tables."""

from __future__ import annotations

import pytest

from ledgerflow import jobs
from ledgerflow.reference_sql import names, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import job_fails

JOBS = [n for n in names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", ["classified_actuals", "ledger", "workbook_plan_lines", "scan_account_templates"])
def test_job_matches_reference_sql_at_larger_scale(spark, medium, name):
    assert_same_rows(getattr(jobs, name)(spark, medium), medium, reference_sql(name))


def test_classification_fails_on_the_odd_chart(spark, odd):
    with job_fails("repeats"):
        jobs.classified_actuals(spark, odd).collect()
    assert jobs.chart_check(spark, odd).count() > 0


# Jobs that do not look up the chart run on the odd tables too, where the chart
# repeats keys and other tables hold NULLs, repeated rows and repeated keys.
CHART_FREE = [
    "account_prefixes",
    "flip_sign",
    "parse_date_lenient",
    "journal_bad_dates",
    "scan_journal_lines",
    "expand_account_relation",
    "scan_account_templates",
    "promote_header",
    "scan_workbook_sheet",
    "cast_columns",
    "normalize_names",
    "parse_period_strict",
    "union_plans",
    "unpivot_periods",
    "round_amount",
    "first_non_empty",
    "replace_in_labels",
    "preview_rows",
    "chart_check",
    "account_code_errors",
    "journal_upsert",
]


@pytest.mark.parametrize("name", CHART_FREE)
def test_job_matches_reference_sql_on_odd_tables(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, reference_sql(name))
