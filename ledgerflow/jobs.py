"""Named jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding the landed tables
(``account_chart``, ``erp_accounts``, ``move_lines``, ``forecast_plan``,
``budget_plan``, ``template_rows``, ``sheet_rows``) and returns a DataFrame.
Jobs whose result is a published table write it under the session's shared
folder (see :func:`ledgerflow.session.shared_dir`), replacing the old one,
and return the table as read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import amounts as _amounts
from ledgerflow.functions import labels as _labels
from ledgerflow.functions.codes import code_prefix
from ledgerflow.functions.dates import parse_date
from ledgerflow.operators import columns as _columns
from ledgerflow.operators import current as _current
from ledgerflow.operators import reshape as _reshape
from ledgerflow.operators.chart import chart_problems
from ledgerflow.operators.filters import cut_forecast, select_statement, select_versions, with_statement
from ledgerflow.operators.lookup import expand_relation
from ledgerflow.operators.preview import preview
from ledgerflow.operators.union import stack
from ledgerflow.plans import actuals as _actuals
from ledgerflow.plans import anomalies as _anomalies
from ledgerflow.plans import chart_change as _chart_change
from ledgerflow.plans import chart_tree as _chart_tree
from ledgerflow.plans import currency as _currency
from ledgerflow.plans import differences as _differences
from ledgerflow.plans import forecast_proposal as _proposal
from ledgerflow.plans import history as _history
from ledgerflow.plans import ledger as _ledger
from ledgerflow.plans import open_items as _open_items
from ledgerflow.plans import plan_lines as _plans
from ledgerflow.plans import plan_rounding as _plan_rounding
from ledgerflow.plans import reports as _reports
from ledgerflow.plans import revisions as _revisions
from ledgerflow.plans import run as _run
from ledgerflow.plans import statements as _statements
from ledgerflow.schemas import (
    ACTUALS,
    BUDGET,
    FORECAST,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    OFF_BALANCE,
    PREFIX_LENGTHS,
)
from ledgerflow.session import shared_dir
from ledgerflow.staging import written
from ledgerflow.sinks.targets import FolderTarget, replace_table
from ledgerflow.sinks.versions import VersionedFolder
from ledgerflow.sources import exports as _exports
from ledgerflow.sources import workbooks as _workbooks
from ledgerflow.sources.landed import Landed, table_glob
from ledgerflow.sources.workbook_files import read_sheet_of_files
from ledgerflow.streaming import classify as _stream
from ledgerflow.streaming import totals as _totals
from ledgerflow.streaming import upsert as _upsert

# Cut-off of the as-of reports: forecasts for months before it are stale.
AS_OF = "2025-07-01"

# The closing day that open items are listed at.
CLOSING = "2025-12-31"

# The earlier publication that later journal exports are merged into and compared with.
REFRESHED_AT = dt.datetime(2026, 1, 1, tzinfo=dt.UTC)


def stream_area(spark: SparkSession, job: str, source: str) -> str:
    """Folder of a streaming job's output and checkpoint, one per source folder."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/ledgerflow/streams/{job}-{digest}"


def tables_target(spark: SparkSession, source: str, area: str = "tables") -> FolderTarget:
    """Folder target under the session's shared folder, one per source folder."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return FolderTarget(f"{shared_dir(spark)}/ledgerflow/{area}-{digest}")


def _published(spark: SparkSession, folder: str, df: DataFrame, name: str, area: str = "tables") -> DataFrame:
    target = tables_target(spark, folder, area)
    replace_table(df, target, name)
    return target.read(spark, name).select(*df.columns)


def _ledger_of(t: Landed, **options) -> DataFrame:
    return _ledger.build_ledger(
        t.move_lines, t.erp_accounts, t.forecast_plan, t.budget_plan, t.account_chart, **options
    )


# Classification of actuals ---------------------------------------------------


def classified_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Every journal line classified by its account code's prefixes, sign flipped."""
    t = Landed(spark, folder)
    return _actuals.classify_actuals(t.move_lines, t.erp_accounts, t.account_chart)


def classified_actuals_legacy_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Classified journal lines with the label text of the older reports."""
    t = Landed(spark, folder)
    return _actuals.legacy_labelled_actuals(t.move_lines, t.erp_accounts, t.account_chart)


def current_classified_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Classified actuals of the latest version of each journal line."""
    t = Landed(spark, folder)
    return _reports.current_classified_actuals(t.move_lines, t.erp_accounts, t.account_chart)


def lookup_prefix_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each journal line's chart candidates at prefix lengths 2 to 5."""
    t = Landed(spark, folder)
    return _actuals.prefix_candidates(t.move_lines, t.erp_accounts, t.account_chart)


def resolve_most_specific(spark: SparkSession, folder: str) -> DataFrame:
    """Each journal line's labels, each the deepest non-empty candidate."""
    t = Landed(spark, folder)
    lines = _actuals.labelled_lines(t.move_lines, t.erp_accounts, t.account_chart)
    return lines.select("id", "account_code", "statement", "category", "sub_category", "description")


def account_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Integer prefixes of every ERP account code, NULL where not numeric."""
    accounts = Landed(spark, folder).erp_accounts
    return accounts.select(
        "id", "code", *[code_prefix("code", n, on_error="null").alias(f"key_{n}") for n in PREFIX_LENGTHS]
    )


def unmatched_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines whose code matches no chart key at any prefix length."""
    t = Landed(spark, folder)
    return _reports.unmatched_actuals(t.move_lines, t.erp_accounts, t.account_chart)


def account_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose code has no numeric prefixes, with how many lines use each."""
    t = Landed(spark, folder)
    return _reports.account_code_errors(t.erp_accounts, t.move_lines)


def journal_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines with a missing or invalid date."""
    return _reports.journal_bad_dates(Landed(spark, folder).move_lines)


def parse_date_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Journal dates parsed, bad ones NULL, every row kept."""
    lines = Landed(spark, folder).move_lines
    return lines.select("id", "date", parse_date("date").alias("parsed"))


def flip_sign(spark: SparkSession, folder: str) -> DataFrame:
    """Each journal line's balance and its negation."""
    lines = Landed(spark, folder).move_lines
    return lines.select("id", "balance", _amounts.flip_sign("balance").alias("flipped"))


def expand_account_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Each journal line with its account's name, code, type and company."""
    t = Landed(spark, folder)
    fields = {"name": "account_name", "code": "account_code", "account_type": "account_type", "company_id": "account_company_id"}
    expanded = expand_relation(t.move_lines.select("id", "account_id"), t.erp_accounts, "account_id", fields)
    return expanded.select(F.col("id").alias("line_id"), "account_id", *fields.values())


def scan_journal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The nine journal fields of every line, with its account's name and code."""
    t = Landed(spark, folder)
    return _exports.read_journal(t.move_lines, t.erp_accounts)


# Chart ----------------------------------------------------------------------


def chart_check(spark: SparkSession, folder: str) -> DataFrame:
    """Chart account numbers that are NULL or repeated; empty when the chart is valid."""
    return chart_problems(Landed(spark, folder).account_chart)


def first_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Each chart row's finest non-empty label."""
    chart = Landed(spark, folder).account_chart
    return chart.select(
        "account_number", _labels.first_non_empty("description", "sub_category", "category", "statement").alias("label")
    )


def replace_in_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Chart category and sub-category with 'fici' replaced by 'financi'."""
    chart = Landed(spark, folder).account_chart
    return chart.select(
        "account_number",
        _labels.replace_literal("category", "fici", "financi").alias("category"),
        _labels.replace_literal("sub_category", "fici", "financi").alias("sub_category"),
    )


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The chart without its unused sorting key; dropping an absent column changes nothing."""
    return _columns.drop_columns(Landed(spark, folder).account_chart, "sorting_key", "no_such_column")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five chart rows in a repeatable order."""
    chart = Landed(spark, folder).account_chart
    return preview(chart, ["account_number", "statement", "category", "sub_category", "description", "sorting_key"], 5)


# Plans ----------------------------------------------------------------------


def plan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and budget sheets unpivoted to dated rows, labelled by exact chart match."""
    t = Landed(spark, folder)
    return _ledger.plan_rows(t.forecast_plan, t.budget_plan, t.account_chart)


def lookup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast sheet rows with the labels of the exactly matching chart row."""
    t = Landed(spark, folder)
    return _plans.wide_plan_with_labels(t.forecast_plan, t.account_chart)


def filter_has_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Plan rows whose chart statement is present ('' counts as present)."""
    return with_statement(plan_lines(spark, folder))


def dropped_plan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Plan rows without a chart statement, written to a quarantine table, with the reason."""
    t = Landed(spark, folder)
    plans = _ledger.plan_rows(t.forecast_plan, t.budget_plan, t.account_chart, keep_match=True)
    return _published(spark, folder, _reports.dropped_plan_lines(plans), "quarantine_plan_lines", "quarantine")


def tag_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """Budget sheet rows tagged with their scenario and entry name."""
    budget = Landed(spark, folder).budget_plan
    return _columns.tag_scenario(budget.select("id", "account_number_pcg"), BUDGET)


def unpivot_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast sheet with one row per sheet row and month."""
    forecast = Landed(spark, folder).forecast_plan
    return _reshape.unpivot_periods(forecast, ["id", "statement", "account_number_pcg", "description"])


def round_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast amounts per month, rounded to the cent."""
    forecast = Landed(spark, folder).forecast_plan
    long = _reshape.unpivot_periods(forecast, ["id"])
    return long.select(
        "id", F.to_date("date").alias("date"), "balance", _amounts.round_amount("balance", 2).alias("rounded")
    )


def union_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Budget sheet appended to forecast sheet, with a scenario column."""
    t = Landed(spark, folder)
    return stack(
        t.forecast_plan.withColumn("version", F.lit(FORECAST)),
        t.budget_plan.withColumn("version", F.lit(BUDGET)),
    )


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast sheet with description and account number renamed; absent names are ignored."""
    forecast = Landed(spark, folder).forecast_plan
    return _columns.rename_columns(
        forecast, {"description": "account_name", "account_number_pcg": "account_code", "missing": "nothing"}
    )


# Ledger and statements -------------------------------------------------------


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Classified actuals and plan rows with a chart statement, written as table ledger."""
    return _published(spark, folder, _ledger_of(Landed(spark, folder)), "ledger")


def union_fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Classified actuals and all plan rows stacked by column name."""
    t = Landed(spark, folder)
    actuals = _actuals.classify_actuals(t.move_lines, t.erp_accounts, t.account_chart)
    plans = _ledger.plan_rows(t.forecast_plan, t.budget_plan, t.account_chart).drop("account_id", "debit", "credit")
    return stack(actuals, plans, fill_missing=True).select(*LEDGER_COLUMNS)


def ledger_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with plan amounts rounded to the cent."""
    return _ledger_of(Landed(spark, folder), scale=2)


def filter_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of the Actuals and Forecast scenarios."""
    return select_versions(_ledger_of(Landed(spark, folder)), ACTUALS, FORECAST)


def filter_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of the off-balance statement."""
    return select_statement(_ledger_of(Landed(spark, folder)), OFF_BALANCE)


def filter_forecast_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger without forecasts for months before the cut-off."""
    return cut_forecast(_ledger_of(Landed(spark, folder)), AS_OF)


def split_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row with its amount in budget or actuals_forecast."""
    return _reshape.split_measures(_ledger_of(Landed(spark, folder)))


def _statement(spark: SparkSession, folder: str, table: str) -> DataFrame:
    rows = _statements.statements(_ledger_of(Landed(spark, folder)))[table]
    return _published(spark, folder, rows, table)


def profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of the profit-and-loss statement, written as table profit_and_loss."""
    return _statement(spark, folder, "profit_and_loss")


def cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of the cash-flow statement, written as table cash_flow."""
    return _statement(spark, folder, "cash_flow")


def cumulative_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of the debt statement, written as table cumulative_debt."""
    return _statement(spark, folder, "cumulative_debt")


def balance_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of the balance sheet, written as table balance_sheet."""
    return _statement(spark, folder, "balance_sheet")


def profit_and_loss_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss without forecasts for months before the cut-off."""
    ledger_rows = cut_forecast(_ledger_of(Landed(spark, folder)), AS_OF)
    return _statements.statements(ledger_rows)["profit_and_loss"]


def past_forecast_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast rows of the statements dated before the cut-off."""
    return _reports.past_forecast_rows(_ledger_of(Landed(spark, folder)), AS_OF)


def unrouted_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows reaching no published statement, by statement label and scenario."""
    return _reports.unrouted_summary(_ledger_of(Landed(spark, folder)))


def statement_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Statement totals by month and scenario."""
    return _reports.statement_monthly_totals(_ledger_of(Landed(spark, folder)))


def _current_ledger(t: Landed) -> DataFrame:
    """The ledger with each journal line in its latest version only."""
    lines = _current.latest_versions(t.move_lines)
    return _ledger.build_ledger(lines, t.erp_accounts, t.forecast_plan, t.budget_plan, t.account_chart)


def statement_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The four statements with a line per category and scenario and a column per month."""
    return _reports.statement_sheet(_current_ledger(Landed(spark, folder)), 2024, 2026)


def current_statement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Statement totals by month and scenario, each journal line counted once in its latest version."""
    return _reports.statement_monthly_totals(_current_ledger(Landed(spark, folder)))


def ledger_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger published from the journal lines written before ``REFRESHED_AT``, then brought up to
    date in place with those written since."""
    t = Landed(spark, folder)
    late = F.col("write_date") >= F.lit(REFRESHED_AT)
    published = VersionedFolder(spark, tables_target(spark, folder, "refresh").root)
    plans = with_statement(_ledger.plan_rows(t.forecast_plan, t.budget_plan, t.account_chart))
    _revisions.publish_ledger(published, _revisions.dated_actuals(t.move_lines.where(~late), t.erp_accounts, t.account_chart), plans)
    _revisions.refresh_ledger(published, t.move_lines.where(late), t.erp_accounts, t.account_chart)
    return published.read("ledger").select(*LEDGER_COLUMNS)


def ledger_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each journal line with the time it was valid, merged from two exports of which
    the later one comes first."""
    t = Landed(spark, folder)
    history = VersionedFolder(spark, tables_target(spark, folder, "history").root)
    late = F.col("write_date") >= F.lit(REFRESHED_AT)
    for export in (t.move_lines.where(late), t.move_lines.where(~late)):
        _history.merge_history(history, export, t.erp_accounts, t.account_chart)
    return history.read("history")


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    """Actual totals by statement and month as published at ``REFRESHED_AT`` and as they are now."""
    t = Landed(spark, folder)
    return _revisions.restated_months(t.move_lines, t.erp_accounts, t.account_chart, REFRESHED_AT)


def actuals_in_group_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Current classified actuals of every company, converted to euros."""
    t = Landed(spark, folder)
    lines = _actuals.labelled_lines(_current.latest_versions(t.move_lines), t.erp_accounts, t.account_chart)
    return _currency.in_group_currency(_actuals.to_ledger_rows(lines, "company_id"), t.companies, t.currency_rates)


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Opening balance, movements and closing balance of every account and month."""
    t = Landed(spark, folder)
    return _reports.trial_balance(t.move_lines, t.erp_accounts)


def export_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Lines added, changed or removed between the journal as exported at ``REFRESHED_AT`` and now.

    Cancelled lines are taken as deleted from the later export.
    """
    lines = Landed(spark, folder).move_lines
    before = written(_current.latest_versions(lines.where(F.col("write_date") < F.lit(REFRESHED_AT))), "export-before")
    after = written(_current.latest_versions(lines).where("parent_state <> 'cancel'"), "export-after")
    return _differences.export_differences(before, after)


def rounded_plan_that_adds_up(spark: SparkSession, folder: str) -> DataFrame:
    """Plan amounts rounded to cents whose months add up to the rounded year."""
    t = Landed(spark, folder)
    return _plan_rounding.rounded_plan(t.forecast_plan, FORECAST).unionByName(_plan_rounding.rounded_plan(t.budget_plan, BUDGET))


def repeated_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines that were probably posted twice."""
    return _anomalies.repeated_postings(Landed(spark, folder).move_lines)


def unusual_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines whose amount is far from what is usual on their account."""
    return _anomalies.unusual_amounts(Landed(spark, folder).move_lines)


def chart_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What moves between statements if misspelt statement labels in the chart are put right."""
    t = Landed(spark, folder)
    changed = _chart_change.corrected_statements(t.account_chart)
    return _chart_change.chart_change_impact(t.move_lines, t.erp_accounts, t.forecast_plan, t.budget_plan, t.account_chart, changed)


def forecast_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """A forecast of every statement line for the year after ``CLOSING``, from current actuals."""
    return _proposal.forecast_proposal(current_classified_actuals(spark, folder), CLOSING)


def chart_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals of every chart account with all accounts below it."""
    t = Landed(spark, folder)
    return _chart_tree.chart_subtotals(t.move_lines, t.erp_accounts, t.forecast_plan, t.budget_plan, t.account_chart)


def open_items(spark: SparkSession, folder: str) -> DataFrame:
    """Debits and credits that settle each other on every account, and what is open at ``CLOSING``."""
    return _open_items.open_items(Landed(spark, folder).move_lines, CLOSING)


def statement_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Actual, forecast and budget totals per statement, category and month, with actual minus budget."""
    return _reports.statement_variance(_ledger_of(Landed(spark, folder)))


def unclassified_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts the chart does not classify, with their line count and balance total."""
    t = Landed(spark, folder)
    return _reports.unclassified_accounts(t.erp_accounts, t.move_lines, t.account_chart)


def company_statement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Classified actuals by company, statement and month."""
    t = Landed(spark, folder)
    return _reports.company_statement_totals(t.move_lines, t.erp_accounts, t.account_chart)


def posting_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Classified actuals by posting state and statement."""
    t = Landed(spark, folder)
    return _reports.posting_state_totals(t.move_lines, t.erp_accounts, t.account_chart)


def category_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and year-to-date totals per statement, category and scenario."""
    return _reports.category_year_to_date(_ledger_of(Landed(spark, folder)))


def category_prior_year(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date totals per statement, category and scenario beside the prior year's."""
    return _reports.category_prior_year(_ledger_of(Landed(spark, folder)))


def cumulative_debt_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Actual debt movements by month with their running total."""
    return _reports.debt_running_balance(_ledger_of(Landed(spark, folder)))


# Sources ---------------------------------------------------------------------


def scan_account_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Exported account templates, written as table accounts."""
    templates = _exports.read_account_templates(Landed(spark, folder).template_rows)
    return _published(spark, folder, templates, "accounts")


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    """Export cells named by their file's header row."""
    return _exports.promote_header(Landed(spark, folder).template_rows)


def scan_workbook_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The Compilation sheet of every plan workbook, each row with its header."""
    return _workbooks.read_sheets(Landed(spark, folder).sheet_rows, "Compilation")


def parse_period_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Month headers of every plan workbook, parsed as dates."""
    return _workbooks.month_headers(Landed(spark, folder).sheet_rows)


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Month cells of the plan workbooks as numbers."""
    return _workbooks.month_cells(Landed(spark, folder).sheet_rows)


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Plan workbook header names lower-cased; names colliding within a workbook fail the job."""
    cells = _workbooks.header_cells(Landed(spark, folder).sheet_rows, skip_lock_files=False)
    return _workbooks.normalized_headers(cells)


def workbook_plan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Plan workbooks as classified, dated plan rows."""
    t = Landed(spark, folder)
    return _reports.workbook_plan_lines(t.sheet_rows, t.account_chart)


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Plan rows read from the .xlsx files themselves, their scenario given by the folder they lie in."""
    t = Landed(spark, folder)
    rows = read_sheet_of_files(t.plan_files)
    return _reports.workbook_file_lines(rows, t.account_chart, {"Forecast": FORECAST, "Budget": BUDGET})


def ledger_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with plans read from the workbooks instead of the landed sheets."""
    t = Landed(spark, folder)
    actuals = _actuals.classify_actuals(t.move_lines, t.erp_accounts, t.account_chart)
    return _reports.ledger_with_workbook_plans(actuals, _reports.workbook_plan_lines(t.sheet_rows, t.account_chart))


# Sinks and the reporting run -------------------------------------------------


def sink_replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """ERP accounts written twice to one target table, read back once."""
    accounts = Landed(spark, folder).erp_accounts
    target = tables_target(spark, folder, "replace_table")
    replace_table(accounts, target, "erp_accounts")
    replace_table(accounts, target, "erp_accounts")
    return target.read(spark, "erp_accounts").select(*accounts.columns)


def sink_ledger_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger written as a folder partitioned by version, read back whole."""
    target = tables_target(spark, folder, "by_version")
    replace_table(_ledger_of(Landed(spark, folder)), target, "ledger", partition_by=("version",))
    return target.read(spark, "ledger").select(*LEDGER_COLUMNS)


def _publish(spark: SparkSession, folder: str, area: str) -> DataFrame:
    t = Landed(spark, folder)
    target = tables_target(spark, folder, area)
    _run.publish_reporting(
        spark,
        target,
        chart=t.account_chart,
        journal=t.move_lines,
        accounts=t.erp_accounts,
        forecast=t.forecast_plan,
        budget=t.budget_plan,
        templates=t.template_rows,
    )
    return target


def sink_publish_all(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six reporting tables twice, then count them as read back."""
    _publish(spark, folder, "publish_all")
    target = _publish(spark, folder, "publish_all")
    return _run.published_counts(spark, target)


def financial_reporting_run(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting run: check the chart, publish six tables, report their row counts."""
    target = _publish(spark, folder, "reporting")
    return _run.published_counts(spark, target)


# Streaming -------------------------------------------------------------------


def classified_actuals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines read as a stream from the landed folder, classified and
    appended once each to a table; returns the table once all landed lines are in."""
    t = Landed(spark, folder)
    area = stream_area(spark, "classified_actuals", folder)
    lines = _stream.read_lines_stream(spark, table_glob(folder, "move_lines"))
    classified = _stream.classify_stream(lines, t.erp_accounts, t.account_chart)
    _stream.start_classify_stream(classified, f"{area}/table", f"{area}/checkpoint").awaitTermination()
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{area}/table")


def journal_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines read as a stream and merged into a current-lines table by id,
    the latest write_date winning; returns the table once all landed lines are in."""
    area = stream_area(spark, "journal_upsert", folder)
    lines = _stream.read_lines_stream(spark, table_glob(folder, "move_lines"))
    _upsert.start_upsert_stream(lines, f"{area}/current_lines", f"{area}/checkpoint").awaitTermination()
    return _upsert.read_current(spark, f"{area}/current_lines")



def live_statement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statement totals kept up to date while journal lines arrive as a stream; returns
    them once all landed lines are in."""
    t = Landed(spark, folder)
    area = stream_area(spark, "live_statement_totals", folder)
    totals = VersionedFolder(spark, f"{area}/totals")
    lines = _stream.read_lines_stream(spark, table_glob(folder, "move_lines"))
    _totals.start_totals_stream(lines, totals, t.erp_accounts, t.account_chart, f"{area}/checkpoint").awaitTermination()
    return _totals.live_totals(totals, with_statement(_ledger.plan_rows(t.forecast_plan, t.budget_plan, t.account_chart)))
