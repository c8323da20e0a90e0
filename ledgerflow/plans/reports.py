"""Data-quality and reporting jobs built on the ledger.

These answer the questions a finance team asks of a reporting run: which
inputs were rejected or left unclassified, which rows reach no statement,
which forecasts double-count, and what the statements total by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import flip_sign
from ledgerflow.functions.codes import code_error
from ledgerflow.functions.dates import parse_date
from ledgerflow.operators.chart import checked_chart
from ledgerflow.operators.current import latest_versions
from ledgerflow.operators.filters import past_forecast, select_versions, with_statement
from ledgerflow.operators.lookup import expand_relation, lookup_exact
from ledgerflow.operators.reshape import split_measures
from ledgerflow.operators.union import stack
from ledgerflow.plans.actuals import classify_accounts, labelled_lines, to_ledger_rows
from ledgerflow.plans.statements import statements, unrouted
from ledgerflow.schemas import ACTUALS, LEDGER_COLUMNS, PLAN_ENTRY_NAMES, STATEMENT_COLUMNS, STATEMENTS
from ledgerflow.sources.workbooks import named_plan_cells, plan_cells


def account_code_errors(accounts: DataFrame, journal: DataFrame) -> DataFrame:
    """Accounts whose code cannot give numeric prefixes, with the number of lines using each.

    Lines are counted per account with a map-side combined aggregation, so a
    heavily used account costs one partial count per task.
    """
    bad = accounts.select("id", "code", "deprecated", code_error("code").alias("problem")).where(
        F.col("problem").isNotNull()
    )
    used = journal.groupBy(F.col("account_id").alias("id")).agg(F.count(F.lit(1)).alias("line_count"))
    return bad.join(used, "id", "left").select(
        "id", "code", "deprecated", F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count")
    )


def journal_bad_dates(journal: DataFrame) -> DataFrame:
    """Journal lines whose date is missing or not a valid ISO date, with the reason."""
    return journal.where(parse_date("date").isNull()).select(
        "id",
        "date",
        "write_date",
        F.when(F.col("date").isNull(), F.lit("missing")).otherwise(F.lit("invalid")).alias("reason"),
    )


def unmatched_actuals(journal: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Journal lines whose code matches no chart key at any prefix length."""
    lines = labelled_lines(journal, accounts, chart)
    return lines.where(~F.col("chart_match")).select(
        "id", "account_id", "account_code", flip_sign("balance").alias("balance")
    )


def dropped_plan_lines(plans: DataFrame) -> DataFrame:
    """Plan rows without a chart statement, with the reason they leave the ledger.

    ``plans`` are plan rows with their ``chart_match`` flag (see
    :func:`ledgerflow.plans.ledger.plan_rows` with ``keep_match``).
    """
    return plans.where(F.col("statement").isNull()).select(
        "version",
        "id",
        "account_code",
        "date",
        "balance",
        F.when(F.col("chart_match"), F.lit("no_statement")).otherwise(F.lit("no_chart_row")).alias("reason"),
    )


def unrouted_summary(ledger: DataFrame) -> DataFrame:
    """Ledger rows that reach no published statement, counted by statement label and scenario."""
    return (
        unrouted(ledger)
        .groupBy("statement", "version")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("balance").alias("balance_total"))
    )


def published_rows(ledger: DataFrame) -> DataFrame:
    """Rows of all four published statements in one pass over the ledger, amounts
    split by scenario, with ``statement_table`` naming the table each belongs to."""
    table = F.coalesce(*[F.when(F.col("statement") == F.lit(label), F.lit(name)) for name, label in STATEMENTS.items()])
    routed = split_measures(ledger.where(F.col("statement").isin(*STATEMENTS.values())))
    return routed.select(table.alias("statement_table"), *STATEMENT_COLUMNS)


def past_forecast_rows(ledger: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Forecast rows of the published statements dated before ``as_of``, by statement table."""
    return past_forecast(published_rows(ledger), as_of)


def statement_monthly_totals(ledger: DataFrame) -> DataFrame:
    """Totals of the published statements by statement, month and scenario.

    A NULL date is its own month. Sums skip NULL amounts and are NULL when
    there are none. One pass over the ledger, aggregated with partial
    (map-side) sums.
    """
    rows = published_rows(ledger)
    return rows.groupBy("statement", F.trunc("date", "month").alias("month"), "version").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("budget").alias("budget_total"),
        F.sum("actuals_forecast").alias("actuals_forecast_total"),
    )


def statement_sheet(ledger: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """The published statements as finance reads them: a line per category and scenario, a column per month.

    Columns are named as in the plan sheets (``m2025_01``), so the sheet can be unpivoted again; ``other`` holds
    what is dated outside these years or not at all. Amounts are summed by month before they are laid out.
    """
    labels = ("statement", "category", "sub_category", "version")
    years = range(first_year, last_year + 1)
    column = F.when(F.year("date").between(first_year, last_year), F.date_format("date", "'m'yyyy_MM")).otherwise("other")
    rows = ledger.where(F.col("statement").isin(*STATEMENTS.values()))
    monthly = rows.groupBy(*labels, column.alias("column")).agg(F.sum("balance").alias("total"))
    columns = [f"m{year}_{month:02d}" for year in years for month in range(1, 13)] + ["other"]
    return monthly.groupBy(*labels).agg(*[F.max(F.when(F.col("column") == c, F.col("total"))).alias(c) for c in columns])


def statement_variance(ledger: DataFrame) -> DataFrame:
    """Actual, forecast and budget totals per statement, category and month, with
    ``actual_vs_budget`` = actual total minus budget total (a missing side counts as 0).

    Sums skip NULL amounts and are NULL when a scenario has no amount. One pass
    over the ledger with map-side partial sums.
    """
    rows = published_rows(ledger)
    version = F.col("version")
    totals = rows.groupBy("statement", "category", F.trunc("date", "month").alias("month")).agg(
        F.sum(F.when(version == ACTUALS, F.col("actuals_forecast"))).alias("actual_total"),
        F.sum(F.when(version == "Forecast", F.col("actuals_forecast"))).alias("forecast_total"),
        F.sum("budget").alias("budget_total"),
    )
    variance = F.coalesce(F.col("actual_total"), F.lit(0.0)) - F.coalesce(F.col("budget_total"), F.lit(0.0))
    return totals.withColumn("actual_vs_budget", variance)


def unclassified_accounts(accounts: DataFrame, journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Accounts whose code matches no chart row at any prefix length, with the number
    of journal lines using each and their total flipped balance (NULL when unused).

    These are the accounts to add to the chart: their lines reach the ledger
    with empty labels. Lines are counted with a map-side combined aggregation.
    """
    labels = classify_accounts(accounts, chart).where(~F.col("chart_match"))
    used = journal.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(flip_sign("balance")).alias("balance_total")
    )
    return labels.join(used, "account_id", "left").select(
        "account_id",
        "account_code",
        "account_name",
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
        "balance_total",
    )


def company_statement_totals(journal: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Classified actuals by company, statement label and month: line count and flipped
    balance total. A NULL date is its own month; '' is the label of unclassified lines."""
    lines = labelled_lines(journal, accounts, chart)
    return lines.groupBy(
        "company_id", "statement", F.trunc(parse_date("date"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("row_count"), F.sum(flip_sign("balance")).alias("balance_total"))


def posting_state_totals(journal: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Classified actuals by posting state and statement label: line count and flipped
    balance total. Every state reaches the ledger, so draft and cancelled entries
    are part of the published statements; this shows how much they weigh."""
    lines = labelled_lines(journal, accounts, chart)
    return lines.groupBy("parent_state", "statement").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(flip_sign("balance")).alias("balance_total")
    )


def category_year_to_date(ledger: DataFrame) -> DataFrame:
    """Monthly totals per statement, category and scenario with the year-to-date total.

    The amount of a row is its budget or actuals_forecast, whichever its
    scenario fills. Rows without a date are left out. The ledger is first
    summed per month (map-side partial sums); the running sum is a window per
    statement, category, scenario and year, so each window group holds at
    most twelve rows.
    """
    monthly = (
        published_rows(ledger)
        .where(F.col("date").isNotNull())
        .groupBy("statement", "category", "version", F.trunc("date", "month").alias("month"))
        .agg(F.sum(F.coalesce(F.col("budget"), F.col("actuals_forecast"))).alias("month_total"))
    )
    year = Window.partitionBy("statement", "category", "version", F.year("month")).orderBy("month")
    running = year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("year_to_date", F.sum("month_total").over(running))


def category_prior_year(ledger: DataFrame) -> DataFrame:
    """Year-to-date totals per statement, category and scenario beside those of a year earlier.

    Each row of :func:`category_year_to_date` gains the year-to-date total up to
    the same calendar month one year before (NULL where that year has no row so
    far) and the change between the two. The prior value is the last one in a
    range window over the already aggregated monthly rows, so there is no
    self-join and the ledger is aggregated once.
    """
    year_to_date = category_year_to_date(ledger)
    up_to_last_year = (
        Window.partitionBy("statement", "category", "version")
        .orderBy(F.year("month") * 12 + F.month("month"))
        .rangeBetween(Window.unboundedPreceding, -12)
    )
    latest = F.last(F.struct(F.year("month").alias("year"), "year_to_date")).over(up_to_last_year)
    prior = F.when(latest["year"] == F.year("month") - 1, latest["year_to_date"])
    return year_to_date.withColumn("prior_year_to_date", prior).withColumn(
        "year_to_date_change", F.col("year_to_date") - F.col("prior_year_to_date")
    )


def trial_balance(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly trial balance: one row per company, account and month with lines.

    Each line counts once, in its latest version. The opening balance is the closing balance of
    the account's previous row; lines without a valid date come first. Signs are the ERP's. Lines
    are summed per month before the running sum, so a window holds one row per month.
    """
    needed = journal.select("id", "company_id", "account_id", "date", "debit", "credit", "write_date")
    lines = latest_versions(needed).withColumn("month", F.trunc(parse_date("date"), "month"))
    monthly = lines.groupBy("company_id", "account_id", "month").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    until = Window.partitionBy("company_id", "account_id").orderBy(F.col("month").asc_nulls_first())
    closing = F.sum(F.col("debit") - F.col("credit")).over(until.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = monthly.withColumn("closing", closing)
    rows = rows.withColumn("opening", F.coalesce(F.lag("closing").over(until), F.lit(0.0)))
    named = expand_relation(rows, accounts, "account_id", {"code": "account_code", "name": "account_name"})
    # Adding zero turns a rounded minus zero into zero.
    amounts = [(F.round(c, 2) + F.lit(0.0)).alias(c) for c in ("opening", "debit", "credit", "closing")]
    return named.select("company_id", "account_id", "month", "account_code", "account_name", *amounts)


def debt_running_balance(ledger: DataFrame) -> DataFrame:
    """Actual debt movements by month with their running total.

    The journal is first summed per month (map-side combined); only the
    monthly totals, one row per calendar month, are ordered for the running sum.
    """
    debt = statements(ledger)["cumulative_debt"]
    monthly = (
        select_versions(debt, ACTUALS)
        .where(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.sum("actuals_forecast").alias("month_total"))
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "month_total", F.sum("month_total").over(running).alias("running_total"))


def workbook_plan_lines(sheet_rows: DataFrame, chart: DataFrame) -> DataFrame:
    """Plan workbooks as classified plan rows, with the workbook they come from.

    Labels come from the chart row whose account number equals the line's
    account code as an integer, exactly as for landed plan sheets.
    """
    cells = plan_cells(sheet_rows).withColumn(
        "account_number", F.when(F.col("account_code").rlike(r"^[0-9]+\z"), F.col("account_code").cast("long"))
    )
    labelled = lookup_exact(cells, chart, "account_number", broadcast=checked_chart(chart))
    values = {
        "name": F.coalesce(*[F.when(F.col("version") == v, F.lit(n)) for v, n in PLAN_ENTRY_NAMES.items()]),
        "account_id": F.lit(None).cast("long"),
        "debit": F.lit(None).cast("double"),
        "credit": F.lit(None).cast("double"),
    }
    return labelled.select("workbook", *[values.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def workbook_file_lines(rows: DataFrame, chart: DataFrame, scenarios: dict[str, str]) -> DataFrame:
    """Rows of plan workbooks, read from their files, as classified plan rows with their workbook.

    ``rows`` are those of :func:`ledgerflow.sources.workbook_files.read_sheet_of_files`; ``scenarios``
    gives the version by the name of the file's folder. Labels come from the chart row with the
    line's account number.
    """
    cells = named_plan_cells(rows, scenarios)
    labelled = lookup_exact(cells, chart, "account_number", broadcast=checked_chart(chart))
    values = {
        "name": F.concat(F.lit("00-"), F.col("version")),
        "account_code": F.col("account_number").cast("string"),
        "account_id": F.lit(None).cast("long"),
        "debit": F.lit(None).cast("double"),
        "credit": F.lit(None).cast("double"),
    }
    return labelled.select("workbook", *[values.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def current_classified_actuals(journal: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Classified actuals of the current version of each journal line only."""
    current = latest_versions(journal, "id", "write_date")
    return to_ledger_rows(labelled_lines(current, accounts, chart))


def ledger_with_workbook_plans(actuals: DataFrame, workbook_plans: DataFrame) -> DataFrame:
    """Classified actuals and workbook plan rows that have a chart statement."""
    return stack(actuals.select(*LEDGER_COLUMNS), with_statement(workbook_plans).select(*LEDGER_COLUMNS))
