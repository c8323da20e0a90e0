"""The ledger: classified actuals, forecast and budget rows in one table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ledgerflow.functions.amounts import round_amount
from ledgerflow.operators.filters import cut_forecast, with_statement
from ledgerflow.operators.chart import checked_chart, checked_inputs
from ledgerflow.operators.union import stack
from ledgerflow.plans.actuals import classify_actuals
from ledgerflow.plans.plan_lines import prepare_plan
from ledgerflow.schemas import BUDGET, FORECAST, LEDGER_COLUMNS


def plan_rows(
    forecast: DataFrame,
    budget: DataFrame,
    chart: DataFrame,
    *,
    scale: int | None = None,
    keep_match: bool = False,
    broadcast_chart: bool | None = None,
) -> DataFrame:
    """Forecast and budget sheets as ledger rows, before the statement filter."""
    if broadcast_chart is None:
        broadcast_chart = checked_chart(chart)
    options = {"scale": scale, "keep_match": keep_match, "broadcast_chart": broadcast_chart}
    return stack(
        prepare_plan(forecast, chart, FORECAST, **options),
        prepare_plan(budget, chart, BUDGET, **options),
    )


def combine_ledger(
    actuals: DataFrame,
    plans: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    scale: int | None = None,
) -> DataFrame:
    """Stack classified actuals and plan rows, keeping rows that have a statement.

    Every actual has one ('' when unclassified); plan rows without a chart
    statement are dropped. Nothing is merged or summed. ``as_of`` drops
    Forecast rows dated before it; ``scale`` rounds plan amounts.
    """
    plans = with_statement(plans)
    if scale is not None:
        plans = plans.withColumn("balance", round_amount("balance", scale))
    ledger = stack(actuals.select(*LEDGER_COLUMNS), plans.select(*LEDGER_COLUMNS))
    if as_of is not None:
        ledger = cut_forecast(ledger, as_of)
    return ledger


def build_ledger(
    journal: DataFrame,
    accounts: DataFrame,
    forecast: DataFrame,
    budget: DataFrame,
    chart: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    scale: int | None = None,
) -> DataFrame:
    """The ledger from the landed inputs: journal lines, ERP accounts, both plan
    sheets and the chart. See :func:`combine_ledger` for the options."""
    broadcast_chart, broadcast_accounts = checked_inputs(chart, accounts)
    return combine_ledger(
        classify_actuals(journal, accounts, chart, broadcast=broadcast_accounts, broadcast_chart=broadcast_chart),
        plan_rows(forecast, budget, chart, broadcast_chart=broadcast_chart),
        as_of=as_of,
        scale=scale,
    )
