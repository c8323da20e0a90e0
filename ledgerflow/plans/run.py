"""The reporting run: classify, build the ledger and publish six tables.

The chart is checked before anything is written. The accounts and the ledger
are written first, side by side; the four statements are then read back from
the written ledger and written side by side, so the joins run once, later
steps read durable files instead of recomputing lineage, and an executor lost
while writing a statement costs only that statement's tasks.
Every table is replaced, never appended, so a rerun after a stop at any point
publishes the same tables.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.ledger import build_ledger
from ledgerflow.plans.statements import statements
from ledgerflow.schemas import LEDGER_COLUMNS
from ledgerflow.sinks.targets import Target, replace_table
from ledgerflow.sources.exports import read_account_templates
from ledgerflow.staging import written

# Published tables, in publishing order.
PUBLISHED = ("accounts", "ledger", "profit_and_loss", "cash_flow", "cumulative_debt", "balance_sheet")


def publish_reporting(
    spark: SparkSession,
    target: Target,
    *,
    chart: DataFrame,
    journal: DataFrame,
    accounts: DataFrame,
    forecast: DataFrame,
    budget: DataFrame,
    templates: DataFrame,
    as_of: str | dt.date | None = None,
    scale: int | None = None,
) -> dict[str, str]:
    """Publish accounts, ledger and the four statements into ``target``.

    ``templates`` are the landed account-template export rows. ``as_of`` drops
    past forecasts from the ledger; ``scale`` rounds plan amounts. Returns the
    published table names.
    """
    # Building the ledger checks the chart at once: a repeated or NULL key
    # fails here, before the first write below.
    ledger = build_ledger(journal, accounts, forecast, budget, chart, as_of=as_of, scale=scale)
    if not target.reads_in_parallel:
        # A database hands a table back through one connection; the statements come from a staged copy instead.
        ledger = written(ledger, "ledger")
    # Sorting each task's rows by statement (no shuffle) gives every Parquet
    # row group a narrow statement range, so each statement read below skips
    # the row groups of the other statements.
    _write_all(
        target,
        {
            "accounts": read_account_templates(templates),
            "ledger": ledger.sortWithinPartitions("statement", "version"),
        },
    )
    if target.reads_in_parallel:
        ledger = target.read(spark, "ledger").select(*LEDGER_COLUMNS)
    _write_all(target, statements(ledger))
    return {name: name for name in PUBLISHED}


def _write_all(target: Target, tables: dict[str, DataFrame]) -> None:
    """Write independent tables as concurrent Spark jobs; fail if any write fails.

    Each write is its own job, so the cluster runs them side by side instead of
    idling while one job's last tasks finish.
    """
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(replace_table, df, target, name) for name, df in tables.items()]
    for future in futures:
        future.result()


def published_counts(spark: SparkSession, target: Target, names: tuple[str, ...] = PUBLISHED) -> DataFrame:
    """Row count of each published table, read back from ``target``: table_name, row_count."""
    parts = [
        target.read(spark, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
