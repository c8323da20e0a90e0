"""Classification of journal lines against the chart of accounts.

A line's labels depend only on its account's code, so the chart lookups run
once per account, not once per line: the accounts table is joined four times
with the broadcast chart (one join per prefix length), each label is resolved
to its deepest non-empty candidate, and the journal is then joined once with
the labelled accounts. The journal never shuffles when the accounts fit the
broadcast limit; when they do not, hot accounts are salted (see
:func:`ledgerflow.operators.lookup.salted_lookup_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import flip_sign
from ledgerflow.functions.codes import code_error, fail_on
from ledgerflow.functions.dates import parse_date
from ledgerflow.operators.chart import checked_chart, checked_inputs
from ledgerflow.operators.lookup import (
    any_level_matched,
    fits_broadcast,
    lookup_join,
    lookup_levels,
    prefix_key_columns,
    resolve_labels,
)
from ledgerflow.schemas import ACTUALS, LABELS, LEDGER_COLUMNS, PREFIX_LENGTHS


def account_prefixes(accounts: DataFrame, lengths: tuple[int, ...] = PREFIX_LENGTHS) -> DataFrame:
    """Accounts with their integer code prefixes ``key_<n>``, NULL where not numeric."""
    return accounts.select("id", "code", *prefix_key_columns("code", lengths))


def classify_accounts(
    accounts: DataFrame,
    chart: DataFrame,
    *,
    lengths: tuple[int, ...] = PREFIX_LENGTHS,
    legacy: bool = False,
    keep_candidates: bool = False,
    broadcast_chart: bool | None = None,
) -> DataFrame:
    """Labels of every account, keyed by ``account_id``.

    Columns: account_id, account_name, account_code, code_error (why the code
    cannot be classified, else NULL), chart_match (a chart row matched at some
    level), and the four resolved labels. ``keep_candidates`` also keeps the
    per-level ``key_<n>`` and ``<label>_<n>`` columns. ``broadcast_chart`` is
    the result of :func:`ledgerflow.operators.chart.checked_chart`; when None
    the chart is checked here, and a repeated or NULL key fails at once.
    """
    keyed = accounts.select(
        F.col("id").alias("account_id"),
        F.col("name").alias("account_name"),
        F.col("code").alias("account_code"),
        code_error("code").alias("code_error"),
        *prefix_key_columns("code", lengths),
    )
    if broadcast_chart is None:
        broadcast_chart = checked_chart(chart)
    candidates = lookup_levels(keyed, chart, lengths=lengths, broadcast=broadcast_chart)
    extra = []
    if keep_candidates:
        extra = [f"key_{n}" for n in lengths] + [f"{label}_{n}" for n in lengths for label in LABELS]
    return candidates.select(
        "account_id",
        "account_name",
        "account_code",
        "code_error",
        any_level_matched(lengths).alias("chart_match"),
        *resolve_labels(candidates, lengths=lengths, legacy=legacy),
        *extra,
    )


def labelled_lines(
    journal: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    *,
    legacy: bool = False,
    broadcast: bool | None = None,
    broadcast_chart: bool | None = None,
) -> DataFrame:
    """Journal lines with their account's name, code and labels.

    Keeps every journal column and adds account_name, account_code,
    chart_match and the four labels ('' when the account is unknown or its code
    matches nothing). Fails the job if a line uses an account whose code has no
    numeric prefix, or if a chart key repeats. ``broadcast`` and
    ``broadcast_chart`` say whether the accounts and the chart are shipped to
    every executor; when both are None, one job checks the chart and sizes
    both (see :func:`ledgerflow.operators.chart.checked_inputs`).
    """
    if broadcast_chart is None and broadcast is None:
        broadcast_chart, broadcast = checked_inputs(chart, accounts)
    if broadcast is None:
        broadcast = fits_broadcast(accounts)
    if broadcast_chart is None:
        broadcast_chart = checked_chart(chart)
    labels = classify_accounts(accounts, chart, legacy=legacy, broadcast_chart=broadcast_chart)
    joined = lookup_join(journal, labels, "account_id", broadcast=broadcast).where(fail_on(_used_code_error()))
    return joined.select(
        *journal.columns,
        "account_name",
        "account_code",
        F.coalesce(F.col("chart_match"), F.lit(False)).alias("chart_match"),
        # A filter on the statement must not drop a line with an unusable code before the check above.
        F.when(_used_code_error().isNotNull(), F.raise_error(_used_code_error()))
        .otherwise(F.coalesce(F.col("statement"), F.lit("")))
        .alias("statement"),
        *[F.coalesce(F.col(label), F.lit("")).alias(label) for label in LABELS if label != "statement"],
    )


def _used_code_error():
    """Error message for a journal line whose account code cannot be classified.

    The message names the line as well as the code. Referring to both sides
    of the join keeps the check above it: a statement filter later turns the
    outer join into an inner one, and a check on account columns alone would
    then be pushed into the accounts and fail on accounts no line uses.
    """
    line = F.coalesce(F.col("id").cast("string"), F.lit("?"))
    return F.when(
        F.col("code_error").isNotNull(),
        F.concat(F.col("code_error"), F.lit(" (used by journal line "), line, F.lit(")")),
    )


def classify_actuals(
    journal: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    *,
    broadcast: bool | None = None,
    broadcast_chart: bool | None = None,
) -> DataFrame:
    """Journal lines as ledger rows of version 'Actuals'.

    One row per journal row, repeats and revisions kept. The balance is
    negated so that revenue is positive, the date text is parsed (bad dates
    become NULL and the row stays), and the id becomes text so that it stacks
    with plan ids.
    """
    lines = labelled_lines(journal, accounts, chart, broadcast=broadcast, broadcast_chart=broadcast_chart)
    return to_ledger_rows(lines)


def to_ledger_rows(lines: DataFrame, *others: str) -> DataFrame:
    """Ledger columns of labelled journal lines, then the journal columns named in ``others``."""
    values = {
        "id": F.col("id").cast("string"),
        "date": parse_date("date"),
        "balance": flip_sign("balance"),
        "version": F.lit(ACTUALS),
    }
    return lines.select(*[values.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS], *others)


def legacy_labelled_actuals(journal: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Classified lines with the label text of the older reports.

    Candidates lose every 'nan' (missing ones render as 'nan' first), and
    'fici' becomes 'financi' in category and sub_category. Columns: id (text),
    the four labels and the negated balance.
    """
    lines = labelled_lines(journal, accounts, chart, legacy=True)
    return lines.select(
        F.col("id").cast("string").alias("id"), *LABELS, flip_sign("balance").alias("balance")
    )


def prefix_candidates(journal: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """One row per journal line and prefix length, with the chart row at that key.

    Columns: id, account_code, level, chart_key (NULL for a NULL code) and the
    four labels of the chart row whose key is chart_key, unchanged (NULL when
    there is none). Fails the job like :func:`classify_actuals`. Candidates are
    looked up once per account and spread over its lines last.
    """
    broadcast_chart, broadcast = checked_inputs(chart, accounts)
    level = lambda n, key, label: F.struct(F.lit(n).alias("level"), key.alias("chart_key"), *[label(name).alias(name) for name in LABELS])
    none = F.array(*[level(n, F.lit(None).cast("long"), lambda _: F.lit(None).cast("string")) for n in PREFIX_LENGTHS])
    found = F.array(*[level(n, F.col(f"key_{n}"), lambda name, n=n: F.col(f"{name}_{n}")) for n in PREFIX_LENGTHS])
    candidates = classify_accounts(accounts, chart, keep_candidates=True, broadcast_chart=broadcast_chart)
    candidates = candidates.select("account_id", "account_code", "code_error", found.alias("levels"))
    lines = lookup_join(journal.select("id", "account_id"), candidates, "account_id", broadcast=broadcast).where(fail_on(_used_code_error()))
    return lines.select("id", "account_code", F.inline(F.coalesce("levels", none)))
