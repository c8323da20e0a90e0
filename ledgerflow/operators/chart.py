"""Chart validation: every account number must be present and unique.

A repeated key would multiply every fact row that matches it, so a chart with
one is rejected rather than used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codes import fail_on
from ledgerflow.operators.lookup import broadcast_limits, row_bytes


def chart_problems(chart: DataFrame, key: str = "account_number") -> DataFrame:
    """Account numbers that are NULL or used by more than one row, with their row count.

    NULL keys form one group. Exact copies count as separate rows. An empty
    result means the chart is valid.
    """
    return (
        chart.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col(key).isNull() | (F.col("row_count") > 1))
    )


def validated_chart(chart: DataFrame, key: str = "account_number") -> DataFrame:
    """The chart, failing the job when it is used if a key repeats or is NULL.

    A lazy alternative to :func:`checked_chart`: the check runs inside the
    plan that reads the chart (a window over the key), so a job built on the
    result fails instead of multiplying rows, without an action up front.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    problem = F.when(F.col(key).isNull(), F.lit("chart has a NULL account number")).when(
        n > 1, F.concat(F.lit("chart account number repeats: "), F.col(key).cast("string"))
    )
    return chart.withColumn("_problem", problem).where(fail_on("_problem")).drop("_problem")


def require_valid_chart(chart: DataFrame, key: str = "account_number", shown: int = 20) -> None:
    """Fail now, before anything is written, if the chart has problem keys."""
    rows = chart_problems(chart, key).limit(shown).collect()
    if rows:
        listed = ", ".join(f"{r[key]} ({r['row_count']} rows)" for r in rows)
        raise ValueError(f"invalid chart: an account number repeats or is NULL: {listed}")


def checked_chart(
    chart: DataFrame,
    key: str = "account_number",
    *,
    max_rows: int | None = None,
    max_bytes: int | None = None,
) -> bool:
    """Check the chart once and say whether it can be broadcast.

    One job counts the rows, the distinct and NULL keys and the bytes of the
    chart. A repeated or NULL key fails at once, before any job uses the
    chart, with the offending keys listed. Returns True when the chart fits
    the broadcast limits of :func:`ledgerflow.operators.lookup.fits_broadcast`.
    """
    return checked_inputs(chart, key=key, max_rows=max_rows, max_bytes=max_bytes)[0]


def checked_inputs(
    chart: DataFrame,
    *lookups: DataFrame,
    key: str = "account_number",
    max_rows: int | None = None,
    max_bytes: int | None = None,
) -> tuple[bool, ...]:
    """Check the chart and size it and every other lookup side, in one Spark job.

    Returns one broadcast decision per input, the chart's first. The chart is
    profiled whole (rows, distinct and NULL keys, bytes) and fails at once on
    a repeated or NULL key; each other input reads at most ``max_rows + 1``
    rows, as in :func:`ledgerflow.operators.lookup.fits_broadcast`.
    """
    session_rows, session_bytes = broadcast_limits(chart.sparkSession)
    max_rows = session_rows if max_rows is None else max_rows
    max_bytes = session_bytes if max_bytes is None else max_bytes
    parts = [
        chart.agg(
            F.lit(0).alias("input"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col(key)).alias("keys"),
            F.count(F.col(key)).alias("filled"),
            F.sum(row_bytes(chart)).alias("bytes"),
        )
    ]
    for i, df in enumerate(lookups, start=1):
        rows = F.count(F.lit(1))
        parts.append(
            df.agg(
                F.lit(i).alias("input"), rows.alias("rows"), rows.alias("keys"), rows.alias("filled"),
                F.sum(row_bytes(df)).alias("bytes"),
            )
        )
    profiles = {r["input"]: r for r in reduce(lambda a, b: a.unionByName(b), parts).collect()}
    head = profiles[0]
    if head["keys"] != head["rows"] or head["filled"] != head["rows"]:
        require_valid_chart(chart, key)
    return tuple(
        profiles[i]["rows"] <= max_rows and (profiles[i]["bytes"] or 0) <= max_bytes for i in range(len(lookups) + 1)
    )
