"""Dimension lookups: left joins that keep every fact row.

Every lookup side here has a unique key, so a fact row gets at most one match.
A lookup side is broadcast only after its rows and bytes are checked against
limits; beyond them the join shuffles both sides, and keys that hold many
fact rows are spread over several tasks by salting.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import code_prefix
from ledgerflow.functions.labels import first_non_empty, legacy_label_text, replace_literal
from ledgerflow.schemas import LABELS, PREFIX_LENGTHS

# Largest lookup side that is copied to every executor: rows, and bytes of data.
# A session may set other limits with the keys below.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_ROWS_KEY = "ledgerflow.broadcast.maxRows"
MAX_BYTES_KEY = "ledgerflow.broadcast.maxBytes"

# Fact rows per task for a key that is split over several tasks.
DEFAULT_ROWS_PER_TASK = 2_000_000

# At most this many keys are treated as hot; any key with more than
# 1/64 of the fact rows is among them.
DEFAULT_HOT_KEYS = 64


def row_bytes(df: DataFrame):
    """Approximate bytes of a row: text and binary by length, nested values by their
    JSON length, and eight bytes for any other value."""
    parts = []
    for field in df.schema.fields:
        kind = field.dataType.typeName()
        if kind in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0)))
        elif kind in ("array", "map", "struct"):
            parts.append(F.coalesce(F.length(F.to_json(F.col(f"`{field.name}`"))), F.lit(0)))
        else:
            parts.append(F.lit(8))
    return sum(parts[1:], parts[0]) if parts else F.lit(0)


def broadcast_limits(spark) -> tuple[int, int]:
    """The session's broadcast limits: (rows, bytes)."""
    rows = spark.conf.get(MAX_ROWS_KEY, None)
    size = spark.conf.get(MAX_BYTES_KEY, None)
    return (
        DEFAULT_BROADCAST_ROWS if rows is None else int(rows),
        DEFAULT_BROADCAST_BYTES if size is None else int(size),
    )


def fits_broadcast(
    df: DataFrame,
    max_rows: int | None = None,
    max_bytes: int | None = None,
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows holding at most ``max_bytes`` of data.

    Limits default to the session's (:func:`broadcast_limits`). One job of partial
    sums; only they leave the tasks.
    """
    session_rows, session_bytes = broadcast_limits(df.sparkSession)
    max_rows = session_rows if max_rows is None else max_rows
    max_bytes = session_bytes if max_bytes is None else max_bytes
    sized = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(df)).alias("bytes"))
    rows, size = sized.first()
    return rows <= max_rows and (size or 0) <= max_bytes


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    *,
    broadcast: bool | None = None,
    max_broadcast_rows: int | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    hot_keys: int = DEFAULT_HOT_KEYS,
) -> DataFrame:
    """Left join of ``fact`` with ``dim`` on column ``key``, which is unique in ``dim``.

    Returns the fact's columns in order, then the other columns of ``dim``.

    ``broadcast=None`` checks the size of ``dim`` first. A broadcast join
    leaves the fact where it is: no shuffle, and a skewed key costs nothing.
    Otherwise :func:`salted_lookup_join` is used (a plain shuffle join for a
    streaming fact).
    """
    if broadcast is None:
        broadcast = fits_broadcast(dim, max_broadcast_rows)
    columns = [*fact.columns, *[c for c in dim.columns if c != key]]
    if broadcast:
        return fact.join(F.broadcast(dim), key, "left").select(*columns)
    if fact.isStreaming:
        # Hot keys cannot be counted ahead of an unbounded stream; the
        # stream-static join shuffles each micro-batch by key instead.
        return fact.join(dim, key, "left").select(*columns)
    return salted_lookup_join(fact, dim, key, rows_per_task=rows_per_task, hot_keys=hot_keys)


def salted_lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    *,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    hot_keys: int = DEFAULT_HOT_KEYS,
) -> DataFrame:
    """Shuffle left join that splits keys holding many fact rows over several tasks.

    One pass counts fact rows per key (combined map-side). Keys with more than
    ``rows_per_task`` rows, at most ``hot_keys`` of them, are hot: their fact
    rows get a salt from a hash of the whole row, and their single ``dim`` row
    is repeated once per salt value, so each task joins about
    ``rows_per_task`` rows of that key. NULL keys match nothing and are spread
    the same way. The salt is a pure function of the row, so a retried task
    sends every row to the same place.
    """
    counts = (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > rows_per_task)
        .orderBy(F.desc("_rows"))
        .limit(hot_keys)
        .collect()
    )
    columns = fact.columns
    row_hash = F.xxhash64(*[F.col(c) for c in columns])
    null_buckets = 64
    if counts:
        spark = fact.sparkSession
        key_type = dim.schema[key].dataType
        hot = spark.createDataFrame(
            [(r[key], max(2, math.ceil(r["_rows"] / rows_per_task))) for r in counts],
            f"`{key}` {key_type.simpleString()}, _buckets int",
        )
        fact = fact.join(F.broadcast(hot), key, "left")
        dim = dim.join(F.broadcast(hot), key, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1))
        )
        salt = F.when(F.col("_buckets").isNotNull(), F.pmod(row_hash, F.col("_buckets")))
    else:
        dim = dim.withColumn("_salt", F.lit(0).cast("long"))
        salt = F.lit(None)
    fact = fact.withColumn(
        "_salt",
        F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(null_buckets)))
        .otherwise(F.coalesce(salt, F.lit(0)))
        .cast("long"),
    )
    dim = dim.withColumn("_salt", F.col("_salt").cast("long"))
    joined = fact.join(dim.drop("_buckets"), [key, "_salt"], "left")
    return joined.select(*columns, *[c for c in dim.columns if c not in (key, "_salt", "_buckets")])


def lookup_exact(
    df: DataFrame,
    chart: DataFrame,
    key: str,
    *,
    chart_key: str = "account_number",
    labels: tuple[str, ...] = LABELS,
    prefix: str = "",
    broadcast: bool | None = None,
) -> DataFrame:
    """Add the chart labels of the row whose key equals ``df[key]`` exactly.

    No prefix fallback: a key that is not in the chart, or NULL, gets NULL labels.
    Label columns are named ``prefix + label``.
    """
    side = chart.select(
        F.col(chart_key).alias(key), *[F.col(label).alias(prefix + label) for label in labels]
    )
    return lookup_join(df, side, key, broadcast=broadcast)


def prefix_key_columns(code: str, lengths: tuple[int, ...] = PREFIX_LENGTHS) -> list:
    """Columns ``key_<n>``: the integer prefixes of ``code``, NULL where not numeric."""
    return [code_prefix(code, n, on_error="null").alias(f"key_{n}") for n in lengths]


def chart_side(chart: DataFrame, chart_key: str = "account_number", labels: tuple[str, ...] = LABELS) -> DataFrame:
    """The chart columns every lookup ships: the key and the labels.

    All lookups use this same projection, so Spark builds one broadcast of the
    chart and reuses it for every join in a plan.
    """
    return chart.select(chart_key, *labels)


def lookup_chart(
    df: DataFrame,
    side: DataFrame,
    key: str,
    suffix: str,
    *,
    chart_key: str = "account_number",
    labels: tuple[str, ...] = LABELS,
    broadcast: bool = True,
) -> DataFrame:
    """Add ``<label><suffix>`` from the ``side`` row whose key equals ``df[key]``,
    and ``matched<suffix>``, true when such a row exists."""
    alias = f"_chart{suffix}"
    right = side.alias(alias)
    if not broadcast:
        renamed = side.select(
            F.col(chart_key).alias(key),
            F.lit(True).alias(f"matched{suffix}"),
            *[F.col(label).alias(f"{label}{suffix}") for label in labels],
        )
        return salted_lookup_join(df, renamed, key)
    joined = df.join(F.broadcast(right), F.col(key) == F.col(f"{alias}.{chart_key}"), "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.col(f"{alias}.{chart_key}").isNotNull().alias(f"matched{suffix}"),
        *[F.col(f"{alias}.{label}").alias(f"{label}{suffix}") for label in labels],
    )


def lookup_levels(
    df: DataFrame,
    chart: DataFrame,
    *,
    chart_key: str = "account_number",
    labels: tuple[str, ...] = LABELS,
    lengths: tuple[int, ...] = PREFIX_LENGTHS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Look up each ``key_<n>`` column in the chart, adding ``<label>_<n>`` columns.

    Also adds ``matched_<n>``, true when a chart row has that key, whatever its
    labels. Every level joins the same broadcast chart, so the chart is
    shipped once and the joined table is never shuffled.
    """
    if broadcast is None:
        broadcast = fits_broadcast(chart)
    side = chart_side(chart, chart_key, labels)
    out = df
    for n in lengths:
        out = lookup_chart(out, side, f"key_{n}", f"_{n}", chart_key=chart_key, labels=labels, broadcast=broadcast)
    return out


def resolve_labels(
    df: DataFrame,
    *,
    labels: tuple[str, ...] = LABELS,
    lengths: tuple[int, ...] = PREFIX_LENGTHS,
    legacy: bool = False,
) -> list:
    """Columns choosing, for each label separately, the deepest non-empty candidate.

    ``legacy=True`` reproduces the older report text: candidates lose every
    'nan', and 'fici' becomes 'financi' in category and sub_category.
    """
    deepest_first = sorted(lengths, reverse=True)
    out = []
    for label in labels:
        candidates = [F.col(f"{label}_{n}") for n in deepest_first]
        if legacy:
            candidates = [legacy_label_text(c) for c in candidates]
        chosen = first_non_empty(*candidates)
        if legacy and label in ("category", "sub_category"):
            chosen = replace_literal(chosen, "fici", "financi")
        out.append(chosen.alias(label))
    return out


def any_level_matched(lengths: tuple[int, ...] = PREFIX_LENGTHS):
    """True when a chart row matched at some level of :func:`lookup_levels`."""
    return reduce(Column.__or__, [F.coalesce(F.col(f"matched_{n}"), F.lit(False)) for n in lengths])


def expand_relation(
    df: DataFrame,
    related: DataFrame,
    fk: str,
    fields: dict[str, str],
    *,
    related_key: str = "id",
    broadcast: bool | None = None,
) -> DataFrame:
    """Follow ``df[fk]`` to the row of ``related`` with that key, adding ``fields``.

    ``fields`` maps a column of ``related`` to its name in the output. A NULL
    or dangling reference keeps the row with NULL fields.
    """
    side = related.select(
        F.col(related_key).alias(fk), *[F.col(src).alias(dst) for src, dst in fields.items()]
    )
    return lookup_join(df, side, fk, broadcast=broadcast)
