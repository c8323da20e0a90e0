"""Date functions for journal dates, plan periods and the as-of date."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO calendar date, optionally followed by one space and a time of day, which is dropped.
ISO_DATE = "yyyy-MM-dd[ HH:mm:ss]"

# The same shape as a regular expression: a date, then optionally a valid time of day.
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# Name of a wide plan's month column: 'm2025_01' is January 2025.
_PERIOD_COLUMN = re.compile(r"^m(\d{4})_(\d{2})$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(col: Column | str, pattern: str = ISO_DATE, on_error: str = "null") -> Column:
    """Parse text as a date.

    The text must match ``pattern`` exactly and name a real calendar day. Other
    text gives NULL with ``on_error="null"`` and fails the job with
    ``on_error="raise"``. NULL gives NULL either way.
    """
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    col = _col(col)
    if pattern == ISO_DATE:
        # Exact shape by pattern match, then Spark's own date cast checks the
        # calendar day (2025-02-30 gives NULL). Same result as the formatter,
        # without a formatter call per row.
        parsed = F.when(col.rlike(_ISO_DATE_TEXT), F.substring(col, 1, 10).try_cast("date"))
    else:
        parsed = F.try_to_date(col, pattern)
    if on_error == "null":
        return parsed
    return F.when(col.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("not a date: '"), col, F.lit("'")))).otherwise(parsed)


def is_period_column(name: str) -> bool:
    """True for a wide plan's month column name such as 'm2025_01'."""
    match = _PERIOD_COLUMN.match(name)
    return bool(match) and 1 <= int(match.group(2)) <= 12


def period_start(name: str) -> dt.date:
    """First day of the month a plan column names: 'm2025_01' gives 2025-01-01."""
    match = _PERIOD_COLUMN.match(name)
    if not match or not 1 <= int(match.group(2)) <= 12:
        raise ValueError(f"not a month column: {name!r}")
    return dt.date(int(match.group(1)), int(match.group(2)), 1)


def as_of_date(value: str | dt.date | None = None) -> Column:
    """The cut-off date: ``value`` when given (ISO text or a date), else today."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_of_text(value: str | dt.date | None = None) -> Column:
    """The cut-off date as 'yyyy-MM-dd' text."""
    return F.date_format(as_of_date(value), "yyyy-MM-dd")
