"""Label functions: choosing among candidate labels and literal replacement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_non_empty(*cols: Column | str) -> Column:
    """First value in priority order that is neither NULL nor '', else ''.

    Nothing is trimmed, so a single space is a value and wins.
    """
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols], F.lit(""))


def replace_literal(col: Column | str, old: str, new: str) -> Column:
    """Replace every non-overlapping occurrence of ``old``, left to right.

    The match is case-sensitive and NULL stays NULL.
    """
    if not old:
        raise ValueError("the text to replace must not be empty")
    return F.replace(_col(col), F.lit(old), F.lit(new))


def legacy_label_text(col: Column | str) -> Column:
    """A candidate label as the older reports rendered it.

    Missing values were rendered as the text 'nan' and then every 'nan' was
    deleted, which also removes those letters from real words
    ('Maintenance' becomes 'Maintece').
    """
    return F.replace(F.coalesce(_col(col), F.lit("nan")), F.lit("nan"), F.lit(""))
