"""Column housekeeping: scenario tags, renames, drops, name normalisation and casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import MISSING_CELLS, PLAN_ENTRY_NAMES

# Decimal number text: optional sign, digits with an optional fraction, or a bare fraction.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def tag_scenario(df: DataFrame, version: str, name: str | None = None) -> DataFrame:
    """Add a constant ``version`` and, for plans, the entry ``name`` of that scenario."""
    if name is None:
        name = PLAN_ENTRY_NAMES.get(version)
    tags = {"version": F.lit(version)}
    if name is not None:
        tags["name"] = F.lit(name)
    return df.withColumns(tags)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by ``mapping``; names that are absent are ignored, order is kept."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove the named columns, matched exactly (case-sensitive); absent names are ignored."""
    keep = [c for c in df.columns if c not in names]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def normalized_name(name: Column | str) -> Column:
    """A header name lower-cased; nothing else changes."""
    return F.lower(F.col(name) if isinstance(name, str) else name)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name, failing if two names become equal."""
    lowered = [c.lower() for c in df.columns]
    clashes = sorted({n for n in lowered if lowered.count(n) > 1})
    if clashes:
        raise ValueError(f"column names collide when lower-cased: {clashes}")
    return df.toDF(*lowered)


def missing_cell(cell: Column) -> Column:
    """True for a workbook cell that holds no value (NULL, '' or an error token)."""
    return cell.isNull() | cell.isin(*MISSING_CELLS)


def cell_as_number(cell: Column, context: Column | None = None) -> Column:
    """A workbook cell as a double: missing cells give NULL, other text must be a number.

    Text that is not a plain decimal number fails the job; ``context`` is added
    to the error message.
    """
    message = F.concat(F.lit("cell is not a number: '"), cell, F.lit("'"))
    if context is not None:
        message = F.concat(message, F.lit(" at "), context)
    return (
        F.when(missing_cell(cell), F.lit(None).cast("double"))
        .when(cell.rlike(NUMBER_TEXT), cell.cast("double"))
        .otherwise(F.raise_error(message))
    )
