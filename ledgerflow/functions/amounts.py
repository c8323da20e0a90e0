"""Money functions. Amounts stay ``double``, as they are landed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Doubles at or above this magnitude are whole numbers and round to themselves;
# below it, the decimal text fits DECIMAL(38, 21) without loss.
_WHOLE_FROM = 1e17
_EXACT = T.DecimalType(38, 21)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flip_sign(col: Column | str) -> Column:
    """Negated amount. A zero gives 0.0, never -0.0."""
    return F.lit(0.0) - _col(col)


def round_amount(col: Column | str, scale: int = 2) -> Column:
    """Round to ``scale`` decimals as a person reading the amount would.

    The amount's shortest decimal text is rounded, with exact halves going to
    the even digit: 2.675 gives 2.68 and 2.665 gives 2.66, although neither is
    exactly representable in binary. NULL, NaN and infinities are unchanged.
    """
    col = _col(col)
    exact = F.bround(col.cast("string").cast(_EXACT), scale).cast("double")
    return F.when(F.isnan(col) | (F.abs(col) >= F.lit(_WHOLE_FROM)), col).otherwise(exact)


def nan_to_null(col: Column | str) -> Column:
    """NULL in place of NaN; other values unchanged."""
    return F.nanvl(_col(col), F.lit(None).cast("double"))


def exact_amount(col: Column | str) -> Column:
    """The amount as the decimal number that its shortest text shows, for sums that must come out exactly.

    Takes up to 32 digits before the point and six after it; NaN and infinities become NULL.
    """
    col = _col(col)
    return F.when(~F.isnan(col) & (F.abs(col) < F.lit(float("inf"))), col.cast("string").cast(T.DecimalType(38, 6)))
