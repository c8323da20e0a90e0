"""Account-code functions: integer prefixes and the check that a code has them.

An account's place in the chart is given by the integer value of the first
2, 3, 4 and 5 characters of its code. A code shorter than the prefix gives its
own value, and leading zeros are lost ('061000' gives 6, 61, 610, 6100).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A prefix is usable only when every character it takes is an ASCII digit. ($ would let a
# final line feed pass.)
_DIGITS = r"^[0-9]+\z"

# Number of leading characters that must be digits for a code to be classified.
CHECKED_WIDTH = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_prefix(code: Column | str, n: int, on_error: str = "raise") -> Column:
    """Integer value of the first ``n`` characters of ``code``.

    A NULL code gives NULL. When the characters taken are empty or not all
    ASCII digits, ``on_error="raise"`` fails the job and ``on_error="null"``
    gives NULL.
    """
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    code = _col(code)
    head = F.substring(code, 1, n)
    numeric = head.rlike(_DIGITS)
    key = F.when(numeric, head.cast("long"))
    if on_error == "null":
        return key
    return F.when(code.isNull(), F.lit(None).cast("long")).when(numeric, head.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("account code has no numeric prefix: '"), code, F.lit("'")))
    )


def code_error(code: Column | str, width: int = CHECKED_WIDTH) -> Column:
    """Message for a code that cannot be classified, else NULL.

    A code is unusable when it is '' or one of its first ``width`` characters
    is not an ASCII digit. A NULL code is usable: it simply matches nothing.
    """
    code = _col(code)
    return F.when(
        code.isNotNull() & ~F.substring(code, 1, width).rlike(_DIGITS),
        F.concat(F.lit("account code has no numeric prefix: '"), code, F.lit("'")),
    )


def fail_on(message: Column | str) -> Column:
    """Filter condition that is true, or fails the job with ``message`` when it is not NULL."""
    message = _col(message)
    return F.when(message.isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
