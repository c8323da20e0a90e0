"""Column functions: native Spark expressions, evaluated inside generated code."""

from ledgerflow.functions.amounts import flip_sign, nan_to_null, round_amount
from ledgerflow.functions.codes import code_error, code_prefix, fail_on
from ledgerflow.functions.dates import (
    ISO_DATE,
    as_of_date,
    as_of_text,
    is_period_column,
    parse_date,
    period_start,
)
from ledgerflow.functions.labels import first_non_empty, legacy_label_text, replace_literal

__all__ = [
    "ISO_DATE",
    "as_of_date",
    "as_of_text",
    "code_error",
    "code_prefix",
    "fail_on",
    "first_non_empty",
    "flip_sign",
    "is_period_column",
    "legacy_label_text",
    "nan_to_null",
    "parse_date",
    "period_start",
    "replace_literal",
    "round_amount",
]
