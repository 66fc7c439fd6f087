"""Column expressions shared by every job (all JVM-side built-ins)."""

from feedyard.functions.text import (
    WHITESPACE_CLASS,
    blank_to_null,
    decimal_or_null,
    digits_or_null,
    is_decimal_text,
    or_empty,
    strip_ws,
)
from feedyard.functions.periods import (
    dashed_label,
    dotted_label,
    label_spelling,
    month_start_shift,
    period_month,
    respell_dotted,
    wire_since,
    wire_timestamp,
)

__all__ = [
    "WHITESPACE_CLASS",
    "blank_to_null",
    "dashed_label",
    "decimal_or_null",
    "digits_or_null",
    "dotted_label",
    "is_decimal_text",
    "label_spelling",
    "month_start_shift",
    "or_empty",
    "period_month",
    "respell_dotted",
    "strip_ws",
    "wire_since",
    "wire_timestamp",
]
