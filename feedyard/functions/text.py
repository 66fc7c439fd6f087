"""Text cleaning and number parsing as built-in column expressions.

Feed values arrive as text. Measures carry junk such as ``n/a``, ``1,234.50``,
``12 USD``, ``5-``, ``NaN``, ``0x1p3`` or ``1d``; Spark's ``try_cast`` accepts
some of those (hex floats, ``d``/``f`` suffixes, ``NaN``), so every parse is
guarded by a strict decimal pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as stripped from labels and codes: ASCII space and
# controls, the C1 next-line, no-break space, the Unicode space separators
# and the information separators 0x1C-0x1F. Written for Java regex.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Optional sign, digits with optional point and fraction (or a bare fraction),
# optional exponent. NaN, Infinity, hex floats and type suffixes do not match.
DECIMAL_BODY = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DECIMAL_RE = rf"^{WHITESPACE_CLASS}*{DECIMAL_BODY}{WHITESPACE_CLASS}*$"
_DECIMAL_BODY_RE = rf"^{WHITESPACE_CLASS}*({DECIMAL_BODY}){WHITESPACE_CLASS}*$"
_STRIP_RE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _STRIP_RE, "")


def or_empty(c: Column | str) -> Column:
    """An absent (NULL) text field reads as ''."""
    return F.coalesce(_col(c), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """An empty text field reads as NULL; other text is kept as sent."""
    col = _col(c)
    return F.when(col != "", col)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (outer white space allowed)."""
    return _col(c).rlike(_DECIMAL_RE)


def decimal_or_null(c: Column | str, absent: str | None = None) -> Column:
    """Parse decimal text as double; anything else is NULL.

    ``absent`` is the text an absent (NULL) field stands for, e.g. ``'0'`` for
    sales measures, so that absent and empty fields can be told apart.
    """
    col = _col(c)
    if absent is not None:
        col = F.coalesce(col, F.lit(absent))
    body = F.regexp_extract(col, _DECIMAL_BODY_RE, 1)
    return F.when(body != "", body.try_cast("double"))


def digits_or_null(c: Column | str) -> Column:
    """Parse a count that is all ASCII digits as bigint; anything else is NULL."""
    col = _col(c)
    return F.when(col.rlike(r"\A[0-9]+\z"), col.try_cast("bigint"))
