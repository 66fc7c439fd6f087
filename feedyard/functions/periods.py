"""Fiscal period labels, month windows and wire timestamps.

A fiscal period is a calendar month spelled ``MM.YYYY`` or ``YYYY-MM``. Labels
are compared as the month they denote (first day, a ``DATE``), never as text:
as text ``12.2025`` would sort after ``01.2026``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedyard.functions.text import WHITESPACE_CLASS, strip_ws

_DOTTED = r"\A(0[1-9]|1[0-2])\.([0-9]{4})\z"
_DASHED = r"\A([0-9]{4})-(0[1-9]|1[0-2])\z"
_WIRE_TS = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_spelling(c: Column | str) -> Column:
    """'dotted', 'dashed' or 'other' for a label, judged after stripping."""
    s = strip_ws(_col(c))
    return (
        F.when(s.rlike(_DOTTED), F.lit("dotted"))
        .when(s.rlike(_DASHED), F.lit("dashed"))
        .otherwise(F.lit("other"))
    )


# Either spelling with outer white space, in one pattern: groups 1-2 dotted (month, year),
# groups 3-4 dashed (year, month). Unmatched groups expand to nothing in "$2$3-$1$4".
_EITHER = rf"^{WHITESPACE_CLASS}*(?:(0[1-9]|1[0-2])\.([0-9]{{4}})|([0-9]{{4}})-(0[1-9]|1[0-2])){WHITESPACE_CLASS}*$"


def period_month(c: Column | str) -> Column:
    """First day of the month a label spells (outer white space ignored), NULL when it spells none.

    One pattern covers both spellings, so a label costs one match and one
    rewrite to ``YYYY-MM`` rather than a strip and a match per spelling.
    """
    col = _col(c)
    year_month = F.regexp_replace(col, _EITHER, "$2$3-$1$4")
    month = F.make_date(
        F.substring(year_month, 1, 4).cast("int"), F.substring(year_month, 6, 2).cast("int"), F.lit(1)
    )
    return F.when(col.rlike(_EITHER), month)


def dotted_label(month: Column | str) -> Column:
    """A month as ``MM.YYYY``."""
    return F.date_format(_col(month), "MM.yyyy")


def dashed_label(month: Column | str) -> Column:
    """A month as ``YYYY-MM``."""
    return F.date_format(_col(month), "yyyy-MM")


def respell_dotted(c: Column | str) -> Column:
    """Rewrite ``a.b`` as ``b-a`` (no validation or padding); NULL unless exactly one dot."""
    col = _col(c)
    parts = F.split(col, r"\.", -1)
    return F.when(F.size(parts) == 2, F.concat_ws("-", parts[1], parts[0]))


def month_start_shift(ts: Column | str, months_back: int) -> Column:
    """Midnight on the first day of the month ``months_back`` before ``ts``'s month."""
    start = F.add_months(F.trunc(_col(ts), "MM"), -months_back)
    return F.make_timestamp_ntz(F.year(start), F.month(start), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def wire_since(column: str, start: dt.datetime | dt.date | str) -> Column:
    """Wire timestamp at or after ``start``; NULL or unreadable text fails.

    Wire text has a fixed width and sorts by time, so the text itself is compared
    too, which lets the scan skip older row groups.
    """
    text = start if isinstance(start, str) else start.isoformat()
    start = dt.datetime.fromisoformat(text).replace(tzinfo=None, microsecond=0)
    late = wire_timestamp(column) >= F.lit(start).cast("timestamp_ntz")
    return (F.col(column) >= F.lit(start.strftime("%Y-%m-%dT%H:%M:%S"))) & F.coalesce(late, F.lit(False))


def wire_timestamp(c: Column | str) -> Column:
    """Read ``YYYY-MM-DDTHH:MM:SS`` as timestamp_ntz; other text or NULL gives NULL."""
    col = _col(c)
    return F.when(
        col.rlike(_WIRE_TS),
        F.try_make_timestamp_ntz(
            F.substring(col, 1, 4).cast("int"),
            F.substring(col, 6, 2).cast("int"),
            F.substring(col, 9, 2).cast("int"),
            F.substring(col, 12, 2).cast("int"),
            F.substring(col, 15, 2).cast("int"),
            F.substring(col, 18, 2).cast("int"),
        ),
    )
