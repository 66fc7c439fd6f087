"""Load scopes: the automatic two-month reload window, manual period lists and
trailing-month windows of the snapshot feeds.

A run's scope is derived from one explicit ``as_of`` so every window of the
run agrees. Each rule exists twice: as plain Python for the single ``as_of``
of a run (folded into literals the scan can push down), and as column
expressions so a whole table of recorded requests is scoped in one job.
"""

from __future__ import annotations

import datetime as dt
import re
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions import dashed_label, dotted_label, month_start_shift, respell_dotted, strip_ws


def month_start(d: dt.date | dt.datetime, months_back: int = 0) -> dt.datetime:
    """Midnight on the first day of the month ``months_back`` before ``d``'s month."""
    index = d.year * 12 + (d.month - 1) - months_back
    return dt.datetime(index // 12, index % 12 + 1, 1)


def trailing_start(as_of: dt.datetime, months: int) -> dt.datetime:
    """Start of a window of ``months`` calendar months counting ``as_of``'s month (no upper bound)."""
    return month_start(as_of, months - 1)


def auto_scope(as_of: dt.datetime) -> tuple[dt.datetime, dt.date, list[str]]:
    """Automatic sales scope: posting lower bound, fiscal upper month and the four labels."""
    current = month_start(as_of)
    previous = month_start(as_of, 1)
    labels = [
        previous.strftime("%m.%Y"),
        current.strftime("%m.%Y"),
        previous.strftime("%Y-%m"),
        current.strftime("%Y-%m"),
    ]
    return previous, current.date(), labels


def parse_period_list(text: str | None) -> list[str]:
    """Manual period list: split on commas, strip, drop blanks, add ``b-a`` for ``a.b``, dedupe in order."""
    if not text:
        return []
    out: list[str] = []
    for item in text.split(","):
        item = item.strip()
        if not item:
            continue
        candidates = [item]
        parts = item.split(".")
        if len(parts) == 2:
            candidates.append(f"{parts[1]}-{parts[0]}")
        for label in candidates:
            if label not in out:
                out.append(label)
    return out


def warn_periods_before(labels: list[str], start: dt.datetime) -> list[str]:
    """Warn about listed periods whose month ends before the posting start: they are emptied, not refilled."""
    early = []
    for label in labels:
        m = re.fullmatch(r"(0[1-9]|1[0-2])\.([0-9]{4})", label)
        ym = None
        if m:
            ym = (int(m.group(2)), int(m.group(1)))
        else:
            m = re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", label)
            if m:
                ym = (int(m.group(1)), int(m.group(2)))
        if ym and month_start(dt.date(*ym, 1), -1) <= start:
            early.append(label)
    if early:
        warnings.warn(
            f"periods {early} end before the start date {start:%Y-%m-%d}: they are deleted but not reloaded",
            stacklevel=2,
        )
    return early


# ---- the same rules as column expressions, for tables of requests ----


def auto_scope_columns(as_of: Column | str) -> list[Column]:
    """post_from, fiscal_upto and labels for an ``as_of`` column."""
    prev = month_start_shift(as_of, 1)
    cur = month_start_shift(as_of, 0)
    return [
        prev.alias("post_from"),
        dotted_label(cur).alias("fiscal_upto"),
        F.array(dotted_label(prev), dotted_label(cur), dashed_label(prev), dashed_label(cur)).alias("labels"),
    ]


def trailing_bound_columns(as_of: Column | str) -> list[Column]:
    """Window starts of the deliveries (2), logistics (6) and orders (7) feeds."""
    from_7 = month_start_shift(as_of, 6)
    return [
        month_start_shift(as_of, 1).alias("from_2"),
        month_start_shift(as_of, 5).alias("from_6"),
        from_7.alias("from_7"),
        dashed_label(from_7).alias("orders_fiscal_from"),
    ]


def period_set_rows(requests: DataFrame, key: str, text: str) -> DataFrame:
    """One row per request key and label of its comma-separated period list (both spellings)."""
    items = requests.select(F.col(key), F.explode(F.split(F.col(text), ",", -1)).alias("item"))
    stripped = items.select(key, strip_ws("item").alias("item")).where(F.col("item") != "")
    labels = stripped.select(
        key, F.explode(F.array_compact(F.array(F.col("item"), respell_dotted("item")))).alias("label")
    )
    return labels.distinct()
