"""Sales feed transforms: source-side scope, the loadable batch and net lines.

Everything here is a ``DataFrame -> DataFrame`` step made of built-in column
expressions, so a whole chain compiles into one whole-stage-codegen span with
no shuffle and no Python in the hot path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard import feeds
from feedyard.functions import decimal_or_null, or_empty, period_month, strip_ws, wire_since


def category_kept(excluded: str = feeds.EXCLUDED_CATEGORY) -> Column:
    """Process category distinct from the excluded one; a missing category is kept."""
    return ~F.col(feeds.SALES_CATEGORY).eqNullSafe(F.lit(excluded))


def posted_since(start: dt.datetime | dt.date | str) -> Column:
    """Posting date at or after ``start``; NULL or unreadable dates fail."""
    return wire_since(feeds.SALES_POSTING_DATE, start)


def fiscal_upto(month: dt.date) -> Column:
    """Fiscal label (stripped, either spelling) denoting a month at or before ``month``."""
    return F.coalesce(period_month(feeds.SALES_PERIOD_FIELD) <= F.lit(month), F.lit(False))


def label_in(labels: Iterable[str]) -> Column:
    """Stripped fiscal label is one of ``labels``."""
    return strip_ws(F.col(feeds.SALES_PERIOD_FIELD)).isin(list(labels))


def source_rows(
    invoice_lines: DataFrame,
    posted_from: dt.datetime | str,
    upto: dt.date | None = None,
    excluded: str = feeds.EXCLUDED_CATEGORY,
) -> DataFrame:
    """Rows the sales source returns for a scope: posting bound, category and fiscal upper bound."""
    cond = posted_since(posted_from) & category_kept(excluded)
    if upto is not None:
        cond = cond & fiscal_upto(upto)
    return invoice_lines.where(cond)


def to_sales_target(feed: DataFrame, tag: str = feeds.SALES_DATA_TAG) -> DataFrame:
    """Map sales feed rows to the 19 target columns.

    Absent text is ''; the fiscal label is stored stripped; an absent measure
    is 0 and a non-decimal one NULL; sales and cost flip sign; five text
    columns are cut to their widths (code points); the constant tag is added.
    """
    out = []
    for wire, name in feeds.SALES_FIELD_MAP.items():
        src = F.col(wire)
        if name in feeds.SALES_MEASURES:
            value = decimal_or_null(src, absent="0")
            if name in feeds.SALES_NEGATED:
                value = F.lit(0.0) - value
            out.append(value.cast("double").alias(name))
        elif name == "FiscalMonthYear":
            out.append(strip_ws(or_empty(src)).alias(name))
        elif name in feeds.SALES_CUT_WIDTHS:
            out.append(F.substring(or_empty(src), 1, feeds.SALES_CUT_WIDTHS[name]).alias(name))
        else:
            out.append(or_empty(src).alias(name))
    out.append(F.lit(tag).alias("periodo_data"))
    return feed.select(*out)


def net_lines(invoice_lines: DataFrame, excluded: str = feeds.EXCLUDED_CATEGORY) -> DataFrame:
    """Invoiced lines that count toward net sales, with their month and parsed measures.

    Keeps lines whose category is not excluded and whose stripped fiscal label
    spells a month. ``amount`` and ``cost`` are sign-flipped to revenue
    positive; ``qty`` is as sent. Absent measures count as 0, junk as NULL.
    All original wire columns stay available for grouping.
    """
    month = period_month(feeds.SALES_PERIOD_FIELD)
    return (
        invoice_lines.where(category_kept(excluded) & month.isNotNull())
        .withColumn("month", month)
        .withColumn("amount", F.lit(0.0) - decimal_or_null(feeds.SALES_AMOUNT_FIELD, absent="0"))
        .withColumn("cost", F.lit(0.0) - decimal_or_null(feeds.SALES_COST_FIELD, absent="0"))
        .withColumn("qty", decimal_or_null(feeds.SALES_QTY_FIELD, absent="0"))
    )
