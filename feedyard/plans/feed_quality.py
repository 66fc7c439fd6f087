"""Feed quality reports: how raw values parse, which rows cannot load, repeats,
name spellings, period labels, widths, source-side selection and paging.

These jobs profile the raw feeds before (or instead of) a load. Each is a
scan plus built-in expressions and at most one aggregation, so they run at the
speed of the scan on any feed size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard import feeds
from feedyard.functions import (
    decimal_or_null,
    is_decimal_text,
    label_spelling,
    period_month,
    strip_ws,
)
from feedyard.operators.sales import source_rows, to_sales_target
from feedyard.plans import sql_fragments as q
from feedyard.session import new_work_dir
from feedyard.sinks.snapshot import over_width_values
from feedyard.sources.tables import read_table

SALES_SOURCE_AS_OF = dt.datetime(2026, 3, 15)


def measure_value_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw measure text of the sales and inventory feeds and how it reads as a number."""
    sales = read_table(spark, folder, "invoice_lines")
    raw = sales.select(
        F.explode(
            F.array(
                F.col(feeds.SALES_AMOUNT_FIELD), F.col(feeds.SALES_COST_FIELD), F.col(feeds.SALES_QTY_FIELD)
            )
        ).alias("raw")
    ).unionByName(read_table(spark, folder, "stock_levels").select(F.col(feeds.INVENTORY_QTY).alias("raw")))
    distinct = raw.distinct()
    value = decimal_or_null("raw", absent="0")
    return distinct.select(
        "raw",
        value.alias("value_or_null"),
        F.coalesce(value, F.lit(0.0)).alias("value_or_zero"),
        (F.lit(0.0) - value).alias("negated"),
    )


MEASURE_VALUE_PARSE_SQL = f"""
WITH r AS (
  SELECT KCZ38704318CAF9C0490E065D AS raw FROM invoice_lines
  UNION SELECT KCZ206B9BDD38BC08F314528E FROM invoice_lines
  UNION SELECT KCZ80E56A9357921903E24583 FROM invoice_lines
  UNION SELECT KCZDF91AEE1AD2B1DE80EEC9B FROM stock_levels)
SELECT raw, {q.decimal("coalesce(raw, '0')")} AS value_or_null,
       coalesce({q.decimal("coalesce(raw, '0')")}, 0.0) AS value_or_zero,
       0.0 - {q.decimal("coalesce(raw, '0')")} AS negated
FROM r
"""


def row_reasons(invoice_lines: DataFrame) -> F.Column:
    """The reasons a sales row cannot load, in a fixed order (empty array when it can)."""

    def bad_measure(c: str):
        return F.col(c).isNotNull() & ~is_decimal_text(c)

    return F.array_compact(
        F.array(
            F.when(bad_measure(feeds.SALES_AMOUNT_FIELD), F.lit("bad_sales")),
            F.when(bad_measure(feeds.SALES_COST_FIELD), F.lit("bad_cost")),
            F.when(bad_measure(feeds.SALES_QTY_FIELD), F.lit("bad_quantity")),
            F.when(period_month(feeds.SALES_PERIOD_FIELD).isNull(), F.lit("bad_period")),
        )
    )


def write_quarantine(invoice_lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write a sales feed to ``target`` as a loadable table and a quarantine, and read both back.

    One pass over the feed writes every row once: loadable ones to ``quarantined=false``, and ones with
    unreadable values, with their reasons, to ``quarantined=true``. Fails if something lies at the target.
    """
    spark = invoice_lines.sparkSession
    flagged = invoice_lines.withColumn("reasons", row_reasons(invoice_lines))
    flagged = flagged.withColumn("quarantined", F.size("reasons") > 0)
    flagged.write.mode("errorifexists").partitionBy("quarantined").parquet(target)
    written = spark.read.schema(flagged.schema).parquet(target)
    loadable = written.where("NOT quarantined").select(invoice_lines.columns)
    return loadable, written.where("quarantined").drop("quarantined")


def invalid_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sales feed rows with unreadable measures or period labels, each with its reasons, from their own table."""
    return write_quarantine(read_table(spark, folder, "invoice_lines"), new_work_dir(spark, "quarantine"))[1]


INVALID_ROWS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN KCZ38704318CAF9C0490E065D IS NOT NULL
         AND NOT regexp_matches(KCZ38704318CAF9C0490E065D, '^{q.WS}*{q.DECIMAL}{q.WS}*$') THEN 'bad_sales' END,
    CASE WHEN KCZ206B9BDD38BC08F314528E IS NOT NULL
         AND NOT regexp_matches(KCZ206B9BDD38BC08F314528E, '^{q.WS}*{q.DECIMAL}{q.WS}*$') THEN 'bad_cost' END,
    CASE WHEN KCZ80E56A9357921903E24583 IS NOT NULL
         AND NOT regexp_matches(KCZ80E56A9357921903E24583, '^{q.WS}*{q.DECIMAL}{q.WS}*$') THEN 'bad_quantity' END,
    CASE WHEN {q.month('CFISCALDDATES6F44DC8D81C7C41F')} IS NULL THEN 'bad_period' END], lambda x: x IS NOT NULL) AS reasons
  FROM invoice_lines)
WHERE len(reasons) > 0
"""


def duplicate_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the sales feed delivered more than once, with how many copies arrived."""
    lines = read_table(spark, folder, "invoice_lines")
    return lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


DUPLICATE_FEED_ROWS_SQL = "SELECT *, count(*) AS copies FROM invoice_lines GROUP BY ALL HAVING count(*) >= 2"


def normalized_name(c) -> F.Column:
    """Name stripped, inner white space runs made one space, lower-cased (accents kept)."""
    from feedyard.functions import WHITESPACE_CLASS

    return F.lower(F.regexp_replace(strip_ws(c), f"{WHITESPACE_CLASS}+", " "))


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customer codes that arrive under several spellings of their name, with each variant's frequency."""
    sales = read_table(spark, folder, "invoice_lines").select(
        F.col("CCUSTOMER").alias("customer"), F.col("TCUSTOMER").alias("raw_name")
    )
    orders = read_table(spark, folder, "order_lines").select(
        F.col("CBP_INT_ID").alias("customer"), F.col("TBP_INT_ID").alias("raw_name")
    )
    pairs = sales.unionByName(orders).where(
        (F.col("customer") != "") & (F.col("raw_name") != "")
    )
    per_name = pairs.groupBy("customer", "raw_name").agg(F.count(F.lit(1)).alias("rows"))
    per_name = per_name.withColumn("normalized", normalized_name("raw_name"))
    per_code = (
        per_name.groupBy("customer")
        .agg(F.count(F.lit(1)).alias("variants"), F.countDistinct("normalized").alias("normalized_names"))
        .where(F.col("variants") >= 2)
    )
    return per_name.join(per_code, "customer").select(
        "customer", "raw_name", "normalized", "rows", "variants", "normalized_names"
    )


CUSTOMER_NAME_VARIANTS_SQL = f"""
WITH pairs AS (
  SELECT CCUSTOMER AS customer, TCUSTOMER AS raw_name FROM invoice_lines
  UNION ALL SELECT CBP_INT_ID, TBP_INT_ID FROM order_lines),
per_name AS (SELECT customer, raw_name, count(*) AS rows FROM pairs
             WHERE customer <> '' AND raw_name <> '' GROUP BY customer, raw_name),
named AS (SELECT *, lower(regexp_replace({q.strip('raw_name')}, '{q.WS}+', ' ', 'g')) AS normalized FROM per_name),
per_code AS (SELECT customer, count(*) AS variants, count(DISTINCT normalized) AS normalized_names
             FROM named GROUP BY customer HAVING count(*) >= 2)
SELECT n.customer, raw_name, normalized, rows, variants, normalized_names
FROM named n JOIN per_code c ON n.customer = c.customer
"""


def period_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw fiscal label of the sales feed and the sales history: spelling, padding and month."""
    feed = read_table(spark, folder, "invoice_lines").select(
        F.lit("invoice_lines").alias("source"), F.col(feeds.SALES_PERIOD_FIELD).alias("label")
    )
    history = read_table(spark, folder, "sales_history").select(
        F.lit("sales_history").alias("source"), F.col("FiscalMonthYear").alias("label")
    )
    counts = feed.unionByName(history).groupBy("source", "label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "source",
        "label",
        "rows",
        label_spelling("label").alias("spelling"),
        F.coalesce(F.col("label") != strip_ws("label"), F.lit(False)).alias("padded"),
        period_month("label").alias("month"),
    )


PERIOD_LABEL_AUDIT_SQL = f"""
WITH labels AS (
  SELECT 'invoice_lines' AS source, CFISCALDDATES6F44DC8D81C7C41F AS label FROM invoice_lines
  UNION ALL SELECT 'sales_history', FiscalMonthYear FROM sales_history),
counts AS (SELECT source, label, count(*) AS rows FROM labels GROUP BY source, label)
SELECT source, label, rows,
       CASE WHEN regexp_matches({q.strip('label')}, '^(0[1-9]|1[0-2])\\.[0-9]{{4}}$') THEN 'dotted'
            WHEN regexp_matches({q.strip('label')}, '^[0-9]{{4}}-(0[1-9]|1[0-2])$') THEN 'dashed'
            ELSE 'other' END AS spelling,
       coalesce(label <> {q.strip('label')}, false) AS padded,
       {q.month('label')} AS month
FROM counts
"""


def sales_source_query(spark: SparkSession, folder: str, as_of: dt.datetime = SALES_SOURCE_AS_OF) -> DataFrame:
    """The sales source's selection for an automatic run: posting bound, category and fiscal upper bound.

    The predicates reach the Parquet scan as pushed filters where they can
    (the category test); the others run in the same codegen stage.
    """
    from feedyard.operators.scope import auto_scope

    post_from, upto, _ = auto_scope(as_of)
    return source_rows(read_table(spark, folder, "invoice_lines"), post_from, upto).select(*feeds.SALES_SELECT)


SALES_SOURCE_QUERY_SQL = f"""
SELECT {', '.join(feeds.SALES_SELECT)} FROM invoice_lines
WHERE {q.wire_ts('CPOSTDATE')} >= TIMESTAMP '2026-02-01 00:00:00'
  AND CDSR_PROC_CATID IS DISTINCT FROM 'CA_2'
  AND {q.month('CFISCALDDATES6F44DC8D81C7C41F')} <= DATE '2026-03-01'
"""


def declared_width_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sales values that would not fit their declared sink widths after the cut columns are cut."""
    mapped = to_sales_target(read_table(spark, folder, "invoice_lines"))
    return over_width_values(mapped, feeds.SALES_DECLARED_WIDTHS)


def _width_rows() -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS value, CAST(length({c}) AS INT) AS length, {w} AS width FROM target"
        for c, w in feeds.SALES_DECLARED_WIDTHS.items()
    )


DECLARED_WIDTH_CHECK_SQL = f"""
WITH target AS ({q.sales_target_rows('TRUE')})
SELECT "column", value, length, width, count(*) AS rows FROM ({_width_rows()})
WHERE length > width GROUP BY "column", value, length, width
"""


def page_slice(spark: SparkSession, folder: str, skip: int = 1000, top: int = 500) -> DataFrame:
    """One deterministic page of the sales feed: ``top`` rows after ``skip`` in the order of all columns.

    A global sort range-partitions the feed (sampled bounds, no single-task
    sort); ``offset`` then counts rows across partitions in order.
    """
    lines = read_table(spark, folder, "invoice_lines")
    order = [F.col(c).asc_nulls_first() for c in lines.columns]
    return lines.orderBy(*order).offset(skip).limit(top)


PAGE_SLICE_SQL = (
    "SELECT * FROM invoice_lines ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in feeds.SALES_FEED_COLUMNS)
    + " LIMIT 500 OFFSET 1000"
)
