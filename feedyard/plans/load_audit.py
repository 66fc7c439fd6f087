"""Audits of sales reloads and reload requests: what a run fetches, keeps,
deletes and inserts, the period labels it sees, and the scope each recorded
request resolves to.

The counts of one run come from a single aggregation over the feed and one
over the history (``count_if`` per measure), never from a loop of actions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard import feeds
from feedyard.functions import strip_ws
from feedyard.operators.scope import auto_scope, auto_scope_columns, period_set_rows, trailing_bound_columns
from feedyard.operators.sales import source_rows
from feedyard.plans import sql_fragments as q
from feedyard.sources.tables import read_table

AUDIT_AS_OF = dt.datetime(2026, 3, 15)


def load_counts(spark: SparkSession, folder: str, as_of: dt.datetime = AUDIT_AS_OF) -> DataFrame:
    """Rows an automatic run fetches, keeps by period, deletes from the history and loads."""
    post_from, upto, labels = auto_scope(as_of)
    fetched = source_rows(read_table(spark, folder, "invoice_lines"), post_from, upto).select(
        F.lit(1).alias("f"),
        strip_ws(feeds.SALES_PERIOD_FIELD).isin(labels).cast("int").alias("i"),
        F.lit(0).alias("h"),
    )
    history = read_table(spark, folder, "sales_history").select(
        F.lit(0).alias("f"), F.lit(0).alias("i"), F.col("FiscalMonthYear").isin(labels).cast("int").alias("h")
    )
    # One aggregation over both inputs: a single job, no join.
    totals = fetched.unionByName(history).agg(
        F.sum("f").cast("bigint").alias("fetched"),
        F.sum("i").cast("bigint").alias("in_periods"),
        F.sum("h").cast("bigint").alias("_in_target"),
    )
    fetched_n, in_periods = F.coalesce("fetched", F.lit(0)), F.coalesce("in_periods", F.lit(0))
    return totals.select(
        fetched_n.cast("bigint").alias("fetched"),
        in_periods.cast("bigint").alias("in_periods"),
        F.when(in_periods == 0, F.lit(0)).otherwise(F.col("_in_target")).cast("bigint").alias("deleted"),
        in_periods.cast("bigint").alias("loaded"),
    )


_AUTO_R = "('02.2026', '03.2026', '2026-02', '2026-03')"
_FETCHED_SQL = f"""
SELECT * FROM invoice_lines
WHERE {q.wire_ts('CPOSTDATE')} >= TIMESTAMP '2026-02-01 00:00:00'
  AND CDSR_PROC_CATID IS DISTINCT FROM 'CA_2'
  AND {q.month('CFISCALDDATES6F44DC8D81C7C41F')} <= DATE '2026-03-01'
"""

LOAD_COUNTS_SQL = f"""
WITH f AS ({_FETCHED_SQL}),
a AS (SELECT count(*) AS fetched,
             count(*) FILTER (WHERE {q.strip('CFISCALDDATES6F44DC8D81C7C41F')} IN {_AUTO_R}) AS in_periods FROM f),
h AS (SELECT count(*) FILTER (WHERE FiscalMonthYear IN {_AUTO_R}) AS t FROM sales_history)
SELECT fetched, in_periods, CASE WHEN in_periods = 0 THEN 0 ELSE t END AS deleted, in_periods AS loaded FROM a, h
"""


def distinct_periods(spark: SparkSession, folder: str, as_of: dt.datetime = AUDIT_AS_OF, n: int = 5) -> DataFrame:
    """The first ``n`` distinct raw fiscal labels (binary order) an automatic run fetches, for the run log."""
    post_from, upto, _ = auto_scope(as_of)
    fetched = source_rows(read_table(spark, folder, "invoice_lines"), post_from, upto)
    labels = fetched.select(F.col(feeds.SALES_PERIOD_FIELD).alias("label")).where(F.col("label").isNotNull())
    return labels.distinct().orderBy("label").limit(n)


DISTINCT_PERIODS_SQL = f"""
SELECT DISTINCT CFISCALDDATES6F44DC8D81C7C41F AS label FROM ({_FETCHED_SQL})
WHERE CFISCALDDATES6F44DC8D81C7C41F IS NOT NULL ORDER BY 1 LIMIT 5
"""


def reload_diff(spark: SparkSession, folder: str, as_of: dt.datetime = AUDIT_AS_OF) -> DataFrame:
    """Per requested label of an automatic run: history rows deleted and batch rows inserted."""
    post_from, upto, labels = auto_scope(as_of)
    requested = spark.createDataFrame([(lab,) for lab in labels], "label string")
    batch = source_rows(read_table(spark, folder, "invoice_lines"), post_from, upto)
    inserted = (
        batch.select(strip_ws(feeds.SALES_PERIOD_FIELD).alias("label"))
        .where(F.col("label").isin(labels))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("inserted"))
    )
    deleted = (
        read_table(spark, folder, "sales_history")
        .select(F.col("FiscalMonthYear").alias("label"))
        .where(F.col("label").isin(labels))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("deleted"))
    )
    out = requested.join(deleted, "label", "left").join(inserted, "label", "left")
    d = F.coalesce("deleted", F.lit(0)).cast("bigint")
    i = F.coalesce("inserted", F.lit(0)).cast("bigint")
    return out.select("label", d.alias("deleted"), i.alias("inserted"), (i - d).alias("net"))


RELOAD_DIFF_SQL = f"""
WITH r(label) AS (VALUES ('02.2026'), ('03.2026'), ('2026-02'), ('2026-03')),
d AS (SELECT FiscalMonthYear AS label, count(*) AS n FROM sales_history GROUP BY 1),
i AS (SELECT {q.strip('CFISCALDDATES6F44DC8D81C7C41F')} AS label, count(*) AS n FROM ({_FETCHED_SQL}) GROUP BY 1)
SELECT r.label, coalesce(d.n, 0) AS deleted, coalesce(i.n, 0) AS inserted, coalesce(i.n, 0) - coalesce(d.n, 0) AS net
FROM r LEFT JOIN d USING (label) LEFT JOIN i USING (label)
"""


def manual_period_set(spark: SparkSession, folder: str) -> DataFrame:
    """Each manual request's period list as the set of labels it deletes and reloads, in both spellings."""
    runs = read_table(spark, folder, "reload_runs").where(~F.col("auto_mode"))
    return period_set_rows(runs, "run_id", "periods_text")


MANUAL_PERIOD_SET_SQL = f"""
WITH items AS (
  SELECT run_id, {q.strip('item')} AS item
  FROM (SELECT run_id, unnest(string_split(periods_text, ',')) AS item FROM reload_runs WHERE NOT auto_mode)),
k AS (SELECT * FROM items WHERE item IS NOT NULL AND item <> '')
SELECT DISTINCT run_id, label FROM (
  SELECT run_id, item AS label FROM k
  UNION ALL
  SELECT run_id, split_part(item, '.', 2) || '-' || split_part(item, '.', 1) FROM k
  WHERE length(item) - length(replace(item, '.', '')) = 1)
"""


def auto_scope_window(spark: SparkSession, folder: str) -> DataFrame:
    """The automatic reload scope of every automatic request: posting bound, fiscal bound and labels."""
    runs = read_table(spark, folder, "reload_runs").where(F.col("auto_mode"))
    return runs.select("run_id", *auto_scope_columns("as_of"))


AUTO_SCOPE_WINDOW_SQL = """
WITH r AS (SELECT run_id, CAST(date_trunc('month', as_of) AS DATE) AS c FROM reload_runs WHERE auto_mode)
SELECT run_id, CAST(c - INTERVAL 1 MONTH AS TIMESTAMP) AS post_from, strftime(c, '%m.%Y') AS fiscal_upto,
       [strftime(c - INTERVAL 1 MONTH, '%m.%Y'), strftime(c, '%m.%Y'),
        strftime(c - INTERVAL 1 MONTH, '%Y-%m'), strftime(c, '%Y-%m')] AS labels
FROM r
"""


def trailing_month_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing-window starts of the deliveries, logistics and orders feeds for each request's as_of."""
    runs = read_table(spark, folder, "reload_runs")
    return runs.select("run_id", *trailing_bound_columns("as_of"))


TRAILING_MONTH_BOUNDS_SQL = """
WITH r AS (SELECT run_id, CAST(date_trunc('month', as_of) AS DATE) AS c FROM reload_runs)
SELECT run_id, CAST(c - INTERVAL 1 MONTH AS TIMESTAMP) AS from_2, CAST(c - INTERVAL 5 MONTH AS TIMESTAMP) AS from_6,
       CAST(c - INTERVAL 6 MONTH AS TIMESTAMP) AS from_7, strftime(c - INTERVAL 6 MONTH, '%Y-%m') AS orders_fiscal_from
FROM r
"""
