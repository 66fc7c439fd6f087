"""What reloads changed in the sales history, how it compares with the feed, and how fresh the feeds are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard import feeds
from feedyard.functions import or_empty, period_month, strip_ws, wire_timestamp
from feedyard.operators.sales import category_kept, net_lines
from feedyard.plans import sql_fragments as q
from feedyard.plans.sales_loads import AUTO_AS_OF, SALES_AUTO_REFRESH_SQL, history_copy, run_sales_auto
from feedyard.sinks.history import history_changes, latest_number
from feedyard.sources.tables import read_table

NEXT_AS_OF = dt.datetime(2026, 4, 15)


def refresh_change_feed(
    spark: SparkSession, folder: str, first: dt.datetime = AUTO_AS_OF, second: dt.datetime = NEXT_AS_OF
) -> DataFrame:
    """Rows that the second of two automatic refreshes really adds to the history or removes from it."""
    lines = read_table(spark, folder, "invoice_lines")
    target = history_copy(spark, folder)
    run_sales_auto(spark, lines, target, first)
    seen = latest_number(spark, target)
    run_sales_auto(spark, lines, target, second)
    return history_changes(spark, target, seen)


_NEXT_LABELS = ["03.2026", "04.2026", "2026-03", "2026-04"]
_NEXT_SCOPE = f"{q.posted_since('2026-03-01 00:00:00')} AND {q.KEPT_CATEGORY} AND {q.in_labels(_NEXT_LABELS)}"
REFRESH_CHANGE_FEED_SQL = f"""
WITH before AS ({SALES_AUTO_REFRESH_SQL}),
after AS ({q.period_reload(_NEXT_LABELS, _NEXT_SCOPE, "before")})
SELECT 'insert' AS change, * FROM (FROM after EXCEPT ALL FROM before)
UNION ALL SELECT 'delete', * FROM (FROM before EXCEPT ALL FROM after)
"""


def history_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and net sales per fiscal month and customer in the feed and in the history, side by side."""

    def side(rows: DataFrame, customer: str, amount: str, in_feed: int) -> DataFrame:
        return rows.select(
            "month", or_empty(strip_ws(customer)).alias("customer"), F.col(amount).alias("amount"), F.lit(in_feed).alias("feed")
        )

    history = read_table(spark, folder, "sales_history").withColumn("month", period_month("FiscalMonthYear"))
    both = side(net_lines(read_table(spark, folder, "invoice_lines")), "CCUSTOMER", "amount", 1).unionByName(
        side(history.where("month IS NOT NULL"), "Customer", "VENTAS_US", 0)
    )
    of_feed = F.col("feed") == 1
    return both.groupBy("month", "customer").agg(
        F.count_if(of_feed).alias("feed_lines"),
        F.count_if(~of_feed).alias("history_lines"),
        F.coalesce(F.sum(F.when(of_feed, F.col("amount"))), F.lit(0.0)).alias("feed_sales"),
        F.coalesce(F.sum(F.when(~of_feed, F.col("amount"))), F.lit(0.0)).alias("history_sales"),
    )


HISTORY_FEED_RECONCILIATION_SQL = f"""
WITH f AS (SELECT month, coalesce({q.strip('CCUSTOMER')}, '') AS customer, count(*) AS n, coalesce(sum(amount), 0) AS s
           FROM ({q.NET_LINES}) GROUP BY 1, 2),
h AS (SELECT {q.month('FiscalMonthYear')} AS month, coalesce({q.strip('Customer')}, '') AS customer, count(*) AS n,
             coalesce(sum(VENTAS_US), 0) AS s FROM sales_history WHERE {q.month('FiscalMonthYear')} IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(f.month, h.month), coalesce(f.customer, h.customer), coalesce(f.n, 0), coalesce(h.n, 0),
       CAST(coalesce(f.s, 0) AS DOUBLE), CAST(coalesce(h.s, 0) AS DOUBLE)
FROM f FULL JOIN h ON f.month = h.month AND f.customer = h.customer
"""


def feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every different date (``at``) that the dated feeds hold, by feed."""
    logistics = F.col(feeds.LOGISTICS_BUSINESS_TYPE) == feeds.LOGISTICS_TYPE_CODE
    sources = [
        ("sales", "invoice_lines", feeds.SALES_POSTING_DATE, category_kept()),
        ("sales_orders", "order_lines", feeds.ORDERS_CREATED, F.lit(True)),
        ("logistics_3pl", "logistics_releases", feeds.LOGISTICS_RELEASE_DATE, logistics),
        ("deliveries", "goods_deliveries", feeds.DELIVERIES_INVOICE_DATE, F.lit(True)),
    ]
    dates = [
        read_table(spark, folder, table).where(kept).select(F.lit(feed).alias("feed"), F.col(date).alias("text")).distinct()
        for feed, table, date, kept in sources
    ]
    found = dates[0].unionByName(dates[1]).unionByName(dates[2]).unionByName(dates[3])
    return found.select("feed", wire_timestamp("text").alias("at")).where("at IS NOT NULL")


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """For each reload run and dated feed, the newest date up to the run and how many days it lies behind.

    Each feed is read once for all runs and reduced to its different dates. Runs and dates are then put in one
    order of time, where the newest date before a run is a running maximum.
    """
    dates = feed_dates(spark, folder)
    names = F.array(*map(F.lit, ("sales", "sales_orders", "logistics_3pl", "deliveries")))
    runs = read_table(spark, folder, "reload_runs").select(
        F.explode(names).alias("feed"), F.col("as_of").cast("timestamp_ntz").alias("at"), "run_id"
    )
    # The frame ends with rows of the same time, so a date equal to the run's counts.
    upto = Window.partitionBy("feed").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    date = F.when(F.col("run_id").isNull(), F.col("at"))
    placed = runs.unionByName(dates, allowMissingColumns=True).withColumn("newest", F.max(date).over(upto))
    behind = F.datediff(F.to_date("at"), F.to_date("newest")).alias("days_behind")
    return placed.where("run_id IS NOT NULL").select("run_id", "feed", F.col("at").alias("as_of"), "newest", behind)


FEED_FRESHNESS_SQL = f"""
WITH d AS (
  SELECT 'sales' AS feed, {q.wire_ts('CPOSTDATE')} AS t FROM invoice_lines WHERE {q.KEPT_CATEGORY}
  UNION SELECT 'sales_orders', {q.wire_ts('CDOC_CREATED_DT')} FROM order_lines
  UNION SELECT 'logistics_3pl', {q.wire_ts(feeds.LOGISTICS_RELEASE_DATE)} FROM logistics_releases
        WHERE {feeds.LOGISTICS_BUSINESS_TYPE} = '114'
  UNION SELECT 'deliveries', {q.wire_ts('CDOC_INV_DATE')} FROM goods_deliveries),
f(feed) AS (VALUES ('sales'), ('sales_orders'), ('logistics_3pl'), ('deliveries')),
n AS (SELECT run_id, f.feed, any_value(as_of) AS as_of, max(t) AS newest
      FROM reload_runs CROSS JOIN f LEFT JOIN d ON d.feed = f.feed AND d.t <= as_of GROUP BY 1, 2)
SELECT run_id, feed, as_of, newest, CAST(date_diff('day', CAST(newest AS DATE), CAST(as_of AS DATE)) AS INT) FROM n
"""
