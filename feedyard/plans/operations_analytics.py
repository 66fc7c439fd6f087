"""Delivery, logistics, order and stock reports over the operational feeds.

Every job is a scan of one or two feeds, built-in column expressions and
``groupBy`` aggregations (partial aggregation happens before the shuffle, so a
hot carrier, brand or product never gathers its raw rows in one task). Joins
are between aggregates keyed on product, so both sides are already reduced to
one row per key before they meet; AQE picks a broadcast when one side is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard import feeds
from feedyard.functions import decimal_or_null, digits_or_null, or_empty, period_month, strip_ws, wire_timestamp
from feedyard.operators.sales import net_lines
from feedyard.plans import sql_fragments as q
from feedyard.sources.tables import read_table

CARRIER = "CID_TRANSPORTADORA_01"
COMPLIANCE = "CID_CUMPLIMIENTO_01"


def _nonempty(c):
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def _month_of(ts_col) -> F.Column:
    return F.trunc(F.to_date(ts_col), "MM")


# ---- deliveries ----


def delivery_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """On-time and late deliveries per carrier and month of invoice, with the on-time rate."""
    d = read_table(spark, folder, "goods_deliveries")
    inv = wire_timestamp("CDOC_INV_DATE")
    rows = d.where(inv.isNotNull()).select(
        or_empty(CARRIER).alias("carrier"), _month_of(inv).alias("month"), F.col(COMPLIANCE).alias("c")
    )
    agg = rows.groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("c") == "On time", 1)).alias("on_time"),
        F.count(F.when(F.col("c") == "Late", 1)).alias("late"),
    )
    decided = F.col("on_time") + F.col("late")
    return agg.select(
        "carrier",
        "month",
        "deliveries",
        "on_time",
        "late",
        (F.col("deliveries") - decided).alias("other"),
        F.when(decided != 0, F.col("on_time") / decided).alias("on_time_rate"),
    )


DELIVERY_ON_TIME_RATE_SQL = f"""
SELECT coalesce(CID_TRANSPORTADORA_01, '') AS carrier, CAST(date_trunc('month', {q.wire_ts('CDOC_INV_DATE')}) AS DATE) AS month,
       count(*) AS deliveries,
       count(*) FILTER (WHERE CID_CUMPLIMIENTO_01 = 'On time') AS on_time,
       count(*) FILTER (WHERE CID_CUMPLIMIENTO_01 = 'Late') AS late,
       count(*) FILTER (WHERE CID_CUMPLIMIENTO_01 IS DISTINCT FROM 'On time' AND CID_CUMPLIMIENTO_01 IS DISTINCT FROM 'Late') AS other,
       CASE WHEN count(*) FILTER (WHERE CID_CUMPLIMIENTO_01 IN ('On time', 'Late')) > 0
            THEN count(*) FILTER (WHERE CID_CUMPLIMIENTO_01 = 'On time')
                 / count(*) FILTER (WHERE CID_CUMPLIMIENTO_01 IN ('On time', 'Late')) END AS on_time_rate
FROM goods_deliveries WHERE {q.wire_ts('CDOC_INV_DATE')} IS NOT NULL GROUP BY 1, 2
"""


def delivery_lead_time_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of guide-to-delivery days per carrier.

    ``percentile_approx`` keeps a bounded-size sketch per carrier and merges
    partial sketches across partitions, so a carrier with a third of all
    deliveries costs the same memory as a small one.
    """
    d = read_table(spark, folder, "goods_deliveries")
    lead = F.datediff(F.to_date(wire_timestamp("CID_FECHA_ENTREGA_01")), F.to_date(wire_timestamp("CID_FGUIA_01")))
    rows = d.select(or_empty(CARRIER).alias("carrier"), lead.alias("lead")).where(F.col("lead").isNotNull())
    agg = rows.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("lead", [0.5, 0.9, 0.99], accuracy).alias("p")
    )
    return agg.select(
        "carrier", "n", *[F.col("p")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def promised_lead_time_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and promised number of days, how long deliveries take from guide to delivery."""
    d = read_table(spark, folder, "goods_deliveries")
    days = F.datediff(F.to_date(wire_timestamp("CID_FECHA_ENTREGA_01")), F.to_date(wire_timestamp("CID_FGUIA_01")))
    promised = digits_or_null("CID_DIAS_ENTREGA_01").cast("int")
    rows = d.select(or_empty(CARRIER).alias("carrier"), promised.alias("promised_days"), days.alias("days"))
    agg = rows.where("promised_days IS NOT NULL AND days IS NOT NULL").groupBy("carrier", "promised_days").agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("days") <= F.col("promised_days")).alias("kept"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("longest_days"),
    )
    share = (F.col("kept") / F.col("deliveries")).alias("kept_share")
    return agg.select("carrier", "promised_days", "deliveries", "kept", share, "mean_days", "longest_days")


_LEAD_DAYS = (
    f"date_diff('day', CAST({q.wire_ts('CID_FGUIA_01')} AS DATE), CAST({q.wire_ts('CID_FECHA_ENTREGA_01')} AS DATE))"
)
PROMISED_LEAD_TIME_CHECK_SQL = f"""
WITH d AS (SELECT coalesce(CID_TRANSPORTADORA_01, '') AS carrier, CAST(CID_DIAS_ENTREGA_01 AS INT) AS promised, {_LEAD_DAYS} AS days
           FROM goods_deliveries WHERE regexp_full_match(CID_DIAS_ENTREGA_01, '[0-9]+'))
SELECT carrier, promised, count(*), count(*) FILTER (WHERE days <= promised),
       count(*) FILTER (WHERE days <= promised) / count(*), avg(days), CAST(max(days) AS INT)
FROM d WHERE days IS NOT NULL GROUP BY 1, 2
"""


def delay_reasons_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Reasons for late deliveries per carrier, with their share and rank (ties share a rank)."""
    d = read_table(spark, folder, "goods_deliveries").where(F.col(COMPLIANCE) == "Late")
    reason = strip_ws("CID_MOTIVOATRASO")
    rows = d.select(
        or_empty(CARRIER).alias("carrier"), F.when(_nonempty(reason), reason).otherwise("unknown").alias("reason")
    )
    agg = rows.groupBy("carrier", "reason").agg(F.count(F.lit(1)).alias("late_deliveries"))
    per_carrier = Window.partitionBy("carrier")
    return agg.select(
        "carrier",
        "reason",
        "late_deliveries",
        (F.col("late_deliveries") / F.sum("late_deliveries").over(per_carrier)).alias("share"),
        F.rank().over(per_carrier.orderBy(F.desc("late_deliveries"))).cast("int").alias("rank"),
    )


DELAY_REASONS_RANKING_SQL = f"""
WITH r AS (
  SELECT coalesce(CID_TRANSPORTADORA_01, '') AS carrier,
         CASE WHEN {q.strip('CID_MOTIVOATRASO')} IS NULL OR {q.strip('CID_MOTIVOATRASO')} = '' THEN 'unknown'
              ELSE {q.strip('CID_MOTIVOATRASO')} END AS reason
  FROM goods_deliveries WHERE CID_CUMPLIMIENTO_01 = 'Late'),
a AS (SELECT carrier, reason, count(*) AS late_deliveries FROM r GROUP BY 1, 2)
SELECT carrier, reason, late_deliveries,
       late_deliveries / sum(late_deliveries) OVER (PARTITION BY carrier) AS share,
       CAST(rank() OVER (PARTITION BY carrier ORDER BY late_deliveries DESC) AS INT) AS rank
FROM a
"""


def carrier_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, boxes, crates and distinct vehicles per carrier and guide date."""
    d = read_table(spark, folder, "goods_deliveries")
    guide = wire_timestamp("CID_FGUIA_01")
    rows = d.where(guide.isNotNull()).select(
        or_empty(CARRIER).alias("carrier"),
        F.to_date(guide).alias("day"),
        digits_or_null("CID_CAJAS_01").alias("boxes"),
        digits_or_null("CID_HUACALES_01").alias("crates"),
        F.when(_nonempty("CID_PLACAS_01"), F.col("CID_PLACAS_01")).alias("plate"),
    )
    return rows.groupBy("carrier", "day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("boxes").alias("boxes"),
        F.sum("crates").alias("crates"),
        F.countDistinct("plate").alias("vehicles"),
    )


CARRIER_DAILY_LOAD_SQL = f"""
SELECT coalesce(CID_TRANSPORTADORA_01, '') AS carrier, CAST({q.wire_ts('CID_FGUIA_01')} AS DATE) AS day,
       count(*) AS deliveries,
       sum(CASE WHEN regexp_matches(CID_CAJAS_01, '^[0-9]+$') THEN TRY_CAST(CID_CAJAS_01 AS BIGINT) END) AS boxes,
       sum(CASE WHEN regexp_matches(CID_HUACALES_01, '^[0-9]+$') THEN TRY_CAST(CID_HUACALES_01 AS BIGINT) END) AS crates,
       count(DISTINCT CASE WHEN CID_PLACAS_01 <> '' THEN CID_PLACAS_01 END) AS vehicles
FROM goods_deliveries WHERE {q.wire_ts('CID_FGUIA_01')} IS NOT NULL GROUP BY 1, 2
"""


def delivery_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per carrier and type, with their share of the carrier's deliveries."""
    d = read_table(spark, folder, "goods_deliveries").select(
        or_empty(CARRIER).alias("carrier"), strip_ws("CID_NOVEDAD_01").alias("incident")
    )
    counts = d.groupBy("carrier", "incident").agg(F.count(F.lit(1)).alias("incidents"))
    with_total = counts.withColumn("deliveries", F.sum("incidents").over(Window.partitionBy("carrier")))
    return with_total.where(_nonempty("incident")).select(
        "carrier", "incident", "incidents", "deliveries", (F.col("incidents") / F.col("deliveries")).alias("share")
    )


DELIVERY_INCIDENTS_SQL = f"""
WITH d AS (SELECT coalesce(CID_TRANSPORTADORA_01, '') AS carrier, {q.strip('CID_NOVEDAD_01')} AS incident FROM goods_deliveries),
t AS (SELECT carrier, count(*) AS deliveries FROM d GROUP BY 1)
SELECT d.carrier, incident, count(*) AS incidents, any_value(t.deliveries) AS deliveries,
       count(*) / any_value(t.deliveries) AS share
FROM d JOIN t USING (carrier) WHERE incident IS NOT NULL AND incident <> '' GROUP BY 1, 2
"""


# ---- third-party logistics ----


def release_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Releases and requested quantity per business type, release status and month."""
    r = read_table(spark, folder, "logistics_releases")
    released = wire_timestamp(feeds.LOGISTICS_RELEASE_DATE)
    rows = r.where(released.isNotNull()).select(
        or_empty(feeds.LOGISTICS_BUSINESS_TYPE).alias("business_type"),
        or_empty("TRELEASE_STATUS").alias("release_status"),
        _month_of(released).alias("month"),
        decimal_or_null(feeds.LOGISTICS_QTY).alias("qty"),
    )
    return rows.groupBy("business_type", "release_status", "month").agg(
        F.count(F.lit(1)).alias("releases"), F.sum("qty").alias("requested")
    )


RELEASE_STATUS_BY_MONTH_SQL = f"""
SELECT coalesce(CBUSINEERENCEBC7B6311A522DAAC, '') AS business_type, coalesce(TRELEASE_STATUS, '') AS release_status,
       CAST(date_trunc('month', {q.wire_ts('CRELEASERENCE79EA4F7FDF174CDF')}) AS DATE) AS month,
       count(*) AS releases, sum({q.decimal('KCREQUESERENCEE7C71585BF4BFCEE')}) AS requested
FROM logistics_releases WHERE {q.wire_ts('CRELEASERENCE79EA4F7FDF174CDF')} IS NOT NULL GROUP BY 1, 2, 3
"""


def releases_vs_orders(spark: SparkSession, folder: str, type_code: str = feeds.LOGISTICS_TYPE_CODE) -> DataFrame:
    """Released (3PL) against ordered quantity per product and month."""
    r = read_table(spark, folder, "logistics_releases")
    released_at = wire_timestamp(feeds.LOGISTICS_RELEASE_DATE)
    rel = (
        r.where((F.col(feeds.LOGISTICS_BUSINESS_TYPE) == type_code) & released_at.isNotNull())
        .select(
            strip_ws(feeds.LOGISTICS_PRODUCT).alias("product"),
            _month_of(released_at).alias("month"),
            decimal_or_null(feeds.LOGISTICS_QTY).alias("q"),
        )
        .where(_nonempty("product"))
        .groupBy("product", "month")
        .agg(F.sum("q").alias("released"))
    )
    o = read_table(spark, folder, "order_lines")
    created = wire_timestamp(feeds.ORDERS_CREATED)
    ordr = (
        o.where(created.isNotNull())
        .select(
            strip_ws("CIPR_PRODUCT").alias("product"),
            _month_of(created).alias("month"),
            decimal_or_null("KCZ99DCD133A13F9D1408CD69").alias("q"),
        )
        .where(_nonempty("product"))
        .groupBy("product", "month")
        .agg(F.sum("q").alias("ordered"), F.lit(True).alias("_has_orders"))
    )
    rel = rel.withColumn("_has_releases", F.lit(True))
    both = rel.join(ordr, ["product", "month"], "full")
    released = F.when(F.col("_has_releases").isNull(), F.lit(0.0)).otherwise(F.col("released"))
    ordered = F.when(F.col("_has_orders").isNull(), F.lit(0.0)).otherwise(F.col("ordered"))
    out = both.select("product", "month", released.alias("released"), ordered.alias("ordered"))
    return out.withColumn("ratio", F.when(F.col("ordered") != 0, F.col("released") / F.col("ordered")))


RELEASES_VS_ORDERS_SQL = f"""
WITH r AS (SELECT {q.strip('CPRODUCERENCE961D56D7A61936A0')} AS product,
                  CAST(date_trunc('month', {q.wire_ts('CRELEASERENCE79EA4F7FDF174CDF')}) AS DATE) AS month,
                  sum({q.decimal('KCREQUESERENCEE7C71585BF4BFCEE')}) AS released
           FROM logistics_releases
           WHERE CBUSINEERENCEBC7B6311A522DAAC = '114' AND {q.wire_ts('CRELEASERENCE79EA4F7FDF174CDF')} IS NOT NULL
           GROUP BY 1, 2 HAVING product IS NOT NULL AND product <> ''),
o AS (SELECT {q.strip('CIPR_PRODUCT')} AS product,
             CAST(date_trunc('month', {q.wire_ts('CDOC_CREATED_DT')}) AS DATE) AS month,
             sum({q.decimal('KCZ99DCD133A13F9D1408CD69')}) AS ordered, true AS has
      FROM order_lines WHERE {q.wire_ts('CDOC_CREATED_DT')} IS NOT NULL
      GROUP BY 1, 2 HAVING product IS NOT NULL AND product <> '')
SELECT coalesce(r.product, o.product) AS product, coalesce(r.month, o.month) AS month,
       CASE WHEN r.product IS NULL THEN 0.0 ELSE r.released END AS released,
       CASE WHEN o.has IS NULL THEN 0.0 ELSE o.ordered END AS ordered,
       CASE WHEN o.ordered <> 0 THEN (CASE WHEN r.product IS NULL THEN 0.0 ELSE r.released END) / o.ordered END AS ratio
FROM r FULL JOIN o ON r.product = o.product AND r.month = o.month
"""


# ---- sales orders ----

QTY_REQUESTED = "KCZ99DCD133A13F9D1408CD69"
QTY_CONFIRMED = "KCZ998098F004AB32E2511CF5"
QTY_INVOICED = "KCZB6013F9BB1AA840E860741"
QTY_BACKORDER = "KCZE2B935894219245A1E8E77"
VALUE_OPEN = "KCZFA7C12055DC98403D10CAA"
VALUE_PREPARATION = "KCZC4CE47BAD42C81EA5B0D0F"
VALUE_BACKORDER = "KCZF14889264B14B86AC3BFDE"


def order_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales order: items, requested, confirmed, invoiced and backordered quantity, and the fill rate."""
    o = read_table(spark, folder, "order_lines").where(_nonempty("CDOC_ID"))
    agg = o.groupBy(F.col("CDOC_ID").alias("order_id")).agg(
        F.min(F.when(F.col("CBP_INT_ID") != "", F.col("CBP_INT_ID"))).alias("customer"),
        F.count(F.lit(1)).alias("items"),
        F.sum(decimal_or_null(QTY_REQUESTED)).alias("requested"),
        F.sum(decimal_or_null(QTY_CONFIRMED)).alias("confirmed"),
        F.sum(decimal_or_null(QTY_INVOICED)).alias("invoiced"),
        F.sum(decimal_or_null(QTY_BACKORDER)).alias("backorder"),
    )
    return agg.withColumn("fill_rate", F.when(F.col("requested") != 0, F.col("invoiced") / F.col("requested")))


ORDER_FILL_RATES_SQL = f"""
SELECT CDOC_ID AS order_id, min(CASE WHEN CBP_INT_ID <> '' THEN CBP_INT_ID END) AS customer, count(*) AS items,
       sum({q.decimal('KCZ99DCD133A13F9D1408CD69')}) AS requested,
       sum({q.decimal('KCZ998098F004AB32E2511CF5')}) AS confirmed,
       sum({q.decimal('KCZB6013F9BB1AA840E860741')}) AS invoiced,
       sum({q.decimal('KCZE2B935894219245A1E8E77')}) AS backorder,
       CASE WHEN sum({q.decimal('KCZ99DCD133A13F9D1408CD69')}) <> 0
            THEN sum({q.decimal('KCZB6013F9BB1AA840E860741')}) / sum({q.decimal('KCZ99DCD133A13F9D1408CD69')}) END AS fill_rate
FROM order_lines WHERE CDOC_ID IS NOT NULL AND CDOC_ID <> '' GROUP BY 1
"""


def open_order_value_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Open, in-preparation and backordered order value per buyer state and fiscal month."""
    o = read_table(spark, folder, "order_lines")
    month = period_month(feeds.SALES_PERIOD_FIELD)
    rows = o.where(month.isNotNull()).select(
        or_empty("TIPY_BUY_REGCD_N").alias("state"),
        month.alias("month"),
        decimal_or_null(VALUE_OPEN).alias("o"),
        decimal_or_null(VALUE_PREPARATION).alias("p"),
        decimal_or_null(VALUE_BACKORDER).alias("b"),
    )
    return rows.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("o").alias("open_value"),
        F.sum("p").alias("preparation_value"),
        F.sum("b").alias("backorder_value"),
    )


OPEN_ORDER_VALUE_BY_STATE_SQL = f"""
SELECT coalesce(TIPY_BUY_REGCD_N, '') AS state, {q.month('CFISCALDDATES6F44DC8D81C7C41F')} AS month, count(*) AS items,
       sum({q.decimal('KCZFA7C12055DC98403D10CAA')}) AS open_value,
       sum({q.decimal('KCZC4CE47BAD42C81EA5B0D0F')}) AS preparation_value,
       sum({q.decimal('KCZF14889264B14B86AC3BFDE')}) AS backorder_value
FROM order_lines WHERE {q.month('CFISCALDDATES6F44DC8D81C7C41F')} IS NOT NULL GROUP BY 1, 2
"""


def backorders_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Backordered quantity and value per brand, and the share of items with a backorder."""
    o = read_table(spark, folder, "order_lines").select(
        or_empty("CYPCJYMI4Y_ZBRAND").alias("brand"),
        decimal_or_null(QTY_BACKORDER).alias("bo"),
        decimal_or_null(VALUE_BACKORDER).alias("bv"),
    )
    agg = o.groupBy("brand").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("bo").alias("backorder_qty"),
        F.sum("bv").alias("backorder_value"),
        F.count(F.when(F.col("bo") > 0, 1)).alias("items_backordered"),
    )
    return agg.withColumn("backorder_share", F.col("items_backordered") / F.col("items"))


BACKORDERS_BY_BRAND_SQL = f"""
SELECT coalesce(CYPCJYMI4Y_ZBRAND, '') AS brand, count(*) AS items,
       sum({q.decimal('KCZE2B935894219245A1E8E77')}) AS backorder_qty,
       sum({q.decimal('KCZF14889264B14B86AC3BFDE')}) AS backorder_value,
       count(*) FILTER (WHERE {q.decimal('KCZE2B935894219245A1E8E77')} > 0) AS items_backordered,
       count(*) FILTER (WHERE {q.decimal('KCZE2B935894219245A1E8E77')} > 0) / count(*) AS backorder_share
FROM order_lines GROUP BY 1
"""


# ---- costs and stock ----


def unit_costs(material_costs: DataFrame, centre: str = feeds.COST_CENTRE, books: str = feeds.COST_BOOKS) -> DataFrame:
    """Average parsable standard cost per stripped material code of one centre and set of books."""
    rows = material_costs.where((F.col("CPERMEST") == centre) & (F.col("CSETOFBKS") == books))
    return rows.groupBy(strip_ws("CMATERIAL").alias("product")).agg(
        F.avg(decimal_or_null("FCVALPCOMP")).alias("unit_cost")
    )


def stock_on_hand(stock: DataFrame) -> DataFrame:
    """Summed non-zero available stock of the snapshot's site and category, per stripped product code."""
    from feedyard.plans.snapshots import inventory_batch

    return inventory_batch(stock).groupBy(strip_ws("Product").alias("product")).agg(
        F.sum("Inventario_Disponible").alias("on_hand")
    )


_UNIT_COSTS_SQL = f"""
SELECT {q.strip('CMATERIAL')} AS product, avg({q.decimal('FCVALPCOMP')}) AS unit_cost
FROM material_costs WHERE CPERMEST = '250' AND CSETOFBKS = 'ZC01' GROUP BY 1
"""

_STOCK_SQL = f"""
SELECT {q.strip("coalesce(CPRODUCT_ID, '')")} AS product,
       sum(coalesce({q.decimal("coalesce(KCZDF91AEE1AD2B1DE80EEC9B, '0')")}, 0.0)) AS on_hand
FROM stock_levels
WHERE PAR_SEL_SPA_ID = '250' AND PAR_SEL_CATEGORY = '14'
  AND coalesce({q.decimal("coalesce(KCZDF91AEE1AD2B1DE80EEC9B, '0')")}, 0.0) <> 0
GROUP BY 1
"""


def products_without_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold that have no usable standard cost, with their net lines and sales."""
    net = net_lines(read_table(spark, folder, "invoice_lines"))
    sold = (
        net.select(strip_ws("CPRODUCT").alias("product"), "amount")
        .where(_nonempty("product"))
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("sales"))
    )
    costed = unit_costs(read_table(spark, folder, "material_costs")).where(F.col("unit_cost").isNotNull())
    return sold.join(costed, "product", "left_anti")


PRODUCTS_WITHOUT_COST_SQL = f"""
WITH net AS ({q.NET_LINES}), c AS ({_UNIT_COSTS_SQL}),
s AS (SELECT {q.strip('CPRODUCT')} AS product, count(*) AS lines, sum(amount) AS sales FROM net GROUP BY 1)
SELECT s.* FROM s WHERE product IS NOT NULL AND product <> ''
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.product = s.product AND c.unit_cost IS NOT NULL)
"""


def inventory_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Available stock valued at standard cost per product."""
    stock = stock_on_hand(read_table(spark, folder, "stock_levels"))
    costs = unit_costs(read_table(spark, folder, "material_costs"))
    out = stock.join(costs, "product", "left")
    return out.select("product", "on_hand", "unit_cost", (F.col("on_hand") * F.col("unit_cost")).alias("value"))


INVENTORY_VALUATION_SQL = f"""
WITH s AS ({_STOCK_SQL}), c AS ({_UNIT_COSTS_SQL})
SELECT s.product, on_hand, unit_cost, on_hand * unit_cost AS value FROM s LEFT JOIN c USING (product)
"""

STOCK_COVER_AS_OF = dt.date(2026, 3, 15)


def stock_cover_months(spark: SparkSession, folder: str, as_of: dt.date = STOCK_COVER_AS_OF, months: int = 3) -> DataFrame:
    """Months of demand the available stock covers, from the last ``months`` full months before ``as_of``."""
    from feedyard.operators.scope import month_start

    first = month_start(as_of, months).date()
    current = month_start(as_of).date()
    stock = stock_on_hand(read_table(spark, folder, "stock_levels"))
    net = net_lines(read_table(spark, folder, "invoice_lines"))
    demand = (
        net.where((F.col("month") >= F.lit(first)) & (F.col("month") < F.lit(current)))
        .groupBy(strip_ws("CPRODUCT").alias("product"))
        .agg(F.sum("qty").alias("_q"))
    )
    out = stock.join(demand, "product", "left")
    avg = F.coalesce(F.col("_q") / months, F.lit(0.0))
    return out.select(
        "product", "on_hand", avg.alias("avg_monthly_qty"), F.when(avg != 0, F.col("on_hand") / avg).alias("cover")
    )


STOCK_COVER_MONTHS_SQL = f"""
WITH s AS ({_STOCK_SQL}), net AS ({q.NET_LINES}),
d AS (SELECT {q.strip('CPRODUCT')} AS product, sum(qty) AS qs FROM net
      WHERE month >= DATE '2025-12-01' AND month < DATE '2026-03-01' GROUP BY 1)
SELECT s.product, on_hand, coalesce(qs / 3, 0.0) AS avg_monthly_qty,
       CASE WHEN coalesce(qs / 3, 0.0) <> 0 THEN on_hand / (qs / 3) END AS cover
FROM s LEFT JOIN d USING (product)
"""


def cost_spread_by_center(spark: SparkSession, folder: str, books: str = feeds.COST_BOOKS) -> DataFrame:
    """Materials costed in several centres, with the spread between the cheapest and dearest centre."""
    m = read_table(spark, folder, "material_costs")
    cost = decimal_or_null("FCVALPCOMP")
    per_centre = (
        m.where((F.col("CSETOFBKS") == books) & cost.isNotNull())
        .groupBy(strip_ws("CMATERIAL").alias("material"), F.col("CPERMEST").alias("centre"))
        .agg(F.avg(cost).alias("cost"))
    )
    agg = per_centre.groupBy("material").agg(
        F.count(F.lit(1)).alias("centres"), F.min("cost").alias("min_cost"), F.max("cost").alias("max_cost")
    )
    return agg.where((F.col("centres") >= 2) & (F.col("min_cost") > 0)).withColumn(
        "spread", F.col("max_cost") / F.col("min_cost") - 1
    )


COST_SPREAD_BY_CENTER_SQL = f"""
WITH c AS (SELECT {q.strip('CMATERIAL')} AS material, CPERMEST AS centre, avg({q.decimal('FCVALPCOMP')}) AS cost
           FROM material_costs WHERE CSETOFBKS = 'ZC01' AND {q.decimal('FCVALPCOMP')} IS NOT NULL GROUP BY 1, 2)
SELECT material, count(*) AS centres, min(cost) AS min_cost, max(cost) AS max_cost, max(cost) / min(cost) - 1 AS spread
FROM c GROUP BY 1 HAVING count(*) >= 2 AND min(cost) > 0
"""
