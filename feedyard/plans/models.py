"""Learning and graph jobs over the feeds: anomalies, segments, forecasts, lateness, account families.

Features are built with DataFrame aggregations (partial sums combine
map-side, so a customer or product holding a third of the lines never meets
in one task). Models are Spark ML estimators trained on the distributed
feature table; only fitted parameters (four centres, a few coefficients)
and single summary numbers come back to the driver.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions import decimal_or_null, or_empty, strip_ws, wire_timestamp
from feedyard.operators.sales import net_lines
from feedyard.plans import sql_fragments as q
from feedyard.session import checkpoint_root
from feedyard.sources.tables import read_table

log = logging.getLogger(__name__)


# ---- lines far from their product's usual amount --------------------------------------------------


def sales_anomaly_flags(spark: SparkSession, folder: str, min_lines: int = 10, threshold: float = 3.0) -> DataFrame:
    """Net lines more than ``threshold`` population standard deviations from their product's mean amount."""
    lines = net_lines(read_table(spark, folder, "invoice_lines")).where(F.col("amount").isNotNull())
    stats = lines.groupBy("CPRODUCT").agg(
        F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean"), F.stddev_pop("amount").alias("sd")
    ).where((F.col("n") >= min_lines) & (F.col("sd") > 0))
    same = F.col("CPRODUCT").eqNullSafe(F.col("_product"))  # lines without a product are compared with each other
    flagged = lines.join(stats.withColumnRenamed("CPRODUCT", "_product"), same).where(
        F.abs(F.col("amount") - F.col("mean")) > threshold * F.col("sd")
    )
    return flagged.select(
        F.col("CCINHUUID").alias("invoice"),
        F.col("CCUSTOMER").alias("customer"),
        F.col("CPRODUCT").alias("product"),
        "amount",
        "mean",
        "sd",
        ((F.col("amount") - F.col("mean")) / F.col("sd")).alias("z"),
    )


SALES_ANOMALY_FLAGS_SQL = f"""
WITH net AS ({q.NET_LINES}),
lines AS (SELECT * FROM net WHERE amount IS NOT NULL),
stats AS (SELECT CPRODUCT, count(*) AS n, avg(amount) AS mean, stddev_pop(amount) AS sd
          FROM lines GROUP BY CPRODUCT HAVING count(*) >= 10 AND stddev_pop(amount) > 0)
SELECT CCINHUUID AS invoice, CCUSTOMER AS customer, l.CPRODUCT AS product, amount, mean, sd, (amount - mean) / sd AS z
FROM lines l JOIN stats s ON l.CPRODUCT IS NOT DISTINCT FROM s.CPRODUCT
WHERE abs(amount - mean) > 3 * sd
"""


# ---- customer segments ------------------------------------------------------------------------------

_Z = ["z1", "z2", "z3"]


def customer_features(net: DataFrame) -> DataFrame:
    """Per non-empty customer: log spend, log lines and log distinct products, standardized over customers."""
    raw = net.where(F.col("CCUSTOMER").isNotNull() & (F.col("CCUSTOMER") != "")).groupBy("CCUSTOMER").agg(
        F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.sum("amount"), F.lit(0.0)))).alias("x1"),
        F.log1p(F.count(F.lit(1))).alias("x2"),
        F.log1p(F.countDistinct("CPRODUCT")).alias("x3"),
    )
    moments = raw.agg(*[f(c).alias(f"{n}_{c}") for c in ("x1", "x2", "x3") for n, f in (("m", F.avg), ("s", F.stddev_pop))])
    m = moments.first()
    z = [
        ((F.col(x) - F.lit(m[f"m_{x}"])) / F.lit(m[f"s_{x}"]) if m[f"s_{x}"] else F.lit(0.0)).alias(zc)
        for x, zc in zip(("x1", "x2", "x3"), _Z)
    ]
    return raw.select(F.col("CCUSTOMER").alias("customer"), *z)


def _nearest(centres: list[list[float]]) -> F.Column:
    """Index of the nearest centre by squared Euclidean distance (ties go to the lower index)."""
    dists = [
        sum((F.col(zc) - F.lit(c[i])) * (F.col(zc) - F.lit(c[i])) for i, zc in enumerate(_Z)) for c in centres
    ]
    best, best_d = F.lit(0), dists[0]
    for k in range(1, len(dists)):
        closer = dists[k] < best_d
        best = F.when(closer, F.lit(k)).otherwise(best)
        best_d = F.when(closer, dists[k]).otherwise(best_d)
    return best


def customer_segments(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Four behaviour segments of customers by k-means on standardized spend, lines and product breadth.

    Spark ML's KMeans gives the starting centres; Lloyd rounds then run to a
    fixed point so that every customer sits nearest its own segment's mean.
    Each round is one small aggregation (k rows to the driver).
    """
    checkpoint_root(spark)
    feats = customer_features(net_lines(read_table(spark, folder, "invoice_lines"))).checkpoint(eager=True)
    vectors = VectorAssembler(inputCols=_Z, outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = feats.withColumn("segment", _nearest(centres)).checkpoint(eager=True)
    while True:
        means = assigned.groupBy("segment").agg(*[F.avg(zc).alias(zc) for zc in _Z]).collect()
        by_segment = {r["segment"]: [r[zc] for zc in _Z] for r in means}
        centres = [by_segment.get(i, centres[i]) for i in range(len(centres))]
        moved = assigned.withColumn("next", _nearest(centres)).checkpoint(eager=True)
        if moved.where(F.col("next") != F.col("segment")).isEmpty():
            break
        assigned = moved.drop("segment").withColumnRenamed("next", "segment")
    return assigned.select("customer", F.col("segment").cast("int").alias("segment"), *_Z)


# ---- account families ------------------------------------------------------------------------------


def code_links(order_lines: DataFrame) -> DataFrame:
    """Distinct undirected links between buyer and ship-to codes (stripped), each code linked to itself."""
    pairs = order_lines.select(strip_ws("CBP_INT_ID").alias("a"), strip_ws("CIPY_PRD_REC_PTY").alias("b")).where(
        (F.col("a") != "") & (F.col("b") != "")
    ).distinct()
    return (
        pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .unionByName(pairs.select("a", F.col("a").alias("b")))
        .unionByName(pairs.select(F.col("b").alias("a"), "b"))
        .distinct()
    )


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest code reachable from every code, by labels that spread and jump.

    A label is itself a code. Each round every code takes the smallest label
    among its neighbours, hands it to the code that was its label, and then
    takes that label's own label, so chains shorten quickly. Labels only fall,
    and the loop stops when none changes. Lineage is cut each round.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint(eager=True)
    labels = links.groupBy("a").agg(F.min("b").alias("label")).withColumnRenamed("a", "code").checkpoint(eager=True)
    while True:
        spread = (
            links.join(labels.withColumnRenamed("code", "b"), "b")
            .groupBy("a")
            .agg(F.min("label").alias("next"))
            .withColumnRenamed("a", "code")
        )
        joined = labels.join(spread, "code").checkpoint(eager=True)
        if joined.where(F.col("next") < F.col("label")).isEmpty():
            break
        handed = joined.select(F.col("label").alias("code"), "next").union(joined.select("code", "next"))
        lower = handed.union(joined.select("code", "label")).groupBy("code").agg(F.min("next").alias("label"))
        lower = lower.checkpoint(eager=True)
        own = lower.select(F.col("code").alias("label"), F.col("label").alias("jump"))
        labels = lower.join(own, "label").select("code", F.col("jump").alias("label")).checkpoint(eager=True)
    return labels


def ship_to_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and ship-to parties linked through orders, grouped into families named by their smallest code."""
    labels = connected_groups(code_links(read_table(spark, folder, "order_lines")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("code", F.col("label").alias("group_id"), "group_size")


SHIP_TO_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS (
  SELECT DISTINCT {q.strip('CBP_INT_ID')} AS a, {q.strip('CIPY_PRD_REC_PTY')} AS b FROM order_lines
  WHERE {q.strip('CBP_INT_ID')} <> '' AND {q.strip('CIPY_PRD_REC_PTY')} <> ''),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs UNION SELECT a, a FROM pairs UNION SELECT b, b FROM pairs),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS code, min(b COLLATE "C") AS group_id FROM reach GROUP BY a)
SELECT code, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""


# ---- next month's demand -------------------------------------------------------------------------

FORECAST_WINDOWS = (1, 3, 6, 12)


def monthly_product_qty(net: DataFrame) -> DataFrame:
    """Summed quantity per stripped product and month."""
    return net.withColumn("product", strip_ws("CPRODUCT")).groupBy("product", "month").agg(F.sum("qty").alias("qty"))


def _prev_month(d: dt.date) -> dt.date:
    return dt.date(d.year - (d.month == 1), (d.month - 2) % 12 + 1, 1)


def _trailing_means(last_month: dt.date, prefix: str) -> list[F.Column]:
    """Mean monthly quantity over each trailing window ending at ``last_month`` (absent months count 0)."""
    out = []
    for w in FORECAST_WINDOWS:
        first = F.add_months(F.lit(last_month), -(w - 1))
        inside = (F.col("month") >= first) & (F.col("month") <= F.lit(last_month))
        out.append((F.coalesce(F.sum(F.when(inside, F.col("qty"))), F.lit(0.0)) / w).alias(f"{prefix}_{w}"))
    return out


def demand_forecast(
    spark: SparkSession, folder: str, target_month: dt.date = dt.date(2026, 3, 1), min_months: int = 6
) -> DataFrame:
    """Next month's quantity per product as the trailing mean whose window backtests best.

    Each window length in FORECAST_WINDOWS is scored by forecasting the last
    training month from the months before it; the length with the lowest mean
    absolute error over all products forecasts the target month. Products need
    quantity in at least ``min_months`` training months.
    """
    train_end = _prev_month(target_month)
    monthly = monthly_product_qty(net_lines(read_table(spark, folder, "invoice_lines")))
    per_product = monthly.groupBy("product").agg(
        F.count(F.when((F.col("month") <= F.lit(train_end)) & F.col("qty").isNotNull(), 1)).alias("months"),
        F.coalesce(F.sum(F.when(F.col("month") == F.lit(target_month), F.col("qty"))), F.lit(0.0)).alias("actual"),
        F.coalesce(F.sum(F.when(F.col("month") == F.lit(train_end), F.col("qty"))), F.lit(0.0)).alias("held_out"),
        *_trailing_means(_prev_month(train_end), "back"),
        *_trailing_means(train_end, "mean"),
    ).where(F.col("months") >= min_months)
    checkpoint_root(spark)
    per_product = per_product.checkpoint(eager=True)
    errors = per_product.agg(
        *[F.avg(F.abs(F.col(f"back_{w}") - F.col("held_out"))).alias(str(w)) for w in FORECAST_WINDOWS]
    ).first()
    if errors is None or errors[0] is None:
        window = FORECAST_WINDOWS[-1]
    else:
        window = min(FORECAST_WINDOWS, key=lambda w: errors[str(w)])
    log.info("demand forecast uses the trailing %d-month mean (backtest errors %s)", window, errors)
    return per_product.select(
        "product", F.greatest(F.lit(0.0), F.col(f"mean_{window}")).alias("forecast"), "actual"
    )


# ---- late deliveries ------------------------------------------------------------------------------

#: Deliveries with boxes up to this many more count as alike.
BOX_STEP = 40
FACTS = ["carrier", "dock", "vehicle", "weekday", "boxes", "promised_days"]


def dispatch_facts(deliveries: DataFrame) -> DataFrame:
    """Labelled deliveries with facts known at dispatch, as text (no compliance, delay, status or arrival dates)."""
    compliance = F.col("CID_CUMPLIMIENTO_01")
    invoiced = wire_timestamp("CDOC_INV_DATE")
    facts = {
        "carrier": F.col("CID_TRANSPORTADORA_01"),
        "dock": F.col("CID_UBICACION_01"),
        "vehicle": F.col("CID_VEHICULO_01"),
        "weekday": F.dayofweek(wire_timestamp("CID_FGUIA_01")).cast("string"),
        "boxes": F.floor(decimal_or_null("CID_CAJAS_01") / BOX_STEP).cast("string"),
        "promised_days": F.col("CID_DIAS_ENTREGA_01"),
    }
    return deliveries.where(invoiced.isNotNull() & compliance.isin("Late", "On time")).select(
        F.col("CID_ENTREGA_01").alias("delivery"),
        (compliance == "Late").cast("int").alias("label"),
        invoiced.alias("invoiced"),
        *(or_empty(facts[name]).alias(name) for name in FACTS),
    )


def _log_odds(share):
    return F.log(share / (1 - share))


def fact_weights(train: DataFrame, late_share: float, caution: float = 100.0) -> DataFrame:
    """How much each value of each fact raises the log-odds of a late delivery: fact, value, weight.

    A value's share of late deliveries counts ``caution`` more deliveries with the overall share, so that a
    value seen a few times says little. All facts are counted in one aggregation.
    """
    pairs = F.array(*(F.struct(F.lit(name).alias("fact"), F.col(name).alias("value")) for name in FACTS))
    counts = train.select("label", F.inline(pairs)).groupBy("fact", "value").agg(F.sum("label").alias("late"), F.count("*").alias("n"))
    share = (F.col("late") + caution * late_share) / (F.col("n") + caution)
    return counts.select("fact", "value", (_log_odds(share) - _log_odds(F.lit(late_share))).alias("weight"))


def late_delivery_model(spark: SparkSession, folder: str, split: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Chance each delivery invoiced from ``split`` on arrives late, learned from deliveries invoiced before it.

    The facts' weights add up, as if each spoke for itself.
    """
    checkpoint_root(spark)
    facts = dispatch_facts(read_table(spark, folder, "goods_deliveries"))
    cut = F.lit(split).cast("timestamp_ntz")
    train = facts.where(F.col("invoiced") < cut)
    late, n = train.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    late_share = (late + 1) / (n + 2)
    weights = fact_weights(train, late_share).checkpoint()
    scored = facts.where(F.col("invoiced") >= cut)
    for name in FACTS:
        of_fact = weights.where(F.col("fact") == name).select(F.col("value").alias(name), F.col("weight").alias(f"of_{name}"))
        scored = scored.join(of_fact, name, "left")
    total = sum((F.coalesce(f"of_{name}", F.lit(0.0)) for name in FACTS), _log_odds(F.lit(late_share)))
    scored = scored.select("delivery", "label", (1 / (1 + F.exp(-total))).alias("p_late")).checkpoint()
    if scored.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", metricName="areaUnderROC").evaluate(scored)
        log.warning("late delivery model: area under ROC on scored deliveries %.4f", auc)
    return scored
