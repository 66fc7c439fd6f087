"""How customers buy: products that share invoices, and customers who keep buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions import strip_ws
from feedyard.operators.sales import net_lines
from feedyard.plans import sql_fragments as q
from feedyard.session import checkpoint_root
from feedyard.sources.tables import read_table

#: Products of an invoice that are paired with all of its products in one task.
PART = 1000


def product_pairs(held: DataFrame, part: int = PART) -> DataFrame:
    """Count the invoices that two products share (held: invoice, product, no repeats): product_a, product_b, together.

    One shuffle brings the products of an invoice together. Only those of a large invoice are dealt on into parts,
    each of which meets all products of the invoice in a task of its own, so no invoice is too large for a task.
    """
    parts = F.ceil(F.count("*").over(Window.partitionBy("invoice")) / part).cast("int")
    sized = held.select("invoice", "product", parts.alias("parts"))
    small, large = sized.where("parts = 1").drop("parts"), sized.where("parts > 1")
    pairs = small.withColumnRenamed("product", "product_a").join(small.withColumnRenamed("product", "product_b"), "invoice")
    one = large.select("invoice", F.pmod(F.xxhash64("product"), "parts").cast("int").alias("part"), F.col("product").alias("product_a"))
    other = large.select("invoice", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product").alias("product_b"))
    pairs = pairs.unionByName(one.join(other, ["invoice", "part"]).drop("part")).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("together"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products that an invoice holds, with how much more often than by chance (lift)."""
    checkpoint_root(spark)
    net = net_lines(read_table(spark, folder, "invoice_lines"))
    held = net.select(F.col("CCINHUUID").alias("invoice"), strip_ws("CPRODUCT").alias("product"))
    held = held.where("invoice <> '' AND product <> ''").distinct().checkpoint()
    invoices = held.agg(F.count_distinct("invoice")).first()[0]
    counts = held.groupBy("product").agg(F.count("*").alias("invoices"))
    of_a, of_b = (counts.select(F.col("product").alias(f"product_{x}"), F.col("invoices").alias(f"invoices_{x}")) for x in "ab")
    found = product_pairs(held).join(of_a, "product_a").join(of_b, "product_b")
    lift = F.col("together") * F.lit(float(invoices)) / (F.col("invoices_a") * F.col("invoices_b"))
    return found.select("product_a", "product_b", "together", "invoices_a", "invoices_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH h AS (SELECT DISTINCT CCINHUUID AS i, {q.strip('CPRODUCT')} AS p FROM ({q.NET_LINES})
           WHERE CCINHUUID <> '' AND {q.strip('CPRODUCT')} <> ''),
c AS (SELECT p, count(*) AS n FROM h GROUP BY p),
t AS (SELECT a.p AS a, b.p AS b, count(*) AS n FROM h a JOIN h b ON a.i = b.i AND a.p < b.p GROUP BY 1, 2)
SELECT t.a, t.b, t.n, x.n, y.n, t.n * (SELECT count(DISTINCT i) FROM h) / CAST(x.n * y.n AS DOUBLE)
FROM t JOIN c x ON x.p = t.a JOIN c y ON y.p = t.b
"""


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers who began to buy in a month, how many buy in each month that follows."""
    net = net_lines(read_table(spark, folder, "invoice_lines"))
    active = net.select(strip_ws("CCUSTOMER").alias("customer"), "month").where("customer <> ''").distinct()
    first = F.min("month").over(Window.partitionBy("customer"))
    months = F.months_between("month", "cohort").cast("int")
    counts = active.withColumn("cohort", first).groupBy("cohort", months.alias("months_after")).agg(F.count("*").alias("customers"))
    # All customers of a cohort are active in its first month.
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


CUSTOMER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT {q.strip('CCUSTOMER')} AS c, month FROM ({q.NET_LINES}) WHERE {q.strip('CCUSTOMER')} <> ''),
f AS (SELECT c, min(month) AS cohort FROM a GROUP BY c),
s AS (SELECT cohort, count(*) AS n FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT), count(*), any_value(s.n), count(*) / any_value(s.n)
FROM a JOIN f USING (c) JOIN s USING (cohort) GROUP BY 1, 2
"""
