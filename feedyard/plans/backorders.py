"""Available stock shared out to backordered order items, oldest order first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions import decimal_or_null, strip_ws, wire_timestamp
from feedyard.plans import sql_fragments as q
from feedyard.plans.snapshots import INVENTORY_SNAPSHOT_SQL, inventory_batch
from feedyard.sources.tables import read_table

BACKORDERED = "KCZE2B935894219245A1E8E77"


def backorder_claims(order_lines: DataFrame) -> DataFrame:
    """Order items that wait for a quantity above 0 of a product; repeated rows are one claim."""
    claims = order_lines.distinct().select(
        F.col("CDOC_ID").alias("order_id"),
        F.col("TITM_UUID").alias("item"),
        F.col("CITM_UUID").alias("item_id"),
        strip_ws("CIPR_PRODUCT").alias("product"),
        wire_timestamp("CDOC_CREATED_DT").alias("created"),
        decimal_or_null(BACKORDERED).alias("backordered"),
    )
    return claims.where("backordered > 0 AND product <> ''")


def allocate(claims: DataFrame, stock: DataFrame) -> DataFrame:
    """Give each product's stock (product, available) to its claims in order of their age: adds ``allocated``.

    What earlier claims take is summed in two levels: over the days before a claim's, and within its day. So
    the claims of a popular product are spread over as many tasks as it has days.
    """
    day = F.to_date("created").alias("day")
    claims = claims.select("*", day)
    by_day = claims.groupBy("product", "day").agg(F.sum("backordered").alias("taken"))
    days = Window.partitionBy("product").orderBy(F.asc_nulls_last("day")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_day.select("product", F.col("day").alias("of_day"), F.coalesce(F.sum("taken").over(days), F.lit(0.0)).alias("earlier"))
    earlier = earlier.join(stock, "product", "left")
    found = claims.join(earlier.withColumnRenamed("product", "of"), (F.col("of") == F.col("product")) & F.col("of_day").eqNullSafe(F.col("day")))
    age = [F.asc_nulls_last("created"), *map(F.asc_nulls_first, ("order_id", "item", "item_id")), F.asc("backordered")]
    before = Window.partitionBy("product", "day").orderBy(*age).rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce("available", F.lit(0.0)) - F.col("earlier") - F.coalesce(F.sum("backordered").over(before), F.lit(0.0))
    allocated = F.greatest(F.least("backordered", left), F.lit(0.0)).alias("allocated")
    return found.select("order_id", "item", "item_id", "product", "created", "backordered", allocated)


def backorder_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Every backordered order item with the quantity that available stock covers now."""
    stock = inventory_batch(read_table(spark, folder, "stock_levels"))
    stock = stock.groupBy(strip_ws("Product").alias("product")).agg(F.sum("Inventario_Disponible").alias("available"))
    return allocate(backorder_claims(read_table(spark, folder, "order_lines")), stock)


BACKORDER_ALLOCATION_SQL = f"""
WITH s AS (SELECT {q.strip('Product')} AS product, greatest(sum(Inventario_Disponible), 0) AS available
           FROM ({INVENTORY_SNAPSHOT_SQL}) GROUP BY 1),
c AS (SELECT CDOC_ID AS order_id, TITM_UUID AS item, CITM_UUID AS item_id, {q.strip('CIPR_PRODUCT')} AS product,
             {q.wire_ts('CDOC_CREATED_DT')} AS created, {q.decimal(BACKORDERED)} AS backordered
      FROM (SELECT DISTINCT * FROM order_lines)),
r AS (SELECT *, coalesce(sum(backordered) OVER (PARTITION BY product
        ORDER BY created NULLS LAST, order_id NULLS FIRST, item NULLS FIRST, item_id NULLS FIRST, backordered
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
      FROM c WHERE backordered > 0 AND product <> '')
SELECT order_id, item, item_id, r.product, created, backordered,
       greatest(least(backordered, coalesce(available, 0) - earlier), 0.0) FROM r LEFT JOIN s ON s.product = r.product
"""
