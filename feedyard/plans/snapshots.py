"""Snapshot loads of the five feeds that are replaced whole on each run.

Each feed has a batch builder (``DataFrame -> DataFrame``, pure column
expressions, no shuffle) and a loader that stages and replaces the target.
The ``(spark, folder)`` functions run a load from the recorded feed tables
in ``folder`` into a fresh target and return the snapshot read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard import feeds
from feedyard.plans import sql_fragments as q
from feedyard.functions import blank_to_null, decimal_or_null, or_empty, period_month, wire_since
from feedyard.operators.scope import trailing_start
from feedyard.session import new_work_dir
from feedyard.sinks.history import read_history
from feedyard.sinks.snapshot import read_snapshot, replace_snapshot
from feedyard.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 3, 15)


# ---- batch builders ----


def product_cost_batch(material_costs: DataFrame, centre: str = feeds.COST_CENTRE, books: str = feeds.COST_BOOKS) -> DataFrame:
    """Costs of one cost centre and set of books; the books column is dropped and cost parsed."""
    rows = material_costs.where((F.col("CPERMEST") == centre) & (F.col("CSETOFBKS") == books))
    return rows.select(
        blank_to_null("CMATERIAL").alias("Material"),
        blank_to_null("TMATERIAL").alias("TMATERIAL"),
        blank_to_null("CPERMEST").alias("CPERMEST"),
        blank_to_null("TPERMEST").alias("TPERMEST"),
        decimal_or_null("FCVALPCOMP").alias("FCVALPCOMP"),
    )


def logistics_batch(releases: DataFrame, as_of: dt.datetime, type_code: str = feeds.LOGISTICS_TYPE_CODE) -> DataFrame:
    """Releases of one business type from the last six months (no upper bound)."""
    start = trailing_start(as_of, feeds.LOGISTICS_WINDOW_MONTHS)
    rows = releases.where((F.col(feeds.LOGISTICS_BUSINESS_TYPE) == type_code) & wire_since(feeds.LOGISTICS_RELEASE_DATE, start))
    return rows.select(
        *[
            decimal_or_null(c).alias(c) if c == feeds.LOGISTICS_QTY else blank_to_null(c).alias(c)
            for c in feeds.LOGISTICS_SELECT
        ]
    )


def deliveries_batch(deliveries: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Deliveries invoiced since the start of last month, every field as sent (empty as NULL)."""
    start = trailing_start(as_of, feeds.DELIVERIES_WINDOW_MONTHS)
    rows = deliveries.where(wire_since(feeds.DELIVERIES_INVOICE_DATE, start))
    return rows.select(*[blank_to_null(c).alias(c) for c in feeds.DELIVERIES_SELECT])


def inventory_batch(
    stock: DataFrame, site: str = feeds.INVENTORY_SITE, category: str = feeds.INVENTORY_CATEGORY
) -> DataFrame:
    """Non-zero available stock of one site and category; bad quantities read as 0 and drop."""
    rows = stock.where((F.col(feeds.INVENTORY_SITE_FIELD) == site) & (F.col(feeds.INVENTORY_CATEGORY_FIELD) == category))
    qty = F.coalesce(decimal_or_null(feeds.INVENTORY_QTY, absent="0"), F.lit(0.0))
    return rows.select(
        or_empty(feeds.INVENTORY_PRODUCT).alias("Product"), qty.cast("double").alias("Inventario_Disponible")
    ).where(F.col("Inventario_Disponible") != 0)


def orders_batch(order_lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Order items whose fiscal month and creation date both fall in the trailing seven months.

    Measures parse as decimal text; the declared text columns stay text; other
    text is as sent with empty as NULL; columns get their business names.
    """
    start = trailing_start(as_of, feeds.ORDERS_WINDOW_MONTHS)
    cond = F.coalesce(period_month(feeds.SALES_PERIOD_FIELD) >= F.lit(start.date()), F.lit(False)) & wire_since(
        feeds.ORDERS_CREATED, start
    )
    rows = order_lines.where(cond)
    cols = []
    for c in feeds.ORDERS_SELECT:
        value = decimal_or_null(c) if c in feeds.ORDERS_MEASURES else blank_to_null(c)
        cols.append(value.alias(feeds.ORDERS_RENAME.get(c, c)))
    return rows.select(*cols)


# ---- loaders ----


def load_product_cost(spark: SparkSession, material_costs: DataFrame, target: str) -> int:
    """Replace the product cost snapshot, also when no row passes."""
    return replace_snapshot(spark, product_cost_batch(material_costs), target, skip_empty=False)


def load_logistics(spark: SparkSession, releases: DataFrame, target: str, as_of: dt.datetime) -> int:
    return replace_snapshot(spark, logistics_batch(releases, as_of), target)


def load_deliveries(spark: SparkSession, deliveries: DataFrame, target: str, as_of: dt.datetime) -> int:
    return replace_snapshot(spark, deliveries_batch(deliveries, as_of), target)


def load_inventory(spark: SparkSession, stock: DataFrame, target: str) -> int:
    """Replace the inventory snapshot; a product code over 40 code points fails the load."""
    return replace_snapshot(spark, inventory_batch(stock), target, widths={"Product": feeds.INVENTORY_PRODUCT_WIDTH})


def load_orders(spark: SparkSession, order_lines: DataFrame, target: str, as_of: dt.datetime) -> int:
    widths = feeds.ORDERS_DECLARED_WIDTHS
    return replace_snapshot(spark, orders_batch(order_lines, as_of), target, widths=widths)


# ---- runs from recorded feed tables ----


def _run(spark: SparkSession, purpose: str, loader) -> DataFrame:
    target = new_work_dir(spark, purpose)
    loader(target)
    return read_snapshot(spark, target)


def product_cost_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product cost snapshot from the recorded feed and read it back."""
    return _run(spark, "product_cost", lambda t: load_product_cost(spark, read_table(spark, folder, "material_costs"), t))


def logistics_3pl_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the third-party logistics snapshot for the default as_of and read it back."""
    return _run(
        spark, "logistics_3pl", lambda t: load_logistics(spark, read_table(spark, folder, "logistics_releases"), t, DEFAULT_AS_OF)
    )


def deliveries_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the goods delivery snapshot for the default as_of and read it back."""
    return _run(
        spark, "deliveries", lambda t: load_deliveries(spark, read_table(spark, folder, "goods_deliveries"), t, DEFAULT_AS_OF)
    )


def inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the available inventory snapshot and read it back."""
    return _run(spark, "inventory", lambda t: load_inventory(spark, read_table(spark, folder, "stock_levels"), t))


def sales_orders_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales order snapshot for the default as_of and read it back."""
    return _run(
        spark, "sales_orders", lambda t: load_orders(spark, read_table(spark, folder, "order_lines"), t, DEFAULT_AS_OF)
    )


def sink_snapshot_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a product cost snapshot with the raw cost feed (all six text columns) and read it back.

    The target first holds the usual five-column typed snapshot, so the read
    back shows that both the rows and the schema were replaced.
    """
    target = new_work_dir(spark, "snapshot-replace")
    costs = read_table(spark, folder, "material_costs")
    load_product_cost(spark, costs, target)
    replace_snapshot(spark, costs, target, skip_empty=False)
    return read_snapshot(spark, target)


REFRESH_ORDER = ["sales", "sales_orders", "product_cost", "logistics_3pl", "deliveries", "inventory"]


def refresh_all(spark: SparkSession, folder: str, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, str]:
    """Run the six feed loads in fixed order for one ``as_of``; returns each target's location.

    The sales history at ``root``/sales must exist. A failing flow raises, so
    later flows do not run while earlier targets stay as loaded.
    """
    from feedyard.plans.sales_loads import run_sales_auto

    targets = {name: f"{root.rstrip('/')}/{name}" for name in REFRESH_ORDER}
    run_sales_auto(spark, read_table(spark, folder, "invoice_lines"), targets["sales"], as_of)
    load_orders(spark, read_table(spark, folder, "order_lines"), targets["sales_orders"], as_of)
    load_product_cost(spark, read_table(spark, folder, "material_costs"), targets["product_cost"])
    load_logistics(spark, read_table(spark, folder, "logistics_releases"), targets["logistics_3pl"], as_of)
    load_deliveries(spark, read_table(spark, folder, "goods_deliveries"), targets["deliveries"], as_of)
    load_inventory(spark, read_table(spark, folder, "stock_levels"), targets["inventory"])
    return targets


def refresh_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Run every feed load for one as_of into fresh targets and report each target's row count."""
    from feedyard.plans.sales_loads import seed_history

    root = new_work_dir(spark, "refresh-all")
    seed_history(spark, read_table(spark, folder, "sales_history"), f"{root}/sales")
    targets = refresh_all(spark, folder, root)
    counts = [
        (read_history if name == "sales" else read_snapshot)(spark, path)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("target"), "rows")
        for name, path in targets.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _blank(c: str) -> str:
    return f"nullif({c}, '')"


def _nullif_empty(c: str) -> str:
    return f"{_blank(c)} AS {c}"


PRODUCT_COST_SNAPSHOT_SQL = (
    "SELECT nullif(CMATERIAL, '') AS Material, nullif(TMATERIAL, '') AS TMATERIAL, nullif(CPERMEST, '') AS CPERMEST, "
    f"nullif(TPERMEST, '') AS TPERMEST, {q.decimal('FCVALPCOMP')} AS FCVALPCOMP "
    "FROM material_costs WHERE CPERMEST = '250' AND CSETOFBKS = 'ZC01'"
)
LOGISTICS_3PL_SNAPSHOT_SQL = (
    "SELECT "
    + ", ".join(
        f"{q.decimal(c)} AS {c}" if c == feeds.LOGISTICS_QTY else _nullif_empty(c) for c in feeds.LOGISTICS_SELECT
    )
    + f" FROM logistics_releases WHERE CBUSINEERENCEBC7B6311A522DAAC = '114' "
    f"AND {q.wire_ts(feeds.LOGISTICS_RELEASE_DATE)} >= TIMESTAMP '2025-10-01 00:00:00'"
)
DELIVERIES_SNAPSHOT_SQL = (
    "SELECT "
    + ", ".join(_nullif_empty(c) for c in feeds.DELIVERIES_SELECT)
    + f" FROM goods_deliveries WHERE {q.wire_ts('CDOC_INV_DATE')} >= TIMESTAMP '2026-02-01 00:00:00'"
)
_INVENTORY_RAW = "coalesce(KCZDF91AEE1AD2B1DE80EEC9B, '0')"
_INVENTORY_QTY_SQL = f"coalesce({q.decimal(_INVENTORY_RAW)}, 0.0)"
INVENTORY_SNAPSHOT_SQL = (
    f"SELECT coalesce(CPRODUCT_ID, '') AS Product, {_INVENTORY_QTY_SQL} AS Inventario_Disponible FROM stock_levels "
    f"WHERE PAR_SEL_SPA_ID = '250' AND PAR_SEL_CATEGORY = '14' AND {_INVENTORY_QTY_SQL} <> 0"
)
SINK_SNAPSHOT_REPLACE_SQL = "SELECT * FROM material_costs"
SALES_ORDERS_SNAPSHOT_SQL = (
    "SELECT "
    + ", ".join(
        f'{q.decimal(c) if c in feeds.ORDERS_MEASURES else _blank(c)} AS "{feeds.ORDERS_RENAME.get(c, c)}"'
        for c in feeds.ORDERS_SELECT
    )
    + f" FROM order_lines WHERE {q.month(feeds.SALES_PERIOD_FIELD)} >= DATE '2025-09-01'"
    f" AND {q.wire_ts(feeds.ORDERS_CREATED)} >= TIMESTAMP '2025-09-01 00:00:00'"
)
