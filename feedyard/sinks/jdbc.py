"""Relational targets over JDBC: period reloads and snapshot replaces that commit as one transaction.

Rows travel the way Spark writes JDBC: each executor task inserts its
partition in batches into a staging table that belongs to this run only, so
the bulk of the data never passes through the driver. Only then does the
driver open one connection and, inside one transaction, delete the requested
periods (or every row, for a snapshot) from the target and copy the staged
rows over with ``INSERT INTO ... SELECT``. Readers see the old rows or the new
ones, never a mix; if anything fails the transaction rolls back and the
target is untouched. The staging table is dropped afterwards either way.

The staging write's parallelism is the batch's partition count, capped by
``max_connections`` (Spark's ``numPartitions`` JDBC option) so a large
cluster does not open thousands of sessions on the database.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def stage_rows(batch: DataFrame, url: str, table: str, properties: dict[str, str], max_connections: int = 32) -> None:
    """Write ``batch`` into a new staging table from the executors, over at most ``max_connections`` sessions."""
    options = {"url": url, "dbtable": table, "batchsize": "10000", "numPartitions": str(max_connections)}
    batch.write.format("jdbc").options(**options, **properties).mode("errorifexists").save()


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _swap(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str], staging: str) -> int:
    """Run ``statements`` in one transaction; return the rows the last one inserted. Drops ``staging``."""
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        inserted = 0
        try:
            stmt = conn.createStatement()
            for sql in statements:
                inserted = stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
            conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
        return inserted
    finally:
        conn.close()


def reload_periods_jdbc(
    spark: SparkSession,
    batch: DataFrame,
    url: str,
    target: str,
    label_col: str,
    labels: Iterable[str],
    properties: dict[str, str],
) -> int:
    """Replace the rows of ``labels`` in table ``target`` with ``batch`` in one transaction; return rows loaded."""
    labels = sorted(set(labels))
    staging = f"{target}_stage_{uuid.uuid4().hex[:10]}"
    stage_rows(batch, url, staging, properties)
    cols = ", ".join(_quote(c) for c in batch.columns)
    statements = []
    if labels:
        in_list = ", ".join(_literal(x) for x in labels)
        statements.append(f"DELETE FROM {target} WHERE {_quote(label_col)} IN ({in_list})")
    statements.append(f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging}")
    return _swap(spark, url, properties, statements, staging)


def replace_snapshot_jdbc(spark: SparkSession, batch: DataFrame, url: str, target: str, properties: dict[str, str]) -> int:
    """Replace every row of table ``target`` with ``batch`` in one transaction; return rows loaded."""
    staging = f"{target}_stage_{uuid.uuid4().hex[:10]}"
    stage_rows(batch, url, staging, properties)
    cols = ", ".join(_quote(c) for c in batch.columns)
    statements = [f"DELETE FROM {target}", f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging}"]
    return _swap(spark, url, properties, statements, staging)
