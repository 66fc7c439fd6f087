"""Read the recorded feed tables (one Parquet dataset per feed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Where a recorded table lies: a Parquet file, or a folder of them."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
