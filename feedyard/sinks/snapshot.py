"""Snapshot targets: replaced whole, rows and schema, on every load.

The batch is staged first, so reading the feed, parsing, filtering and the
width checks all finish before the target is touched; a batch that fails to
compute leaves the old snapshot as it was. The final overwrite then only
copies staged files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.sinks.staging import path_exists, remove_staging, sibling_path, swap_into_place


class WidthError(ValueError):
    """A text value is longer than its declared sink width."""


def over_width_values(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """One row per column and distinct value longer than its declared width (code points).

    One pass over ``df``: each row emits only its over-wide cells, which are
    then counted per (column, value).
    """
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"), F.lit(w).alias("width"))
            for c, w in widths.items()
        ]
    )
    over = F.filter(cells, lambda s: F.length(s["value"]) > s["width"])
    exploded = df.select(F.inline(over))
    return exploded.groupBy("column", "value").agg(
        F.first("width").alias("width"), F.count(F.lit(1)).alias("rows")
    ).select("column", "value", F.length("value").alias("length"), F.col("width").cast("int"), "rows")


def check_widths(df: DataFrame, widths: dict[str, int]) -> None:
    """Raise ``WidthError`` when any value exceeds its declared width (in code points)."""
    if not widths:
        return
    flags = [F.max((F.length(F.col(c)) > w).cast("int")).alias(c) for c, w in widths.items()]
    row = df.agg(*flags).first()
    over = [c for c in widths if row is not None and row[c] == 1]
    if over:
        raise WidthError(f"values longer than the declared width in columns {over}")


def replace_snapshot(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    widths: dict[str, int] | None = None,
    skip_empty: bool = True,
) -> int:
    """Replace the snapshot at ``target`` with ``batch`` (rows and schema); returns the rows loaded.

    The batch is computed and written in full to a sibling folder first; only
    then is the old snapshot renamed aside and the new one renamed into place.
    A batch that fails to compute or write leaves the old snapshot untouched.
    The retired snapshot stays next to the target under a ``.retired-`` name
    for the operator's retention policy to prune. With ``skip_empty`` an empty
    batch leaves an existing target untouched; where there is none, it makes an
    empty one with the batch's columns. Both return 0.
    """
    staged_path = sibling_path(target, "staging")
    batch.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    try:
        loaded = staged.count()
        if loaded == 0 and skip_empty and path_exists(spark, target):
            remove_staging(spark, staged_path)
            return 0
        check_widths(staged, widths or {})
    except Exception:
        remove_staging(spark, staged_path)
        raise
    swap_into_place(spark, staged_path, target)
    return loaded


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """Read a snapshot target back."""
    return spark.read.parquet(target)
