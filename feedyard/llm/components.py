"""Connected components of a graph of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Return id and component (the smallest id reachable) for every id in ``links`` (a long, b long).

    Each pass links the larger neighbours of every id, then the smaller ones, to the smallest id around,
    so chains shorten quickly; passes go on until no link changes. Neighbours are only aggregated and
    joined, never gathered into one row, and each pass is written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    links = _ordered(links).checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = _ordered(both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b"))
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        smaller = links.join(least, "b")
        links = _ordered(smaller.select(F.col("least").alias("a"), F.col("a").alias("b")).union(least.select("least", "b")))
        links = links.checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(links.select("a", "a").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links between different ids, the smaller id first."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
