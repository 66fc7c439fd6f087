"""Ingest recorded feed pages as they land, publishing each capture's entries once its scan is decided.

Every micro-batch parses its own pages, once, and stages them with a summary row for each page. It then
decides the captures it touched again, over the summary rows of all their pages, with the paged-scan rules
of ``feedyard.plans.page_scans``, and writes the decisions and the pages that successful scans reached.
No earlier page is parsed or copied again. The latest summary rows of these captures are written once, so
that the many steps of a decision don't each read the staged entries. All writes overwrite the folder of their
batch, so a micro-batch that runs again after a crash replaces what the interrupted attempt wrote, and the
checkpoint marks the batch done only after the writes.

The published result follows the newest decision of every capture: a page that arrives late (a missing
page, a newer copy) simply makes its capture be decided again. Staged pages are laid out by a hash bucket
of ``capture_id``; a micro-batch lists the buckets it touched (at most ``BUCKETS`` numbers) and lets
partition pruning skip every other bucket, so its work follows the batch, not the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.plans.page_scans import OK, decide_captures, entries_of, latest_responses, parse_responses, scanned_responses
from feedyard.sources.pages import page_summaries
from feedyard.streaming.sales_streams import run_until_caught_up

BUCKET = "capture_bucket"
BUCKETS = 256


def capture_bucket() -> Column:
    """Hash bucket of a capture; staged pages are laid out by it so a batch reads only its buckets."""
    return F.pmod(F.xxhash64("capture_id"), F.lit(BUCKETS)).cast("int")


def ingest_sink(target: str):
    """foreachBatch function that stages parsed pages and decides the captures they touch again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession

        def store(rows: DataFrame, name: str, *by: str) -> None:
            rows.write.mode("overwrite").partitionBy(*by).parquet(f"{target}/{name}/batch_id={batch_id}")

        store(batch.withColumn(BUCKET, capture_bucket()), "pages", BUCKET)
        landed = spark.read.parquet(f"{target}/pages/batch_id={batch_id}")
        store(parse_responses(landed, keep=(BUCKET,)), "parsed", BUCKET)
        buckets = [row[0] for row in landed.select(BUCKET).distinct().collect()]
        staged = spark.read.parquet(f"{target}/parsed").where(F.col(BUCKET).isin(buckets))
        touched = landed.select("capture_id").distinct()
        summaries = page_summaries(staged).drop("batch_id", BUCKET)
        store(latest_responses(summaries.join(touched, "capture_id", "left_semi")), "latest")
        latest = spark.read.parquet(f"{target}/latest/batch_id={batch_id}")
        store(decide_captures(latest), "decisions")
        decisions = spark.read.parquet(f"{target}/decisions/batch_id={batch_id}")
        store(scanned_responses(latest, decisions), "scanned")

    return write


def stream_pages(pages: DataFrame, target: str, checkpoint: str) -> None:
    """Run the ingest over every page landed so far."""
    run_until_caught_up(pages.writeStream.foreachBatch(ingest_sink(target)), checkpoint)


def latest_decisions(spark: SparkSession, target: str) -> DataFrame:
    """The newest decision of every capture seen, with the batch that made it."""
    newest = Window.partitionBy("capture_id").orderBy(F.col("batch_id").desc())
    decisions = spark.read.parquet(f"{target}/decisions")
    return decisions.withColumn("_v", F.row_number().over(newest)).where("_v = 1").drop("_v")


def ingested_entries(spark: SparkSession, target: str) -> DataFrame:
    """Entries of every capture whose newest decision succeeded, each entry once."""
    ok = latest_decisions(spark, target).where(F.col("outcome") == OK).select("capture_id", "batch_id")
    scanned = spark.read.parquet(f"{target}/scanned").join(ok, ["capture_id", "batch_id"]).select("response")
    return entries_of(spark.read.parquet(f"{target}/parsed"), scanned)


def quarantined_pages(spark: SparkSession, target: str) -> DataFrame:
    """Pages of every capture whose newest decision failed, with its outcome."""
    failed = latest_decisions(spark, target).where(F.col("outcome") != OK).select("capture_id", "outcome")
    return spark.read.parquet(f"{target}/pages").drop("batch_id", BUCKET).join(failed, "capture_id")
