"""Structured Streaming jobs over the invoiced-sales feed as it lands in a folder.

Each job reads newly landed Parquet files of the feed, keeps its state in the
query's checkpoint and writes to a sink that a rerun of the same micro-batch
overwrites rather than appends to, so stopping a job at any point and starting
it again from the checkpoint neither loses nor doubles a line.

* ``stream_period_totals`` keeps monthly net sales per country. State is kept
  per (month, country, invoice): distinct invoices stay exact, and a line
  arriving long after its month simply updates that key.
* ``stream_distinct_lines`` drops lines the feed sends again; the seen-set is
  the deduplication state of the query, the sink a file sink whose commit log
  makes each line land once.
* ``stream_month_close`` closes each fiscal month ``grace_days`` after its last
  day, as posting dates advance, and counts lines posted after the close
  apart from the closed totals.

Update-mode sinks write each micro-batch's changed keys to
``<target>/updates/batch_id=<n>``; the current result is the newest version
of every key. Every ``MERGE_EVERY`` micro-batches the versions so far are merged
to the newest ones in ``<target>/merged/upto=<n>``, and readers take the newest
merge and the updates after it, so what is read grows with the number of keys,
not with that of micro-batches. State keys (months, countries, invoices) are
spread by hash over the session's shuffle partitions, or over ``state_tasks``.
Each task of each micro-batch writes files of its own, so many tasks with little
state mostly wait for files. The number is settled when a checkpoint is first
used. Large deployments should pick the RocksDB state store provider so state
lives off-heap.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard.functions import or_empty, wire_timestamp
from feedyard.operators.sales import net_lines
from feedyard.sinks.staging import file_names

#: Micro-batches between two merges of the written versions.
MERGE_EVERY = 20

#: Older than any file, in days, so that no landed file is passed over for its age.
MAX_FILE_AGE = "36500d"

#: State tasks of the month close, whose state is one row a month.
MONTH_TASKS = 4


def read_landing(
    spark: SparkSession,
    landing: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``landing``, or of those with the given names.

    The schema defaults to that of the files there. Files count however old they are: by default Spark
    passes over a file that is a week older than the newest one it has read.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(landing).schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if names is not None:
        escaped = (re.sub(r"([\\{}\[\]*?,])", r"\\\1", name) for name in names)
        reader = reader.option("pathGlobFilter", "{" + ",".join(escaped) + "}")
    return reader.parquet(landing)


@contextmanager
def at_most_state_tasks(spark: SparkSession, most: int | None) -> Iterator[None]:
    """Streams started inside spread their state over at most so many tasks; the session's setting is put back after."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    if most is not None:
        spark.conf.set(name, str(min(most, int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything landed so far in micro-batches, then stop; progress stays in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def versioned_sink(target: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing a micro-batch's changed keys under its batch id (a rerun overwrites)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/updates/batch_id={batch_id}")
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            newest = latest_versions(batch.sparkSession, target, keys, before=batch_id + 1)
            newest.write.mode("overwrite").parquet(f"{target}/merged/upto={batch_id}")

    return write


def _numbers(spark: SparkSession, folder: str, prefix: str, complete: bool = False) -> list[int]:
    """Numbers of the folders named prefix=number; complete leaves out those whose write has not finished."""
    numbers = [int(name.removeprefix(prefix)) for name in file_names(spark, folder) if name.startswith(prefix)]
    return [n for n in numbers if not complete or "_SUCCESS" in file_names(spark, f"{folder}/{prefix}{n}")]


def latest_versions(spark: SparkSession, target: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The newest written version of every key of a versioned sink, or the newest before a micro-batch."""
    batches = [n for n in _numbers(spark, f"{target}/updates", "batch_id=") if before is None or n < before]
    # A merge of the micro-batch that is running may be left over from a stopped run.
    merged = max((n for n in _numbers(spark, f"{target}/merged", "upto=", complete=True) if n < max(batches)), default=-1)
    updates = spark.read.option("basePath", f"{target}/updates").parquet(
        *(f"{target}/updates/batch_id={n}" for n in sorted(batches) if n > merged)
    )
    if merged >= 0:
        old = spark.read.parquet(f"{target}/merged/upto={merged}")
        updates = updates.unionByName(old.withColumn("batch_id", F.lit(merged)))
    # The newest version is found by partial aggregation, before any shuffle.
    values = [name for name in updates.columns if name not in (*keys, "batch_id")]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_newest"))
    return newest.select(*keys, "_newest.*").select([name for name in updates.columns if name != "batch_id"])


# ---- monthly net sales per country --------------------------------------------------------------

_TOTALS_KEYS = ["month", "country", "CCINHUUID"]


def period_totals_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregate of net lines per (month, country, invoice)."""
    net = net_lines(lines).withColumn("country", or_empty("TCOUNTRY_CODE"))
    return net.groupBy(*_TOTALS_KEYS).agg(
        F.sum("amount").alias("sales"),
        F.sum("cost").alias("cost"),
        F.sum("qty").alias("qty"),
        F.count(F.lit(1)).alias("lines"),
    )


def stream_period_totals(lines: DataFrame, target: str, checkpoint: str, state_tasks: int | None = None) -> None:
    """Run the totals stream over everything landed so far."""
    writer = period_totals_updates(lines).writeStream.outputMode("update").foreachBatch(versioned_sink(target, _TOTALS_KEYS))
    with at_most_state_tasks(lines.sparkSession, state_tasks):
        run_until_caught_up(writer, checkpoint)


def period_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current monthly net sales, cost, quantity, lines and invoices per country."""
    per_invoice = latest_versions(spark, target, _TOTALS_KEYS)
    return per_invoice.groupBy("month", "country").agg(
        F.sum("sales").alias("sales"),
        F.sum("cost").alias("cost"),
        F.sum("qty").alias("qty"),
        F.sum("lines").alias("lines"),
        F.count("CCINHUUID").alias("invoices"),
    )


# ---- each distinct line once ----------------------------------------------------------------------


def stream_distinct_lines(lines: DataFrame, target: str, checkpoint: str, state_tasks: int | None = None) -> None:
    """Append every line not seen before to the Parquet sink at ``target`` (NULLs compare equal).

    The state keeps 32 bytes of each line, a hash of its text in JSON, which tells NULL from ''.
    """
    row = F.unhex(F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256))
    distinct = lines.withColumn("_row", row).dropDuplicates(["_row"]).drop("_row")
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", target)
    with at_most_state_tasks(lines.sparkSession, state_tasks):
        run_until_caught_up(writer, checkpoint)


def distinct_lines(spark: SparkSession, target: str) -> DataFrame:
    """The committed lines of the deduplicating sink (its commit log hides files of unfinished batches)."""
    return spark.read.parquet(target)


# ---- fiscal month close ---------------------------------------------------------------------------


def close_instant(month: F.Column, grace_days: int) -> F.Column:
    """00:00 of the month's last day plus ``grace_days`` days."""
    last = F.last_day(month)
    midnight = F.make_timestamp_ntz(F.year(last), F.month(last), F.dayofmonth(last), F.lit(0), F.lit(0), F.lit(0))
    return midnight + F.expr(f"INTERVAL {grace_days} DAYS")


def month_close_updates(lines: DataFrame, grace_days: int = 30) -> DataFrame:
    """Streaming aggregate per month of lines posted by the close and after it, with the latest posting seen."""
    posted = net_lines(lines).withColumn("posted", wire_timestamp("CPOSTDATE")).where(F.col("posted").isNotNull())
    in_time = F.col("posted") <= close_instant(F.col("month"), grace_days)
    return posted.groupBy("month").agg(
        F.sum(F.when(in_time, F.col("amount"))).alias("closed_sales"),
        F.count(F.when(in_time, F.lit(1))).alias("closed_lines"),
        F.sum(F.when(~in_time, F.col("amount"))).alias("late_sales"),
        F.count(F.when(~in_time, F.lit(1))).alias("late_lines"),
        F.max("posted").alias("last_posted"),
    )


def month_close_sink(target: str, grace_days: int) -> Callable[[DataFrame, int], None]:
    """Write changed months, then record the months that closed with this micro-batch.

    Event time is the latest posting seen over all months; a month closes
    once it passes the month's close instant. Closing is recorded once per
    month, under the batch that closed it (a rerun of the batch rewrites it).
    """
    write_updates = versioned_sink(target, ["month"])

    def write(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, batch_id)
        spark = batch.sparkSession
        months = latest_versions(spark, target, ["month"])
        event_time = months.agg(F.max("last_posted")).first()[0]
        closing = months.where(F.lit(event_time) > close_instant(F.col("month"), grace_days))
        closed_path = f"{target}/closed"
        if any(n < batch_id for n in _numbers(spark, closed_path, "batch_id=")):
            earlier = spark.read.parquet(closed_path).where(F.col("batch_id") < batch_id).select("month")
            closing = closing.join(earlier, "month", "left_anti")
        closing.select(
            "month", "closed_sales", "closed_lines", F.lit(event_time).alias("closed_at_event_time")
        ).write.mode("overwrite").parquet(f"{closed_path}/batch_id={batch_id}")

    return write


def stream_month_close(lines: DataFrame, target: str, checkpoint: str, grace_days: int = 30) -> None:
    """Run the month-close stream over everything landed so far."""
    updates = month_close_updates(lines, grace_days)
    writer = updates.writeStream.outputMode("update").foreachBatch(month_close_sink(target, grace_days))
    with at_most_state_tasks(lines.sparkSession, MONTH_TASKS):
        run_until_caught_up(writer, checkpoint)


def month_close_totals(spark: SparkSession, target: str) -> DataFrame:
    """Per month: totals of lines posted by the close and of lines posted after it."""
    return latest_versions(spark, target, ["month"]).select(
        "month", "closed_sales", "closed_lines", "late_sales", "late_lines"
    )


def closed_months(spark: SparkSession, target: str) -> DataFrame:
    """Months closed so far, with the micro-batch that closed each and its closed totals at that point."""
    return spark.read.parquet(f"{target}/closed")
