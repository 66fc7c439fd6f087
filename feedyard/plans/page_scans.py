"""Recorded paged scans: decide each capture, decode its entries, infer field types, write typed tables.

A capture is one paged read of a feed: requests at skip 0, top, 2*top, ...
until a page holds fewer than ``top`` entries. The recorded responses sit in
``feed_pages``; a page may have been fetched more than once.

Every response is parsed once, where it is read, into a summary row and its
entries, which are written to the checkpoint folder. All decisions are then
relational work over the narrow summary rows: the latest response per
(capture, skip) is picked with a window (differing responses at the same
latest instant are a conflict), and per capture the first missing page, the
first failing page and the first short page fix how far the scan reaches and
whether it succeeds. Page bodies are never shuffled, and no job gathers a
capture's pages into one row.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard import feeds
from feedyard.session import new_work_dir
from feedyard.sources.pages import FEED, decode_pages, page_entries, page_summaries, readable_entries
from feedyard.sources.tables import read_table

log = logging.getLogger(__name__)

# Outcomes of a capture, in the order a page is checked.
CONFLICT = "conflict"
MISSING_PAGE = "missing_page"
HTTP_ERROR = "http_error"
OK = "ok"

_PAGE_META = ["capture_id", "feed", "top", "skip", "fetched_at", "status"]


def parse_responses(pages: DataFrame, with_entries: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each response once: a summary row, and a row for each of its entries with properties.

    ``response`` names the response in all of its rows. The names are new on every evaluation, so write
    the rows before using them twice. The columns in ``keep`` are passed on.
    """
    answer = F.sha2(F.concat_ws("|", F.col("status").cast("string"), "body"), 256)
    marked = pages.select(
        *_PAGE_META,
        *keep,
        F.expr("uuid()").alias("response"),
        answer.alias("answer"),
        F.when(F.col("status") == 200, F.col("body")).alias("body"),
    )
    return decode_pages(marked, [*_PAGE_META, *keep, "response", "answer"], with_entries)


def latest_responses(summaries: DataFrame) -> DataFrame:
    """The latest response per (capture_id, skip), and whether differing responses tie for it."""
    by_skip = Window.partitionBy("capture_id", "skip")
    latest = summaries.withColumn("latest_at", F.max("fetched_at").over(by_skip)).where("fetched_at = latest_at")
    return (
        latest.withColumn("conflict", F.min("answer").over(by_skip) != F.max("answer").over(by_skip))
        .withColumn("rank", F.row_number().over(by_skip.orderBy("response")))
        .where("rank = 1")
        .drop("rank", "latest_at", "answer")
    )


def decide_captures(summaries: DataFrame) -> DataFrame:
    """Per capture: how far its scan reaches, what it counted and its outcome.

    ``summaries`` has one row per scan position (``capture_id``, ``feed``,
    ``top``, ``skip``, ``status``, ``conflict``, ``kind``, ``n_entries``,
    ``n_rows``). Output: capture_id, feed, top, pages_read, entries, rows,
    outcome, failed_skip and ``last_ok_skip`` (largest skip whose entries are
    published; NULL for a failed capture).
    """
    # Pages off the grid of skips are never asked for, but their capture counts.
    on_grid = F.when(F.col("top") > 0, F.col("skip") % F.greatest("top", F.lit(1)) == 0)
    k = F.when(on_grid, F.call_function("div", F.col("skip"), F.greatest("top", F.lit(1))))
    problem = (
        F.when(F.col("conflict"), F.lit(CONFLICT))
        .when(F.col("status") != 200, F.lit(HTTP_ERROR))
        .when(F.col("kind") != FEED, F.col("kind"))
    )
    captures = summaries.groupBy("capture_id").agg(F.max("feed").alias("feed"), F.max("top").alias("top"))
    pages = (
        summaries.withColumn("k", k)
        .where("k IS NOT NULL")
        .withColumn("problem", problem)
        .withColumn("stops", F.col("problem").isNotNull() | (F.col("n_entries") < F.col("top")))
        .select("capture_id", "k", "problem", "stops", "n_entries", "n_rows")
    )
    # Positions right after a present page that hold no page; the smallest is the first gap
    # unless position 0 itself is missing.
    present = pages.select("capture_id", "k")
    gaps = (
        present.select("capture_id", (F.col("k") + 1).alias("k"))
        .join(present, ["capture_id", "k"], "left_anti")
        .groupBy("capture_id")
        .agg(F.min("k").alias("first_gap"))
    )
    per_capture = (
        pages.groupBy("capture_id")
        .agg(F.min("k").alias("first_k"), F.min(F.when(F.col("stops"), F.col("k"))).alias("stop_k"))
        .join(gaps, "capture_id")
        .join(captures, "capture_id", "right")
        .withColumn("first_missing", F.when(F.col("first_k") == 0, F.col("first_gap")).otherwise(F.lit(0).cast("long")))
    )
    stop_problem = pages.select("capture_id", F.col("k").alias("stop_k"), F.col("problem").alias("stop_problem"))
    missing_first = F.col("stop_k").isNull() | (F.col("first_missing") < F.col("stop_k"))
    decided = (
        per_capture.join(stop_problem, ["capture_id", "stop_k"], "left")
        .withColumn("outcome", F.when(missing_first, F.lit(MISSING_PAGE)).otherwise(F.coalesce("stop_problem", F.lit(OK))))
        .withColumn("last_k", F.when(missing_first, F.col("first_missing")).otherwise(F.col("stop_k")))
        .withColumn("counted_to", F.when(F.col("outcome") == OK, F.col("last_k")).otherwise(F.col("last_k") - 1))
    )
    # Entries and rows on the pages the scan counted: a join back onto the pages, summed per capture.
    counted = (
        pages.join(decided.select("capture_id", "counted_to"), "capture_id")
        .where(F.col("k") <= F.col("counted_to"))
        .groupBy("capture_id")
        .agg(F.sum("n_entries").cast("long").alias("entries"), F.sum("n_rows").cast("long").alias("rows"))
    )
    return decided.join(counted, "capture_id", "left").select(
        "capture_id",
        "feed",
        "top",
        (F.col("last_k") + 1).alias("pages_read"),
        F.coalesce("entries", F.lit(0).cast("long")).alias("entries"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        "outcome",
        F.when(F.col("outcome") != OK, F.col("last_k") * F.col("top")).alias("failed_skip"),
        F.when(F.col("outcome") == OK, F.col("last_k") * F.col("top")).alias("last_ok_skip"),
    )


@dataclass
class Scan:
    """Parsed responses, the latest one of each scan position, and what was decided about each capture."""

    parsed: DataFrame
    latest: DataFrame
    decisions: DataFrame


def scan_pages(spark: SparkSession, pages: DataFrame, with_entries: bool = True) -> Scan:
    """Parse recorded pages, write them to the checkpoint folder, and decide their captures."""
    target = new_work_dir(spark, "parsed-pages")
    parse_responses(pages, with_entries).write.parquet(target)
    parsed = spark.read.parquet(target)
    latest = latest_responses(page_summaries(parsed))
    return Scan(parsed, latest, decide_captures(latest))


def scanned_responses(latest: DataFrame, decisions: DataFrame) -> DataFrame:
    """The responses that successful scans reached."""
    ok = decisions.where(F.col("outcome") == OK).select("capture_id", "last_ok_skip")
    on_grid = F.col("skip") % F.greatest("top", F.lit(1)) == 0
    return latest.join(ok, "capture_id").where(on_grid & (F.col("skip") <= F.col("last_ok_skip"))).select("capture_id", "response")


def entries_of(parsed: DataFrame, responses: DataFrame) -> DataFrame:
    """The entries of some responses."""
    entries = page_entries(parsed).join(responses.select("response"), "response")
    return entries.select("capture_id", "feed", "skip", "entry_no", "properties")


def paged_scan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entry with properties of each successful paged capture; failed captures give none."""
    scan = scan_pages(spark, read_table(spark, folder, "feed_pages"))
    return entries_of(scan.parsed, scanned_responses(scan.latest, scan.decisions))


def page_validation(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Validate every capture; failed captures and their recorded pages go to a quarantine folder."""
    pages = read_table(spark, folder, "feed_pages")
    decisions = scan_pages(spark, pages, with_entries=False).decisions
    decisions = decisions.drop("last_ok_skip").checkpoint(eager=True)
    failed = decisions.where(F.col("outcome") != OK)
    target = quarantine or new_work_dir(spark, "page-quarantine")
    (
        pages.join(failed.select("capture_id", "outcome", "failed_skip"), "capture_id")
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(target)
    )
    return decisions


def capped_scan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each capture read as one capped request: the entries of its skip-0 page, and whether the cap was hit."""
    scan = scan_pages(spark, read_table(spark, folder, "feed_pages").where(F.col("skip") == 0))
    first = scan.latest.where(~F.col("conflict") & (F.col("kind") == FEED))
    first = first.select("response", (F.col("n_entries") == F.col("top")).alias("cap_reached"))
    capped = first.where("cap_reached").count()
    if capped:
        log.warning("%d captures returned exactly their cap of entries; later entries were not read", capped)
    entries = page_entries(scan.parsed).join(first, "response")
    return entries.select("capture_id", "feed", "entry_no", "properties", "cap_reached")


def page_properties_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entry property of every readable page, any feed, no declared schema."""
    entries = readable_entries(read_table(spark, folder, "feed_pages"), ["page_id", "feed"])
    return entries.select("page_id", "feed", "entry_no", F.explode("properties").alias("field", "value"))


def decode_pages_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable sales page decoded with the fixed sales field map, absent fields defaulted."""
    pages = read_table(spark, folder, "feed_pages").where(F.col("feed") == "sales")
    entries = readable_entries(pages, ["page_id"])
    spec = feeds.FEEDS["sales"]
    cols = [
        F.coalesce(F.try_element_at("properties", F.lit(wire)), F.lit(spec.defaults[wire])).alias(target)
        for wire, target in spec.field_map.items()
    ]
    return entries.select("page_id", "entry_no", *cols)


# Type rules for inferred fields, checked in this order over non-empty values. Digits after a leading
# zero are a code, such as 007, and no number.
_BIGINT_TEXT = r"\A-?(0|[1-9][0-9]*)\z"
_DECIMAL_TEXT = r"\A[+-]?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_types(entries: DataFrame) -> DataFrame:
    """One Spark type per (feed, field) that fits all values in ``entries`` (feed, skip, properties)."""
    props = entries.select("feed", "skip", F.explode("properties").alias("field", "value"))
    filled = F.col("value") != ""
    agg = props.groupBy("feed", "field").agg(
        F.min("skip").alias("first_page"),
        F.count(F.when(filled, 1)).alias("filled"),
        F.bool_and(F.when(filled, F.col("value").isin("true", "false"))).alias("all_bool"),
        F.bool_and(
            F.when(filled, F.col("value").rlike(_BIGINT_TEXT) & F.col("value").try_cast("bigint").isNotNull())
        ).alias("all_bigint"),
        F.bool_and(F.when(filled, F.col("value").rlike(_DECIMAL_TEXT))).alias("all_double"),
    )
    spark_type = (
        F.when(F.col("filled") == 0, F.lit("string"))
        .when(F.col("all_bool"), F.lit("boolean"))
        .when(F.col("all_bigint"), F.lit("bigint"))
        .when(F.col("all_double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return agg.select("feed", "field", spark_type.alias("spark_type"), "first_page")


def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One Spark type per (feed, field), inferred from all readable pages of the feed at once."""
    return infer_types(readable_entries(read_table(spark, folder, "feed_pages"), ["page_id", "feed", "skip"]))


ENTRY_KEY = ["capture_id", "skip", "entry_no"]


def write_typed_tables(spark: SparkSession, pages: DataFrame, target: str) -> None:
    """Write a table for each feed without a fixed schema: ``<target>/<feed>``, a row per scanned entry.

    Types are inferred once for the whole feed, from all of its readable pages, so a field that appears
    late is a column for every row. Fields that are declared as text stay text. Absent and empty values
    are NULL. Only the names and types of fields reach the driver.
    """
    scan = scan_pages(spark, pages.where(F.col("feed").isin(list(feeds.INFERRED_FEEDS))))
    types: dict[str, dict[str, str]] = {feed: {} for feed in feeds.INFERRED_FEEDS}
    for feed, field, spark_type, _ in infer_types(page_entries(scan.parsed)).orderBy("feed", "field").collect():
        types[feed][field] = "string" if field in feeds.INFERRED_FEEDS[feed] else spark_type
    entries = entries_of(scan.parsed, scanned_responses(scan.latest, scan.decisions))
    for feed, fields in types.items():
        columns = [_typed_value(field, spark_type).alias(field) for field, spark_type in fields.items()]
        entries.where(F.col("feed") == feed).select(*ENTRY_KEY, *columns).write.parquet(f"{target}/{feed}")


def _typed_value(field: str, spark_type: str) -> Column:
    text = F.try_element_at("properties", F.lit(field))
    return F.when(text != "", text).cast(spark_type)


def typed_values(spark: SparkSession, target: str) -> DataFrame:
    """All values in the typed tables at ``target``: a row per entry and field that is not NULL."""
    kinds = ["boolean", "bigint", "double", "string"]
    tables = []
    for feed in feeds.INFERRED_FEEDS:
        table = spark.read.parquet(f"{target}/{feed}")
        cells = []
        for name, kind in table.dtypes[len(ENTRY_KEY) :]:
            values = [(F.col(f"`{name}`") if k == kind else F.lit(None).cast(k)).alias(f"{k}_value") for k in kinds]
            cells.append(F.struct(F.lit(name).alias("field"), F.lit(kind).alias("type"), *values))
        if cells:
            keys = ["capture_id", F.lit(feed).alias("feed"), "skip", "entry_no"]
            tables.append(table.select(*keys, F.inline(F.array(*cells))))
    if not tables:
        columns = ", ".join(f"{k}_value {k}" for k in kinds)
        return spark.createDataFrame([], f"capture_id long, feed string, skip long, entry_no int, field string, type string, {columns}")
    return reduce(DataFrame.unionAll, tables).where(F.coalesce(*(F.col(f"{k}_value").cast("string") for k in kinds)).isNotNull())


def typed_feed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed tables of the recorded feeds and list the values that they hold."""
    target = new_work_dir(spark, "typed-feeds")
    write_typed_tables(spark, read_table(spark, folder, "feed_pages"), target)
    return typed_values(spark, target)
