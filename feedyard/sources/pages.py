"""Decode recorded feed pages (Atom XML with OData properties) into rows.

A recorded page is one HTTP response of a paged feed request. Only the XML
parse itself runs in Python, inside ``mapInArrow``; selecting pages, hashing
bodies and everything after the parse stays in the JVM. A task hands on the
rows of each page before it parses the next, so it holds one decoded page at
a time, however many pages it reads.

``decode_pages`` yields, per page, one summary row (``entry_no`` NULL) with the
page's kind, entry count and count of entries holding properties, plus one row
per entry holding properties, with its fields as two parallel arrays (turned
into a map JVM-side).
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

ATOM_NS = "{http://www.w3.org/2005/Atom}"
METADATA_NS = "{http://schemas.microsoft.com/ado/2007/08/dataservices/metadata}"

# Page kinds a parse can give.
FEED = "feed"
MALFORMED = "malformed"
NOT_A_FEED = "not_a_feed"

# Rows of a page that are handed on together.
ROWS_AT_ONCE = 2000

DECODED_FIELDS = [
    StructField("kind", StringType()),
    StructField("n_entries", IntegerType()),
    StructField("n_rows", IntegerType()),
    StructField("entry_no", IntegerType()),
    StructField("keys", ArrayType(StringType())),
    StructField("values", ArrayType(StringType())),
]


def parse_page(body: str | bytes) -> tuple[str, int, list[tuple[int, list[str], list[str]]]]:
    """Parse one page body: its kind, entry count and the entries that hold properties.

    An entry's properties are its ``content/m:properties`` children by local
    name; a field repeated within an entry keeps its first occurrence, and an
    empty or ``m:null`` field gives ''. Text is unescaped and otherwise kept.
    """
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return MALFORMED, 0, []
    if root.tag != ATOM_NS + "feed":
        return NOT_A_FEED, 0, []
    entries = root.findall(ATOM_NS + "entry")
    out = []
    names: dict[str, str] = {}
    for entry_no, entry in enumerate(entries):
        props = entry.find(f"{ATOM_NS}content/{METADATA_NS}properties")
        if props is None:
            continue
        found: dict[str, str] = {}
        for field in props:
            name = names.get(field.tag)
            if name is None:
                name = names[field.tag] = field.tag.rsplit("}", 1)[-1]
            if name in found:
                continue
            if field.attrib and field.get(METADATA_NS + "null") == "true":
                found[name] = ""
            else:
                found[name] = "".join(field.itertext()) if len(field) else field.text or ""
        out.append((entry_no, list(found), list(found.values())))
    return FEED, len(entries), out


def _decode_batches(passthrough: list[str], with_entries: bool):
    def rows_of(page: pa.RecordBatch, summary: tuple[str | None, int, int], lines: list[tuple]) -> pa.RecordBatch:
        entry_no, keys, values = zip(*lines)
        first = pa.array([0] * len(lines), pa.int32())
        copied = [page.column(name).take(first) for name in passthrough]
        kind, n_entries, n_rows = ([value] * len(lines) for value in summary)
        decoded = [
            pa.array(kind, pa.string()),
            pa.array(n_entries, pa.int32()),
            pa.array(n_rows, pa.int32()),
            pa.array(entry_no, pa.int32()),
            pa.array(keys, pa.list_(pa.string())),
            pa.array(values, pa.list_(pa.string())),
        ]
        return pa.RecordBatch.from_arrays([*copied, *decoded], [*passthrough, *(f.name for f in DECODED_FIELDS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                page = batch.slice(i, 1)
                body = page.column("body")[0].as_py()
                kind, n_entries, entries = (None, 0, []) if body is None else parse_page(body)
                lines = [(None, None, None)] + (entries if with_entries else [])
                for start in range(0, len(lines), ROWS_AT_ONCE):
                    yield rows_of(page, (kind, n_entries, len(entries)), lines[start : start + ROWS_AT_ONCE])

    return run


def decode_pages(pages: DataFrame, passthrough: list[str], with_entries: bool = True) -> DataFrame:
    """Parse the ``body`` of every page; ``passthrough`` columns are copied to each output row.

    Output: the passthrough columns, ``kind`` (NULL for a NULL body), ``n_entries``, ``n_rows``,
    ``entry_no`` (NULL on the page's summary row) and ``properties`` (map of field to text, NULL on
    the summary row). Without entries there are summary rows only.
    """
    src = pages.select(*passthrough, "body")
    schema = StructType([f for f in src.schema.fields if f.name in passthrough] + DECODED_FIELDS)
    decoded = src.mapInArrow(_decode_batches(passthrough, with_entries), schema)
    return decoded.withColumn(
        "properties", F.when(F.col("entry_no").isNotNull(), F.map_from_arrays("keys", "values"))
    ).drop("keys", "values")


def page_summaries(decoded: DataFrame) -> DataFrame:
    """The summary row of each decoded page."""
    return decoded.where(F.col("entry_no").isNull()).drop("entry_no", "properties")


def page_entries(decoded: DataFrame) -> DataFrame:
    """The entry rows (entries with properties) of decoded pages."""
    return decoded.where(F.col("entry_no").isNotNull()).drop("n_entries", "n_rows")


def readable_entries(pages: DataFrame, passthrough: list[str]) -> DataFrame:
    """Entries with properties of every page with status 200 that parses as an Atom feed."""
    ok = pages.where(F.col("status") == 200)
    return page_entries(decode_pages(ok, passthrough)).where(F.col("kind") == FEED).drop("kind")

