"""Read report feeds from a live OData service, page by page, in parallel.

The service answers a request for ``top`` rows after the first ``skip`` with one Atom page. It gives no
row count: only a page with fewer than ``top`` entries tells that the feed has ended. Partition i of n
therefore reads the pages i, i + n, i + 2n, ... until one of them is short, so n requests at most run past
the end, and no partition waits for another.

Any answer but a complete Atom feed with status 200 fails the read, as taking it for the end would lose
rows. A task that Spark runs again fetches its pages again.
"""

from __future__ import annotations

import base64
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from feedyard.feeds import FEEDS
from feedyard.sources.pages import FEED, parse_page

SCHEMA = "feed string, properties map<string,string>"
TIMEOUT_SECONDS = 300


class FeedError(RuntimeError):
    """The service answered a page request with anything but a feed page."""


@dataclass
class PageSeries(InputPartition):
    """Every step-th page, from the first one on."""

    first: int
    step: int


class LiveFeed(DataSource):
    """The data source ``live_feed``.

    Options: ``feed`` (a name in ``feedyard.feeds.FEEDS``), ``url`` of the report, ``filter`` (an OData
    condition that the service applies), ``top`` (rows a page; the feed's own page size if left out),
    ``partitions`` (series of pages, each read by one task), ``user`` and ``password``.

    A subclass may fetch pages in another way than by HTTP.
    """

    @classmethod
    def name(cls) -> str:
        return "live_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> LiveFeedReader:
        return LiveFeedReader(self)

    def fetch(self, skip: int, top: int) -> tuple[int, bytes]:
        """The status and the body that the service answers."""
        asked = {"$select": ",".join(FEEDS[self.options["feed"]].select), "$filter": self.options.get("filter"), "$top": top}
        if skip:
            asked["$skip"] = skip
        query = urlencode({k: v for k, v in asked.items() if v}, safe="$,()'", quote_via=quote)
        request = urllib.request.Request(f"{self.options['url']}?{query}")
        if "user" in self.options:
            login = f"{self.options['user']}:{self.options.get('password', '')}".encode()
            request.add_header("Authorization", f"Basic {base64.b64encode(login).decode()}")
        try:
            with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as answer:
                return answer.status, answer.read()
        except urllib.error.HTTPError as error:
            return error.code, b""


class LiveFeedReader(DataSourceReader):
    def __init__(self, source: LiveFeed):
        self.source = source
        self.feed = source.options["feed"]
        self.top = int(source.options.get("top") or FEEDS[self.feed].page_size)
        self.n = int(source.options.get("partitions", 8))
        if self.top < 1 or self.n < 1:
            raise ValueError("top and partitions must be at least 1")

    def partitions(self) -> list[PageSeries]:
        return [PageSeries(i, self.n) for i in range(self.n)]

    def read(self, partition: PageSeries) -> Iterator[pa.RecordBatch]:
        page = partition.first
        while True:
            n_entries, entries = self._page(page * self.top)
            yield _batch(self.feed, entries)
            if n_entries < self.top:
                return
            page += partition.step

    def _page(self, skip: int) -> tuple[int, list[tuple[int, list[str], list[str]]]]:
        status, body = self.source.fetch(skip, self.top)
        where = f"feed {self.feed}, skip {skip}, top {self.top}"
        if status != 200:
            raise FeedError(f"{where}: the service answered with status {status}")
        kind, n_entries, entries = parse_page(body)
        if kind != FEED:
            raise FeedError(f"{where}: the answer is no feed page ({kind})")
        if n_entries > self.top:
            raise FeedError(f"{where}: the page has {n_entries} entries, so the service ignores top")
        return n_entries, entries


def _batch(feed: str, entries: list[tuple[int, list[str], list[str]]]) -> pa.RecordBatch:
    ends = accumulate((len(keys) for _, keys, _ in entries), initial=0)
    names = pa.array(list(chain.from_iterable(keys for _, keys, _ in entries)), pa.string())
    texts = pa.array(list(chain.from_iterable(values for _, _, values in entries)), pa.string())
    properties = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), names, texts)
    return pa.RecordBatch.from_arrays([pa.array([feed] * len(entries), pa.string()), properties], ["feed", "properties"])


def read_live_feed(spark: SparkSession, feed: str, source: type[LiveFeed] = LiveFeed, **options: object) -> DataFrame:
    """All rows of a live feed (feed, properties), repeats kept; the options are those of :class:`LiveFeed`.

    An entry's properties map field names to text as sent; absent fields are missing from the map. Unless
    ``partitions`` is given, there are twice as many as the cluster has cores, so that all of them fetch pages.
    """
    spark.dataSource.register(source)
    given = {"partitions": str(2 * spark.sparkContext.defaultParallelism)}
    given |= {name: str(value) for name, value in options.items() if value is not None}
    return spark.read.format(source.name()).options(feed=feed, **given).load()


def as_columns(rows: DataFrame, feed: str) -> DataFrame:
    """Live rows of one feed with a text column for each selected field, null where the field is absent."""

    def value(name: str) -> Column:
        return F.try_element_at("properties", F.lit(name)).alias(name)

    return rows.select(*map(value, FEEDS[feed].select))
