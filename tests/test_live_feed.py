"""Requests to the live service and how its answers end a read; all answers are made up for the tests."""

from __future__ import annotations

import io
from urllib.parse import parse_qs, urlsplit

import pytest

from feedyard.sources import live_feed
from feedyard.sources.live_feed import FeedError, LiveFeed, LiveFeedReader, PageSeries

ATOM = '<feed xmlns="http://www.w3.org/2005/Atom" xmlns:m="http://schemas.microsoft.com/ado/2007/08/dataservices/metadata">{}</feed>'
ENTRY = "<entry><content><m:properties><m:CPRODUCT_ID>{}</m:CPRODUCT_ID></m:properties></content></entry>"


class Shelf(LiveFeed):
    """Answers from a list of products and notes what was asked."""

    def __init__(self, n: int, top: int, partitions: int):
        super().__init__({"feed": "inventory", "top": str(top), "partitions": str(partitions)})
        self.products, self.asked = [f"P{i}" for i in range(n)], []

    def fetch(self, skip, top):
        self.asked.append(skip)
        return 200, ATOM.format("".join(map(ENTRY.format, self.products[skip : skip + top]))).encode()


@pytest.mark.parametrize("n", [0, 1, 5, 6, 23])
def test_partitions_share_the_pages_and_stop_after_a_short_one(n):
    shelf = Shelf(n, top=3, partitions=4)
    reader = LiveFeedReader(shelf)
    batches = [batch for part in reader.partitions() for batch in reader.read(part)]
    rows = [dict(row)["CPRODUCT_ID"] for batch in batches for row in batch.column("properties").to_pylist()]
    assert sorted(rows) == sorted(shelf.products)
    assert len(shelf.asked) == len(set(shelf.asked)) <= n // 3 + 4


def test_requests_name_fields_filter_and_page(monkeypatch):
    seen = []

    def answer(request, timeout):
        seen.append(request)
        found = io.BytesIO(b"x")
        found.status = 200
        return found

    monkeypatch.setattr(live_feed.urllib.request, "urlopen", answer)
    options = {"feed": "inventory", "url": "https://erp.example/stock", "filter": "PAR_SEL_SPA_ID eq '250'", "user": "u", "password": "p"}
    assert LiveFeed(options).fetch(20, 10) == (200, b"x")
    asked = parse_qs(urlsplit(seen[0].full_url).query)
    assert asked == {
        "$select": ["CPRODUCT_ID,KCZDF91AEE1AD2B1DE80EEC9B"], "$filter": ["PAR_SEL_SPA_ID eq '250'"], "$top": ["10"], "$skip": ["20"],
    }
    assert seen[0].get_header("Authorization") == "Basic dTpw"
    with pytest.raises(FeedError, match="no feed page"):
        list(LiveFeedReader(LiveFeed(options)).read(PageSeries(0, 1)))


def test_a_service_that_ignores_the_page_size_fails_the_read():
    shelf = Shelf(9, top=3, partitions=1)
    shelf.fetch = lambda skip, top: (200, ATOM.format(ENTRY.format("P") * 9).encode())
    with pytest.raises(FeedError, match="ignores top"):
        list(LiveFeedReader(shelf).read(PageSeries(0, 1)))
