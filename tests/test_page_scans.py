"""Recorded page decoding and paged-scan decisions against a plain-Python rendering of the rules."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedyard.plans import page_scans
from feedyard.sources import pages as page_source
from feedyard.sources.pages import FEED, MALFORMED, NOT_A_FEED, parse_page
from feedyard.streaming import page_ingest
from feedyard.streaming.sales_streams import read_landing
from tests.conftest import assert_same_rows

NS = (
    'xmlns="http://www.w3.org/2005/Atom" '
    'xmlns:d="http://schemas.microsoft.com/ado/2007/08/dataservices" '
    'xmlns:m="http://schemas.microsoft.com/ado/2007/08/dataservices/metadata"'
)


def feed(*entries: str) -> str:
    return f"<feed {NS}>" + "".join(entries) + "</feed>"


def entry(**fields: str | None) -> str:
    props = "".join(
        f'<d:{k} m:null="true"/>' if v is None else f"<d:{k}>{v}</d:{k}>" for k, v in fields.items()
    )
    return f'<entry><content type="application/xml"><m:properties>{props}</m:properties></content></entry>'


BARE_ENTRY = "<entry><title>no properties</title></entry>"


def test_parse_page_kinds_and_values():
    # made-up page: escaped text, kept white space, a null field, a repeated field, an entry without properties
    body = feed(
        entry(A="x &amp; y", B="  padded ", C=None),
        BARE_ENTRY,
        "<entry><content><m:properties><d:A>first</d:A><d:A>second</d:A></m:properties></content></entry>",
    )
    kind, n_entries, rows = parse_page(body)
    assert kind == FEED and n_entries == 3
    assert rows == [(0, ["A", "B", "C"], ["x & y", "  padded ", ""]), (2, ["A"], ["first"])]
    assert parse_page("<feed><entry>")[0] == MALFORMED
    assert parse_page('<error xmlns="http://www.w3.org/2005/Atom"/>')[0] == NOT_A_FEED


def _latest(group: pd.DataFrame) -> tuple[pd.Series, bool]:
    latest = group[group.fetched_at == group.fetched_at.max()]
    conflict = latest[["status", "body"]].drop_duplicates().shape[0] > 1
    return latest.sort_values("page_id").iloc[0], conflict


def brute_force_scans(pages: pd.DataFrame):
    """Per capture: the validation row and the published entries, by walking the pages in order."""
    decisions, published = [], []
    for cid, cap in pages.groupby("capture_id"):
        top, feed_name = int(cap.top.max()), cap.feed.iloc[0]
        by_skip = {int(s): _latest(g) for s, g in cap.groupby("skip")}
        k = entries = rows = 0
        kept = []
        while True:
            skip = k * top
            if skip not in by_skip:
                outcome = "missing_page"
                break
            page, conflict = by_skip[skip]
            if conflict:
                outcome = "conflict"
                break
            if page.status != 200:
                outcome = "http_error"
                break
            kind, n_entries, ents = parse_page(page.body)
            if kind != FEED:
                outcome = kind
                break
            entries += n_entries
            rows += len(ents)
            kept += [(cid, feed_name, skip, no, dict(zip(keys, values))) for no, keys, values in ents]
            if n_entries < top:
                outcome = "ok"
                break
            k += 1
        decisions.append((cid, feed_name, top, k + 1, entries, rows, outcome, None if outcome == "ok" else k * top))
        if outcome == "ok":
            published += kept
    return decisions, published


def _made_up_pages(folder: str) -> str:
    """A feed_pages table with one capture of each outcome (made up for the test)."""
    t0 = dt.datetime(2026, 1, 1)
    full = feed(*[entry(N=str(i)) for i in range(2)])
    short = feed(entry(N="9"), BARE_ENTRY)
    rows = [
        # 0: ok; skip 4 fetched twice and the later, short copy wins, so skip 6 is never read
        (0, 0, "sales", 2, 0, t0, 200, full),
        (1, 0, "sales", 2, 2, t0, 200, full),
        (2, 0, "sales", 2, 4, t0, 200, full),
        (3, 0, "sales", 2, 4, t0 + dt.timedelta(seconds=5), 200, feed(entry(N="late"))),
        (4, 0, "sales", 2, 6, t0, 200, full),
        # 1: conflicting copies at the same latest instant
        (5, 1, "sales", 2, 0, t0, 200, full),
        (6, 1, "sales", 2, 0, t0, 200, short),
        # 2: skip 2 missing
        (7, 2, "deliveries", 2, 0, t0, 200, full),
        (8, 2, "deliveries", 2, 4, t0, 200, short),
        # 3: an error page after a good one
        (9, 3, "deliveries", 2, 0, t0, 200, full),
        (10, 3, "deliveries", 2, 2, t0, 500, "oops"),
        # 4: not well-formed, 5: not a feed
        (11, 4, "inventory", 2, 0, t0, 200, "<feed"),
        (12, 5, "inventory", 2, 0, t0, 200, f"<error {NS}/>"),
        # 6: an exactly full page followed by an empty one; identical repeated copies are no conflict
        (13, 6, "sales", 2, 0, t0, 200, full),
        (14, 6, "sales", 2, 0, t0, 200, full),
        (15, 6, "sales", 2, 2, t0, 200, feed()),
        # 7: pages off the grid of skips only
        (16, 7, "sales", 2, 3, t0, 200, full),
        (17, 7, "sales", 2, 5, t0, 200, short),
    ]
    cols = ["page_id", "capture_id", "feed", "top", "skip", "fetched_at", "status", "body"]
    df = pd.DataFrame(rows, columns=cols).astype({"status": "int32", "fetched_at": "datetime64[us]"})
    pq.write_table(pa.Table.from_pandas(df, preserve_index=False), os.path.join(folder, "feed_pages.parquet"))
    return folder


@pytest.fixture(params=["small", "odd", "made_up"])
def pages_dir(request, small_dir, odd_dir, tmp_path):
    return {"small": small_dir, "odd": odd_dir}.get(request.param) or _made_up_pages(str(tmp_path))


def _pages(folder: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(folder, "feed_pages.parquet")).to_pandas()


def test_scan_decisions_and_rows(spark, pages_dir, tmp_path):
    decisions, published = brute_force_scans(_pages(pages_dir))
    quarantine = str(tmp_path / "quarantine")
    got = page_scans.page_validation(spark, pages_dir, quarantine=quarantine).collect()
    assert_same_rows([tuple(r) for r in got], decisions)
    rows = page_scans.paged_scan_rows(spark, pages_dir).collect()
    assert_same_rows([tuple(r) for r in rows], published)
    failed = {d[0] for d in decisions if d[6] != "ok"}
    if failed:
        held = spark.read.parquet(quarantine).select("capture_id").distinct().collect()
        assert {r[0] for r in held} == failed


def test_made_up_outcomes(spark, tmp_path):
    folder = _made_up_pages(str(tmp_path))
    got = {r.capture_id: (r.outcome, r.pages_read, r.entries, r.rows, r.failed_skip)
           for r in page_scans.page_validation(spark, folder, quarantine=str(tmp_path / "q")).collect()}
    assert got == {
        0: ("ok", 3, 5, 5, None),
        1: ("conflict", 1, 0, 0, 0),
        2: ("missing_page", 2, 2, 2, 2),
        3: ("http_error", 2, 2, 2, 2),
        4: ("malformed", 1, 0, 0, 0),
        5: ("not_a_feed", 1, 0, 0, 0),
        6: ("ok", 2, 2, 2, None),
        7: ("missing_page", 1, 0, 0, 0),
    }


def test_capped_scan_rows(spark, pages_dir):
    expected = []
    for cid, cap in _pages(pages_dir).groupby("capture_id"):
        first = cap[cap.skip == 0]
        if first.empty:
            continue
        page, conflict = _latest(first)
        if conflict or page.status != 200:
            continue
        kind, n_entries, ents = parse_page(page.body)
        if kind != FEED:
            continue
        top = int(page.top)
        expected += [(cid, page.feed, no, dict(zip(k, v)), n_entries == top) for no, k, v in ents]
    got = page_scans.capped_scan_rows(spark, pages_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected)


def _readable(folder: str):
    for page in _pages(folder).itertuples():
        if page.status != 200:
            continue
        kind, _, ents = parse_page(page.body)
        if kind == FEED:
            yield page, ents


def test_properties_long_and_mapped(spark, pages_dir):
    long_rows = [
        (p.page_id, p.feed, no, k, v) for p, ents in _readable(pages_dir) for no, keys, values in ents
        for k, v in zip(keys, values)
    ]
    got = page_scans.page_properties_long(spark, pages_dir).collect()
    assert_same_rows([tuple(r) for r in got], long_rows)

    spec = page_scans.feeds.FEEDS["sales"]
    mapped = []
    for p, ents in _readable(pages_dir):
        if p.feed != "sales":
            continue
        for no, keys, values in ents:
            props = dict(zip(keys, values))
            mapped.append((p.page_id, no, *[props.get(w, spec.defaults[w]) for w in spec.field_map]))
    got = page_scans.decode_pages_mapped(spark, pages_dir).collect()
    assert_same_rows([tuple(r) for r in got], mapped)


def _infer(values: list[str]) -> str:
    filled = [v for v in values if v != ""]
    if not filled:
        return "string"
    if all(v in ("true", "false") for v in filled):
        return "boolean"
    if all(re.fullmatch(r"-?(0|[1-9][0-9]*)", v) and -(2**63) <= int(v) < 2**63 for v in filled):
        return "bigint"
    if all(re.fullmatch(r"[+-]?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in filled):
        return "double"
    return "string"


def test_infer_feed_schema(spark, pages_dir):
    seen: dict[tuple[str, str], tuple[list[str], int]] = {}
    for p, ents in _readable(pages_dir):
        for _, keys, values in ents:
            for k, v in zip(keys, values):
                vals, first = seen.get((p.feed, k), ([], p.skip))
                vals.append(v)
                seen[(p.feed, k)] = (vals, min(first, p.skip))
    expected = [(f, k, _infer(vals), first) for (f, k), (vals, first) in seen.items()]
    got = page_scans.infer_feed_schema(spark, pages_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected)


def test_types_fit_whole_values(spark):
    # Made-up values: a line end, white space and leading zeros make text.
    values = {"A": ["7", "7\n"], "B": ["1", "-2"], "C": ["1.5", "2"], "D": ["007", ""], "E": ["true"], "F": ["", ""], "G": [" 1"]}
    rows = [("f", 0, {k: v[i] for k, v in values.items() if i < len(v)}) for i in range(2)]
    found = page_scans.infer_types(spark.createDataFrame(rows, "feed string, skip long, properties map<string,string>"))
    types = {r.field: r.spark_type for r in found.collect()}
    assert types == {"A": "string", "B": "bigint", "C": "double", "D": "string", "E": "boolean", "F": "string", "G": "string"}


def test_typed_tables_hold_every_scanned_value(spark, pages_dir):
    seen: dict[tuple[str, str], list[str]] = {}
    for p, ents in _readable(pages_dir):
        for _, keys, values in ents:
            for k, v in zip(keys, values):
                seen.setdefault((p.feed, k), []).append(v)
    declared = {("sales_orders", k) for k in ("CFISCALDDATES6F44DC8D81C7C41F", "CBP_INT_ID", "CDOC_ID")}
    parse = {"boolean": lambda v: v == "true", "bigint": int, "double": float, "string": str}
    expected = []
    for cid, name, skip, no, props in brute_force_scans(_pages(pages_dir))[1]:
        for k, v in props.items() if name in page_scans.feeds.INFERRED_FEEDS else ():
            kind = "string" if (name, k) in declared else _infer(seen[name, k])
            if v != "":
                expected.append((cid, name, skip, no, k, kind, *(parse[t](v) if t == kind else None for t in parse)))
    assert_same_rows([tuple(r) for r in page_scans.typed_feed_tables(spark, pages_dir).collect()], expected)


def test_stream_parses_each_page_once(spark, pages_dir, tmp_path):
    landing, target = tmp_path / "landing", str(tmp_path / "target")
    landing.mkdir()
    pages = pq.read_table(os.path.join(pages_dir, "feed_pages.parquet"))
    for part in range(3):
        pq.write_table(pages.take(list(range(part, pages.num_rows, 3))), landing / f"{part}.parquet")
        rows = read_landing(spark, str(landing), spark.read.parquet(str(landing)).schema, files_per_batch=1)
        page_ingest.stream_pages(rows, target, str(tmp_path / "checkpoint"))
    assert spark.read.parquet(f"{target}/parsed").where("entry_no IS NULL").count() == pages.num_rows
    decisions, published = brute_force_scans(_pages(pages_dir))
    assert_same_rows([tuple(r) for r in page_ingest.ingested_entries(spark, target).collect()], published)
    failed = {d[0]: d[6] for d in decisions if d[6] != "ok"}
    held = page_ingest.quarantined_pages(spark, target).select("capture_id", "outcome").distinct().collect()
    assert {r.capture_id: r.outcome for r in held} == failed


def test_stream_decides_captures_without_reading_staged_entries_again(spark, tmp_path, monkeypatch):
    # made-up pages: capture 1 is whole once its second page lands, capture 2 never gets its first page
    at = dt.datetime(2026, 1, 1)
    pages = [
        (1, 1, "sales", 1, 0, at, 200, feed(entry(A="1"))),
        (2, 2, "sales", 1, 1, at, 200, feed()),
        (3, 1, "sales", 1, 1, at, 200, feed()),
    ]
    kinds = "page_id long, capture_id long, feed string, top long, skip long, fetched_at timestamp_ntz, status int, body string"
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    read = []
    decide = page_ingest.decide_captures
    monkeypatch.setattr(page_ingest, "decide_captures", lambda latest: read.extend(latest.inputFiles()) or decide(latest))
    for wave in (pages[:2], pages[2:]):
        spark.createDataFrame(wave, kinds).coalesce(1).write.mode("append").parquet(landing)
        rows = read_landing(spark, landing, spark.read.parquet(landing).schema)
        page_ingest.stream_pages(rows, target, str(tmp_path / "checkpoint"))
    found = page_ingest.ingested_entries(spark, target).collect()
    assert [(r.capture_id, r.skip, r.properties) for r in found] == [(1, 0, {"A": "1"})]
    assert read and not [name for name in read if "/parsed/" in name]


def test_rows_of_a_page_are_handed_on_before_the_next_is_parsed(monkeypatch):
    parsed = []
    monkeypatch.setattr(page_source, "parse_page", lambda body: parsed.append(body) or parse_page(body))
    bodies = [feed(entry(A="1"), entry(A="2")), feed(entry(A="3")), None]
    batch = pa.RecordBatch.from_pydict({"page_id": [7, 8, 9], "body": bodies})
    seen = []
    for rows in page_source._decode_batches(["page_id"], True)(iter([batch])):
        seen += [(len(parsed), r["page_id"], r["n_entries"], r["values"]) for r in rows.to_pylist()]
    assert seen == [(1, 7, 2, None), (1, 7, 2, ["1"]), (1, 7, 2, ["2"]), (2, 8, 1, None), (2, 8, 1, ["3"]), (2, 9, 0, None)]
