"""Rules that only odd rows show, on small made-up tables with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from feedyard import feeds
from feedyard.functions.text import digits_or_null
from feedyard.operators.sales import posted_since
from feedyard.plans.feed_quality import write_quarantine
from feedyard.plans.models import connected_groups
from feedyard.plans.snapshots import deliveries_batch, logistics_batch, orders_batch
from feedyard.sinks.snapshot import read_snapshot, replace_snapshot
from feedyard.sources.tables import read_table


def test_long_padded_counts_are_read(spark):
    rows = spark.createDataFrame([("00000000000000000012",), ("7\n",), ("9" * 30,), ("",), (None,)], "c string")
    assert [r[0] for r in rows.select(digits_or_null("c")).collect()] == [12, None, None, None, None]


def test_a_long_chain_is_one_group(spark):
    codes = [f"c{i * 37 % 120:03d}" for i in range(120)]
    links = [(a, b) for a, b in zip(codes, codes[1:])] + [("x1", "x2")]
    both = spark.createDataFrame(links + [(b, a) for a, b in links] + [(c, c) for c in [*codes, "x1", "x2"]], "a string, b string")
    groups = {r.code: r.label for r in connected_groups(both).collect()}
    assert groups == {c: "c000" for c in codes} | {"x1": "x1", "x2": "x1"}


def test_an_empty_batch_keeps_or_makes_the_snapshot(spark, tmp_path):
    full, empty = spark.range(3), spark.range(3).where(F.lit(False))
    target = str(tmp_path / "snapshot")
    assert replace_snapshot(spark, empty, target) == 0 and read_snapshot(spark, target).columns == ["id"]
    assert replace_snapshot(spark, full, target) == 3
    assert replace_snapshot(spark, empty, target) == 0 and read_snapshot(spark, target).count() == 3


def test_date_bounds_reach_the_scan(spark, small_dir, capsys):
    bounds = {"invoice_lines": sales_source_rows, "goods_deliveries": deliveries_batch, "logistics_releases": logistics_batch}
    for name, batch in bounds.items():
        batch(read_table(spark, small_dir, name), dt.datetime(2026, 3, 15)).explain("formatted")
        assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(\w+,20\d\d-\d\d-01T00:00:00\)", capsys.readouterr().out)


def sales_source_rows(lines, start):
    return lines.where(posted_since(start.replace(day=1)))


def test_orders_need_both_dates_inside_the_window(spark, small_dir):
    orders = read_table(spark, small_dir, "order_lines").limit(1)
    cases = [
        ("09.2025", "2025-09-01T00:00:00"), (" 2026-03\t", "2026-03-09T10:00:00"),
        ("08.2025", "2025-09-02T00:00:00"), ("09.2025", "2025-08-31T23:59:59"), (None, "2026-01-01T00:00:00"), ("10.2025", None),
    ]
    made = spark.createDataFrame([(i, *case) for i, case in enumerate(cases)], "n int, label string, created string")
    rows = orders.drop("CFISCALDDATES6F44DC8D81C7C41F", "CDOC_CREATED_DT", "CDOC_ID").crossJoin(
        made.selectExpr("CAST(n AS string) AS CDOC_ID", "label AS CFISCALDDATES6F44DC8D81C7C41F", "created AS CDOC_CREATED_DT")
    )
    found = orders_batch(rows, dt.datetime(2026, 3, 15))
    assert len(found.columns) == 33
    order = feeds.ORDERS_RENAME.get("CDOC_ID", "CDOC_ID")
    assert sorted(row[0] for row in found.select(F.col(f"`{order}`")).collect()) == ["0", "1"]


def test_a_feed_is_split_into_loadable_and_quarantined_rows(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "invoice_lines")
    loadable, bad = write_quarantine(lines, str(tmp_path / "split"))
    assert loadable.columns == lines.columns and bad.columns == [*lines.columns, "reasons"]
    both = loadable.unionByName(bad.drop("reasons"))
    assert both.exceptAll(lines).isEmpty() and lines.exceptAll(both).isEmpty()
    assert bad.count() > 0 and bad.where("size(reasons) = 0").isEmpty()
    fine = loadable.limit(5)
    assert write_quarantine(fine, str(tmp_path / "fine"))[1].isEmpty()
