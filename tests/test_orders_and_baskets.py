"""Stock allocation and product pairs against plain loops, on made-up rows with one very popular product."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from feedyard import feeds
from feedyard.plans import backorders, baskets


def test_stock_goes_to_the_oldest_claims(spark):
    rng = random.Random(3)
    times = [None, *(dt.datetime(2026, 1, 1 + k // 3, k % 3) for k in range(12))]

    def claim(i):
        ids = (rng.choice([None, "", "A", "a", "B"]), rng.choice([None, "10", "20"]), str(i))
        return (*ids, rng.choice(["hot", "hot", "hot", "p1", "p2", "none"]), rng.choice(times), rng.choice([1.0, 2.5, 4.0]))

    claims = [claim(i) for i in range(400)]
    stock = {"hot": 300.5, "p1": 1000.0, "p2": -4.0, "unasked": 7.0}
    left, expected = {product: max(n, 0.0) for product, n in stock.items()}, []
    for c in sorted(claims, key=lambda c: (c[4] or dt.datetime.max, *((x is not None, x or "") for x in c[:3]), c[5])):
        got = min(c[5], left.get(c[3], 0.0))
        left[c[3]] = left.get(c[3], 0.0) - got
        expected.append((*c, got))
    schema = "order_id string, item string, item_id string, product string, created timestamp_ntz, backordered double"
    frame = spark.createDataFrame(claims, schema)
    found = backorders.allocate(frame, spark.createDataFrame(list(stock.items()), "product string, available double"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_pairs_of_large_invoices_are_all_counted(spark):
    rng = random.Random(4)
    invoices = {i: rng.sample([f"p{k}" for k in range(60)], 40 if i == 0 else rng.randrange(1, 6)) for i in range(50)}
    held = spark.createDataFrame([(str(i), p) for i, ps in invoices.items() for p in ps], "invoice string, product string")
    expected = Counter(pair for ps in invoices.values() for pair in combinations(sorted(ps), 2))
    for part in (3, 1000):
        found = baskets.product_pairs(held, part).collect()
        assert len(found) == len(expected) and {(r.product_a, r.product_b): r.together for r in found} == expected


def test_odd_lines_make_no_pairs(spark, tmp_path):
    # made-up lines: padded and repeated products, missing invoices and products, an excluded category, a bad period
    lines = [
        ("i1", "p1", "01.2026", None), ("i1", " p2 ", "2026-01", None), ("i1", "p2", "01.2026", None), ("i1", None, "01.2026", None),
        ("i2", "p1", " 02.2026", "CA_1"), ("i2", "", "02.2026", "CA_1"), ("i2", "P2", "02.2026", "CA_1"),
        ("i3", "p2", "02.2026", "CA_2"), ("i3", "p1", "02.2026", "CA_1"), ("i4", "p2", None, "CA_1"), ("i4", "p1", "13.2026", "CA_1"),
        (None, "p1", "01.2026", None), (None, "p2", "01.2026", None), ("", "p1", "01.2026", None), ("", "p2", "01.2026", None),
    ]
    fields = ["CCINHUUID", "CPRODUCT", feeds.SALES_PERIOD_FIELD, feeds.SALES_CATEGORY]
    measures = [F.lit("1").alias(c) for c in (feeds.SALES_AMOUNT_FIELD, feeds.SALES_COST_FIELD, feeds.SALES_QTY_FIELD)]
    feed = spark.createDataFrame(lines, ", ".join(f"{name} string" for name in fields)).select("*", *measures)
    feed.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    found = baskets.products_bought_together(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [("P2", "p1", 1, 1, 3, 1.0), ("p1", "p2", 1, 3, 1, 1.0)]


def test_ordinary_invoices_are_shuffled_once_before_they_are_paired(spark):
    held = spark.createDataFrame([(str(i % 9), f"p{i}") for i in range(60)], "invoice string, product string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = baskets.product_pairs(held)
        assert len(pairs.collect()) == sum(n * (n - 1) // 2 for n in [7] * 6 + [6] * 3)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    final = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in final.splitlines() if "- Exchange " in line]
    assert len(shuffles) == 2, final
