"""Approximate aggregates against exact answers computed in DuckDB, within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest

from feedyard.plans import operations_analytics
from feedyard.plans import sql_fragments as q
from tests.conftest import assert_same_rows, data_root, duck

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _rank_ok(values: list[float], v: float, quantile: float) -> bool:
    """True when some rank of ``v`` among ``values`` lies within max(1, 0.01 n) of ceil(q n)."""
    n = len(values)
    below = sum(x < v for x in values)
    upto = sum(x <= v for x in values)
    want, tol = math.ceil(quantile * n), max(1.0, 0.01 * n)
    return upto > below and below + 1 <= want + tol and upto >= want - tol


@pytest.mark.parametrize("folder", FOLDERS)
def test_lead_time_quantiles(spark, folder):
    sf = os.path.join(data_root(), folder)
    lead = (
        f"date_diff('day', CAST({q.wire_ts('CID_FGUIA_01')} AS DATE), CAST({q.wire_ts('CID_FECHA_ENTREGA_01')} AS DATE))"
    )
    rows = duck(sf).execute(
        f"SELECT coalesce(CID_TRANSPORTADORA_01, ''), {lead} AS lead FROM goods_deliveries WHERE lead IS NOT NULL"
    ).fetchall()
    by_carrier: dict[str, list[int]] = {}
    for c, d in rows:
        by_carrier.setdefault(c, []).append(d)
    got = operations_analytics.delivery_lead_time_quantiles(spark, sf).collect()
    assert {r.carrier for r in got} == set(by_carrier)
    for r in got:
        values = by_carrier[r.carrier]
        assert r.n == len(values)
        for quantile, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, quantile), (r.carrier, quantile, v)
