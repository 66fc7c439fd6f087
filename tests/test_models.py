"""Learned and graph jobs: their stated laws, held-out quality and a brute-force grouping."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedyard.plans import models
from feedyard.plans import sql_fragments as q
from tests.conftest import data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_segments_are_nearest_mean(spark, folder):
    seg = models.customer_segments(spark, os.path.join(data_root(), folder)).toPandas()
    assert seg.customer.is_unique
    z = seg[["z1", "z2", "z3"]].to_numpy()
    s = seg.segment.to_numpy()
    assert set(s) == {0, 1, 2, 3}
    centres = np.array([z[s == k].mean(0) for k in range(4)])
    d = ((z[:, None, :] - centres[None]) ** 2).sum(2)
    assert np.all(d[np.arange(len(s)), s] <= d.min(1) + 1e-9)
    assert np.allclose(z.mean(0), 0, atol=1e-9) and np.allclose(z.std(0), 1, atol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_forecast_beats_last_month(spark, folder):
    sf = os.path.join(data_root(), folder)
    fc = models.demand_forecast(spark, sf).toPandas()
    sql = f"""WITH net AS ({q.NET_LINES}), m AS (SELECT {q.strip('CPRODUCT')} AS p, month, sum(qty) AS qty FROM net GROUP BY 1, 2)
              SELECT p, coalesce(sum(qty) FILTER (WHERE month = DATE '2026-02-01'), 0),
                     count(*) FILTER (WHERE month <= DATE '2026-02-01' AND qty IS NOT NULL),
                     coalesce(sum(qty) FILTER (WHERE month = DATE '2026-03-01'), 0)
              FROM m GROUP BY p"""
    ref = pd.DataFrame(duck(sf).execute(sql).fetchall(), columns=["product", "naive", "months", "actual"])
    ref = ref[ref.months >= 6]
    assert sorted(fc["product"], key=repr) == sorted(ref["product"], key=repr)
    both = fc.merge(ref, on="product", suffixes=("", "_ref"))
    assert np.allclose(both.actual, both.actual_ref)
    assert (fc.forecast >= 0).all()
    assert (both.forecast - both.actual).abs().mean() <= (both.naive - both.actual).abs().mean()


def _auc(label: np.ndarray, score: np.ndarray) -> float:
    ranks = pd.Series(score).rank().to_numpy()
    pos = label == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01", "sf0.1"])
def test_late_delivery_auc(spark, folder):
    out = models.late_delivery_model(spark, os.path.join(data_root(), folder)).toPandas()
    assert out.p_late.between(0, 1).all()
    assert _auc(out.label.to_numpy(), out.p_late.to_numpy()) >= 0.65


def test_groups_follow_long_chains(spark, tmp_path):
    # made-up order links: a chain of 12 codes (needs many propagation rounds), a padded code, blanks
    chain = [(f"K{i:02d}", f"K{i + 1:02d}") for i in range(11)]
    rows = chain + [(" K05 ", "Z9"), ("", "Q1"), ("Q2", "   "), ("Y1", "Y1")]
    df = pd.DataFrame(rows, columns=["CBP_INT_ID", "CIPY_PRD_REC_PTY"])
    pq.write_table(pa.Table.from_pandas(df, preserve_index=False), str(tmp_path / "order_lines.parquet"))
    got = {r.code: (r.group_id, r.group_size) for r in models.ship_to_groups(spark, str(tmp_path)).collect()}
    expected = {f"K{i:02d}": ("K00", 13) for i in range(12)}
    expected["Z9"] = ("K00", 13)
    expected["Y1"] = ("Y1", 1)
    assert got == expected
