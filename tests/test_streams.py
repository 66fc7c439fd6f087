"""Streaming jobs fed file by file with a restart in between give the batch answer, each row once."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedyard.streaming import sales_streams
from tests.conftest import assert_same_rows

COLUMNS = [
    "C1CINHUUIDsDOC_INV_DATE", "CCUSTOMER", "C1CUSTOMERsCITY_NAME", "CACCPERIOD", "CCINHUUID",
    "CFISCALDDATES6F44DC8D81C7C41F", "CPRODUCT", "CPROFITCTR", "CSALESUNIT", "CZCE03SBUDES",
    "KCZ38704318CAF9C0490E065D", "KCZ206B9BDD38BC08F314528E", "KCZ80E56A9357921903E24583", "TCUSTOMER",
    "T1CUSTOMERsREGION_CODE", "TCOUNTRY_CODE", "T1CINIUUIDsIP_PR_RC_UUID", "TRESPEMP", "CPOSTDATE", "CDSR_PROC_CATID",
]


def line(invoice: str, label: str | None, amount: str | None, country: str | None, posted: str | None, cat="CA_1"):
    """A made-up invoice line: only the fields the jobs read differ between lines."""
    row = dict.fromkeys(COLUMNS, "x")
    row.update(
        CCINHUUID=invoice, CFISCALDDATES6F44DC8D81C7C41F=label, KCZ38704318CAF9C0490E065D=amount,
        KCZ206B9BDD38BC08F314528E="-1", KCZ80E56A9357921903E24583="2", TCOUNTRY_CODE=country, CPOSTDATE=posted,
        CDSR_PROC_CATID=cat, T1CINIUUIDsIP_PR_RC_UUID=None,
    )
    return row


WAVES = [
    [  # first wave: a repeated line, a padded label, a NULL country
        line("A1", "01.2026", "-10", "BO", "2026-01-10T00:00:00"),
        line("A1", "01.2026", "-10", "BO", "2026-01-10T00:00:00"),
        line("A2", " 2026-01 ", "-5.5", None, "2026-02-28T00:00:00"),
        line("A3", "02.2026", "junk", "BO", "2026-02-03T00:00:00"),
    ],
    [  # second wave: a line for January arriving late and posted after its close, an excluded category
        line("A4", "01.2026", "-1", "BO", "2026-03-05T00:00:00"),
        line("A5", "02.2026", "-7", "PE", None),
        line("A6", "02.2026", "-99", "PE", "2026-02-10T00:00:00", cat="CA_2"),
        line("A1", "01.2026", "-10", "BO", "2026-01-10T00:00:00"),
    ],
]


def _land(folder: str, wave: int, rows: list[dict]) -> None:
    for i, row in enumerate(rows):
        table = pa.Table.from_pandas(pd.DataFrame([row], columns=COLUMNS).astype("string"), preserve_index=False)
        pq.write_table(table, os.path.join(folder, f"wave{wave}-{i}.parquet"))


@pytest.mark.parametrize("merge_every", [1, 3, 20])
def test_streams_survive_a_restart(spark, tmp_path, monkeypatch, merge_every):
    monkeypatch.setattr(sales_streams, "MERGE_EVERY", merge_every)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)
    schema = None
    for wave, rows in enumerate(WAVES):
        _land(landing, wave, rows)
        schema = schema or spark.read.parquet(landing).schema
        for run in (
            lambda s: sales_streams.stream_period_totals(s, f"{work}/totals", f"{work}/totals-ckpt"),
            lambda s: sales_streams.stream_distinct_lines(s, f"{work}/lines", f"{work}/lines-ckpt"),
            lambda s: sales_streams.stream_month_close(s, f"{work}/close", f"{work}/close-ckpt"),
        ):
            run(sales_streams.read_landing(spark, landing, schema, files_per_batch=2))

    everything = spark.read.parquet(landing)
    got = {(r.month.isoformat(), r.country): (r.sales, r.lines, r.invoices)
           for r in sales_streams.period_totals(spark, f"{work}/totals").collect()}
    # repeated lines count each time: A1 arrives three times
    assert got == {
        ("2026-01-01", "BO"): (31.0, 4, 2),
        ("2026-01-01", ""): (5.5, 1, 1),
        ("2026-02-01", "BO"): (None, 1, 1),
        ("2026-02-01", "PE"): (7.0, 1, 1),
    }

    distinct = [tuple(r) for r in sales_streams.distinct_lines(spark, f"{work}/lines").collect()]
    assert_same_rows(distinct, [tuple(r) for r in everything.distinct().collect()])
    assert len(distinct) == 6

    close = {r.month.isoformat(): (r.closed_sales, r.closed_lines, r.late_sales, r.late_lines)
             for r in sales_streams.month_close_totals(spark, f"{work}/close").collect()}
    # January closes 2026-01-31 00:00 + 30 days = 2026-03-02: A4 (posted 03-05) is late; A5 has no posting date
    assert close == {"2026-01-01": (35.5, 4, 1.0, 1), "2026-02-01": (None, 1, None, 0)}
    closed = {r.month.isoformat() for r in sales_streams.closed_months(spark, f"{work}/close").collect()}
    assert closed == {"2026-01-01"}


def test_files_are_read_by_name_and_however_old_they_are(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    # made-up lines; the file that is read last is a year older than the other
    for name, invoice, changed in (("a{1},[b].parquet", "A1", 1_750_000_000), ("b.parquet", "A2", 1_720_000_000)):
        table = pa.Table.from_pylist([{"CCINHUUID": invoice}])
        pq.write_table(table, os.path.join(landing, name))
        os.utime(os.path.join(landing, name), (changed, changed))
    for names, expected in ((["a{1},[b].parquet"], ["A1"]), (None, ["A1", "A2"])):
        lines = sales_streams.read_landing(spark, landing, names=names)
        sales_streams.stream_distinct_lines(lines, out, str(tmp_path / "ckpt"))
        assert sorted(r[0] for r in sales_streams.distinct_lines(spark, out).collect()) == expected
