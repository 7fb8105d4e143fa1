"""Activity forecasts: closer than last year's counts, and untouched by what becomes known later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparisons import data_dir
from tallyframe.functions.expressions import add_months, ts_lit
from tallyframe.operators.activity import MEASURES
from tallyframe.plans.activity_forecast import site_activity_forecast
from tallyframe.plans.shop_floor import site_monthly_metrics
from tallyframe.sources.tables import FACT_TABLES, Sources


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("month", [dt.date(2026, 7, 1), dt.date(2025, 3, 1), dt.date(2022, 2, 1)])
def test_forecasts_beat_the_counts_of_last_year(spark, tables, month):
    folder = data_dir(tables)
    true = {(r.site_id, r.month_start): r for r in site_monthly_metrics(spark, folder).collect()}
    rows = site_activity_forecast(spark, folder, month).collect()
    assert {(r.site_id, r.month_start) for r in rows} == {k for k in true if month <= k[1] <= add_months(month, 2)}
    assert len(rows) == len({(r.site_id, r.month_start) for r in rows})
    for m in MEASURES:
        found = [(r[f"forecast_{m}"], true[r.site_id, r.month_start][m], true[r.site_id, add_months(r.month_start, -12)][m]) for r in rows]
        assert all(f >= 0 for f, _, _ in found)
        if sum(y for _, y, _ in found) >= 200:
            assert sum((f - y) ** 2 for f, y, _ in found) < 0.8 * sum((g - y) ** 2 for _, y, g in found), m


def test_later_rows_do_not_matter(spark, tmp_path):
    folder, run = data_dir("sf0.001"), "2026-07-01"
    src = Sources(spark, folder)
    for name in ("sites", *FACT_TABLES):
        rows = src.table(name)
        if name in FACT_TABLES:
            rows = rows.where((F.col("synced_at") < ts_lit(run)) & (F.col("created_at") < ts_lit(run)))
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    known, all_time = ({tuple(r)[:2]: tuple(r)[2:] for r in site_activity_forecast(spark, f, run).collect()} for f in (str(tmp_path), folder))
    assert known and known == all_time


def test_sites_without_any_facts(spark, tmp_tables):
    folder = tmp_tables({"sites": [dict(site_id=1, name="New", created_at=dt.datetime(2026, 6, 1))]})
    assert [tuple(r) for r in site_activity_forecast(spark, folder).orderBy("month_start").collect()] == [
        (1, dt.date(2026, k, 1), *[0.0] * 6) for k in (7, 8, 9)]
