"""Activity around closed deals, and retention of sites by month of opening."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from comparisons import assert_same_rows, data_dir, duck_rows
from tallyframe.functions.expressions import add_months
from tallyframe.operators.activity import MEASURES
from tallyframe.plans import shop_floor


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("run_ts", ["2026-12-15 12:00:00", "2023-05-01"])
def test_activity_around_closed_deals_deal_by_deal(spark, tables, run_ts):
    folder, current = data_dir(tables), dt.date.fromisoformat(run_ts[:8] + "01")
    sums = {(r.crm_account_id, r.month_start): r for r in shop_floor.account_monthly_sums(spark, folder, run_ts).collect()}
    accounts = {a for a, _ in sums if a is not None}

    def total(account, first, measure):
        months = [add_months(first, k) for k in range(3)]
        if months[0] < dt.date(2020, 1, 1) or months[2] >= current:
            return None
        return sum(sums[account, m][f"sum_{measure}"] for m in months)

    expected = []
    for deal in pq.read_table(f"{folder}/opportunity.parquet").to_pylist():
        if deal["stage"] in ("Closed Won", "Closed Lost") and deal["close_date"] and deal["account_id"] in accounts:
            month = deal["close_date"].replace(day=1)
            expected.append((deal["opportunity_id"], deal["account_id"], month, deal["stage"] == "Closed Won", *[
                total(deal["account_id"], add_months(month, k), m) for m in MEASURES for k in (-3, 1)]))
    assert expected
    assert_same_rows(shop_floor.closed_deal_activity(spark, folder, run_ts), expected)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_retention_equals_sql(spark, tables):
    folder = data_dir(tables)
    assert_same_rows(shop_floor.site_cohort_retention(spark, folder), duck_rows(folder, shop_floor.SITE_COHORT_RETENTION_SQL))


def test_a_site_pauses_returns_and_is_counted_once_a_month(spark, tmp_tables):
    def shipment(number, site, month):
        return dict(shipment_id=number, site_id=site, created_at=dt.datetime(2026, month, 9), shipped=True, synced_at=dt.datetime(2026, 12, 1))

    opened = dt.datetime(2026, 9, 30)
    folder = tmp_tables({
        "sites": [dict(site_id=k, name="A", created_at=opened) for k in (1, 2)] + [dict(site_id=3, name="B", created_at=dt.datetime(2026, 12, 1))],
        "shipments": [shipment(k, *x) for k, x in enumerate([(1, 8), (1, 9), (1, 9), (1, 11), (2, 11), (3, 12)])]})
    rows = shop_floor.site_cohort_retention(spark, folder).orderBy("months_since").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2026, 9, 1), 0, 2, 1, 0.5), (dt.date(2026, 9, 1), 1, 2, 0, 0.0), (dt.date(2026, 9, 1), 2, 2, 2, 1.0)]
