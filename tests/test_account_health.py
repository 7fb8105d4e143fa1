"""The account health export on a small case worked by hand. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from tallyframe.plans.shop_floor import account_health_export

T, D = dt.datetime, dt.date


def test_sites_and_deals_of_an_account_meet_in_one_row(spark, tmp_tables):
    seen = T(2021, 2, 1)
    shipped = [T(2020, 2, 3), T(2020, 2, 4), T(2020, 12, 5)]
    folder = tmp_tables({
        "sites": [dict(site_id=1, name="One", created_at=T(2020, 1, 1))],
        "site_account_map": [dict(site_id=1, crm_account_id="A", updated_at=seen)] * 2
        + [dict(site_id=99, crm_account_id="gone", updated_at=seen)],
        "shipments": [dict(shipment_id=i, site_id=1, created_at=t, shipped=True, synced_at=seen)
                      for i, t in enumerate(shipped)],
        "work_orders": [dict(work_order_id=1, site_id=1, created_at=T(2020, 1, 9), synced_at=seen)],
        "opportunity": [dict(opportunity_id=str(i), account_id=a, stage=stage, close_date=day) for i, (a, stage, day) in enumerate([
            ("B", "Proposal", D(2021, 3, 1)), ("B", "Proposal", D(2021, 1, 1)), ("B", "Closed Won", D(2021, 2, 11)),
            ("b", "Closed Lost", None), (None, "Proposal", D(2021, 3, 1))])],
    })
    rows = {r.crm_account_id: r for r in account_health_export(spark, folder, "2021-02-10 12:00:00").collect()}
    assert set(rows) == {"A", "B", "b"}
    a, b = rows["A"], rows["B"]
    assert (a.sites, a.rolling_12m_shipments_shipped, a.rolling_12m_work_orders_created) == (1, 3, 0)
    assert a.yoy_shipments_shipped > 0 > a.yoy_work_orders_created
    assert (a.declining_measures, a.last_active_month, a.open_deals, a.next_close_date) == (1, D(2020, 12, 1), 0, None)
    assert (b.sites, b.rolling_12m_shipments_shipped, b.declining_measures, b.last_active_month) == (0, None, 0, None)
    assert (b.open_deals, b.next_close_date) == (2, D(2021, 3, 1))
    assert rows["b"].open_deals == 0
