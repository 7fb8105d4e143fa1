"""Site and account metrics against a direct evaluation that counts one row after another."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from comparisons import assert_same_rows, data_dir
from tallyframe.operators.activity import MEASURES
from tallyframe.plans import refresh, shop_floor

RUN = dt.datetime(2026, 12, 15, 12)
FACTS = {  # table, measure, whether a row counts
    "shipments": ("shipments_shipped", lambda r: r["shipped"] is True),
    "receipts": ("receipts_received", lambda r: r["status"] == "completed"),
    "work_orders": ("work_orders_created", lambda r: r["work_order_id"] is not None),
    "inbound_transfers": ("ist_count", lambda r: r["transfer_status"] == "completed" and r["inbound_stock_transfer_id"] is not None),
    "outbound_transfers": ("ost_count", lambda r: r["status"] == 1 and r["outbound_stock_transfer_id"] is not None),
}


def rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def month(day):
    return dt.date(day.year, day.month, 1)


def months(last):
    n = (last.year - 2020) * 12 + last.month
    return [dt.date(2020 + k // 12, k % 12 + 1, 1) for k in range(n + 1)]


class Expected:
    """Everything derived from the rows that a run at ``RUN`` sees (all rows if ``synced`` is None)."""

    def __init__(self, folder, run=RUN, synced=None):
        def seen(table):
            return [r for r in rows(folder, table) if synced is None or r["synced_at"] <= synced]

        self.run, self.counts = run, Counter()
        produced = {r["pallet_id"] for r in seen("productions")}
        for r in seen("pallets"):
            self.count(r, MEASURES[0], r["pallet_id"] in produced)
        for table, (measure, counts) in FACTS.items():
            for r in seen(table):
                self.count(r, measure, counts(r))
        accounts = {a["account_id"]: a for a in rows(folder, "accounts")}
        self.sites = {s["site_id"]: (s["name"], accounts.get(s["account_id"], {})) for s in rows(folder, "sites")}
        links = defaultdict(set)
        for link in rows(folder, "site_account_map"):
            links[link["site_id"]].add(link["crm_account_id"])
        self.links = {s: links.get(s, {None}) for s in self.sites}
        self.months = months(run)

    def count(self, row, measure, counts):
        self.counts[row["site_id"], month(row["created_at"]), measure] += bool(counts)

    def site_values(self, site, m):
        return [self.counts[site, m, x] for x in MEASURES]

    def site_metrics(self):
        return [(m, name, a.get("name"), a.get("company_name"), a.get("company_id"), a.get("account_id"), s, *self.site_values(s, m))
                for s, (name, a) in self.sites.items() for m in self.months]

    def grouped(self, key):
        """Measures by month, one month and one year earlier, summed over the sites of each key; None where no site has a month."""
        total = defaultdict(lambda: [[None] * 3 for _ in MEASURES])
        for s in self.sites:
            for k in key(s):
                for at, m in enumerate(self.months):
                    for x, cell in zip(MEASURES, total[k, m]):
                        for place, back in enumerate((0, 1, 12)):
                            if at >= back:
                                cell[place] = (cell[place] or 0) + self.counts[s, self.months[at - back], x]
        return total

    def period_metrics(self, through=None):
        def change(now, before):
            return (now / before - 1) * 100 if before else None

        return [(k, m, *[v for now, prev, year in cells for v in (now, prev, year, change(now, prev), change(now, year))])
                for (k, m), cells in self.grouped(self.links.get).items() if through is None or m <= through]

    def rolling_metrics(self, lag):
        series = defaultdict(list)
        for (k, m), cells in sorted(self.grouped(self.links.get).items(), key=lambda x: x[0][1]):
            if m < month(self.run):
                series[k].append((m, [c[0] for c in cells]))
        out = []
        for k, line in series.items():
            totals = [[sum(v[x] for _, v in line[max(0, i - 11):i + 1]) for x in range(len(MEASURES))] for i in range(len(line))]
            for i, (m, values) in enumerate(line):
                row = [k, m]
                for x, value in enumerate(values):
                    old = totals[i - lag][x] if i >= lag else None
                    row += [value, totals[i][x], old, None if old is None else (totals[i][x] - old) / old * 100 if old else 0.0]
                out.append(tuple(row))
        return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    return Expected(folder)


def test_site_metrics_and_roll_ups(spark, folder, expected):
    assert_same_rows(shop_floor.site_monthly_metrics(spark, folder), expected.site_metrics())
    assert_same_rows(shop_floor.site_monthly_metrics_as_synced(spark, folder), Expected(folder, synced=RUN).site_metrics())
    dense = [(s, m, expected.counts[s, m, "shipments_shipped"]) for s in expected.sites for m in expected.months]
    assert_same_rows(shop_floor.site_monthly_shipments_dense(spark, folder), dense)
    for report, key in ((shop_floor.company_monthly_metrics, "company_id"),
                        (shop_floor.hierarchy_account_monthly_metrics, "account_id")):
        groups = expected.grouped(lambda s, key=key: [expected.sites[s][1].get(key)])
        sites = Counter(a.get(key) for _, a in expected.sites.values())
        assert_same_rows(report(spark, folder), [(k, m, sites[k], *[c[0] for c in cells]) for (k, m), cells in groups.items()])
    lags = expected.grouped(lambda s: [s])
    assert_same_rows(shop_floor.site_period_lags(spark, folder),
                     [(s, m, *[v for cell in cells for v in cell]) for (s, m), cells in lags.items()])


def test_account_metrics(spark, folder, expected):
    period = expected.period_metrics()
    assert_same_rows(shop_floor.account_period_metrics(spark, folder), period)
    assert_same_rows(shop_floor.account_monthly_sums(spark, folder),
                     [(r[0], r[1], *r[2::5]) for r in period if r[1] <= month(RUN)])
    for report, lag in ((shop_floor.account_rolling_metrics, 11), (shop_floor.account_rolling_metrics_lag12, 12)):
        assert_same_rows(report(spark, folder), expected.rolling_metrics(lag))
    assert_same_rows(shop_floor.account_rolling_12m_sums(spark, folder),
                     [(r[0], r[1], *r[3::4]) for r in expected.rolling_metrics(11)])


def test_one_step_refreshes(spark, folder):
    old = dt.datetime(2026, 10, 15, 12)
    a, b = Expected(folder, old, synced=old), Expected(folder, RUN, synced=RUN)
    held = {r[0] for r in a.site_metrics()}
    assert_same_rows(refresh.append_new_or_open(spark, folder),
                     [(*r, RUN) for r in b.site_metrics() if r[0] not in held or r[0] == month(RUN)])
    known = {r[:2] for r in a.period_metrics(month(old))}
    assert_same_rows(refresh.append_through_current(spark, folder),
                     [(*r, RUN) for r in b.period_metrics(month(RUN)) if r[:2] not in known or r[1] == month(RUN)])
    merged = {r[:2]: (*r, old) for r in a.rolling_metrics(11)} | {r[:2]: (*r, RUN) for r in b.rolling_metrics(11)}
    assert_same_rows(refresh.upsert_rolling_metrics(spark, folder), list(merged.values()))


def test_monthly_counts(spark, folder, expected):
    for table, (measure, _) in FACTS.items():
        report = {"ist_count": "monthly_inbound_completed", "ost_count": "monthly_outbound_completed"}.get(measure, f"monthly_{measure}")
        found = {(r[0], r[1]): r[2] for r in getattr(shop_floor, report)(spark, folder).collect()}
        counted = {(s, m): n for (s, m, x), n in expected.counts.items() if x == measure and n and m.year >= 2020}
        assert {k: n for k, n in found.items() if n} == counted, table
