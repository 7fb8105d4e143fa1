"""Small hand-worked cases for the snapshot job and the monthly metrics."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from comparisons import as_bag
from tallyframe.functions.calendars import SnapshotDates
from tallyframe.operators import periods as per
from tallyframe.operators.activity import MEASURES, site_monthly_metrics
from tallyframe.operators.history import deal_snapshots, field_states_asof
from tallyframe.sources.tables import Sources

D = dt.date
T = dt.datetime
JANUARY = SnapshotDates("2024-01-01", "2024-01-31")
DATES = [D(2024, 1, 1), D(2024, 1, 8), D(2024, 1, 15), D(2024, 1, 22), D(2024, 1, 29), D(2024, 2, 1)]


def _opp(oid, name=None, **kw):
    row = dict(opportunity_id=oid, opportunity_name=name or f"Deal {oid}", created_date=D(2024, 1, 1),
               stage="Z", amount=Decimal("9.00"), opportunity_owner="u1", owner_name="Owner One",
               opportunity_currency="USD", opportunity_record_type="New", deal_type="Direct")
    row.update(kw)
    return row


def _chg(cid, oid, old, new, when, field="StageName"):
    # Made-up change-log rows for the test.
    return dict(id=cid, opportunity_id=oid, field=field, createddate=when, old_value=old, new_value=new)


def _snapshots(spark, folder, bounds="closed", key="opportunity_name"):
    src = Sources(spark, folder)
    return deal_snapshots(src.field_history, src.opportunity, JANUARY, key, bounds)


def _series(df, oid, col):
    rows = {r["scaffold_date"]: r[col] for r in df.where(F.col("opportunity_id") == oid).collect()}
    return [rows.get(d, "-") for d in DATES]


def test_snapshot_cases(spark, tmp_tables):
    nine = T(2024, 1, 1, 9)
    folder = tmp_tables({
        "opportunity": [_opp(f"g{i}") for i in (1, 2, 3, 4, 5, 7, 12)],
        "field_history": [
            _chg("0201", "g2", "A", "B", nine.replace(day=10)),
            _chg("0301", "g3", "B", "A", nine.replace(day=15)),
            _chg("0401", "g4", "A", "B", nine.replace(day=10)),
            _chg("0402", "g4", "B", "C", nine.replace(day=10, hour=15)),
            _chg("0501", "g5", "A", "B", nine.replace(day=3)),
            _chg("0502", "g5", "C", "D", nine.replace(day=15)),
            _chg("0503", "g5", "B", "C", nine.replace(day=15)),
            _chg("0701", "g7", "A", "B", nine.replace(day=3)),
            _chg("0702", "g7", "B", None, nine.replace(day=10)),
            _chg("1201", "g12", "9", "10", nine.replace(day=15), field="Amount"),
        ],
    })
    snap = _snapshots(spark, folder)
    assert _series(snap, "g1", "main_stage") == ["Z"] * 6
    assert _series(snap, "g2", "main_stage") == ["A", "A", "B", "B", "B", "B"]
    assert _series(snap, "g3", "main_stage") == ["B", "B", "B", "A", "A", "A"]
    assert _series(snap, "g4", "main_stage") == ["A", "A", "C", "C", "C", "C"]
    assert _series(snap, "g5", "main_stage") == ["A", "B", "B", "D", "D", "D"]
    assert _series(snap, "g7", "main_stage") == ["A", "B", "B", "B", "B", "B"]
    assert [float(x) for x in _series(snap, "g12", "amount")] == [9, 9, 10, 10, 10, 10]
    assert snap.groupBy("scaffold_date", "opportunity_id").count().where("count > 1").count() == 0

    half = _snapshots(spark, folder, bounds="half_open", key="opportunity_id")
    assert _series(half, "g3", "main_stage") == ["B", "B", "A", "A", "A", "A"]


def test_snapshot_date_without_deals_is_one_null_row(spark, tmp_tables):
    folder = tmp_tables({
        "opportunity": [_opp("g8")],
        "field_history": [_chg("0801", "g8", None, "B", T(2024, 1, 10, 9))],
    })
    snap = _snapshots(spark, folder)
    assert _series(snap, "g8", "main_stage") == ["-", "-", "B", "B", "B", "B"]
    empty = snap.where(F.col("opportunity_id").isNull()).select("scaffold_date").collect()
    assert sorted(r[0] for r in empty) == DATES[:2]


def test_namesakes_cut_intervals_unless_keyed_by_id(spark, tmp_tables):
    folder = tmp_tables({
        "opportunity": [_opp("a", "Same"), _opp("b", "Same")],
        "field_history": [_chg("1", "a", None, "A", T(2024, 1, 3, 9)),
                          _chg("2", "b", None, "B", T(2024, 1, 17, 9))],
    })
    by_name = _snapshots(spark, folder)
    assert _series(by_name, "a", "main_stage") == ["-", "A", "A", "-", "-", "-"]
    by_id = _snapshots(spark, folder, key="opportunity_id")
    assert _series(by_id, "a", "main_stage") == ["-", "A", "A", "A", "A", "A"]


def test_field_states_asof_brute_force(spark, tmp_tables):
    rows = [
        _chg("1", "x", "P", "Q", T(2024, 1, 5, 10)),
        _chg("2", "x", "Q", "R", T(2024, 1, 5, 10)),
        _chg("3", "x", "R", None, T(2024, 1, 9, 8)),
        _chg("3", "x", "R", None, T(2024, 1, 9, 8)),
        _chg("4", "x", None, "2024-03-01", T(2024, 1, 20, 8), field="CloseDate"),
        _chg("5", "x", "1", " 12.50 ", T(2023, 12, 30, 8), field="Amount"),
        _chg("6", "y", "old", None, T(2024, 1, 14, 23)),
    ]
    folder = tmp_tables({"opportunity": [_opp("x"), _opp("y", created_date=D(2024, 1, 10))], "field_history": rows})
    src = Sources(spark, folder)
    got = {(r["snapshot_date"], r["opportunity_id"]): r for r in
           field_states_asof(src.field_history, src.opportunity, JANUARY).collect()}

    def expect(d, oid, field, current):
        mine = [r for r in rows if r["opportunity_id"] == oid and r["field"] == field]
        if not mine:
            return current
        done = [r for r in mine if r["new_value"] is not None and r["createddate"] < T(d.year, d.month, d.day)
                + dt.timedelta(days=1)]
        if done:
            return max(done, key=lambda r: (r["createddate"], r["id"]))["new_value"]
        return min(mine, key=lambda r: (r["createddate"], r["id"]))["old_value"]

    assert len(got) == 6 + 4
    for (d, oid), r in got.items():
        assert r["stage"] == expect(d, oid, "StageName", "Z")
        cd = expect(d, oid, "CloseDate", None)
        assert r["close_date"] == (dt.date.fromisoformat(cd) if cd else None)
        amount = expect(d, oid, "Amount", Decimal("9.00"))
        assert r["amount"] == Decimal(str(amount).strip())


def _site_rows(values_by_site):
    rows = []
    for site, values in values_by_site.items():
        for i, v in enumerate(values):
            row = dict(site_id=site, month_start=D(2024 + i // 12, i % 12 + 1, 1))
            row.update({m: v for m in MEASURES})
            rows.append(row)
    return rows


def _site_df(spark, values_by_site):
    cols = ["site_id", "month_start", *MEASURES]
    data = [tuple(r[c] for c in cols) for r in _site_rows(values_by_site)]
    return spark.createDataFrame(data, "site_id bigint, month_start date, " + ", ".join(f"{m} bigint" for m in MEASURES))


def test_monthly_counts(spark, tmp_tables):
    created = T(2024, 3, 5, 10)
    folder = tmp_tables({
        "sites": [dict(site_id=1, name="One", account_id=None, created_at=T(2024, 1, 1))],
        "pallets": [dict(pallet_id=p, site_id=1, created_at=created, synced_at=created) for p in (1, 2, 3)],
        "productions": [dict(production_id=i, pallet_id=p, created_at=created, synced_at=created)
                        for i, p in enumerate((1, 1, 2))],
        "work_orders": [dict(work_order_id=i, site_id=1, created_at=created, synced_at=created) for i in (1, None)],
        "shipments": [dict(shipment_id=i, site_id=1, created_at=created, synced_at=created, shipped=s)
                      for i, s in enumerate((True, True, False, None))],
    })
    out = site_monthly_metrics(Sources(spark, folder), "2024-03-20")
    rows = {r["month_start"]: r for r in out.collect()}
    assert len(rows) == (2024 - 2020) * 12 + 4
    march, april = rows[D(2024, 3, 1)], rows[D(2024, 4, 1)]
    assert march["finished_good_pallets_produced"] == 2
    assert march["work_orders_created"] == 1 and march["shipments_shipped"] == 2
    assert all(april[m] == 0 for m in MEASURES)


def test_month_over_month_is_a_ratio_of_sums(spark):
    site = _site_df(spark, {1: [10, 15, 0, 5]})
    pairs = spark.createDataFrame([(1, "acc")], "site_id bigint, crm_account_id string")
    got = [r["mom_shipments_shipped"] for r in per.account_period_metrics(site, pairs).orderBy("month_start").collect()]
    assert got == [None, 50.0, -100.0, None]
    two = _site_df(spark, {1: [10, 20], 2: [30, 30]})
    pairs = spark.createDataFrame([(1, "acc"), (2, "acc")], "site_id bigint, crm_account_id string")
    got = per.account_period_metrics(two, pairs).orderBy("month_start").collect()
    assert got[1]["mom_shipments_shipped"] == 25.0


def _period(spark, values):
    cols = ", ".join(f"sum_{m} bigint" for m in MEASURES)
    data = [("acc", D(2024 + i // 12, i % 12 + 1, 1), *([v] * len(MEASURES))) for i, v in enumerate(values)]
    return spark.createDataFrame(data, f"crm_account_id string, month_start date, {cols}")


def test_rolling_totals_and_eleven_row_comparison(spark):
    rows = per.account_rolling_metrics(_period(spark, [10] * 24)).orderBy("month_start").collect()
    rolling = [r["rolling_12m_ost_count"] for r in rows]
    yoy = [r["yoy_ost_count"] for r in rows]
    assert rolling[:12] == [10 * (i + 1) for i in range(12)] and set(rolling[12:]) == {120}
    assert yoy[:11] == [None] * 11 and yoy[11] == 1100.0 and yoy[12] == 500.0 and set(yoy[22:]) == {0.0}
    rows = per.account_rolling_metrics(_period(spark, [0] + [10] * 12)).orderBy("month_start").collect()
    assert rows[11]["rolling_12m_ost_count"] == 110 and rows[11]["yoy_ost_count"] == 0.0


def test_snapshot_report_order_puts_null_names_last(spark):
    from tallyframe.operators.history import sort_snapshots

    rows = [(D(2024, 1, 8), "b"), (D(2024, 1, 1), None), (D(2024, 1, 1), "b"), (D(2024, 1, 1), "a")]
    df = spark.createDataFrame(rows, "scaffold_date date, opportunity_name string")
    assert [tuple(r) for r in sort_snapshots(df).collect()] == [
        (D(2024, 1, 1), "a"), (D(2024, 1, 1), "b"), (D(2024, 1, 8), "b"), (D(2024, 1, 1), None)]


def test_order_neighbors_match_lead_and_lag_with_copies_and_ties(spark):
    from tallyframe.operators.history import order_neighbors

    # Made-up change rows for one busy deal: same-second ties, exact copies, several days.
    base = T(2024, 1, 5, 10)
    rows = []
    for i in range(40):
        when = base + dt.timedelta(hours=(i // 3) * 7)
        rows.append(("k", f"{i % 7:03d}", when))
        if i % 5 == 0:
            rows.append(("k", f"{i % 7:03d}", when))
    df = spark.createDataFrame(rows, "grp string, id string, ts timestamp_ntz")
    got = order_neighbors(df, ["grp"], "ts", ["id"]).collect()

    ordered = sorted(rows, key=lambda r: (r[2], r[1]))
    expected = []
    for i, r in enumerate(ordered):
        prev_ts = ordered[i - 1][2] if i > 0 else None
        next_ts = ordered[i + 1][2] if i + 1 < len(ordered) else None
        same_day = sorted({x[2] for x in ordered if x[2].date() == r[2].date()}, reverse=True)
        expected.append((r[0], r[1], r[2], prev_ts, next_ts, same_day.index(r[2]) + 1))
    assert as_bag(tuple(x) for x in got) == as_bag(expected)
