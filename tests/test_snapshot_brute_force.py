"""The snapshot job against a direct, row-by-row evaluation of the same rules on the smallest tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from comparisons import as_bag, data_dir
from tallyframe.plans import pipeline

FIELDS = {"StageName": "main_stage", "Owner": "owner", "CloseDate": "close_date", "Amount": "amount",
          "ForecastACV__c": "forecast_acv", "Forecast_Total_ACV_Backup__c": "forecast_total_acv_backup"}
CURRENT = {"main_stage": "stage", "owner": "owner_name", "close_date": "close_date", "amount": "amount",
           "forecast_acv": "forecast_acv", "forecast_total_acv_backup": "forecast_total_acv_backup"}


def _typed(out, text):
    if text is None:
        return None
    t = text.strip(" ")
    if out == "close_date":
        return dt.date.fromisoformat(t) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t) else None
    if out in ("amount", "forecast_acv", "forecast_total_acv_backup"):
        return Decimal(t).quantize(Decimal("0.01")) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", t) else None
    return text


def _clean_log(log, opps):
    day_last, per_ts = {}, defaultdict(int)
    for r in log:
        if r["field"] != "Owner":
            k = (r["opportunity_id"], r["field"], r["createddate"].date())
            day_last[k] = max(day_last.get(k, r["createddate"]), r["createddate"])
            per_ts[(r["opportunity_id"], r["field"], r["createddate"])] += 1
    tied_keys = {k for k, n in per_ts.items() if n > 1 and day_last[(k[0], k[1], k[2].date())] == k[2]}

    def key(r):
        return r["opportunity_id"], r["field"], r["createddate"]

    tied = [r for r in log if key(r) in tied_keys]
    untied = [r for r in log if key(r) not in tied_keys]
    rows = {}

    def add(row, kind):
        rows[row] = min(kind, rows.get(row, kind))

    first, last = {}, {}
    for r in untied:
        k = (r["opportunity_id"], r["field"])
        if k not in first or (r["createddate"], r["id"]) < (first[k]["createddate"], first[k]["id"]):
            first[k] = r
        kd = (*k, r["createddate"].date())
        if kd not in last or (r["createddate"], r["id"]) > (last[kd]["createddate"], last[kd]["id"]):
            last[kd] = r
    for (o, f), r in first.items():
        if o in opps:
            add((o, f, dt.datetime.combine(opps[o]["created_date"], dt.time()), r["old_value"], None), 0)
    for (o, f, d), r in last.items():
        add((o, f, dt.datetime.combine(d, dt.time()), r["new_value"], r["old_value"]), 1)
    groups = defaultdict(list)
    for r in tied:
        groups[key(r)].append(r)
    for k, g in groups.items():
        g.sort(key=lambda r: (r["id"], r["old_value"] or "", r["new_value"] or ""))
        best = None
        for i, r in enumerate(g):
            near = [g[j]["old_value"] for j in (i - 2, i - 1, i + 1, i + 2) if 0 <= j < len(g)]
            score = 2 if r["new_value"] is not None and r["new_value"] in near else 1
            if best is None or (score, r["id"]) < (best[0], best[1]) or (score == best[0] and r["id"] > best[1]):
                best = (score, r["id"], r)
        r = best[2]
        add((*k, r["new_value"], r["old_value"]), 2)
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("by_id", [False, True])
def test_deal_snapshots_match_direct_evaluation(spark, scale, by_id):
    """Spans end with the next change of deals of the same name, inclusive; or, by id, just before the deal's own."""
    folder = data_dir(scale)
    start, as_of = dt.date(2023, 1, 1), dt.date(2026, 12, 31)
    log = pq.read_table(f"{folder}/field_history.parquet").to_pylist()
    opps = {r["opportunity_id"]: r for r in pq.read_table(f"{folder}/opportunity.parquet").to_pylist()}
    open_end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    clean = _clean_log(log, opps)
    logged_fields = {(r["opportunity_id"], r["field"]) for r in log}

    spans = []
    by_group = defaultdict(list)
    for (o, f, c, new, old), kind in clean.items():
        if new is not None and o in opps:
            by_group[(o if by_id else opps[o]["opportunity_name"], f)].append((c, kind, o, new, old or ""))
    for g, rows in by_group.items():
        rows.sort()
        for i, (c, kind, o, new, _) in enumerate(rows):
            nxt = rows[i + 1][0] if i + 1 < len(rows) else dt.datetime.max
            spans.append((o, g[1], new, c, nxt))
    with_spans = {s[0] for s in spans}
    for o, opp in opps.items():
        if o not in with_spans:
            spans.append((o, None, None, dt.datetime.combine(opp["created_date"], dt.time()), dt.datetime.max))

    dates = [start + dt.timedelta(days=i) for i in range((open_end.date() - start).days + 1)]
    dates = [d for d in dates if d.isoweekday() == 1 or d.day in (1, 15)]
    cells = defaultdict(lambda: defaultdict(list))
    for o, f, new, lo, hi in spans:
        opp = opps[o]
        for d in dates:
            t = dt.datetime.combine(d, dt.time())
            if lo <= t < hi or t == hi and not by_id:
                cell = cells[(d, o)]
                for field, out in FIELDS.items():
                    if (o, field) not in logged_fields:
                        v = opp[CURRENT[out]]
                    elif f == field:
                        v = _typed(out, new)
                    else:
                        v = None
                    if v is not None:
                        cell[out].append(v)
    expected = []
    for (d, o), cell in cells.items():
        vals = {out: (max(cell[out]) if cell[out] else None) for out in FIELDS.values()}
        expected.append((d, o, *vals.values()))
    for d in set(dates) - {d for d, _ in cells}:
        expected.append((d, *[None] * 7))

    report = pipeline.deal_snapshots_by_id_half_open if by_id else pipeline.deal_snapshots
    got = report(spark, folder, start, as_of).select("scaffold_date", "opportunity_id", *FIELDS.values())
    assert as_bag(tuple(r) for r in got.collect()) == as_bag(expected)
