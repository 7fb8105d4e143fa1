"""Value spans around the end of the snapshot calendar, and next changes in large groups."""

from __future__ import annotations

import datetime as dt

from tallyframe.operators import history as h
from tallyframe.plans import pipeline

T = dt.datetime


def _deal(tmp_tables):
    return tmp_tables({
        "opportunity": [dict(opportunity_id="o1", opportunity_name="Deal", created_date=dt.date(2024, 1, 1), stage="A")],
        "field_history": [dict(id="1", opportunity_id="o1", field="StageName", createddate=T(2024, 1, 15, 9), old_value="B", new_value="A")],
    })


def test_half_open_snapshot_does_not_depend_on_a_change_after_it(spark, tmp_tables):
    folder = _deal(tmp_tables)
    stages = []
    for as_of in ("2024-01-14", "2024-01-20"):
        rows = pipeline.deal_snapshots_by_id_half_open(spark, folder, start="2024-01-01", as_of=as_of).collect()
        stages.append({r["scaffold_date"]: r["main_stage"] for r in rows})
    day = dt.date(2024, 1, 15)
    assert stages[0][day] == stages[1][day] == "A"
    assert stages[0][dt.date(2024, 1, 8)] == "B"


def test_spans_end_at_the_day_after_as_of(spark, tmp_tables):
    spans = pipeline.validity_intervals(spark, _deal(tmp_tables), as_of="2024-01-05").collect()
    assert [(r["value"], r["valid_from"], r["valid_to"]) for r in spans] == [("B", T(2024, 1, 1), T(2024, 1, 6))]


def test_next_change_in_a_group_shared_by_many(spark):
    rows = [("g", T(2024, 1, 1 + k // 40, k // 2 % 20), k % 2) for k in range(400)]
    found = h.next_in_order(spark.createDataFrame(rows, "g string, ts timestamp_ntz, k int"), ["g"], "ts", ["k"])
    ordered = sorted(rows, key=lambda r: r[1:])
    expected = {r: after[1] for r, after in zip(ordered, ordered[1:])} | {ordered[-1]: None}
    assert {tuple(r[:3]): r[3] for r in found.collect()} == expected
