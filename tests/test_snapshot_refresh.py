"""The refreshed table of deal states against whole computations at every run, version by version."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from comparisons import assert_same_rows, data_dir
from tallyframe.operators.history import field_states_asof
from tallyframe.functions.calendars import SnapshotDates
from tallyframe.plans import snapshot_refresh
from tallyframe.sources.sinks import VersionedLog, run_stamp
from tallyframe.sources.tables import Sources

RUNS = [dt.date(2024, 9, 1), dt.date(2024, 9, 2), dt.date(2024, 11, 15), dt.date(2026, 3, 3), dt.date(2026, 3, 3)]


def whole(spark, folder, run):
    src = Sources(spark, folder)
    seen = src.field_history.where(f"createddate < date_add(DATE '{run}', 1)")
    return field_states_asof(seen, src.opportunity, SnapshotDates("2023-01-01", run)).collect()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_each_run_stores_what_changed(spark, tables):
    folder, newest, expected = data_dir(tables), {}, []
    for run in sorted(set(RUNS)):
        for row in whole(spark, folder, run):
            if newest.get(row[:2]) != row[2:]:
                newest[row[:2]] = row[2:]
                expected.append((*row, run))
    assert len(expected) > len(newest)  # some states were restated
    assert_same_rows(snapshot_refresh.refreshed_deal_snapshots(spark, folder, RUNS), expected)


def test_a_first_change_restates_earlier_dates_and_stopped_runs_are_redone(spark, tmp_tables, tmp_path):
    deals = [dict(opportunity_id=k, created_date=dt.date(2024, 1, 1), stage="Closed Won") for k in "ab"]
    change = dict(id="1", opportunity_id="a", field="StageName", createddate=dt.datetime(2024, 1, 10), old_value="Open", new_value="Closed Won")
    folder, log = tmp_tables({"opportunity": deals, "field_history": [change]}), VersionedLog(spark, str(tmp_path / "log"))
    refresh = snapshot_refresh.refresh_deal_snapshots
    assert refresh(spark, folder, log, "2024-01-07") == 4  # the 1st and the 8th
    half = os.path.join(log.root, f"run-{run_stamp('2024-01-14')}.stopped")
    spark.range(3).write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert refresh(spark, folder, log, "2024-01-14") == 2 + 2
    assert refresh(spark, folder, log, "2024-01-14") == 0
    rows = log.read(snapshot_refresh.STATE_SCHEMA).where("run_date = '2024-01-14'").collect()
    assert {(r.snapshot_date.day, r.opportunity_id, r.stage) for r in rows} == {
        (1, "a", "Open"), (8, "a", "Open"), (15, "a", "Closed Won"), (15, "b", "Closed Won")}


def test_a_later_run_works_out_spans_of_changed_deals_only(spark, tmp_tables, tmp_path):
    deals = [dict(opportunity_id=k, created_date=dt.date(2024, 1, 1), stage="Open") for k in "abc"]
    change = dict(id="1", opportunity_id="b", field="StageName", createddate=dt.datetime(2024, 1, 10), old_value="New", new_value="Open")
    folder, log = tmp_tables({"opportunity": deals, "field_history": [change]}), VersionedLog(spark, str(tmp_path / "log"))
    for run in ("2024-01-07", "2024-01-14"):
        snapshot_refresh.refresh_deal_snapshots(spark, folder, log, run)
    spans = log.read_beside("spans", snapshot_refresh.SPAN_SCHEMA, before="2024-01-15")
    assert sorted((r.run_date.day, r.opportunity_id, r.first_day.day) for r in spans.collect()) == [
        (7, "a", 1), (7, "b", 1), (7, "c", 1), (14, "b", 1), (14, "b", 10)]
