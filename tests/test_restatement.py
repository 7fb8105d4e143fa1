"""The restated site log against full counts at every run, compared version by version."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from comparisons import assert_same_rows, data_dir
from tallyframe.operators.activity import MEASURES
from tallyframe.plans import refresh, shop_floor
from tallyframe.sources.sinks import VersionedLog

RUNS = [dt.datetime(2025, 1, 15, 12), dt.datetime(2025, 1, 16), dt.datetime(2025, 4, 2), dt.datetime(2026, 12, 15, 12), dt.datetime(2026, 12, 15, 12)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_each_run_stores_what_changed(spark, tables):
    folder, newest, expected = data_dir(tables), {}, []
    for run in sorted(set(RUNS)):
        for row in shop_floor.site_monthly_metrics_as_synced(spark, folder, run).collect():
            key, values = (row.site_id, row.month_start), [row[m] for m in MEASURES]
            if newest.get(key) != values:
                newest[key] = values
                expected.append((*row, run))
    assert len(expected) > len(newest)  # some months were restated
    assert_same_rows(refresh.restated_site_log(spark, folder, RUNS), expected)


def test_late_rows_restate_their_month_and_stopped_runs_are_redone(spark, tmp_tables, tmp_path):
    day = dt.datetime
    folder = tmp_tables({
        "sites": [dict(site_id=1, name="One", created_at=day(2024, 1, 1)), dict(site_id=2, name="Two", created_at=day(2024, 1, 1))],
        "pallets": [dict(pallet_id=1, site_id=1, created_at=day(2023, 5, 1), synced_at=day(2023, 5, 1))],
        "productions": [dict(production_id=1, pallet_id=1, created_at=day(2024, 2, 1), synced_at=day(2024, 2, 9))],
        "shipments": [dict(shipment_id=1, site_id=2, created_at=day(2024, 3, 3), shipped=True, synced_at=day(2024, 1, 3))],
    })
    log = VersionedLog(spark, str(tmp_path / "log"))
    months = (2024 - 2020) * 12 + 2
    assert refresh.restate_site_metrics(spark, folder, log, day(2024, 1, 10)) == 2 * months
    assert refresh.restate_site_metrics(spark, folder, log, day(2024, 1, 20)) == 0
    half = os.path.join(log.root, f"run-{refresh.run_stamp_for(day(2024, 2, 10))}.stopped")
    spark.range(3).write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert refresh.restate_site_metrics(spark, folder, log, day(2024, 2, 10)) == 2 + 1  # March, and the pallet of May 2023
    assert refresh.restate_site_metrics(spark, folder, log, day(2024, 2, 10)) == 0
    rows = log.read(refresh.site_log_schema(spark, folder)).where("updated_at = '2024-02-10'").collect()
    assert {(r.site_id, r.month_start, r.finished_good_pallets_produced, r.shipments_shipped) for r in rows} == {
        (1, dt.date(2023, 5, 1), 1, 0), (1, dt.date(2024, 3, 1), 0, 0), (2, dt.date(2024, 3, 1), 0, 1)}


def test_later_runs_read_new_rows_from_sorted_facts(spark, monkeypatch):
    read, changed = [], refresh.act.changed_site_months

    def watched(src, since):
        read.append(src.rows_between("shipments", "synced_at", since, None).inputFiles())
        return changed(src, since)

    monkeypatch.setattr(refresh.act, "changed_site_months", watched)
    refresh.restated_site_log(spark, data_dir("sf0.001"), RUNS[:3]).count()
    assert len(read) == 2 and all("/facts-" in f for files in read for f in files)
