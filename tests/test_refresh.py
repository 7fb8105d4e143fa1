"""Refresh replays into fresh folders, the sinks, and the streaming versions."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from comparisons import assert_same_rows, data_dir
from tallyframe.plans import pipeline, refresh, shop_floor
from tallyframe.sources.sinks import VersionedTable, assert_unique_keys, upsert
from tallyframe.sources.tables import SCHEMAS, Sources
from tallyframe.streaming import field_values, site_counts

T = dt.datetime


def fact(i, created, synced):
    return dict(shipment_id=i, site_id=1, created_at=created, synced_at=synced, shipped=True)


def _one_site(tmp_tables, with_unmapped=False):
    sites = [dict(site_id=1, name="One", account_id=None, created_at=T(2024, 1, 1))]
    if with_unmapped:
        sites.append(dict(site_id=2, name="Two", account_id=None, created_at=T(2024, 1, 1)))
    return tmp_tables({
        "sites": sites,
        "site_account_map": [dict(site_id=1, crm_account_id="acc", updated_at=T(2024, 1, 1))],
        "shipments": [fact(1, T(2024, 1, 5), T(2024, 1, 5)), fact(2, T(2024, 2, 5), T(2024, 2, 5)),
                      fact(3, T(2024, 2, 25), T(2024, 2, 25))],
    })


MONTHS_BEFORE_2024 = (2024 - 2020) * 12


def test_site_refresh_appends_unseen_and_open_months(spark, tmp_tables):
    folder = _one_site(tmp_tables)
    runs = [T(2024, 2, 10), T(2024, 2, 20), T(2024, 3, 5), T(2024, 3, 5)]
    targets, report = refresh.replay(spark, folder, runs, steps="site")
    written = [r[2] for r in report]
    n = MONTHS_BEFORE_2024 + 3
    assert written == [n, 1, 2, 0]
    log = targets.site_log.read(refresh.site_log_schema(spark, folder))
    assert log.count() == n + 3
    latest = {r["month_start"]: r for r in
              refresh.per.latest_version(log, ["site_id", "month_start"]).collect()}
    assert latest[dt.date(2024, 2, 1)]["shipments_shipped"] == 1  # the 02-25 row arrived after February froze


def test_period_refresh_stores_one_version_per_run(spark, tmp_tables):
    folder = _one_site(tmp_tables)
    runs = [T(2024, 2, 10), T(2024, 2, 20), T(2024, 2, 25)]
    targets, report = refresh.replay(spark, folder, runs, steps="period")
    period = [r[2] for r in report if r[1] == refresh.PERIOD_LOG]
    assert period == [MONTHS_BEFORE_2024 + 2, 1, 1]


def test_rolling_refresh_pools_unmapped_sites_once(spark, tmp_tables):
    folder = _one_site(tmp_tables, with_unmapped=True)
    targets, _ = refresh.replay(spark, folder, [T(2024, 3, 5), T(2024, 3, 6)], steps="all")
    schema = refresh._schema_of(refresh.rolling_from_period_log(
        targets.period_log.read(refresh.period_log_schema(spark, folder)), T(2024, 3, 6)))
    table = targets.rolling.read(schema)
    per_key = table.groupBy("crm_account_id", "month_start").count()
    assert per_key.where("count > 1").count() == 0
    assert table.where(F.col("crm_account_id").isNull()).count() == MONTHS_BEFORE_2024 + 2


def test_report_has_a_row_for_each_run_and_target(spark, tmp_tables, monkeypatch):
    folder = _one_site(tmp_tables)
    monkeypatch.setattr(refresh, "default_run_times", lambda: [T(2024, 2, 10), T(2024, 3, 5), T(2024, 3, 5)])
    report = refresh.refresh_report(spark, folder)
    assert report.schema == refresh.REFRESH_REPORT_SCHEMA
    n = MONTHS_BEFORE_2024
    written = [(n + 3, n + 2, n + 1), (2, 1, n + 2), (0, 0, n + 2)]
    held = [(n + 3, n + 2, n + 1), (n + 5, n + 3, n + 2), (n + 5, n + 3, n + 2)]
    names = (refresh.SITE_LOG, refresh.PERIOD_LOG, refresh.ROLLING_TABLE)
    assert_same_rows(report, [(run, *row) for run, new, rows in zip(refresh.default_run_times(), written, held)
                              for row in zip(names, new, rows)])


def test_half_written_run_is_ignored_and_redone(spark, tmp_tables):
    folder = _one_site(tmp_tables)
    targets = refresh.Targets(spark, str(os.path.join(folder, "..", "targets")))
    stamp = refresh.run_stamp_for(T(2024, 2, 10))
    broken = os.path.join(targets.site_log.root, f"run-{stamp}.broken")
    spark.range(3).write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert not targets.site_log.has_run(T(2024, 2, 10))
    n = refresh.refresh_site_metrics(spark, folder, targets, T(2024, 2, 10))
    assert n == MONTHS_BEFORE_2024 + 3
    assert targets.site_log.read(refresh.site_log_schema(spark, folder)).count() == n


def test_upsert_replaces_inserts_and_keeps(spark, tmp_path):
    schema = "k string, v long"
    target = spark.createDataFrame([("1", 1), ("2", 2), (None, 9)], schema)
    source = spark.createDataFrame([("2", 20), ("3", 30), (None, 90)], schema)
    merged = upsert(target, source, ["k"])
    assert sorted(merged.collect(), key=str) == sorted(
        [("1", 1), ("2", 20), ("3", 30), (None, 90)], key=str)
    assert sorted(upsert(merged, source, ["k"]).collect(), key=str) == sorted(merged.collect(), key=str)
    with pytest.raises(ValueError):
        assert_unique_keys(spark.createDataFrame([("1", 1), ("1", 2)], schema), ["k"])
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(target, T(2024, 1, 1))
    table.write(merged, T(2024, 2, 1))
    assert table.read(target.schema).count() == 4


def test_merge_stores_the_source_once_and_keeps_rows_that_it_lacks(spark, tmp_path):
    schema = "k string, v long"
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.createDataFrame([("1", 1), ("2", 2), (None, 9)], schema), T(2024, 1, 1))
    source = spark.createDataFrame([("2", 20), ("3", 30), (None, 90)], schema)
    table.merge(source, ["k"], T(2024, 2, 1))
    merged = [("1", 1), ("2", 20), ("3", 30), (None, 90)]
    assert_same_rows(table.read(source.schema), merged)
    own = spark.read.parquet(os.path.join(table.root, table.version()))
    assert_same_rows(own, [("1", 1)])
    with pytest.raises(ValueError):
        table.merge(source.union(source), ["k"], T(2024, 3, 1))
    assert_same_rows(table.read(source.schema), merged)
    assert table.count() == VersionedTable(spark, table.root).count() == 4


def test_versions_and_comparisons_share_one_shuffle(spark, capsys):
    src = Sources(spark, data_dir("sf0.001"))
    refresh.period_metrics_from_site_log(
        refresh.site_metrics_rows(src, T(2026, 1, 1)), refresh.per.site_account_pairs(src.sites, src.site_account_map)).explain()
    assert not re.search(r"hashpartitioning\(site_id#\d+L, month_start#\d+, \d+\), ENSURE_REQUIREMENTS.*\n.*WindowGroupLimit", capsys.readouterr().out)
    days = [dict(crm_account_id="a", month_start=dt.date(2025, m, 1), updated_at=T(2025, 12, 1)) for m in (1, 2)]
    log = spark.createDataFrame([tuple(d.get(f.name) for f in refresh.period_log_schema(spark, src.base)) for d in days],
                                refresh.period_log_schema(spark, src.base))
    refresh.rolling_from_period_log(log, T(2026, 1, 1)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_sample_replay_matches_its_parts(spark):
    folder = data_dir("sf0.01")
    latest = refresh.latest_site_metrics_version(spark, folder)
    fresh = shop_floor.site_monthly_metrics_as_synced(spark, folder).withColumn(
        "updated_at", F.lit("2026-12-15 12:00:00").cast("timestamp_ntz"))
    current = latest.where(F.col("month_start") >= F.lit("2026-12-01").cast("date"))
    expected = fresh.where(F.col("month_start") >= F.lit("2026-12-01").cast("date"))
    assert_same_rows(current, [tuple(r) for r in expected.select(*current.columns).collect()])


def test_streamed_field_values_equal_batch(spark):
    folder = data_dir("sf0.01")
    batch = pipeline.current_field_values(spark, folder)
    assert_same_rows(field_values.stream_current_field_values(spark, folder), [tuple(r) for r in batch.collect()])


def test_streamed_site_counts_equal_batch(spark):
    folder = data_dir("sf0.01")
    metrics = shop_floor.site_monthly_metrics(spark, folder, "2100-01-01")
    nonzero = " OR ".join(f"{m} != 0" for m in site_counts.MEASURES)
    expected = metrics.where(nonzero).select("site_id", "month_start", *site_counts.MEASURES)
    assert_same_rows(site_counts.stream_site_monthly_counts(spark, folder), [tuple(r) for r in expected.collect()])


def _report(targets, spark, folder, runs):
    return refresh.replay(spark, folder, runs, steps="all", root=targets)[1]


def test_stopped_replay_ends_like_a_clean_one(spark, tmp_tables, tmp_path):
    folder = _one_site(tmp_tables)
    runs = [T(2024, 2, 10), T(2024, 2, 26), T(2024, 3, 5), T(2024, 3, 5)]
    clean = _report(str(tmp_path / "clean"), spark, folder, runs)
    stopped = refresh.Targets(spark, str(tmp_path / "stopped"))
    for run in runs[:2]:  # the site refreshes ran, then everything stopped
        refresh.refresh_site_metrics(spark, folder, stopped, run)
    refresh.refresh_period_metrics(spark, folder, stopped, runs[0])
    period = stopped.period_log.read(refresh.period_log_schema(spark, folder))
    february = period.where(F.col("month_start") == F.lit(dt.date(2024, 2, 1))).collect()
    assert [r["sum_shipments_shipped"] for r in february] == [1]
    assert _report(stopped.root, spark, folder, runs) == clean
    assert _report(stopped.root, spark, folder, runs) == clean
    assert refresh.refresh_all(spark, folder, stopped, runs[2]) == [tuple(r[1:]) for r in clean[6:9]]
    with pytest.raises(ValueError):
        refresh.refresh_rolling_metrics(spark, folder, stopped, T(2024, 3, 1))


def test_site_refresh_counts_new_sites_from_the_start_and_skipped_months(spark, tmp_tables):
    first = _one_site(tmp_tables)
    targets = refresh.Targets(spark, os.path.join(first, "..", "grown"))
    refresh.refresh_site_metrics(spark, first, targets, T(2024, 1, 10))
    both = Sources(spark, first).sites.collect() + [Row(site_id=3, name="Three", account_id=None, created_at=T(2024, 1, 1))]
    moved = os.path.join(first, "..", "more")
    for name in SCHEMAS:
        table = getattr(Sources(spark, first), name)
        if name == "sites":
            table = spark.createDataFrame(both, SCHEMAS["sites"])
        if name == "shipments":
            table = table.union(spark.createDataFrame(
                [(9, 3, T(2023, 5, 5), True, T(2024, 1, 1))], "a long, b long, c timestamp_ntz, d boolean, e timestamp_ntz")
                .select(*["abcde"["shipment_id site_id created_at shipped synced_at".split().index(c)] for c in table.columns]))
        table.write.parquet(os.path.join(moved, f"{name}.parquet"))
    written = refresh.refresh_site_metrics(spark, moved, targets, T(2024, 4, 10))
    months = MONTHS_BEFORE_2024 + 5
    assert written == 3 + months  # March to May of the known site, every month of the new one
    log = targets.site_log.read(refresh.site_log_schema(spark, moved))
    new = {r["month_start"]: r["shipments_shipped"] for r in log.where("site_id = 3").collect()}
    assert len(new) == months and new[dt.date(2023, 5, 1)] == 1


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_replayed_site_log_equals_the_log_worked_out_in_one_pass(spark, tables):
    folder = data_dir(tables)
    runs = ["2024-11-15 12:00:00", "2025-02-03 08:00:00", "2025-02-20 12:00:00", "2025-03-01 00:00:00", "2025-03-01 00:00:00"]
    targets, _ = refresh.replay(spark, folder, runs)
    replayed = targets.site_log.read(refresh.site_log_schema(spark, folder))
    whole = refresh.site_log_in_one_pass(spark, folder, runs)
    assert whole.columns == replayed.columns
    assert_same_rows(whole, [tuple(r) for r in replayed.collect()])


def test_period_log_equals_one_that_computes_all_months(spark, tmp_path):
    folder = data_dir("sf0.001")
    runs = [T(2024, 11, 15), T(2025, 2, 3), T(2025, 2, 20), T(2025, 6, 1)]
    targets, _ = refresh.replay(spark, folder, runs[:3], steps="period", root=str(tmp_path / "log"))
    # Some accounts are mapped to sites only before the last run.
    moved, links = str(tmp_path / "moved"), Sources(spark, folder).site_account_map
    for name in SCHEMAS:
        table = getattr(Sources(spark, folder), name)
        if name == "site_account_map":
            table = links.unionByName(links.limit(3).withColumn("crm_account_id", F.lit("new account")))
        table.write.parquet(f"{moved}/{name}.parquet")
    refresh.replay(spark, moved, runs, steps="period", root=targets.root)
    site_log = targets.site_log.read(refresh.site_log_schema(spark, folder))
    stored = targets.period_log.read(refresh.period_log_schema(spark, folder))
    seen, expected = set(), []
    for k, run in enumerate(runs):
        src = Sources(spark, moved if k == 3 else folder)
        whole = refresh.period_metrics_from_site_log(
            site_log.where(F.col("updated_at") <= F.lit(run)), refresh.per.site_account_pairs(src.sites, src.site_account_map))
        for row in refresh.per.months_before(whole, run, include_current=True).collect():
            key = row.crm_account_id, row.month_start
            if key not in seen or row.month_start == refresh.month_of(run):
                seen.add(key)
                expected.append((*row, run))
    assert ("new account", dt.date(2020, 1, 1)) in seen
    assert_same_rows(stored, expected)


def test_frozen_counts_that_late_rows_changed(spark, tmp_tables, monkeypatch):
    folder = _one_site(tmp_tables)
    monkeypatch.setattr(refresh, "default_run_times", lambda: [T(2024, 2, 10), T(2024, 3, 5)])
    assert_same_rows(refresh.closed_month_drift(spark, folder), [(1, dt.date(2024, 2, 1), "shipments_shipped", 1, 2, 1)])


def test_current_view_of_the_period_log(spark, tmp_tables, monkeypatch):
    folder, runs = _one_site(tmp_tables), [T(2024, 2, 4), T(2024, 2, 10), T(2024, 3, 5)]
    monkeypatch.setattr(refresh, "default_run_times", lambda: runs)
    found = {r.month_start: (r.sum_shipments_shipped, r.updated_at) for r in refresh.latest_period_metrics_version(spark, folder).collect()}
    assert len(found) == MONTHS_BEFORE_2024 + 3 and found[dt.date(2020, 1, 1)] == (0, runs[0])
    assert found[dt.date(2024, 2, 1)] == (1, runs[1]) and found[dt.date(2024, 3, 1)] == (0, runs[2])
