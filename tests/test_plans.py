"""Plan shape: filters reach the scans, no nested loops, no Python in the hot path; held-out accuracy."""

from __future__ import annotations

import datetime as dt

from comparisons import data_dir
from tallyframe.plans import pipeline, refresh, shop_floor


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_site_metrics_push_filters_and_prune_columns(spark):
    plan = _plan(shop_floor.site_monthly_metrics(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(created_at,2020-01-01T00:00)" in plan
    assert "LessThan(created_at,2027-02-01T00:00)" in plan
    assert "EqualTo(status,completed)" in plan and "EqualTo(shipped,true)" in plan
    assert "ReadSchema: struct<site_id:bigint,created_at:timestamp_ntz,shipped:boolean>" in plan
    assert "NestedLoop" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_as_of_and_snapshot_range_joins_are_equi_joins(spark):
    for fn in (pipeline.opportunity_field_asof, pipeline.deal_snapshots, pipeline.deal_snapshots_by_id_half_open):
        plan = _plan(fn(spark, data_dir("sf0.01")))
        assert "NestedLoop" not in plan, fn.__name__
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_change_log_is_scanned_a_fixed_few_times(spark):
    """Once for seeds and daily changes, twice for bulk edits; spans and snapshots read the stored cleaned log."""
    folder = data_dir("sf0.001")

    def scans(df) -> int:
        return sum("field_history" in line for line in _plan(df).splitlines() if line.startswith("Location"))

    assert scans(pipeline.clean_change_log(spark, folder)) <= 3
    assert scans(pipeline.validity_intervals(spark, folder)) == scans(pipeline.deal_snapshots(spark, folder)) == 0


def test_period_metrics_have_no_nested_loops(spark):
    for fn in (shop_floor.account_period_metrics, shop_floor.account_rolling_metrics, shop_floor.site_month_grid):
        assert "NestedLoop" not in _plan(fn(spark, data_dir("sf0.01"))), fn.__name__


def test_approximate_pallet_counts_stay_close(spark):
    folder = data_dir("sf0.1")
    exact = shop_floor.monthly_pallets_produced(spark, folder)
    approx = shop_floor.approx_pallets_produced(spark, folder).selectExpr(
        "site_id AS a_site", "month_start AS a_month", "pallets_produced AS est")
    on = exact["site_id"].eqNullSafe(approx["a_site"]) & (exact["month_start"] == approx["a_month"])
    rows = exact.join(approx, on, "full").collect()
    assert rows and all(r["est"] is not None and r["pallets_produced"] is not None for r in rows)
    big = [r for r in rows if r["pallets_produced"] >= 100]
    small = [r for r in rows if r["pallets_produced"] < 100]
    assert all(abs(r["est"] - r["pallets_produced"]) <= 5 for r in small)
    assert all(r["est"] == 0 for r in rows if r["pallets_produced"] == 0)
    close = [r for r in big if abs(r["est"] - r["pallets_produced"]) / r["pallets_produced"] <= 0.05]
    assert len(close) >= 0.95 * len(big)


def test_small_groups_of_pallets_are_sketched_by_their_own_hashes(spark, tmp_tables):
    """A sketch that keeps few hashes instead of all its registers is small, and exact."""
    pallets = [dict(pallet_id=k, site_id=k % 3, created_at=dt.datetime(2024, 5, 1), synced_at=dt.datetime(2024, 5, 2)) for k in range(4500)]
    made = [dict(production_id=p["pallet_id"], **{c: p[c] for c in ("pallet_id", "created_at", "synced_at")}) for p in pallets]
    found = shop_floor.approx_pallets_produced(spark, tmp_tables({"pallets": pallets, "productions": made})).collect()
    assert [r.pallets_produced for r in found] == [1500] * 3


def test_snapshots_by_name_are_not_sorted_by_date(spark):
    """Periods of equal state become dates last, so no aggregate sees a row per deal, date and field."""
    assert "SortAggregate" not in _plan(pipeline.deal_snapshots(spark, data_dir("sf0.001")))


def test_spans_by_deal_need_one_window_over_the_changes_of_a_field(spark):
    """Only names shared by many deals need their days and their rows ordered apart."""
    folder = data_dir("sf0.001")
    spans = pipeline.validity_intervals(spark, folder, interval_key="opportunity_id")
    assert sum(line.startswith("(") and "Window" in line for line in _plan(spans).splitlines()) == 1


def test_snapshots_do_not_depend_on_partitioning_or_time_zone(spark):
    from comparisons import as_bag

    folder = data_dir("sf0.01")
    runs = []
    for parts, zone in (("3", "UTC"), ("11", "America/Los_Angeles")):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            runs.append(as_bag(tuple(r) for r in pipeline.deal_snapshots(spark, folder).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert runs[0] == runs[1]


def test_grid_and_snapshot_keys(spark):
    folder = data_dir("sf0.01")
    sites = spark.read.parquet(f"{folder}/sites.parquet").count()
    months = (2027 - 2020) * 12 + 1
    assert shop_floor.site_monthly_metrics(spark, folder).count() == sites * months
    for fn in (pipeline.deal_snapshots, pipeline.deal_snapshots_by_id_half_open, pipeline.opportunity_field_asof):
        df = fn(spark, folder)
        date_col = df.columns[0]
        dup = df.where("opportunity_id IS NOT NULL").groupBy(date_col, "opportunity_id").count().where("count > 1")
        assert dup.count() == 0, fn.__name__


def _scans(df, table: str) -> int:
    return sum(f"/{table}.parquet" in line for line in _plan(df).splitlines() if line.startswith("Location"))


def test_appends_scan_each_fact_table_once(spark):
    for fn in (refresh.append_new_or_open, refresh.append_through_current):
        df = fn(spark, data_dir("sf0.001"))
        assert {_scans(df, t) for t in ("shipments", "receipts", "pallets", "productions", "work_orders")} == {1}, fn.__name__
