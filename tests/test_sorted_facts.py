"""Facts copied in order of time: the same rows as the tables, from fewer pages."""

from __future__ import annotations

import pytest

from comparisons import assert_same_rows, data_dir
from tallyframe.plans import refresh
from tallyframe.sources.tables import SortedFacts, Sources

RUN = "2026-03-15 12:00:00"


@pytest.mark.parametrize("lower, upper, copied", [
    ("2026-03-01", "2026-05-01", True), ("2026-02-01", None, True), ("2026-01-31", "2026-05-01", False), (None, "2020-02-01", False)])
def test_any_range_has_the_rows_of_the_tables(spark, tmp_path, lower, upper, copied):
    src = Sources(spark, data_dir("odd"))
    facts = SortedFacts.store(src, {"created_at": "2026-02-01", "synced_at": "2026-02-01"}, str(tmp_path / "copy"))
    for column in ("created_at", "synced_at"):
        for name in ("shipments", "productions"):
            rows = facts.as_of(RUN).rows_between(name, column, lower, upper)
            assert_same_rows(rows, [tuple(r) for r in src.as_of(RUN).rows_between(name, column, lower, upper).collect()])
            assert any("/copy/" in f for f in rows.inputFiles()) == copied


def test_site_refreshes_after_the_first_read_sorted_facts(spark, monkeypatch):
    read, refresh_one = [], refresh.refresh_site_metrics

    def watched(spark, data_dir, targets, run_ts, src=None):
        read.append(src.created("shipments", refresh.month_of(run_ts), None).inputFiles())
        return refresh_one(spark, data_dir, targets, run_ts, src)

    monkeypatch.setattr(refresh, "refresh_site_metrics", watched)
    refresh.replay(spark, data_dir("sf0.001"), ["2026-01-15", "2026-02-15", "2026-03-15"])
    assert [any("/facts-" in f for f in files) for files in read] == [False, True, True]
