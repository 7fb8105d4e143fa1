"""Stage velocity against a count of single days, deal by deal."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import groupby
from statistics import median

import pyarrow.parquet as pq
import pytest

from comparisons import assert_same_rows, data_dir
from tallyframe.plans.pipeline import stage_velocity


def days_of(deal, changes, as_of):
    """The deal's stage on each day from its creation through ``as_of``."""
    changes = sorted(changes, key=lambda r: (r["createddate"], r["id"]))
    day, state = deal["created_date"], changes[0]["old_value"] if changes else deal["stage"]
    waiting = [r for r in changes if r["new_value"] is not None]
    while day <= as_of:
        while waiting and waiting[0]["createddate"].date() <= day:
            state = waiting.pop(0)["new_value"]
        yield state
        day += dt.timedelta(days=1)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("as_of", [dt.date(2026, 12, 31), dt.date(2024, 5, 20)])
def test_velocity_equals_a_count_of_days(spark, tables, as_of):
    folder, log = data_dir(tables), defaultdict(list)
    for row in pq.read_table(f"{folder}/field_history.parquet").to_pylist():
        if row["field"] == "StageName":
            log[row["opportunity_id"]].append(row)
    lengths, finished, deals, won = (defaultdict(list), defaultdict(list), defaultdict(set), defaultdict(set))
    for deal in pq.read_table(f"{folder}/opportunity.parquet").to_pylist():
        days = list(days_of(deal, log[deal["opportunity_id"]], as_of))
        at = 0
        for stage, run in groupby(days):
            size, key = len(list(run)), (deal["opportunity_record_type"], stage)
            at += size
            if stage is not None:
                lengths[key].append(size)
                deals[key].add(deal["opportunity_id"])
                if at < len(days):
                    finished[key].append(size)
                if days[-1] == "Closed Won":
                    won[key].add(deal["opportunity_id"])
    assert_same_rows(stage_velocity(spark, folder, as_of), [
        (*k, len(deals[k]), len(v), len(finished[k]), float(median(finished[k])) if finished[k] else None, len(won[k]),
         len(won[k]) / len(deals[k])) for k, v in lengths.items()])
