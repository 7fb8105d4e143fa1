"""Win probabilities: better than one share for all deals, and untouched by what happens later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparisons import data_dir
from tallyframe.operators.history import TRACKED_FIELDS, field_spans
from tallyframe.plans.win_forecast import win_probability
from tallyframe.sources.tables import Sources


def states_on(spark, folder, day):
    src = Sources(spark, folder)
    spans = field_spans(src.field_history, src.opportunity)
    return spans.where((F.col("first_day") <= F.lit(day)) & (F.col("last_day").isNull() | (F.col("last_day") >= F.lit(day))))


@pytest.mark.parametrize("cutoff", [dt.date(2025, 12, 31), dt.date(2025, 5, 5)])
def test_probabilities_beat_the_share_of_wins(spark, cutoff):
    folder = data_dir("sf0.1")
    found = win_probability(spark, folder, cutoff)
    later = {r[0]: r[1] == "Closed Won" for r in states_on(spark, folder, cutoff + dt.timedelta(days=180)).select(
        "opportunity_id", "stage").collect()}
    open_then = {r[0] for r in states_on(spark, folder, cutoff).where("stage IS NULL OR stage NOT IN ('Closed Won', 'Closed Lost')")
                 .select("opportunity_id").collect()}
    scores = {r[0]: r[1] for r in found.collect()}
    assert scores.keys() == open_then and len(scores) >= 2000 and all(0 <= p <= 1 for p in scores.values())
    share = sum(later[k] for k in scores) / len(scores)
    assert sum((p - later[k]) ** 2 for k, p in scores.items()) / len(scores) < share * (1 - share)


def test_later_changes_do_not_matter(spark, tmp_path):
    folder, cutoff = data_dir("sf0.01"), dt.date(2025, 12, 31)
    src, then = Sources(spark, folder), states_on(spark, folder, cutoff)
    src.field_history.where(F.col("createddate") < F.lit(cutoff + dt.timedelta(days=1))).write.parquet(str(tmp_path / "field_history.parquet"))
    names = {f.current: f.name for f in TRACKED_FIELDS}
    deals = src.opportunity.alias("o").join(then.alias("t"), "opportunity_id").select(
        *[F.col(f"t.{names[c]}" if c in names else f"o.{c}" if c != "opportunity_id" else c).alias(c) for c in src.opportunity.columns])
    deals.write.parquet(str(tmp_path / "opportunity.parquet"))
    known, all_time = ({r[0]: r[1] for r in win_probability(spark, f, cutoff).collect()} for f in (str(tmp_path), folder))
    assert known.keys() == all_time.keys() and known
    assert all(abs(known[k] - all_time[k]) < 1e-4 for k in known)


def test_without_a_win_all_deals_get_one_share(spark, tmp_tables):
    deals = [dict(opportunity_id=str(k), created_date=dt.date(2024, 1, k + 1), stage=s) for k, s in enumerate(["Proposal", None, "Closed Lost"])]
    rows = win_probability(spark, tmp_tables({"opportunity": deals})).collect()
    assert {r.opportunity_id for r in rows} == {"0", "1"} and len({r.win_probability for r in rows}) == 1 and 0 < rows[0].win_probability < 0.1
    assert win_probability(spark, data_dir("sf0.001"), "2020-01-01").count() == 0
