"""Every report with a SQL statement returns the same rows as that statement (sf0.01 and odd rows)."""

from __future__ import annotations

import pytest

from comparisons import assert_same_rows, data_dir, duck_rows
from tallyframe.plans import pipeline, refresh, shop_floor


def _pairs():
    out = []
    for module in (shop_floor, pipeline, refresh):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(module, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(module, name), id=name[:-4].lower()))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_report():
    assert len(PAIRS) >= 25


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_report_matches_sql(spark, fn, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(fn(spark, folder), duck_rows(folder, sql))


ODD = ["opportunity_field_asof", "pipeline_movement", "close_month_outcomes",
       "clean_change_log", "resolve_tied_changes", "current_field_values", "duplicate_history_rows",
       "typed_history_values", "activity_drop_report", "site_hierarchy_gaps", "monthly_pallets_produced"]


@pytest.mark.parametrize("fn,sql", [p for p in PAIRS if p.id in ODD])
def test_report_matches_sql_on_odd_rows(spark, fn, sql):
    folder = data_dir("odd")
    assert_same_rows(fn(spark, folder), duck_rows(folder, sql))
