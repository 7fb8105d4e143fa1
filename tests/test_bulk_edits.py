"""Winners of bulk edits whose ids fall into many runs, against a walk along each edit. All values are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from comparisons import assert_same_rows
from tallyframe.operators.history import resolve_tied_changes


@pytest.mark.parametrize("id_prefix", [0, 2, 9])
def test_winners_do_not_depend_on_how_an_edit_is_spread(spark, id_prefix):
    draw, at = random.Random(1), dt.datetime(2025, 1, 1)
    edits = [sorted(draw.sample(range(2000), draw.randint(2, 9))) for _ in range(200)] + [range(0, 1900, 2)]
    rows, expected = [], []
    for deal, ids in enumerate(edits):
        values = [(draw.choice([None, *"abcde"]), draw.choice([None, *"abcde"])) for _ in ids]
        rows += [(f"{n:04}", str(deal), "StageName", at, old, new) for n, (old, new) in zip(ids, values)]
        chained = [new is not None and new in [old for old, _ in values[max(0, k - 2):k] + values[k + 1:k + 3]]
                   for k, (_, new) in enumerate(values)]
        winner = max(range(len(ids)), key=lambda k: (not chained[k], k))
        expected.append((str(deal), "StageName", at, *values[winner]))
    tied = spark.createDataFrame(rows, "id string, opportunity_id string, field string, createddate timestamp_ntz, old_value string, new_value string")
    assert_same_rows(resolve_tied_changes(tied, id_prefix=id_prefix), expected)
