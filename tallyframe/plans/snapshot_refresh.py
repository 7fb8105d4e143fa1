"""Keeps a stored table of deal states current: each run adds snapshot dates and restates what new changes altered.

A run at date ``R`` sees the changes logged by the end of ``R``. The table is an
append-only log of row versions; the newest version of each (date, deal) equals
what :func:`tallyframe.operators.history.field_states_asof` gives at ``R``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.calendars import SnapshotDates
from tallyframe.functions.expressions import DateLike, date_lit, to_date, ts_lit
from tallyframe.operators.history import TRACKED_FIELDS, field_spans, states_on_dates
from tallyframe.operators.relational import key_filter, possibly_in, stage_result
from tallyframe.plans.pipeline import SNAPSHOT_START
from tallyframe.plans.refresh import default_run_times
from tallyframe.sources.sinks import VersionedLog, fresh_folder
from tallyframe.sources.tables import Sources

MONEY = T.DecimalType(18, 2)
STATE_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()), T.StructField("opportunity_id", T.StringType()),
    T.StructField("stage", T.StringType()), T.StructField("owner", T.StringType()), T.StructField("close_date", T.DateType()),
    T.StructField("amount", MONEY), T.StructField("forecast_acv", MONEY), T.StructField("forecast_total_acv_backup", MONEY),
    T.StructField("run_date", T.DateType())])
FIELDS = [f.name for f in TRACKED_FIELDS]
SPAN_SCHEMA = T.StructType([
    STATE_SCHEMA["opportunity_id"], T.StructField("first_day", T.DateType()), T.StructField("last_day", T.DateType()),
    *[STATE_SCHEMA[f] for f in FIELDS], STATE_SCHEMA["run_date"]])


def refresh_deal_snapshots(spark: SparkSession, data_dir: str, log: VersionedLog, run_date: DateLike,
                           start: DateLike = SNAPSHOT_START) -> int:
    """Append the row versions of one run to ``log``; returns how many. A stored run is not done again.

    States are worked out anew only for deals that are new to the table or have
    changes logged since the run before, over all dates, since a
    deal's first change of a field also tells its value before. All other deals
    keep their newest state on the dates that are added. This rests on tracked
    fields never changing without a logged change, and on dates of creation staying as they are.

    Beside its rows, a run stores the spans of days in which these deals' states stay the same. Later runs compare
    spans, and only what differs becomes rows per date. A run depends on earlier
    committed runs alone, so one that was stopped is simply repeated.
    """
    if log.has_run(run_date):
        return 0
    src, run = Sources(spark, data_dir), to_date(run_date)
    dates, attempt = SnapshotDates(start, run), log.new_attempt(run)
    seen = src.field_history.where(F.col("createddate") < ts_lit(run + dt.timedelta(days=1)))
    deals = src.opportunity.where(F.col("created_date") <= date_lit(dates.last))
    stamp = date_lit(run).alias("run_date")

    def stored_spans(history: DataFrame, opportunity: DataFrame) -> DataFrame:
        spans = field_spans(history, opportunity).select(*[f.name for f in SPAN_SCHEMA if f.name != "run_date"], stamp)
        return log.write_beside("spans", spans, attempt)

    newest = log.read(STATE_SCHEMA, before=run).agg(F.max("snapshot_date")).first()[0]
    if newest is None:
        return log.append(states_on_dates(stored_spans(seen, deals), dates).select("*", stamp), run, attempt)

    earlier = log.read_beside("spans", SPAN_SCHEMA, before=run)
    state = F.max_by(F.struct("run_date", "first_day", *FIELDS), "run_date").alias("state")
    changed = seen.where((F.col("createddate") >= ts_lit(log.last_run_before(run).date() + dt.timedelta(days=1)))
                         & F.col("field").isin([f.log_field for f in TRACKED_FIELDS]))
    changed = changed.select("opportunity_id").distinct().withColumn("changed", F.lit(True))
    current = stage_result(
        deals.select("opportunity_id").join(earlier.where("last_day IS NULL").groupBy("opportunity_id").agg(state), "opportunity_id", "left")
        .join(changed, "opportunity_id", "left"), "newest-states")
    anew = F.coalesce("changed", F.col("state").isNull())
    touched = current.where(anew).select("opportunity_id", F.col("state.run_date").alias("run_date"))

    # The filter keeps the rows of all other deals from being moved for the joins.
    keys = key_filter(touched, "opportunity_id")
    now = stored_spans(possibly_in(seen, keys, "opportunity_id").join(touched, "opportunity_id", "left_semi"),
                       deals.join(touched, "opportunity_id", "left_semi")).drop("run_date")
    known = possibly_in(earlier, keys, "opportunity_id").join(touched, ["opportunity_id", "run_date"]).select(
        "opportunity_id", F.struct("first_day", "last_day", *FIELDS).alias("known"))

    def part(spans: DataFrame, first: Column, last: Column) -> DataFrame:
        return spans.select("opportunity_id", first.alias("first_day"), last.alias("last_day"), *FIELDS).where(
            "last_day IS NULL OR first_day <= last_day")

    added = date_lit(newest + dt.timedelta(days=1))
    differs = F.lit(False)
    for c in FIELDS:
        differs = differs | ~F.col(c).eqNullSafe(F.col("known")[c])
    restated = part(now.join(known, "opportunity_id").where(differs), F.greatest("first_day", "known.first_day"),
                    F.least("last_day", "known.last_day", date_lit(newest)))  # the least of those that are not NULL
    unseen = part(now.join(touched, "opportunity_id"),
                  F.when(F.col("run_date").isNull(), F.col("first_day")).otherwise(F.greatest("first_day", added)), F.col("last_day"))
    kept = current.where(~anew).select("opportunity_id", "state.*")
    carried = part(kept, F.greatest("first_day", added), F.lit(None).cast("date"))
    rows = states_on_dates(restated.unionByName(unseen).unionByName(carried), dates)
    return log.append(rows.select("*", stamp), run, attempt)


def refreshed_deal_snapshots(spark: SparkSession, data_dir: str, run_dates: list[DateLike] | None = None,
                             start: DateLike = SNAPSHOT_START) -> DataFrame:
    """The table after runs at ``run_dates`` (rising; monthly by default): one row per stored version."""
    log = VersionedLog(spark, fresh_folder(spark, "deal-snapshots"))
    for run in run_dates or [to_date(r) for r in default_run_times()]:
        refresh_deal_snapshots(spark, data_dir, log, run, start)
    return log.read(STATE_SCHEMA)
