"""Refresh jobs: keep the site, period and rolling metric tables current.

Each refresh is one run at a run time ``R`` and depends on ``R`` alone: it sees
the fact rows synced by ``R`` and what runs up to ``R`` have stored.

* :func:`refresh_site_metrics` appends unseen (month, site) rows plus every
  row of R's month to the site metrics log. It counts facts only from the first
  month it must write; sites new to the log are counted from the start;
* :func:`restate_site_metrics` keeps a log of its own, in which late rows also
  restate closed months;
* :func:`refresh_period_metrics` reads the newest site-log version per key,
  computes the CRM-account period metrics, drops months after R's month and
  appends likewise to the period log;
* :func:`refresh_rolling_metrics` reads the newest period-log version of each
  closed month, computes rolling 12-month totals and upserts them.

A run that is stored is not done again, so :func:`refresh_all` can simply be
rerun after a stop and resumes where it left off. The ``replay_*`` and report
functions below run these jobs over a series of run times into fresh folders
under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.expressions import DateLike, add_months, date_lit, month_of, to_datetime, ts_lit
from tallyframe.operators import activity as act
from tallyframe.operators import periods as per
from tallyframe.operators.relational import key_filter, possibly_in, stage_result
from tallyframe.sources.sinks import (
    VersionedLog,
    VersionedTable,
    current_and_unseen,
    fresh_folder,
    run_stamp,
)
from tallyframe.sources.tables import SortedFacts, Sources

SITE_KEYS = ["month_start", "site_id"]
ACCOUNT_KEYS = ["crm_account_id", "month_start"]

SITE_LOG = "site_metrics_log"
PERIOD_LOG = "period_metrics_log"
ROLLING_TABLE = "rolling_metrics"

# Runs that restate still older months read the whole fact tables.
LATE_MONTHS = 18


def default_run_times() -> list[dt.datetime]:
    """The 15th of each month at 12:00 from 2025-01 through 2026-12, then 2026-12-15 once more."""
    runs = [dt.datetime(2025 + i // 12, i % 12 + 1, 15, 12) for i in range(24)]
    return runs + [dt.datetime(2026, 12, 15, 12)]


def run_stamp_for(run_ts: DateLike) -> str:
    """The folder stamp a run time is stored under."""
    return run_stamp(run_ts)


def _with_updated_at(df: DataFrame, run_ts: DateLike) -> DataFrame:
    return df.withColumn("updated_at", ts_lit(run_ts))


def _schema_of(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])


class Targets:
    """The three stored tables of one deployment, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.site_log = VersionedLog(spark, f"{self.root}/{SITE_LOG}")
        self.period_log = VersionedLog(spark, f"{self.root}/{PERIOD_LOG}")
        self.rolling = VersionedTable(spark, f"{self.root}/{ROLLING_TABLE}")


# ------------------------------------------------------------- the three jobs

def site_metrics_rows(src: Sources, run_ts: DateLike, start: DateLike = act.METRICS_START,
                      sites: DataFrame | None = None) -> DataFrame:
    """Site metrics as a run at ``run_ts`` computes them, stamped with ``updated_at``."""
    return _with_updated_at(act.site_monthly_metrics(src.as_of(run_ts), run_ts, start, sites), run_ts)


def refresh_site_metrics(spark: SparkSession, data_dir: str, targets: Targets, run_ts: DateLike,
                         src: Sources | None = None) -> int:
    """Append this run's site metrics to the site log; returns the rows written.

    Every site in the log has all months up to the newest, so only later months
    and R's month are missing for it. ``src`` gives the tables of ``data_dir`` in a layout of its own.
    """
    if targets.site_log.has_run(run_ts):
        return 0
    src = src or Sources(spark, data_dir)
    existing = targets.site_log.read(site_log_schema(spark, data_dir), before=run_ts)
    newest = existing.agg(F.max("month_start")).first()[0]
    if newest is None:
        return targets.site_log.append(site_metrics_rows(src, run_ts), run_ts)
    current = month_of(run_ts)
    known = existing.select("site_id").distinct()
    later = (F.col("month_start") == F.lit(current)) | (F.col("month_start") > F.lit(newest))
    rows = (site_metrics_rows(src, run_ts, start=min(current, add_months(newest, 1))).where(later)
            .join(known, "site_id", "left_semi"))
    added = src.sites.join(known, "site_id", "left_anti")
    if added.limit(1).count():
        rows = rows.unionByName(site_metrics_rows(src, run_ts, sites=added))
    return targets.site_log.append(rows, run_ts)


def restate_site_metrics(spark: SparkSession, data_dir: str, log: VersionedLog, run_ts: DateLike,
                         src: Sources | None = None) -> int:
    """Append a new version of just the site-months that rows synced since the last run changed; returns the rows written.

    Closed months are restated too, so late rows are never lost; months and sites that the log lacks are added. Only
    these site-months are counted anew, from facts of their months. A stored run is not done again, and a run that was
    stopped is redone as if it had never begun, since it depends on earlier committed runs alone. ``src`` gives the
    tables of ``data_dir`` in a layout of its own.
    """
    if log.has_run(run_ts):
        return 0
    src, last = (src or Sources(spark, data_dir)).as_of(run_ts), log.last_run_before(run_ts)
    if last is None:
        return log.append(site_metrics_rows(src, run_ts), run_ts)
    existing = log.read(site_log_schema(spark, data_dir), before=run_ts)
    unseen = act.period_grid(src.sites.select("site_id"), run_ts).join(existing.select(*SITE_KEYS), SITE_KEYS, "left_anti")
    changed = act.changed_site_months(src, last).where(
        F.col("month_start").between(date_lit(act.METRICS_START), date_lit(add_months(month_of(run_ts), 1))))
    wanted = stage_result(unseen.select(*SITE_KEYS).union(changed.select(*SITE_KEYS)).distinct(), "site-months")
    first, newest = wanted.agg(F.min("month_start"), F.max("month_start")).first()
    if first is None:
        return log.append(existing.limit(0), run_ts)

    # The filter keeps stored versions of all other site-months from being moved.
    touched = key_filter(wanted, *SITE_KEYS)
    stored = per.latest_version(possibly_in(existing, touched, *SITE_KEYS), SITE_KEYS).select(
        *SITE_KEYS, F.struct(*act.MEASURES).alias("stored"))
    counts = act.site_month_counts(src, first, add_months(newest, 1))
    sites = act.flatten_site_hierarchy(src.sites, src.accounts)
    rows = act.densify(wanted.join(sites, "site_id").join(stored, SITE_KEYS, "left"), counts, SITE_KEYS, act.MEASURES)
    differs = F.col("stored").isNull() | (F.col("stored") != F.struct(*act.MEASURES))
    return log.append(_with_updated_at(rows.where(differs).select(*act.SITE_METRICS_COLUMNS), run_ts), run_ts)


@cache
def site_log_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    """Columns of the site metrics log (all nullable)."""
    return _schema_of(site_metrics_rows(Sources(spark, data_dir), "2020-01-01"))


def period_metrics_from_site_log(site_log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Account period metrics over the newest site-log version of each (site, month)."""
    by_site = site_log.repartition("site_id")  # serves the versions, the lags and the join with accounts
    latest = per.latest_version(by_site, ["site_id", "month_start"]).drop("updated_at")
    return per.account_period_metrics(latest, pairs)


def refresh_period_metrics(spark: SparkSession, data_dir: str, targets: Targets, run_ts: DateLike) -> int:
    """Append this run's account period metrics (through R's month) to the period log; returns the rows written.

    Every account in the log has all months up to the newest, so only later months and R's month are missing for it.
    They need the site log's rows of those months and of the twelve before; accounts new to the log need all.
    """
    if targets.period_log.has_run(run_ts):
        return 0
    src, current = Sources(spark, data_dir), month_of(run_ts)
    site_log = per.months_before(targets.site_log.read(site_log_schema(spark, data_dir), through=run_ts), run_ts, include_current=True)
    pairs = per.site_account_pairs(src.sites, src.site_account_map)
    existing = targets.period_log.read(period_log_schema(spark, data_dir), before=run_ts)
    newest = existing.agg(F.max("month_start")).first()[0]
    if newest is None:
        return targets.period_log.append(_with_updated_at(period_metrics_from_site_log(site_log, pairs), run_ts), run_ts)
    known = existing.select(F.col("crm_account_id").alias("known_account")).distinct()
    same = F.col("crm_account_id").eqNullSafe(F.col("known_account"))
    first = min(current, add_months(newest, 1))
    needed = site_log.where(F.col("month_start") >= date_lit(add_months(first, -12)))
    rows = period_metrics_from_site_log(needed, pairs.join(known, same, "left_semi")).where(F.col("month_start") >= date_lit(first))
    added = pairs.join(known, same, "left_anti")
    if added.limit(1).count():
        rows = rows.unionByName(period_metrics_from_site_log(site_log, added))
    return targets.period_log.append(_with_updated_at(rows, run_ts), run_ts)


@cache
def period_log_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    """Columns of the period metrics log (all nullable)."""
    src = Sources(spark, data_dir)
    empty_site = spark.createDataFrame([], site_log_schema(spark, data_dir))
    pairs = per.site_account_pairs(src.sites, src.site_account_map)
    return _schema_of(_with_updated_at(period_metrics_from_site_log(empty_site, pairs), "2020-01-01"))


def rolling_from_period_log(period_log: DataFrame, run_ts: DateLike, lag: int = 11) -> DataFrame:
    """Rolling metrics over the newest period-log version of each closed month."""
    closed = per.months_before(period_log, run_ts).repartition("crm_account_id")  # serves the versions and the totals
    latest = per.latest_version(closed, ACCOUNT_KEYS).drop("updated_at")
    return per.account_rolling_metrics(latest, lag=lag)


def merge_rolling(table: VersionedTable, source: DataFrame, run_ts: DateLike) -> None:
    """Upsert ``source`` into the rolling table."""
    table.merge(source, ACCOUNT_KEYS, run_ts)


def refresh_rolling_metrics(spark: SparkSession, data_dir: str, targets: Targets, run_ts: DateLike,
                            lag: int = 11) -> int:
    """Upsert this run's rolling metrics by (crm_account_id, month_start); returns source rows.

    A stored run is not repeated. Runs must come in order of time: one that is
    older than the newest version would put old totals over new ones.
    """
    period_log = targets.period_log.read(period_log_schema(spark, data_dir), through=run_ts)
    source = _with_updated_at(rolling_from_period_log(period_log, run_ts, lag), run_ts)
    if not targets.rolling.has_run(run_ts):
        if targets.rolling.version() != targets.rolling.version(run_ts):
            raise ValueError(f"the rolling table already holds a run after {run_ts}")
        merge_rolling(targets.rolling, source, run_ts)
    # Each source row replaced or added one row, which carries this run's time.
    return targets.rolling.read(_schema_of(source), through=run_ts).where(F.col("updated_at") == ts_lit(run_ts)).count()


def refresh_all(spark: SparkSession, data_dir: str, targets: Targets, run_ts: DateLike) -> list[tuple]:
    """Run the three refreshes in order with one run time; returns (target, written, stored) rows.

    Rows are those of the stored runs up to ``run_ts``, so a run resumed after a
    stop reports the same as one that was never stopped.
    """
    refresh_site_metrics(spark, data_dir, targets, run_ts)
    refresh_period_metrics(spark, data_dir, targets, run_ts)
    rolling = refresh_rolling_metrics(spark, data_dir, targets, run_ts)
    return [
        (SITE_LOG, targets.site_log.rows_of(run_ts), targets.site_log.count(run_ts)),
        (PERIOD_LOG, targets.period_log.rows_of(run_ts), targets.period_log.count(run_ts)),
        (ROLLING_TABLE, rolling, targets.rolling.count(run_ts)),
    ]


# ----------------------------------------------------------------- replays

def _facts_for_runs(src: Sources, run_times: list[DateLike]) -> Sources:
    """The tables for site refreshes at ``run_times``: all but the first count only facts of the newest months."""
    runs = sorted({to_datetime(r) for r in run_times})
    if len(runs) < 3:
        return src
    since = min(month_of(runs[1]), add_months(month_of(runs[0]), 2))
    return SortedFacts.store(src, {"created_at": since}, fresh_folder(src.spark, "facts"))


def replay(spark: SparkSession, data_dir: str, run_times: list[DateLike] | None = None,
           steps: str = "site", root: str | None = None) -> tuple[Targets, list[tuple]]:
    """Run the refreshes over ``run_times`` into fresh (or given) targets.

    ``steps`` is ``"site"``, ``"period"`` (site then period) or ``"all"``.
    Returns the targets and one (run_ts, target, rows_written, rows_stored)
    row per run and refreshed target. Log rows are read from the committed
    runs, so a replay that resumes after a stop reports what one clean replay
    would; a run time repeated in the sequence writes 0 rows to the logs.
    """
    targets = Targets(spark, root or fresh_folder(spark, "refresh"))
    run_times = run_times or default_run_times()
    src = _facts_for_runs(Sources(spark, data_dir), [r for r in run_times if not targets.site_log.has_run(r)])
    report, seen = [], set()
    for r in run_times:
        ts = to_datetime(r)
        first = ts not in seen
        seen.add(ts)
        refresh_site_metrics(spark, data_dir, targets, ts, src)
        report.append((ts, SITE_LOG, targets.site_log.rows_of(ts) if first else 0, targets.site_log.count(ts)))
        if steps in ("period", "all"):
            refresh_period_metrics(spark, data_dir, targets, ts)
            report.append((ts, PERIOD_LOG, targets.period_log.rows_of(ts) if first else 0,
                           targets.period_log.count(ts)))
        if steps == "all":
            written = refresh_rolling_metrics(spark, data_dir, targets, ts)
            report.append((ts, ROLLING_TABLE, written, targets.rolling.count(ts)))
    return targets, report


REFRESH_REPORT_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("target", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_stored", T.LongType()),
])

def replayed_site_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site metrics log after replaying the default run times: one row per stored version."""
    targets, _ = replay(spark, data_dir, steps="site")
    return targets.site_log.read(site_log_schema(spark, data_dir))


def restated_site_log(spark: SparkSession, data_dir: str, run_times: list[DateLike] | None = None) -> DataFrame:
    """The log that :func:`restate_site_metrics` leaves after the given runs: one row per stored version."""
    log = VersionedLog(spark, fresh_folder(spark, "restated"))
    run_times, src = run_times or default_run_times(), Sources(spark, data_dir)
    runs = sorted({to_datetime(r) for r in run_times})
    if len(runs) > 2:  # later runs need the rows synced since the first, and facts of the months that these touch
        since = {"synced_at": runs[0], "created_at": add_months(month_of(runs[1]), -LATE_MONTHS)}
        src = SortedFacts.store(src, since, fresh_folder(spark, "facts"))
    for run_ts in run_times:
        restate_site_metrics(spark, data_dir, log, run_ts, src)
    return log.read(site_log_schema(spark, data_dir))


def stored_months(run_times: list[DateLike]) -> list[tuple[dt.date, dt.datetime]]:
    """The (month, run time) pairs that refreshes at these times store: each run its own month and months still missing."""
    pairs, missing = [], month_of(act.METRICS_START)
    for run in sorted({to_datetime(r) for r in run_times}):
        months = {month_of(run)} if month_of(run) >= month_of(act.METRICS_START) else set()
        while missing <= add_months(month_of(run), 1):
            months.add(missing)
            missing = add_months(missing, 1)
        pairs += [(m, run) for m in sorted(months)]
    return pairs


def site_log_in_one_pass(spark: SparkSession, data_dir: str, run_times: list[DateLike] | None = None) -> DataFrame:
    """The site metrics log that refreshes at ``run_times`` leave, worked out without running them.

    Every fact meets the few runs that store its month and had seen it, so each
    table is read once however many runs there are. Use it to audit a log.
    """
    src = Sources(spark, data_dir)
    pairs = stored_months(run_times or default_run_times())
    runs = F.broadcast(spark.createDataFrame(pairs, "month_start date, updated_at timestamp_ntz"))
    produced = (src.productions.where("pallet_id is not null").groupBy("pallet_id")
                .agg(F.min("synced_at").alias("produced_seen")))
    month = F.trunc(F.col("created_at").cast("date"), "MM").alias("month_start")
    facts = src.pallets.join(produced, "pallet_id").select(
        "site_id", month, F.greatest("synced_at", "produced_seen").alias("seen"), F.lit(1).alias(act.MEASURES[0]))
    for m in act.row_measures():
        rows = src.table(m.table).where(m.where)
        rows = rows.where(F.col(m.counted).isNotNull()) if m.counted else rows
        facts = facts.unionByName(rows.select("site_id", month, F.col("synced_at").alias("seen"), F.lit(1).alias(m.name)),
                                  allowMissingColumns=True)
    keys = ["site_id", "month_start", "updated_at"]
    counts = (facts.join(runs, "month_start").where("seen <= updated_at").groupBy(*keys)
              .agg(*[F.sum(m).alias(m) for m in act.MEASURES]))
    versions = F.array(*[F.struct(F.lit(m).alias("month_start"), ts_lit(r).alias("updated_at")) for m, r in pairs])
    grid = act.flatten_site_hierarchy(src.sites, src.accounts).select("*", F.inline(versions))
    return act.densify(grid, counts, keys, act.MEASURES).select(*act.SITE_METRICS_COLUMNS, "updated_at")


def replayed_period_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period metrics log after replaying the default run times."""
    targets, _ = replay(spark, data_dir, steps="period")
    return targets.period_log.read(period_log_schema(spark, data_dir))


def replayed_rolling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling metrics table after replaying the default run times."""
    targets, _ = replay(spark, data_dir, steps="all")
    schema = _schema_of(_with_updated_at(
        per.account_rolling_metrics(spark.createDataFrame([], period_log_schema(spark, data_dir))), "2020-01-01"))
    return targets.rolling.read(schema)


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all three refreshes and report rows written and stored per run and target."""
    _, report = replay(spark, data_dir, steps="all")
    return spark.createDataFrame(report, REFRESH_REPORT_SCHEMA)


def latest_site_metrics_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current view of the replayed site log: the newest version of each site and month."""
    return per.latest_version(replayed_site_log(spark, data_dir), ["month_start", "site_id"])


def latest_period_metrics_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current view of the replayed period log: the newest version of each account and month."""
    return per.latest_version(replayed_period_log(spark, data_dir), ACCOUNT_KEYS)


def closed_month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-month counts the refresh froze that differ from a fresh count at the last run.

    Late-arriving rows of closed months are never counted by the refresh; this
    lists each (site, month, measure) where the stored newest version and a
    fresh computation at the last run time disagree.
    """
    runs = default_run_times()
    last = runs[-1]
    stored = per.latest_version(replayed_site_log(spark, data_dir), ["site_id", "month_start"])
    stored = per.months_before(stored, last)
    fresh = per.months_before(act.site_monthly_metrics(Sources(spark, data_dir, last), last), last)

    def long(df: DataFrame, value: str) -> DataFrame:
        pairs = ", ".join(f"'{m}', {m}" for m in act.MEASURES)
        return df.selectExpr("site_id", "month_start", f"stack({len(act.MEASURES)}, {pairs}) AS (measure, {value})")

    joined = long(stored, "stored_value").join(long(fresh, "fresh_value"), ["site_id", "month_start", "measure"])
    return joined.where(F.col("stored_value") != F.col("fresh_value")).select(
        "site_id", "month_start", "measure", "stored_value", "fresh_value",
        (F.col("fresh_value") - F.col("stored_value")).alias("difference"))


# ------------------------------------------------- one-step sink illustrations

RUN_A = "2026-10-15 12:00:00"
RUN_B = "2026-12-15 12:00:00"


def append_new_or_open(spark: SparkSession, data_dir: str, run_a: DateLike = RUN_A,
                       run_b: DateLike = RUN_B) -> DataFrame:
    """Rows the site refresh at ``run_b`` appends to a log holding the run at ``run_a``.

    Such a log has every site in every month of that run, whatever was counted.
    """
    src = Sources(spark, data_dir)
    existing = act.site_month_grid(src.sites, spark, run_a)
    return current_and_unseen(site_metrics_rows(src, run_b), existing, SITE_KEYS, "month_start", month_of(run_b))


def _period_rows(src: Sources, run_ts: DateLike) -> DataFrame:
    metrics = per.account_period_metrics(act.site_monthly_metrics(src.as_of(run_ts), run_ts),
                                         per.site_account_pairs(src.sites, src.site_account_map))
    return _with_updated_at(per.months_before(metrics, run_ts, include_current=True), run_ts)


def append_through_current(spark: SparkSession, data_dir: str, run_a: DateLike = RUN_A,
                           run_b: DateLike = RUN_B) -> DataFrame:
    """Rows the period refresh at ``run_b`` appends to a log holding the run at ``run_a``."""
    src = Sources(spark, data_dir)
    accounts = per.site_account_pairs(src.sites, src.site_account_map).select("crm_account_id").distinct()
    existing = per.months_before(act.period_grid(accounts, run_a), run_a, include_current=True)
    return current_and_unseen(_period_rows(src, run_b), existing, ACCOUNT_KEYS, "month_start", month_of(run_b))


def _rolling_rows(src: Sources, run_ts: DateLike) -> DataFrame:
    metrics = per.account_period_metrics(act.site_monthly_metrics(src.as_of(run_ts), run_ts),
                                         per.site_account_pairs(src.sites, src.site_account_map))
    return _with_updated_at(per.account_rolling_metrics(per.months_before(metrics, run_ts)), run_ts)


def upsert_rolling_metrics(spark: SparkSession, data_dir: str, run_a: DateLike = RUN_A,
                           run_b: DateLike = RUN_B) -> DataFrame:
    """Merge the rolling metrics of ``run_b`` into a table holding those of ``run_a``.

    The merged table is written as the next version of the target and read back.
    """
    src = Sources(spark, data_dir)
    table = VersionedTable(spark, fresh_folder(spark, "rolling"))
    target = _rolling_rows(src, run_a)
    table.write(target, run_a)
    merge_rolling(table, _rolling_rows(src, run_b), run_b)
    return table.read(_schema_of(target))
