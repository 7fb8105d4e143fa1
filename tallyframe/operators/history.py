"""Field-change log operators: ties, seeds, cleaned log, intervals and as-of states.

The log holds one row per change of one field, old and new values as text.
Picks such as "first change" or "last change of the day" are aggregates
(``min_by`` / ``max_by`` over a ``(createddate, id)`` struct) rather than
``row_number`` windows: aggregates combine map-side, so a deal edited by an
integration millions of times reaches the shuffle as one row per map task.
Windows are only used after the log has been reduced to at most one row per
deal, field and day, so a window partition is bounded by the calendar.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyframe.functions.calendars import SnapshotDates
from tallyframe.functions.expressions import DateLike, date_lit, parse_date_text, parse_money_text, to_date, ts_lit
from tallyframe.operators.relational import stage_result

KEYS = ["opportunity_id", "field"]
LOG_COLUMNS = ["id", "opportunity_id", "field", "createddate", "old_value", "new_value"]


@dataclass(frozen=True)
class TrackedField:
    """A deal field followed through the log: output name, log name, current column, type."""

    name: str
    log_field: str
    current: str
    kind: str  # "text", "date" or "money"

    def typed(self, text: Column) -> Column:
        if self.kind == "date":
            return parse_date_text(text)
        if self.kind == "money":
            return parse_money_text(text)
        return text


# The six fields the pipeline reports, with their log names and current-value columns.
TRACKED_FIELDS = (
    TrackedField("stage", "StageName", "stage", "text"),
    TrackedField("owner", "Owner", "owner_name", "text"),
    TrackedField("close_date", "CloseDate", "close_date", "date"),
    TrackedField("amount", "Amount", "amount", "money"),
    TrackedField("forecast_acv", "ForecastACV__c", "forecast_acv", "money"),
    TrackedField("forecast_total_acv_backup", "Forecast_Total_ACV_Backup__c", "forecast_total_acv_backup", "money"),
)

def _order() -> Column:
    """Change order: createddate, then id."""
    return F.struct("createddate", "id")


def _day(col: str = "createddate") -> Column:
    return F.col(col).cast("date")


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


# ------------------------------------------------------- ordered neighbours

def order_neighbors(df: DataFrame, group: list[str], ts: str, tiebreak: list[str]) -> DataFrame:
    """Add ``_prev_ts``/``_next_ts``: the ``ts`` of the row before/after each row when the
    rows of a group are ordered by ``(ts, *tiebreak)``, and ``_day_rank``: the dense
    rank of ``ts`` within its group and calendar day, newest first.

    Equal to ``lag``/``lead``/``dense_rank`` windows, but no window ever holds a
    whole group, so a group holding a third of all rows does not land in one
    task. Rows are reduced to one per distinct timestamp (map-side aggregate);
    neighbouring timestamps are found within each day (at most one row per
    distinct timestamp of the day) and across days (one row per day with
    changes); rows then take their timestamp's neighbours if they are the
    first/last of it in tie-break order, else their own timestamp. Identical
    rows are counted and expanded again, so each copy gets its own neighbours.
    """
    order = F.struct(*tiebreak)
    day = F.col(ts).cast("date")
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    stamps = copies.groupBy(*group, ts).agg(F.min(order).alias("_first_tb"), F.max(order).alias("_last_tb"))
    in_day = Window.partitionBy(*group, day).orderBy(ts)
    stamps = stamps.select(
        "*",
        day.alias("_day"),
        F.lag(ts).over(in_day).alias("_prev_in_day"),
        F.lead(ts).over(in_day).alias("_next_in_day"),
        F.row_number().over(Window.partitionBy(*group, day).orderBy(F.col(ts).desc())).alias("_day_rank"),
    )
    days = stamps.groupBy(*group, "_day").agg(F.min(ts).alias("_day_first"), F.max(ts).alias("_day_last"))
    across = Window.partitionBy(*group).orderBy("_day")
    days = days.select(
        *group, "_day",
        F.lag("_day_last").over(across).alias("_prev_day_last"),
        F.lead("_day_first").over(across).alias("_next_day_first"),
    )
    stamps = stamps.join(days, [*group, "_day"]).select(
        *group, ts, "_first_tb", "_last_tb", "_day_rank",
        F.coalesce("_prev_in_day", "_prev_day_last").alias("_prev_distinct"),
        F.coalesce("_next_in_day", "_next_day_first").alias("_next_distinct"),
    )
    joined = copies.join(stamps, [*group, ts]).withColumn(
        "_k", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    first_copy = (order == F.col("_first_tb")) & (F.col("_k") == 1)
    last_copy = (order == F.col("_last_tb")) & (F.col("_k") == F.col("_copies"))
    return joined.select(
        *df.columns,
        F.when(first_copy, F.col("_prev_distinct")).otherwise(F.col(ts)).alias("_prev_ts"),
        F.when(last_copy, F.col("_next_distinct")).otherwise(F.col(ts)).alias("_next_ts"),
        F.col("_day_rank").cast("int").alias("_day_rank"),
    )


def next_in_order(df: DataFrame, group: list[str], ts: str, tiebreak: list[str]) -> DataFrame:
    """Add ``_next_ts``: the ``ts`` of the following row when each group is ordered by
    ``(ts, *tiebreak)`` (rows unique in that order).

    Windows run over the rows of one day, and over the days of a group, so a
    group shared by any number of rows never sorts them all in one task.
    """
    dated = df.withColumn("_day", F.to_date(ts))
    within = F.lead(ts).over(Window.partitionBy(*group, "_day").orderBy(ts, *tiebreak))
    days = dated.groupBy(*group, "_day").agg(F.min(ts).alias("_first"))
    next_day = F.lead("_first").over(Window.partitionBy(*group).orderBy("_day"))
    days = days.select(*group, "_day", next_day.alias("_next_first"))
    return dated.withColumn("_within", within).join(days, [*group, "_day"], "left").select(
        *df.columns, F.coalesce("_within", "_next_first").alias("_next_ts"))


# ----------------------------------------------------------------- basics

def change_neighbors(history: DataFrame) -> DataFrame:
    """Each change with the previous and next change time of its deal and field
    (rows ordered by createddate, id, then values), and the dense rank of its
    timestamp within the day (1 = latest)."""
    rows = order_neighbors(history.select(*LOG_COLUMNS), KEYS, "createddate", ["id", "old_value", "new_value"])
    return rows.select(
        "id", "opportunity_id", "field", "createddate",
        F.col("_next_ts").alias("next_createddate"),
        F.col("_prev_ts").alias("prev_createddate"),
        F.col("_day_rank").alias("day_rank"),
    )


def first_change(history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The first change per key: least ``createddate``, then least ``id``."""
    keys = keys or KEYS
    rest = [c for c in history.columns if c not in keys]
    picked = history.groupBy(*keys).agg(F.min_by(F.struct(*rest), _order()).alias("_row"))
    return picked.select(*keys, "_row.*")


def last_change_per_day(history: DataFrame) -> DataFrame:
    """The last change per deal, field and calendar day: greatest ``createddate``, then ``id``."""
    rest = [c for c in history.columns if c not in KEYS]
    picked = history.groupBy(*KEYS, _day().alias("change_date")).agg(
        F.max_by(F.struct(*rest), _order()).alias("_row"))
    return picked.select(*KEYS, "change_date", "_row.*")


# ------------------------------------------------------------------- ties

def tied_change_keys(history: DataFrame, exempt: tuple[str, ...] = ("Owner",)) -> DataFrame:
    """(opportunity_id, field, createddate) shared by two or more rows at the day's latest time.

    Rows are counted per timestamp before the day's latest is sought, so the
    window holds one row per distinct timestamp of a day.
    """
    logged = history.where(~F.col("field").isin(list(exempt))) if exempt else history
    stamps = logged.groupBy(*KEYS, "createddate").agg(F.count(F.lit(1)).alias("_n"))
    return stamps.withColumn("_last", _day_last()).where(
        (F.col("_n") > 1) & (F.col("createddate") == F.col("_last"))).drop("_n", "_last")


def _day_last() -> Column:
    """The latest change time of a deal and field on the row's day."""
    return F.max("createddate").over(Window.partitionBy(*KEYS, _day()))


def find_tied_changes(history: DataFrame, exempt: tuple[str, ...] = ("Owner",)) -> DataFrame:
    """Bulk-edit rows: changes sharing the day's latest timestamp of their deal and field."""
    return history.join(tied_change_keys(history, exempt), [*KEYS, "createddate"], "left_semi")


def untied_changes(history: DataFrame, exempt: tuple[str, ...] = ("Owner",)) -> DataFrame:
    """All other rows of the log."""
    return history.join(tied_change_keys(history, exempt), [*KEYS, "createddate"], "left_anti")


def resolve_tied_changes(tied: DataFrame, reach: int = 2, id_prefix: int = 12) -> DataFrame:
    """One winner per bulk edit: the end of its change chain.

    Within a group ordered by id, a row scores 2 when its new value is the old
    value of a row up to ``reach`` positions away (NULL matches nothing), else 1.
    The winner has the lowest score, then the greatest id.

    A bulk edit of any size is spread over several tasks: neighbours are sought among ids that share
    their first ``id_prefix`` characters, and then among the outermost rows of each such run, which alone have
    neighbours beyond it.
    """
    group, order = [*KEYS, "createddate"], ["id", "old_value", "new_value"]
    run = Window.partitionBy(*group, "_run").orderBy(*order)
    outermost = (F.row_number().over(run) <= reach) | (F.lead("id", reach).over(run).isNull())
    across = Window.partitionBy(*group, F.when(~F.col("_outermost"), F.col("_run"))).orderBy(*order)

    def follows(window: WindowSpec, beyond: bool) -> Column:
        """Whether a row near this one, in its run or ``beyond`` it, starts from the value that this one set."""
        found = F.lit(False)
        for k in range(1, reach + 1):
            for near in (F.lead, F.lag):
                same = F.col("new_value") == near("old_value", k).over(window)
                found = found | F.coalesce(same & (near("_run", k).over(window) != F.col("_run")) if beyond else same, F.lit(False))
        return found

    rows = tied.withColumn("_run", F.substring("id", 1, id_prefix)).select(
        *group, *order, "_run", outermost.alias("_outermost"), follows(run, False).alias("_within"))
    scored = rows.select(*group, *order, (F.col("_within") | follows(across, True)).alias("_chained"))
    last = F.max_by(F.struct("old_value", "new_value"), F.struct(~F.col("_chained"), *order))
    return scored.groupBy(*group).agg(last.alias("_row")).select(*group, "_row.old_value", "_row.new_value")


# ------------------------------------------------------------ clean log

def seed_initial_values(history: DataFrame, opportunity: DataFrame) -> DataFrame:
    """The value before each field's first untied change, dated at the deal's creation."""
    first = first_change(untied_changes(history).select(*LOG_COLUMNS))
    opp = opportunity.select("opportunity_id", F.col("created_date").alias("seed_date"))
    return first.join(opp, "opportunity_id", "inner").select(
        "opportunity_id", "field", "seed_date", F.col("old_value").alias("value"))


CLEAN_COLUMNS = ["opportunity_id", "field", "createddate", "new_value", "old_value"]


def tagged_change_log(history: DataFrame, opportunity: DataFrame) -> DataFrame:
    """The cleaned log with ``kind``: 0 for seeds, 1 for daily changes, 2 for tie winners.

    A row produced by several parts is kept once, with its smallest kind, so
    a seed sorts before a change stamped at the same instant. Seeds and daily
    changes come from one aggregate per timestamp; only bulk edits are read row by row.
    """
    logged = history.select(*LOG_COLUMNS)
    change = F.struct("new_value", "old_value")
    stamps = logged.groupBy(*KEYS, "createddate").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(change, F.struct("id")).alias("_first"),
        F.max_by(change, F.struct("id")).alias("_last"))
    day_last = F.max("createddate").over(Window.partitionBy(*KEYS, "_day"))
    tied = ((F.col("_n") > 1) & (F.col("field") != "Owner") & F.col("opportunity_id").isNotNull()
            & (F.col("createddate") == day_last))
    untied = stamps.withColumn("_day", _day()).withColumn("_tied", F.coalesce(tied, F.lit(False))).where(~F.col("_tied"))
    # One row per deal, field and day is left; moved by deal, it stays in place for the window and the join.
    days = untied.groupBy(*KEYS, "_day").agg(
        F.min_by("_first", F.struct("createddate")).alias("_first"),
        F.max_by("_last", F.struct("createddate")).alias("_last")).repartition("opportunity_id")
    place = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.col("_day").asc_nulls_first()))
    deals = opportunity.select("opportunity_id", "created_date", F.lit(True).alias("_known"))
    days = days.withColumn("_place", place).join(deals, "opportunity_id", "left")

    def entry(day: str, new_value: Column, old_value: Column, kind: int) -> Column:
        return F.struct(_midnight(F.col(day)).alias("createddate"), new_value.alias("new_value"),
                        old_value.alias("old_value"), F.lit(kind).alias("kind"))

    daily = entry("_day", F.col("_last.new_value"), F.col("_last.old_value"), 1)
    seed = entry("created_date", F.col("_first.old_value"), F.lit(None).cast("string"), 0)
    entries = F.when((F.col("_place") == 1) & F.col("_known"), F.array(seed, daily)).otherwise(F.array(daily))
    changes = days.select(*KEYS, F.explode(entries).alias("_entry")).select(*KEYS, "_entry.*")
    winners = resolve_tied_changes(find_tied_changes(logged)).withColumn("kind", F.lit(2))
    return changes.unionByName(winners).groupBy(*CLEAN_COLUMNS).agg(F.min("kind").alias("kind"))


def clean_change_log(history: DataFrame, opportunity: DataFrame) -> DataFrame:
    """Seeds, each day's last untied change (at midnight) and tie winners, without repeats."""
    return tagged_change_log(history, opportunity).select(*CLEAN_COLUMNS)


def missing_history_flags(history: DataFrame, opportunity: DataFrame) -> DataFrame:
    """Per deal, ``no_<field>`` is true when the log has no row of that field at all."""
    logged = history.where(F.col("field").isin([f.log_field for f in TRACKED_FIELDS]))
    has = logged.groupBy("opportunity_id").agg(
        *[F.max(F.col("field") == f.log_field).alias(f"_has_{f.name}") for f in TRACKED_FIELDS])
    joined = opportunity.select("opportunity_id").join(has, "opportunity_id", "left")
    return joined.select(
        "opportunity_id",
        *[(~F.coalesce(F.col(f"_has_{f.name}"), F.lit(False))).alias(f"no_{f.name}") for f in TRACKED_FIELDS],
    )


# -------------------------------------------------------------- as-of states

def _explode_to_calendar(intervals: DataFrame, dates: SnapshotDates, lo: str, hi: str,
                         hi_inclusive: bool, date_col: str = "snapshot_date") -> DataFrame:
    """Range join of intervals to snapshot dates, planned as an equi-join.

    Each interval is clipped to the calendar's bounds (literals), exploded to
    the months it touches and joined to the broadcast calendar on month (the
    calendar has at most one row per day of its range); the exact bounds are
    then a filter. NULL ``hi`` means unbounded.
    """
    calendar = dates.frame(intervals.sparkSession)
    cal = calendar.select(F.col("snapshot_date").alias("_d"), F.trunc(F.col("snapshot_date"), "MM").alias("_m"))
    cal_lo, cal_hi = date_lit(dates.first), date_lit(dates.last)
    lo_d = F.col(lo).cast("date")
    clipped = intervals.select(
        "*",
        F.greatest(lo_d, cal_lo).alias("_lo_d"),
        F.least(F.coalesce(F.col(hi).cast("date"), cal_hi), cal_hi).alias("_hi_d"),
    ).where(F.col("_lo_d") <= F.col("_hi_d"))
    months = clipped.withColumn(
        "_m", F.explode(F.sequence(F.trunc("_lo_d", "MM"), F.trunc("_hi_d", "MM"), F.expr("INTERVAL 1 MONTH"))))
    joined = months.join(F.broadcast(cal), "_m")
    d_ts = F.col("_d").cast("timestamp_ntz")
    keep = d_ts >= F.col(lo).cast("timestamp_ntz")
    if hi_inclusive:
        keep = keep & (F.col(hi).isNull() | (d_ts <= F.col(hi).cast("timestamp_ntz")))
    else:
        keep = keep & (F.col(hi).isNull() | (d_ts < F.col(hi).cast("timestamp_ntz")))
    return joined.where(keep).withColumnRenamed("_d", date_col).drop("_m", "_lo_d", "_hi_d")


def field_spans(history: DataFrame, opportunity: DataFrame, fields: tuple[TrackedField, ...] = TRACKED_FIELDS) -> DataFrame:
    """The days ``first_day`` to ``last_day`` on which a deal's fields hold the same values.

    On day d a field holds the new value of its last change dated before d + 1
    day with a non-NULL new value (by createddate, then id); before any such
    change, the old value of its first change; with no history at all, the
    deal's current value. A deal's spans follow each other without gaps from its
    creation on; the last has no ``last_day``.

    Plan: one aggregate per (deal, field, day) and one per (deal, field); a
    per-deal timeline of change days carries the values forward.
    """
    logged = history.where(F.col("field").isin([f.log_field for f in fields])).select(*LOG_COLUMNS)

    daily = (
        logged.where(F.col("new_value").isNotNull())
        .groupBy("opportunity_id", _day().alias("day"), "field")
        .agg(F.max_by("new_value", _order()).alias("value"))
    )
    wide = daily.groupBy("opportunity_id", "day").agg(
        *[F.max(F.when(F.col("field") == f.log_field, F.col("value"))).alias(f"_v_{f.name}") for f in fields])

    first = logged.groupBy("opportunity_id", "field").agg(F.min_by("old_value", _order()).alias("first_old"))
    first_wide = first.groupBy("opportunity_id").agg(
        *[F.max(F.when(F.col("field") == f.log_field, F.col("first_old"))).alias(f"_first_{f.name}") for f in fields],
        *[F.max(F.col("field") == f.log_field).alias(f"_has_{f.name}") for f in fields])

    opp = opportunity.select("opportunity_id", "created_date", *[F.col(f.current).alias(f"_cur_{f.name}") for f in fields])
    info = opp.join(first_wide, "opportunity_id", "left")

    base = opp.select("opportunity_id", F.lit(None).cast("date").alias("day"),
                      *[F.lit(None).cast("string").alias(f"_v_{f.name}") for f in fields])
    timeline = base.unionByName(wide.join(opp.select("opportunity_id"), "opportunity_id", "left_semi"))
    w = Window.partitionBy("opportunity_id").orderBy(F.col("day").asc_nulls_first())
    carried = timeline.select(
        "opportunity_id", "day",
        F.lead("day").over(w).alias("_next"),
        *[F.last(f"_v_{f.name}", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
          .alias(f"_s_{f.name}") for f in fields],
    )

    def value(f: TrackedField) -> Column:
        text = f.typed(F.coalesce(F.col(f"_s_{f.name}"), F.col(f"_first_{f.name}")))
        return F.when(F.coalesce(F.col(f"_has_{f.name}"), F.lit(False)), text).otherwise(F.col(f"_cur_{f.name}")).alias(f.name)

    return carried.join(info, "opportunity_id").select(
        "opportunity_id", "created_date",
        F.greatest(F.coalesce("day", "created_date"), F.col("created_date")).alias("first_day"),
        F.date_sub(F.col("_next"), 1).alias("last_day"),
        *[value(f) for f in fields],
    ).where(F.col("last_day").isNull() | (F.col("first_day") <= F.col("last_day")))


def field_states_asof(history: DataFrame, opportunity: DataFrame, dates: SnapshotDates) -> DataFrame:
    """Point-in-time value of the six tracked fields on every calendar date, as :func:`field_spans` defines it.

    One row per date and deal created on or before it. Each span becomes its
    run of snapshot dates, so the output is produced without a final shuffle.
    """
    return states_on_dates(field_spans(history, opportunity), dates)


def states_on_dates(spans: DataFrame, dates: SnapshotDates) -> DataFrame:
    """The tracked fields on each calendar date from ``first_day`` to ``last_day`` of the spans (NULL: no end)."""
    dated = _explode_to_calendar(spans, dates, "first_day", "last_day", hi_inclusive=True)
    return dated.select("snapshot_date", "opportunity_id", *[f.name for f in TRACKED_FIELDS])


def stage_visits(history: DataFrame, opportunity: DataFrame, as_of: DateLike) -> DataFrame:
    """Each deal's visits to stages up to ``as_of``: the longest runs of days on which it has one stage.

    Returns ``opportunity_id, stage, first_day, last_day, last_stage``, the last being the deal's stage on ``as_of``
    (NULL if it has none). Days without a stage end a visit and are in none. Windows hold one deal's change days.
    """
    end = date_lit(as_of)
    stage = tuple(f for f in TRACKED_FIELDS if f.name == "stage")
    days = (field_spans(history, opportunity, stage).where(F.col("first_day") <= end)
            .withColumn("last_day", F.least(F.coalesce("last_day", end), end)))
    ordered = Window.partitionBy("opportunity_id").orderBy("first_day")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    moved = ~F.col("stage").eqNullSafe(F.lag("stage").over(ordered))
    runs = (days.withColumn("moved", F.coalesce(moved, F.lit(True)).cast("int"))
            .select("*", F.sum("moved").over(ordered).alias("visit"), F.last("stage").over(whole).alias("last_stage")))
    return (runs.where("stage IS NOT NULL").groupBy("opportunity_id", "visit")
            .agg(F.first("stage").alias("stage"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
                 F.first("last_stage").alias("last_stage")).drop("visit"))


# ------------------------------------------------------------------ snapshot job

def open_end_of(as_of: DateLike) -> Column:
    """Where the last value span ends: midnight after ``as_of``."""
    return ts_lit(to_date(as_of)) + F.expr("INTERVAL 1 DAY")


def validity_intervals(clean_log: DataFrame, opportunity: DataFrame, open_end: Column,
                       interval_key: str = "opportunity_name") -> DataFrame:
    """Each logged value's span: from its change until the next change of the same
    key and field, or ``open_end`` if that comes first. Spans that would start
    after ``open_end`` are left out. NULL values are dropped before the next change
    is found; deals without a usable change get one span from their creation.

    ``interval_key="opportunity_name"`` cuts spans at namesakes' changes (deals
    sharing a name share one timeline); ``"opportunity_id"`` keeps each deal's spans apart.
    Changes at the same instant are ordered seed first, then by deal id and
    value, so the result does not depend on row order. ``clean_log`` may carry
    the ``kind`` column of :func:`tagged_change_log`.
    """
    return _value_spans(clean_log, opportunity, open_end, interval_key).drop("still_open")


def _value_spans(clean_log: DataFrame, opportunity: DataFrame, open_end: Column, interval_key: str) -> DataFrame:
    """:func:`validity_intervals` with ``still_open``: whether the value has no change up to ``open_end``."""
    if "kind" not in clean_log.columns:
        clean_log = clean_log.withColumn("kind", F.lit(1))
    usable = clean_log.where(F.col("new_value").isNotNull()).select(
        "opportunity_id", "field", "createddate", "new_value", "old_value", "kind")
    # Deals without a usable change keep one row, whose field is NULL.
    changes = opportunity.select("opportunity_id", "opportunity_name", "created_date").join(usable, "opportunity_id", "left")
    tiebreak = [c for c in ("kind", "opportunity_id", "new_value", "old_value") if c != interval_key]
    if interval_key == "opportunity_id":  # a deal has a few rows a day at most
        ordered = Window.partitionBy("opportunity_id", "field").orderBy("createddate", *tiebreak)
        joined = changes.withColumn("_next_ts", F.lead("createddate").over(ordered))
    else:
        joined = next_in_order(changes, [interval_key, "field"], "createddate", tiebreak)
    still_open = F.col("_next_ts").isNull() | (F.col("_next_ts") > open_end)
    has_change = F.col("field").isNotNull()
    return joined.select(
        "opportunity_id", "opportunity_name", "field",
        F.col("new_value").alias("value"),
        F.when(has_change, F.col("createddate")).otherwise(_midnight(F.col("created_date"))).alias("valid_from"),
        F.when(still_open, open_end).otherwise(F.col("_next_ts")).alias("valid_to"),
        still_open.alias("still_open"),
    ).where(F.col("valid_from") <= open_end)


ATTRIBUTE_COLUMNS = (
    "function_type", "opportunity_id", "opportunity_name", "opportunity_currency", "opportunity_created_date",
    "opportunity_record_type", "opportunity_owner_name", "opportunity_owner_role", "opportunity_owner_active",
    "opportunity_deal_type", "revenue_type", "existing_acv",
)


def opportunity_attributes(opportunity: DataFrame) -> DataFrame:
    """Current deal attributes repeated on every snapshot row."""
    return opportunity.select(
        "opportunity_id", "opportunity_name", F.col("account_function_type").alias("function_type"),
        "opportunity_currency", F.col("created_date").alias("opportunity_created_date"),
        "opportunity_record_type", F.col("owner_name").alias("opportunity_owner_name"),
        F.col("owner_role").alias("opportunity_owner_role"), F.col("owner_active").alias("opportunity_owner_active"),
        F.col("deal_type").alias("opportunity_deal_type"), "revenue_type", "existing_acv",
    )


SNAPSHOT_COLUMNS = ("scaffold_date",) + ATTRIBUTE_COLUMNS + (
    "owner", "close_date", "amount", "forecast_acv", "forecast_total_acv_backup", "main_stage")


def _day_range(spans: DataFrame, dates: SnapshotDates, closed: bool) -> DataFrame:
    """Spans with ``first_day`` and ``last_day``: the days of the calendar at whose midnight they hold."""
    def day_of(time: Column, before: bool) -> Column:
        """The day that begins at ``time``, or else the one before or after it."""
        day = time.cast("date")
        at_midnight = time == _midnight(day)
        return F.when(at_midnight, F.date_sub(day, 1)).otherwise(day) if before else F.when(at_midnight, day).otherwise(F.date_add(day, 1))

    last = F.col("valid_to").cast("date") if closed else day_of(F.col("valid_to"), before=True)
    return spans.withColumns({
        "first_day": F.greatest(day_of(F.col("valid_from"), before=False), date_lit(dates.first)),
        "last_day": F.least(last, date_lit(dates.last))}).where("first_day <= last_day")


def _deal_periods(spans: DataFrame, dates: SnapshotDates, closed: bool) -> DataFrame:
    """The days ``first_day`` to ``last_day`` on which the same logged values of a deal hold, for days with any.

    Spans of one deal and field only meet where one ends and the next begins; on that day the greater value holds.
    So a span can change the deal's state on its first day, the next one, its last one and the day after it. Only
    these days become rows, and one window per deal carries the values on to the days between.
    """
    first, last = F.col("first_day"), F.col("last_day")

    def step(day: Column, opened: int, value: Column) -> Column:
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), value.alias("value"))

    held = [step(first, 1, F.col("value"))]
    if closed:
        held += [step(F.least(F.date_add(first, 1), last), 0, F.col("value")), step(last, 0, F.col("value"))]
    steps = F.inline(F.array(*held, step(F.date_add(last, 1), -1, F.lit(None).cast("string"))))
    by_deal = _day_range(spans, dates, closed)
    # A struct tells a value that ended or does not convert (NULL inside) from a day on which nothing happened.
    days = by_deal.select("opportunity_id", "field", steps).groupBy("opportunity_id", "day").agg(
        F.sum("opened").alias("opened"),
        *[F.max(F.when(F.col("field") == f.log_field, F.struct(f.typed(F.col("value")).alias("value")))).alias(f.name)
          for f in TRACKED_FIELDS])
    w = Window.partitionBy("opportunity_id").orderBy("day")
    return days.select(
        "opportunity_id", F.col("day").alias("first_day"), F.date_sub(F.lead("day").over(w), 1).alias("last_day"),
        F.sum("opened").over(w).alias("open_spans"),
        *[F.last(f.name, ignorenulls=True).over(w)["value"].alias(f.name) for f in TRACKED_FIELDS],
    ).where("open_spans > 0").drop("open_spans")


def deal_snapshots(history: DataFrame, opportunity: DataFrame, dates: SnapshotDates,
                   interval_key: str = "opportunity_name", bounds: str = "closed") -> DataFrame:
    """State of every deal on every snapshot date.

    Spans come from the cleaned log (:func:`validity_intervals`); a field
    without any history uses the deal's current value on every span. Spans are
    joined to snapshot dates with both ends inclusive (``bounds="closed"``:
    on a change date the greater value wins, as MAX does) or ending just
    before the next change (``"half_open"``; the last span is unbounded).
    Values are typed before they are compared, so amounts compare as numbers and dates as
    dates. A date with no active deal yields one row that is NULL but the date.

    The cleaned log is stored once, since spans and flags read it several times,
    and so are the periods in which a deal's state stays the same. Periods become dates last, so that
    rows per date are never shuffled or sorted.
    """
    open_end = open_end_of(dates.as_of)
    clean = stage_result(tagged_change_log(history, opportunity), "clean-log")
    spans = _value_spans(clean, opportunity, open_end, interval_key).where("opportunity_id IS NOT NULL")
    if bounds == "half_open":
        spans = spans.withColumn("valid_to", F.when(~F.col("still_open"), F.col("valid_to")))
    spans = spans.select("opportunity_id", "field", "value", "valid_from", "valid_to")
    if interval_key != "opportunity_id":  # moved by deal once, spans stay in place for all that follows
        spans = spans.repartition("opportunity_id")
    current = opportunity.select("opportunity_id", *[F.col(f.current).alias(f"_cur_{f.name}") for f in TRACKED_FIELDS])
    deals = opportunity_attributes(opportunity).join(
        missing_history_flags(clean, opportunity).join(current, "opportunity_id"), "opportunity_id")
    values = {f.name: F.when(F.col(f"no_{f.name}"), F.col(f"_cur_{f.name}")).otherwise(F.col(f.name)) for f in TRACKED_FIELDS}
    periods = stage_result(
        _deal_periods(spans, dates, closed=bounds != "half_open").join(deals, "opportunity_id").withColumns(values)
        .withColumnRenamed("stage", "main_stage").select("first_day", "last_day", *SNAPSHOT_COLUMNS[1:]), "deal-periods")

    def on_dates(rows: DataFrame) -> DataFrame:
        return _explode_to_calendar(rows, dates, "first_day", "last_day", hi_inclusive=True, date_col="scaffold_date")

    active = on_dates(periods.select("first_day", "last_day").distinct()).select("scaffold_date").distinct()
    empty_dates = dates.frame(history.sparkSession).select(F.col("snapshot_date").alias("scaffold_date")).join(
        active, "scaffold_date", "left_anti")
    return on_dates(periods).select(*SNAPSHOT_COLUMNS).unionByName(empty_dates, allowMissingColumns=True)


def sort_snapshots(snapshots: DataFrame) -> DataFrame:
    """The report order: deal name (NULLs last), then date.

    Kept out of :func:`deal_snapshots`, since a global sort is a range shuffle
    that only pays off when the result is displayed or exported in order.
    """
    return snapshots.orderBy(F.col("opportunity_name").asc_nulls_last(), F.col("scaffold_date").asc_nulls_last())
