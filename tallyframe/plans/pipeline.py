"""Sales-pipeline reports over the opportunity table and its field-change log.

Every function takes ``(spark, data_dir)`` plus optional parameters and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the source tables and serve as independent checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendars import date_spine as make_date_spine
from tallyframe.functions.calendars import day_sequence, snapshot_days
from tallyframe.functions.calendars import SnapshotDates
from tallyframe.functions.expressions import DateLike, date_lit
from tallyframe.operators import history as hist
from tallyframe.operators.relational import stage_result
from tallyframe.sources.tables import Sources

SNAPSHOT_START = "2023-01-01"
# Report date used when none is given; the change log runs to the end of 2026.
DEFAULT_AS_OF = "2026-12-31"


def _latest_change_bounds(src: Sources, start: DateLike) -> DataFrame:
    """One row: ``lo`` = start and ``hi`` = the day after the latest logged change."""
    return src.field_history.agg(F.max("createddate").cast("date").alias("_as_of")).select(
        date_lit(start).alias("lo"), F.date_add(F.col("_as_of"), 1).alias("hi"))


def date_spine(spark: SparkSession, data_dir: str, start: DateLike = SNAPSHOT_START,
               as_of: DateLike | None = None) -> DataFrame:
    """One row per day from ``start`` through ``as_of + 1``; ``as_of`` defaults to the
    date of the latest logged change."""
    if as_of is not None:
        return make_date_spine(spark, start, as_of)
    bounds = _latest_change_bounds(Sources(spark, data_dir), start)
    return day_sequence(bounds, F.col("lo"), F.col("hi"), "day")


def snapshot_calendar(spark: SparkSession, data_dir: str, start: DateLike = SNAPSHOT_START,
                      as_of: DateLike | None = None, weekday: str = "MON") -> DataFrame:
    """Snapshot dates: every ``weekday`` plus the 1st and 15th, through ``as_of + 1``."""
    days = date_spine(spark, data_dir, start, as_of)
    return snapshot_days(days, "day", weekday).select(F.col("day").alias("snapshot_date"))


def opportunity_field_asof(spark: SparkSession, data_dir: str, start: DateLike = SNAPSHOT_START,
                           as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Point-in-time value of the six tracked deal fields on every snapshot date."""
    src = Sources(spark, data_dir)
    return hist.field_states_asof(src.field_history, src.opportunity, SnapshotDates(start, as_of))


def stage_totals_asof(spark: SparkSession, data_dir: str, start: DateLike = SNAPSHOT_START,
                      as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Deal count and total amount per snapshot date and point-in-time stage."""
    states = opportunity_field_asof(spark, data_dir, start, as_of)
    return states.groupBy("snapshot_date", "stage").agg(
        F.count(F.lit(1)).alias("opportunities"), F.sum("amount").alias("total_amount"))


def owner_stage_totals_asof(spark: SparkSession, data_dir: str, start: DateLike = SNAPSHOT_START,
                            as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Deal count and total amount per snapshot date, point-in-time owner and stage."""
    states = opportunity_field_asof(spark, data_dir, start, as_of)
    return states.groupBy("snapshot_date", "owner", "stage").agg(
        F.count(F.lit(1)).alias("opportunities"), F.sum("amount").alias("total_amount"))


def _deal_outcomes(spark: SparkSession, data_dir: str, dates: SnapshotDates) -> DataFrame:
    """Each deal on each snapshot date: currency, close date, amount (0 if unknown), and whether it is open, won or lost."""
    src = Sources(spark, data_dir)
    outcome = (F.when(F.col("stage") == "Closed Won", "won").when(F.col("stage") == "Closed Lost", "lost")
               .otherwise("open"))
    return (hist.field_states_asof(src.field_history, src.opportunity, dates)
            .join(src.opportunity.select("opportunity_id", "opportunity_currency"), "opportunity_id")
            .select("snapshot_date", "opportunity_id", "opportunity_currency", "close_date",
                    F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"), outcome.alias("outcome")))


def _with_previous(deals: DataFrame, *cols: str) -> DataFrame:
    """The deal's values on the snapshot date before, as ``<name>_before``; NULL if it did not exist yet."""
    by_date = Window.partitionBy("opportunity_id").orderBy("snapshot_date")
    return deals.select("*", *[F.lag(c).over(by_date).alias(f"{c}_before") for c in cols])


def _amount_where(condition: Column, amount: Column | str, name: str) -> Column:
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("decimal(28,2)").alias(name)


def pipeline_movement(spark: SparkSession, data_dir: str, start: DateLike = SNAPSHOT_START,
                      as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """What changed the open pipeline's amount since the snapshot date before, per currency.

    Opening, created, reopened and revalued amounts less won and lost ones
    give the closing amount. Won and lost deals leave at their earlier amount.
    """
    dates = SnapshotDates(start, as_of)
    deals = _with_previous(_deal_outcomes(spark, data_dir, dates), "amount", "outcome")
    first = dates.frame(spark).agg(F.min("snapshot_date").alias("first_date"))
    now, before = F.col("outcome"), F.col("outcome_before")
    return (deals.join(F.broadcast(first), F.col("snapshot_date") > F.col("first_date"))
            .groupBy("snapshot_date", "opportunity_currency").agg(
                _amount_where(before == "open", "amount_before", "opening_amount"),
                _amount_where(before.isNull() & (now == "open"), "amount", "created_amount"),
                _amount_where((before != "open") & (now == "open"), "amount", "reopened_amount"),
                _amount_where((before == "open") & (now == "won"), "amount_before", "won_amount"),
                _amount_where((before == "open") & (now == "lost"), "amount_before", "lost_amount"),
                _amount_where((before == "open") & (now == "open"), F.col("amount") - F.col("amount_before"),
                              "revalued_amount"),
                _amount_where(now == "open", "amount", "closing_amount")))


def close_month_outcomes(spark: SparkSession, data_dir: str, start: DateLike = SNAPSHOT_START,
                         as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """What became, by the end of each month, of the deals due to close in it, and wins that were not due, per currency.

    A deal is due if it is open on the first of the month with a close date in that month.
    """
    dates = SnapshotDates(start, as_of)
    firsts = _deal_outcomes(spark, data_dir, dates).where(F.dayofmonth("snapshot_date") == 1)
    month = F.add_months("snapshot_date", -1)
    now, before = F.col("outcome"), F.col("outcome_before")
    due = F.coalesce((before == "open") & (F.trunc("close_date_before", "MM") == F.col("month_start")), F.lit(False))
    deals = (_with_previous(firsts, "amount", "outcome", "close_date").withColumn("month_start", month)
             .where(F.col("month_start") >= F.lit(dates.first)).withColumn("due", due)
             .withColumn("surprise", ~F.col("due") & (now == "won") & ~before.eqNullSafe("won"))
             .where("due or surprise"))
    due, surprise = F.col("due"), F.col("surprise")
    return deals.groupBy("month_start", "opportunity_currency").agg(
        F.count_if(due).alias("due_deals"), _amount_where(due, "amount_before", "due_amount"),
        F.count_if(due & (now == "won")).alias("won_deals"), _amount_where(due & (now == "won"), "amount", "won_amount"),
        F.count_if(due & (now == "lost")).alias("lost_deals"), F.count_if(due & (now == "open")).alias("open_deals"),
        F.count_if(surprise).alias("unforecast_won_deals"), _amount_where(surprise, "amount", "unforecast_won_amount"))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged stage changes per month of the change, from one stage to another.

    Rows delivered twice (same id) count once; the distinct count combines
    map-side per (month, from, to, id) before the shuffle.
    """
    log = Sources(spark, data_dir).field_history.where(F.col("field") == "StageName")
    return log.groupBy(
        F.trunc(F.col("createddate").cast("date"), "MM").alias("month_start"),
        F.col("old_value").alias("from_stage"), F.col("new_value").alias("to_stage"),
    ).agg(F.count_distinct("id").alias("changes"))


def stage_velocity(spark: SparkSession, data_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """How long deals stay in each stage, how often they return to it, and how many are won in the end.

    One row per record type and stage. ``median_days`` is exact and counts visits that ended before ``as_of``;
    a deal that comes back to a stage makes another visit.
    """
    src = Sources(spark, data_dir)
    visits = hist.stage_visits(src.field_history, src.opportunity, as_of)
    first = F.row_number().over(Window.partitionBy("opportunity_id", "stage").orderBy("first_day")) == 1
    won = first & F.coalesce(F.col("last_stage") == "Closed Won", F.lit(False))
    finished = F.col("last_day") < date_lit(as_of)
    days = F.datediff("last_day", "first_day") + 1
    counted = visits.select("opportunity_id", "stage", first.cast("long").alias("deal"), won.cast("long").alias("won"),
                            finished.cast("long").alias("finished"), F.when(finished, days).alias("days"))
    # Lengths are whole days, so the exact median keeps one count per length and combines before the shuffle.
    return (counted.join(src.opportunity.select("opportunity_id", "opportunity_record_type"), "opportunity_id")
            .groupBy("opportunity_record_type", "stage")
            .agg(F.sum("deal").alias("deals"), F.count("*").alias("visits"), F.sum("finished").alias("finished_visits"),
                 F.percentile("days", 0.5).alias("median_days"), F.sum("won").alias("won_deals"))
            .withColumn("win_rate", F.col("won_deals") / F.col("deals")))


def opportunity_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deal attributes that every snapshot row repeats."""
    return hist.opportunity_attributes(Sources(spark, data_dir).opportunity)


def current_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest logged value of every field of every deal, with the number of distinct changes."""
    fh = Sources(spark, data_dir).field_history
    order = F.struct("createddate", "id")
    return fh.groupBy("opportunity_id", "field").agg(
        F.max_by(F.struct(F.col("new_value").alias("value"), F.col("createddate").alias("changed_at")), order)
        .alias("_latest"),
        F.count_distinct("id").alias("changes"),
    ).select("opportunity_id", "field", "_latest.value", "_latest.changed_at", "changes")


def opportunity_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal names held by two or more deals, with their creation range."""
    opp = Sources(spark, data_dir).opportunity
    return (
        opp.groupBy("opportunity_name").agg(
            F.count_distinct("opportunity_id").alias("opportunities"),
            F.min("created_date").alias("first_created"), F.max("created_date").alias("last_created"))
        .where(F.col("opportunities") >= 2)
    )


def orphan_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of deals missing from the opportunity table, summarised per deal."""
    src = Sources(spark, data_dir)
    # Reduce the log to one row per deal and field (map-side) before the anti join.
    per_field = src.field_history.groupBy("opportunity_id", "field").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("createddate").alias("_first"), F.max("createddate").alias("_last"))
    orphans = per_field.join(src.opportunity.select("opportunity_id"), "opportunity_id", "left_anti")
    return orphans.groupBy("opportunity_id").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("fields"),
        F.min("_first").alias("first_change"), F.max("_last").alias("last_change"))


def typed_history_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged date and money values as typed columns, flagging text that does not convert."""
    fh = Sources(spark, data_dir).field_history
    money = ["Amount", "ForecastACV__c", "Forecast_Total_ACV_Backup__c"]
    rows = fh.where(F.col("field").isin(["CloseDate", *money])).dropDuplicates(["id"])
    is_date = F.col("field") == "CloseDate"
    new_date = F.when(is_date, hist.parse_date_text(F.col("new_value")))
    new_amount = F.when(~is_date, hist.parse_money_text(F.col("new_value")))
    ok = F.col("new_value").isNull() | F.when(is_date, new_date.isNotNull()).otherwise(new_amount.isNotNull())
    return rows.select("id", "field", new_date.alias("new_date"), new_amount.alias("new_amount"),
                       ok.alias("new_ok"))


def field_change_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change with its neighbours' times and its rank within the day."""
    return hist.change_neighbors(Sources(spark, data_dir).field_history)


def find_tied_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-edit rows sharing the day's latest timestamp of their deal and field (Owner exempt)."""
    return hist.find_tied_changes(Sources(spark, data_dir).field_history).select(*hist.LOG_COLUMNS)


def resolve_tied_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One winner per bulk edit: the end of its change chain."""
    return hist.resolve_tied_changes(hist.find_tied_changes(Sources(spark, data_dir).field_history))


def first_change_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first logged change of each field of each deal."""
    return hist.first_change(Sources(spark, data_dir).field_history).select(*hist.LOG_COLUMNS)


def last_change_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last logged change of each field of each deal on each day."""
    return hist.last_change_per_day(Sources(spark, data_dir).field_history).select(
        "opportunity_id", "field", "change_date", "id", "createddate", "old_value", "new_value")


def seed_initial_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field's value before its first untied change, dated at the deal's creation."""
    src = Sources(spark, data_dir)
    return hist.seed_initial_values(src.field_history, src.opportunity)


def clean_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds, each day's last untied change and bulk-edit winners, without repeats."""
    src = Sources(spark, data_dir)
    return hist.clean_change_log(src.field_history, src.opportunity)


def missing_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal, which tracked fields have no logged change at all."""
    src = Sources(spark, data_dir)
    return hist.missing_history_flags(src.field_history, src.opportunity)


def duplicate_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log ids delivered more than once, and whether all copies agree."""
    fh = Sources(spark, data_dir).field_history
    row = F.struct(*hist.LOG_COLUMNS)
    return (
        fh.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("copies") >= 2)
        .select("id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def validity_intervals(spark: SparkSession, data_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                       interval_key: str = "opportunity_name") -> DataFrame:
    """Span each logged value holds: from its change until the next change or ``as_of + 1``."""
    src = Sources(spark, data_dir)
    clean = stage_result(hist.tagged_change_log(src.field_history, src.opportunity), "clean-log")
    return hist.validity_intervals(clean, src.opportunity, hist.open_end_of(as_of), interval_key)


def _snapshots(spark: SparkSession, data_dir: str, start: DateLike, as_of: DateLike, weekday: str,
               interval_key: str, bounds: str, ordered: bool) -> DataFrame:
    src = Sources(spark, data_dir)
    snapshots = hist.deal_snapshots(src.field_history, src.opportunity, SnapshotDates(start, as_of, weekday),
                                    interval_key, bounds)
    return hist.sort_snapshots(snapshots) if ordered else snapshots


def deal_snapshots(spark: SparkSession, data_dir: str, start: DateLike = SNAPSHOT_START,
                   as_of: DateLike = DEFAULT_AS_OF, weekday: str = "MON", ordered: bool = False) -> DataFrame:
    """The snapshot job: spans keyed by deal name, both ends inclusive; ``ordered`` sorts by deal name and date."""
    return _snapshots(spark, data_dir, start, as_of, weekday, "opportunity_name", "closed", ordered)


def deal_snapshots_by_id_half_open(spark: SparkSession, data_dir: str, start: DateLike = SNAPSHOT_START,
                                   as_of: DateLike = DEFAULT_AS_OF, weekday: str = "MON",
                                   ordered: bool = False) -> DataFrame:
    """The snapshot job with spans keyed by deal id and ending just before the next change."""
    return _snapshots(spark, data_dir, start, as_of, weekday, "opportunity_id", "half_open", ordered)


# ---------------------------------------------------------- SQL statements

DATE_SPINE_SQL = """
SELECT CAST(g.generate_series AS DATE) AS day
FROM (SELECT CAST(max(createddate) AS DATE) + 1 AS hi FROM field_history) b,
     generate_series(TIMESTAMP '2023-01-01', CAST(greatest(b.hi, DATE '2023-01-01') AS TIMESTAMP), INTERVAL 1 DAY) g
"""

SNAPSHOT_CALENDAR_SQL = f"""
SELECT day AS snapshot_date FROM ({DATE_SPINE_SQL})
WHERE isodow(day) = 1 OR day(day) IN (1, 15)
"""

_LOG_TIES = """
  tie_keys AS (
    SELECT opportunity_id, field, createddate FROM field_history
    WHERE field <> 'Owner'
    GROUP BY 1, 2, 3
    HAVING COUNT(*) > 1
       AND createddate = (SELECT max(h2.createddate) FROM field_history h2
                          WHERE h2.opportunity_id = field_history.opportunity_id AND h2.field = field_history.field
                            AND CAST(h2.createddate AS DATE) = CAST(field_history.createddate AS DATE))),
  tied AS (
    SELECT h.* FROM field_history h
    JOIN tie_keys k USING (opportunity_id, field, createddate)),
  untied AS (
    SELECT h.* FROM field_history h
    WHERE NOT EXISTS (SELECT 1 FROM tie_keys k WHERE k.opportunity_id = h.opportunity_id
                      AND k.field = h.field AND k.createddate = h.createddate)),
  scored AS (
    SELECT *, CASE WHEN new_value = LEAD(old_value, 1) OVER w OR new_value = LAG(old_value, 1) OVER w
                     OR new_value = LEAD(old_value, 2) OVER w OR new_value = LAG(old_value, 2) OVER w
                   THEN 2 ELSE 1 END AS score
    FROM tied
    WINDOW w AS (PARTITION BY opportunity_id, field, createddate ORDER BY id, old_value, new_value)),
  winners AS (
    SELECT opportunity_id, field, createddate, old_value, new_value FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY opportunity_id, field, createddate ORDER BY score, id DESC) AS rn
      FROM scored) WHERE rn = 1),
  seeds AS (
    SELECT f.opportunity_id, f.field, o.created_date AS seed_date, f.old_value AS value FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY opportunity_id, field ORDER BY createddate, id) AS rn FROM untied) f
    JOIN opportunity o ON o.opportunity_id = f.opportunity_id
    WHERE f.rn = 1),
  daily AS (
    SELECT opportunity_id, field, CAST(CAST(createddate AS DATE) AS TIMESTAMP) AS createddate, new_value, old_value
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY opportunity_id, field, CAST(createddate AS DATE)
                                       ORDER BY createddate DESC, id DESC) AS rn FROM untied)
    WHERE rn = 1),
  clean AS (
    SELECT opportunity_id, field, CAST(seed_date AS TIMESTAMP) AS createddate, value AS new_value,
           CAST(NULL AS VARCHAR) AS old_value FROM seeds
    UNION
    SELECT * FROM daily
    UNION
    SELECT opportunity_id, field, createddate, new_value, old_value FROM winners)"""

FIND_TIED_CHANGES_SQL = "WITH" + _LOG_TIES + "\nSELECT id, opportunity_id, field, createddate, old_value, new_value FROM tied"
RESOLVE_TIED_CHANGES_SQL = "WITH" + _LOG_TIES + "\nSELECT * FROM winners"
SEED_INITIAL_VALUES_SQL = "WITH" + _LOG_TIES + "\nSELECT * FROM seeds"
CLEAN_CHANGE_LOG_SQL = "WITH" + _LOG_TIES + "\nSELECT * FROM clean"

FIRST_CHANGE_PER_FIELD_SQL = """
SELECT id, opportunity_id, field, createddate, old_value, new_value FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY opportunity_id, field ORDER BY createddate, id) AS rn FROM field_history)
WHERE rn = 1
"""

LAST_CHANGE_PER_DAY_SQL = """
SELECT opportunity_id, field, CAST(createddate AS DATE) AS change_date, id, createddate, old_value, new_value FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY opportunity_id, field, CAST(createddate AS DATE)
                               ORDER BY createddate DESC, id DESC) AS rn FROM field_history)
WHERE rn = 1
"""

FIELD_CHANGE_NEIGHBORS_SQL = """
SELECT id, opportunity_id, field, createddate,
  LEAD(createddate) OVER w AS next_createddate,
  LAG(createddate) OVER w AS prev_createddate,
  CAST(DENSE_RANK() OVER (PARTITION BY opportunity_id, field, CAST(createddate AS DATE)
                          ORDER BY createddate DESC) AS INTEGER) AS day_rank
FROM field_history
WINDOW w AS (PARTITION BY opportunity_id, field ORDER BY createddate, id, old_value, new_value)
"""

CURRENT_FIELD_VALUES_SQL = """
SELECT opportunity_id, field, new_value AS value, createddate AS changed_at, changes FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY opportunity_id, field ORDER BY createddate DESC, id DESC) AS rn,
         COUNT(DISTINCT id) OVER (PARTITION BY opportunity_id, field) AS changes
  FROM field_history)
WHERE rn = 1
"""

MISSING_HISTORY_FLAGS_SQL = """
SELECT o.opportunity_id,
""" + ",\n".join(
    f"  NOT EXISTS (SELECT 1 FROM field_history h WHERE h.opportunity_id = o.opportunity_id "
    f"AND h.field = '{f.log_field}') AS no_{f.name}" for f in hist.TRACKED_FIELDS) + """
FROM opportunity o
"""

DUPLICATE_HISTORY_ROWS_SQL = """
SELECT id, COUNT(*) AS copies,
  COUNT(DISTINCT (opportunity_id, field, createddate, old_value, new_value)) = 1 AS identical
FROM field_history GROUP BY id HAVING COUNT(*) >= 2
"""

OPPORTUNITY_NAMESAKES_SQL = """
SELECT opportunity_name, COUNT(DISTINCT opportunity_id) AS opportunities,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM opportunity GROUP BY 1 HAVING COUNT(DISTINCT opportunity_id) >= 2
"""

ORPHAN_FIELD_HISTORY_SQL = """
SELECT opportunity_id, COUNT(*) AS rows, COUNT(DISTINCT field) AS fields,
       min(createddate) AS first_change, max(createddate) AS last_change
FROM field_history h
WHERE NOT EXISTS (SELECT 1 FROM opportunity o WHERE o.opportunity_id = h.opportunity_id)
GROUP BY 1
"""

OPPORTUNITY_ATTRIBUTES_SQL = """
SELECT opportunity_id, opportunity_name, account_function_type AS function_type, opportunity_currency,
  created_date AS opportunity_created_date, opportunity_record_type, owner_name AS opportunity_owner_name,
  owner_role AS opportunity_owner_role, owner_active AS opportunity_owner_active,
  deal_type AS opportunity_deal_type, revenue_type, existing_acv
FROM opportunity
"""

_DATE_OK = "regexp_full_match(trim({v}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
_MONEY_OK = r"regexp_full_match(trim({v}), '[+-]?[0-9]+(\.[0-9]{{1,2}})?')"


def _parse_sql(kind: str, v: str) -> str:
    if kind == "date":
        return f"CASE WHEN {_DATE_OK.format(v=v)} THEN TRY_CAST(trim({v}) AS DATE) END"
    if kind == "money":
        return f"CASE WHEN {_MONEY_OK.format(v=v)} THEN TRY_CAST(trim({v}) AS DECIMAL(18,2)) END"
    return v


TYPED_HISTORY_VALUES_SQL = f"""
SELECT id, field,
  CASE WHEN field = 'CloseDate' THEN {_parse_sql('date', 'new_value')} END AS new_date,
  CASE WHEN field <> 'CloseDate' THEN {_parse_sql('money', 'new_value')} END AS new_amount,
  new_value IS NULL OR (CASE WHEN field = 'CloseDate' THEN {_parse_sql('date', 'new_value')} IS NOT NULL
                             ELSE {_parse_sql('money', 'new_value')} IS NOT NULL END) AS new_ok
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id) AS rn FROM field_history
      WHERE field IN ('CloseDate', 'Amount', 'ForecastACV__c', 'Forecast_Total_ACV_Backup__c'))
WHERE rn = 1
"""


def _asof_sql() -> str:
    cols = []
    for f in hist.TRACKED_FIELDS:
        last = (f"(SELECT h.new_value FROM field_history h WHERE h.opportunity_id = o.opportunity_id "
                f"AND h.field = '{f.log_field}' AND h.new_value IS NOT NULL "
                f"AND h.createddate < CAST(c.snapshot_date + 1 AS TIMESTAMP) "
                f"ORDER BY h.createddate DESC, h.id DESC LIMIT 1)")
        first = (f"(SELECT h.old_value FROM field_history h WHERE h.opportunity_id = o.opportunity_id "
                 f"AND h.field = '{f.log_field}' ORDER BY h.createddate, h.id LIMIT 1)")
        has = (f"EXISTS (SELECT 1 FROM field_history h WHERE h.opportunity_id = o.opportunity_id "
               f"AND h.field = '{f.log_field}')")
        text = f"coalesce({last}, {first})"
        cols.append(f"CASE WHEN {has} THEN {_parse_sql(f.kind, text)} ELSE o.{f.current} END AS {f.name}")
    body = ",\n  ".join(cols)
    return f"""
WITH cal AS (
  SELECT CAST(g.generate_series AS DATE) AS snapshot_date
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) g
  WHERE isodow(CAST(g.generate_series AS DATE)) = 1 OR day(CAST(g.generate_series AS DATE)) IN (1, 15))
SELECT c.snapshot_date, o.opportunity_id,
  {body}
FROM opportunity o JOIN cal c ON c.snapshot_date >= o.created_date
"""


OPPORTUNITY_FIELD_ASOF_SQL = _asof_sql()

OWNER_STAGE_TOTALS_ASOF_SQL = f"""
SELECT snapshot_date, owner, stage, COUNT(*) AS opportunities, SUM(amount) AS total_amount
FROM ({OPPORTUNITY_FIELD_ASOF_SQL}) GROUP BY 1, 2, 3
"""

STAGE_TRANSITIONS_SQL = """
SELECT CAST(date_trunc('month', createddate) AS DATE) AS month_start, old_value AS from_stage,
       new_value AS to_stage, COUNT(DISTINCT id) AS changes
FROM field_history WHERE field = 'StageName' GROUP BY 1, 2, 3
"""

STAGE_TOTALS_ASOF_SQL = f"""
SELECT snapshot_date, stage, COUNT(*) AS opportunities, SUM(amount) AS total_amount
FROM ({OPPORTUNITY_FIELD_ASOF_SQL}) GROUP BY 1, 2
"""

_OUTCOMES_SQL = f"""
deals AS MATERIALIZED (
  SELECT a.snapshot_date AS d, a.opportunity_id AS id, o.opportunity_currency AS currency, a.close_date,
         coalesce(a.amount, 0) AS amount,
         CASE a.stage WHEN 'Closed Won' THEN 'won' WHEN 'Closed Lost' THEN 'lost' ELSE 'open' END AS outcome
  FROM ({OPPORTUNITY_FIELD_ASOF_SQL}) a JOIN opportunity o USING (opportunity_id))"""

PIPELINE_MOVEMENT_SQL = f"""
WITH {_OUTCOMES_SQL},
steps AS (SELECT d, lag(d) OVER (ORDER BY d) AS previous FROM (SELECT DISTINCT d FROM deals))
SELECT n.d AS snapshot_date, n.currency AS opportunity_currency,
  coalesce(sum(b.amount) FILTER (b.outcome = 'open'), 0) AS opening_amount,
  coalesce(sum(n.amount) FILTER (n.outcome = 'open' AND b.id IS NULL), 0) AS created_amount,
  coalesce(sum(n.amount) FILTER (n.outcome = 'open' AND b.outcome IN ('won', 'lost')), 0) AS reopened_amount,
  coalesce(sum(b.amount) FILTER (b.outcome = 'open' AND n.outcome = 'won'), 0) AS won_amount,
  coalesce(sum(b.amount) FILTER (b.outcome = 'open' AND n.outcome = 'lost'), 0) AS lost_amount,
  coalesce(sum(n.amount - b.amount) FILTER (b.outcome = 'open' AND n.outcome = 'open'), 0) AS revalued_amount,
  coalesce(sum(n.amount) FILTER (n.outcome = 'open'), 0) AS closing_amount
FROM steps s JOIN deals n ON n.d = s.d LEFT JOIN deals b ON b.d = s.previous AND b.id = n.id
WHERE s.previous IS NOT NULL GROUP BY 1, 2
"""

CLOSE_MONTH_OUTCOMES_SQL = f"""
WITH {_OUTCOMES_SQL},
months AS (
  SELECT n.d - INTERVAL 1 MONTH AS m, n.currency, n.amount, n.outcome, b.amount AS amount_then,
         coalesce(b.outcome = 'open' AND b.close_date >= n.d - INTERVAL 1 MONTH AND b.close_date < n.d, false) AS due,
         n.outcome = 'won' AND b.outcome IS DISTINCT FROM 'won' AS newly_won
  FROM deals n LEFT JOIN deals b ON b.id = n.id AND b.d = n.d - INTERVAL 1 MONTH
  WHERE day(n.d) = 1 AND n.d > DATE '2023-01-01')
SELECT CAST(m AS DATE) AS month_start, currency AS opportunity_currency,
  count(*) FILTER (due) AS due_deals, coalesce(sum(amount_then) FILTER (due), 0) AS due_amount,
  count(*) FILTER (due AND outcome = 'won') AS won_deals,
  coalesce(sum(amount) FILTER (due AND outcome = 'won'), 0) AS won_amount,
  count(*) FILTER (due AND outcome = 'lost') AS lost_deals, count(*) FILTER (due AND outcome = 'open') AS open_deals,
  count(*) FILTER (newly_won AND NOT due) AS unforecast_won_deals,
  coalesce(sum(amount) FILTER (newly_won AND NOT due), 0) AS unforecast_won_amount
FROM months WHERE due OR newly_won GROUP BY 1, 2
"""
