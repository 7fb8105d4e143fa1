"""Shop-floor reports: site activity, hierarchy roll-ups and CRM-account comparisons.

Every function takes ``(spark, data_dir)`` plus optional parameters and
returns a lazy DataFrame; nothing is collected. The ``*_SQL`` constants state
the same results in plain SQL over the source tables (registered as views
under their names) and serve as independent checks in the tests.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendars import month_sequence
from tallyframe.functions.expressions import DateLike, add_months, date_lit, month_of, month_start, ts_lit
from tallyframe.operators import activity as act
from tallyframe.operators import periods as per
from tallyframe.sources.tables import FACT_TABLES, Sources

DEFAULT_RUN_TS = "2026-12-15 12:00:00"


# ---------------------------------------------------------------- calendars

def month_spine(spark: SparkSession, data_dir: str, start: DateLike = act.METRICS_START,
                run_ts: DateLike | None = None) -> DataFrame:
    """Month starts from ``start`` through the month after the run.

    Without ``run_ts`` the run is the latest ``synced_at`` over the fact
    tables, the first run that sees every row; it is found by an aggregate,
    not on the driver.
    """
    src = Sources(spark, data_dir)
    if run_ts is not None:
        return act.metrics_months(spark, run_ts, start)
    latest = None
    for name in FACT_TABLES:
        part = src.table(name).agg(F.max("synced_at").alias("run_ts"))
        latest = part if latest is None else latest.unionByName(part)
    bounds = latest.agg(F.max("run_ts").alias("run_ts"))
    end = F.add_months(month_start(F.col("run_ts")), 1)
    return month_sequence(bounds, date_lit(start), end, "month_start")


def site_month_grid(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Every site in every month from 2020 through the month after the run."""
    return act.site_month_grid(Sources(spark, data_dir).sites, spark, run_ts)


def flatten_site_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site with its tenant account and company, NULL where the account is missing."""
    src = Sources(spark, data_dir)
    return act.flatten_site_hierarchy(src.sites, src.accounts)


# ---------------------------------------------------------- monthly counts

def _monthly(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    src = Sources(spark, data_dir)
    m = act.measure_by_name(measure)
    facts = src.created(m.table, act.METRICS_START, None)
    return act.monthly_row_counts(facts, m).select("site_id", "month_start", measure)


def monthly_shipments_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped shipments per stored site_id and creation month, from 2020."""
    return _monthly(spark, data_dir, "shipments_shipped")


def monthly_receipts_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts with status exactly 'completed' per site and month, from 2020."""
    return _monthly(spark, data_dir, "receipts_received")


def monthly_work_orders_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders with an id per site and month, from 2020."""
    return _monthly(spark, data_dir, "work_orders_created")


def monthly_inbound_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed inbound stock transfers with an id per site and month, from 2020."""
    return _monthly(spark, data_dir, "ist_count")


def monthly_outbound_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed (status 1) outbound stock transfers with an id per site and month, from 2020."""
    return _monthly(spark, data_dir, "ost_count")


def monthly_pallets_produced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pallets with a production row per pallet site and creation month, from 2020."""
    src = Sources(spark, data_dir)
    pallets = src.created("pallets", act.METRICS_START, None)
    return act.monthly_pallet_counts(pallets, src.productions)


def approx_pallets_produced(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct produced pallets per site and month (HyperLogLog).

    Same groups as :func:`monthly_pallets_produced`. The sketch merges map-side,
    so no per-group set of pallet ids is ever shuffled; ``rsd`` is the relative
    standard deviation of the estimate. A sketch grows with its group up to
    1.04 / rsd ** 2 bytes, so any number of small groups takes little memory.
    """
    src = Sources(spark, data_dir)
    pallets = src.created("pallets", act.METRICS_START, None)
    produced = src.productions.select("pallet_id").where(F.col("pallet_id").isNotNull()).distinct()
    flagged = (
        pallets.select("pallet_id", "site_id", month_start("created_at").alias("month_start"))
        .join(produced.withColumn("_produced", F.lit(True)), "pallet_id", "left")
    )
    registers = min(max(4, math.ceil(2 * math.log2(1.04 / rsd))), 21)  # as a power of two
    sketch = F.hll_sketch_agg(F.when(F.col("_produced"), F.col("pallet_id")), registers)
    return flagged.groupBy("site_id", "month_start").agg(F.hll_sketch_estimate(sketch).alias("pallets_produced"))


def site_monthly_shipments_dense(spark: SparkSession, data_dir: str,
                                 run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Shipped shipments for every site and month through the month after the run, zero-filled."""
    src = Sources(spark, data_dir)
    upper = add_months(month_of(run_ts), 2)
    m = act.measure_by_name("shipments_shipped")
    facts = src.created("shipments", act.METRICS_START, upper)
    counts = act.monthly_row_counts(facts, m)
    grid = act.site_month_grid(src.sites, spark, run_ts)
    return act.densify(grid, counts, ["site_id", "month_start"], ("shipments_shipped",))


# ---------------------------------------------------------- site metrics

def site_monthly_metrics(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Six activity counts for every site and month from 2020, zero-filled, with names."""
    return act.site_monthly_metrics(Sources(spark, data_dir), run_ts)


def site_monthly_metrics_as_synced(spark: SparkSession, data_dir: str,
                                   run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Site monthly metrics as a run at ``run_ts`` sees them: facts synced by then."""
    return act.site_monthly_metrics(Sources(spark, data_dir, run_ts), run_ts)


def company_monthly_metrics(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Site metrics rolled up to tenant company and month."""
    return per.hierarchy_rollup(site_monthly_metrics(spark, data_dir, run_ts), "company_id")


def hierarchy_account_monthly_metrics(spark: SparkSession, data_dir: str,
                                      run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Site metrics rolled up to tenant account and month."""
    return per.hierarchy_rollup(site_monthly_metrics(spark, data_dir, run_ts), "account_id")


def site_period_lags(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Each site's monthly counts beside the counts one and twelve months earlier."""
    return per.site_period_lags(site_monthly_metrics(spark, data_dir, run_ts).drop(*act.HIERARCHY_COLUMNS[:-1]))


def _pairs(src: Sources) -> DataFrame:
    return per.site_account_pairs(src.sites, src.site_account_map)


def account_monthly_sums(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Site counts summed per CRM account and month, through the run's month."""
    src = Sources(spark, data_dir)
    metrics = per.months_before(act.site_monthly_metrics(src, run_ts), run_ts, include_current=True)
    return per.account_monthly_sums(metrics, _pairs(src))


def account_period_metrics(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Per CRM account and month: summed counts, prior-month and prior-year values, % changes."""
    src = Sources(spark, data_dir)
    return per.account_period_metrics(act.site_monthly_metrics(src, run_ts), _pairs(src))


def _closed_period_metrics(spark: SparkSession, data_dir: str, run_ts: DateLike) -> DataFrame:
    return per.months_before(account_period_metrics(spark, data_dir, run_ts), run_ts)


def account_rolling_metrics(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Rolling 12-row totals per CRM account over closed months, compared 11 rows earlier."""
    return per.account_rolling_metrics(_closed_period_metrics(spark, data_dir, run_ts), lag=11)


def account_rolling_metrics_lag12(spark: SparkSession, data_dir: str,
                                  run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Rolling 12-row totals per CRM account over closed months, compared 12 months earlier."""
    return per.account_rolling_metrics(_closed_period_metrics(spark, data_dir, run_ts), lag=12)


def account_rolling_12m_sums(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Twelve-row rolling totals of the account monthly sums over closed months."""
    sums = per.months_before(account_monthly_sums(spark, data_dir, run_ts), run_ts)
    return per.account_rolling_12m_sums(sums)


def account_health_export(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """One row per CRM account with sites or deals: its sites' latest rolling totals and growth beside its open deals.

    Totals are those of the last closed month. Accounts without sites have
    none; accounts without open deals count 0.
    """
    src = Sources(spark, data_dir)
    links = _pairs(src).where(F.col("crm_account_id").isNotNull())
    sites = links.groupBy("crm_account_id").agg(F.count_distinct("site_id").alias("sites"))

    last_closed = F.col("month_start") == date_lit(add_months(month_of(run_ts), -1))
    figures = [f"{kind}_{m}" for m in act.MEASURES for kind in ("rolling_12m", "yoy")]
    active = F.greatest(*[F.coalesce(f"sum_{m}", F.lit(0)) for m in act.MEASURES]) > 0
    activity = account_rolling_metrics(spark, data_dir, run_ts).groupBy("crm_account_id").agg(
        *[F.max(F.when(last_closed, F.col(c))).alias(c) for c in figures],
        F.max(F.when(active, F.col("month_start"))).alias("last_active_month"))

    is_open = ~F.coalesce("stage", F.lit("")).isin("Closed Won", "Closed Lost")
    upcoming = F.col("close_date") >= ts_lit(run_ts).cast("date")
    deals = (src.opportunity.where(F.col("account_id").isNotNull()).groupBy(F.col("account_id").alias("crm_account_id"))
             .agg(F.count_if(is_open).alias("open_deals"),
                  F.min(F.when(is_open & upcoming, F.col("close_date"))).alias("next_close_date")))
    declining = sum((F.when(F.col(f"yoy_{m}") < 0, 1).otherwise(0) for m in act.MEASURES), F.lit(0))
    return (sites.join(activity, "crm_account_id", "left").join(deals, "crm_account_id", "full")
            .select("crm_account_id", F.coalesce("sites", F.lit(0)).alias("sites"), *figures,
                    declining.alias("declining_measures"), "last_active_month",
                    F.coalesce("open_deals", F.lit(0)).alias("open_deals"), "next_close_date"))


def closed_deal_activity(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Won and lost deals of accounts with sites, with the sites' activity in the three months before and after closing.

    The month of closing counts in neither. A sum is NULL unless all its months are closed and since 2020. Totals are
    gathered per account, one entry a month, so the deals are joined once.
    """
    month, current = F.col("month_start"), date_lit(month_of(run_ts))
    sums = account_monthly_sums(spark, data_dir, run_ts).where(F.col("crm_account_id").isNotNull())
    quarter = Window.partitionBy("crm_account_id").orderBy("month_start").rowsBetween(-2, Window.currentRow)
    totals = sums.select(
        "crm_account_id", "month_start", (F.count(F.lit(1)).over(quarter) == 3).alias("whole"),
        F.struct(*[F.sum(f"sum_{m}").over(quarter).alias(m) for m in act.MEASURES]).alias("total"))
    by_account = totals.groupBy("crm_account_id").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("whole") & (month < current), F.struct("month_start", "total")))).alias("until"))

    deals = Sources(spark, data_dir).opportunity.where(
        F.col("stage").isin("Closed Won", "Closed Lost") & F.col("close_date").isNotNull())
    deals = deals.select("opportunity_id", F.col("account_id").alias("crm_account_id"), month_start("close_date").alias("close_month"),
                         (F.col("stage") == "Closed Won").alias("won")).join(by_account, "crm_account_id")
    before, after = (F.try_element_at("until", F.add_months("close_month", k)) for k in (-1, 3))
    return deals.select("opportunity_id", "crm_account_id", "close_month", "won", *[
        total[m].alias(f"{side}_{m}") for m in act.MEASURES for side, total in (("before", before), ("after", after))])


def site_cohort_retention(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Of the sites opened in each month since 2020, how many have any activity in each closed month from then on."""
    current = month_of(run_ts)
    last = date_lit(add_months(current, -1))
    src = Sources(spark, data_dir)
    opened = src.sites.select("site_id", month_start("created_at").alias("cohort_month")).where(
        F.col("cohort_month").between(date_lit(act.METRICS_START), last))
    counts = act.site_month_counts(src, act.METRICS_START, current)
    active = (counts.where(F.greatest(*act.MEASURES) > 0).join(opened, "site_id").where("month_start >= cohort_month")
              .groupBy("cohort_month", "month_start").agg(F.count(F.lit(1)).alias("active_sites")))
    months = F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    cohorts = opened.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("sites")).select("*", months)
    found = cohorts.join(active, ["cohort_month", "month_start"], "left").fillna(0, ["active_sites"])
    return found.select("cohort_month", F.months_between("month_start", "cohort_month").cast("int").alias("months_since"),
                        "sites", "active_sites", (F.col("active_sites") / F.col("sites")).alias("retention"))


# ---------------------------------------------------------- data checks

def site_account_map_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct site-to-CRM-account links of known sites, with each site's account count."""
    src = Sources(spark, data_dir)
    links = (
        src.site_account_map.select("site_id", "crm_account_id").distinct()
        .join(src.sites.select("site_id"), "site_id", "left_semi")
    )
    per_site = links.groupBy("site_id").agg(F.count_distinct("crm_account_id").alias("site_accounts"))
    return links.join(per_site, "site_id")


def unmapped_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites with no CRM account mapping; their activity pools under a NULL account."""
    src = Sources(spark, data_dir)
    return (
        src.sites.select("site_id", F.col("name").alias("site_name"))
        .join(src.site_account_map.select("site_id"), "site_id", "left_anti")
    )


def site_hierarchy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose tenant account or company is missing, with the first gap that applies."""
    src = Sources(spark, data_dir)
    acc = src.accounts.select(F.col("account_id").alias("_acc"), "company_id", F.lit(True).alias("_known"))
    joined = src.sites.select("site_id", "account_id").join(acc, F.col("account_id") == F.col("_acc"), "left")
    gap = (
        F.when(F.col("account_id").isNull(), "no_account")
        .when(F.col("_known").isNull(), "unknown_account")
        .when(F.col("company_id").isNull(), "no_company")
    )
    return joined.select("site_id", gap.alias("gap")).where(F.col("gap").isNotNull())


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fact table and creation month, and how many synced after the month closed."""
    src = Sources(spark, data_dir)
    parts = []
    for name in FACT_TABLES:
        df = src.table(name)
        month = month_start("created_at")
        late = (F.col("synced_at") >= F.add_months(month, 1).cast("timestamp_ntz")).cast("long")
        parts.append(df.select(F.lit(name).alias("table"), month.alias("month_start"), late.alias("_late")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table", "month_start").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_late").alias("late_rows")
    )


def activity_drop_report(spark: SparkSession, data_dir: str, run_ts: DateLike = DEFAULT_RUN_TS) -> DataFrame:
    """Qualifying activity rows the site metrics do not count, by measure and first reason."""
    src = Sources(spark, data_dir)
    known = src.sites.select(F.col("site_id").alias("_known_site")).distinct()
    end = ts_lit(add_months(month_of(run_ts), 2))
    start = ts_lit(act.METRICS_START)
    parts = []
    produced = src.productions.select("pallet_id").where(F.col("pallet_id").isNotNull()).distinct()
    pallets = (
        src.pallets.join(produced, "pallet_id", "left_semi")
        .select(F.lit("finished_good_pallets_produced").alias("measure"), "site_id", "created_at")
    )
    parts.append(pallets)
    for m in act.row_measures():
        q = src.table(m.table).where(m.where)
        if m.counted:
            q = q.where(F.col(m.counted).isNotNull())
        parts.append(q.select(F.lit(m.name).alias("measure"), "site_id", "created_at"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    # Pre-aggregate to one row per measure, site and time bucket before the site lookup,
    # so the join sees at most a few rows per site instead of every fact row.
    bucket = F.when(F.col("created_at") < start, "before_start").when(F.col("created_at") >= end, "after_end")
    per_site = stacked.groupBy("measure", "site_id", bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    tagged = per_site.join(known, F.col("site_id") == F.col("_known_site"), "left")
    reason = (
        F.when(F.col("site_id").isNull(), "null_site")
        .when(F.col("_known_site").isNull(), "unknown_site")
        .otherwise(F.col("_bucket"))
    )
    return (
        tagged.select("measure", reason.alias("reason"), "_n")
        .where(F.col("reason").isNotNull())
        .groupBy("measure", "reason")
        .agg(F.sum("_n").alias("rows"))
    )


# ---------------------------------------------------------- SQL statements
# The same results in plain SQL over the source tables, with the default
# parameters written in. Used by the tests as independent checks.

MONTHLY_PALLETS_PRODUCED_SQL = """
SELECT p.site_id, CAST(date_trunc('month', p.created_at) AS DATE) AS month_start,
       COUNT(DISTINCT CASE WHEN p.pallet_id IN (SELECT pallet_id FROM productions WHERE pallet_id IS NOT NULL)
                           THEN p.pallet_id END) AS pallets_produced
FROM pallets p
WHERE p.created_at >= TIMESTAMP '2020-01-01'
GROUP BY 1, 2
"""

SITE_MONTH_GRID_SQL = """
SELECT s.site_id, CAST(g.generate_series AS DATE) AS month_start
FROM sites s CROSS JOIN generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) g
"""

MONTH_SPINE_SQL = """
WITH latest AS (
  SELECT max(t) AS run_ts FROM (
    SELECT max(synced_at) AS t FROM inbound_transfers UNION ALL SELECT max(synced_at) FROM outbound_transfers
    UNION ALL SELECT max(synced_at) FROM work_orders UNION ALL SELECT max(synced_at) FROM pallets
    UNION ALL SELECT max(synced_at) FROM productions UNION ALL SELECT max(synced_at) FROM shipments
    UNION ALL SELECT max(synced_at) FROM receipts))
SELECT CAST(g.generate_series AS DATE) AS month_start
FROM latest, generate_series(TIMESTAMP '2020-01-01',
                             CAST(date_trunc('month', latest.run_ts) + INTERVAL 1 MONTH AS TIMESTAMP),
                             INTERVAL 1 MONTH) g
"""

SITE_ACCOUNT_MAP_CLEAN_SQL = """
WITH links AS (
  SELECT DISTINCT site_id, crm_account_id FROM site_account_map WHERE site_id IN (SELECT site_id FROM sites))
SELECT l.site_id, l.crm_account_id, c.site_accounts
FROM links l JOIN (SELECT site_id, COUNT(DISTINCT crm_account_id) AS site_accounts FROM links GROUP BY 1) c
  ON c.site_id = l.site_id
"""

UNMAPPED_SITES_SQL = """
SELECT site_id, name AS site_name FROM sites
WHERE NOT EXISTS (SELECT 1 FROM site_account_map m WHERE m.site_id = sites.site_id)
"""

SITE_HIERARCHY_GAPS_SQL = """
SELECT * FROM (
  SELECT s.site_id,
    CASE WHEN s.account_id IS NULL THEN 'no_account'
         WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id) THEN 'unknown_account'
         WHEN (SELECT max(CASE WHEN a.company_id IS NULL THEN 1 ELSE 0 END) FROM accounts a
               WHERE a.account_id = s.account_id) = 1 THEN 'no_company'
    END AS gap
  FROM sites s) WHERE gap IS NOT NULL
"""

LATE_ARRIVALS_BY_MONTH_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", CAST(date_trunc('month', created_at) AS DATE) AS month_start, COUNT(*) AS rows,
  CAST(SUM(CASE WHEN synced_at >= date_trunc('month', created_at) + INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS BIGINT)
  AS late_rows
FROM {t} GROUP BY 1, 2"""
    for t in ("inbound_transfers", "outbound_transfers", "work_orders", "pallets", "productions",
              "shipments", "receipts"))

ACTIVITY_DROP_REPORT_SQL = """
WITH q AS (
  SELECT 'finished_good_pallets_produced' AS measure, site_id, created_at FROM pallets
    WHERE pallet_id IN (SELECT pallet_id FROM productions WHERE pallet_id IS NOT NULL)
  UNION ALL SELECT 'shipments_shipped', site_id, created_at FROM shipments WHERE shipped = TRUE
  UNION ALL SELECT 'receipts_received', site_id, created_at FROM receipts WHERE status = 'completed'
  UNION ALL SELECT 'work_orders_created', site_id, created_at FROM work_orders WHERE work_order_id IS NOT NULL
  UNION ALL SELECT 'ist_count', site_id, created_at FROM inbound_transfers
    WHERE transfer_status = 'completed' AND inbound_stock_transfer_id IS NOT NULL
  UNION ALL SELECT 'ost_count', site_id, created_at FROM outbound_transfers
    WHERE status = 1 AND outbound_stock_transfer_id IS NOT NULL),
r AS (
  SELECT measure,
    CASE WHEN site_id IS NULL THEN 'null_site'
         WHEN site_id NOT IN (SELECT site_id FROM sites) THEN 'unknown_site'
         WHEN created_at < TIMESTAMP '2020-01-01' THEN 'before_start'
         WHEN created_at >= TIMESTAMP '2027-02-01' THEN 'after_end' END AS reason
  FROM q)
SELECT measure, reason, COUNT(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""

SITE_COHORT_RETENTION_SQL = """
WITH facts AS (
    SELECT site_id, created_at FROM pallets WHERE pallet_id IN (SELECT pallet_id FROM productions)
    UNION ALL SELECT site_id, created_at FROM shipments WHERE shipped
    UNION ALL SELECT site_id, created_at FROM receipts WHERE status = 'completed'
    UNION ALL SELECT site_id, created_at FROM work_orders WHERE work_order_id IS NOT NULL
    UNION ALL SELECT site_id, created_at FROM inbound_transfers
        WHERE transfer_status = 'completed' AND inbound_stock_transfer_id IS NOT NULL
    UNION ALL SELECT site_id, created_at FROM outbound_transfers WHERE status = 1 AND outbound_stock_transfer_id IS NOT NULL),
opened AS (
    SELECT site_id, date_trunc('month', created_at)::DATE AS cohort_month FROM sites
    WHERE created_at >= DATE '2020-01-01' AND created_at < DATE '2026-12-01'),
months AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-11-01', INTERVAL 1 MONTH))::DATE AS month_start),
active AS (SELECT DISTINCT site_id, date_trunc('month', created_at)::DATE AS month_start FROM facts)
SELECT cohort_month, datediff('month', cohort_month, month_start)::INT AS months_since, count(*) AS sites,
    count(active.site_id) AS active_sites, count(active.site_id) / count(*) AS retention
FROM opened JOIN months ON month_start >= cohort_month LEFT JOIN active USING (site_id, month_start)
GROUP BY cohort_month, month_start
"""
