"""Period comparisons: site lags, CRM-account roll-ups and rolling 12-row totals.

Windows here partition by site or by CRM account and order by month; each
partition holds one row per month of the calendar (about 85 rows over seven
years), so no window partition grows with the fact tables. All lags of one
step share a single window spec, which Spark evaluates with one shuffle and
one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.expressions import DateLike, date_lit, month_of, pct_change, pct_change_or_zero
from tallyframe.operators.activity import MEASURES

ACCOUNT_KEYS = ("crm_account_id", "month_start")


def site_period_lags(site_metrics: DataFrame, offsets: tuple[int, int] = (1, 12)) -> DataFrame:
    """Each site's measures beside their values ``offsets`` rows (months) earlier.

    Rows are one per site and month on a dense grid, so row offsets are month
    offsets; the first months have NULL lags.
    """
    w = Window.partitionBy("site_id").orderBy("month_start")
    short, long_ = offsets
    cols = [F.col("site_id"), F.col("month_start")]
    for m in MEASURES:
        cols += [
            F.col(m),
            F.lag(m, short).over(w).alias(f"prev_{m}"),
            F.lag(m, long_).over(w).alias(f"prev_year_{m}"),
        ]
    return site_metrics.select(*cols)


def site_account_pairs(sites: DataFrame, site_account_map: DataFrame) -> DataFrame:
    """Distinct (site_id, crm_account_id) for known sites, plus (site, NULL) when unmapped."""
    known = sites.select("site_id").distinct()
    mapped = site_account_map.select("site_id", "crm_account_id").distinct().join(known, "site_id", "left_semi")
    unmapped = (
        known.join(site_account_map.select("site_id"), "site_id", "left_anti")
        .select("site_id", F.lit(None).cast("string").alias("crm_account_id"))
    )
    return mapped.unionByName(unmapped)


def account_monthly_sums(site_metrics: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sum each measure per CRM account and month; a site with two accounts counts in both."""
    return (
        site_metrics.join(pairs, "site_id", "inner")
        .groupBy(*ACCOUNT_KEYS)
        .agg(*[F.sum(m).alias(f"sum_{m}") for m in MEASURES])
    )


def account_period_metrics(site_metrics: DataFrame, pairs: DataFrame) -> DataFrame:
    """Summed site counts per CRM account and month with prior-month and prior-year values.

    Lags are taken per site (on the dense site-month grid) and then summed over
    the account's sites: a ratio of sums, never an average of ratios.
    """
    lagged = site_period_lags(site_metrics)
    aggs = []
    for m in MEASURES:
        aggs += [
            F.sum(m).alias(f"sum_{m}"),
            F.sum(f"prev_{m}").alias(f"prev_{m}"),
            F.sum(f"prev_year_{m}").alias(f"prev_year_{m}"),
        ]
    summed = lagged.join(pairs, "site_id", "inner").groupBy(*ACCOUNT_KEYS).agg(*aggs)
    out = [F.col(c) for c in ACCOUNT_KEYS]
    for m in MEASURES:
        cur = F.col(f"sum_{m}")
        out += [
            cur,
            F.col(f"prev_{m}"),
            F.col(f"prev_year_{m}"),
            pct_change(cur, F.col(f"prev_{m}")).alias(f"mom_{m}"),
            pct_change(cur, F.col(f"prev_year_{m}")).alias(f"yoy_{m}"),
        ]
    return summed.select(*out)


def months_before(df: DataFrame, run_ts: DateLike, include_current: bool = False) -> DataFrame:
    """Keep months before the run's month (closed months), or up to it."""
    cur = date_lit(month_of(run_ts))
    return df.where(F.col("month_start") <= cur) if include_current else df.where(F.col("month_start") < cur)


def rolling_totals(df: DataFrame, keys: list[str], order: str, measures: list[str], rows: int = 12,
                   prefix: str = "rolling_12m_") -> DataFrame:
    """Sum of this row and the ``rows - 1`` rows before it; short frames at the start count."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.select("*", *[F.sum(m).over(w).alias(f"{prefix}{m.removeprefix('sum_')}") for m in measures])


def account_rolling_metrics(period_metrics: DataFrame, lag: int = 11) -> DataFrame:
    """Rolling 12-row totals per CRM account with their change ``lag`` rows earlier.

    ``lag=11`` compares with the total 11 rows earlier (the windows overlap by one
    month); ``lag=12`` compares with the total exactly twelve months earlier.
    Zero bases give 0, NULL bases NULL.
    """
    base = period_metrics.select(*ACCOUNT_KEYS, *[f"sum_{m}" for m in MEASURES])
    rolled = rolling_totals(base, ["crm_account_id"], "month_start", [f"sum_{m}" for m in MEASURES])
    w = Window.partitionBy("crm_account_id").orderBy("month_start")
    out = [F.col(c) for c in ACCOUNT_KEYS]
    for m in MEASURES:
        roll = F.col(f"rolling_12m_{m}")
        prev = F.lag(roll, lag).over(w)
        out += [
            F.col(f"sum_{m}"),
            roll,
            prev.alias(f"prev_year_rolling_12m_{m}"),
            pct_change_or_zero(roll, prev).alias(f"yoy_{m}"),
        ]
    return rolled.select(*out)


def account_rolling_12m_sums(account_sums: DataFrame) -> DataFrame:
    """Twelve-row rolling totals of account monthly sums."""
    rolled = rolling_totals(account_sums, ["crm_account_id"], "month_start", [f"sum_{m}" for m in MEASURES])
    return rolled.select(*ACCOUNT_KEYS, *[f"rolling_12m_{m}" for m in MEASURES])


def hierarchy_rollup(site_metrics: DataFrame, key: str) -> DataFrame:
    """Site metrics summed per tenant account or company and month (NULL is one group)."""
    return site_metrics.groupBy(key, "month_start").agg(
        F.count(F.lit(1)).alias("sites"), *[F.sum(m).alias(m) for m in MEASURES]
    )


def latest_version(df: DataFrame, keys: list[str], version: str = "updated_at") -> DataFrame:
    """The newest row per key by ``version`` (NULL keys group together)."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
