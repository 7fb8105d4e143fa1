"""Forecast of each site's monthly activity for the coming months, for capacity planning.

A site's level is its monthly mean over the last year, drawn slightly towards
the mean of all sites, which matters for sites that opened lately. The level is
scaled by how the same months of earlier years compared with the year before
them over all sites together, which carries season and growth.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.expressions import DateLike, add_months, date_lit, month_of, month_start, to_datetime, ts_lit
from tallyframe.operators.activity import MEASURES, METRICS_START, site_month_counts
from tallyframe.operators.relational import stage_result
from tallyframe.sources.tables import FACT_TABLES, Sources

MONTHS_AHEAD = 3
YEARS = 3
# Weight of the mean of all sites, in months, and the count at which a season weighs as much as none.
PRIOR_MONTHS = 1
SEASON_COUNT = 100


class KnownBefore(Sources):
    """Source tables with only the facts that happened and were synced before a time."""

    def table(self, name: str) -> DataFrame:
        df, before = super().table(name), ts_lit(self.synced_as_of)
        return df.where((F.col("synced_at") < before) & (F.col("created_at") < before)) if name in FACT_TABLES else df


def _seasons(counts: DataFrame, month: dt.date) -> dict[tuple[str, int], float]:
    """Per measure and month ahead: that month of earlier years against the mean month of the year before each."""
    at = F.col("month_start")
    sums = []
    for m in MEASURES:
        for year in range(1, YEARS + 1):
            then = add_months(month, -12 * year)
            before = (at >= date_lit(add_months(then, -12))) & (at < date_lit(then))
            sums.append(F.sum(F.when(before, F.col(m) / 12)).alias(f"{m}:{year}:mean"))
            sums += [F.sum(F.when(at == date_lit(add_months(then, k)), F.col(m))).alias(f"{m}:{year}:{k}")
                     for k in range(MONTHS_AHEAD)]
    found = counts.agg(*sums).first().asDict()
    # A year counts if the one before it is known as a whole.
    years = [y for y in range(1, YEARS + 1) if add_months(month, -12 * (y + 1)) >= month_of(METRICS_START)]

    def total(m: str, what: str | int) -> float:
        return float(sum(found[f"{m}:{y}:{what}"] or 0 for y in years)) + SEASON_COUNT

    return {(m, k): total(m, k) / total(m, "mean") for m in MEASURES for k in range(MONTHS_AHEAD)}


def site_activity_forecast(spark: SparkSession, data_dir: str, run_ts: DateLike = "2026-07-01") -> DataFrame:
    """Expected counts of the six measures for every site in the run's month and the two after it.

    Only facts known before ``run_ts`` are used, of whole months. Sites without activity get the
    small counts that such sites can expect; without any facts all forecasts are 0.
    """
    src, month = KnownBefore(spark, data_dir, to_datetime(run_ts)), month_of(run_ts)
    counts = stage_result(site_month_counts(src, add_months(month, -12 * (YEARS + 1)), month), "known-counts")
    seasons = _seasons(counts, month)

    year = counts.where(F.col("month_start") >= date_lit(add_months(month, -12))).groupBy("site_id").agg(
        F.min("month_start").alias("first"), *[F.sum(m).alias(m) for m in MEASURES])
    # Some sites have activity from before they were entered.
    since = F.months_between(date_lit(month), F.least(month_start("created_at"), "first")).cast("int")
    own = src.sites.select("site_id", "created_at").join(year, "site_id", "left").fillna(0, list(MEASURES)).select(
        "site_id", F.least(F.greatest(since, F.lit(1)), F.lit(12)).alias("months"), *MEASURES)
    means = own.agg(*[(F.sum(m) / F.sum("months")).alias(m) for m in MEASURES]).first()

    def forecasts(k: int) -> list:
        return [((F.col(m) + F.lit(PRIOR_MONTHS * float(means[m] or 0))) / (F.col("months") + PRIOR_MONTHS)
                 * F.lit(seasons[m, k])).alias(f"forecast_{m}") for m in MEASURES]

    ahead = F.array(*[F.struct(date_lit(add_months(month, k)).alias("month_start"), *forecasts(k)) for k in range(MONTHS_AHEAD)])
    return own.select("site_id", F.inline(ahead))
