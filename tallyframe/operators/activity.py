"""Site activity: hierarchy, monthly counts and the zero-filled site-month table.

Plan shape of :func:`site_monthly_metrics` (see ``explain("formatted")``):

* each fact table is scanned once with its status and time-range filters
  pushed into the Parquet reader and only ``site_id``/``created_at``/id read;
* the six measures are stacked with ``unionByName`` and aggregated in ONE
  ``groupBy(site_id, month_start)``, whose partial aggregation runs before the
  shuffle, so a hot site (one site may hold a third of the rows) reaches the
  shuffle as one row per map task and month;
* produced pallets are a semi join of pallets to productions keyed by
  pallet_id (unique in pallets, so each produced pallet counts once);
* the site x month grid is generated per site row with ``sequence`` (no join);
* the grid is left-joined to the aggregate on (site_id, month_start).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.calendars import month_spine
from tallyframe.functions.expressions import DateLike, add_months, date_lit, month_of, month_start, to_datetime, ts_lit
from tallyframe.operators.relational import key_filter, possibly_in
from tallyframe.sources.tables import Sources

# Facts are counted from this month on.
METRICS_START = "2020-01-01"

MEASURES = (
    "finished_good_pallets_produced",
    "shipments_shipped",
    "receipts_received",
    "work_orders_created",
    "ist_count",
    "ost_count",
)

HIERARCHY_COLUMNS = ("site_name", "account_name", "company_name", "company_id", "account_id", "site_id")
SITE_METRICS_COLUMNS = ("month_start",) + HIERARCHY_COLUMNS + MEASURES


@dataclass(frozen=True)
class RowMeasure:
    """A measure that counts qualifying rows of one fact table.

    ``where`` selects the rows that qualify; ``counted`` is the column whose
    non-NULL values are counted (``None`` counts every qualifying row).
    """

    name: str
    table: str
    where: Column
    counted: str | None


def row_measures() -> tuple[RowMeasure, ...]:
    """The five row-count measures, in output order (pallets are separate)."""
    return (
        RowMeasure("shipments_shipped", "shipments", F.col("shipped") == F.lit(True), None),
        RowMeasure("receipts_received", "receipts", F.col("status") == F.lit("completed"), None),
        RowMeasure("work_orders_created", "work_orders", F.lit(True), "work_order_id"),
        RowMeasure("ist_count", "inbound_transfers",
                   F.col("transfer_status") == F.lit("completed"), "inbound_stock_transfer_id"),
        RowMeasure("ost_count", "outbound_transfers", F.col("status") == F.lit(1), "outbound_stock_transfer_id"),
    )


def measure_by_name(name: str) -> RowMeasure:
    """The row-count measure with this output name."""
    for m in row_measures():
        if m.name == name:
            return m
    raise KeyError(name)


def produced_pallets(pallets: DataFrame, productions: DataFrame) -> DataFrame:
    """Pallets with at least one production row: ``site_id, month_start, pallet_id``.

    ``pallet_id`` is unique in the pallets table, so the semi join yields each
    produced pallet once however many production rows it has; no distinct
    (and no extra shuffle of pallets) is needed.
    """
    produced = productions.select("pallet_id").where(F.col("pallet_id").isNotNull())
    return (
        pallets.select("pallet_id", "site_id", month_start("created_at").alias("month_start"))
        .join(produced, "pallet_id", "left_semi")
    )


def monthly_row_counts(df: DataFrame, measure: RowMeasure) -> DataFrame:
    """Rows per (site_id, month_start) that pass the measure's filter.

    One row per group with at least one qualifying row; the value counts the
    non-NULL ids (or rows), so it may be 0.
    """
    counted = F.count(F.col(measure.counted)) if measure.counted else F.count(F.lit(1))
    return (
        df.where(measure.where)
        .groupBy("site_id", month_start("created_at").alias("month_start"))
        .agg(counted.alias(measure.name))
    )


def monthly_pallet_counts(pallets: DataFrame, productions: DataFrame) -> DataFrame:
    """Distinct produced pallets per (site_id, month_start) of the pallet rows.

    One row per group holding at least one pallet; groups whose pallets have
    no production row give 0. Productions are reduced to distinct pallet ids
    (map-side) before the join, and pallet ids are unique in pallets, so each
    pallet meets at most one row and a plain count is exact.
    """
    produced = productions.select("pallet_id").where(F.col("pallet_id").isNotNull()).distinct()
    flagged = (
        pallets.select("pallet_id", "site_id", month_start("created_at").alias("month_start"))
        .join(produced.withColumn("_produced", F.lit(True)), "pallet_id", "left")
    )
    return flagged.groupBy("site_id", "month_start").agg(
        F.count(F.when(F.col("_produced"), F.col("pallet_id"))).alias("pallets_produced")
    )


def stacked_activity(src: Sources, lower: DateLike | None, upper: DateLike | None) -> DataFrame:
    """All six measures as one narrow stream: ``site_id, month_start, <measure>...``.

    Each input row contributes to exactly one measure column; the others are NULL.
    """
    parts = []
    pallets, productions = src.created("pallets", lower, upper), src.productions
    if lower is not None and to_datetime(lower) > to_datetime(METRICS_START):
        # Few pallets: the filter keeps the productions of all others from being moved for the join.
        productions = possibly_in(productions, key_filter(pallets, "pallet_id"), "pallet_id")
    parts.append(
        produced_pallets(pallets, productions)
        .select("site_id", "month_start", F.lit(1).cast("long").alias("finished_good_pallets_produced"))
    )
    for m in row_measures():
        facts = src.created(m.table, lower, upper).where(m.where)
        value = F.col(m.counted).isNotNull().cast("long") if m.counted else F.lit(1).cast("long")
        parts.append(facts.select("site_id", month_start("created_at").alias("month_start"), value.alias(m.name)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.where(F.col("site_id").isNotNull())


def site_month_counts(src: Sources, lower: DateLike | None, upper: DateLike | None) -> DataFrame:
    """Sparse counts: one row per (site_id, month_start) with any fact, six measures."""
    return stacked_activity(src, lower, upper).groupBy("site_id", "month_start").agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )


def changed_site_months(src: Sources, since: DateLike) -> DataFrame:
    """(site_id, month_start) pairs whose counts may have changed by rows synced after ``since``.

    A pallet counts once it has a production row, so a new production row touches the month of its pallet.
    """
    def recent(name: str) -> DataFrame:
        return src.rows_between(name, "synced_at", since, None).where(F.col("synced_at") > ts_lit(since))

    produced = recent("productions").where(F.col("pallet_id").isNotNull()).select("pallet_id")
    pallets = possibly_in(src.pallets, key_filter(produced, "pallet_id"), "pallet_id")
    facts = [recent("pallets"), pallets.join(produced, "pallet_id", "left_semi")]
    facts += [recent(m.table).where(m.where) for m in row_measures()]
    keys = [f.select("site_id", month_start("created_at").alias("month_start")) for f in facts]
    return reduce(DataFrame.union, keys).where(F.col("site_id").isNotNull()).distinct()


def flatten_site_hierarchy(sites: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each site with its tenant account and company; NULL where the account is missing."""
    acc = accounts.select(
        F.col("account_id").alias("_acc_id"),
        F.col("name").alias("account_name"),
        "company_id",
        "company_name",
    )
    return (
        sites.select("site_id", F.col("name").alias("site_name"), F.col("account_id").alias("_site_acc"))
        .join(acc, F.col("_site_acc") == F.col("_acc_id"), "left")
        .select(
            "site_id", "site_name", F.col("_acc_id").alias("account_id"), "account_name",
            "company_id", "company_name",
        )
    )


def metrics_months(spark: SparkSession, run_ts: DateLike, start: DateLike = METRICS_START) -> DataFrame:
    """Month starts from ``start`` through the month after ``run_ts``."""
    return month_spine(spark, start, run_ts)


def period_grid(entities: DataFrame, run_ts: DateLike, start: DateLike = METRICS_START) -> DataFrame:
    """Every entity in every month from ``start`` through the month after ``run_ts``.

    Each entity row generates its own months with ``sequence``, so the grid is
    built in the entities' partitions with no join and no shuffle.
    """
    lo = date_lit(month_of(start))
    hi = date_lit(add_months(month_of(run_ts), 1))
    months = F.sequence(lo, F.greatest(lo, hi), F.expr("INTERVAL 1 MONTH"))
    return entities.select("*", F.explode(months).alias("month_start"))


def densify(grid: DataFrame, measures: DataFrame, keys: list[str], columns: tuple[str, ...],
            fill: int = 0) -> DataFrame:
    """Left-join sparse measures onto the grid and fill the gaps with ``fill``."""
    joined = grid.join(measures, keys, "left")
    return joined.select(
        *[c for c in grid.columns],
        *[F.coalesce(F.col(c), F.lit(fill).cast("long")).alias(c) for c in columns],
    )


def site_monthly_metrics(src: Sources, run_ts: DateLike, start: DateLike = METRICS_START,
                         sites: DataFrame | None = None) -> DataFrame:
    """Six activity counts for every site and month, zero-filled, with hierarchy names.

    Months run from ``start`` through the month after ``run_ts``'s month; facts
    with a NULL or unknown site or outside those months are not counted.
    ``sites`` limits the result to some sites.
    """
    upper = add_months(month_of(run_ts), 2)
    counts = site_month_counts(src, start, upper)
    grid = period_grid(flatten_site_hierarchy(src.sites if sites is None else sites, src.accounts), run_ts, start)
    dense = densify(grid, counts, ["site_id", "month_start"], MEASURES)
    return dense.select(*SITE_METRICS_COLUMNS)


def site_month_grid(sites: DataFrame, spark: SparkSession, run_ts: DateLike,
                    start: DateLike = METRICS_START) -> DataFrame:
    """Every site in every month from ``start`` through the month after the run."""
    return period_grid(sites.select("site_id"), run_ts, start)
