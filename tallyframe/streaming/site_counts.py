"""Per-site monthly activity counts, kept current as fact rows stream in.

Fact rows arrive in replication (``synced_at``) order, late rows included;
each updates the month it was created in. Two streaming queries:

1. *produced pallets*: pallets joined to productions de-duplicated on
   pallet_id (a stream-stream inner join, append mode), so a pallet is
   emitted exactly once, when the later of its two rows arrives; the output
   goes to a file sink, which is exactly-once;
2. *counts*: the five row measures and the produced pallets, stacked and
   aggregated per (site, month) in update mode; each micro-batch's changed
   keys are stored per batch (exactly once).

The current table is the newest stored row per key, restricted to known
sites and non-zero rows. Both queries stop and resume from checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.expressions import month_start, ts_lit
from tallyframe.operators.activity import MEASURES, METRICS_START, row_measures
from tallyframe.sources.sinks import fresh_folder
from tallyframe.sources.tables import FACT_TABLES, Sources
from tallyframe.streaming.feeds import BatchLog, stream_of

KEYS = ["site_id", "month_start"]
PRODUCED_SCHEMA = T.StructType([
    T.StructField("pallet_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("month_start", T.DateType()),
])
COUNTS_SCHEMA = T.StructType(
    [T.StructField("site_id", T.LongType()), T.StructField("month_start", T.DateType())]
    + [T.StructField(m, T.LongType()) for m in MEASURES])

# Replication-time boundaries between deliveries of the replay.
DELIVERY_CUTS = ("2022-01-01", "2024-01-01", "2025-07-01", "2026-07-01")
# Deliveries processed before the replay stops and resumes from its checkpoint.
FIRST_LEG = 3


def produced_pallets_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Streaming plan: each pallet from 2020 on, once, when it and a production row have both arrived."""
    pallets = stream_of(spark, landing, "pallets").where(F.col("created_at") >= ts_lit(METRICS_START))
    produced = (
        stream_of(spark, landing, "productions").select("pallet_id")
        .where(F.col("pallet_id").isNotNull()).dropDuplicates(["pallet_id"])
    )
    return pallets.join(produced, "pallet_id").select(
        "pallet_id", "site_id", month_start("created_at").alias("month_start"))


def count_updates(spark: SparkSession, landing: str, produced_dir: str) -> DataFrame:
    """Streaming plan: stacked contributions aggregated per (site, month)."""
    parts = [
        spark.readStream.schema(PRODUCED_SCHEMA).parquet(produced_dir)
        .select("site_id", "month_start", F.lit(1).cast("long").alias("finished_good_pallets_produced"))
    ]
    for m in row_measures():
        facts = stream_of(spark, landing, m.table).where(F.col("created_at") >= ts_lit(METRICS_START))
        value = F.col(m.counted).isNotNull().cast("long") if m.counted else F.lit(1).cast("long")
        parts.append(facts.where(m.where).select(
            "site_id", month_start("created_at").alias("month_start"), value.alias(m.name)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return (
        stacked.where(F.col("site_id").isNotNull())
        .groupBy(*KEYS)
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES])
    )


def run_until_caught_up(spark: SparkSession, root: str, out: BatchLog) -> None:
    """Run both queries over everything delivered so far, then stop (restartable from checkpoints)."""
    landing, produced_dir = f"{root}/landing", f"{root}/produced"
    first = (
        produced_pallets_stream(spark, landing).writeStream.format("parquet")
        .option("path", produced_dir).option("checkpointLocation", f"{root}/checkpoint/produced")
        .outputMode("append").trigger(availableNow=True).start()
    )
    first.awaitTermination()
    second = (
        count_updates(spark, landing, produced_dir).writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: out.write_batch(df, batch_id))
        .option("checkpointLocation", f"{root}/checkpoint/counts")
        .trigger(availableNow=True).start()
    )
    second.awaitTermination()


def current_counts(spark: SparkSession, out: BatchLog, sites: DataFrame) -> DataFrame:
    """The maintained table: newest row per key, known sites, at least one non-zero measure."""
    rows = out.read_rows(COUNTS_SCHEMA)
    w = Window.partitionBy(*KEYS).orderBy(F.col("batch_id").desc())
    latest = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")
    nonzero = None
    for m in MEASURES:
        c = F.col(m) != 0
        nonzero = c if nonzero is None else nonzero | c
    return latest.join(sites.select("site_id"), "site_id", "left_semi").where(nonzero).select(
        *KEYS, *MEASURES)


def stream_site_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact tables as streams in synced_at order, stopping once midway."""
    root = fresh_folder(spark, "stream-sites")
    src = Sources(spark, data_dir)
    out = BatchLog(spark, f"{root}/updates")
    cuts = [ts_lit(c) for c in DELIVERY_CUTS]
    landing = f"{root}/landing"
    deliveries = [[] for _ in range(len(cuts) + 1)]
    for name in FACT_TABLES:
        deliveries_of = _split(src.table(name), cuts)
        for i, part in enumerate(deliveries_of):
            deliveries[i].append((name, part))
    for i, batch in enumerate(deliveries):
        for name, part in batch:
            part.write.mode("errorifexists").parquet(f"{landing}/{name}/d{i:03d}")
        if i + 1 == FIRST_LEG or i + 1 == len(deliveries):
            run_until_caught_up(spark, root, out)
    return current_counts(spark, out, src.sites)


def _split(df: DataFrame, cuts) -> list[DataFrame]:
    parts, lower = [], None
    for cut in [*cuts, None]:
        part = df
        if lower is not None:
            part = part.where(F.col("synced_at") >= lower)
        if cut is not None:
            part = part.where(F.col("synced_at") < cut)
        parts.append(part)
        lower = cut
    return parts
