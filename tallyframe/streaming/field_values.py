"""Latest value of every deal field, maintained from a stream of change-log rows.

The change log arrives as a stream in any order and may deliver a row twice.
A streaming de-duplication on ``id`` (state of seen ids) feeds an update-mode
aggregation per (deal, field) that keeps the newest value by
``(createddate, id)`` and the number of distinct changes. Each micro-batch
emits the current values of the keys it changed; they are stored per batch
(exactly once) and the current table is the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sources.sinks import fresh_folder
from tallyframe.sources.tables import Sources
from tallyframe.streaming.feeds import BatchLog, land, stream_of

KEYS = ["opportunity_id", "field"]
OUTPUT_SCHEMA = T.StructType([
    T.StructField("opportunity_id", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("changes", T.LongType()),
])


def field_value_updates(changes: DataFrame) -> DataFrame:
    """Streaming plan: de-duplicate by id, then newest value and change count per key."""
    return (
        changes.dropDuplicates(["id"])
        .groupBy(*KEYS)
        .agg(
            F.max_by(F.struct(F.col("new_value").alias("value"), F.col("createddate").alias("changed_at")),
                     F.struct("createddate", "id")).alias("_latest"),
            F.count(F.lit(1)).alias("changes"),
        )
        .select(*KEYS, "_latest.value", "_latest.changed_at", "changes")
    )


def run_until_caught_up(spark: SparkSession, landing: str, checkpoint: str, out: BatchLog) -> None:
    """Process everything delivered so far, then stop (restartable from the checkpoint)."""
    query = (
        field_value_updates(stream_of(spark, landing, "field_history"))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: out.write_batch(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_values(out: BatchLog) -> DataFrame:
    """The maintained table: the newest emitted row per (deal, field)."""
    rows = out.read_rows(OUTPUT_SCHEMA)
    w = Window.partitionBy(*KEYS).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def stream_current_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log as a stream in three shuffled deliveries plus a repeated one.

    The query stops after the first two deliveries and resumes from its
    checkpoint for the rest; the repeated delivery changes nothing.
    """
    root = fresh_folder(spark, "stream-fields")
    landing, out = f"{root}/landing", BatchLog(spark, f"{root}/updates")
    log = Sources(spark, data_dir).field_history
    part = F.pmod(F.xxhash64("id"), F.lit(3))
    land(log.where(part == 0), landing, "field_history", "d000")
    land(log.where(part == 1), landing, "field_history", "d001")
    run_until_caught_up(spark, landing, f"{root}/checkpoint", out)
    land(log.where(part == 2), landing, "field_history", "d002")
    land(log.where(part == 0), landing, "field_history", "d003")
    run_until_caught_up(spark, landing, f"{root}/checkpoint", out)
    return current_values(out)
