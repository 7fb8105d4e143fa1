"""Landing folders that stream sources read, and the per-batch output log.

A replay splits a table into consecutive deliveries (files written one after
another into ``<landing>/<table>/<delivery>``); the streaming queries read
``<landing>/<table>/*`` with Spark's file source, so each delivery is picked
up by the next trigger. Stopping after a delivery and restarting from the
checkpoint is how a stop-and-resume is exercised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sources.sinks import VersionedLog
from tallyframe.sources.tables import SCHEMAS

TRIGGER_BYTES = 1 << 30


def land(df: DataFrame, landing: str, table: str, delivery: str) -> None:
    """Write one delivery of a table into its landing folder."""
    df.write.mode("errorifexists").parquet(f"{landing}/{table}/{delivery}")


def stream_of(spark: SparkSession, landing: str, table: str, max_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """A streaming read of everything delivered to a table's landing folder, at most ``max_bytes`` a trigger.

    Every trigger stores the state of each partition anew, so many files must not mean many triggers.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(f"{landing}/{table}/*")
    )


class BatchLog(VersionedLog):
    """Per-micro-batch output of an update-mode aggregation.

    Each batch's updated rows (full current values of the changed keys) are
    stored under the batch id; a batch replayed after a failure finds its id
    committed and writes nothing, so the sink is exactly-once.
    """

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id:012d}"
        if any(r.split(".")[0] == f"run-{tag}" for r in self.runs()):
            return
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
            f"{self.root}/run-{tag}.{_attempt()}")

    def read_rows(self, schema: T.StructType) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        runs = self.runs()
        if not runs:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(*[f"{self.root}/{r}" for r in runs])


def _attempt() -> str:
    import uuid

    return uuid.uuid4().hex[:8]
