"""How many triggers a stream of many small files takes."""

from __future__ import annotations

import os

from tallyframe.sources.tables import SCHEMAS
from tallyframe.streaming.feeds import land, stream_of


def test_many_files_arrive_in_one_trigger(spark, tmp_path):
    landing, seen = str(tmp_path / "landing"), []
    rows = spark.createDataFrame([(k, 1, None, None) for k in range(90)], SCHEMAS["pallets"])
    land(rows.union(rows).repartition(9), landing, "pallets", "d000")
    assert len([f for f in os.listdir(f"{landing}/pallets/d000") if f.endswith(".parquet")]) > 4
    query = (stream_of(spark, landing, "pallets").writeStream.trigger(availableNow=True)
             .foreachBatch(lambda df, batch: seen.append(df.count())).option("checkpointLocation", str(tmp_path / "c")).start())
    query.awaitTermination()
    assert seen == [180]
