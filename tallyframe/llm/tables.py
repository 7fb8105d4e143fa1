"""Shared steps of the corpus operators: stored intermediate tables, key filters, connected groups."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.relational import FILTER_BITS, key_filter, possibly_in
from tallyframe.sources.sinks import fresh_folder


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Every executor can read the files, so the result survives lost executors,
    and later steps do not repeat the work that made it.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Results made in this block send at most ``rows`` rows at a time to Python.

    Spark holds a batch in buffers outside its heap, and Python holds it again,
    so whole texts take less memory in small batches.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def small_table(spark: SparkSession, frame: pd.DataFrame, schema: str) -> DataFrame:
    """``frame`` as part of the plan. From pandas directly, executors would start further Python processes to read it."""
    return spark.createDataFrame(pa.Table.from_pandas(frame, preserve_index=False), schema)


class Shared:
    """A value of bounded size held by every executor. Its classes travel with it, so executors need not have them installed."""

    def __init__(self, spark: SparkSession, value: object):
        self.packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def value(self) -> object:
        """The value, unpacked anew on each call."""
        return cloudpickle.loads(self.packed.value)


def with_row(docs: DataFrame, **keys: Column | str) -> DataFrame:
    """All columns of ``docs`` packed into ``row`` beside the named keys, so that no names can clash."""
    return docs.select(F.struct("*").alias("row"), *[(F.col(c) if isinstance(c, str) else c).alias(n)
                                                     for n, c in keys.items()])


def with_group(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner", parts: int = 16) -> DataFrame:
    """``rows``, which have an ``id``, joined to the one row of ``groups`` with their key.

    The rows of a group are dealt over several tasks by id, so that a very large group weighs on none of them.
    """
    dealt = rows.withColumn("dealt_to", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    copies = groups.withColumn("dealt_to", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [key, "dealt_to"], how).drop("dealt_to")


def filter_bits(keys: int) -> int:
    """Size of a filter that lets few other keys through; at most 32 MB of flags, beyond which it lets more through."""
    return min(max(FILTER_BITS, 1 << (16 * keys).bit_length()), FILTER_BITS << 5)


def connected(edges: DataFrame, label: str = "connected") -> DataFrame:
    """Smallest reachable node of every node in ``edges`` (columns a, b), as (node, root) with node != root.

    Each step hangs the neighbours of a node on the smallest of them, first the
    larger neighbours, then the smaller ones. Components become stars in a
    number of steps that grows with the logarithm of their size. Only node
    pairs are shuffled, and hubs are reduced before the shuffle.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("node != root").distinct(), label)
    while True:
        both = links.union(links.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        low = low.select(F.col("node").alias("hub"), F.least("node", "low").alias("low"))
        large = (both.where("root > node").join(low, F.col("node") == F.col("hub"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("low")).select(F.col("node").alias("hub"), "low")
        small = (large.join(least, F.col("node") == F.col("hub"))
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
                 .select("e.*").where("node != root").distinct())
        after = stored(small, label)
        if _digest(after) == _digest(links):
            return after
        links = after


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def partition_sum(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], blocks: int = 16) -> np.ndarray | None:
    """Sum of the arrays that ``measure`` makes of the batches of ``rows``; all have one shape. None without rows.

    Each partition sums its own. The sums are added up on the executors, in
    blocks, so the driver receives one array whatever the number of partitions.
    """
    def pack(totals: dict[int, np.ndarray], shape: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "block": list(totals), "shape": [list(shape)] * len(totals), "kind": [x.dtype.str for x in totals.values()],
            "cells": [zlib.compress(x.tobytes(), 1) for x in totals.values()]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pack(dict(enumerate(np.array_split(total.ravel(), blocks))), total.shape)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, shape = {}, ()
        for batch in batches:
            for row in batch.to_pylist():
                shape = row["shape"]
                totals[row["block"]] = totals.get(row["block"], 0) + np.frombuffer(zlib.decompress(row["cells"]), row["kind"])
        if totals:
            yield pack(totals, shape)

    schema = "block long, shape array<long>, kind string, cells binary"
    parts = rows.mapInArrow(run, schema).repartition(blocks, "block").mapInArrow(add, schema).orderBy("block").collect()
    if not parts:
        return None
    return np.concatenate([np.frombuffer(zlib.decompress(p.cells), p.kind) for p in parts]).reshape(parts[0]["shape"])
