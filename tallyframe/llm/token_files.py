"""Token counts of documents in flat token files, which hold identifiers only and have no index.

A document ends at an end-of-document identifier. Files are read in blocks,
each searched as one array; a prefix scan over the blocks of a file then joins
the documents that span them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import stored


def _read(path: str, start: int, size: int) -> bytes:
    """A range of a file. Spark names local files ``file:/...``."""
    if path.startswith("file:/"):
        path = "file:///" + path[5:].lstrip("/")
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        file.seek(start)
        return file.read(size)


def token_counts(spark: SparkSession, folder: str, separator: int, token_type: str = "<u2",
                 block_tokens: int = 1 << 21) -> DataFrame:
    """One row per document: file, number in the file from 0, first token and number of tokens.

    ``token_type`` is the NumPy type of an identifier. Separators are not
    counted. Tokens after the last separator are a document too; empty files
    have none, two separators in a row have an empty one between them.
    """
    width = np.dtype(token_type).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", (F.col("length") / width).cast("long").alias("tokens"))
    files = files.where("tokens > 0")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, block in zip(frame["path"], frame["block"]):
                first = block * block_tokens
                found = np.frombuffer(_read(path, first * width, block_tokens * width), token_type)
                ends = np.flatnonzero(found == separator) + first
                if len(ends):
                    yield pd.DataFrame({"path": path, "block": block, "ends": [ends]})

    found = stored(blocks.repartition("path", "block").mapInPandas(search, "path string, block long, ends array<long>"), "separators")
    # One row a block; the documents themselves are not moved by the scan.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (found.select("path", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last"))
              .select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
                      F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last")))
    closed = (found.join(before, ["path", "block"])
              .select("path", "documents", F.explode(F.arrays_zip(
                  F.col("ends").alias("end"), F.concat(F.array("last"), F.col("ends")).alias("previous"),
                  F.sequence(F.lit(0), F.size("ends")).alias("k"))).alias("d"))
              .where("d.end is not null")
              .select("path", (F.col("documents") + F.col("d.k")).alias("document"), (F.col("d.previous") + 1).alias("first_token"),
                      (F.col("d.end") - F.col("d.previous") - 1).alias("n_tokens")))
    totals = found.groupBy("path").agg(F.sum(F.size("ends")).alias("document"), (F.max(F.element_at("ends", -1)) + 1).alias("first_token"))
    zero = F.lit(0).cast("long")
    open_end = (files.join(totals, "path", "left")
                .select("path", F.coalesce("document", zero).alias("document"), F.coalesce("first_token", zero).alias("first_token"),
                        (F.col("tokens") - F.coalesce("first_token", zero)).alias("n_tokens")).where("n_tokens > 0"))
    return closed.union(open_end)
