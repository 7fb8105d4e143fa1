"""Exact duplicates by progressive refinement: length, then a prefix hash, then the hash of the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tables import key_filter, possibly_in, with_group
from tallyframe.sources.tables import table_path

PREFIX_CHARS = 256


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, the id kept for its text, the group's size and whether it is kept.

    Texts are compared without any change; null counts as empty. Of equal
    texts the row with the largest id stays; rows repeated with the same id are
    all marked as kept. A null id is kept only where its whole group has none.
    An empty table gives an empty result.

    Rows are first grouped by length. Only lengths that occur twice are grouped
    by a hash of their first characters, and only what still has company is
    hashed as a whole. Between the steps a filter of fixed size carries the
    surviving groups to the next scan, so texts are never shuffled.

    ``carry`` adds columns computed from ``docs`` in the last scan.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.octet_length(text)
    start = F.xxhash64(F.substring(text, 1, PREFIX_CHARS))

    lengths = docs.groupBy(length.alias("length")).count().where("count > 1")
    by_length = possibly_in(docs, key_filter(lengths, "length"), length)
    starts = by_length.groupBy(length.alias("length"), start.alias("start")).count().where("count > 1")
    left = key_filter(starts, "length", "start").select("word", "flags")

    slot = F.pmod(F.xxhash64("length", "start"), F.lit(1 << 23))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("content"), length.alias("length"), start.alias("start"),
                       *[c.alias(n) for n, c in (carry or {}).items()])
    rows = rows.join(F.broadcast(left), F.floor(slot / 64) == F.col("word"), "left")
    alone = F.concat(F.lit("#"), F.monotonically_increasing_id().cast("string"))
    survives = F.coalesce(F.col("flags").bitwiseAND(flag) != 0, F.lit(False))
    rows = rows.select("id", F.when(survives, F.sha2("content", 256)).otherwise(alone).alias("content_key"),
                       *(carry or {}))
    groups = (rows.where(~F.col("content_key").startswith("#")).groupBy("content_key")
              .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    found = with_group(rows, groups, "content_key", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        keep.eqNullSafe(F.col("id")).alias("kept"), *(carry or {}))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document kept for its text and the SHA-256 of the text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return exact_copies(docs, carry={"text_sha256": F.sha2(F.coalesce("text", F.lit("")), 256)})
