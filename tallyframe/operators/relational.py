"""General relational helpers used by the jobs and available to callers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.sinks import fresh_folder

FILTER_BITS = 1 << 23


def exclude_keys(df: DataFrame, other: DataFrame, key: str, null_aware: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` does not occur in ``other[key]``.

    By default this is an anti join: rows with a NULL key are kept and NULLs in
    ``other`` match nothing. With ``null_aware`` it follows SQL ``NOT IN``: a
    NULL in ``other`` empties the result, and rows with a NULL key are dropped
    unless ``other`` is empty.
    Both forms are equi-joins; the NULL test is a one-row frame (``limit(1)``),
    joined on a constant, so nothing of unproven size is broadcast.
    """
    keys = other.select(F.col(key).alias("_excluded")).where(F.col("_excluded").isNotNull()).distinct()
    kept = df.join(keys, F.col(key) == F.col("_excluded"), "left_anti")
    if not null_aware:
        return kept

    def unless(rows: DataFrame, flag: DataFrame) -> DataFrame:
        one = flag.select(F.lit(1).alias("_one")).limit(1)
        return rows.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one", "left_anti").drop("_one")

    # NULL NOT IN (...) is unknown unless the list is empty; x NOT IN (..., NULL) is never true.
    matched = unless(kept.where(F.col(key).isNotNull()), other.where(F.col(key).isNull()))
    null_keys = unless(df.where(F.col(key).isNull()), other)
    return matched.unionByName(null_keys)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: rows of all inputs by column name, each distinct row once."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out.distinct()


def stage_result(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored in the shared scratch folder and read back, for results that several later steps read."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def key_filter(keys: DataFrame, *cols: str, bits: int = FILTER_BITS) -> DataFrame:
    """A hashed bit set of the keys: at most ``bits / 64`` rows of 64 flags, whatever the number of keys."""
    position = F.pmod(F.xxhash64(*cols), F.lit(bits))
    return (keys.select(F.floor(position / 64).alias("word"), (position % 64).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("flags")))


def possibly_in(df: DataFrame, key_set: DataFrame, *cols: str | Column, bits: int = FILTER_BITS) -> DataFrame:
    """Rows of ``df`` whose key may be in the filter: all that are, and a few that are not.

    The filter has a fixed size, so it is broadcast and ``df`` is not shuffled.
    """
    position = F.pmod(F.xxhash64(*cols), F.lit(bits))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (position % 64).cast("int"))
    return df.join(F.broadcast(key_set),
                   (F.floor(position / 64) == key_set["word"]) & (key_set["flags"].bitwiseAND(flag) != 0), "left_semi")
