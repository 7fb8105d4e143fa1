"""Shards chosen by descending a weighted tree of regions, racks and shards."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.sources.tables import table_path

SLOT_BUCKETS = 1024


class Leaf(NamedTuple):
    """One shard, where it stands and its relative capacity."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Leaf]:
    """Equal shards numbered from 0, filling one rack and one region after the other."""
    return [Leaf(f"region{i // (racks_per_region * shards_per_rack)}", f"rack{i // shards_per_rack}", i)
            for i in range(shards)]


def grow(tree: list[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard in a region of its own.

    No weight inside the old regions changes, so rows only move into the new shard.
    """
    shard = max(leaf.shard for leaf in tree) + 1
    return [*tree, Leaf(f"region-of-{shard}", f"rack-of-{shard}", shard, weight)]


def grown_tree(shards: int, founding: int = 4) -> list[Leaf]:
    """The tree of a cluster that was founded with ``founding`` shards and has grown to ``shards``.

    The number of shards alone decides where a row lies, and with one more shard rows only move into that one.
    """
    if shards < founding:
        raise ValueError(f"the cluster has at least its {founding} founding shards")
    tree = even_tree(founding)
    while len(tree) < shards:
        tree = grow(tree)
    return tree


def _draw(key: Column, weights: dict) -> Column:
    """The child with the lowest exponential draw; a child wins in proportion to its weight.

    Each draw depends on the key and the child's name alone: when one weight
    changes, keys move only to or from that child.
    """
    def score(name, weight):
        uniform = (F.pmod(F.xxhash64(key, F.lit(str(name))), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((-F.log(uniform) / weight).alias("score"), F.lit(name).alias("child"))

    draws = [score(n, w) for n, w in weights.items() if w > 0]
    return F.array_min(F.array(*draws))["child"] if len(draws) > 1 else draws[0]["child"]


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """The shard of a key: draw a region by the weight below it, then a rack in it, then a shard in that."""
    def descend(leaves: list[Leaf], level: int) -> Column:
        weights: dict = {}
        for leaf in leaves:
            weights[leaf[level]] = weights.get(leaf[level], 0) + leaf.weight
        child = _draw(key, weights)
        if level == 2:
            return child
        below = {name: descend([x for x in leaves if x[level] == name], level + 1) for name in weights}
        *most, last = below
        column = below[last]
        for name in most:
            column = F.when(child == name, below[name]).otherwise(column)
        return column

    if not tree or sum(leaf.weight for leaf in tree) <= 0:
        raise ValueError("the tree needs a shard with a weight above 0")
    return descend(tree, 0)


def assign_shards(docs: DataFrame, tree: list[Leaf], id_col: str = "doc_id", shard_col: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row added or replaced; nothing is shuffled.

    Only the id decides. Rows with equal ids, null among them, share a shard.
    """
    return docs.withColumn(shard_col, shard_of(F.col(id_col), tree))


def number_slots(rows: DataFrame, shard_col: str, order: list[str], slot_col: str = "slot") -> DataFrame:
    """``rows`` with their place in their shard, from 0 without gaps, ordered by the columns ``order`` within buckets.

    Rows equal in ``order``, nulls included, get different slots in any order. An empty table stays empty.

    A shard is cut into buckets by hash. Rows are numbered within a bucket and
    the sizes of the buckets before it are added, so no task sorts a whole shard.
    """
    rows = rows.withColumn("slot_bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)).cast("int"))
    before = Window.partitionBy(shard_col).orderBy("slot_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(shard_col, "slot_bucket").count()
               .withColumn("slots_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    within = F.row_number().over(Window.partitionBy(shard_col, "slot_bucket").orderBy(*order)) - 1
    # At most SLOT_BUCKETS rows a shard.
    return (rows.withColumn(slot_col, within.cast("long")).join(F.broadcast(offsets), [shard_col, "slot_bucket"])
            .withColumn(slot_col, F.col(slot_col) + F.col("slots_before")).drop("slot_bucket", "slots_before"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, and its shard if there were one more shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = (spark.read.parquet(table_path(data_dir, "documents"))
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                    F.lit("key").alias("law")))
    placed = number_slots(assign_shards(docs, grown_tree(shards)), "shard", ["doc_id", "size", "text_crc32"])
    return assign_shards(placed, grown_tree(shards + 1), shard_col="grown_shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
