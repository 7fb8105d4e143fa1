"""A Merkle tree over a dataset: one digest for all rows, and for each row a witness that it belongs to them.

The rows of a group (a language) are the leaves of a tree of their own, whose
roots are the leaves of the tree above. A run of eight consecutive nodes becomes one.

Trees are built by appending. An open subtree keeps the witnesses of its leaves
as far as they are known; whenever a run of siblings is complete, each of them gains
the digests of the others. Rows are appended in aligned blocks, one task to a block,
and the blocks' roots are appended in the same way, so no task sees a whole tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.tables import stored
from tallyframe.sources.tables import table_path

RUN = 8
BLOCK_LEVELS = 4
BLOCK = RUN ** BLOCK_LEVELS
WITNESS = "array<struct<left: string, right: string>>"


def digest_of(*fields: Column | str) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` where it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class GrowingTree:
    """Nodes appended from left to right, with a witness for each: the digests before and after it, level by level."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open: list[list[tuple[str, range]]] = [[]]  # per level, the nodes without a parent and the leaves below them

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, digest, range(at, at + 1))

    def _add(self, level: int, digest: str, below: range) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, below))
        if len(self.open[level]) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        """The run becomes one node, and each of its nodes a sibling of the others."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for place, (_, below) in enumerate(run):
            siblings = "".join(digests[:place]), "".join(digests[place + 1:])
            for leaf in below:
                self.witnesses[leaf].append(siblings)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def finish(self, levels: int | None = None) -> str:
        """The root: the node ``levels`` above the leaves, or the first that is alone."""
        level = 0
        while True:
            alone = len(self.open[level]) == 1 and not any(self.open[level + 1:])
            if alone and levels in (None, level):
                return self.open[level][0][0]
            if self.open[level]:
                self._close(level)
            level += 1


def _grown(nodes: pa.Table) -> tuple[pa.Table, str, GrowingTree]:
    """One block of nodes in order, its root and its tree. A block of a larger tree always has all its levels."""
    nodes = nodes.sort_by("position")
    tree = GrowingTree()
    for digest in nodes.column("digest").to_pylist():
        tree.append(digest)
    return nodes, tree.finish(BLOCK_LEVELS if nodes.column("nodes")[0].as_py() > BLOCK else None), tree


def block_roots(nodes: DataFrame) -> DataFrame:
    """Nodes ``tree, position, nodes, digest`` of the level above; ``nodes`` counts those of the tree."""
    def root(block: pa.Table) -> pa.Table:
        nodes, digest, _ = _grown(block)
        first = nodes.slice(0, 1).to_pylist()[0]
        return pa.table({"tree": [first["tree"]], "position": [first["position"] // BLOCK],
                         "nodes": [-(-first["nodes"] // BLOCK)], "digest": [digest]})

    return (nodes.select("tree", "position", "nodes", "digest").groupBy("tree", F.floor(F.col("position") / BLOCK))
            .applyInArrow(root, "tree long, position long, nodes long, digest string"))


def with_witness(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their witness up to the root, given the witness of each block's root (``tree, position, witness``)."""
    schema = T.StructType([*nodes.schema.fields, T.StructField("witness", T._parse_datatype_string(WITNESS))])

    def extend(block: pa.Table, root: pa.Table) -> pa.Table:
        block, _, tree = _grown(block)
        higher = [(step["left"], step["right"]) for step in root.column("witness")[0].as_py()]
        lists = [[*own, *higher] for own in tree.witnesses]
        steps = pa.StructArray.from_arrays([pa.array([step[k] for steps in lists for step in steps], pa.string()) for k in range(2)],
                                           names=["left", "right"])
        ends = [0]
        for steps_of_one in lists:
            ends.append(ends[-1] + len(steps_of_one))
        return block.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))

    return (nodes.groupBy("tree", F.floor(F.col("position") / BLOCK)).cogroup(above.groupBy("tree", "position"))
            .applyInArrow(extend, schema))


def levels_of(nodes: DataFrame, largest: int) -> Iterator[DataFrame]:
    """The roots of blocks, of blocks of blocks and so on, until every tree has one node; at least once."""
    while True:
        nodes = stored(block_roots(nodes), "tree-level")
        yield nodes
        largest = -(-largest // BLOCK)
        if largest <= 1:
            return


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` of each ``tree`` with their ``position`` by ``order``, from 0, and the number of ``nodes`` of their tree.

    Rows are dealt out by ranges and numbered there; what lies in earlier ranges is added. No task holds a whole tree.
    """
    dealt = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("range", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "ordered")
    tree, whole = Window.partitionBy("tree").orderBy("range"), Window.partitionBy("tree")
    ranges = (dealt.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("held"))
              .select("tree", "range", "first", F.sum("held").over(whole).alias("nodes"),
                      (F.sum("held").over(tree) - F.col("held")).alias("earlier")))
    return (dealt.join(ranges, ["tree", "range"])
            .withColumn("position", F.col("place") - F.col("first") + F.col("earlier")).drop("range", "place", "first", "earlier"))


def witnessed(rows: DataFrame, digest: Column, group: str = "lang", order: str = "doc_id",
              carry: dict[str, Column] | None = None) -> DataFrame:
    """Per row: ``order``, ``group``, its ``leaf`` digest, its group's ``subroot``, the ``root`` of all and its ``witness``.

    The witness lists the digests before and after the row's own, from the leaves to the root; hashing them together
    step by step gives the root. Groups are ordered bytewise, null first, and are expected to be few; rows by
    ``order``, null first, and equal ones by digest. Repeated rows are leaves of their own. An empty table has
    no root and gives no rows. ``carry`` adds columns computed from ``rows``.
    """
    carry = carry or {}
    rows = stored(rows.select(F.col(order).alias("row_order"), F.col(group).alias("row_group"), digest.alias("digest"),
                              *[c.alias(f"carried_{n}") for n, c in carry.items()]), "leaves")
    groups = stored(rows.groupBy("row_group").count()
                    .withColumn("tree", F.row_number().over(Window.orderBy("row_group")).cast("long") - 1), "groups")
    count, largest = groups.agg(F.count("*"), F.coalesce(F.max("count"), F.lit(0))).first()
    rows = rows.join(groups.select(F.col("row_group").alias("of"), "tree"), F.col("row_group").eqNullSafe(F.col("of"))).drop("of")
    leaves = stored(in_order(rows, ["row_order", "digest"]), "positions")
    below = [leaves, *levels_of(leaves, largest)]
    subroots = below.pop()
    upper = [subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
                             F.lit(count).cast("long").alias("nodes"), "digest")]
    upper += levels_of(upper[0], count)
    root = upper.pop()
    above = root.select("tree", "position", F.array().cast(WITNESS).alias("witness"))
    for nodes in reversed(upper):
        above = with_witness(nodes, above).select("tree", "position", "witness")
    above = above.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "witness")
    for nodes in reversed(below[1:]):
        above = with_witness(nodes, above).select("tree", "position", "witness")
    top = root.first()
    return with_witness(leaves, above).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        F.col("row_order").alias(order), F.col("row_group").alias(group), F.col("digest").alias("leaf"), "subroot",
        F.lit(top and top["digest"]).cast("string").alias("root"), "witness",
        *[F.col(f"carried_{n}").alias(n) for n in carry])


def folded(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and a witness lead to."""
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, checked after a third of the texts lost their capital letters.

    The check shows what the manifest is for: an altered row no longer leads to the root.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, digest_of(*fields, lowered)).otherwise(digest_of(*fields, "text"))
    found = witnessed(docs, digest_of(*fields, "text"), carry={"altered": altered})
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(step["left"], step["right"])), "")
    return (found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded("altered", "witness").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
