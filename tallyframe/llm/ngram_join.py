"""Near-duplicate texts: an exact Jaccard join on word shingles with prefix filters under several token orders.

The shingles of a text are sorted by how many texts hold them, rarest first.
Two texts that are similar enough must then share one of their first shingles,
and share it early enough. This holds for every order of the shingles, so a
pair is compared in full only if it passes under each of the orders used.

A large group of near copies has far more similar pairs than texts. Links are
therefore first sought between each shingle's texts and one text chosen for it;
afterwards only pairs that are still in different groups are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tables import (connected, filter_bits, key_filter, partition_sum, possibly_in, small_batches, stored,
                                   with_group, with_row)
from tallyframe.llm.words import WordHashes, grouped, mix, shingles
from tallyframe.sources.tables import table_path

ORDERS = 2


class Similarity(NamedTuple):
    """Texts are linked when ``100 * shared >= percent * all`` of their distinct shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: int) -> int:
        """How many of the first shingles must hold a shared one."""
        return size - -(-self.percent * size // 100) + 1

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return shared > 0 and 100 * shared >= self.percent * (len(a) + len(b) - shared)


def _texts(batch: pa.RecordBatch, name: str = "text") -> Iterator[bytes | None]:
    """One text at a time, so that a batch is not held twice."""
    return (text.as_py() for text in batch.column(name).cast(pa.binary()))


def shingle_counts(docs: DataFrame, words: int, width: int) -> np.ndarray:
    """How many texts hold a shingle, counted by hash in ``ORDERS`` rows of ``width`` cells over all texts.

    Shingles that share a cell are counted together, which changes the order
    but never the result. The cells have a fixed total size and are summed on
    the executors before they reach the driver.
    """
    hashes = WordHashes()

    def count(batch: pa.RecordBatch) -> np.ndarray:
        cells = np.zeros((ORDERS, width), np.int64)
        for some in grouped((shingles(t, words, hashes) for t in _texts(batch)), 250_000):
            every = np.concatenate(some)
            for k in range(ORDERS):
                cells[k] += np.bincount(_cell(every, k, width), minlength=width)
        return cells

    cells = partition_sum(docs.select("text"), count)
    return np.zeros((ORDERS, width), np.uint32) if cells is None else np.minimum(cells, 0x7FFFFFFF).astype(np.uint32)


def _cell(hashes: np.ndarray, order: int, width: int) -> np.ndarray:
    return (mix(hashes, 100 + order) % np.uint64(width)).astype(np.int64)


def _first(found: np.ndarray, order: int, counts: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` shingles, rarest first; equally rare ones by a hash that differs between orders."""
    rank = (counts[order][_cell(found, order, counts.shape[1])].astype(np.uint64) << np.uint64(32)) | (
        mix(found, 200 + order) >> np.uint64(32))
    return found[np.argsort(rank, kind="stable")[:size]]


def signatures(docs: DataFrame, like: Similarity, counts: np.ndarray) -> DataFrame:
    """Per text: its number of shingles, a hash of the whole set and its first shingles under each order."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, sets, firsts = [], [], [[] for _ in range(ORDERS)]
            for text in _texts(batch):
                found = shingles(text, like.words, hashes)
                sizes.append(len(found))
                sets.append(b"%016x%016x" % (int(mix(found, 1).sum(dtype=np.uint64)), int(mix(found, 2).sum(dtype=np.uint64))))
                for k in range(ORDERS):
                    firsts[k].append(_first(found, k, shared.value, like.prefix(len(found))).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()).cast(pa.string()),
                 *[pa.array(x, pa.list_(pa.int64())) for x in firsts]],
                names=["id", "size", "shingle_set", *[f"first{k}" for k in range(ORDERS)]])

    return docs.select("id", "text").mapInArrow(
        sign, "id long, size long, shingle_set string, " + ", ".join(f"first{k} array<long>" for k in range(ORDERS)))


def _verified(pairs: DataFrame, signed: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """Of the pairs (a, b), those that pass under the other orders and then as whole sets."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    bits = filter_bits(nodes.count())
    needed = key_filter(nodes, "id", bits=bits)
    for k in range(1, ORDERS):
        first = possibly_in(signed, needed, "id", bits=bits).select("id", F.col(f"first{k}").alias("first"))
        pairs = (pairs.join(first.select(F.col("id").alias("a"), F.col("first").alias("first_a")), "a")
                 .join(first.select(F.col("id").alias("b"), F.col("first").alias("first_b")), "b")
                 .where(F.arrays_overlap("first_a", "first_b")).select("a", "b"))
    texts = possibly_in(docs, needed, "id", bits=bits)
    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, found = WordHashes(), None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch.column("a").to_pylist(), _texts(batch, "text_a"), _texts(batch, "text_b")):
                if a != last:
                    last, found = a, shingles(text_a, like.words, hashes)
                keep.append(like.linked(found, shingles(text_b, like.words, hashes)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text",
                count_width: int = 1 << 20, star_rounds: int = 2) -> DataFrame:
    """Per row of ``docs``: its id, its number of shingles and the smallest id reachable through links.

    Texts without words have no shingles and are linked with nothing. A null id
    keeps its row and has no group. Rows repeated with one id count as linked.

    ``count_width`` sets the cells of the shingle counts (8 bytes each); more
    cells tell rare shingles apart in larger corpora. ``star_rounds`` sets how
    often each shingle's texts are compared with one chosen text before the
    remaining pairs are listed; it changes the work, not the result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with small_batches(docs.sparkSession):
        signed = stored(signatures(docs, like, shingle_counts(docs, like.words, count_width)), "shingles")
    known = signed.where("id is not null and size > 0")

    same = known.groupBy("shingle_set").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").drop("high")
    equal = stored(with_group(known.select("id", "shingle_set"), same, "shingle_set").where("id != low").select("id", "low"), "equal")
    single = known.join(equal.select("id"), "id", "left_anti")

    tokens = single.select("id", "size", F.posexplode("first0").alias("place", "token"))
    shared = tokens.groupBy("token").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = stored(tokens.join(shared.select("token"), "token"), "shared")

    enough = (f"{100 + like.percent} * least(x.size - x.place, y.size - y.place) >= {like.percent} * (x.size + y.size)")
    links = equal.select(F.col("id").alias("a"), F.col("low").alias("b"))
    roots = connected(links)
    for step in range(star_rounds + 1):
        grouped = (members.join(roots.withColumnRenamed("node", "id"), "id", "left")
                   .withColumn("root", F.coalesce("root", "id")))
        order = F.struct("place", F.xxhash64("id", F.lit(step)))
        centres = (grouped.groupBy("token")
                   .agg(F.min_by(F.struct("id", "size", "place", "root"), order).alias("c"),
                        F.min("root").alias("low"), F.max("root").alias("high"))
                   .where("low < high").select("token", "c.*"))
        if step < star_rounds:
            one = centres
        else:  # Whatever is outside the centre's group, against every text with the shingle.
            one = grouped.alias("g").join(centres.alias("c"), "token").where("g.root != c.root").select("g.*")
        pairs = (one.alias("x").join(grouped.alias("y"), (F.col("x.token") == F.col("y.token"))
                                     & (F.col("x.root") != F.col("y.root")) & F.expr(enough))
                 .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
        found = _verified(stored(pairs, "pairs"), signed, docs, like)
        with small_batches(docs.sparkSession):
            roots = connected(found.union(roots.select("node", "root")))
    return (signed.join(roots.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("root", "id").alias("component_id")))


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that share at least 90% of their runs of three words."""
    return near_copies(spark.read.parquet(table_path(data_dir, "documents")), Similarity(words=3, percent=90))


def one_of_each_group(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without near copies: of each group one row with the smallest id stays.

    Rows with a null id and texts without words all stay.
    """
    groups = near_copies(docs, like, id_col, text_col).select(
        F.col(id_col).alias("id"), "n_shingles", (F.col(id_col) != F.col("component_id")).alias("copy"))
    repeated = stored(groups.where("n_shingles > 0 and id is not null").groupBy("id").count().where("count > 1").select("id"), "repeated")
    rows = with_row(docs, key=id_col, content=text_col)
    again = (F.col("key") == F.col("id")) & F.col("content").rlike(r"[^\x20\x09-\x0D]")
    once = rows.join(repeated, again, "left_semi").groupBy("key").agg(F.min_by("row", "content").alias("row"))
    rows = rows.join(repeated, again, "left_anti").select("row", "key").unionByName(once)
    return rows.join(groups.where("copy").select("id").distinct(), F.col("key") == F.col("id"), "left_anti").select("row.*")
