"""The best documents for each of a set of items, found by streaming the documents past an index of the items.

A search engine indexes documents and sends it queries. Here the items are few
and the documents many, so the index holds the items' terms and every document
runs through it once. Each task keeps a bounded heap of documents per item, and
the heaps are merged. Documents are never indexed, sorted or moved.

Scores follow BM25 in whole numbers, so they are equal on every machine.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import Shared, partition_sum, stored
from tallyframe.sources.tables import table_path

# A-Z become a-z; all of ASCII but letters and digits separates terms.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
LENGTH_PERCENT = 75  # how far a document's length counts, BM25's b
SATURATION = 8  # tenths of BM25's k1: how soon repeats of a term stop counting
SCALE = 1_000_000
CELLS = 2_000_000  # scores worked on at a time


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class ItemIndex(NamedTuple):
    """Items' ids, the number of each term, and per term the items that hold it (one entry for each occurrence).

    The items of term ``t`` are ``holders[starts[t]:starts[t + 1]]``.
    """

    ids: list
    terms: dict[bytes, int]
    starts: np.ndarray
    holders: np.ndarray


class Statistics(NamedTuple):
    """Documents with a term, all their terms, and the weight of each term of the index."""

    documents: int
    words: int
    weights: np.ndarray


def index_items(items: list[tuple]) -> ItemIndex:
    """The inverted index of (id, terms) pairs."""
    terms: dict[bytes, int] = {}
    places = [(terms.setdefault(w, len(terms)), i) for i, (_, words) in enumerate(items) for w in words]
    places.sort()
    numbers = np.array(places, np.int64).reshape(-1, 2)
    starts = np.searchsorted(numbers[:, 0], np.arange(len(terms) + 1))
    return ItemIndex([key for key, _ in items], terms, starts, numbers[:, 1].copy())


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_terms: int) -> Iterator[ItemIndex]:
    """Indexes of at most ``block_terms`` terms each, or of one longer item. Rows with one id are one item."""
    joined = F.array_join(F.sort_array(F.collect_set(text_col)), " ").cast("binary")
    block, size = [], 0
    for key, text in items.groupBy(F.col(id_col).alias("id")).agg(joined.alias("text")).coalesce(16).toLocalIterator():
        words = terms_of(text)
        if block and size + len(words) > block_terms:
            yield index_items(block)
            block, size = [], 0
        block.append((key, words))
        size += len(words)
    if size:
        yield index_items(block)


def weigh(docs: DataFrame, index: ItemIndex) -> Statistics:
    """Statistics of all ``docs``: rare terms weigh more."""
    def count(batch: pa.RecordBatch) -> np.ndarray:
        found = np.zeros(len(index.terms) + 2, np.int64)
        for text in batch.column("text").to_pylist():
            words = terms_of(text)
            found[[index.terms[w] for w in index.terms.keys() & set(words)]] += 1
            found[-2:] += bool(words), len(words)
        return found

    found = partition_sum(docs.select("text"), count)
    if found is None:
        return Statistics(0, 0, np.zeros(len(index.terms), np.int64))
    *holding, documents, words = found.tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding]
    return Statistics(documents, words, np.array(weights, np.int64))


class Heaps:
    """Per item, the ``keep`` documents with the highest scores seen so far; of equal scores the lowest ids."""

    def __init__(self, index: ItemIndex, statistics: Statistics, keep: int):
        self.index, self.statistics, self.keep = index, statistics, keep
        self.kept: list[list[tuple[int, int]]] = [[] for _ in index.ids]
        # What a document must beat to enter an item's heap.
        self.score = np.zeros(len(index.ids), np.int64)
        self.last_id = np.full(len(index.ids), np.iinfo(np.int64).min)

    def add(self, ids: list[int], sizes: list[int], found: list[tuple[int, int, int]]) -> None:
        """Score documents with these ids and numbers of terms; ``found`` holds (document, term, times)."""
        if not found:
            return
        doc, term, times = np.array(found, np.int64).T
        about = self.statistics
        share = np.array([LENGTH_PERCENT * n * about.documents // about.words for n in sizes], np.int64)
        spread = (100 - LENGTH_PERCENT + share)[doc]
        points = about.weights[term] * (1000 * SCALE * times // (1000 * times + SATURATION * spread))
        starts, ends = self.index.starts[term], self.index.starts[term + 1]
        counts = ends - starts
        each = np.repeat(np.arange(len(term)), counts)
        places = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[each]
        scores = np.zeros(len(ids) * len(self.kept), np.int64)
        np.add.at(scores, doc[each] * len(self.kept) + self.index.holders[places], points[each])
        scores = scores.reshape(len(ids), -1)
        keys = np.array(ids, np.int64)[:, None]
        for row, item in np.argwhere((scores > self.score) | (scores == self.score) & (keys < self.last_id)):
            self._enter(int(item), int(scores[row, item]), ids[row])

    def _enter(self, item: int, score: int, key: int) -> None:
        heap = self.kept[item]
        if len(heap) < self.keep:
            heapq.heappush(heap, (score, -key))
        else:
            heapq.heappushpop(heap, (score, -key))
        if len(heap) == self.keep:
            self.score[item], self.last_id[item] = heap[0][0], -heap[0][1]


def rank_documents(docs: DataFrame, items: DataFrame, keep: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block_terms: int = 1_000_000) -> DataFrame:
    """The ``keep`` highest-scoring documents of each item: item id, rank from 1, document id, score.

    Terms are runs of ASCII letters and digits and of anything beyond ASCII;
    A-Z count as a-z. Whole texts are read. Only scores above 0 are returned and
    equal ones are ordered by document id, so items without a known term have
    no rows. Null and empty texts have no terms. Rows without a document id count
    in the statistics and are not ranked; rows repeated with one id are ranked
    each. Items that share an id are one item with the terms of all its
    different texts.

    Every task holds the index of at most ``block_terms`` terms; a larger set of
    items takes several passes over the documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = items.schema[item_col].dataType.simpleString()
    found = spark.createDataFrame([], f"item {kind}, id long, score long")
    for index in item_blocks(items, item_col, item_text_col, block_terms):
        statistics = weigh(docs, index)

        shared = Shared(spark, (index, statistics))

        def search(batches: Iterator[pa.RecordBatch], shared: Shared = shared) -> Iterator[pa.RecordBatch]:
            index, statistics = shared.value()
            heaps, spans = Heaps(index, statistics, keep), np.diff(index.starts).tolist()
            for batch in batches:
                ids, sizes, hits, postings = [], [], [], 0
                for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                    words = terms_of(text.as_py())
                    counts = Counter(words)
                    own = [(len(ids), index.terms[w], counts[w]) for w in index.terms.keys() & counts.keys()]
                    postings += sum(spans[term] for _, term, _ in own)
                    hits += own
                    ids.append(key)
                    sizes.append(len(words))
                    if max(len(ids) * len(index.ids), postings) > CELLS:
                        heaps.add(ids, sizes, hits)
                        ids, sizes, hits, postings = [], [], [], 0
                heaps.add(ids, sizes, hits)
            rows = [(i, -key, score) for i, heap in enumerate(heaps.kept) for score, key in heap]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.int64()) for k in range(3)],
                                             names=["place", "id", "score"])

        heaps = docs.where("id is not null").mapInArrow(search, "place long, id long, score long")
        names = spark.createDataFrame(list(enumerate(index.ids)), f"place long, item {kind}")
        found = found.unionByName(stored(heaps, "heaps").join(names, "place").select("item", "id", "score"))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
            .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item, to review what a corpus knows of a benchmark."""
    return rank_documents(spark.read.parquet(table_path(data_dir, "documents")),
                          spark.read.parquet(table_path(data_dir, "benchmark")))
