"""Documents packed into training sequences of equal length, with little padding.

Documents become pieces of at most one sequence. How pieces share sequences is
worked out on the histogram of their lengths alone, which has at most as many
rows as a sequence has tokens: lengths are placed from the longest to the
shortest, each into the sequences that are shortest so far, and sequences of the
same pattern are handled together as one run of sequence numbers. Pieces then find
their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import Shared, stored
from tallyframe.sources.tables import table_path

BUCKET_PIECES = 100_000  # pieces ranked by one task
# How the vocabulary's own tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks of all pieces, and special tokens, of a byte-level BPE vocabulary in a JSON file.

    The file writes a byte as one printable character: printable bytes as
    themselves, the others as the characters from 256 on.
    """
    with open(path, encoding="utf-8") as lines:
        content = json.load(lines)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(m)] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's merges do not follow the order of their ids")
    return {bytes(map(byte_of.__getitem__, piece)): rank for piece, rank in vocabulary.items() if piece not in special}, special


def tokenized(docs: DataFrame, path: str | None = None, end: int = 1, id_col: str = "doc_id", text_col: str = "text",
              size: int = 2048) -> DataFrame:
    """Every row of ``docs`` as pieces of at most ``size`` tokens: ``start, length, ids, doc_tokens`` beside the id.

    ``ids`` holds the tokens as unsigned 32-bit numbers, lowest byte first. Each document ends with the
    token ``end``; a null or empty text is that token alone. Whole texts are read. Rows repeated with one id
    are documents of their own. An empty table gives no pieces.
    """
    shared = Shared(docs.sparkSession, read_vocabulary(path or default_vocabulary()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks, special = shared.value()
        tokenizer = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        for batch in batches:
            rows, starts, lengths, ids, totals = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                tokens = np.array([*tokenizer.encode(text.as_py() or "", allowed_special="all"), end], "<u4")
                for start in range(0, len(tokens), size):
                    piece = tokens[start:start + size]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    ids.append(piece.tobytes())
                    totals.append(len(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(totals, pa.int64())],
                names=["id", "start", "length", "ids", "doc_tokens"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, "id long, start long, length long, ids binary, doc_tokens long").withColumnRenamed("id", id_col))


class Placement(NamedTuple):
    """Where pieces of one length go: ``each`` of them into every sequence of a run, from ``offset`` on."""

    length: int
    first_rank: int
    each: int
    first_sequence: int
    sequences: int
    offset: int


def place_lengths(histogram: dict[int, int], size: int) -> list[Placement]:
    """Places for all pieces of a histogram (length to count), longest first, into the sequences that are shortest so far.

    Sequences with the same pattern of lengths are one run of numbers, which is
    split when a length runs out. New sequences start where a length fits none.
    """
    runs: list[tuple[int, int, int]] = []  # filled, first sequence, sequences
    placements, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if runs and runs[0][0] + length <= size:
                filled, first, count = heapq.heappop(runs)
            else:
                filled, first, count = 0, sequences, -(-left // (size // length))
                sequences += count
            each = min((size - filled) // length, max(1, left // count))
            used = min(count, left // each)
            placements.append(Placement(length, rank, each, first, used, filled))
            heapq.heappush(runs, (filled + each * length, first, used))
            if used < count:
                heapq.heappush(runs, (filled, first + used, count - used))
            rank += used * each
            left -= used * each
    return placements


def shorter_pieces(histogram: dict[int, int], limit: int, size: int) -> dict[int, int]:
    """The histogram once pieces that do not fill a sequence are cut at every ``limit`` tokens."""
    found: dict[int, int] = {}
    for length, count in histogram.items():
        parts = {length: 1} if length in (0, size) else {limit: length // limit, length % limit: 1}
        for part, times in parts.items():
            if part and times:
                found[part] = found.get(part, 0) + count * times
    return found


def plan_sequences(histogram: dict[int, int], size: int, most_padding: float, shortest: int = 64) -> tuple[int, list[Placement]]:
    """The greatest length of a piece and the places of all pieces.

    Whole pieces are tried first. If they leave more than the share ``most_padding`` empty, as where most are
    somewhat longer than half a sequence, they are cut in ever shorter ones until it is kept or nothing is gained.
    """
    tokens = sum(length * count for length, count in histogram.items())
    best, limit = None, size
    while limit >= min(size, shortest):
        placements = place_lengths(shorter_pieces(histogram, limit, size), size)
        sequences = max((p.first_sequence + p.sequences for p in placements), default=0)
        if best is None or sequences < best[0]:
            best = sequences, limit, placements
        if sequences * size * (1 - most_padding) <= tokens:
            break
        limit //= 2
    return best[1], best[2]


def pack(pieces: DataFrame, size: int = 2048, most_padding: float = 0.02, carry: dict[str, Column] | None = None) -> DataFrame:
    """Give each of the ``pieces`` that :func:`tokenized` makes its ``sequence_id`` and its ``offset`` there.

    ``carry`` names columns computed from ``ids`` that take its place, so that tokens need not be moved. ``pieces``
    is read several times and should be stored.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    limit, placements = plan_sequences(histogram, size, most_padding)
    if limit < size:
        cuts = F.when(F.col("length") < size, F.sequence(F.lit(0), F.col("length") - 1, F.lit(limit))).otherwise(F.array(F.lit(0)))
        pieces = (pieces.withColumn("cut", F.explode(cuts))
                  .withColumn("length", F.when(F.col("length") < size, F.least(F.lit(limit), F.col("length") - F.col("cut"))).otherwise(F.col("length")))
                  .withColumn("ids", F.substring("ids", 4 * F.col("cut") + 1, 4 * F.col("length")))
                  .withColumn("start", F.col("start") + F.col("cut")).drop("cut"))
    if carry is not None:
        pieces = pieces.select(*[c for c in pieces.columns if c != "ids"], *[c.alias(n) for n, c in carry.items()])

    # Rank the pieces of each length: within buckets of a bounded size, after the buckets before.
    columns = pieces.columns
    lengths = [(n, 1 + count // BUCKET_PIECES) for n, count in shorter_pieces(histogram, limit, size).items()]
    buckets = F.broadcast(spark.createDataFrame(lengths, "length long, buckets long"))
    pieces = pieces.join(buckets, "length").withColumn("bucket", F.pmod(F.xxhash64(*columns), "buckets"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (pieces.groupBy("length", "bucket").count()
               .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*columns)) - 1
    ranked = pieces.withColumn("within", within).join(earlier, ["length", "bucket"]).withColumn("rank", F.col("earlier") + F.col("within"))

    places = F.broadcast(spark.createDataFrame(
        placements, "length long, first_rank long, each long, first_sequence long, sequences long, first_offset long"))
    turn = F.col("rank") - F.col("first_rank")
    return (ranked.join(places, "length").where((turn >= 0) & (turn < F.col("each") * F.col("sequences")))
            .select(*columns, (F.col("first_sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
                    (F.col("first_offset") + turn % F.col("each") * F.col("length")).alias("offset")))


def sequences(packed: DataFrame, size: int = 2048, padding: int = 0) -> DataFrame:
    """The packed sequences, ready for training: ``sequence_id, ids, tokens``.

    ``ids`` is filled up with the token ``padding`` to ``size`` tokens, but left as it is at a power of two.
    """
    joined = F.expr("aggregate(array_sort(collect_list(struct(offset, ids))), cast('' as binary), (all, x) -> concat(all, x.ids))")
    whole = F.when(F.bit_count("tokens") == 1, F.col("ids")).otherwise(
        F.rpad("ids", 4 * size, F.lit(padding.to_bytes(4, "little"))))
    return (packed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("tokens"))
            .select("sequence_id", whole.alias("ids"), "tokens"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of 2,048 tokens: where each of its pieces lies, with a checksum of the piece's tokens."""
    pieces = stored(tokenized(spark.read.parquet(table_path(data_dir, "documents"))), "pieces", compression="zstd")
    return pack(pieces, carry={"ids_crc32": F.crc32("ids")}).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
