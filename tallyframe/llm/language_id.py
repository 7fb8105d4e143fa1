"""Language identification with unigram piece models, summed over every segmentation of a word.

Each language has a probability for every piece of a fixed public vocabulary.
A word may be cut into pieces in many ways; its probability is the sum over all
of them, found by the forward algorithm. A text's languages are compared by the
product over its words.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tables import Shared, stored
from tallyframe.sources.tables import table_path

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Everything in ASCII but letters separates words.
SEPARATORS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
SMOOTHING = 0.01
LEARNED_BYTES = 65  # longer words are learned from in parts, which keeps probabilities within the range of floats


class LanguageModel(NamedTuple):
    """Languages, each piece's probability in every language, and that of pieces never met in training."""

    languages: list[str]
    pieces: dict[bytes, list[float]]
    unseen: list[float]
    longest: int


def default_vocabulary() -> str:
    """The multilingual byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_pieces(path: str) -> list[bytes]:
    """Pieces that can stand in a word: those without white space inside. Every single byte is one."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    return [p for p in pieces if len(p) == 1 or p.strip() and not re.search(rb"\s", p[1:])]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(SEPARATORS).split()


def word_likelihoods(word: bytes, model: LanguageModel) -> list[float]:
    """Log-probability of a word in each language, over all its segmentations."""
    word = b" " + word
    n, k = len(word), len(model.languages)
    ahead: list[list[float] | None] = [None] * (n + 1)
    ahead[0] = [1.0] * k
    scaled = 0.0
    get, unseen, longest = model.pieces.get, model.unseen, model.longest
    for i in range(n):
        here = ahead[i]
        if max(here) < 1e-100:  # Keep very long words within the range of floats.
            for j in range(i, min(n, i + longest) + 1):
                if ahead[j]:
                    ahead[j] = [x * 1e100 for x in ahead[j]]
            here, scaled = ahead[i], scaled - math.log(1e100)
        for j in range(i + 1, min(n, i + longest) + 1):
            p = get(word[i:j])
            if p is None:
                if j > i + 1:
                    continue
                p = unseen
            there = ahead[j]
            ahead[j] = [a * b for a, b in zip(here, p)] if there is None else [c + a * b for a, b, c in zip(here, p, there)]
        ahead[i] = None
    return [math.log(max(x, 1e-300)) + scaled for x in ahead[n]]


class WordTable:
    """Log-probabilities of words in each language, worked out for many words at a time and kept by word."""

    def __init__(self, model: LanguageModel, limit: int):
        self.model, self.limit = model, limit
        pieces = sorted((self._hash(p), p) for p in model.pieces)
        self.keys = np.array([h for h, _ in pieces] or [0], np.uint64)
        self.chances = np.array([model.pieces[p] for _, p in pieces] or [[0.0] * len(model.languages)])
        self.bytes = np.array([model.pieces.get(bytes([b]), model.unseen) for b in range(256)])
        self.known = np.zeros(1 << 20, bool)
        self.known[self.keys >> np.uint64(44)] = True
        self.places: dict[bytes, int] = {}
        self.rows = np.zeros((limit, len(model.languages)))

    @staticmethod
    def _step(h, byte):
        return (h ^ byte) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xD6E8FEB86659FD93)

    def _hash(self, piece: bytes) -> int:
        h = np.zeros(1, np.uint64)
        for byte in piece:
            h = self._step(h, np.uint64(byte))
        return int(h[0])

    def _same_length(self, words: list[bytes]) -> np.ndarray:
        """Likelihoods of words of one length, by the forward algorithm over all of them at once."""
        text = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1).T
        text = np.vstack([np.full(len(words), 32, np.uint8), text])
        size, wide = len(text), text.astype(np.uint64)
        ahead = np.zeros((size + 1, len(words), len(self.model.languages)))
        ahead[0] = 1
        for i in range(size):
            ahead[i + 1] += ahead[i] * self.bytes[text[i]]
            h = self._step(np.zeros(len(words), np.uint64), wide[i])
            for j in range(i + 1, min(size, i + self.model.longest)):
                h = self._step(h, wide[j])
                some = np.flatnonzero(self.known[h >> np.uint64(44)])
                if len(some):
                    at = np.minimum(np.searchsorted(self.keys, h[some]), len(self.keys) - 1)
                    right = self.keys[at] == h[some]
                    some, at = some[right], at[right]
                    ahead[j + 1, some] += ahead[i, some] * self.chances[at]
        return ahead[size]

    def add(self, words: set[bytes]) -> None:
        new = words.difference(self.places)
        if len(self.places) + len(new) > self.limit:
            self.places.clear()
            new = words
        by_length: dict[int, list[bytes]] = {}
        for word in new:
            by_length.setdefault(len(word), []).append(word)
        for size, group in by_length.items():
            for start in range(0, len(group), 4096):
                some = group[start:start + 4096]
                first = len(self.places)
                self.places.update(zip(some, range(first, first + len(some))))
                found = self._same_length(some) if len(some) > 20 and size < 64 else np.zeros((len(some), 1))
                rows = self.rows[first:first + len(some)]
                rows[:] = np.log(np.maximum(found, 1e-300))
                for k in np.flatnonzero(found.min(axis=1) < 1e-290):  # few of a length, or out of range
                    rows[k] = word_likelihoods(some[k], self.model)

    def total(self, words: list[bytes]) -> np.ndarray:
        """Summed log-probabilities of the words of a text, every one of which was added."""
        return self.rows[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))].sum(axis=0)


def expected_pieces(word: bytes, count: int, chance: dict[bytes, float], longest: int, into: Counter) -> None:
    """Add how often each piece is expected in ``count`` copies of a word, over all its segmentations.

    Long words, such as passages in scripts without spaces, are cut into parts between characters.
    """
    word = b" " + word
    while len(word) > LEARNED_BYTES:
        end = next(i for i in range(LEARNED_BYTES, 0, -1) if word[i] & 0xC0 != 0x80)
        _expected_in_part(word[:end], count, chance, longest, into)
        word = word[end:]
    _expected_in_part(word, count, chance, longest, into)


def _expected_in_part(word: bytes, count: int, chance: dict[bytes, float], longest: int, into: Counter) -> None:
    n = len(word)
    spans = [(i, j, p, chance[p]) for i in range(n) for j in range(i + 1, min(n, i + longest) + 1)
             if (p := word[i:j]) in chance]
    ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    for i, j, _, x in spans:
        ahead[j] += ahead[i] * x
    for i, j, _, x in reversed(spans):
        behind[i] += behind[j] * x
    if ahead[n] > 0:
        for i, j, p, x in spans:
            into[p] += count * ahead[i] * x * behind[j] / ahead[n]


def fit_languages(labelled: DataFrame, vocabulary: str | None = None, per_language: int = 500,
                  rounds: int = 2) -> LanguageModel:
    """Piece probabilities of each language in ``labelled`` (columns text, lang), by expectation maximisation.

    Rows with a null language are left out. About ``per_language`` texts of
    each language are used, picked by a hash of the text; that bounds the work.
    """
    pieces = read_pieces(vocabulary or default_vocabulary())
    longest = max(map(len, pieces))
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, [], longest)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                seen.setdefault(lang, Counter()).update(words_of(text))
            rows = [(lang, w, c) for lang, words in seen.items() for w, c in words.items()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows) if rows else ([], [], []), (pa.string(), pa.binary(), pa.int64()))], names=["lang", "word", "n"])

    words = stored(sample.mapInArrow(count_words, "lang string, word binary, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    chances = {lang: dict.fromkeys(pieces, 1 / len(pieces)) for lang in languages}
    for _ in range(rounds):
        shared = Shared(words.sparkSession, chances)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            seen: dict[str, Counter] = {}
            known = shared.value()
            for batch in batches:
                for lang, word, n in zip(*[batch.column(c).to_pylist() for c in ("lang", "word", "n")]):
                    expected_pieces(word, n, known[lang], longest, seen.setdefault(lang, Counter()))
            rows = [(lang, p, c) for lang, found in seen.items() for p, c in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows) if rows else ([], [], []), (pa.string(), pa.binary(), pa.float64()))], names=["lang", "piece", "n"])

        # At most one row for each piece of the vocabulary and language.
        sums = words.mapInArrow(expect, "lang string, piece binary, n double").groupBy("lang", "piece").agg(
            F.sum("n").alias("n")).collect()
        counts: dict[str, dict[bytes, float]] = {lang: {} for lang in languages}
        for row in sums:
            counts[row.lang][bytes(row.piece)] = row.n
        for lang, found in counts.items():
            total = sum(found.values()) + SMOOTHING * len(pieces)
            chances[lang] = {p: (found.get(p, 0.0) + SMOOTHING) / total for p in pieces}
    known = {p for found in counts.values() for p, n in found.items() if n > SMOOTHING}
    return LanguageModel(languages, {p: [chances[x][p] for x in languages] for p in pieces if p in known},
                         [chances[x][pieces[0]] if pieces[0] not in known else min(chances[x].values()) for x in languages],
                         max(map(len, known), default=1))


def _settle(waiting: list[tuple[int, list[bytes]]], table: WordTable | None, totals: np.ndarray) -> int:
    """Add the waiting words to their texts' totals; no more words wait."""
    if waiting:
        table.add(set().union(*[words for _, words in waiting]))
    for row, words in waiting:
        totals[row] += table.total(words)
    waiting.clear()
    return 0


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
             row_col: str | None = None, cached_words: int = 300_000) -> DataFrame:
    """Per row: its id, the likeliest language and that language's probability among those learned.

    Texts that are null or have no letter get ``und`` and 0, as does every text
    where no language was learned. Whole texts are read; words met before are
    looked up, up to ``cached_words`` at a time. The column ``row_col`` is
    carried along unchanged. Only texts are sent to Python, since whole rows
    would take several times the memory.
    """
    carried = [row_col] if row_col else []
    shared = Shared(docs.sparkSession, model)

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value()
        table = WordTable(model, cached_words) if model.languages else None
        for texts in columns:
            totals = np.full((len(texts), max(1, len(model.languages))), np.nan)
            waiting: list[tuple[int, list[bytes]]] = []
            size = 0
            for row, text in enumerate(texts):
                text = text.as_py()
                if text and table and LETTER.search(text):
                    totals[row] = 0
                    words = words_of(text)
                    for start in range(0, len(words), cached_words // 2):
                        waiting.append((row, words[start:start + cached_words // 2]))
                        size += len(waiting[-1][1])
                        if size >= cached_words // 2:
                            size = _settle(waiting, table, totals)
            _settle(waiting, table, totals)
            sure = ~np.isnan(totals[:, 0])
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            best = np.where(sure, odds.argmax(axis=1), 0)
            scores = np.where(sure, 1 / odds.sum(axis=1), 0.0)
            langs = [model.languages[b] if s else UNKNOWN for b, s in zip(best, sure)]
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang_pred", "score"])

    # Spark would run a deterministic function once more for a filter on its result.
    language = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
    return (docs.select(F.col(id_col).cast("long").alias("id"), language(text_col).alias("found"), *carried)
            .select(F.col("id").alias(id_col), "found.lang_pred", "found.score", *carried))


def held_out() -> Column:
    """A quarter of the documents, picked by id, is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` whose language can be told by a model learned from their own columns text and lang.

    Texts that are null or without a letter go. Where ``lang`` is null, the
    predicted language takes its place. If no row has a language to learn from,
    all other texts stay as they are.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(LETTER.pattern))
    found = identify(docs.select(F.struct("*").alias("row"), "doc_id", "text"), model, row_col="row")
    row = F.col("row")
    return (found.where(F.col("lang_pred") != UNKNOWN)
            .select(row.withField("lang", F.coalesce(row["lang"], "lang_pred")).alias("row")).select("row.*"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_languages(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
