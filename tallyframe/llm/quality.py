"""Text quality: ridge regression on random Fourier features of document statistics, calibrated by isotonic regression.

Random Fourier features turn a Gaussian kernel into a plain dot product, so the
fit needs only sums over rows: each partition adds up its normal equations and
the driver solves one small system, whatever the number of rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.language_id import held_out
from tallyframe.llm.tables import partition_sum, stored
from tallyframe.sources.tables import table_path

STATISTICS = ("log_bytes", "log_words", "word_bytes", "upper", "digits", "marks", "spaces", "breaks", "wide",
              "distinct_words", "top_word", "repeated_neighbours", "distinct_lines", "line_bytes", "odd_endings",
              "short_words", "long_words", "capitals")
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
SCORE_STEPS = 200


def statistics(text: bytes | None) -> list[float]:
    """Shares and sizes that describe a whole text without its topic; all finite for empty texts."""
    text = text or b""
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = text.splitlines()
    n, w, m = max(1, len(text)), max(1, len(words)), max(1, len(lines))
    counts = Counter(words)
    return [np.log1p(len(text)), np.log1p(len(words)), len(text) / w, seen[65:91].sum() / n, seen[48:58].sum() / n,
            seen[list(MARKS)].sum() / n, seen[32] / n, seen[10] / n, seen[128:].sum() / n,
            len(counts) / w ** 0.8, max(counts.values(), default=0) / w,
            sum(map(bytes.__eq__, words, words[1:])) / w, len(set(lines)) / m, np.log1p(len(text) / m),
            sum(map(MARKS.__contains__, (x[-1:] for x in words))) / w,
            sum(len(x) < 3 for x in words) / w, sum(len(x) > 12 for x in words) / w, sum(map(bytes.istitle, words)) / w]


class QualityModel(NamedTuple):
    """Scaling, Fourier frequencies and phases, ridge weights, and the calibrated steps of the raw score."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(rows), 1)), waves])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.steps, self.chances)


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the statistics of every row's text.

    Null counts as empty. Repeated rows are described each, rows with a null id too. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[float(x) for x in statistics(t)] for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["id", "stats"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, stats array<double>").withColumnRenamed("id", id_col))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(STATISTICS))


def _summed(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum over all rows of the array that ``measure(stats, labels)`` gives for a batch."""
    return partition_sum(rows.select("stats", "label"), lambda batch: measure(
        _rows(batch), batch.column("label").to_numpy(zero_copy_only=False).astype(float)))


def _increasing(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest never falling sequence: neighbours in the wrong order are averaged."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][1] + v * w) / (pools[-1][1] + w), pools[-1][1] + w, pools[-1][2] + n]
    return np.concatenate([[v] * n for v, _, n in pools])


def fit_quality(described: DataFrame, waves: int = 192, width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel | None:
    """Fit on rows with ``stats`` and ``label`` (0 or 1); rows without a label are left out. None without any row.

    ``width`` is the kernel's width in standard deviations of the statistics.
    """
    described = described.where("label is not null")
    moments = _summed(described, lambda x, y: np.vstack([np.full(x.shape[1], len(x)), x.sum(axis=0), (x * x).sum(axis=0)]))
    if moments is None:
        return None
    mean = moments[1] / moments[0]
    spread = np.sqrt(np.maximum(moments[2] / moments[0] - mean ** 2, 1e-12))
    draw = np.random.default_rng(seed)
    model = QualityModel(mean, spread, draw.normal(size=(len(mean), waves)) / width, draw.uniform(0, 2 * np.pi, waves),
                         np.zeros(waves + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return z.T @ np.hstack([z, y[:, None]])

    sums = _summed(described, equations)
    weights = np.linalg.solve(sums[:, :-1] + ridge * moments[0, 0] / waves * np.eye(waves + 1), sums[:, -1])
    model = model._replace(weights=weights)

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        place = np.clip((model.features(x) @ model.weights + 0.5) / 2 * SCORE_STEPS, 0, SCORE_STEPS - 1).astype(int)
        return np.vstack([np.bincount(place, minlength=SCORE_STEPS), np.bincount(place, y, SCORE_STEPS)])

    rows, good = _summed(described, histogram)
    used = rows > 0
    steps = (np.arange(SCORE_STEPS)[used] + 0.5) * 2 / SCORE_STEPS - 0.5
    return model._replace(steps=steps, chances=_increasing((good[used] + 0.5) / (rows[used] + 1), rows[used]))


def score_quality(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """``described`` with ``score``, the chance of label 1; 0.5 everywhere without a model."""
    if model is None:
        return described.withColumn("score", F.lit(0.5))
    kept = [f for f in described.schema.fields if f.name != "stats"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_rows(batch)) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(score, pa.float64())],
                                             names=[*[f.name for f in kept], "score"])

    return described.mapInArrow(run, T.StructType([*kept, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being marked as good, learned from labelled documents that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    described = stored(describe(docs), "statistics")
    model = fit_quality(stored(described.where(~held_out()).join(labels, "doc_id"), "labelled-statistics"))
    scored = score_quality(described, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
