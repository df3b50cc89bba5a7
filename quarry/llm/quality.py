"""Text quality by ordinal regression on graded ratings.

A cumulative-link model has one weight per hashed text feature, shared by all
grades, and ordered thresholds between the grades. It gives the chance of
every grade, hence the expected grade and the chance to reach a given one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import Words, mix, slices

BUCKETS = 1 << 16
# Most rated documents of each grade that the model is fitted on.
ROWS_PER_GRADE = 1500
MOST_GRADES = 100
STEPS = 200
RATE = 0.1
PENALTY = 2e-4


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) pairs, each once: starts and ends of words, capitals, and repeated words."""
    text = words.texts_of_words()
    h = words.hashes()
    length = words.end - words.start
    start = words.hashes(4)
    tail = words.data[words.end - 1].astype(np.uint64) | (
        np.where(length > 1, words.data[np.maximum(words.end - 2, 0)], 0).astype(np.uint64) << np.uint64(8))
    upper = (words.data[words.start] - np.uint8(65) < 26) & (length > 3) & (
        words.data[np.minimum(words.start + 1, len(words.data) - 1)] - np.uint8(65) < 26)
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (text[1:] == text[:-1])
    flags = np.uint64(1) + upper.astype(np.uint64) + np.uint64(2) * again.astype(np.uint64)
    hashed = np.concatenate([start, mix(tail + np.uint64(1 << 20)), mix(flags + np.uint64(1 << 40))])
    pairs = np.unique(np.tile(text, 3) * np.int64(BUCKETS) + (hashed % np.uint64(BUCKETS)).astype(np.int64))
    return pairs // BUCKETS, pairs % BUCKETS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class OrdinalModel:
    """P(grade > j) = sigmoid(score - threshold j), with thresholds in ascending order."""

    def __init__(self, grades: list):
        self.grades = grades
        self.weights = np.zeros(BUCKETS)
        self.thresholds = np.zeros(max(len(grades) - 1, 0))

    def score(self, row: np.ndarray, bucket: np.ndarray, rows: int) -> np.ndarray:
        return np.bincount(row, self.weights[bucket], minlength=rows)

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > j) for every row and threshold j."""
        return _sigmoid(score[:, None] - self.thresholds[None, :])

    def fit(self, row: np.ndarray, bucket: np.ndarray, grade: np.ndarray, counts: np.ndarray) -> OrdinalModel:
        """Maximum penalised likelihood by gradient steps with momentum and scaling (Adam).

        ``counts`` says how many rated documents each grade has in all; the
        sample is weighted to that mix.
        """
        n, k = len(grade), len(self.grades)
        if k < 2:
            return self
        share = (n * counts / counts.sum() / np.maximum(np.bincount(grade, minlength=k), 1))[grade]
        first = np.linspace(-1, 1, k - 1) if k > 2 else np.zeros(1)
        # Threshold gaps are exponentials, which keeps the order.
        state = np.concatenate([self.weights, [first[0]], np.log(np.diff(first))])
        mean, square = np.zeros_like(state), np.zeros_like(state)
        for step in range(1, STEPS + 1):
            self.weights = state[:BUCKETS]
            gaps = np.exp(state[BUCKETS + 1:])
            self.thresholds = state[BUCKETS] + np.concatenate(([0.0], np.cumsum(gaps)))
            tail = np.hstack([np.ones((n, 1)), self.tails(self.score(row, bucket, n)), np.zeros((n, 1))])
            above, below = tail[np.arange(n), grade], tail[np.arange(n), grade + 1]
            chance = np.maximum(above - below, 1e-12)
            slope_above, slope_below = above * (1 - above) / chance, below * (1 - below) / chance
            pull = share * (slope_above - slope_below) / n
            by_threshold = np.bincount(grade, share * slope_below / n, minlength=k)[:k - 1] - np.bincount(
                grade, share * slope_above / n, minlength=k)[1:]
            gap_pull = np.cumsum(by_threshold[::-1])[::-1]
            gradient = np.concatenate([
                np.bincount(bucket, pull[row], minlength=BUCKETS) - PENALTY * self.weights,
                [gap_pull[0]], gap_pull[1:] * gaps])
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient ** 2
            state = state + RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        return self


def fit_quality(documents: DataFrame, ratings: DataFrame, rating: str = "quality") -> OrdinalModel:
    """Fit on at most ``ROWS_PER_GRADE`` rated documents per grade, drawn by a hash of doc_id.

    Ratings are whole numbers, and each value that occurs is a grade. Null
    ratings are ignored. More than ``MOST_GRADES`` different ratings are an error.
    """
    rated = ratings.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(rating).cast("int").alias("grade")
                           ).filter("doc_id IS NOT NULL AND grade IS NOT NULL")
    sizes = {r["grade"]: r["count"] for r in rated.groupBy("grade").count().orderBy("grade").limit(MOST_GRADES + 1).collect()}
    if len(sizes) > MOST_GRADES:
        raise ValueError(f"ratings have more than {MOST_GRADES} different values; merge them into fewer grades")
    grades = sorted(sizes)
    model = OrdinalModel(grades)
    drawn = [r for g in grades for r in rated.filter(F.col("grade") == g).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(ROWS_PER_GRADE).collect()]
    if not drawn:
        return model
    sample = documents.sparkSession.createDataFrame(drawn, "doc_id long, grade int")
    rows, buckets, known = [], [], []

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, bucket = features(Words(part.column("text")))
                cuts = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("grade"), pa.ListArray.from_arrays(
                    pa.array(cuts), pa.array(bucket.astype(np.int32)))], ["grade", "buckets"])

    table = documents.join(F.broadcast(sample), "doc_id").select("grade", "text").mapInArrow(
        hashed, "grade int, buckets array<int>").toArrow()
    for i, (grade, own) in enumerate(zip(table["grade"].to_pylist(), table["buckets"])):
        bucket = own.values.to_numpy()
        rows.append(np.full(len(bucket), i))
        buckets.append(bucket)
        known.append(grades.index(grade))
    if rows:
        model.fit(np.concatenate(rows), np.concatenate(buckets).astype(np.int64), np.array(known),
                  np.array([sizes[g] for g in grades], np.float64))
    return model


def score_quality(documents: DataFrame, model: OrdinalModel, good: int | None = None) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``p_good`` (chance of grade ``good`` or better) and ``kept`` (at least one half).

    ``good`` is the highest grade unless given. One row per input row; null
    and empty texts are scored by the thresholds alone. Without any rated
    document the values are null and everything is kept. Further columns are
    ignored.
    """
    grades = np.array(model.grades, np.float64)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    level = len(grades) - 2 if good is None else model.grades.index(good) - 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for part in slices(batch):
                n = part.num_rows
                if len(grades):
                    tails = fitted.tails(fitted.score(*features(Words(part.column("text"))), n))
                    expected = pa.array(grades[0] + tails @ np.diff(grades))
                    top = pa.array(tails[:, level] if level >= 0 else np.ones(n))
                else:
                    expected = top = pa.nulls(n, pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), expected, top],
                                                 ["doc_id", "expected_grade", "p_good"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id long, expected_grade double, p_good double").withColumn(
        "kept", F.coalesce(F.col("p_good") >= 0.5, F.lit(True)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of all ``documents``, learned from the ratings in ``labels``."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(documents, fit_quality(documents, spark.read.parquet(f"{base_dir}/labels.parquet")))
