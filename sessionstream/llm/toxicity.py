"""Toxicity scores from a linear classifier on character n-grams, scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionstream.llm.tables import TABLE_SCHEMA, summed_table, table_rows

LENGTHS = (4, 5, 6)
SLOTS = 1 << 20


def ngram_slots(text: str) -> np.ndarray:
    """Hashes, in ``range(SLOTS)``, of all character n-grams of the lower-cased text, repeats included.

    A blank before and after the text marks its ends as word ends.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found = []
    for n in LENGTHS:
        if len(points) >= n:
            hashes = np.full(len(points) - n + 1, n, np.uint64)
            for i in range(n):
                hashes *= np.uint64(0x9E3779B97F4A7C15)
                hashes += points[i : len(points) - n + 1 + i]
            hashes *= np.uint64(0xD6E8FEB86659FD93)
            found.append(hashes >> np.uint64(44))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


@dataclass
class ToxicityModel:
    """``weights`` has one number per n-gram slot: its naive Bayes ratio times its learnt weight."""

    weights: np.ndarray
    bias: float

    def score_text(self, text: str) -> float:
        """The probability that a text is toxic: every n-gram counts once, however often it occurs."""
        slots = ngram_slots(text)
        slots = np.unique(slots[self.weights[slots] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.weights[slots].sum() + self.bias, -30, 30))))

    def score(self, df: DataFrame, text: str = "text", into: str = "toxicity") -> DataFrame:
        """Add the probability, from 0 to 1, that each whole text is toxic. A null text scores like an empty one."""
        model = df.sparkSession.sparkContext.broadcast(self)

        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array([model.value.score_text(t or "") for t in texts.to_pylist()], pa.float64())

        return df.withColumn(into, F.arrow_udf(scores, "double")(F.col(text)))


def train_toxicity(sample: DataFrame, features: int = 4096, steps: int = 300, penalty: float = 1e-3) -> ToxicityModel:
    """Fit the classifier on a bounded sample with columns ``text`` and ``label`` (0 or 1).

    Tasks count in how many texts of each class every n-gram occurs. The log of the ratio of
    its rates in the two classes scales the n-gram's feature. The ``features`` n-grams whose
    ratio stands out most from chance are kept, and a logistic regression weighs them. The
    driver holds the sample's kept features only. Without texts of both classes every score is
    the share of label 1, smoothed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros(2 * SLOTS, np.int64)
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                tables[np.unique(ngram_slots(text or "")) + SLOTS * label] += 1
        yield table_rows(tables)

    clean, toxic = summed_table(sample.mapInArrow(count, TABLE_SCHEMA), 2 * SLOTS).reshape(2, SLOTS)
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    negatives, positives = sizes.get(0, 0), sizes.get(1, 0)
    bias = float(np.log((positives + 0.5) / (negatives + 0.5)))
    if not positives or not negatives:
        return ToxicityModel(np.zeros(SLOTS, np.float32), bias)

    ratio = np.log((toxic + 0.5) / (positives + 1)) - np.log((clean + 0.5) / (negatives + 1))
    chance = np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    kept = np.argsort(-np.abs(ratio) / chance, kind="stable")[:features]
    column = np.full(SLOTS, -1, np.int64)
    column[kept] = np.arange(len(kept))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [column[ngram_slots(text or "")] for text in batch.column("text").to_pylist()]
            packed = [np.unique(f[f >= 0]).astype(np.int32).tobytes() for f in found]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column("label")], ["features", "label"])

    rows = sample.select("text", "label").mapInArrow(select, "features binary, label int").collect()
    found = [np.frombuffer(bytes(row["features"]), np.int32) for row in rows]
    labels = np.array([row["label"] for row in rows], np.float64)
    weights, bias = _logistic_regression(found, labels, ratio[kept], bias, steps, penalty)
    table = np.zeros(SLOTS, np.float32)
    table[kept] = weights * ratio[kept]
    return ToxicityModel(table, bias)


def _logistic_regression(found, labels, scales, bias, steps, penalty) -> tuple[np.ndarray, float]:
    """Weights of sparse 0/1 features times their scales, by full-batch Adam."""
    columns = np.concatenate(found)
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    values = scales[columns]
    weights = np.zeros(len(scales) + 1)
    weights[-1] = bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margins = np.bincount(rows, values * weights[columns], len(found)) + weights[-1]
        errors = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels) / len(labels)
        gradient = np.append(np.bincount(columns, values * errors[rows], len(scales)) + penalty * weights[:-1], errors.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])
