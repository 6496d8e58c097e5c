"""Document quality from random-indexing word vectors and a small neural network."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionstream.llm.parts import in_parts
from sessionstream.llm.tables import TABLE_SCHEMA, summed_table, table_rows

WORDS = 1 << 15  # slots of the word table; words that share one share a vector
DIMENSIONS = 32
REACH = 2  # words to either side that count as context

# Letters and digits, or other signs, of UTF-8 text.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x09-\x0d\x20]+")
REPEATED, NOTHING = 0, 1


def token_slots(text: str) -> np.ndarray:
    """The word slots of a text, in order.

    Runs of signs are words of their own. A word that repeats the one before it becomes the
    token REPEATED, so that stuttering text looks alike whatever word it repeats. A text
    without words is the single token NOTHING.
    """
    hashes = np.fromiter(map(zlib.crc32, TOKEN.findall(text.encode("utf-8", "surrogatepass"))), np.int64)
    if not len(hashes):
        return np.array([NOTHING])
    slots = hashes % (WORDS - 2) + 2
    slots[1:][hashes[1:] == hashes[:-1]] = REPEATED
    return slots


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Every word slot's random index vector: the two dimensions that are not 0, and their signs."""
    draw = np.random.default_rng(1)
    return draw.integers(0, DIMENSIONS, (2, WORDS)), draw.choice([-1, 1], (2, WORDS))


def context_sums(texts: Iterator[list[str]]) -> np.ndarray:
    """For every word slot, the sum of the index vectors of the words around its occurrences."""
    places, signs = index_vectors()
    sums = np.zeros(WORDS * DIMENSIONS)
    for batch in texts:
        documents = [token_slots(text) for text in batch]
        if not documents:
            continue
        words = np.concatenate(documents)
        document = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        for distance in range(1, REACH + 1):
            together = document[:-distance] == document[distance:]
            left, right = words[:-distance][together], words[distance:][together]
            for word, neighbour in ((left, right), (right, left)):
                for place, sign in zip(places, signs, strict=True):
                    sums += np.bincount(word * DIMENSIONS + place[neighbour], sign[neighbour], len(sums))
    return sums.astype(np.int64)


def train_word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """A vector of length 1 (or 0, if never seen with others) for every word slot, from all texts.

    Each task adds up its own table; the tables' sum has ``WORDS * DIMENSIONS`` numbers,
    however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield table_rows(context_sums([t or "" for t in texts.to_pylist()] for texts in in_parts(b.column(0) for b in batches)))

    sums = summed_table(docs.select(F.col(text)).mapInArrow(count, TABLE_SCHEMA), WORDS * DIMENSIONS)
    vectors = sums.reshape(WORDS, DIMENSIONS).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """Word vectors, the network's two layers, and the temperature that calibrates its output."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float

    def pooled(self, text: str) -> np.ndarray:
        """The mean of the vectors of a text's words."""
        counts = np.bincount(token_slots(text), minlength=WORDS)
        used = np.flatnonzero(counts)
        return counts[used] @ self.vectors[used] / counts[used].sum()

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inputs = np.clip((pooled - self.centre) / self.scale, -10, 10)
        inside = np.tanh(_with_one(inputs) @ self.hidden)
        return _with_one(inside) @ self.output

    def score(self, df: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
        """Add the probability, from 0 to 1, that each whole text is of good quality. Null counts as empty."""
        model = df.sparkSession.sparkContext.broadcast(self)

        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in in_parts(batches):
                pooled = [model.value.pooled(t or "") for t in texts.to_pylist()]
                logits = model.value.logits(np.array(pooled).reshape(-1, DIMENSIONS)) / model.value.temperature
                yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())

        return df.withColumn(into, F.arrow_udf(scores, "double")(F.col(text)))


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def train_quality(
    sample: DataFrame, vectors: np.ndarray, units: int = 16, steps: int = 600, penalty: float = 1e-4
) -> QualityModel:
    """Fit the network on a bounded sample with columns ``text`` and ``label`` (0 or 1).

    Tasks pool the word vectors; the driver gets ``DIMENSIONS`` numbers per text of the sample.
    Every fifth text only serves to find the temperature that makes the scores match the
    observed shares. Without texts of both classes every score is the smoothed share of label 1.
    """
    blank = QualityModel(vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS), np.zeros((DIMENSIONS + 1, units)), np.zeros(units + 1), 1.0)
    shared = sample.sparkSession.sparkContext.broadcast(blank)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            packed = [shared.value.pooled(t or "").astype(np.float64).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column("label")], ["pooled", "label"])

    rows = sample.select("text", "label").mapInArrow(pool, "pooled binary, label int").collect()
    rows = sorted((bytes(row["pooled"]), row["label"]) for row in rows)  # the same order in every run
    labels = np.array([label for _, label in rows], float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    blank.output[-1] = np.log(share / (1 - share))
    if len(set(labels.tolist())) < 2:
        return blank
    pooled = np.array([np.frombuffer(p) for p, _ in rows])
    held = np.arange(len(rows)) % 5 == 0
    if len(set(labels[held].tolist())) < 2:
        held = np.ones(len(rows), bool)
    fitted = ~held if len(set(labels[~held].tolist())) == 2 else np.ones(len(rows), bool)

    draw = np.random.default_rng(2)
    model = QualityModel(
        vectors,
        pooled[fitted].mean(0),
        pooled[fitted].std(0) + 1e-6,
        draw.normal(0, DIMENSIONS**-0.5, (DIMENSIONS + 1, units)),
        np.append(draw.normal(0, units**-0.5, units), blank.output[-1]),
        1.0,
    )
    inputs = _with_one(np.clip((pooled[fitted] - model.centre) / model.scale, -10, 10))
    layers, moments = [model.hidden, model.output], [[0.0, 0.0], [0.0, 0.0]]
    for step in range(1, steps + 1):
        inside = np.tanh(inputs @ model.hidden)
        errors = (1 / (1 + np.exp(-np.clip(_with_one(inside) @ model.output, -30, 30))) - labels[fitted]) / len(inputs)
        back = np.outer(errors, model.output[:-1]) * (1 - inside**2)
        for layer, moment, gradient in zip(layers, moments, (inputs.T @ back, _with_one(inside).T @ errors), strict=True):
            gradient = gradient + penalty * layer
            moment[0] = 0.9 * moment[0] + 0.1 * gradient
            moment[1] = 0.99 * moment[1] + 0.01 * gradient**2
            layer -= 0.02 * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)

    logits = model.logits(pooled[held])
    candidates = np.geomspace(0.25, 8, 60)
    losses = [np.logaddexp(0, np.where(labels[held] == 1, -logits, logits) / t).mean() for t in candidates]
    model.temperature = float(candidates[int(np.argmin(losses))])
    return model
