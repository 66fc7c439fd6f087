"""Quality of documents by a factorisation machine over words and the structure of the text.

A text is a sparse vector: the share of each hashed word, and coarse steps of statistics about its length,
lines, marks, digits and capitals. Beside a weight, each feature has a short vector, and two features of a
text interact by the product of theirs. The sum over all pairs is half the difference between the square of
the summed vectors and the sum of their squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import text_slices
from feedyard.llm.training_sample import sample_texts
from feedyard.llm.word_hashes import hash_words, text_bytes

WORD_BUCKETS = 1 << 16
#: Statistics of a text, and the steps of each, on a scale of powers of two.
N_STATISTICS, STEPS = 11, 16
SCORED = "doc_id long, score double"


@dataclass
class Rows:
    """Sparse rows: the features and values of all of them in order, and the number of each row's."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum a value (or a row of values) per feature over each row; every row has some."""
        return np.add.reduceat(terms, np.cumsum(self.sizes) - self.sizes, axis=0)


def _marked(data: np.ndarray, offsets: np.ndarray, marks: bytes) -> np.ndarray:
    """How many bytes of each text are among the marks."""
    is_mark = np.zeros(256, dtype=np.int64)
    is_mark[list(marks)] = 1
    total = np.concatenate([[0], np.cumsum(is_mark[data])])
    return total[offsets[1:]] - total[offsets[:-1]]


def _statistics(data: np.ndarray, offsets: np.ndarray, n_words: np.ndarray, n_distinct: np.ndarray) -> np.ndarray:
    """A step from 0 to STEPS - 1 for each text (row) and statistic (column)."""
    size = np.diff(offsets)
    capitals = _marked(data, offsets, bytes(range(65, 91)))
    letters = capitals + _marked(data, offsets, bytes(range(97, 123)))
    lines = 1 + _marked(data, offsets, b"\n")
    shares = [
        (capitals, letters),
        (_marked(data, offsets, b"0123456789"), size),
        (_marked(data, offsets, b"#*$%&|<>{}[]_=~^"), n_words),
        (_marked(data, offsets, b"|"), n_words),
        (_marked(data, offsets, b"!?"), n_words),
        (_marked(data, offsets, b".,;:"), n_words),
        (lines, n_words),
        (n_distinct, n_words),
        (n_words, size),
    ]
    # Shares from 2^-12 to 2^2 in single steps, lengths in steps of a factor of four.
    steps = [np.where(part > 0, np.log2(np.maximum(part, 1) / np.maximum(whole, 1)) + 13, 0) for part, whole in shares]
    steps += [np.log2(size + 1) / 2, np.log2(n_words + 1) / 2]
    return np.clip(np.stack(steps, axis=1), 0, STEPS - 1).astype(np.int64)


def text_features(texts: pa.Array) -> Rows:
    """The features of an Arrow column of texts; a null text is empty."""
    data, offsets = text_bytes(texts)
    words, n_words = hash_words(data, offsets, lower=True)
    owner = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    keys, counts = np.unique(owner * np.uint64(WORD_BUCKETS) + words % np.uint64(WORD_BUCKETS), return_counts=True)
    text, bucket = np.divmod(keys.astype(np.int64), WORD_BUCKETS)
    n_distinct = np.bincount(text, minlength=len(n_words))
    weight = np.sqrt(counts)
    norm = np.sqrt(np.bincount(text, weight**2, minlength=len(n_words)))
    steps = _statistics(data, offsets, n_words, n_distinct)
    features = np.concatenate([bucket, (WORD_BUCKETS + np.arange(N_STATISTICS) * STEPS + steps).ravel()])
    values = np.concatenate([weight / norm[text], np.full(steps.size, 1 / np.sqrt(N_STATISTICS))])
    order = np.argsort(np.concatenate([text, np.repeat(np.arange(len(n_words)), N_STATISTICS)]), kind="stable")
    return Rows(features[order], values[order], n_distinct + N_STATISTICS)


@dataclass
class FactorisationMachine:
    """An offset, a weight per feature, and for the interactions a row per factor with a value per feature."""

    offset: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, rows: Rows) -> np.ndarray:
        if not len(rows.sizes):
            return np.zeros(0)
        total = self.offset + rows.sums(self.weights[rows.features] * rows.values)
        for factor in self.factors:
            # One factor at a time keeps what is in memory small.
            parts = factor[rows.features] * rows.values
            total += (rows.sums(parts) ** 2 - rows.sums(parts**2)) / 2
        return total

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(text_features(texts)), -30, 30)))


def train(
    rows: Rows, targets: np.ndarray, n_factors: int = 8, steps: int = 120, rate: float = 0.05, ridge: float = 1e-4
) -> FactorisationMachine:
    """Fit a machine to rows with targets of 0 and 1 by Adam; both classes weigh as much as they occur."""
    n_features = WORD_BUCKETS + STEPS * N_STATISTICS
    used, local = np.unique(rows.features, return_inverse=True)
    rows = Rows(local, rows.values, rows.sizes)
    share = (targets.sum() + 1) / (len(targets) + 2)
    start = np.random.default_rng(1).normal(0, 0.05, (n_factors, len(used)))
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(len(used)), start)
    owner = rows.owners()
    moments = np.zeros((2, 1 + n_factors, len(used)))
    for step in range(1, steps + 1 if len(targets) else 1):
        gap = (1 / (1 + np.exp(-np.clip(model.log_odds(rows), -30, 30))) - targets) / len(targets)
        model.offset -= float(gap.sum())
        pull = gap[owner] * rows.values
        for k, value in enumerate((model.weights, *model.factors)):
            if k:
                parts = value[rows.features] * rows.values
                slope = np.bincount(rows.features, pull * (rows.sums(parts)[owner] - parts), minlength=len(used))
            else:
                slope = np.bincount(rows.features, pull, minlength=len(used))
            slope += ridge * value
            first, second = moments[:, k]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            value -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    # Features that no sampled text has count nothing.
    weights, factors = np.zeros(n_features), np.zeros((n_factors, n_features))
    weights[used], factors[:, used] = model.weights, model.factors
    return FactorisationMachine(model.offset, weights, factors)


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> FactorisationMachine:
    """Learn quality from about per_label good and as many poor documents (labels: doc_id, quality 1/0).

    Null texts and labels are left out. Without any labelled document every text scores one half.
    """
    sample = sample_texts(docs, labels, "quality", per_label)
    targets = np.array([float(bool(quality)) for _, quality in sample])
    return train(text_features(pa.array([text for text, _ in sample], pa.string())), targets)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): doc_id and score, from 0 for poor to 1 for good.

    A null text is scored as an empty one, by its statistics alone. Repeated rows are scored each; an empty
    table gives no rows; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = pa.array(shared.value.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORED)
