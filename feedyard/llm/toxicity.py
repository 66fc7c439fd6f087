"""Toxic span tagging with a linear-chain conditional random field over words.

Labelled documents give labelled words: a word of a toxic document is toxic when one of its features
(the word itself, its first or last letters) is found almost only in toxic documents. The model learned
from them tags the words of any text. A document's score comes from the marginal of its most toxic
word, calibrated on the sampled documents; its spans are the runs of words tagged toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import keep_rows, text_slices, texts_of
from feedyard.llm.linear_chain import ChainModel, train
from feedyard.llm.training_sample import label_units, sample_texts

WORD = re.compile(r"[^\W\d_]+")
SCORED = "doc_id long, score double, spans array<struct<start:int,end:int>>"


def word_features(word: str) -> list[str]:
    word = word.lower()
    return [f"={word}", *(f"^{word[:n]}" for n in range(4, 7) if n < len(word)), f"{word[-4:]}$"]


@dataclass
class ToxicityModel:
    tagger: ChainModel
    slope: float
    offset: float

    def peaks(self, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The marginal of each word, and the log-odds of each document's most toxic word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        toxic = self.tagger.marginals([w for ws in words for w in ws], sizes)[:, 1]
        top = np.full(len(words), 1e-6)
        if len(toxic):
            top[sizes > 0] = np.maximum.reduceat(toxic, (np.cumsum(sizes) - sizes)[sizes > 0])
        top = np.clip(top, 1e-6, 1 - 1e-6)
        return toxic, np.log(top / (1 - top))

    def scores(self, peaks: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * peaks + self.offset)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 800) -> ToxicityModel:
    """Learn from about per_label toxic and as many clean documents (labels: doc_id, toxic 0/1).

    Without any toxic document the model finds nothing toxic.
    """
    sample = sample_texts(docs, labels, "toxic", per_label)
    words = [WORD.findall(text) for text, _ in sample]
    truth = np.array([bool(toxic) for _, toxic in sample], dtype=bool)
    targets = label_units(words, truth, word_features)
    # A toxic document without a known toxic word would teach that its toxic words are clean.
    use = [i for i, marks in enumerate(targets) if len(marks) and (not truth[i] or marks.any())]
    tagger = train(
        [w for i in use for w in words[i]],
        np.concatenate([targets[i] for i in use]) if use else np.zeros(0, dtype=np.int64),
        np.array([len(words[i]) for i in use], dtype=np.int64),
        [0, 1],
        word_features,
    )
    model = ToxicityModel(tagger, 1.0, 0.0 if truth.any() else -20.0)
    if truth.any() and not truth.all():
        model.slope, model.offset = _calibrate(model.peaks(words)[1], truth)
    return model


def _calibrate(peaks: np.ndarray, truth: np.ndarray, steps: int = 30, ridge: float = 1e-3) -> tuple[float, float]:
    """Logistic regression of the label on the peak by Newton steps; the slope stays positive."""
    x, beta = np.stack([peaks, np.ones_like(peaks)], axis=1), np.array([0.5, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (p - truth) / len(truth) + ridge * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(truth) + ridge * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return max(float(beta[0]), 1e-3), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): doc_id, score from 0 to 1, spans in code points.

    A null or empty text gets the score of a text without toxic words and no spans. Repeated rows are
    scored each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxicity = shared.value
        for batch in text_slices(batches, "text"):
            texts = texts_of(batch, "text")
            words = [WORD.findall(text) for text in texts]
            toxic, peaks = toxicity.peaks(words)
            ends = np.cumsum([len(ws) for ws in words])
            spans = [
                _spans(text, toxic[end - len(ws) : end]) if peak > 0 else []
                for text, ws, end, peak in zip(texts, words, ends, peaks, strict=True)
            ]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(toxicity.scores(peaks)), pa.array(spans, kind)],
                ["doc_id", "score", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tag, SCORED)


def drop_toxic(docs: DataFrame, model: ToxicityModel, below: float) -> DataFrame:
    """``docs`` with a score below the given one; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def wanted(texts: pa.Array) -> np.ndarray:
        words = [WORD.findall(text or "") for text in texts.to_pylist()]
        return shared.value.scores(shared.value.peaks(words)[1]) < below

    return keep_rows(docs, wanted)


def _spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Runs of neighbouring toxic words."""
    spans: list[dict[str, int]] = []
    before = False
    for match, p in zip(WORD.finditer(text), toxic, strict=True):
        if p > 0.5 and before:
            spans[-1]["end"] = match.end()
        elif p > 0.5:
            spans.append({"start": match.start(), "end": match.end()})
        before = p > 0.5
    return spans
