"""Language of each word of a text by a linear-chain conditional random field.

Word beginnings and endings, letter n-grams and a lexicon of known words vote for each language, and
learned transitions let neighbouring words support each other, so code-switched text keeps its parts.
A document's language is the one with the largest sum of word marginals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import text_slices, texts_of
from feedyard.llm.linear_chain import ChainModel, train
from feedyard.llm.training_sample import sample_texts

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
PREDICTED = "doc_id long, lang_pred string, score double"


def word_features(word: str) -> list[str]:
    edged = f"^{word}$"
    return [f"={word}", edged[:4], edged[-4:], *(edged[i : i + 3] for i in range(len(word)))]


def fit_languages(docs: DataFrame, per_language: int = 300) -> ChainModel:
    """Learn from about per_language whole documents of each language (docs: doc_id, text, lang)."""
    sample = sample_texts(docs, docs, "lang", per_language)
    labels = sorted({lang for _, lang in sample})
    words = [WORD.findall(text.lower()) for text, _ in sample]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    targets = np.repeat(np.array([labels.index(lang) for _, lang in sample], dtype=np.int64), sizes)
    return train([w for ws in words for w in ws], targets, sizes, labels, word_features)


def predict_languages(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    The score is the language's share of the word marginals. A null text, one without letters, and
    every text under a model that learned no language get ``und`` and score 0. Ties go to the language
    that sorts first. Repeated rows are predicted each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value
        names = np.array([*tagger.labels, UNKNOWN], dtype=object)
        for batch in text_slices(batches, "text"):
            words = [WORD.findall(text.lower()) for text in texts_of(batch, "text")]
            words = [ws if tagger.labels and any(c.isalpha() for w in ws for c in w) else [] for ws in words]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            best, score = np.full(len(words), len(tagger.labels)), np.zeros(len(words))
            if full := np.flatnonzero(sizes).tolist():
                marginals = tagger.marginals([w for ws in words for w in ws], sizes)
                votes = np.add.reduceat(marginals, (np.cumsum(sizes) - sizes)[full], axis=0) / sizes[full, None]
                best[full], score[full] = votes.argmax(axis=1), votes.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, PREDICTED)
