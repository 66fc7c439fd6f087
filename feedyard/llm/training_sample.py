"""Bounded samples of labelled documents, and labels of their words or lines."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.linear_chain import Features

GRAIN = 1_000_000


def held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept for evaluation: its id's checksum falls in the fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> list[tuple[str, object]]:
    """About per_label texts for each value of the label, drawn by a hash of doc_id.

    ``docs`` has doc_id and text, ``labels`` doc_id and the label. Null ids, texts and labels are left
    out. The hash picks the same documents on every run; only they leave the scan, so what reaches the
    driver is bounded by per_label and the number of label values.
    """
    labels = labels.select("doc_id", F.col(label).alias("_label")).where("doc_id IS NOT NULL AND _label IS NOT NULL")
    counts = {row["_label"]: row["count"] for row in labels.groupBy("_label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(GRAIN))
    share = {value: min(GRAIN, per_label * GRAIN // n + 1) for value, n in counts.items()}
    if not share:
        return []
    wanted = F.lit(False)
    for value, part in share.items():
        wanted = wanted | ((F.col("_label") == F.lit(value)) & (place < part))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull() & (place < max(share.values())))
    rows = texts.join(labels.where(wanted).dropDuplicates(["doc_id"]), "doc_id").select("doc_id", "text", "_label")
    return [(text, value) for _, text, value in sorted(rows.collect())]


def label_units(
    sequences: Sequence[Sequence[str]],
    positive: Sequence[bool],
    features: Features,
    precision: float = 0.8,
    min_share: float = 0.01,
) -> list[np.ndarray]:
    """Label the units (words or lines) of labelled documents: 1 where a unit carries the document's label.

    Evidence is counted in distinct pairs of a unit and the one before it, so that copies of a document
    count once. A feature is telling when it has at least min_share times as many pairs in positive
    documents as there are such documents, and three at least, and its smoothed share of positive pairs,
    with both classes weighted alike, reaches the precision. Units of positive documents with a telling
    feature get 1, all others 0.
    """
    pairs: dict[bool, set[tuple[str, str]]] = {True: set(), False: set()}
    for units, label in zip(sequences, positive, strict=True):
        pairs[bool(label)].update(zip(["", *units], units, strict=False))
    of_unit = {unit: features(unit) for both in pairs.values() for _, unit in both}
    counts = {label: Counter(f for _, unit in both for f in of_unit[unit]) for label, both in pairs.items()}
    weight = len(pairs[True]) / max(1, len(pairs[False]))
    least = max(3, min_share * sum(map(bool, positive)))
    telling = {
        f
        for f, n in counts[True].items()
        if n >= least and n / (n + weight * counts[False][f] + 0.5) >= precision
    }
    marked = {unit for unit, found in of_unit.items() if not telling.isdisjoint(found)}
    return [
        np.array([int(bool(label) and unit in marked) for unit in units], dtype=np.int64)
        for units, label in zip(sequences, positive, strict=True)
    ]
