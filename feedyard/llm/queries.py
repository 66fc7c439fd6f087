"""The operators applied to whole tables, with production parameters.

Every function takes (spark, folder), where the folder holds ``documents``, ``pages``, ``labels`` and
``embeddings`` as Parquet datasets, and returns a row per document, page, piece or vector, or per finding. Tokenizer files lie in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm import (
    archives,
    centroids,
    fingerprints,
    language,
    line_quality,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    piece_encoding,
    quality_model,
    source_divergence,
    toxicity,
)
from feedyard.llm.training_sample import held_out
from feedyard.sources.tables import read_table

TOXIC_FROM = 0.3
GOOD_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(read_table(spark, folder, "pages"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A record for every page, as read back from the archives that all pages were written to."""
    return archives.archive_and_read(read_table(spark, folder, "pages"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: sets of three-word shingles that are 85 % alike."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and what they decode to, as digests."""
    return piece_encoding.encode_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    counts = [
        F.size(F.filter("formats", lambda s: s["kind"] == rank)).cast("long").alias(f"n_{kind}")
        for rank, kind in enumerate(personal_data.PATTERNS)
    ]
    base = F.sha2(personal_data.spans_text(F.col("formats")).cast("binary"), 256)
    spans = personal_data.spans_text(F.col("spans"))
    return found.select("doc_id", *counts, base.alias("base_sha256"), spans.alias("spans"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping."""
    docs = read_table(spark, folder, "documents")
    return line_quality.judge_quality(docs, line_quality.fit_lines(docs, read_table(spark, folder, "labels")))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack_pieces(pieces)


def detect_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is known."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    return language.predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(~held_out())))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted, "spans")


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source of documents differ from those of the others in its language."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, around 16 centroids."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"))


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    evaluated = held_out(folds=5, fold=0)
    scored = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels.where(~evaluated)))
    predicted = (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", evaluated.alias("held_out"), "score", predicted)
