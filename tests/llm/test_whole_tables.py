"""The operators applied to whole tables, and the corpus pipeline, against plain versions of their counts."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from feedyard.llm import queries
from feedyard.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {row.doc_id: row.text or "" for row in read_table(spark, small_dir, "documents").collect()}


def in_fold(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def plain_quality(text: str) -> tuple:
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    seen, copies = set(), 0
    for line in text.split("\n"):
        copies += bool(WORD.search(line)) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_quality_counts_match_plain_ones(spark, small_dir, texts):
    rows = queries.judge_documents(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert counts == plain_quality(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.kept and row.base_failed)


def check_pieces(rows, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    pieces = defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        found = sorted(pieces[doc_id], key=lambda row: row.piece)
        assert [row.piece for row in found] == list(range(-(-len(ids) // 2048)))
        for row in found:
            part = ids[row.start : row.start + row.length]
            assert row.start == 2048 * row.piece and row.length == len(part)
            assert row.ids_crc32 == zlib.crc32(part.tobytes())


def test_packed_pieces_match_the_tokenizer(spark, small_dir, texts):
    check_pieces(queries.pack_documents(spark, small_dir).collect(), texts)


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.detect_languages, 4, 2), (queries.score_documents, 4, 2), (queries.rate_documents, 5, 0)],
)
def test_every_document_is_scored_and_a_fold_is_held_out(spark, small_dir, texts, query, folds, fold):
    rows = query(spark, small_dir).collect()
    assert {row.doc_id for row in rows} == texts.keys() and len(rows) == len(texts)
    assert all(row.held_out == in_fold(row.doc_id, folds, fold) and 0 <= row.score <= 1 for row in rows)


def test_other_queries_give_a_row_for_each_input(spark, small_dir, texts):
    pages = read_table(spark, small_dir, "pages").count()
    for query in (queries.extract_pages, queries.archive_pages):
        assert query(spark, small_dir).select("page_id").distinct().count() == pages
    for query in (queries.fingerprint_documents, queries.encode_documents, queries.group_near_duplicates, queries.find_personal_data):
        assert sorted(row.doc_id for row in query(spark, small_dir).select("doc_id").collect()) == sorted(texts)
    assert queries.cluster_embeddings(spark, small_dir).count() > 0
    assert queries.audit_sources(spark, small_dir).select("part").distinct().count() == 2
