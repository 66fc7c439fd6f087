"""Line labelling and quality rules: which lines are content, and which documents are worth keeping.

Fixed rules drop texts that are very short or repeat themselves. For the rest a linear-chain conditional
random field labels each line content or boilerplate by Viterbi decoding; a document stays if enough
of its characters stand in content lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import keep_rows, text_slices
from feedyard.llm.linear_chain import ChainModel, train
from feedyard.llm.training_sample import label_units, sample_texts
from feedyard.llm.word_hashes import STEP, hash_words, mix, text_bytes, windows

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
JUDGED = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def line_features(line: str) -> list[str]:
    """Shares and counts of a line in coarse steps, so that lines of any wording are comparable."""
    words = line.split()
    n = len(words)
    if not n:
        return ["blank"]
    size = len(line)
    symbols = sum(map(line.count, SYMBOLS))
    upper = sum(map(str.isupper, line))
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [
        f"symbols {_step(symbols, n)}",
        f"bars {_step(line.count('|'), n)}",
        f"shouts {_step(line.count('!') + line.count('?'), n)}",
        f"digits {_step(sum(map(line.count, '0123456789')), size)}",
        f"upper {_step(upper, size)}",
        f"repeats {_step(repeats, n)}",
        f"distinct {_step(len(set(words)), n)}",
        f"words {min(n, 4) if n < 8 else 8}",
    ]


def _step(part: int, whole: int) -> int:
    """0 for none, then a step for each quarter."""
    return 0 if not part else min(5, 1 + 4 * part // whole)


def fit_lines(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> ChainModel:
    """Learn content (0) and boilerplate (1) lines from good and poor documents (labels: doc_id, quality 1/0).

    Reads about per_label documents of each kind. Without poor documents every line is content.
    """
    sample = sample_texts(docs, labels, "quality", per_label)
    lines = [text.split("\n") for text, _ in sample]
    poor = [not quality for _, quality in sample]
    targets = label_units(lines, poor, line_features)
    use = [i for i, marks in enumerate(targets) if not poor[i] or marks.any()]
    return train(
        [line for i in use for line in lines[i]],
        np.concatenate([targets[i] for i in use]) if use else np.zeros(0, dtype=np.int64),
        np.array([len(lines[i]) for i in use], dtype=np.int64),
        [0, 1],
        line_features,
    )


def judge_quality(
    docs: DataFrame, model: ChainModel, min_words: int = 10, max_repeated: int = 20, min_content: float = 0.4
) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text).

    Returns n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in five-word runs found twice or more), base_failed
    (under min_words words, or over max_repeated percent of them repeated), content_share (characters in
    content lines) and kept. A null text has no words and fails. Repeated rows are judged each; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [field.split()[0] for field in JUDGED.split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = judge_texts(batch.column("text"), shared.value, min_words, max_repeated, min_content)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(found[name] for name in names[1:])], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, JUDGED)


def drop_poor(docs: DataFrame, model: ChainModel) -> DataFrame:
    """``docs`` that :func:`judge_quality` keeps, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, lambda texts: judge_texts(texts, shared.value)["kept"].to_numpy(zero_copy_only=False))


def judge_texts(
    texts: pa.Array, model: ChainModel, min_words: int = 10, max_repeated: int = 20, min_content: float = 0.4
) -> dict[str, pa.Array]:
    """The columns of JUDGED but doc_id for an Arrow column of texts."""
    column = texts.fill_null("")
    strings = column.to_pylist()
    words, n_words = hash_words(*text_bytes(column))
    repeated = _repeated_words(words, n_words)
    blanks = np.array([sum(map(text.count, BLANKS)) for text in strings], dtype=np.int64)
    lines = [text.split("\n") for text in strings]
    share = _content_share(model, lines)
    failed = (n_words < min_words) | (100 * repeated > max_repeated * n_words)
    counts = {
        "n_words": n_words,
        "word_chars": np.array([len(text) for text in strings], dtype=np.int64) - blanks,
        "n_symbols": pc.count_substring_regex(column, f"[{SYMBOLS}]").to_numpy(),
        "n_dup_lines": [_duplicate_lines(found) for found in lines],
        "n_repeat_words": repeated,
    }
    verdict = {"base_failed": failed, "content_share": share, "kept": ~failed & (share >= min_content)}
    return {k: pa.array(v, pa.int64()) for k, v in counts.items()} | {k: pa.array(v) for k, v in verdict.items()}


def _repeated_words(words: np.ndarray, n_words: np.ndarray, width: int = 5) -> np.ndarray:
    """Words of each text that stand in a run of width words found twice or more in it."""
    run, text, first = windows(words, n_words, width)
    run = mix(run + text.astype(np.uint64) * STEP)
    order = np.argsort(run)
    same = run[order][1:] == run[order][:-1]
    twice = np.zeros(len(run), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, first[twice], 1)
    np.add.at(covered, first[twice] + width, -1)
    marked = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    ends = np.cumsum(n_words)
    return marked[ends] - marked[ends - n_words]


def _duplicate_lines(lines: list[str]) -> int:
    if len(lines) == len(set(lines)):
        return 0
    return sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.strip(BLANKS))


def _content_share(model: ChainModel, lines: list[list[str]]) -> np.ndarray:
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    flat = [line for found in lines for line in found]
    content = model.best_labels(flat, sizes) == 0
    length = np.fromiter(map(len, flat), np.float64, len(flat))
    starts = np.cumsum(sizes) - sizes
    total = np.add.reduceat(length, starts) if len(flat) else np.zeros(len(lines))
    kept = np.add.reduceat(length * content, starts) if len(flat) else total
    return np.where(total > 0, kept / np.maximum(total, 1), 1.0)
