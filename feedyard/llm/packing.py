"""Vector best-fit packing of tokenised documents into training sequences.

Documents are tokenised and cut at the sequence length. Pieces of equal length need the same room, so
the packing is planned from the number of pieces of each length, which is bounded by the sequence
length, and each piece then finds its place from its rank among the pieces of its length. Tokens,
documents and attention cost (the sum of squared lengths) are capacities that every sequence keeps.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedyard.llm.batches import text_slices, texts_of
from feedyard.session import checkpoint_root

LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
MARKS = ".,;:!?*$%&#|"
#: Parts that the tokenizer treats alike in any surroundings: words, marks that end one, anything else.
PART = re.compile(rf"[{LATIN}]+(?![^ \t\n\r{MARKS}])|[{MARKS}]+(?![^ \t\n\r])|[^ \t\n\r]+")
LATIN_WORD = re.compile(f"[{LATIN}]+")
#: The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest
#: from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}
#: Parts whose ids a worker keeps; the store starts anew when full.
MAX_KNOWN = 1_000_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, place long"


class WordEncoder:
    """Token ids as little-endian bytes; each distinct part of a text is encoded once per worker."""

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > MAX_KNOWN:
            self.known = {}
        parts = [PART.findall(text) for text in texts]
        new = set(chain.from_iterable(parts)).difference(self.known)
        latin = [part for part in new if LATIN_WORD.fullmatch(part)]
        self.known.update(zip(latin, map(self._encode_word, latin), strict=True))
        rest = list(new.difference(self.known))
        for part, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[part] = np.array(found.ids, dtype="<u4").tobytes()
        for text in parts:
            yield b"".join(map(self.known.__getitem__, text))

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word of Latin letters, straight from the merges: it needs no other preparation."""
        word = word.lower()
        if word not in self.known:
            found = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))
            self.known[word] = b"".join([self.id_bytes[token.id] for token in found])
        return self.known[word]


@lru_cache(maxsize=2)
def _encoder(model: str) -> WordEncoder:
    return WordEncoder(model)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise every row of ``docs`` (doc_id, text), end it with end_id and cut it at the capacity.

    Returns a row per piece: doc_id, piece (from 0), start (the document's ids before it), length and
    the CRC-32 of its ids, and its task and its place among that task's pieces of the same length. A
    null or empty text is the end id alone. The tokenizer file must hold byte-level merges that lower
    case, drop white space and split words from marks; it is read once on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = _encoder(model.value), TaskContext.get().partitionId(), Counter()
        for batch in text_slices(batches, "text", 2 << 20):
            rows = []
            for doc_id, ids in zip(
                batch.column("doc_id").to_pylist(), encoder.encode(texts_of(batch, "text")), strict=True
            ):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


@dataclass
class Bins:
    """Sequences with the same contents: numbers from first on, and what is left of each capacity."""

    first: int
    count: int
    left: np.ndarray


def plan_sequences(
    counts: dict[int, int],
    capacity: int = 2048,
    max_documents: int | None = None,
    max_cost: int | None = None,
    rule: str = "dot",
    weights: tuple[float, float, float] = (1.0, 0.25, 0.25),
) -> list[tuple[int, int, int, int, int]]:
    """Place counts[length] pieces of each length, longest first, into as few sequences as it can.

    Every piece goes to the open sequence with room under each constraint that fits best: the one with
    the smallest weighted dot product of what is left and what the piece needs (``dot``), or the smallest
    weighted norm of what would remain (``norm``). Returns placements (length, first rank, first
    sequence, pieces per sequence, offset): the pieces of that length from that rank on fill the
    sequences one after the other. Capacities of None never bind.
    """
    limits = np.array([capacity, max_documents or capacity, max_cost or capacity**2], dtype=float)
    scale = np.array(weights) / limits**2
    open_bins: list[Bins] = []
    left = np.zeros((0, 3))
    placed: list[tuple[int, int, int, int, int]] = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        need, rank, todo = np.array([length, 1, length**2], dtype=float), 0, counts[length]
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds a capacity")
        while todo:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if len(fits):
                rest = left[fits]
                score = rest @ (scale * need) if rule == "dot" else ((rest - need) ** 2) @ scale
                at = int(fits[score.argmin()])
                bins = open_bins.pop(at)
                left = np.delete(left, at, axis=0)
            else:
                each = int((limits // need).min())
                bins = Bins(sequences, -(-todo // each), limits)
                sequences += bins.count
            each = int((bins.left // need).min())
            full, odd = min(bins.count, todo // each), todo % each
            parts = [(full, each)] if full else []
            if full < bins.count and odd:
                parts.append((1, odd))
            first = bins.first
            for n, copies in parts:
                placed.append((length, rank, first, copies, int(capacity - bins.left[0])))
                open_bins.append(Bins(first, n, bins.left - copies * need))
                rank, todo, first = rank + n * copies, todo - n * copies, first + n
            if first < bins.first + bins.count:
                open_bins.append(Bins(first, bins.first + bins.count - first, bins.left))
            left = np.array([b.left for b in open_bins])
            keep = left[:, 0] > 0
            open_bins, left = [b for b, k in zip(open_bins, keep, strict=True) if k], left[keep]
    return placed


def pack_pieces(pieces: DataFrame, **limits) -> DataFrame:
    """Add sequence_id and offset to pieces from :func:`token_pieces`; limits as in plan_sequences.

    An empty table stays empty. Offsets in a sequence are gapless from 0.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = pieces.groupBy("task", "length").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(totals, **limits)), dtype=np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    columns = [c for c in pieces.columns if c not in ("task", "place")]
    ranked = pieces.join(before, ["task", "length"]).select(*columns, (F.col("_before") + F.col("place")).alias("_rank"))
    schema = ranked.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_of, first_rank, first_sequence, copies, offset = shared.value.T
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            # Placements are sorted by length, then rank: the last one that starts at or before the piece.
            at = np.searchsorted(length_of << 40 | first_rank, length << 40 | rank, side="right") - 1
            nth = rank - first_rank[at]
            sequence = first_sequence[at] + nth // copies[at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence), pa.array(offset[at] + nth % copies[at] * length)],
                [*columns, "sequence_id", "offset"],
            )

    return ranked.mapInArrow(place, schema.schema)
