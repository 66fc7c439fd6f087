"""SentencePiece encoding of merge-type (BPE) vocabularies by an agenda of adjacent symbol pairs.

The best-scored adjacent pair that forms a piece is merged first, the leftmost on a tie, until no pair
forms a piece; characters that are no piece become their UTF-8 bytes' pieces. Merges never cross the
places where no piece of the vocabulary does, so texts are cut there and each distinct part is encoded
once per worker. New parts of a batch are checked against the sentencepiece library as they come.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import text_slices, texts_of

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Parts whose pieces a worker keeps; the store starts anew when full.
MAX_KNOWN = 1_200_000
ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceEncoder:
    """Encodes texts with one model file, which must be of the merge type without text normalisation."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.library
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.pieces = {sp.id_to_piece(i): (-sp.get_score(i), i) for i in plain}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = sp.unk_id()
        joined = [piece for piece in self.pieces if len(piece) > 1]

        def crossed(cut: str) -> bool:
            return any(re.search(cut, piece) for piece in joined)

        self.lead = ""
        if crossed(f"[^{SPACE}]{SPACE}"):
            self.part = re.compile(r".+", re.DOTALL)
        elif crossed("\n"):
            self.part = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        else:
            self.lead = "\n"
            mixed = crossed(f"[{LATIN}][^{LATIN}{SPACE}]|[^{LATIN}{SPACE}][{LATIN}]")
            run = f"[^{SPACE}\n]+" if mixed else f"(?:[{LATIN}]+|[^{LATIN}{SPACE}\n]+)"
            self.part = re.compile(f"\n|{SPACE}*{run}|{SPACE}+")
        self.decimals = [str(i) for i in ids]
        self.known: dict[str, bytes] = {}

    def merge(self, part: str) -> list[int]:
        """Ids of one part by the agenda of adjacent symbol pairs."""
        pieces, symbols = self.pieces, list(part)
        last = len(symbols) - 1
        after, before = [*range(1, last + 1), -1], [*range(-1, last)]
        agenda = [
            (pieces[pair][0], i, pair) for i in range(last) if (pair := symbols[i] + symbols[i + 1]) in pieces
        ]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right < 0 or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            for one, two in ((before[left], left), (left, after[left])):
                if one >= 0 and two >= 0 and (pair := symbols[one] + symbols[two]) in pieces:
                    heapq.heappush(agenda, (pieces[pair][0], one, pair))
        try:
            return [pieces[symbol][1] for symbol in symbols if symbol]
        except KeyError:
            return self._with_bytes(symbols)

    def _with_bytes(self, symbols: list[str]) -> list[int]:
        """Ids of symbols of which some are no piece."""
        pieces, ids = self.pieces, []
        for symbol in filter(None, symbols):
            if symbol in pieces:
                ids.append(pieces[symbol][1])
            else:
                ids.extend(self.bytes[b] if self.bytes[b] != self.unknown else self.unknown for b in symbol.encode())
        return ids

    def learn(self, parts: set[str]) -> None:
        """Encode parts not met before and hold them against the library, which sees the same parts."""
        new = list(parts.difference(self.known))
        ids = [self.merge(part) for part in new]
        # The library puts a space before each text, so a part without one is shown to it after a mark.
        shown = [part[1:] if part[0] == SPACE else self.lead + part for part in new]
        skip = len(self.library.encode(self.lead))
        for part, own, seen in zip(new, ids, self.library.encode(shown, num_threads=1), strict=True):
            if own != (seen if part[0] == SPACE else seen[skip:]) and part != SPACE:
                raise ValueError(f"the pieces of {part!r} differ from the sentencepiece library's")
        self.known.update((part, array("i", own).tobytes()) for part, own in zip(new, ids, strict=True))

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], str]]:
        """Each text's ids, and the same as decimals joined by commas."""
        if len(self.known) > MAX_KNOWN:
            self.known = {}
        parts = [self.part.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        self.learn(set(chain.from_iterable(parts)))
        for text in parts:
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, text)), dtype=np.int32).tolist()
            yield ids, ",".join(map(self.decimals.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker and model, so that what it has learned serves later tasks too."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every row of ``docs`` (doc_id, text) without begin or end ids.

    Returns doc_id, n_tokens, and the SHA-256 of the comma-joined ids and of the decoded text. A null
    text counts as empty and has no ids. Repeated rows are encoded each; other columns are not read.
    The model file is read once on the driver and sent to the executors.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in text_slices(batches, "text", 2 << 20):
            counts, names, decoded = [], [], []
            for ids, name in encoder.encode(texts_of(batch, "text")):
                counts.append(len(ids))
                names.append(hashlib.sha256(name.encode()).hexdigest())
                decoded.append(hashlib.sha256(encoder.library.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(names), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)
