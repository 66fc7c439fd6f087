"""Near-duplicate documents by SetSketch registers, banding and verification on full shingle sets.

1. Each text becomes its set of word shingles and a SetSketch of it: registers hold exponentially spaced,
   truncated minima, so they merge by taking the larger value and agree more often the more alike two
   sets are. Texts with the same set form a class, and only one of each class goes on.
2. Classes that agree in a whole band of registers are candidates. Links through one class per band and
   value gather them into groups, whose size says nothing yet about likeness.
3. Inside a group all sets are compared in blocks: intersections of whole sets, counted by matrix
   products. Each block reports only links that join its documents, never all pairs.
4. Connected links give the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import text_slices
from feedyard.llm.components import connected_components
from feedyard.llm.word_hashes import STEP, hash_words, mix, text_bytes, windows
from feedyard.session import checkpoint_root

#: Registers are floor(1 - log(minimum) / log(BASE)), kept between 0 and TOP.
BASE, TOP = 1.001, 65_535
ROWS = 5
#: Shingles that a block of documents holds, where a document counts as LEAST at least; two blocks are
#: compared in one task.
BLOCK, LEAST = 1_000_000, 500


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in a row, and how many each has; short texts are one shingle."""
    words, counts = hash_words(data, offsets, lower=True)
    values, text, _ = windows(words, counts, width)
    short = np.flatnonzero((counts > 0) & (counts < width))
    starts = np.cumsum(counts) - counts
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(width - 1):
        more = counts[short] > k
        whole[more] = mix(whole[more] * STEP + words[starts[short[more]] + k] + np.uint64(1))
    values, text = np.concatenate([values, whole]), np.concatenate([text, short])
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.bincount(text[new], minlength=len(counts))


def set_sketch(values: np.ndarray, sizes: np.ndarray, registers: int) -> np.ndarray:
    """A row of registers per set.

    Each element throws ascending exponential points at random registers and stops when its points
    exceed every minimum of its set, which takes about one point for an element of a large set.
    """
    minima = np.full((len(sizes), registers), np.inf)
    owner, state, point = np.repeat(np.arange(len(sizes)), sizes), values, np.zeros(len(values))
    while len(owner):
        state = mix(state + STEP)
        at = (state % np.uint64(registers)).astype(np.int64)
        state = mix(state)
        point = point - np.log(((state >> np.uint64(11)).astype(float) + 1) / 2**53) / registers
        np.minimum.at(minima.reshape(-1), owner * registers + at, point)
        on = point < minima.max(axis=1)[owner]
        owner, state, point = owner[on], state[on], point[on]
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 + TOP / 2 - np.log(minima) / math.log(BASE)), 0, TOP).astype(np.uint16)


def bands_for(similarity: float, missed: float = 1e-6) -> int:
    """Bands of ROWS registers that let at most this share of pairs at the similarity slip through."""
    return math.ceil(math.log(missed) / math.log(1 - similarity**ROWS))


def sketch_documents(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """doc_id, n_shingles, digest of the shingle set and a hash per band of registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values, sizes = shingle_sets(*text_bytes(batch.column("text")), width)
            registers = set_sketch(values, sizes, bands * ROWS).reshape(len(sizes), bands, ROWS)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sizes), bands)).copy()
            for row in range(ROWS):
                keys = mix(keys * STEP + registers[:, :, row])
            ends = np.cumsum(sizes)
            digest = []
            for seed in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(values * STEP + np.uint64(seed)), dtype=np.uint64)])
                digest.append((total[ends] - total[ends - sizes]).view(np.int64))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.reshape(-1).view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *map(pa.array, digest), lists],
                ["doc_id", "n_shingles", "one", "two", "keys"],
            )

    schema = "doc_id long, n_shingles long, one long, two long, keys array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group rows of ``docs`` (doc_id, text) whose sets of width-word shingles are alike.

    Documents are linked when 100 * intersection >= percent * union. Returns per row doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links) and kept (doc_id is the component's). A null
    text and one without words have no shingles and no links; so has a row without doc_id, which stays
    alone and is kept. Rows that repeat a doc_id link all their texts to it and count as one document.
    """
    checkpoint_root(docs.sparkSession)
    sketches = sketch_documents(docs, width, bands_for(percent / 100)).checkpoint()
    linkable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = ["one", "two", "n_shingles"]
    classes = linkable.groupBy(*sets).agg(F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("first"))
    classes = classes.checkpoint()
    same = linkable.join(classes.select(*sets, "first"), sets).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    shared = classes.select(F.col("first").alias("id"), F.explode("keys").alias("key"))
    centre = shared.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(shared.join(centre, "key").select("a", F.col("id").alias("b")))
    alike = verified_links(docs, groups, classes.select(F.col("first").alias("id"), "n_shingles"), width, percent)
    components = connected_components(same.union(alike)).withColumnRenamed("id", "doc_id")
    found = F.coalesce("component", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles")
        .join(components, "doc_id", "left")
        .select("doc_id", "n_shingles", found.alias("component_id"), F.coalesce(found == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows that repeat a doc_id count as one document, of which one row stays. Rows without doc_id stay.
    """
    kept = near_duplicates(docs, width, percent).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    found = docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return found.select(docs.columns).union(docs.where("doc_id IS NULL"))


def verified_links(docs: DataFrame, groups: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join the truly alike documents of each candidate group.

    A group is dealt into blocks of about BLOCK shingles, and every two blocks of a group are compared in
    a task of their own, so a group of any size is compared whole.
    """
    members = groups.join(sizes, "id")
    totals = members.groupBy("component").agg(F.ceil(F.sum(F.greatest("n_shingles", F.lit(LEAST))) / BLOCK).cast("int").alias("blocks"))
    members = members.join(totals, "component")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.transform(others, lambda k: F.struct(F.least(k, "block").alias("low"), F.greatest(k, "block").alias("high")))
    members = members.withColumn("block", block).select(F.col("id").alias("doc_id"), "component", "block", "blocks")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
    dealt = texts.withColumn("pair", F.explode(pairs)).select("doc_id", "text", "component", "pair.low", "pair.high")

    def compare(group: pa.Table) -> pa.Table:
        slices = text_slices(iter(group.select(["text"]).to_batches()), "text")
        sets = [shingle_sets(*text_bytes(part.column("text")), width) for part in slices]
        ids = group.column("doc_id").to_numpy()
        a, b = spanning_links(*map(np.concatenate, zip(*sets, strict=True)), percent)
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    return dealt.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def spanning_links(values: np.ndarray, sizes: np.ndarray, percent: int, columns: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of set indexes that connect all sets alike enough; at most one fewer than there are sets."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    codes = pd.factorize(values)[0]
    counts = np.bincount(codes)
    codes = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[codes]
    owner, codes = owner[codes >= 0], codes[codes >= 0]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    common = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(codes.max(initial=-1)) + 1, columns):
        part = slice(*np.searchsorted(codes, [start, start + columns]))
        has = np.zeros((n, columns), dtype=np.float32)
        has[owner[part], codes[part] - start] = 1
        rows = np.flatnonzero(has.any(axis=1))
        common[np.ix_(rows, rows)] += has[rows] @ has[rows].T
    left, pairs = np.ones(n, dtype=bool), []
    for root in range(n):
        front = [root] if left[root] else []
        left[root] = False
        while front:
            at = front.pop()
            both = common[at].astype(np.int64)
            near = np.flatnonzero(left & (100 * both >= percent * (sizes[at] + sizes - both)))
            left[near] = False
            pairs.extend((at, other) for other in near)
            front.extend(near)
    found = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]
