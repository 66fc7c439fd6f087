"""How the vocabulary of each source differs from that of the other sources in its language.

Every source of a language gives each term of the language's vocabulary a share of its words, smoothed and
held as an exact integer. Two sources diverge by f = floor((p - q)^2 / (p + q)), summed over all terms.

Most terms are rare, so a source has the same count for long stretches of a well ordered vocabulary. The
vocabulary is therefore sorted by its counts, a source's column is kept as runs of equal counts, and for
two sources the boundaries of their runs are merged: between two boundaries f is the same for every term,
so it is worked out once and multiplied by the number of terms. Each task does this for its own stretch of
the vocabulary, and the sums of the stretches add up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.batches import text_slices, texts_of
from feedyard.session import checkpoint_root

#: Runs of characters that are ASCII letters or not ASCII at all.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Shares are whole billionths.
SCALE_STEPS, SCALE_STEP = 3, 1000
#: Different terms whose counts a task holds before it hands them on.
MAX_HELD = 200_000
#: Up to this many sources are sent to every task with their sizes; beyond, they are joined by language.
MAX_SENT = 100_000
COUNTED = "lang string, source string, term string, docs long, count long"
PAIR_SUMS = "lang string, one int, other int, value long"


def count_terms(docs: DataFrame) -> DataFrame:
    """Partial counts of the terms of ``docs`` (lang, source, text): lang, source, term, docs, count.

    ``docs`` is the number of texts with the term. Rows of equal lang, source and term add up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter[str]] = defaultdict(Counter)
        texts_with: dict[tuple[str, str], Counter[str]] = defaultdict(Counter)
        for batch in text_slices(batches, "text"):
            groups = zip(texts_of(batch, "lang"), texts_of(batch, "source"), strict=True)
            for group, text in zip(groups, texts_of(batch, "text"), strict=True):
                # Lower-casing bytes changes A to Z alone.
                terms = Counter(TERM.findall(text.encode().lower().decode()))
                counts[group].update(terms)
                texts_with[group].update(terms.keys())
            if sum(map(len, counts.values())) > MAX_HELD:
                yield from _counted(counts, texts_with)
                counts.clear()
                texts_with.clear()
        yield from _counted(counts, texts_with)

    return docs.select("lang", "source", "text").mapInArrow(count, COUNTED)


def _counted(counts: dict, texts_with: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), found in counts.items():
        terms = list(found)
        n = len(terms)
        columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(terms, pa.string())]
        columns.append(pa.array([texts_with[lang, source][term] for term in terms], pa.int64()))
        columns.append(pa.array(found.values(), pa.int64()))
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "docs", "count"])


def share_of(count: Column, total: Column, vocabulary: Column) -> Column:
    """1 + floor(10^9 * (count + 2) / (total + 2 * vocabulary)), exactly."""
    scale = SCALE_STEP**SCALE_STEPS
    part = F.lit(scale).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)")
    return 1 + F.call_function("div", part, (total + 2 * vocabulary).cast("decimal(19,0)"))


def shares(counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """What :func:`share_of` gives, by long division, so that no step leaves 64 bits."""
    whole = total + 2 * vocabulary
    share, rest = np.divmod(counts + 2, whole)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * SCALE_STEP, whole)
        share = share * SCALE_STEP + digits
    return share + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of f over the task's stretch of the vocabulary for all pairs of sources of each language.

    Rows come in the order of the vocabulary: lang, counts ((source number, count) of the sources with the
    term), terms (how many terms have these counts), totals (words of each source), vocabulary.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        at = 0
        for lang, rows in groupby(langs):
            n = len(list(rows))
            part = batch.slice(at, n)
            at += n
            totals = part.column("totals")[0].as_py()
            vocabulary = part.column("vocabulary")[0].as_py()
            found = _sum_stretch(part, totals, vocabulary)
            sums[lang] = sums[lang] + found if lang in sums else found
    for lang, found in sums.items():
        one, other = np.triu_indices(len(found), 1)
        columns = [pa.array([lang] * len(one), pa.string()), pa.array(one, pa.int32()), pa.array(other, pa.int32())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(found[one, other])], ["lang", "one", "other", "value"])


def _sum_stretch(part: pa.RecordBatch, totals: list[int], vocabulary: int) -> np.ndarray:
    """Sum f over the terms of some rows for each pair of sources, by runs of equal counts."""
    counts = part.column("counts")
    sizes = np.diff(counts.offsets.to_numpy())
    held = counts.flatten()
    row = np.repeat(np.arange(len(part)), sizes)
    source, count = held.field("source").to_numpy(), held.field("count").to_numpy()
    by_source = np.argsort(source, kind="stable")
    row, source, count = row[by_source], source[by_source], count[by_source]
    ends = np.searchsorted(source, np.arange(len(totals) + 1))
    # The number of terms up to a row turns a boundary between rows into a place in the vocabulary.
    place = np.concatenate([[0], np.cumsum(part.column("terms").to_numpy())])
    runs = []
    for number, total in enumerate(totals):
        column = np.zeros(len(part), dtype=np.int64)
        mine = slice(ends[number], ends[number + 1])
        column[row[mine]] = count[mine]
        starts = np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1])
        runs.append((starts, shares(column[starts], total, vocabulary)))
    sums = np.zeros((len(totals), len(totals)), dtype=np.int64)
    for one, (starts, p) in enumerate(runs):
        for other in range(one + 1, len(runs)):
            other_starts, q = runs[other]
            cuts = np.union1d(starts, other_starts)
            a = p[np.searchsorted(starts, cuts, side="right") - 1]
            b = q[np.searchsorted(other_starts, cuts, side="right") - 1]
            length = np.diff(place[np.append(cuts, len(part))])
            sums[one, other] = ((a - b) ** 2 // (a + b) * length).sum()
    return sums


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Audit the sources of ``docs`` (lang, source, text): lang, source, part, item, value, rank.

    The vocabulary of a language are the terms in at least min_docs of its texts. Part ``pair`` has a row
    for each other source (item) of the source's language, with the divergence of the two over the whole
    vocabulary, 0 if that is empty. Part ``term`` has the top_terms terms that the source uses more than
    its language does, by their own divergence. Ranks go by falling value, then by item.

    Null values count as ''. Sources without any term take part. Repeated rows count each; an empty table
    gives no rows; other columns are not read. Counts stay exact up to 9 * 10^15 words of a source.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    # One shuffle by lang and term serves the sums by source and the sums by language.
    counted = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source")
    counted = counted.agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    by_source = F.sort_array(F.collect_list(F.struct("source", "count"))).alias("counts")
    terms = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"), by_source)
    terms = terms.where(F.col("docs") >= min_docs).drop("docs").checkpoint()

    groups = docs.groupBy("lang", "source").agg(F.lit(1).alias("_one")).drop("_one")
    words = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("count").alias("words"))
    groups = groups.join(words, ["lang", "source"], "left").fillna(0, ["words"])
    sizes = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("total").alias("lang_words"))
    groups = groups.join(sizes, "lang", "left").fillna(0, ["vocabulary", "lang_words"])
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = groups.select("*", numbered.alias("number")).checkpoint()

    return _pairs(terms, groups).unionByName(_terms(terms, groups, top_terms))


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Part ``pair``: every other source of each source's language."""
    of_lang = F.sort_array(F.collect_list(F.struct("number", "source", "words")))
    langs = groups.groupBy("lang", "vocabulary").agg(of_lang.alias("sources"))
    if groups.count() <= MAX_SENT:
        langs = F.broadcast(langs)
    sources = F.col("sources.source")
    counts = F.transform(
        "counts", lambda c: F.struct((F.array_position(sources, c["source"]) - 1).cast("int").alias("source"), c["count"])
    )
    columns = terms.join(langs, "lang").select("lang", counts.alias("counts"), F.col("sources.words").alias("totals"), "vocabulary")
    # Terms with the same count everywhere are one row; sorting brings rows with alike counts together.
    columns = columns.groupBy("lang", "counts", "totals", "vocabulary").agg(F.count("*").alias("terms"))
    columns = columns.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
    sums = columns.mapInArrow(_pair_sums, PAIR_SUMS).groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = sums.unionByName(sums.select("lang", F.col("other").alias("one"), F.col("one").alias("other"), "value"))

    mine = groups.select("lang", "source", F.col("number").alias("one"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = mine.join(others, "lang").where("one <> other").join(both, ["lang", "one", "other"], "left")
    value = F.coalesce("value", F.lit(0))
    return _ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.cast("long").alias("value")))


def _terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """Part ``term``: the terms that set a source apart from its language."""
    used = terms.select("lang", "term", "total", F.inline("counts")).join(groups, ["lang", "source"])
    p = share_of(F.col("count"), F.col("words"), F.col("vocabulary"))
    q = share_of(F.col("total"), F.col("lang_words"), F.col("vocabulary"))
    used = used.select("lang", "source", "term", p.alias("p"), q.alias("q")).where("p > q")
    value = divergence(F.col("p"), F.col("q")).cast("long").alias("value")
    ranked = _ranked(used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value))
    return ranked.where(F.col("rank") <= top)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("*", F.row_number().over(order).alias("rank"))
