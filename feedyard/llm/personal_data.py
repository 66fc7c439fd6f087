"""Personal data in texts: fixed formats, and identifiers found by the words that lead up to them.

Four formats are recognised outright: e-mail addresses, IP addresses, card numbers and phone numbers. They
seed a bootstrapping search. The two words before each known identifier are a lexical pattern, all
identifier-like strings after the same words are its instances, and a pattern is as reliable as the share
of its instances that are known. Reliable patterns make their other instances known, which in turn may
prove further patterns, until nothing new is found.

Positions count code points and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.session import checkpoint_root

#: Kinds in their order of report. Runs are possessive and begin where one can, so that long texts take
#: time in proportion to their length; the matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this string has no match of the kind.
NEEDS = {"email": "@", "phone": "+"}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.(?!$)|$)){4}$"
#: Strings between white space that hold a digit or an at sign, neighbouring ones together.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+"
#: The last two words of a text, or all that it has.
LAST_WORDS = r"(?<!\S)(?:\S++\s++)?\S++(?=\s*+$)"
MIN_DIGITS = 6
SPANS = "array<struct<kind:int,start:int,end:int>>"
#: Elements that an array grows by at most, one at a time, as each time copies it.
BLOCK = 128
#: Code points of the parts that a text is cut from, as a place in a long text is only found from its start.
PART = 1000


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if above 9; the sum ends in 0."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        double = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(IP_PARTS)
    if kind == "card":
        digits = _digits(found)
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body applied to a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of numbers from 0 up, by blocks, in time near its length."""

    def append(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(merge(F.element_at(done, -1), value)))

    def totals(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0).cast("long")), append)

    def join(blocks: Column) -> Column:
        lasts = totals(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return _let(lasts, lambda before: F.flatten(F.transform(blocks, lambda block, k: shift(block, F.get(before, k)))))

    def shift(block: Column, before: Column) -> Column:
        # Each block begins with the 0 it started from.
        return F.transform(F.slice(block, F.lit(2), F.size(block) - 1), lambda total: merge(before, total))

    def by_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
        return _let(F.transform(starts, lambda i: totals(F.slice(numbers, i, F.lit(BLOCK)))), join)

    return _let(values, by_blocks)


def _add(one: Column, other: Column) -> Column:
    return one + other


def _located(text: Column, pattern: str) -> Column:
    """Matches of a pattern from left to right: found, start, end and the text before it since the last match."""

    def place(found: Column) -> Column:
        rows = F.slice(F.arrays_zip(found.alias("found"), F.split(text, pattern).alias("gap")), F.lit(1), F.size(found))
        return _let(rows, lambda rows: _let(running(F.transform(rows, size_of), _add), lambda ends: F.zip_with(rows, ends, describe)))

    def size_of(row: Column) -> Column:
        return (F.length(row["found"]) + F.length(row["gap"])).cast("long")

    def describe(row: Column, end: Column) -> Column:
        start = end - F.length(row["found"])
        return F.struct(
            row["found"].alias("found"), start.cast("int").alias("start"), end.cast("int").alias("end"), row["gap"].alias("gap")
        )

    empty = F.array().cast("array<struct<found:string,start:int,end:int,gap:string>>")
    return _let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, empty).otherwise(place(found)),
    )


def format_spans(text: Column) -> Column:
    """Spans (rank of the kind, start, end) of the four fixed formats, by kind and start."""
    spans = []
    for rank, kind in enumerate(PATTERNS):
        valid = F.filter(_located(text, PATTERNS[kind]), lambda m: _is_valid(kind, m["found"]))
        rows = F.transform(valid, lambda m: F.struct(F.lit(rank).alias("kind"), m["start"], m["end"]))
        none = F.array().cast(SPANS)
        spans.append(F.when(F.contains(text, F.lit(NEEDS[kind])), rows).otherwise(none) if kind in NEEDS else rows)
    return F.concat(*spans)


def _candidates(text: Column, spans: Column) -> Column:
    """Identifier-like strings: value, start, end, the two words before, and the kind of a span they touch.

    Words with a digit or an at sign count as 0 among the words before, so that their values don't matter.
    Only at the start of a text are there fewer than two, which makes patterns of their own.
    """

    def with_before(found: Column) -> Column:
        def extend(m: Column, i: Column) -> Column:
            # Each match is a word at least, so the text since the last but one has the two words.
            last, older = F.get(found, i - 1), F.get(found, i - 2)
            parts = (older["found"], last["gap"], last["found"], m["gap"])
            before = F.concat(*(F.coalesce(part, F.lit("")) for part in parts))
            return F.struct(m["found"], m["start"], m["end"], before.alias("before"))

        return F.transform(found, extend)

    located = _let(_located(text, CANDIDATE), with_before)
    held = F.filter(located, lambda m: m["found"].contains("@") | (F.length(_digits(m["found"])) >= MIN_DIGITS))

    def describe(m: Column, kind: Column) -> Column:
        lead = F.regexp_replace(F.regexp_extract(m["before"], LAST_WORDS, 0), r"[^\s0-9@]*+[0-9@]\S*+", "0")
        return F.struct(
            F.lower(m["found"]).alias("value"), m["start"], m["end"], F.lower(lead).alias("lead"), kind.alias("kind")
        )

    def describe_all(by_start: Column) -> Column:
        kind = _let(_reach(by_start), lambda reach: F.transform(held, lambda m: describe(m, _kind_at(by_start, reach, m))))
        return F.when(F.size(by_start) == 0, F.transform(held, lambda m: describe(m, F.lit(None).cast("int")))).otherwise(kind)

    return _let(_by_start(spans), describe_all)


def _by_start(spans: Column) -> Column:
    return F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))


def _reach(by_start: Column) -> Column:
    """For each span the end that it or one before it reaches, with the kind of that one as the last digit."""
    return running(F.transform(by_start, lambda s: s["end"].cast("long") * 10 + s["kind"]), F.greatest)


def _kind_at(by_start: Column, reach: Column, m: Column) -> Column:
    """The kind of a span that overlaps with the match, found by bisection; null if there is none."""
    steps = F.sequence(F.floor(F.log2(F.size(by_start))).cast("int"), F.lit(0), F.lit(-1))

    def move(at: Column, step: Column) -> Column:
        ahead = at + F.call_function("shiftleft", F.lit(1), step)
        return F.when(F.get(by_start, ahead - 1)["start"] < m["end"], ahead).otherwise(at)

    last = F.aggregate(steps, F.lit(0), move)
    return _let(F.get(reach, last - 1), lambda r: F.when(r / 10 >= m["start"] + 1, (r % 10).cast("int")))


def find_personal_data(docs: DataFrame, min_known: int = 5, reliability: float = 0.8) -> DataFrame:
    """Find personal data in every row of ``docs`` (doc_id, text): doc_id, text_hash, formats, spans.

    ``formats`` are the spans of the fixed formats, ``spans`` those and the ones that patterns add, both
    arrays of (kind, start, end) in order, kind being the rank in PATTERNS. A pattern is reliable when
    min_known different instances of a kind are known and they make up that share of its instances. A
    null text has no spans. Repeated rows give a row each; other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    found = found.withColumn("formats", format_spans(F.col("text")))
    found = found.withColumn("candidates", _candidates(F.col("text"), F.col("formats"))).drop("text").checkpoint()
    places = found.select("text_hash", F.inline("candidates")).distinct()
    more = _discovered(places, min_known, reliability)
    spans = F.array_sort(F.concat("formats", F.coalesce("more", F.array().cast(SPANS))))
    return found.join(more, "text_hash", "left").select("doc_id", "text_hash", "formats", spans.alias("spans"))


def redact_documents(docs: DataFrame, min_known: int = 5, reliability: float = 0.8) -> DataFrame:
    """``docs`` with all personal data in text replaced by its kind; n_chars, if there, follows the text.

    Finds what :func:`find_personal_data` finds. A null text stays null, an empty table empty. Repeated rows
    give a row each; other columns, of any name, stay as they are.
    """
    checkpoint_root(docs.sparkSession)
    text, spans = F.col("text"), format_spans(F.col("text"))
    places = docs.where("text IS NOT NULL").select(text, spans.alias("formats"))
    # The hash is taken before candidates become rows, so once for a text.
    places = places.select(F.xxhash64("text").alias("text_hash"), _candidates(text, F.col("formats")).alias("candidates"))
    more = _discovered(places.select("text_hash", F.inline("candidates")).distinct().checkpoint(), min_known, reliability)
    found = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash")).join(more, "text_hash", "left")
    old = F.col("doc")["text"]
    clean = redact(old, F.concat(format_spans(old), F.coalesce("more", F.array().cast(SPANS))))
    found = found.select("doc", clean.alias("clean"))
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("clean").cast(docs.schema["n_chars"].dataType)
    return found.select(*(changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns))


def _discovered(places: DataFrame, min_known: int, reliability: float) -> DataFrame:
    """Spans that reliable patterns add, gathered by text."""
    links = places.groupBy("lead", "value").agg(F.max("kind").alias("kind")).checkpoint()
    known = links.where("kind IS NOT NULL").select("value", "kind").distinct()
    known = known.groupBy("value").agg(F.min("kind").alias("known")).checkpoint()
    size = known.count()
    while True:
        scored = links.select("lead", "value").join(known, "value", "left")
        kinds = [F.count(F.when(F.col("known") == rank, True)).alias(f"k{rank}") for rank in range(len(PATTERNS))]
        best = F.greatest(*(F.struct(F.col(f"k{rank}").alias("n"), F.lit(rank).alias("kind")) for rank in range(len(PATTERNS))))
        patterns = scored.groupBy("lead").agg(F.count("*").alias("total"), *kinds).select("lead", "total", best.alias("best"))
        reliable = patterns.where((F.col("best.n") >= min_known) & (F.col("best.n") >= reliability * F.col("total")))
        added = links.join(reliable, "lead").groupBy("value").agg(F.min("best.kind").alias("known"))
        known = known.union(added.join(known, "value", "left_anti")).checkpoint()
        before, size = size, known.count()
        if size == before:
            break
    new = places.where("kind IS NULL").drop("kind").join(known, "value")
    span = F.struct(F.col("known").cast("int").alias("kind"), "start", "end")
    return new.groupBy("text_hash").agg(F.collect_set(span).alias("more"))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.lit(list(PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans share the first's."""
    names = F.lit([f"<{kind}>" for kind in PATTERNS])

    def cut(parts: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / PART).cast("int")
        held = F.array_join(F.slice(parts, first + 1, F.ceil(end / PART).cast("int") - first), "")
        return F.when(end > start, F.substring(held, start - first * PART + 1, end - start)).otherwise("")

    def join(parts: Column, by_start: Column, reach: Column) -> Column:
        def replace(s: Column, i: Column) -> Column:
            done = F.coalesce(F.floor(F.get(reach, i - 1) / 10), F.lit(0)).cast("int")
            return F.when(s["start"] < done, "").otherwise(F.concat(cut(parts, done, s["start"]), F.get(names, s["kind"])))

        rest = cut(parts, F.floor(F.element_at(reach, -1) / 10).cast("int"), F.length(text))
        return F.concat(F.array_join(F.transform(by_start, replace), ""), rest)

    def clean(by_start: Column) -> Column:
        parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
        found = _let(parts, lambda p: _let(_reach(by_start), lambda reach: join(p, by_start, reach)))
        return F.when(F.size(by_start) > 0, found).otherwise(text)

    return _let(_by_start(spans), clean)
