"""Document fingerprints: a homomorphic multiset hash of a text's paragraphs.

Every paragraph hashes to a wide vector, and a text's fingerprint is the sum of its paragraphs' vectors,
lane by lane, modulo powers of two. So the order of paragraphs does not matter, and a paragraph is put in
or taken out by adding or subtracting its vector.

A vector has two kinds of lanes. Identity lanes hold hashes of the whole paragraph, 32 bits each, and tell
texts apart. Likeness lanes count, for each of 124 hash bits, the paragraph's phrases whose hash has that
bit; the cosine of two such counts, taken around their mean, estimates how many phrases two texts share.
Two counts of 31 bits are packed in one number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDENTITY_SEEDS = range(4)
LIKENESS_SEEDS = range(2)
SHIFTS = range(31)
TWO_COUNTS = 1 | 1 << 31
LOW_31, LOW_32, LOW_62 = (1 << 31) - 1, (1 << 32) - 1, (1 << 62) - 1
#: A phrase ends with its line, after a word that ends in one of these letters or marks or in a letter from
#: Greek on, and, as some scripts have no spaces, after their marks and about every fifth of their letters. So
#: the phrases of a line don't depend on other lines, and those of a passage hardly on what is around it.
PHRASE_END = (
    r"\n|(?<=[ensNS.,;:!?|#*$%&<>\u0370-\u2DFF]) "
    r"|(?<=[\u0E31-\u0E35\u3001\u3002\u3057\u306A-\u3070\u30EB-\u30F3\u4E00-\u5000\uFF01-\uFF1F])(?!\n|\z)"
)
N_IDENTITY = 2 * len(IDENTITY_SEEDS)


def identity_lanes(text: Column) -> Column:
    """Sums of the hashes of a text's paragraphs, its lines."""
    names = [f"l{i}" for i in range(N_IDENTITY)]

    def add(total: Column, line: Column) -> Column:
        halves = []
        for seed in IDENTITY_SEEDS:
            value = F.xxhash64(F.lit(seed), line)
            halves += [F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(LOW_32))]
        return F.struct(*((total[n] + half).alias(n) for n, half in zip(names, halves, strict=True)))

    zero = F.struct(*(F.lit(0).cast("long").alias(n) for n in names))
    lanes = F.aggregate(F.split(text, "\n"), zero, add, lambda total: F.array(*(total[n] for n in names)))
    return F.transform(lanes, lambda v: v.bitwiseAND(F.lit(LOW_32)))


def likeness_lanes(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """Sum the phrase vectors of each text: the keys and ``lanes``, the number of phrases, then packed counts.

    The keys tell the texts apart. Phrases are summed where they are split, before any shuffle.
    """
    phrases = texts.select(*keys, F.explode(F.split(text, PHRASE_END)).alias("_phrase"))
    hashes = phrases.select(*keys, *(F.xxhash64(F.lit(seed), "_phrase").alias(f"_h{seed}") for seed in LIKENESS_SEEDS))
    bits = [F.shiftrightunsigned(f"_h{seed}", shift) for seed in LIKENESS_SEEDS for shift in SHIFTS]
    names = [f"_l{i}" for i in range(len(bits))]
    sums = [F.sum(b.bitwiseAND(F.lit(TWO_COUNTS))).alias(n) for b, n in zip(bits, names, strict=True)]
    summed = hashes.groupBy(*keys).agg(F.count("*").alias("_n"), *sums)
    return summed.select(*keys, F.array("_n", *names).alias("lanes"))


def _modulo(lanes: Column) -> Column:
    return F.transform(
        lanes, lambda v, i: v.bitwiseAND(F.when(i <= N_IDENTITY, F.lit(LOW_32)).otherwise(F.lit(LOW_62)))
    )


def insert(lanes: Column, more: Column) -> Column:
    """The fingerprint (identity, then likeness lanes) of both texts' paragraphs together."""
    return _modulo(F.zip_with(lanes, more, lambda a, b: a + b))


def delete(lanes: Column, fewer: Column) -> Column:
    """The fingerprint without the other text's paragraphs, which must be among them."""
    return _modulo(F.zip_with(lanes, fewer, lambda a, b: a - b))


def as_text(lanes: Column) -> Column:
    """Hexadecimal digits of the lanes, 8 for each identity lane and the number of phrases, then 16 each."""
    digits = F.transform(lanes, lambda v, i: F.lpad(F.hex(v), F.when(i <= N_IDENTITY, 8).otherwise(16), "0"))
    return F.lower(F.array_join(digits, ""))


def _directions(lanes: Column) -> Column:
    """Likeness counts around their mean."""
    packed = F.slice(lanes, N_IDENTITY + 2, len(LIKENESS_SEEDS) * len(SHIFTS))
    halves = (F.transform(packed, lambda v: F.shiftright(v, s).bitwiseAND(F.lit(LOW_31))) for s in (0, 31))
    return F.transform(F.concat(*halves), lambda count: (2 * count - lanes[N_IDENTITY]).cast("double"))


def likeness(one: Column, other: Column) -> Column:
    """About the share of phrases that two fingerprints have in common, from 0 to 1; 1 only if they are equal."""

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    a, b = _directions(one), _directions(other)
    norm = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(norm > 0, dot(a, b) / norm).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(0.999999)))


def with_next(docs: DataFrame, spread: int = 8) -> DataFrame:
    """Add next_text, from the row with the next larger doc_id; the last row gets the first one's.

    Rows are dealt into ranges of doc_id, several for each shuffle partition, and the first row of a range
    is also sent to the range before, so that no range needs another and no text moves twice. The columns
    ``range`` and ``row`` number the ranges and their rows. A null doc_id comes first; rows with equal doc_id follow in order of
    their text.
    """
    ranges = spread * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    shares = [i / ranges for i in range(ranges)]
    cuts = sorted(set(docs.agg(F.percentile_approx(key, shares, 2 * ranges)).first()[0] or [0]))
    firsts = docs.groupBy(_range_of(key, cuts).alias("range")).agg(F.min(key).alias("first")).collect()
    firsts = sorted(row["first"] for row in firsts) or [0]
    at = _range_of(key, firsts)
    own = F.struct(at.alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(at - 1, F.lit(len(firsts))).alias("range"), F.lit(True).alias("guest"))
    places = F.when(key == F.get(F.lit(firsts), at), F.array(own, before)).otherwise(F.array(own))
    dealt = docs.select("*", F.inline(places))
    order = Window.partitionBy("range").orderBy("guest", key, "text")
    found = dealt.select("*", F.row_number().over(order).alias("row"), F.lead("text").over(order).alias("next_text"))
    return found.where("NOT guest").drop("guest")


def _range_of(key: Column, firsts: list[int]) -> Column:
    """Index of the last of the sorted numbers that is not above the key (0 if all are), by bisection."""
    steps = [1 << k for k in range(len(firsts).bit_length() - 1, -1, -1)]
    numbers = F.lit(firsts)

    def move(at: Column, step: Column) -> Column:
        return F.when(F.get(numbers, at + step) <= key, at + step).otherwise(at)

    return F.aggregate(F.lit(steps), F.lit(0), move)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs`` (doc_id, text) and an edited version of its text.

    The edit replaces the last half of the text's code points (rounded down) by as many of the next
    document's first ones, or all it has. Returns doc_id, n_chars, edited_sha256, both fingerprints, and
    how like the text's fingerprint is to the edited text's (near_edited) and to the next document's
    (near_next). A null text counts as empty. Repeated rows give a row each; other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    versions = ["text", "edited", "next_text"]
    rows = with_next(texts).withColumn("edited", edited).select(
        "range",
        "row",
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array(*(F.struct(F.col(v).alias("text"), identity_lanes(F.col(v)).alias("identity")) for v in versions))),
    )
    # All versions of a row stay in its range's partition, so neither sum shuffles again.
    keys = ["range", "row", "doc_id", "n_chars", "edited_sha256"]
    rows = rows.select(*keys, "pos", "col.text", F.to_json("col.identity").alias("identity"))
    summed = likeness_lanes(rows, "text", [*keys, "pos", "identity"])
    lanes = F.concat(F.from_json("identity", "array<long>"), "lanes")
    found = summed.groupBy(*keys).agg(*(F.max(F.when(F.col("pos") == i, lanes)).alias(v) for i, v in enumerate(versions)))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("text")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("next_text")).alias("near_next"),
    )
