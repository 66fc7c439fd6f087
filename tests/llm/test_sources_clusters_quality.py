"""Source divergence, centroid clusters and the quality model against plain versions, on made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedyard.llm import centroids, quality_model, source_divergence

ALPHABET = "River stone WALKS under été trees seven a b c d e f g h i j k l m n o p q r s t u v w x y z".split()


@pytest.fixture(scope="module")
def texts():
    """(lang, source, text) with nulls, an empty text, a source without terms, a small language and repeats."""
    rng = random.Random(3)
    rows = [("en", f"s{rng.randrange(4)}", " ".join(rng.choices(ALPHABET, k=rng.randrange(30)))) for _ in range(150)]
    odd = [(None, None, "one two"), ("en", None, "River 7 river"), ("en", "quiet", "12 -- 3"), ("en", "s1", None), ("fr", "s1", ""), ("fr", "s2", "")]
    return rows + odd + rows[:5]


def plain_audit(texts, min_docs, top):
    counts, texts_with, of_lang = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        texts_with[lang or ""].update(set(terms))
        of_lang[lang or ""].update(terms)
    rows = []
    for lang in of_lang:
        kept = [term for term, n in texts_with[lang].items() if n >= min_docs]

        def shares(found):
            total = sum(found[term] for term in kept)
            return {term: 1 + 10**9 * (found[term] + 2) // (total + 2 * len(kept)) for term in kept}

        p = {source: shares(found) for (of, source), found in counts.items() if of == lang}
        q = shares(of_lang[lang])
        for source in p:
            f = {s: sum((p[source][t] - p[s][t]) ** 2 // (p[source][t] + p[s][t]) for t in kept) for s in p if s != source}
            own = {t: (p[source][t] - q[t]) ** 2 // (p[source][t] + q[t]) for t in kept if counts[lang, source][t] and p[source][t] > q[t]}
            for part, values, most in (("pair", f, None), ("term", own, top)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:most]
                rows += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return rows


def test_source_divergence_matches_a_plain_version(spark, texts):
    docs = spark.createDataFrame([(*row, 1) for row in texts], "lang string, source string, text string, count int")
    found = source_divergence.audit_sources(docs, min_docs=10, top_terms=3).collect()
    assert sorted(map(tuple, found)) == sorted(plain_audit(texts, 10, 3))
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_very_large_counts():
    counts, total = np.array([0, 1, 10**15, 3 * 10**15 + 7]), 4 * 10**15 + 8
    assert source_divergence.shares(counts, total, 4).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 8) for c in counts]


def test_clusters_match_a_plain_version(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 8) / 4], "x") for i in range(120)]
    # Ties, repeated rows, a missing id, very large components, and vectors that can't be used.
    vectors += [(200, vectors[0][1], None), vectors[5], (None, vectors[1][1], None), (201, [1e30] + [0.0] * 7, None)]
    odd = [(300, None, ""), (301, [], ""), (302, [1.0] * 7, ""), (303, [None] + [1.0] * 7, ""), (304, [float("nan")] * 8, ""), (305, [float("-inf")] * 8, "")]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster_vectors(frame, k=5, rounds=3, size=8, scale=16)

    points = [[int(min(max(np.floor(x * 16), -(2**27)), 2**27)) for x in v] for _, v, _ in vectors]
    ids = ["" if i is None else str(i) for i, *_ in vectors]
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), points[i]))
    centres = [points[i] for i in order[:5]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), k) for k, c in enumerate(centres))

    for _ in range(3):
        members = defaultdict(list)
        for point in points:
            members[nearest(point)[1]].append(point)
        centres = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centres)]
    best = [nearest(point) for point in points]
    inertia = Counter()
    for distance, k in best:
        inertia[k] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    want = [(i or "", k, d, inertia[k], sum(inertia.values()), digests[k]) for i, (d, k) in zip(ids, best)]
    got = [("" if row[0] is None else str(row[0]), *row[1:]) for row in found.collect()]
    assert sorted(got) == sorted(want)
    assert centroids.cluster_vectors(frame.limit(0), k=5, size=8).count() == 0
    assert {row.distance for row in centroids.cluster_vectors(frame.where("vec_id < 3"), k=5, size=8).collect()} == {0}


def test_interactions_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(4)
    rows = quality_model.Rows(np.array([0, 2, 3, 1, 3]), rng.normal(size=5), np.array([3, 2]))
    model = quality_model.FactorisationMachine(0.5, rng.normal(size=4), rng.normal(size=(3, 4)))
    for row, at in enumerate((range(3), range(3, 5))):
        f, x = rows.features, rows.values
        pairs = sum(model.factors[:, f[i]] @ model.factors[:, f[j]] * x[i] * x[j] for i in at for j in at if i < j)
        assert np.isclose(model.log_odds(rows)[row], 0.5 + sum(model.weights[f[i]] * x[i] for i in at) + pairs)


def test_features_count_every_word_of_a_text():
    rows = quality_model.text_features(pa.array([None, "", "two words two", "Two"]))
    assert (rows.sizes - quality_model.N_STATISTICS).tolist() == [0, 0, 2, 1]
    words = rows.features < quality_model.WORD_BUCKETS
    assert np.allclose(np.sort(rows.values[words]), np.sort([np.sqrt(2 / 3), np.sqrt(1 / 3), 1.0]))


def test_quality_model_tells_made_up_junk_from_prose(spark):
    rng = random.Random(6)

    def text(i):
        words = rng.choices(ALPHABET, k=rng.randrange(20, 60))
        return " | ".join(words).upper() if i % 5 == 0 else " ".join(words)

    rows = [(i, text(i), int(i % 5 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = quality_model.fit_quality(docs.where("doc_id < 200"), docs)
    scored = quality_model.score_quality(docs.withColumn("score", docs.doc_id), model).collect()
    assert len(scored) == 302 and all(0 <= row.score <= 1 for row in scored)
    assert all((row.score >= 0.3) == (row.doc_id % 5 > 0) for row in scored if 200 <= row.doc_id < 300)
    assert quality_model.score_quality(docs.limit(0), model).count() == 0
    assert {r.score for r in quality_model.score_quality(docs, quality_model.fit_quality(docs.limit(0), docs)).collect()} == {0.5}
