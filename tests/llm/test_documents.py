"""Document operators against plain-Python versions of their rules, on small made-up tables."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedyard.llm import archives, fingerprints, language, line_quality, linear_chain, near_duplicates
from feedyard.llm import packing, page_text, personal_data, piece_encoding, toxicity

SCHEMA = "doc_id long, text string, lang string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS = "river stone bright morning walks under quiet trees while seven birds sing above old roofs".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null, empty, blank, one word, copies, near copies, a long one, and repeated rows."""
    base = " ".join(f"w{i}" for i in range(200))
    texts = [None, "", " \n\t", "one", base, base, base.replace("w7 ", "W7 "), base.replace("w100 ", "x "), prose(1, 20000)]
    texts += [f"{prose(i, 40)}\n{prose(i + 50, 30)} 語 😀" for i in range(20)]
    rows = [(i, text, "en") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here", None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_follow_paragraphs_and_edits(spark, docs, empty):
    rows = fingerprints.fingerprint_edits(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()
    texts = dict(docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit(""))).collect())
    for row in rows:
        text, after = texts[row.doc_id], texts[(row.doc_id + 1) % len(texts)]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and (row.fingerprint == row.edited_fingerprint) == (text == edited)
    assert fingerprints.fingerprint_edits(empty).count() == 0
    assert fingerprints.fingerprint_edits(docs).count() == docs.count()


def test_fingerprint_lanes_add_and_take_out(spark):
    rows = spark.createDataFrame([("a\nb", "b\na", "a", "b")], "ab string, ba string, a string, b string")
    ab, ba, a, b = (fingerprints.identity_lanes(F.col(c)) for c in rows.columns)
    found = rows.select(ab == ba, fingerprints.insert(a, b) == ab, fingerprints.delete(ab, b) == a, a == b).first()
    assert tuple(found) == (True, True, True, False)


def test_fingerprints_do_not_depend_on_the_order_of_lines(spark):
    lines = ["x one, two", "  y two ", "", "\tz three; four", "", "最初の行です。次の文", "последняя строка", "ends in a space "]
    orders = [lines, lines[::-1], sorted(lines), [*lines[3:], *lines[:3]]]
    frame = spark.createDataFrame([(i, "\n".join(order)) for i, order in enumerate(orders)] + [(9, lines[0])], "i int, text string")
    lanes = fingerprints.likeness_lanes(frame, "text", ["i", "text"]).select("i", F.concat(fingerprints.identity_lanes(F.col("text")), "lanes"))
    found = dict(lanes.collect())
    assert found[0] == found[1] == found[2] == found[3]
    # Taking a paragraph out gives the fingerprint of the others.
    fewer = spark.createDataFrame([(found[0], found[9])], "a array<long>, b array<long>")
    rest = spark.createDataFrame([(0, "\n".join(lines[1:]))], "i int, text string")
    rest = fingerprints.likeness_lanes(rest, "text", ["i", "text"]).select(F.concat(fingerprints.identity_lanes(F.col("text")), "lanes"))
    assert fewer.select(fingerprints.delete(F.col("a"), F.col("b"))).first()[0] == rest.first()[0]


def test_likeness_is_about_the_share_of_phrases_in_common(spark):
    rng = random.Random(7)
    # Made-up texts: words of the Latin alphabet, and lines of ideographs without any spaces.
    latin = [" ".join("".join(rng.choices("abcdenorst", k=5)) for _ in range(400)) for _ in range(2)]
    letters, weights = rng.sample([chr(i) for i in range(0x4E00, 0x9FA0)], 800), [1 / (k + 10) for k in range(800)]
    ideographs = ["".join(rng.choices(letters, weights, k=4000)) for _ in range(2)]
    for one, other in (latin, ideographs):
        half = one[: len(one) // 2] + other[: len(one) // 2]
        frame = spark.createDataFrame([(1, one), (2, half), (3, other)], "doc_id long, text string")
        lanes = dict(fingerprints.likeness_lanes(frame, "text", ["doc_id", "text"]).select(
            "doc_id", F.concat(fingerprints.identity_lanes(F.col("text")), "lanes")).collect())
        pairs = spark.createDataFrame([(lanes[1], lanes[2], lanes[3])], "one array<long>, half array<long>, other array<long>")
        near = pairs.select(*(fingerprints.likeness(F.col("one"), F.col(c)) for c in pairs.columns)).first()
        assert near[0] == 1 and 0.3 < near[1] < 0.7 and near[2] < 0.35, near


def test_near_duplicates_match_brute_force(docs, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(text) for i, text, _ in docs.collect() if i is not None}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    rows = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), component[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_pieces_match_the_library(docs, empty):
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = {i: text or "" for i, text, _ in docs.collect()}
    for row in piece_encoding.encode_pieces(docs, file).collect():
        ids = library.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_encoding.encode_pieces(empty, file).count() == 0


def test_packing_keeps_every_token_in_gapless_sequences(docs, empty):
    file = os.path.join(FOLDER, "word_bpe_49k.json")
    rows = packing.pack_pieces(packing.token_pieces(docs, file)).collect()
    tokenizer = Tokenizer.from_file(file)
    expected = sum(len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for _, text, _ in docs.collect())
    assert sum(row.length for row in rows) == expected
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) == -(-expected // 2048)
    assert packing.pack_pieces(packing.token_pieces(empty, file)).count() == 0


@pytest.mark.parametrize("rule", ["dot", "norm"])
def test_packing_keeps_every_capacity(rule):
    counts = {1: 40, 30: 25, 70: 9, 100: 3}
    used = {}
    for length, rank, first, copies, _ in packing.plan_sequences(counts, 100, 5, 6000 + 4000, rule):
        later = [p[1] for p in packing.plan_sequences(counts, 100, 5, 10000, rule) if p[0] == length and p[1] > rank]
        for k in range(min(later, default=counts[length]) - rank):
            total = used.setdefault(first + k // copies, [0, 0, 0])
            used[first + k // copies] = [total[0] + length, total[1] + 1, total[2] + length**2]
    assert all(tokens <= 100 and n <= 5 and cost <= 10000 for tokens, n, cost in used.values())
    assert sum(n for _, n, _ in used.values()) == sum(counts.values())


def test_personal_data_spans_and_redaction(spark, empty):
    # All of these addresses and numbers are made up for the test.
    text = "é write a.b@mail.example.org, 10.0.0.256 or 10.0.0.1; card 4111 1111 1111 1111, call +1 (124) 555-4766 now"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 100000), (4, "a" * 100000)], "doc_id long, text string")
    found = {r.doc_id: r.s for r in personal_data.find_personal_data(docs).selectExpr("doc_id", "spans").select(
        "doc_id", personal_data.spans_text(F.col("spans")).alias("s")).collect()}
    places = {"email": "a.b@mail.example.org", "ip": "10.0.0.1;", "card": "4111 1111 1111 1111", "phone": "+1 (124) 555-4766"}
    spans = [f"{k}:{text.index(v)}:{text.index(v) + len(v.rstrip(';'))}" for k, v in places.items()]
    assert found == {1: ",".join(spans), 2: "", 3: "", 4: ""}
    clean = personal_data.redact_documents(docs).where("doc_id = 1").first().text
    assert clean == "é write <email>, 10.0.0.256 or <ip>; card <card>, call <phone> now"
    assert personal_data.find_personal_data(empty).count() == 0


def plain_spans(text):
    """The fixed formats by their plain patterns, with positions from Python's own search."""

    def luhn(digits):
        twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(n - 9 if n > 9 else n for n in twice) % 10 == 0

    def digits(found):
        return re.sub("[^0-9]", "", found)

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m[0])]


def plain_redaction(text, spans):
    done, parts = 0, []
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            parts += [text[done:start], f"<{list(personal_data.PATTERNS)[kind]}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def test_fixed_formats_match_their_plain_patterns(spark):
    # Made-up strings that are near to addresses and numbers.
    rng = random.Random(5)
    bits = ["1", "4111111111111111", "255", "10.0.0.1", "+49", "a", "b.c", "@", "@x", ".", "-", " ", " ", "\n", "é", "(030)", "😀"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(300)]
    texts += ["".join(rng.choices(bits, k=5000)), "😀 " * 700 + "mail a@b.example " + "é" * 2500]
    # Columns whose names the search uses itself stay as they are.
    docs = spark.createDataFrame([(i, text, i, "m", "d") for i, text in enumerate(texts)], "doc_id long, text string, text_hash int, more string, doc string")
    found = personal_data.find_personal_data(docs, min_known=10**9).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [tuple(s) for s in row.formats] == plain_spans(texts[row.doc_id]) == [tuple(s) for s in row.spans]
    clean = personal_data.redact_documents(docs, min_known=10**9)
    assert clean.columns == docs.columns
    for row in clean.collect():
        text = texts[row.doc_id]
        assert tuple(row) == (row.doc_id, plain_redaction(text, plain_spans(text)), row.doc_id, "m", "d")


def test_a_text_of_very_many_numbers_is_searched_in_seconds(spark):
    # Made-up phone numbers.
    numbers = [f"+4930{i}" for i in range(1_000_000, 1_100_000)]
    docs = spark.createDataFrame([(1, "\n".join(numbers))], "doc_id long, text string")
    started = time.monotonic()
    clean = personal_data.redact_documents(docs).first().text
    assert clean == "\n".join(["<phone>"] * len(numbers))
    assert time.monotonic() - started < 60


def test_reliable_lead_words_find_other_identifiers(spark):
    # Made-up numbers; the last has no plus sign and is found by the words before it.
    texts = [f"{prose(i, 5)} my telephone: +4912345678{i}" for i in range(10, 30)] + ["well my telephone: 0301234567"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    row = personal_data.find_personal_data(docs).where("doc_id = 20").first()
    assert row.formats == [] and [(s.kind, s.end) for s in row.spans] == [(3, len(texts[-1]))]


def test_lead_words_reach_over_other_identifiers_and_the_start_of_a_text(spark):
    # All of these addresses and numbers are made up for the test.
    known = [f"tel: +49301234{i} fax: +49309876{i} or mail a{i}@b.example, phone: +49305555{i}" for i in range(100, 120)]
    odd = ["tel: 0301234567 fax: 0301234568", "write to c@d.example, phone: 0301234569", "Total 1234567 fax: none"]
    docs = spark.createDataFrame(list(enumerate(known + odd)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact_documents(docs).collect()}
    assert [clean[i] for i in range(20, 23)] == ["tel: <phone> fax: <phone>", "write to <email>, phone: <phone>", odd[2]]


def test_archives_round_trip(spark):
    pages = [(i, f"http://a.example/{i}", f"<p>{prose(i % 7, 50)}</p>") for i in range(40)] + [(99, None, None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in archives.archive_and_read(frame).collect()}
    newest = {html: i for i, _, html in pages}
    for i, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = newest[html] != i
        assert tuple(rows[i]) == (i, len(payload), digest, "revisit" if revisit else "response", newest[html] if revisit else None)


def test_damaged_archives_are_refused():
    record = archives.make_record(1, "u", b"text", archives.sha1_base32(b"text"), None)
    assert archives.parse_record(record)["payload"] == b"text"
    for wrong in (record.replace(b"text", b"tex"), record.replace(b"text", b"next"), record[9:]):
        with pytest.raises(ValueError):
            archives.parse_record(wrong)
    file = io.BytesIO()
    file.write(archives.start_archive(file, [record]).compress(record))
    assert list(archives.read_frames(io.BytesIO(file.getvalue()))) == [record]
    with pytest.raises(ValueError):
        list(archives.read_frames(io.BytesIO(file.getvalue()[:-5])))


def test_page_text_leaves_out_all_but_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Site</header><nav>Menu</nav>"
        "<article><h1>One &amp;\n two</h1><div class='ad'>Buy</div><p>First<br>line <b>bold</b><p>Second"
        "<form>Mail</form><section id=comments><p>Nice!</p></section></article><footer>End</footer>"
    )
    shared = "<div class=box{}>Read more here</div><div><p>Story {} of the day</p></div>"
    rows = [(0, "http://x.example/", page), (1, None, None)]
    rows += [(i, f"http://y.example/{i}", shared.format(i, i)) for i in range(2, 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for at_most in (1_000_000, 0):
        found = {r.page_id: r.text for r in page_text.extract_main_text(pages, at_most).collect()}
        assert found[0] == "One & two\n\nFirst line bold\n\nSecond" and found[1] == ""
        assert all(found[i] == f"Story {i} of the day" for i in range(2, 30))


def test_notices_repeated_in_articles_go_and_repeated_articles_stay(spark):
    def page(i):
        return f"<article><h1>Day {i}</h1><p>{prose(i, 40)}</p><p>Subscribe to our letter</p><p>{prose(i + 99, 20)}</p></article>"

    rows = [(i, f"http://z.example/{i}", page(min(i, 30))) for i in range(70)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for row in page_text.extract_main_text(pages).collect():
        i = min(row.page_id, 30)
        assert row.text == f"Day {i}\n\n{prose(i, 40)}\n\n{prose(i + 99, 20)}"


def test_names_of_page_and_wrappers_do_not_hide_the_article():
    story, notes = prose(1, 60), "<div id=comments><article><p>Nice!</p></article></div>"
    for page in (
        f"<body class='has-sidebar'><article class='post comments-open'><p>{story}</p></article>{notes}",
        f"<div class='has-sidebar'><article><p>{story}</p></article>{notes}</div><p>Mill Lane</p>",
        f"<div class='has-sidebar'><div><p>{story}</p></div>{notes}</div>",
    ):
        assert page_text.main_text("http://x.example/", page, set()) == story


def test_page_text_keeps_articles_in_unusual_pages():
    story = prose(1, 60)
    for page in (
        f'<article><p>First.</p><svg class="i"/><p>{story}</p><svg><title>x</title></svg></article>',
        f"<article><p>First.</p><svg class=i><path d='M0'/></svg><p>{story}</p></article>",
        f"<form id=page><nav>Menu</nav><select><option>One</select><article><p>First.<p>{story}<form>Mail</form></article></form>",
        f"<form id=page><nav>Menu</nav><div><p>First.<p>{story}</div><button>Send</button></form>",
        f"<article><p class='share-prices'>First.</p><p>{story}</p><div class='share-buttons'>Tell a friend</div></article>",
        f"<article><p>First.</p><p>{story}</p><div class='cookieBanner'>We use them</div></article>",
    ):
        assert page_text.main_text("http://x.example/", page, set()) == f"First.\n\n{story}"
    assert page_text.main_text("http://x.example/", f"<svg><p>{story}", set()) == story


def test_shared_headings_stay_with_the_text_under_them(spark):
    def page(i):
        return (
            f"<article><h1>Day {i}</h1><h2>Results</h2><p>{prose(i, 40)}</p><h2>Sources</h2><h3>Books</h3><p>Book {i}</p>"
            "<h2>Write to us</h2><p>Our office is open all day</p></article>"
        )

    pages = spark.createDataFrame([(i, "http://w.example/", page(i)) for i in range(40)], "page_id long, url string, html string")
    for row in page_text.extract_main_text(pages).collect():
        i = row.page_id
        assert row.text == f"Day {i}\n\nResults\n\n{prose(i, 40)}\n\nSources\n\nBooks\n\nBook {i}"


def test_chain_recursions_match_enumeration():
    rng, lengths = np.random.default_rng(5), np.array([1, 4, 3])
    scores, transitions = rng.normal(size=(8, 2)), rng.normal(size=(2, 2))
    marginals, _, log_total = linear_chain.forward_backward(scores, lengths, transitions)
    best, start, total = linear_chain.viterbi(scores, lengths, transitions), 0, 0.0
    for n in lengths:
        ways = [[w >> k & 1 for k in range(n)] for w in range(2**n)]
        value = [sum(scores[start + k, y] for k, y in enumerate(w)) + sum(transitions[a, b] for a, b in zip(w, w[1:])) for w in ways]
        weight = np.exp(value)
        total += np.log(weight.sum())
        assert np.allclose(marginals[start : start + n, 1], weight @ np.array(ways) / weight.sum())
        assert list(best[start : start + n]) == ways[int(np.argmax(value))]
        start += n
    assert np.isclose(log_total, total)


def test_long_chains_are_taken_whole():
    rng, lengths = np.random.default_rng(8), np.array([300, 0, 64, 1, 129])
    scores, transitions = rng.normal(size=(lengths.sum(), 3)), rng.normal(scale=3, size=(3, 3))
    marginals, pairs, log_total = linear_chain.forward_backward(scores, lengths, transitions)
    best = linear_chain.viterbi(scores, lengths, transitions)
    start, total, expected = 0, 0.0, np.zeros((3, 3))
    for n in lengths[lengths > 0]:
        own = scores[start : start + n]
        ahead, back, top = [own[0]], [np.zeros(3)], [own[0]]
        for row in own[1:]:
            ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + transitions, axis=0) + row)
            top.append((top[-1][:, None] + transitions).max(axis=0) + row)
        for row in own[:0:-1]:
            back.insert(0, np.logaddexp.reduce(transitions + row + back[0], axis=1))
        weight = np.logaddexp.reduce(ahead[-1])
        total += weight
        assert np.allclose(marginals[start : start + n], np.exp(np.array(ahead) + back - weight))
        for k in range(n - 1):
            expected += np.exp(ahead[k][:, None] + transitions + own[k + 1] + back[k + 1] - weight)
        labels = best[start : start + n]
        assert np.isclose(top[-1].max(), own[range(n), labels].sum() + transitions[labels[:-1], labels[1:]].sum())
        start += n
    assert np.isclose(log_total, total) and np.allclose(pairs, expected)


def test_capitals_count_over_a_whole_line():
    plain, loud = prose(1, 100).lower(), prose(2, 900).upper()
    assert len(plain) > 400
    assert "upper 0" in line_quality.line_features(plain)
    assert "upper 3" in line_quality.line_features(f"{plain} {loud}")
    assert "upper 1" in line_quality.line_features(f"{plain.upper()} {loud.lower()}")


def test_toxicity_language_and_quality_learn_from_labels(spark, docs, empty):
    # "zorg" and "zorgling" are made-up insults.
    texts = [(i, prose(i, 30) + (" you zorgling, zorg" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.where("doc_id < 120"), frame)
    for row in toxicity.score_toxicity(frame.where("doc_id >= 120"), model).collect():
        assert (row.score >= 0.3) == (row.doc_id % 4 == 0) == bool(row.spans)
    assert toxicity.drop_toxic(frame, model, 0.3).count() == 150
    assert toxicity.score_toxicity(docs, model).count() == docs.count()
    assert toxicity.fit_toxicity(empty, frame.limit(0)).tagger.index == {}

    spoken = [(i, prose(i, 20) if i % 2 else prose(i, 20)[::-1], "ab"[i % 2]) for i in range(100)]
    tagger = language.fit_languages(spark.createDataFrame(spoken, SCHEMA))
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(spark.createDataFrame(spoken, SCHEMA), tagger).collect()}
    assert sum(found[i] == lang for i, _, lang in spoken) >= 95
    assert {r.lang_pred for r in language.predict_languages(docs.where("doc_id < 3"), tagger).collect()} == {"und"}

    lines = [(i, prose(i, 30) if i % 3 else "*** | ### ".join(prose(i, 30).split()), int(i % 3 > 0)) for i in range(90)]
    pages = spark.createDataFrame(lines, "doc_id long, text string, quality int")
    judge = line_quality.fit_lines(pages, pages)
    for row in line_quality.judge_quality(pages, judge).where("NOT base_failed").collect():
        assert row.kept == (row.doc_id % 3 > 0)
    blank = line_quality.judge_quality(docs.where("doc_id < 3"), judge).collect()
    assert all(r.n_words == 0 and r.base_failed and not r.kept for r in blank)
