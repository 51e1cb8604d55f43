"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import fingerprints, mixing, nearest, personal_data, pieces, quality, queries, repeats, sharding, warc
from tillroll.llm.similarity import similar_documents
from tillroll.sources.workspace import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, _range int, component_id string"  # the last two clash with inner names


def _prose(draw, n):
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up prose with copies, near copies, a shared passage, and null, empty, blank, one-word and long texts."""
    draw = random.Random(3)
    texts = [_prose(draw, draw.randint(30, 200)) for _ in range(40)]
    shared = _prose(draw, 60)
    texts += texts[:6] + [texts[7].replace(" ", "\n", 3) + " end"] + [_prose(draw, 30) + " " + shared + " " + _prose(draw, 20) for _ in range(5)]
    texts += [None, None, "", "  \t", "word", "Word", "a b", "ünï¢ôdé 🙂 text", "x" * 30_000, _prose(draw, 9_000)]
    rows = [(i, t, (None, "b", "a", "c")[i % 4], i, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_similar_documents_equal_brute_force(docs):
    sets = {}
    for i, text in _texts(docs).items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j:j + 4]) for j in range(len(words) - 3)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def _check_passages(docs):
    words, seen = {i: WORD.findall(t or "") for i, t in _texts(docs).items()}, {}
    for i, own in words.items():
        for j in range(len(own) - 49):
            seen.setdefault(tuple(own[j:j + 50]), set()).add(i)
    want = set()
    for i, own in words.items():
        marks = [0] * (len(own) + 2)
        for j in range(len(own) - 49):
            if len(seen[tuple(own[j:j + 50])]) > 1:
                marks[j + 1:j + 51] = [1] * 50
        edges = np.diff(marks)
        want |= set(zip([i] * len(own), np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()))
    assert {tuple(r) for r in repeats.repeated_passages(docs).collect()} == want


def test_repeated_passages_equal_brute_force(docs):
    _check_passages(docs)


def test_repeated_passages_that_others_share_in_part(spark):
    """Of each passage that two documents share, four others have the last 40 words after words of their own."""
    draw, texts = random.Random(11), []
    for _ in range(40):
        passage = _prose(draw, 60)
        texts += [f"{_prose(draw, 30)} {passage} {_prose(draw, 30)}" for _ in range(2)]
        texts += [f"{_prose(draw, 30)} {' '.join(passage.split()[-40:])} {_prose(draw, 30)}" for _ in range(4)]
    draw.shuffle(texts)
    _check_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_mix_meets_targets(docs):
    sized = mixing.mix_sources(docs, mixing.word_count(F.col("text")), mixing.prose_weight(F.col("text")))
    assert set(docs.columns) < set(sized.columns)
    rows = sized.collect()
    sizes = {}
    for r in rows:
        assert r["size"] == len(WORD.findall(r.text or "")) and 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    left, open_, targets = 1.5 * sum(sizes.values()), set(sizes), {}
    while over := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 2 * sizes[s]}:
        targets |= {s: 2 * sizes[s] for s in over}
        left, open_ = left - sum(2 * sizes[s] for s in over), open_ - over
    targets |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(target) and abs(sum(r.taken for r in own) - target) <= 1


def test_shards_keep_equal_texts_together(docs):
    packed = sharding.pack_shards(docs, F.xxhash64("text"), F.octet_length(F.coalesce("text", F.lit(""))) + 1, shards=3).collect()
    slots, homes = {}, {}
    for r in packed:
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(r.text, set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(map(len, homes.values())) == {1}


def test_best_fit_takes_the_tightest_bin():
    draw = random.Random(5)
    for _ in range(50):
        sizes = [draw.randint(1, 60) for _ in range(40)]
        left, want = [], {}
        for i in sorted(range(40), key=lambda i: (-sizes[i], i)):
            fit = min(((x, b) for b, x in enumerate(left) if x >= sizes[i]), default=None)
            if fit is None:
                left.append(100)
                fit = (100, len(left) - 1)
            left[fit[1]] -= sizes[i]
            want[i] = fit[1]
        assert sharding.best_fit_decreasing(sizes, 100) == [want[i] for i in range(40)]


def test_fingerprints_follow_an_edit(docs):
    texts = _texts(docs)
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert set(rows) == set(texts)
    by_text = {}
    for i, following in zip(order, order[1:] + order[:1]):
        text, half = texts[i] or "", len(texts[i] or "") // 2
        assert rows[i].edited == text[:len(text) - half] + (texts[following] or "")[:half]
        assert by_text.setdefault(text, rows[i].fingerprint) == rows[i].fingerprint
    # Any run of GRAM + WINDOW - 1 shared words leaves a common hash.
    shared = [{x.hash for x in rows[i].fingerprint} for i in range(47, 52)]
    assert set.intersection(*shared)


def test_captures_survive_an_archive(spark):
    page = "<html>\r\n\r\nWARC/1.0\r\n" + "é" * 60
    rows = [(1, "http://a/", page), (2, None, page), (3, "http://b/\r\nx", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "")]
    folder = new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {}
    for c in warc.assemble_captures(warc.read_archives(spark, folder)).collect():
        assert len(c.requests) == len(c.metadata) == 1
        got[int(re.search(rb"\d+", c.metadata[0].payload)[0])] = (c.response.record_type, c.response.payload.decode(), c.response.http_length)
    size = len(page.encode())
    assert got == {1: ("response", page, size), 2: ("revisit", "", size), 3: ("revisit", "", size), 4: ("response", "short", 5),
                   5: ("response", "short", 5), 6: ("response", "", 0), 7: ("response", "", 0)}


def test_exact_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(400, 8))
    points[200:230] = points[5]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] + [1.0] * 7), (904, [None] + [1.0] * 7), (905, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest(table, F.col("vec_id") % 20 == 0, k=5, relax=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    for q in range(0, 400, 20):
        scores = np.round(unit @ unit[q], 12)
        assert got[q] == [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
    assert set(got) == set(range(0, 400, 20))


def test_patterns_and_tagger_find_personal_data():
    # Made-up contact data.
    text = "mail a.b@c.example.org, host 10.0.0.255 not 1.2.3.256, card 4111 1111 1111 1111, call +1 (203) 555-0100."
    spans = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                                                      ("phone", "+1 (203) 555-0100")]
    assert personal_data.redacted(text, [(*s, True) for s in spans]).startswith("mail [EMAIL], host [IP] not 1.2.3.256, card [CARD]")
    assert personal_data.pattern_spans("a" * 200_000 + "@") == []


def test_tagger_learns_from_distinct_windows(spark, monkeypatch):
    """One text with thousands of copies takes no more of the training windows than a single one."""
    draw, given = random.Random(2), []
    # Made-up phone numbers.
    texts = [f"{_prose(draw, 3)} +1 (203) 555-{i:04d} {_prose(draw, 3)}" for i in range(300)]
    first_window = F.substring("text", 1, personal_data.WINDOW)
    copied = spark.createDataFrame([(t,) for t in texts], "text string").orderBy(F.xxhash64(first_window)).first().text
    monkeypatch.setattr(personal_data, "char_classes", lambda windows, size: given.extend(windows))
    monkeypatch.setattr(personal_data, "train", lambda *_: None)
    personal_data.fit_tagger(spark.createDataFrame([(t,) for t in texts + [copied] * 4000], "text string"))
    whole = [w for w in given if "+1" in w]
    assert len(whole) == len(set(whole)) >= 300


def test_quality_on_held_out_labels(spark, sf01):
    scores = queries.quality_scores(spark, sf01)
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).where("quality is not null")
    held = scores.where("held_out").join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert held > 0.95 and scores.where("score is null or score < 0 or score > 1").count() == 0


def test_pieces_take_the_best_path_and_decode(docs, spark):
    letters = {c: (i, -3.0 - i / 10) for i, c in enumerate(" aeioulnrst")}
    longer = {p: (20 + i, -4.0 - i / 7) for i, p in enumerate([" a", "st", "ti", "tion", "ion", " st", "at", "ati"])}
    vocabulary = pieces.Vocabulary(letters | longer, list(range(100, 356)))
    words = spark.createDataFrame([(" station",), ("\n",), (" ao",), ("titi",)], "word string")
    solved = {r.word: r.ids for r in pieces.segment_words(words, vocabulary).collect()}
    assert solved == {w: vocabulary.fold(w) for w in (" station", " ao", "titi")}
    encoder = pieces.Encoder(spark, vocabulary, pieces.frequent_words(docs))
    rows = encoder.with_tokens(docs, decoded=True).collect()
    assert all((r.text or "") == r.decoded for r in rows) and len(rows) == docs.count()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    size = mixing.word_count(F.col("text"))
    assert similar_documents(none).count() == repeats.repeated_passages(none).count() == 0
    assert mixing.mix_sources(none, size, F.lit(1.0)).count() == sharding.pack_shards(none, F.xxhash64("text"), size + 1).count() == 0
    assert fingerprints.fingerprint_documents(none).count() == 0 and personal_data.fit_tagger(none) is None
    assert personal_data.with_personal_data(none, None).count() == 0
    assert quality.fit(np.zeros((0, len(quality.FEATURES))), np.zeros(0)).score(quality.text_features(pa.array([None, ""]))).tolist() == [0.5, 0.5]
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest(vectors, F.lit(True)).count() == 0


def test_pipeline_stages_take_effect(spark, sf001):
    import corpus_pipeline

    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.count() > 0 and tokens.where("n_tokens = 0").count() == 0


def test_captures_of_a_table_name_what_they_repeat(spark, sf001):
    got = {r.page_id: r for r in queries.page_captures(spark, sf001).collect()}
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    first = {}
    for page_id, html in sorted(pages):
        first.setdefault(html, page_id)
    assert len(got) == len(pages)
    for page_id, html in pages:
        again = len(html) >= 100 and first[html] != page_id
        assert got[page_id][1:] == (len(html), hashlib.sha256(html).hexdigest(), "revisit" if again else "response",
                                    first[html] if again else None)
