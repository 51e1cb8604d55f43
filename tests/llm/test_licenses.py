"""Licence notices against a word-by-word search, on made-up rows."""

import random
import re

import pytest

from tillroll.llm import licenses
from tillroll.llm.licenses import NAMES, NOTICES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    filler = ["license", "public", "general", "mit", "apache", "under", "the", "élan", "3"]
    texts = [" ".join(draw.choices(filler, k=draw.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " \t", "license", "MIT-License", "(The MIT\nLicense)", "x MIT licenses", "mit license " * 3000, "MİT license",
              "MIT license", "public license"]
    return texts + texts[:3]


def test_names_are_found_wherever_their_words_stand_in_a_row(spark, texts):
    rows = [(i % 70, t, "kept", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, found int")
    want = []
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate(str.maketrans(licenses.CAPITALS, licenses.CAPITALS.lower())))
        places = [(n, at) for n, notice in enumerate(NAMES) for at in range(len(words))
                  if words[at:at + len(notice.text.split())] == notice.text.split()]
        want.append((i, len(words), sorted(places)))
    got = [(r.doc_id, r.n_words, sorted((p.notice, p.start) for p in r.places if p.notice < len(NAMES)))
           for r in licenses.find_notices(docs, NAMES + NOTICES).collect()]
    assert sorted(got) == sorted(want)


def test_long_notices_may_differ_outside_their_key_phrases(spark):
    number, bsd = next((i, n) for i, n in enumerate(NOTICES) if n.label == "bsd")
    same, other_word = bsd.text, bsd.text.replace("permitted", "allowed")
    broken_key = bsd.text.replace("source and binary", "source or binary")
    docs = spark.createDataFrame(list(enumerate([f"a b {same}", other_word, broken_key])), "doc_id long, text string")
    found = {r.doc_id: r.places for r in licenses.find_notices(docs, NOTICES).collect()}
    assert [(p.notice, p.start, p.share) for p in found[0]] == [(number, 2, 1.0)]
    assert [(p.notice, p.start) for p in found[1]] == [(number, 0)] and 0.9 < found[1][0].share < 1
    assert found[2] == []


def test_no_documents(spark):
    assert licenses.find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
