"""Spelling variants against a comparison of all pairs, on made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import spelling


def _one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(2)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 8))) for _ in range(400)}
    words |= {"a" * n for n in range(6, 40)} | {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499, "😀" * 6, "😀" * 5 + "z", "lonely-word"}
    return {w: draw.choice([5, 5, 26, 130, 700, 4000]) for w in sorted(words)}


def test_forms_equal_a_comparison_of_all_pairs(spark, counts):
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    form = {}
    for word, own in near.items():
        best = min(own, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best
    def root(word):
        return root(form[word]) if word in form else word
    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    got = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(counts)
    assert any(root(form[w]) != form[w] for w in form)


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("Grüße, GRAPES grapes7grapes",), (None,), ("",), ("grapes short",)], "text string")
    runs = docs.select(F.explode(spelling.letter_runs(docs.text)).alias("word"))
    assert {tuple(r) for r in spelling.word_counts(runs, least_count=1).collect()} == {("grapes", 4)}


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
