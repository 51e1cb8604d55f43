"""Passages at partition borders, and personal data that only the tagger finds, on made-up rows."""

import random
import time

import pytest

from tests.llm.test_operators import _check_passages, _prose
from tillroll.llm import personal_data


def test_passages_that_a_document_holds_twice_at_any_border(spark):
    """Partitions of one or two suffixes put a border between the two places of nearly every passage."""
    draw, rows = random.Random(6), []
    for i in range(25):
        passage = _prose(draw, 55)
        rows += [(2 * i, f"{passage} {_prose(draw, 30)} {passage} end"), (2 * i + 1, f"{_prose(draw, 9)} {passage}")]
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        _check_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.fixture(scope="module")
def phone():
    draw = random.Random(8)
    return lambda: f"+{draw.choice([1, 44, 49])} ({draw.randint(200, 999)}) {draw.randint(200, 999)}-{draw.randint(1000, 9999)}"


def test_tagger_finds_phone_numbers_before_other_digits(spark, phone, data_root):
    """Trained on a corpus of ten thousand documents, it finds numbers that the patterns miss for the digits after them."""
    draw = random.Random(9)
    model = personal_data.fit_tagger(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    exact, astray = 0, []
    for _ in range(100):
        before, number, after = _prose(draw, 4) + " ", phone(), f" {draw.randint(10**6, 10**11)} {_prose(draw, 3)}"
        text, start, end = before + number + after, len(before), len(before) + len(number)
        assert ("phone", start, end) not in personal_data.pattern_spans(text)
        spans = [s[:3] for s in personal_data.find_spans([text], model)[0]]
        exact += ("phone", start, end) in spans
        astray += [text[a:b] for _, a, b in spans if b <= start or end <= a]
    assert exact >= 90 and astray == []


def test_texts_full_of_at_signs_take_linear_time():
    start = time.perf_counter()
    for part in (" @a.b", "x@", "a@b.c", "a" * 50 + "@"):
        personal_data.pattern_spans(part * 200_000)
    assert time.perf_counter() - start < 30  # one quadratic pass takes minutes
