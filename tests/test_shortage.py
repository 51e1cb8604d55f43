"""Stock requests decided in ranges equal those decided one after another."""

import random

import pytest

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import scans
from tillroll.operators import maintenance, shortage


def _one_by_one(opening, requests):
    stock, out = dict(opening), {}
    for seq, product_id, kind, quantity in sorted(requests):
        held = stock.get(product_id)
        ok = quantity is not None and (kind == "return" or held is None or held >= quantity)
        if ok and held is not None:
            stock[product_id] = held + (quantity if kind == "return" else -quantity)
        out[seq] = (product_id, "accepted" if ok else "refused", stock.get(product_id))
    return out


def _decided(spark, opening, requests, ranges):
    product = spark.createDataFrame([(k, "p", None, v) for k, v in opening.items()], schemas.PRODUCT)
    table = spark.createDataFrame(requests, "seq long, product_id long, kind string, quantity int").withColumn(
        "ts", F.lit("2024-01-01").cast("timestamp"))
    got = maintenance.decide_stock_requests(table, product, ranges).collect()
    assert len(got) == len(requests)
    return {r.seq: (r.product_id, r.status, r.balance) for r in got}


@pytest.mark.parametrize("ranges", [1, 12])
def test_hot_product_equals_one_pass(spark, ranges):
    """Product 1 has over half of all requests; null, zero and negative quantities and a negative opening stock occur."""
    draw = random.Random(5)
    opening = {1: 40, 2: 3, 3: None, 4: -6, 5: 100000}
    requests = [(seq * 3, draw.choice([1, 1, 1, 1, 1, 2, 3, 4, 5, 6]), draw.choice(["reserve", "reserve", "return"]),
                 draw.choice([None, 0, -2, 1, 3, 7, 20, 45])) for seq in range(1500)]
    want = _one_by_one(opening, requests)
    assert {status for _, status, _ in want.values()} == {"accepted", "refused"}
    assert _decided(spark, opening, requests, ranges) == want


def test_every_wrong_guess_is_decided_again(spark, monkeypatch):
    """With large orders and little stock, part deliveries are a bad guess of what is left."""
    runs = []
    bounds = shortage._bounds
    monkeypatch.setattr(shortage, "_bounds", lambda run: runs.append(run) or bounds(run))
    opening = {1: 9}
    requests = [(seq, 1, "return" if seq % 5 == 0 else "reserve", 4 if seq % 5 == 0 else 10 + seq % 3) for seq in range(1, 61)]
    assert _decided(spark, opening, requests, 6) == _one_by_one(opening, requests)
    assert len(runs) > 1
    assert runs[0].select("_range").distinct().count() == 6
    assert runs[-1].select("_range").distinct().count() < 6


def test_products_with_few_requests_are_decided_in_one_pass(spark, monkeypatch):
    """Only the product that is cut into ranges is chained and decided again."""
    for module in (scans, shortage):
        monkeypatch.setattr(module, "ROWS_PER_RANGE", 40)
    chained, bounds = [], shortage._bounds
    monkeypatch.setattr(shortage, "_bounds", lambda run: chained.append(run) or bounds(run))
    opening = {1: 9} | {product_id: 5 for product_id in range(2, 12)}
    requests = [(seq, 1 if seq % 2 else 2 + seq % 10, "return" if seq % 5 == 0 else "reserve", 4 if seq % 5 == 0 else 3 + seq % 9)
                for seq in range(1, 301)]
    assert _decided(spark, opening, requests, None) == _one_by_one(opening, requests)
    assert chained[0].select("_range").distinct().count() > 1
    assert {r.product_id for run in chained for r in run.select("product_id").distinct().collect()} == {1}
