"""Jobs over stored tables: searching sorted copies, the quarantine, and stock decided by running sums."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import maintenance
from tillroll.plans import change, report
from tillroll.plans.load import read_loaded, run_load
from tillroll.plans.tables import Loaded
from tillroll.sources.feeds import read_feed


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stored_searches_and_quarantine(spark, sf001):
    out = tempfile.mkdtemp(prefix="stored-")
    run_load(spark, sf001, out)
    report.run_reports(spark, out)
    customer = read_loaded(spark, out, "customer").where("email is not null").orderBy("customer_id").first()
    found = report.find_stored_customers(spark, out, customer.email.upper() + " ")
    assert _rows(found) == _rows(report.find_customers_by_email(spark, sf001, customer.email)) != []
    name = read_loaded(spark, out, "product").where("name is not null").orderBy("product_id").first().name
    assert _rows(report.find_stored_products(spark, out, name)) == _rows(report.find_products_by_name(spark, sf001, name)) != []
    bought = report.lookup_stored_purchases(spark, out, [customer.customer_id, customer.customer_id])
    assert [r.ID for r in bought.collect()] == [customer.customer_id]

    kept = change.run_validation(spark, out, sf001, out)
    want = change.validate_line_changes(spark, sf001)
    assert _rows(kept.select("seq", "op", "reason")) == _rows(want) != []


def test_stock_decisions_equal_one_loop(spark):
    """Made-up products: ample, scarce, negative, null and unknown stock, with null quantities among the requests."""
    draw = random.Random(5)
    opening = {1: 10_000, 2: 5, 3: -3, 4: None, 5: 0}
    requests = [(seq, None, draw.choice(["reserve", "reserve", "return"]), draw.randint(1, 6),
                 draw.choice([None, 1, 2, 3, 4])) for seq in range(1, 301)]
    want, stock = {}, dict(opening)
    for seq, _, kind, product_id, quantity in requests:
        held = stock.get(product_id)
        ok = quantity is not None and (kind == "return" or held is None or held >= quantity)
        if ok and held is not None:
            stock[product_id] = held + (quantity if kind == "return" else -quantity)
        want[seq] = (product_id, "accepted" if ok else "refused", stock.get(product_id))
    product = spark.createDataFrame([(k, "p", None, v) for k, v in opening.items()], schemas.PRODUCT)
    stream = spark.createDataFrame(requests, "seq long, ts timestamp, kind string, product_id long, quantity int")
    got = maintenance.decide_stock_requests(stream, product)
    assert {r.seq: (r.product_id, r.status, r.balance) for r in got.collect()} == want
    assert got.where(F.col("status") == "refused").count() > 0


def test_stock_job_stores_the_stock_after_the_last_request(spark, sf001):
    out = tempfile.mkdtemp(prefix="stock-")
    decisions = change.run_stock_decisions(spark, sf001, out)
    last = {}
    for r in decisions.orderBy("seq").collect():
        last[r.product_id] = r.balance
    product = read_feed(spark, sf001, "product_feed").groupBy("product_id").agg(F.min("qty_on_hand").alias("q"), F.count("*").alias("n"))
    opening = {r.product_id: r.q for r in product.where("n = 1").collect()}
    final = {r.product_id: r.qty_on_hand for r in read_loaded(spark, out, "product_stock").collect()}
    assert {k: final[k] for k in opening} == {k: last.get(k, q) for k, q in opening.items()}
    assert all(v is None or v >= 0 for v in final.values())


def test_stock_movements_chain_from_the_loaded_to_the_final_stock(spark, sf001):
    stock = {r.product_id: r.qty_on_hand for r in Loaded(spark, sf001).product.collect()}
    rows = change.stock_ledger(spark, sf001).orderBy("seq").collect()
    for r in rows:
        before = stock.get(r.product_id)
        assert r.balance != before and r.delta == (None if None in (before, r.balance) else r.balance - before)
        stock[r.product_id] = r.balance
    final = {r.product_id: r.qty_on_hand for r in change.product_stock_after_changes(spark, sf001).collect()}
    assert {k: stock.get(k) for k in final} == final and {r.source for r in rows} == set(change.STREAMS)
