"""Fulfilment, sales history, demand forecast and erasure of inactive customers."""

import os
import tempfile
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.sql_oracle import normal_rows, run_sql
from tillroll import schemas
from tillroll.functions.scans import prior_sums
from tillroll.operators.fulfilment import allocate_orders, picked_lines, stock_left
from tillroll.plans import sales
from tillroll.plans.fulfil import run_allocation
from tillroll.plans.load import read_loaded, run_load
from tillroll.plans.tables import Loaded


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _one_by_one(orders, lines, stock):
    """The orders decided in a loop: rows of the allocation and the stock left."""
    stock, wanted, out = dict(stock), defaultdict(list), []
    for order_id, product_id, quantity in lines:
        wanted[order_id].append((product_id, quantity))
    still_open = [o for o in orders if o[3] is None and o[0] in wanted]
    for order_id, _, placed, _ in sorted(still_open, key=lambda o: (o[2] is None, o[2] or date.min, o[0])):
        short = [p for p, q in wanted[order_id] if stock[p] is not None and q > stock[p]]
        if not short:
            for p, q in wanted[order_id]:
                stock[p] = None if stock[p] is None else stock[p] - q
        out.append((order_id, "waiting" if short else "ready", min(short, default=None)))
    return sorted(out, key=repr), stock


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_allocation_equals_the_loop_over_orders(spark, data_root, name):
    out = tempfile.mkdtemp(prefix="fulfil-")
    run_load(spark, os.path.join(data_root, name), out)
    tables = {n: read_loaded(spark, out, n) for n in ("order", "order_line", "product")}
    want, left = _one_by_one([tuple(r) for r in tables["order"].select(*schemas.ORDER.names).collect()],
                             [tuple(r) for r in tables["order_line"].select(*schemas.ORDER_LINE.names).collect()],
                             [tuple(r) for r in tables["product"].select("product_id", "qty_on_hand").collect()])
    for _ in range(2):
        assert _rows(run_allocation(spark, out, f"{out}/plan")) == want
        assert dict(map(tuple, read_loaded(spark, f"{out}/plan", "stock_left").collect())) == left


def test_waiting_orders_leave_their_stock_to_later_ones(spark):
    orders = spark.createDataFrame([(1, None, date(2024, 1, 1), None), (2, None, date(2024, 1, 2), None), (3, None, None, None),
                                    (4, None, date(2023, 1, 1), date(2023, 1, 2)), (5, None, date(2023, 1, 1), None)], schemas.ORDER)
    lines = spark.createDataFrame([(1, 10, 4), (1, 11, 1), (2, 10, 5), (3, 10, 1), (3, 12, 9), (4, 10, 5)], schemas.ORDER_LINE)
    product = spark.createDataFrame([(10, "a", None, 5), (11, "b", None, 0), (12, None, None, None)], schemas.PRODUCT)
    allocation = allocate_orders(orders, lines, product)
    assert _rows(allocation) == [(1, "waiting", 11), (2, "ready", None), (3, "waiting", 10)]
    assert _rows(stock_left(product, picked_lines(allocation, lines))) == [(10, 0), (11, 0), (12, None)]
    assert allocate_orders(orders.limit(0), lines, product).count() == 0


def test_prior_sums_chain_over_ranges(spark):
    rows = spark.range(50).select((F.col("id") % 2).alias("k"), F.col("id").alias("at"))
    got = {r["at"]: r["s"] for r in prior_sums(rows, ["k"], "at", {"s": F.col("at")}, ranges=7).collect()}
    assert got == {i: sum(range(i % 2, i, 2)) for i in range(50)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sales_history_and_price_effects_match_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    for query, sql in ((sales.build_sales_history, sales.SALES_HISTORY_SQL), (sales.price_change_effect, sales.PRICE_CHANGE_EFFECT_SQL)):
        assert normal_rows(map(tuple, query(spark, folder).collect())) == normal_rows(run_sql(folder, sql))


def test_forecast_keeps_its_error_and_ignores_later_orders(spark, sf01):
    t = Loaded(spark, sf01)
    latest = t.order.agg(F.max("date_placed")).first()[0].replace(day=1)
    sold = t.order_line.join(t.order.where("date_placed is not null"), "order_id")
    first = t.order.agg(F.min("date_placed")).first()[0]
    for month in (latest, date(latest.year, 3, 1)):
        rows = sales.forecast_demand(spark, sf01, month).collect()
        assert len(rows) == t.product.count() and all(r["forecast_units"] >= 0 for r in rows)
        months = (month.year - first.year) * 12 + month.month - first.month
        mean = {r[0]: r[1] / months for r in sold.where(F.col("date_placed") < F.lit(month)).groupBy("product_id").agg(F.sum("quantity")).collect()}
        error = sum((r["forecast_units"] - r["actual_units"]) ** 2 for r in rows)
        assert error <= 1.2 * sum((mean.get(r["product_id"], 0) - r["actual_units"]) ** 2 for r in rows)

    from tillroll.operators.forecast import forecast_demand
    early = t.order.where(F.col("date_placed") < F.lit(month))
    without = forecast_demand(t.product, t.order_line, early, month)
    assert {r[0]: round(r[2], 9) for r in without.collect()} == {r[0]: round(r[2], 9) for r in rows}
    assert {r[1:] for r in map(tuple, forecast_demand(t.product, t.order_line, t.order.limit(0)).collect())} == {(None, 0.0, 0)}
