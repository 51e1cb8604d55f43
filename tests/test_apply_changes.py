"""The distributed change engine against a one-loop sequential applier."""

import pytest

from tests.brute_force import apply_sequentially, line_total
from tillroll.operators import maintenance
from tillroll.operators.maintenance import ChangeSet
from tillroll.plans.tables import Loaded


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _check(spark, folder, streams):
    t = Loaded(spark, folder)
    raw = {n: t.raw(n).dropDuplicates(["seq"]) for n in streams}
    products = {r["product_id"]: [r["name"], r["current_price"], r["qty_on_hand"]] for r in _rows(t.product)}
    lines = {(r["order_id"], r["product_id"]): [r["quantity"], r["unit_price"]] for r in _rows(t.priced_lines)}
    orders = {r["order_id"] for r in _rows(t.order)}
    want_out, want_products, want_lines = apply_sequentially(
        products, lines, orders, _rows(raw["product_changes"]) if "product_changes" in raw else [],
        _rows(raw["line_changes"]) if "line_changes" in raw else [],
        _rows(raw["stock_requests"]) if "stock_requests" in raw else [])

    applied = maintenance.apply_change_set(ChangeSet(**raw), t.product, t.priced_lines, t.order)
    got_out = {r["seq"]: (r["source"], r["status"]) for r in _rows(applied.outcomes)}
    assert got_out == want_out
    got_products = {r["product_id"]: [r["name"], r["current_price"], r["qty_on_hand"]]
                    for r in _rows(maintenance.final_products(t.product, applied))}
    assert got_products == want_products
    got_lines = {(r["order_id"], r["product_id"]): (r["quantity"], r["unit_price"], r["line_total"])
                 for r in _rows(maintenance.final_lines(t.priced_lines, applied))}
    assert got_lines == {k: (q, p, line_total(p, q)) for k, (q, p) in want_lines.items()}


ALL = ("product_changes", "line_changes", "stock_requests")


@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_all_streams_match_sequential(spark, request, which):
    _check(spark, request.getfixturevalue(which), ALL)


def test_line_changes_only_match_sequential(spark, sf001):
    _check(spark, sf001, ("line_changes",))


def test_key_refresh_equals_full_rebuild(spark, odd):
    from pyspark.sql import functions as F

    from tillroll.operators import pricing, reports

    t = Loaded(spark, odd)
    applied = maintenance.apply_change_set(ChangeSet(**{n: t.raw(n) for n in ALL}), t.product, t.priced_lines,
                                           t.order)
    lines = maintenance.final_lines(t.priced_lines, applied)
    products = maintenance.final_products(t.product, applied)
    orders = maintenance.refresh_order_totals(t.priced_orders, lines, applied)
    pkeys, ckeys = maintenance.touched_report_keys(applied, t.product, orders, lines)

    stored_buyers = reports.product_buyers(t.product, t.order_line, t.order, t.customer)
    refreshed = stored_buyers.join(pkeys.withColumnRenamed("product_id", "productID"), "productID", "left_anti").unionByName(
        maintenance.product_buyer_rows(pkeys, products, lines, orders, t.customer))
    rebuilt = reports.product_buyers(products, lines, orders, t.customer)
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, rebuilt.collect()))

    stored_purchases = reports.customer_purchases(t.customer, t.order, t.order_line, t.product)
    refreshed = stored_purchases.join(ckeys.withColumnRenamed("customer_id", "ID"), "ID", "left_anti").unionByName(
        maintenance.customer_purchase_rows(ckeys, t.customer, orders, lines, products))
    rebuilt = reports.customer_purchases(t.customer, orders, lines, products)
    assert sorted(map(tuple, refreshed.collect()), key=str) == sorted(map(tuple, rebuilt.collect()), key=str)

    # Totals: touched orders are recomputed from their final lines, the rest keep theirs.
    full = pricing.fill_order_totals(t.order, pricing.order_totals(lines))
    touched = maintenance.touched_orders(applied)
    got = {r.order_id: r.order_total for r in orders.collect()}
    recomputed = {r.order_id: r.order_total for r in full.join(touched, "order_id", "left_semi").collect()}
    for oid, total in recomputed.items():
        assert got[oid] == total
    kept = {r.order_id: r.order_total for r in t.priced_orders.join(touched, "order_id", "left_anti").collect()}
    for oid, total in kept.items():
        assert got[oid] == total
    assert orders.where(F.col("order_id").isNull()).count() == 0


def test_hand_built_paths_match_sequential(spark):
    """Made-up rows for paths the given tables lack: moves between orders of a stock-free product,
    a product change that gives a stock-free product a stock, moves into unknown products,
    stale before images and negative opening stock."""
    import datetime as dt
    from decimal import Decimal

    from tillroll import schemas

    ts = dt.datetime(2024, 1, 1)
    products = [(1, "Delivery", Decimal("10.00"), None), (2, "Chair", Decimal("5.00"), 3),
                (3, "Lamp", Decimal("7.00"), None), (4, "Desk", Decimal("9.00"), -2)]
    lines = [(100, 1, 1, Decimal("10.00")), (101, 1, 2, Decimal("10.00")), (100, 2, 1, Decimal("5.00")),
             (102, 3, 1, Decimal("7.00")), (103, 4, 1, Decimal("9.00"))]
    orders = [(o, None, None, None, None) for o in (100, 101, 102, 103, 104)]

    def img(o, p, q):
        return (o, p, q, None)

    line_changes = [
        (10, ts, "update", img(100, 1, 1), img(104, 1, 3)),     # to another order, same stock-free product
        (11, ts, "update", img(101, 1, 2), img(100, 1, 1)),     # into the line just moved away
        (12, ts, "insert", None, img(104, 1, None)),            # exists since seq 10
        (13, ts, "update", img(102, 3, 1), img(102, 2, 2)),     # stock-free to stocked product
        (14, ts, "insert", None, img(101, 2, 2)),               # takes the last stock of product 2
        (15, ts, "update", img(100, 2, 9), img(100, 9, 1)),     # into an unknown product
        (16, ts, "insert", None, img(104, 3, 4)),               # product 3 got a stock at seq 5
        (17, ts, "delete", img(103, 4, 5), None),               # stale image, negative stock
        (18, ts, "insert", None, img(103, 4, 1)),               # take on negative stock
        (19, ts, "update", img(104, 1, 3), img(104, 3, 1)),     # stock-free to a now stocked product
        (20, ts, "insert", None, img(100, 5, 1)),               # product inserted at seq 6
        (21, ts, "update", img(100, 5, 1), img(102, 5, 2)),     # another order of an inserted product
    ]
    product_changes = [
        (5, ts, "update", (3, "Lamp", Decimal("7.00"), None), (3, "Lamp", Decimal("8.00"), 4)),
        (6, ts, "insert", None, (5, "Rug", Decimal("3.00"), None)),
        (7, ts, "update", (1, "Delivery", Decimal("10.00"), None), (1, "Delivery", Decimal("12.00"), None)),
    ]
    stock_requests = [(8, ts, 1, "reserve", 5), (9, ts, 2, "reserve", 1), (22, ts, 3, "return", None),
                      (23, ts, 5, "reserve", 1), (24, ts, 7, "reserve", 2)]

    pdf = spark.createDataFrame(products, schemas.PRODUCT)
    ldf = spark.createDataFrame(lines, "order_id long, product_id long, quantity int, unit_price decimal(6,2)")
    odf = spark.createDataFrame(orders, "order_id long, customer_id long, date_placed date, date_shipped date, "
                                        "order_total decimal(8,2)")
    raw = {"line_changes": spark.createDataFrame(line_changes, schemas.LINE_CHANGES),
           "product_changes": spark.createDataFrame(product_changes, schemas.PRODUCT_CHANGES),
           "stock_requests": spark.createDataFrame(stock_requests, schemas.STOCK_REQUESTS)}

    want_out, want_products, want_lines = apply_sequentially(
        {p: [n, c, q] for p, n, c, q in products}, {(o, p): [q, u] for o, p, q, u in lines},
        {o[0] for o in orders}, _rows(raw["product_changes"]), _rows(raw["line_changes"]),
        _rows(raw["stock_requests"]))
    applied = maintenance.apply_change_set(ChangeSet(**raw), pdf, ldf, odf)
    assert {r["seq"]: (r["source"], r["status"]) for r in _rows(applied.outcomes)} == want_out
    got_products = {r["product_id"]: [r["name"], r["current_price"], r["qty_on_hand"]]
                    for r in _rows(maintenance.final_products(pdf, applied))}
    assert got_products == want_products
    got_lines = {(r["order_id"], r["product_id"]): (r["quantity"], r["unit_price"])
                 for r in _rows(maintenance.final_lines(ldf, applied))}
    assert got_lines == {k: (q, p) for k, (q, p) in want_lines.items()}
