"""Small hand-built rows, odd values included, for the cleaning, list, stock and document rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import cleaning
from tillroll.functions.lists import ordered_list
from tillroll.functions.text import format_address
from tillroll.operators import changes, ingest, maintenance, pricing, reports


def test_price_text(spark):
    df = spark.createDataFrame([("$1,234.50",), ("abc",), ("$10,000.00",), (" $45.00 ",), ("",), (None,), ("-12.5",),
                                ("$",), ("1.234",)], "t string")
    got = [(r[0], r[1], r[2]) for r in df.select("t", cleaning.clean_currency(F.col("t")),
                                                  cleaning.bad_price(F.col("t"))).collect()]
    assert got == [("$1,234.50", Decimal("1234.50"), False), ("abc", None, True), ("$10,000.00", None, True),
                   (" $45.00 ", Decimal("45.00"), False), ("", None, False), (None, None, False),
                   ("-12.5", Decimal("-12.50"), False), ("$", None, False), ("1.234", None, True)]


def test_birth_dates_and_zips(spark):
    df = spark.createDataFrame([("3/7/1990", "501"), ("03/07/1990", "123456"), ("", None), ("00/00/0000", " 02134 "),
                                ("02/30/1990", "ABCDE"), ("3/7/90", "12345-6789")], "d string, z string")
    got = df.select(cleaning.clean_us_date(F.col("d")), cleaning.pad_zip(F.col("z")), cleaning.bad_zip(F.col("z"))).collect()
    assert [tuple(r) for r in got] == [(dt.date(1990, 3, 7), "00501", False), (dt.date(1990, 3, 7), None, True),
                                       (None, None, False), (None, "02134", False), (None, None, True),
                                       (None, None, True)]


def test_blank_second_lines(spark):
    df = spark.createDataFrame([("",), ("  ",), ("Apt 2",), (None,)], "a string")
    assert [r[0] for r in df.select(cleaning.blank_to_null(F.col("a"))).collect()] == [None, None, "Apt 2", None]


def test_address_line(spark):
    df = spark.createDataFrame([("1 Elm", None, "Avon", "NY", "00501")], "s1 string, s2 string, c string, st string, z string")
    row = df.select(format_address(*[F.col(c) for c in df.columns])).first()
    assert row[0] == "1 Elm,N/A,Avon,NY-00501"


def test_duplicate_products_keep_least_row(spark):
    feed = spark.createDataFrame([(7, "Chair", "$5.00", 3), (7, "Chair", "$4.00", 3), (7, "Chair", "$4.00", 3),
                                  (8, None, None, None)], schemas.PRODUCT_FEED)
    product, rejects = ingest.load_products(feed)
    assert sorted(tuple(r) for r in product.collect()) == [(7, "Chair", Decimal("4.00"), 3), (8, None, None, None)]
    assert sorted(tuple(r) for r in rejects.collect()) == [("product", "7", "duplicate"), ("product", "7", "duplicate")]


def test_units_become_quantities(spark):
    units = spark.createDataFrame([(1, 7), (1, 7), (1, 7), (1, None), (9, 7)], schemas.ORDER_UNITS)
    orders = spark.createDataFrame([(1, None, None, None)], schemas.ORDER)
    product = spark.createDataFrame([(7, "Chair", Decimal("6.00"), 3)], schemas.PRODUCT)
    lines, rejects = ingest.rollup_order_units(units, orders, product)
    assert [tuple(r) for r in lines.collect()] == [(1, 7, 3)]
    assert sorted(r.reason for r in rejects.collect()) == ["null_key", "unknown_order"]


def test_buyer_list_orders_by_numeric_id(spark):
    # Customers 10 Al Ng and 2 Bo Li (twice) bought product 5; customer 3 has no last name.
    pairs = spark.createDataFrame([(5, 10, "10 Al Ng"), (5, 2, "2 Bo Li"), (5, 2, "2 Bo Li"), (5, 3, None),
                                   (6, 3, None)], "p long, c long, label string")
    got = {r.p: r.customers for r in ordered_list(pairs, "p", "c", "label", ",", "customers").collect()}
    assert got == {5: "2 Bo Li,10 Al Ng"}


def test_buyer_list_keeps_its_order_over_many_id_ranges(spark):
    """Ids below and above the given span are listed too."""
    ids = [-70000, 5, 9, 10, 99, 100, 12345, 20001, 39999, 40000, 90000]
    pairs = spark.createDataFrame([(1, i, f"{i} A") for i in reversed(ids)], "p long, c long, label string")
    got = ordered_list(pairs, "p", "c", "label", ",", "customers", (5, 40000, 45000)).first().customers
    assert got == ",".join(f"{i} A" for i in ids)


def test_unsold_product_keeps_null_buyers(spark):
    product = spark.createDataFrame([(1, "A", Decimal("1.00"), 1), (2, "B", Decimal("1.00"), 1)], schemas.PRODUCT)
    lines = spark.createDataFrame([(100, 1, 1)], schemas.ORDER_LINE)
    orders = spark.createDataFrame([(100, 9, None, None)], schemas.ORDER)
    customer = spark.createDataFrame([(9, "Al", "Ng", None, None, None, None, None)], schemas.CUSTOMER)
    got = {r.productID: r.customers for r in reports.product_buyers(product, lines, orders, customer).collect()}
    assert got == {1: "9 Al Ng", 2: None}


def test_line_prices_fill_only_missing(spark):
    lines = spark.createDataFrame([(1, 7, 2, Decimal("5.00")), (2, 7, 1, None)],
                                  "order_id long, product_id long, quantity int, unit_price decimal(6,2)")
    product = spark.createDataFrame([(7, "Chair", Decimal("6.00"), 3)], schemas.PRODUCT)
    got = sorted(tuple(r) for r in pricing.line_totals(pricing.fill_unit_prices(lines, product)).collect())
    assert got == [(1, 7, 2, Decimal("5.00"), Decimal("10.00")), (2, 7, 1, Decimal("6.00"), Decimal("6.00"))]


def test_order_without_lines_keeps_total(spark):
    orders = spark.createDataFrame([(1, None, None, None, Decimal("9.00"))],
                                   "order_id long, customer_id long, date_placed date, date_shipped date, "
                                   "order_total decimal(8,2)")
    totals = spark.createDataFrame([], "order_id long, order_total decimal(8,2)")
    assert pricing.fill_order_totals(orders, totals).first().order_total == Decimal("9.00")


def test_line_total_overflow_fails(spark):
    lines = spark.createDataFrame([(1, 7, 100000, Decimal("9999.99"))],
                                  "order_id long, product_id long, quantity int, unit_price decimal(6,2)")
    with pytest.raises(Exception):
        pricing.line_totals(lines).collect()


def _product_change(seq, price):
    return (seq, dt.datetime(2024, 1, 1), "update", (1, "A", None, 3), (1, "A", price, 3))


def test_price_log_skips_null_moves(spark):
    prices = [Decimal("5"), Decimal("5"), Decimal("6"), None, Decimal("7")]
    rows = []
    for i in range(1, len(prices)):
        seq, ts, op, before, after = _product_change(i, prices[i])
        rows.append((seq, ts, op, (1, "A", prices[i - 1], 3), after))
    df = spark.createDataFrame(rows, schemas.PRODUCT_CHANGES)
    got = [(r.old_price, r.new_price) for r in changes.price_change_log(df).collect()]
    assert got == [(Decimal("5.00"), Decimal("6.00"))]


def _requests(spark, rows):
    return spark.createDataFrame([(s, dt.datetime(2024, 1, 1), p, k, q) for s, p, k, q in rows], schemas.STOCK_REQUESTS)


def test_per_request_stock_is_sequential(spark):
    product = spark.createDataFrame([(1, "A", Decimal("1.00"), 5), (2, "B", Decimal("1.00"), None)], schemas.PRODUCT)
    req = _requests(spark, [(1, 1, "reserve", 4), (2, 1, "reserve", 3), (3, 1, "reserve", 1), (4, 2, "reserve", 9),
                            (5, 3, "reserve", 2), (6, 1, "return", None)])
    got = sorted(tuple(r) for r in maintenance.decide_stock_requests(req, product).collect())
    assert got == [(1, 1, "accepted", 1), (2, 1, "refused", 1), (3, 1, "accepted", 0), (4, 2, "accepted", None),
                   (5, 3, "accepted", None), (6, 1, "refused", 0)]


def _fold_order(v):
    return (v is not None, v.rstrip(" ").lower() if v is not None else "")


def test_sorted_reports_keep_their_order(spark, sf001):
    from tillroll.plans import price, report

    names = [(r.LN, r.FN) for r in report.customer_names(spark, sf001).collect()]
    keys = [(_fold_order(ln), _fold_order(fn)) for ln, fn in names]
    assert keys == sorted(keys)
    details = [(r.orderID, r.productID) for r in price.order_line_details(spark, sf001).collect()]
    assert details == sorted(details)
