"""Stage jobs: the laws their written tables keep, reruns, and the document round trip."""

import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans.load import read_loaded, run_csv_load, run_load
from tillroll.plans.price import order_line_details
from tillroll.sources.feeds import read_csv_feed


def _unique(df, *keys):
    return df.count() == df.select(*keys).distinct().count() and df.where(
        " OR ".join(f"{k} IS NULL" for k in keys)).count() == 0


def test_load_laws_and_rerun(spark, odd):
    out = tempfile.mkdtemp(prefix="load-")
    first = {r.table_name: (r.rows, r.rejects) for r in run_load(spark, odd, out).collect()}
    t = {n: read_loaded(spark, out, n) for n in ["product", "customer", "city", "order", "order_line"]}
    assert _unique(t["product"], "product_id") and _unique(t["customer"], "customer_id")
    assert _unique(t["city"], "zip") and _unique(t["order"], "order_id")
    assert _unique(t["order_line"], "order_id", "product_id")
    assert t["order_line"].join(t["order"], "order_id", "left_anti").count() == 0
    assert t["order_line"].join(t["product"], "product_id", "left_anti").count() == 0
    assert t["order"].where(F.col("customer_id").isNotNull()).join(t["customer"], "customer_id", "left_anti").count() == 0
    assert (t["customer"].where(F.col("zip").isNotNull()).join(t["city"], "zip", "left_anti").count() == 0)
    units = spark.read.parquet(os.path.join(odd, "order_units.parquet")).count()
    assert t["order_line"].agg(F.sum("quantity")).first()[0] + first["order_line"][1] == units
    second = {r.table_name: (r.rows, r.rejects) for r in run_load(spark, odd, out).collect()}
    assert first == second


def test_csv_load_equals_the_parquet_load_value_for_value(spark):
    """Made-up feeds whose texts hold every character that means something in CSV, and null beside empty text."""
    work = tempfile.mkdtemp(prefix="csv-")
    odd = ['a "quoted", name', "back\\slash\\", "two\nlines", "carriage\r\nreturn", "  spaces  ", "", None, '"', "é ☃ 😀", ",", "null", "\\N", "\\"]
    rows = {
        "product_feed": [(i, t, "$1,279.99", i) for i, t in enumerate(odd)],
        "customer_feed": [(i, t, t, t, "WA", "501", t, t, t, "3/7/1990") for i, t in enumerate(odd)],
        "order_feed": [(1, 1, date(2024, 1, 2), None), (2, None, None, None), (3, 77, None, None)],
        "order_units": [(1, 1), (1, 1), (2, None), (9, 3)]}
    for name, own in rows.items():
        df = spark.createDataFrame(own, schemas.RAW[name]).coalesce(1)
        df.write.parquet(f"{work}/{name}.parquet")
        text = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v)
        with open(f"{work}/{name}.csv", "w", newline="") as file:
            file.write("".join(",".join(map(text, row)) + "\n" for row in [tuple(f"field {i}" for i in range(len(df.columns))), *own]))
    report = {r.table_name: tuple(r)[1:] for r in run_csv_load(spark, work, f"{work}/from-csv").collect()}
    want = {r.table_name: (r.rows, r.rejects) for r in run_load(spark, work, f"{work}/from-parquet").collect()}
    assert {k: v[1:] for k, v in report.items()} == want
    assert {k: v[0] for k, v in report.items()} == {"product": 13, "customer": 13, "city": None, "order": 3, "order_line": 4}
    for name in ["product", "customer", "city", "order", "order_line", "rejects"]:
        read = lambda source: sorted(map(repr, read_loaded(spark, f"{work}/{source}", name).collect()))
        assert read("from-csv") == read("from-parquet"), name


def test_csv_orders_without_dates(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "order_feed.csv")
    with open(path, "w") as file:
        file.write('id,customer\n1,5\n2,\n')
    assert [tuple(r) for r in read_csv_feed(spark, path, "order_feed").collect()] == [(1, 5, None, None), (2, None, None, None)]


def test_command_line_load_and_reports(spark, sf001, capsys):
    from tillroll.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-")
    main(["load", "--input", sf001, "--tables", out])
    main(["reports", "--tables", out])
    printed = capsys.readouterr().out
    assert "order_line" in printed and "product_buyers" in printed
    assert read_loaded(spark, out, "product_buyers").count() == read_loaded(spark, out, "product").count()
