"""Task sizes that stay the same however large the tables are. All rows are made up for the tests."""

import re

from pyspark.sql import functions as F

from tillroll.functions import lists
from tillroll.operators import ingest, reports
from tillroll.sources import versions, workspace


def test_order_lines_spread_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(ingest, "tasks_for", lambda df: 7)
    units = spark.range(2000).select((F.col("id") % 1000).alias("order_id"), F.lit(1).cast("long").alias("product_id"))
    order = spark.range(1000).select(F.col("id").alias("order_id"))
    lines, _ = ingest.rollup_order_units(units, order, spark.createDataFrame([(1,)], "product_id long"))
    assert lines.rdd.getNumPartitions() == 7
    assert lines.agg(F.count("*"), F.sum("quantity")).first()[:] == (1000, 2000)


def test_long_texts_fill_a_bucket_sooner(spark, monkeypatch):
    monkeypatch.setattr(versions, "TEXT_PER_BUCKET", 1000)
    rows = spark.range(50).select("id", F.repeat(F.lit("x"), 100).alias("list"))
    out = versions.TableVersions(spark, workspace.new_folder(spark, "buckets")).next()
    assert out.replace("lists", rows, "id").count() == 50
    assert out.view.tables["lists"]["buckets"] == 5


def test_buyers_are_deduplicated_in_one_shuffle(spark, capsys):
    lines = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (3, 6)], "order_id long, product_id long")
    orders = spark.createDataFrame([(1, 9), (2, 9), (3, None)], "order_id long, customer_id long")
    pairs = reports.buyer_pairs(lines, orders)
    assert [tuple(r) for r in pairs.collect()] == [(5, 9)]
    pairs.explain("simple")
    assert capsys.readouterr().out.split("Initial Plan")[0].count("HashAggregate") == 2


def test_a_load_counts_the_units_once(spark):
    folder = workspace.new_folder(spark, "units")
    spark.range(20).select((F.col("id") % 4).alias("order_id"), F.lit(1).cast("long").alias("product_id")).write.parquet(folder)
    known = spark.range(1, 3)
    lines, rejects = ingest.rollup_order_units(spark.read.parquet(folder), known.select(F.col("id").alias("order_id")),
                                               known.select(F.col("id").alias("product_id")), stored=True)
    assert sorted(lines.collect()) == [(1, 1, 5), (2, 1, 5)] and rejects.count() == 10
    assert not [f for df in (lines, rejects) for f in df.inputFiles() if folder in f]
