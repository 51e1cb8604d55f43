"""Applied changes last: each run adds a version to the tables that the one before it left."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.plans.change import STREAMS, median_seq, run_apply
from tillroll.plans.price import prepare_priced
from tillroll.plans.tables import Loaded
from tillroll.sources.versions import TableVersions

TABLES = ("order_line", "order", "product", "product_buyers", "customer_purchases", "price_log", "change_outcomes")


def _contents(spark, folder, version=None):
    tables = TableVersions(spark, folder, version)
    return {n: sorted(map(str, tables.read(n).collect())) for n in TABLES}


@pytest.fixture(scope="module")
def priced(spark, sf001):
    """Priced tables in small buckets, as version 0; version 1 has all changes applied at once."""
    folder = prepare_priced(spark, sf001, rows_per_bucket=100)
    run_apply(spark, folder, sf001)
    return folder


def _part(spark, folder, condition):
    """The change streams of a folder, only rows that meet the condition."""
    part = tempfile.mkdtemp(prefix="part-")
    for name in STREAMS:
        Loaded(spark, folder).raw(name).where(condition).write.parquet(os.path.join(part, f"{name}.parquet"))
    return part


def test_two_half_runs_equal_one_and_a_rerun_changes_nothing(spark, sf001, priced):
    want, middle = _contents(spark, priced, 1), median_seq(Loaded(spark, sf001))
    run_apply(spark, priced, _part(spark, sf001, F.col("seq") <= middle), version=0)
    half = TableVersions(spark, priced)
    assert _contents(spark, priced, half.version) != want
    run_apply(spark, priced, sf001, version=half.version)  # brings the first half again
    assert _contents(spark, priced) == want
    before = TableVersions(spark, priced)
    run_apply(spark, priced, sf001)
    after = TableVersions(spark, priced)
    assert after.version == before.version + 1 and after.tables == before.tables  # not one file was written


def test_one_changed_line_rewrites_few_buckets(spark, sf001, priced):
    seq = (TableVersions(spark, priced, 1).read("change_outcomes").where("source = 'line_changes' and status = 'applied'")
           .agg(F.min("seq")).first()[0])
    run_apply(spark, priced, _part(spark, sf001, F.col("seq") == seq), version=0)
    before, after = TableVersions(spark, priced, 0), TableVersions(spark, priced)
    for name in TABLES:
        old, new = (t.tables[name]["files"] for t in (before, after))
        rewritten = [b for b in new if new[b] != old.get(b)]
        assert len(rewritten) <= 2, name
    assert len(before.tables["order_line"]["files"]) > 20


@pytest.mark.parametrize("op", ["insert", "update", "delete"])
def test_one_kind_of_line_change_keeps_totals_and_stock(spark, sf001, priced, op):
    run_apply(spark, priced, sf001, streams=("line_changes",), line_ops=(op,), version=0)
    old, new = TableVersions(spark, priced, 0), TableVersions(spark, priced)
    lines, orders = new.read("order_line"), new.read("order")
    changed = lines.exceptAll(old.read("order_line")).count()
    assert changed > 0 or op == "delete" and lines.count() < old.read("order_line").count()
    totals = lines.groupBy("order_id").agg(F.sum("line_total").alias("sum"))
    assert orders.join(totals, "order_id", "left").where(~F.col("order_total").eqNullSafe(F.col("sum"))).count() == 0
    moved = lambda t: t.read("product").agg(F.sum("qty_on_hand")).first()[0]
    taken = lambda t: t.read("order_line").join(t.read("product").where("qty_on_hand is not null"), "product_id").agg(F.sum("quantity")).first()[0]
    assert moved(new) + taken(new) == moved(old) + taken(old)
