"""Stock requests of products that run short, decided in ranges of their order at the same time.

Whether a request is accepted depends on the stock that all earlier ones left,
so a plain pass takes a product's requests one after another.  Here they are
cut into ranges, and each range starts from a guess of its opening stock.  A
range's decisions hold for every opening stock between two bounds that the pass
finds on the way, and its balances then shift by the difference.  Ranges are
chained by these bounds; only those whose opening stock lies outside are decided
again, from the stock the chain gives them.  Every repeat settles at least the
first such range of each product, so the loop ends with the decisions of the
plain pass.  A product with few requests is not cut: one pass decides it for
good, and no repeat looks at it again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scans import ROWS_PER_RANGE, with_ranges
from tillroll.sources.workspace import materialise

RANGE = ["product_id", "_range"]
UNCUT = -1  # range of all requests of a product that is not cut
UNBOUNDED = 1 << 62
DECIDED = "product_id long, _range long, seq long, quantity long, reserve boolean, start long, ok boolean, balance long"
CHAINED = "product_id long, _range long, start long, least long, most long, close long, round int, opening long"


def decide_short_products(requests: DataFrame, ranges: int | None = None) -> DataFrame:
    """Decide requests by ascending ``seq`` per product; return ``seq``, ``product_id``, ``status`` and ``balance``.

    ``requests`` has ``seq``, ``product_id``, ``kind``, ``quantity``, the
    product's opening stock ``_open`` and ``balance``, the stock after the
    request if all were accepted.  ``ranges`` is the number of ranges that the
    positions are cut into for every product; by default there is one for some
    thousand requests, and only products with more than that are cut.
    """
    cut = with_ranges(requests.select(
        "product_id", "seq", F.col("quantity").cast("long").alias("quantity"), (F.col("kind") == "reserve").alias("reserve"),
        F.col("_open").cast("long").alias("_open"), F.col("balance").cast("long").alias("_all")), "seq", ranges)
    cut = materialise(cut if ranges else _cut_large_only(cut))
    starts, runs, chain = _guesses(cut), [], None
    while True:
        work = cut.drop("_open", "_all").join(starts, RANGE).select(*RANGE, "seq", "quantity", "reserve", "start")
        run = materialise(work.repartition(*RANGE).sortWithinPartitions(*RANGE, "seq").mapInArrow(_decide, DECIDED))
        bounds = _bounds(run.where(F.col("_range") != UNCUT)).withColumn("round", F.lit(len(runs)))
        runs.append(run.withColumn("round", F.lit(len(runs))))
        if chain is not None:
            bounds = chain.drop("opening").join(bounds, RANGE, "left_anti").unionByName(bounds)
        columns = [c.split()[0] for c in CHAINED.split(", ")][:-1]
        chain = materialise(bounds.select(columns).repartition("product_id").sortWithinPartitions(*RANGE).mapInArrow(_chain, CHAINED))
        starts = chain.where("opening < least or opening > most").select(*RANGE, F.col("opening").alias("start"))
        if starts.isEmpty():
            break
    rows = runs[0]
    for run in runs[1:]:
        rows = rows.unionByName(run)
    final = chain.select(*RANGE, "round", (F.col("opening") - F.col("start")).alias("shift"))
    settled = rows.where(F.col("_range") != UNCUT).join(final, [*RANGE, "round"]).unionByName(
        runs[0].where(F.col("_range") == UNCUT).withColumn("shift", F.lit(0).cast("long")))
    return settled.select(
        "seq", "product_id", F.when(F.col("ok"), "accepted").otherwise("refused").alias("status"),
        (F.col("balance") + F.col("shift")).cast("int").alias("balance"))


def _cut_large_only(cut: DataFrame) -> DataFrame:
    """Leave the requests of products with at most ``ROWS_PER_RANGE`` of them in one range."""
    large = cut.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > ROWS_PER_RANGE).select(
        "product_id", F.lit(True).alias("_large"))
    # At most one product in ROWS_PER_RANGE requests is large, so the table is small.
    return cut.join(F.broadcast(large), "product_id", "left").withColumn(
        "_range", F.when(F.col("_large"), F.col("_range")).otherwise(F.lit(UNCUT)).cast("long")).drop("_large")


def _guesses(cut: DataFrame) -> DataFrame:
    """Opening stock of each range if every shortage were served in part; exact for a product's first range."""
    each = cut.groupBy(*RANGE).agg(F.first("_open").alias("_open"), F.max_by("_all", "seq").alias("_last"), F.min("_all").alias("_low"))
    before = Window.partitionBy("product_id").orderBy("_range")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    held = F.lag("_last").over(before) - F.least(F.lit(0), F.min("_low").over(earlier))
    return each.select(*RANGE, F.coalesce(held, F.col("_open")).alias("start"))


def _bounds(run: DataFrame) -> DataFrame:
    """Per range: its closing stock, and the opening stocks between which all its decisions stay the same."""
    spare = F.min(F.when(F.col("reserve") & F.col("ok"), F.col("balance")))
    lacking = F.min(F.when(F.col("reserve") & ~F.col("ok"), F.col("quantity") - F.col("balance") - 1))
    return run.groupBy(*RANGE).agg(
        F.first("start").alias("start"), F.max_by("balance", "seq").alias("close"),
        (F.first("start") - F.coalesce(spare, F.lit(UNBOUNDED))).alias("least"),
        (F.first("start") + F.coalesce(lacking, F.lit(UNBOUNDED))).alias("most"))


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide the sorted requests of each range from its start."""
    present, held = None, 0
    for batch in batches:
        oks, balances = [], []
        for product_id, place, _, quantity, reserve, start in zip(*(c.to_pylist() for c in batch.columns)):
            if present != (product_id, place):
                present, held = (product_id, place), start
            ok = quantity is not None and (not reserve or held >= quantity)
            if ok:
                held += -quantity if reserve else quantity
            oks.append(ok)
            balances.append(held)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(oks, pa.bool_()), pa.array(balances, pa.int64())],
                                         [*batch.schema.names, "ok", "balance"])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Opening stock of each range from the closing stock of the one before.

    A range that has to be decided again hands on its old closing stock, which
    is a guess once more.
    """
    present, held = None, 0
    for batch in batches:
        openings = []
        for product_id, _, start, least, most, close, _ in zip(*(c.to_pylist() for c in batch.columns)):
            opening = held if product_id == present else start
            openings.append(opening)
            present, held = product_id, close + (opening - start if least <= opening <= most else 0)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(openings, pa.int64())], [*batch.schema.names, "opening"])
