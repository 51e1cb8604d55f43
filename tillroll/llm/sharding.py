"""Pack indivisible groups of rows into shards of near-equal size, best fit decreasing.

Groups of any number are first summed per key, where Spark counts each key in
part before the shuffle.  Only a bounded number of items is packed in one
place: groups above a set fraction of the total can't outnumber that fraction,
and all smaller groups are bundled by hash into as many parcels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored, whole_row

PARCELS_PER_SHARD = 256
ROWS_PER_CELL = 2000  # rows that are numbered together


class _Bins:
    """Bins by remaining capacity in a treap, a search tree balanced by random-like priorities."""

    def __init__(self) -> None:
        self.root = None
        self.count = 0

    def put(self, size: int, capacity: int) -> int:
        """Place an item into the bin it fills tightest, or open one; return the bin."""
        below, fitting = _split(self.root, (size, -1))
        if fitting is None:
            left, bin_id = capacity, self.count
            self.count += 1
        else:
            (left, bin_id), fitting = _pop_least(fitting)
        self.root = _merge(below, fitting)
        low, high = _split(self.root, (left - size, bin_id))
        node = ((left - size, bin_id), (bin_id * 2654435761 + 40503) & 0xFFFFFFFF, None, None)
        self.root = _merge(_merge(low, node), high)
        return bin_id


def _split(node, key):
    """The nodes below the key, and the others."""
    if node is None:
        return None, None
    own, rank, left, right = node
    if own < key:
        low, high = _split(right, key)
        return (own, rank, left, low), high
    low, high = _split(left, key)
    return low, (own, rank, high, right)


def _merge(low, high):
    if low is None or high is None:
        return low or high
    if low[1] > high[1]:
        return low[0], low[1], low[2], _merge(low[3], high)
    return high[0], high[1], _merge(low, high[2]), high[3]


def _pop_least(node):
    own, rank, left, right = node
    if left is None:
        return own, right
    least, left = _pop_least(left)
    return least, (own, rank, left, right)


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item; bins are opened only for items that fit none."""
    bins, out = _Bins(), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        out[i] = bins.put(sizes[i], max(capacity, sizes[i]))
    return out


def even_bins(sizes: list[int], shards: int) -> list[int]:
    """Pack into at most ``shards`` bins of the smallest capacity that best fit decreasing manages with."""
    low = max([-(-sum(sizes) // shards), *sizes])
    high = 2 * low
    best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        if max(out := best_fit_decreasing(sizes, middle)) < shards:
            best, high = out, middle
        else:
            low = middle + 1
    return best


def pack_shards(rows: DataFrame, group: Column, size: Column, shards: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows, keeping each group whole and shard sizes near equal.

    ``slot`` numbers the rows of a shard from 0 without gaps.  ``group`` is a
    long; rows of a null group belong together.  ``size`` is a positive long.
    A group larger than an even share makes its shard that much larger.  Rows
    that are equal throughout are interchangeable; an empty table stays empty.
    Columns named ``shard`` or ``slot``, in any case, are replaced; others may have any name.
    """
    rows = stored(rows.select(whole_row(rows, "shard", "slot"), F.coalesce(group, F.lit(0)).alias("_group"), size.alias("_size")), "to-shard")
    groups = rows.groupBy("_group").agg(F.sum("_size").alias("size"), F.count("*").alias("rows"))
    parcels = PARCELS_PER_SHARD * shards
    total = rows.agg(F.sum("_size")).first()[0] or 0
    single = F.col("size") >= F.lit(max(1, total // parcels))
    parcel = F.pmod(F.xxhash64("_group"), F.lit(parcels))
    items = groups.groupBy(F.when(single, F.col("_group")).alias("alone"), F.when(~single, parcel).alias("parcel")).agg(
        F.sum("size").alias("size"), F.sum("rows").alias("rows")).orderBy("alone", "parcel").collect()
    if not items:
        return rows.select("row.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    placed = [(r["alone"], r["parcel"], i, shard, -(-r["rows"] // ROWS_PER_CELL))
              for i, (r, shard) in enumerate(zip(items, even_bins([r["size"] for r in items], shards)))]
    table = rows.sparkSession.createDataFrame(placed, "alone long, parcel long, item int, shard int, cells long")

    # At most two items per parcel number exist, so both lookups stay small whatever the input.
    alone = F.broadcast(table.where("alone is not null").drop("parcel").toDF("_group", "item_a", "shard_a", "cells_a"))
    bundled = F.broadcast(table.where("parcel is not null").drop("alone").toDF("_parcel", "item_p", "shard_p", "cells_p"))
    found = rows.withColumn("_parcel", parcel).join(alone, "_group", "left").join(bundled, "_parcel", "left").select(
        "row", *[F.coalesce(f"{c}_a", f"{c}_p").alias(a) for c, a in (("item", "_item"), ("shard", "shard"), ("cells", "_cells"))])
    found = found.withColumn("_cell", F.pmod(F.xxhash64("row"), "_cells"))
    earlier = Window.partitionBy("shard").orderBy("_item", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("shard", "_item", "_cell").count().select(
        "_item", "_cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    numbered = found.withColumn("_n", F.row_number().over(Window.partitionBy("_item", "_cell").orderBy("row")))
    return numbered.join(starts, ["_item", "_cell"]).select("row.*", "shard", (F.col("_start") + F.col("_n") - 1).alias("slot"))
