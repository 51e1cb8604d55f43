"""Share stock among open orders, oldest first, each order whole or not at all.

Whether an order can be served depends on all earlier orders for its products,
which depend on other products in turn.  Instead of walking through the orders
one by one, each round decides all orders whose answer is already certain:

* an order is ready if its lines fit even when every undecided earlier order is served;
* it waits if a line doesn't fit even when no undecided earlier order is served.

The earliest undecided order is always certain, and the others follow quickly,
as the stock in question shrinks.  Only undecided orders enter the next round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scans import prior_sums
from tillroll.operators.maintenance import materialise


def open_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Unshipped orders that have lines, with their ``place`` in the queue: by date, undated last, then by id.

    Places ascend with gaps.  The sort is spread over all tasks and stored, so that places stay as they are.
    """
    waiting = orders.where("date_shipped is null").select("order_id", "date_placed").join(lines, "order_id", "left_semi")
    queue = waiting.orderBy(F.col("date_placed").asc_nulls_last(), "order_id")
    return materialise(queue.select("order_id", F.monotonically_increasing_id().alias("place")))


def allocate_orders(orders: DataFrame, lines: DataFrame, product: DataFrame) -> DataFrame:
    """Decide every open order: ``order_id``, ``status`` (ready or waiting) and ``short_product``.

    ``short_product`` is the smallest id among the products of a waiting order
    of which too little was left.  Products with null stock never run out.
    """
    queue = open_orders(orders, lines)
    stocked = product.where("qty_on_hand is not null").select("product_id", F.col("qty_on_hand").cast("long").alias("left"))
    wanted = materialise(lines.select("order_id", "product_id", F.col("quantity").cast("long").alias("quantity"))
                         .join(queue, "order_id").join(stocked, "product_id"))

    decided = []
    undecided = wanted.withColumn("served", F.lit(False))
    while not undecided.isEmpty():
        # Lines served in the last round are still here, once, to be taken off the stock left for later ones.
        before = prior_sums(undecided, ["product_id"], "place", {
            "taken": F.when(F.col("served"), F.col("quantity")), "claimed": F.when(~F.col("served"), F.col("quantity"))})
        open_lines = materialise(before.where("not served").withColumn("left", F.col("left") - F.col("taken")).drop("taken"))
        certain = materialise(open_lines.groupBy("order_id").agg(
            F.every(F.col("claimed") + F.col("quantity") <= F.col("left")).alias("served"),
            F.some(F.col("quantity") > F.col("left")).alias("refused")))
        decided.append(certain.where("served or refused").select("order_id", "served"))
        rest = open_lines.drop("served", "claimed").join(certain.where("not refused").select("order_id", "served"), "order_id")
        undecided = rest if not certain.where("not served and not refused").isEmpty() else rest.limit(0)

    served = wanted.select("order_id", F.lit(True).alias("served")).limit(0)
    for part in decided:
        served = served.unionByName(part)
    walked = prior_sums(wanted.join(served, "order_id"), ["product_id"], "place", {"taken": F.when(F.col("served"), F.col("quantity"))})
    short = walked.where(~F.col("served") & (F.col("quantity") > F.col("left") - F.col("taken"))).groupBy("order_id").agg(
        F.min("product_id").alias("short_product"))
    return queue.select("order_id").join(short, "order_id", "left").select(
        "order_id", F.when(F.col("short_product").isNull(), "ready").otherwise("waiting").alias("status"), "short_product")


def picked_lines(allocation: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of all ready orders."""
    return lines.join(allocation.where("status = 'ready'"), "order_id", "left_semi").select("order_id", "product_id", "quantity")


def stock_left(product: DataFrame, picked: DataFrame) -> DataFrame:
    """Every product's stock after its picked lines; null stock stays null."""
    taken = picked.groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
    return product.join(taken, "product_id", "left").select(
        "product_id", (F.col("qty_on_hand") - F.coalesce("_taken", F.lit(0))).cast("int").alias("qty_on_hand"))
