"""Change streams: merging, validating, pricing and auditing row changes.

The three streams (product changes, order-line changes, stock requests) share
one commit order, ``seq``.  Redelivered copies share a seq and are identical,
so every operator first keeps one row per seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import money
from tillroll.functions.scans import prior_value

PRODUCT_CHANGES = "product_changes"
LINE_CHANGES = "line_changes"
STOCK_REQUESTS = "stock_requests"


def once_per_seq(changes: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows sharing a seq are identical, keep one."""
    return changes.dropDuplicates(["seq"])


def merge_change_log(product_changes: DataFrame, line_changes: DataFrame, stock_requests: DataFrame) -> DataFrame:
    """One row per distinct seq of the three streams, in commit order."""
    def image_product(df):
        return F.when(F.col("after").isNotNull(), F.col("after.product_id")).otherwise(F.col("before.product_id"))

    p = product_changes.select("seq", "ts", F.lit(PRODUCT_CHANGES).alias("source"), F.col("op").alias("action"),
                               image_product(product_changes).alias("product_id"))
    lc = line_changes.select("seq", "ts", F.lit(LINE_CHANGES).alias("source"), F.col("op").alias("action"),
                             image_product(line_changes).alias("product_id"))
    s = stock_requests.select("seq", "ts", F.lit(STOCK_REQUESTS).alias("source"), F.col("kind").alias("action"),
                              "product_id")
    return once_per_seq(p.unionByName(lc).unionByName(s)).orderBy("seq")


def _known(df: DataFrame, col: F.Column, keys: DataFrame, flag: str) -> DataFrame:
    k = keys.select(F.col(keys.columns[0]).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))
    return df.join(k, col == F.col(f"_{flag}_key"), "left").drop(f"_{flag}_key")


def validate_line_changes(line_changes: DataFrame, orders: DataFrame, product: DataFrame,
                          product_changes: DataFrame) -> DataFrame:
    """Changes that are malformed or name unknown orders or products, with the first failing check."""
    lc = once_per_seq(line_changes)
    order_ids = orders.select("order_id")
    product_ids = product.select("product_id").unionByName(
        once_per_seq(product_changes).where(F.col("op") == "insert").select(F.col("after.product_id").alias("product_id")))
    lc = _known(lc, F.col("before.order_id"), order_ids, "_bo")
    lc = _known(lc, F.col("after.order_id"), order_ids, "_ao")
    lc = _known(lc, F.col("before.product_id"), product_ids, "_bp")
    lc = _known(lc, F.col("after.product_id"), product_ids, "_ap")
    b, a = F.col("before"), F.col("after")
    shape_ok = (((F.col("op") == "insert") & b.isNull() & a.isNotNull())
                | ((F.col("op") == "update") & b.isNotNull() & a.isNotNull())
                | ((F.col("op") == "delete") & b.isNotNull() & a.isNull()))
    null_key = ((b.isNotNull() & (F.col("before.order_id").isNull() | F.col("before.product_id").isNull()))
                | (a.isNotNull() & (F.col("after.order_id").isNull() | F.col("after.product_id").isNull())))
    unknown_order = ((b.isNotNull() & F.col("_bo").isNull()) | (a.isNotNull() & F.col("_ao").isNull()))
    unknown_product = ((b.isNotNull() & F.col("_bp").isNull()) | (a.isNotNull() & F.col("_ap").isNull()))
    reason = (F.when(~F.coalesce(shape_ok, F.lit(False)), "bad_shape")
              .when(null_key, "null_key")
              .when(unknown_order, "unknown_order")
              .when(unknown_product, "unknown_product"))
    return lc.select("seq", "op", reason.alias("reason")).where(F.col("reason").isNotNull())


def price_change_log(product_changes: DataFrame) -> DataFrame:
    """Updates whose old and new prices are both present and differ; the seq is the log id."""
    pc = once_per_seq(product_changes)
    old, new = F.col("before.current_price"), F.col("after.current_price")
    return (pc.where((F.col("op") == "update") & old.isNotNull() & new.isNotNull() & (old != new))
            .select(F.col("seq").alias("log_id"), old.alias("old_price"), new.alias("new_price"),
                    F.col("ts").alias("change_ts"), F.col("before.product_id").alias("product_id")))


def _priced_changes(line_changes: DataFrame, product: DataFrame, op: str) -> DataFrame:
    lc = once_per_seq(line_changes).where(F.col("op") == op)
    prices = product.select(F.col("product_id").alias("_pid"), F.col("current_price").alias("_price"))
    qty = money.default_quantity(F.col("after.quantity"))
    return (lc.join(prices, F.col("after.product_id") == F.col("_pid"), "left")
            .select("seq", F.col("after.order_id").alias("order_id"), F.col("after.product_id").alias("product_id"),
                    qty.alias("quantity"), F.col("_price").alias("unit_price"),
                    money.line_total(F.col("_price"), qty).alias("line_total")))


def price_inserted_lines(line_changes: DataFrame, product: DataFrame) -> DataFrame:
    """Inserted lines priced at the snapshot's current price, whatever price they carry."""
    return _priced_changes(line_changes, product, "insert")


def reprice_updated_lines(line_changes: DataFrame, product: DataFrame) -> DataFrame:
    """Every updated line repriced at the snapshot's current price of its new product."""
    return _priced_changes(line_changes, product, "update")


def affected_keys(line_changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders, products and customers that a batch of line changes touches."""
    images = line_changes.select(F.explode(F.array("before", "after")).alias("img")).where(F.col("img").isNotNull())
    touched_orders = images.select(F.col("img.order_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    touched_products = images.select(F.col("img.product_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    customers = (touched_orders.join(orders.select(F.col("order_id").alias("id"), "customer_id"), "id", "inner")
                 .select(F.col("customer_id").alias("id")).where(F.col("id").isNotNull()).distinct())
    return (touched_orders.select(F.lit("order").alias("kind"), "id")
            .unionByName(touched_products.select(F.lit("product").alias("kind"), "id"))
            .unionByName(customers.select(F.lit("customer").alias("kind"), "id")))


def stock_delta(line_changes: DataFrame) -> DataFrame:
    """Signed stock movement each line change implies from its images alone."""
    lc = once_per_seq(line_changes)
    bq = money.default_quantity(F.col("before.quantity"))
    aq = money.default_quantity(F.col("after.quantity"))
    bp, ap = F.col("before.product_id"), F.col("after.product_id")
    same = (F.col("op") == "update") & bp.eqNullSafe(ap)
    moves = F.when(F.col("op") == "insert", F.array(F.struct(ap.alias("product_id"), (-aq).alias("delta")))) \
        .when(F.col("op") == "delete", F.array(F.struct(bp.alias("product_id"), bq.alias("delta")))) \
        .when(same, F.array(F.struct(ap.alias("product_id"), (bq - aq).alias("delta")))) \
        .when(F.col("op") == "update", F.array(F.struct(bp.alias("product_id"), bq.alias("delta")),
                                               F.struct(ap.alias("product_id"), (-aq).alias("delta"))))
    return (lc.select("seq", F.explode_outer(moves).alias("m"))
            .select("seq", F.col("m.product_id").alias("product_id"), F.col("m.delta").cast("int").alias("delta"))
            .where(F.col("product_id").isNotNull()))


def as_of_line_prices(line_changes: DataFrame, product_changes: DataFrame, product: DataFrame) -> DataFrame:
    """Price each inserted or updated line at the product price in effect at its commit position."""
    lines = (once_per_seq(line_changes).where(F.col("op").isin("insert", "update") & F.col("after.product_id").isNotNull())
             .select("seq", F.col("after.product_id").alias("product_id"), F.lit(True).alias("_is_line"),
                     F.lit(None).cast("struct<p:decimal(6,2)>").alias("_price")))
    prices = (once_per_seq(product_changes).where(F.col("after").isNotNull())
              .select("seq", F.col("after.product_id").alias("product_id"), F.lit(False).alias("_is_line"),
                      F.struct(F.col("after.current_price").alias("p")).alias("_price")))
    scanned = prior_value(lines.unionByName(prices), ["product_id"], "seq", F.col("_price"), "_prior", "last")
    loaded = product.select(F.col("product_id").alias("_pid"), F.struct(F.col("current_price").alias("p")).alias("_loaded"))
    return (scanned.where(F.col("_is_line"))
            .join(loaded, F.col("product_id") == F.col("_pid"), "left")
            .select("seq", "product_id", F.coalesce(F.col("_prior"), F.col("_loaded"))["p"].alias("unit_price")))


def price_history(product_changes: DataFrame, product: DataFrame) -> DataFrame:
    """Each product's price periods: price, starting seq and ts, and the next period's start."""
    pc = (once_per_seq(product_changes).where(F.col("after").isNotNull())
          .select(F.col("after.product_id").alias("product_id"), "seq", "ts", "op",
                  F.col("after.current_price").alias("price")))
    opening = product.select("product_id", F.lit(0).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("ts"),
                             F.lit("load").alias("op"), F.col("current_price").alias("price"))
    rows = pc.unionByName(opening)
    scanned = prior_value(rows, ["product_id"], "seq", F.struct(F.col("price").alias("p")), "_prev", "last")
    starts = scanned.where((F.col("op") != "update") | F.col("_prev").isNull()
                           | ~F.col("_prev")["p"].eqNullSafe(F.col("price")))
    starts = starts.select("product_id", F.col("seq").alias("from_seq"), F.col("ts").alias("from_ts"), "price")
    nxt = prior_value(starts.withColumn("_neg", -F.col("from_seq")), ["product_id"], "_neg",
                      F.struct(F.col("from_seq").alias("s")), "_next", "last")
    return nxt.select("product_id", "from_seq", "from_ts", F.col("_next")["s"].alias("to_seq"), "price")


def stale_line_images(line_changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Updates and deletes whose before image disagrees with the loaded lines."""
    lc = (once_per_seq(line_changes).where(F.col("op").isin("update", "delete") & F.col("before").isNotNull()
                                           & F.col("before.order_id").isNotNull() & F.col("before.product_id").isNotNull())
          .select("seq", F.col("before.order_id").alias("order_id"), F.col("before.product_id").alias("product_id"),
                  F.col("before.quantity").alias("image_quantity")))
    loaded = lines.select(F.col("order_id").alias("_o"), F.col("product_id").alias("_p"),
                          F.col("quantity").alias("loaded_quantity"))
    joined = lc.join(loaded, (F.col("order_id") == F.col("_o")) & (F.col("product_id") == F.col("_p")), "left")
    issue = (F.when(F.col("_o").isNull(), "missing_line")
             .when(~F.col("loaded_quantity").eqNullSafe(F.col("image_quantity")), "quantity_mismatch"))
    return (joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("seq", "order_id", "product_id", "issue", "loaded_quantity", "image_quantity"))


ONE_HOUR_SECONDS = 3600


def late_changes(streams: dict[str, DataFrame], threshold_seconds: int = ONE_HOUR_SECONDS) -> DataFrame:
    """Rows whose ts lies more than the threshold before the latest ts of earlier seqs of their stream."""
    rows = None
    for source, df in streams.items():
        part = once_per_seq(df).select(F.lit(source).alias("source"), "seq", "ts")
        rows = part if rows is None else rows.unionByName(part)
    scanned = prior_value(rows, ["source"], "seq", F.col("ts"), "prior_ts", "max")
    lateness = F.expr("(unix_micros(prior_ts) - unix_micros(ts)) div 1000000")
    late = scanned.where(F.col("prior_ts").isNotNull()
                         & (F.unix_micros("prior_ts") - F.unix_micros("ts") > threshold_seconds * 1_000_000))
    return late.select("source", "seq", "ts", "prior_ts", lateness.cast("long").alias("lateness_seconds"))


def as_price(cents: F.Column) -> F.Column:
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast(schemas.PRICE)
