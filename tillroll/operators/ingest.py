"""First stage: clean and validate the raw feeds into keyed tables.

Every loader returns ``(table, rejects)``.  Rejects share one shape
(table_name, key, reason) so a job can write them to a single quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import cleaning
from tillroll.functions.spread import tasks_for
from tillroll.sources.workspace import materialise


def _rejects(df: DataFrame, table: str, key: F.Column, reason: F.Column | str) -> DataFrame:
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(F.lit(table).alias("table_name"), key.cast("string").alias("key"),
                     reason_col.alias("reason"))


def _first_version(feed: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Number the rows of each key, least row first (nulls first, strings by code point)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return feed.withColumn("_version", F.row_number().over(w))


def load_products(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One product per id with its price parsed; duplicates and bad prices are rejects."""
    ranked = _first_version(feed, "product_id", ["price_text", "name", "qty_on_hand"])
    kept = ranked.where(F.col("_version") == 1)
    product = kept.select(
        "product_id", "name",
        cleaning.clean_currency(F.col("price_text")).alias("current_price"),
        "qty_on_hand",
    )
    dup = _rejects(ranked.where(F.col("_version") > 1), "product", F.col("product_id"), "duplicate")
    bad = _rejects(kept.where(cleaning.bad_price(F.col("price_text"))), "product",
                   F.col("product_id"), "bad_price")
    return product, dup.unionByName(bad)


CUSTOMER_ORDER = ["first_name", "last_name", "city", "st", "zip", "address1", "address2", "email", "dob"]


def rank_customers(feed: DataFrame) -> DataFrame:
    """The customer feed with ``_version``, which numbers the rows of each customer id from 1.

    Where customers, cities and rejects are all needed, store this once and pass it in place of the feed.
    """
    return _first_version(feed, "customer_id", CUSTOMER_ORDER)


def kept_customer_rows(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The kept raw row per customer id (least in feed column order) and the duplicates."""
    ranked = feed if "_version" in feed.columns else rank_customers(feed)
    return ranked.where(F.col("_version") == 1).drop("_version"), ranked.where(F.col("_version") > 1)


def load_customers(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One customer per id: blank second lines and bad dates become null, zips padded."""
    kept, dups = kept_customer_rows(feed)
    customer = kept.select(
        "customer_id", "first_name", "last_name", "email", "address1",
        cleaning.blank_to_null(F.col("address2")).alias("address2"),
        cleaning.clean_us_date(F.col("dob")).alias("birth_date"),
        cleaning.pad_zip(F.col("zip")).alias("zip"),
    )
    dup = _rejects(dups, "customer", F.col("customer_id"), "duplicate")
    bad = _rejects(kept.where(cleaning.bad_zip(F.col("zip"))), "customer", F.col("customer_id"), "bad_zip")
    return customer, dup.unionByName(bad)


def extract_cities(feed: DataFrame) -> DataFrame:
    """One city row per cleaned zip; the lowest customer id decides conflicting spellings."""
    kept, _ = kept_customer_rows(feed)
    located = kept.select("customer_id", cleaning.pad_zip(F.col("zip")).alias("zip"), "city", "st")
    return (located.where(F.col("zip").isNotNull())
            .groupBy("zip")
            .agg(F.min_by(F.struct("city", "st"), "customer_id").alias("_place"))
            .select("zip", F.col("_place.city").alias("city"), F.col("_place.st").alias("state")))


def load_orders(feed: DataFrame, customer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One order per id; orders of an unknown (non-null) customer are rejects.

    ``customer`` only needs a customer_id column: the loaded customers or their ids.
    """
    orders = feed.repartition(tasks_for(feed), "order_id").dropDuplicates(["order_id"])
    known = customer.select(F.col("customer_id").alias("_cid"))
    unknown = (orders.where(F.col("customer_id").isNotNull())
               .join(known, F.col("customer_id") == F.col("_cid"), "left_anti"))
    kept = orders.join(unknown.select(F.col("order_id").alias("_bad")),
                       F.col("order_id") == F.col("_bad"), "left_anti")
    rejects = _rejects(unknown, "order", F.col("order_id"), "unknown_customer")
    return kept.select("order_id", "customer_id", "date_placed", "date_shipped"), rejects


def rollup_order_units(units: DataFrame, order: DataFrame, product: DataFrame,
                       stored: bool = False) -> tuple[DataFrame, DataFrame]:
    """Count repeated unit rows into order-line quantities, for known orders and products.

    ``order`` and ``product`` only need their id columns.

    Units are dealt by order into tasks that multiply with the feed and counted
    per (order, product) there, so only one row per line meets the key checks,
    in the same tasks.
    Rejected unit rows keep their multiplicity: quantity plus rejects equals
    the number of unit rows.  With ``stored`` the checked counts are stored, so
    that lines and rejects can both be read without counting the units twice.
    """
    tasks = tasks_for(units)
    counted = units.repartition(tasks, "order_id").groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    orders = (order.select(F.col("order_id").alias("_oid")).repartition(tasks, "_oid").distinct()
              .withColumn("_order_known", F.lit(True)))
    products = product.select(F.col("product_id").alias("_pid")).distinct().withColumn("_product_known", F.lit(True))
    checked = (counted
               .join(orders, F.col("order_id") == F.col("_oid"), "left")
               .join(products, F.col("product_id") == F.col("_pid"), "left"))
    reason = (F.when(F.col("order_id").isNull() | F.col("product_id").isNull(), "null_key")
              .when(F.col("_order_known").isNull(), "unknown_order")
              .when(F.col("_product_known").isNull(), "unknown_product"))
    checked = checked.select("order_id", "product_id", "n", reason.alias("_reason"))
    if stored:
        checked = materialise(checked)
    lines = (checked.where(F.col("_reason").isNull())
             .select("order_id", "product_id", F.col("n").cast("int").alias("quantity")))
    bad = checked.where(F.col("_reason").isNotNull())
    rejects = (bad.select("order_id", "product_id", "_reason",
                          F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_unit"))
               .select(F.lit("order_line").alias("table_name"),
                       F.concat_ws("/", F.coalesce(F.col("order_id").cast("string"), F.lit("null")),
                                   F.coalesce(F.col("product_id").cast("string"), F.lit("null"))).alias("key"),
                       F.col("_reason").alias("reason")))
    return lines, rejects
