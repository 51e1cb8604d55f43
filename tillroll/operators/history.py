"""Sales at the product names and prices of their day, and what a price change did to them.

A product's changes and sales are reduced to one row per day before any
window, so even the best-selling product has no more rows there than the
calendar has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.changes import once_per_seq, price_change_log


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def product_versions(days: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Name and price of each (``product_id``, ``day``) after the changes up to the end of that day.

    The version is the image with the greatest seq among those changes, even if
    its event time is not the latest.  Days without an earlier change are left out.
    """
    changed = once_per_seq(product_changes).groupBy(F.col("after.product_id").alias("product_id"), utc_day(F.col("ts")).alias("day")).agg(
        F.max(F.struct("seq", F.col("after.name").alias("name"), F.col("after.current_price").alias("price"))).alias("version"))
    asked = days.select("product_id", "day").distinct().withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return asked.join(changed, ["product_id", "day"], "full").withColumn("version", F.max("version").over(so_far)).where(
        "asked and version is not null").select("product_id", "day", "version")


def sales_history(lines: DataFrame, orders: DataFrame, product: DataFrame, addresses: DataFrame,
                  product_changes: DataFrame) -> DataFrame:
    """Every order line with its order's date, customer and state, at the product name and price of that date.

    Lines of undated orders, and of days before a product's first change, show
    the loaded product.  A version without a name or price shows null.
    """
    states = addresses.select(F.col("customer_number").alias("customer_id"), "state")
    placed = orders.select("order_id", "date_placed", "customer_id").join(states, "customer_id", "left")
    sold = lines.select("order_id", "product_id", "quantity").join(placed, "order_id")
    versions = product_versions(sold.where("date_placed is not null").select("product_id", F.col("date_placed").alias("day")),
                                product_changes).withColumnRenamed("day", "date_placed")
    loaded = product.select("product_id", F.struct("name", F.col("current_price").alias("price")).alias("loaded"))
    at_day = lambda field: F.when(F.col("version").isNotNull(), F.col(f"version.{field}")).otherwise(F.col(f"loaded.{field}"))
    return sold.join(versions, ["product_id", "date_placed"], "left").join(loaded, "product_id", "left").select(
        "order_id", "product_id", "date_placed", "customer_id", "state", at_day("name").alias("product_name"), "quantity",
        at_day("price").alias("unit_price"), (at_day("price") * F.col("quantity")).cast(schemas.MONEY_SUM).alias("revenue"))


def daily_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units of each product (``product_id``, ``day``, ``units``) by order date; undated orders are left out."""
    dated = orders.where("date_placed is not null").select("order_id", F.col("date_placed").alias("day"))
    return lines.join(dated, "order_id").groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))


def price_change_effect(product_changes: DataFrame, lines: DataFrame, orders: DataFrame, days: int = 28) -> DataFrame:
    """Per logged price change, the product's units in the ``days`` before and after its day, which itself counts in neither."""
    log = price_change_log(product_changes).withColumn("change_day", utc_day(F.col("change_ts")))
    moments = log.select("product_id", F.col("change_day").alias("day")).distinct().withColumn("asked", F.lit(True))
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("day"))
    around = daily_units(lines, orders).join(moments, ["product_id", "day"], "full").select(
        "product_id", F.col("day").alias("change_day"), "asked",
        F.coalesce(F.sum("units").over(by_day.rangeBetween(-days, -1)), F.lit(0)).alias("units_before"),
        F.coalesce(F.sum("units").over(by_day.rangeBetween(1, days)), F.lit(0)).alias("units_after")).where("asked")
    return log.join(around, ["product_id", "change_day"]).select(
        "log_id", "product_id", "change_day", "old_price", "new_price", "units_before", "units_after")
