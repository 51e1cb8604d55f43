"""Third stage: unit prices, line totals and order totals.

Totals are aggregated per order before they meet the order table, so the
join sees one row per order, never one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import money


def migrate_order_lines(lines: DataFrame) -> DataFrame:
    """Add an empty unit_price column to freshly loaded lines."""
    if "unit_price" in lines.columns:
        return lines
    return lines.withColumn("unit_price", F.lit(None).cast(schemas.PRICE))


def migrate_orders(orders: DataFrame) -> DataFrame:
    """Add an empty order_total column to freshly loaded orders."""
    if "order_total" in orders.columns:
        return orders
    return orders.withColumn("order_total", F.lit(None).cast(schemas.ORDER_TOTAL))


def fill_unit_prices(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Fill only missing unit prices from the product's current price; keep every line."""
    lines = migrate_order_lines(lines)
    prices = product.select(F.col("product_id").alias("_pid"), F.col("current_price").alias("_price"))
    return (lines.join(prices, F.col("product_id") == F.col("_pid"), "left")
            .select("order_id", "product_id", "quantity",
                    F.coalesce(F.col("unit_price"), F.col("_price")).alias("unit_price")))


def line_totals(lines: DataFrame) -> DataFrame:
    """line_total = unit_price × quantity as decimal(7,2); a value that does not fit fails."""
    return lines.select("order_id", "product_id", "quantity", "unit_price",
                        money.line_total(F.col("unit_price"), F.col("quantity")).alias("line_total"))


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order with lines: the exact sum of its non-null line totals."""
    return lines.groupBy("order_id").agg(money.order_total_sum(F.col("line_total")).alias("order_total"))


def fill_order_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Overwrite totals of orders that have lines, even with null; orders without lines keep theirs."""
    orders = migrate_orders(orders)
    t = totals.select(F.col("order_id").alias("_oid"), F.col("order_total").alias("_total"),
                      F.lit(True).alias("_has_lines"))
    return (orders.join(t, F.col("order_id") == F.col("_oid"), "left")
            .select("order_id", "customer_id", "date_placed", "date_shipped",
                    F.when(F.col("_has_lines"), F.col("_total"))
                    .otherwise(F.col("order_total")).cast(schemas.ORDER_TOTAL).alias("order_total")))


def order_line_details(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Priced lines with their product name, for lines whose product exists."""
    names = product.select(F.col("product_id").alias("_pid"), F.col("name").alias("productname"))
    return (lines.join(names, F.col("product_id") == F.col("_pid"), "inner")
            .select(F.col("order_id").alias("orderID"), F.col("product_id").alias("productID"),
                    F.col("line_total").alias("lineTotal"), "quantity",
                    F.col("unit_price").alias("unitPrice"), "productname"))
