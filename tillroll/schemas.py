"""Explicit schemas of the raw feeds, the change streams and the loaded tables.

Raw inputs are always read with these schemas, never inferred, so a feed
whose columns drift fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(6, 2)
LINE_TOTAL = DecimalType(7, 2)
ORDER_TOTAL = DecimalType(8, 2)
MONEY_SUM = DecimalType(18, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCT_FEED = _struct(
    ("product_id", LongType()),
    ("name", StringType()),
    ("price_text", StringType()),
    ("qty_on_hand", IntegerType()),
)

CUSTOMER_FEED = _struct(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("city", StringType()),
    ("st", StringType()),
    ("zip", StringType()),
    ("address1", StringType()),
    ("address2", StringType()),
    ("email", StringType()),
    ("dob", StringType()),
)

ORDER_FEED = _struct(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("date_placed", DateType()),
    ("date_shipped", DateType()),
)

ORDER_UNITS = _struct(
    ("order_id", LongType()),
    ("product_id", LongType()),
)

PRODUCT_IMAGE = _struct(
    ("product_id", LongType()),
    ("name", StringType()),
    ("current_price", PRICE),
    ("qty_on_hand", IntegerType()),
)

LINE_IMAGE = _struct(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", PRICE),
)

PRODUCT_CHANGES = _struct(
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("op", StringType()),
    ("before", PRODUCT_IMAGE),
    ("after", PRODUCT_IMAGE),
)

LINE_CHANGES = _struct(
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("op", StringType()),
    ("before", LINE_IMAGE),
    ("after", LINE_IMAGE),
)

STOCK_REQUESTS = _struct(
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("product_id", LongType()),
    ("kind", StringType()),
    ("quantity", IntegerType()),
)

RAW = {
    "product_feed": PRODUCT_FEED,
    "customer_feed": CUSTOMER_FEED,
    "order_feed": ORDER_FEED,
    "order_units": ORDER_UNITS,
    "product_changes": PRODUCT_CHANGES,
    "line_changes": LINE_CHANGES,
    "stock_requests": STOCK_REQUESTS,
}

# Loaded tables.
PRODUCT = PRODUCT_IMAGE
CUSTOMER = _struct(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("address1", StringType()),
    ("address2", StringType()),
    ("birth_date", DateType()),
    ("zip", StringType()),
)
CITY = _struct(("zip", StringType()), ("city", StringType()), ("state", StringType()))
ORDER = _struct(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("date_placed", DateType()),
    ("date_shipped", DateType()),
)
ORDER_LINE = _struct(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
)
REJECTS = _struct(
    ("table_name", StringType()),
    ("key", StringType()),
    ("reason", StringType()),
)
OUTCOMES = _struct(
    ("seq", LongType()),
    ("source", StringType()),
    ("status", StringType()),
    ("reason", StringType()),
)
