"""Second stage: customer lists, addresses, buyers per product and purchases per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lists import id_bounds, large_groups, ordered_list
from tillroll.functions.text import fold_key
from tillroll.sources.workspace import materialise


def customer_names(customer: DataFrame) -> DataFrame:
    """Every customer's last and first name, ordered ignoring case and trailing spaces."""
    return (customer.select(F.col("last_name").alias("LN"), F.col("first_name").alias("FN"))
            .orderBy(fold_key(F.col("LN")).asc_nulls_first(), fold_key(F.col("FN")).asc_nulls_first()))


def customer_addresses(customer: DataFrame, city: DataFrame) -> DataFrame:
    """Every customer with street lines and the city, state and zip of their zip's city row."""
    c = city.select(F.col("zip").alias("zip_code"), "city", "state")
    return (customer.join(c, F.col("zip") == F.col("zip_code"), "left")
            .select(F.col("customer_id").alias("customer_number"), "first_name", "last_name",
                    F.col("address1").alias("street1"), F.col("address2").alias("street2"),
                    "city", "state", "zip_code", "email"))


def buyer_pairs(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (product_id, customer_id) pairs of products and the customers who ordered them.

    Lines are joined to their order's customer before they are deduplicated: a
    table of lines hardly repeats an (order, product), so to look for that first
    would only shuffle it once more.
    """
    o = orders.where(F.col("customer_id").isNotNull()).select(F.col("order_id").alias("_oid"), "customer_id")
    return (lines.select("order_id", "product_id")
            .join(o, F.col("order_id") == F.col("_oid"), "inner")
            .select("product_id", "customer_id").distinct())


def product_buyers(product: DataFrame, lines: DataFrame, orders: DataFrame, customer: DataFrame,
                   customer_ids: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Every product with its distinct buyers as 'id first last', by id, comma-joined.

    ``customer_ids`` is a table from which the span of ``customer_id`` can be read faster than from ``customer``,
    and ``pairs`` the stored :func:`buyer_pairs` of these lines and orders, if there are any.
    """
    pairs = materialise(buyer_pairs(lines, orders)) if pairs is None else pairs
    names = customer.select(F.col("customer_id").alias("_cid"),
                            F.concat(F.col("customer_id").cast("string"), F.lit(" "), F.col("first_name"),
                                     F.lit(" "), F.col("last_name")).alias("label")).groupBy("_cid").agg(F.min("label").alias("label"))
    labelled = (pairs
                .join(names, F.col("customer_id") == F.col("_cid"), "inner")
                .select("product_id", "customer_id", "label"))
    lists = ordered_list(labelled, "product_id", "customer_id", "label", ",", "customers",
                         id_bounds(customer_ids or customer, "customer_id"), large_groups(pairs, "product_id"), once=True)
    return (product.select(F.col("product_id").alias("productID"), F.col("name").alias("productName"))
            .join(lists, F.col("productID") == F.col("product_id"), "left")
            .select("productID", "productName", "customers"))


def customer_purchases(customer: DataFrame, orders: DataFrame, lines: DataFrame, product: DataFrame,
                       product_ids: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Every customer with their distinct products as 'id name', by id, pipe-joined.

    ``product_ids`` is a table from which the span of ``product_id`` can be read faster than from ``product``,
    and ``pairs`` the stored :func:`buyer_pairs` of these lines and orders, if there are any.
    """
    pairs = materialise(buyer_pairs(lines, orders)) if pairs is None else pairs
    names = product.select(F.col("product_id").alias("_pid"),
                           F.concat(F.col("product_id").cast("string"), F.lit(" "), F.col("name")).alias("label")).groupBy("_pid").agg(F.min("label").alias("label"))
    labelled = (pairs
                .join(names, F.col("product_id") == F.col("_pid"), "inner")
                .select("customer_id", "product_id", "label"))
    lists = ordered_list(labelled, "customer_id", "product_id", "label", "|", "products",
                         id_bounds(product_ids or product, "product_id"), large_groups(pairs, "customer_id"), once=True)
    return (customer.select(F.col("customer_id").alias("ID"), F.col("first_name").alias("firstName"),
                            F.col("last_name").alias("lastName"))
            .join(lists, F.col("ID") == F.col("customer_id"), "left")
            .select("ID", "firstName", "lastName", "products"))


def customer_count(customer: DataFrame) -> DataFrame:
    return customer.agg(F.count(F.lit(1)).alias("customers"))


def find_by_folded(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals value ignoring case and trailing spaces; null never matches."""
    target = fold_key(F.lit(value).cast("string"))
    return df.where(F.col(column).isNotNull() & (fold_key(F.col(column)) == target))


def find_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """The same search on a copy stored in order of its folded key, where the scan skips row groups; drops the key."""
    return df.where(F.col(key) == fold_key(F.lit(value).cast("string"))).drop(key)


def find_customers_by_email(customer: DataFrame, email) -> DataFrame:
    return find_by_folded(customer, "email", email)


def find_products_by_name(product: DataFrame, name) -> DataFrame:
    return find_by_folded(product, "name", name)


def filter_by_key(df: DataFrame, key: str, values) -> DataFrame:
    """Rows whose key is one of the given values."""
    return df.where(F.col(key).isin(list(values)))


def customers_without_orders(customer: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("_cid"))
    return (customer.join(buyers, F.col("customer_id") == F.col("_cid"), "left_anti")
            .select("customer_id", "first_name", "last_name"))
