"""Second-stage reports over the loaded tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.plans.tables import Loaded, with_loaded
from tillroll.sources import workspace


def customer_names(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_names(Loaded(spark, folder).customer)


def customer_addresses(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return reports.customer_addresses(t.customer, t.city)


def product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return reports.product_buyers(t.product, t.order_line, t.order, t.customer, t.raw("customer_feed"))


def customer_purchases(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return reports.customer_purchases(t.customer, t.order, t.order_line, t.product, t.raw("product_feed"))


def customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_count(Loaded(spark, folder).customer)


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return reports.customers_without_orders(t.customer, t.order)


def _value_of(df: DataFrame, key: str, key_value, column: str):
    row = df.where(F.col(key) == key_value).select(column).limit(1).collect()
    return row[0][0] if row else None


def find_customers_by_email(spark: SparkSession, folder: str, email: str | None = None) -> DataFrame:
    """Customers whose email matches; by default the email of customer 1."""
    customer = Loaded(spark, folder).customer
    if email is None:
        email = _value_of(customer, "customer_id", 1, "email")
    return reports.find_customers_by_email(customer, email)


def find_products_by_name(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Products whose name matches; by default the name of product 2."""
    product = Loaded(spark, folder).product
    if name is None:
        name = _value_of(product, "product_id", 2, "name")
    return reports.find_products_by_name(product, name)


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the four second-stage reports from loaded tables; store the two list reports.

    Also stores customers ordered by folded email and products by folded name,
    so searches over the stored copies skip row groups by their statistics.
    Returns one row per report with its row count and whether it is stored.
    """
    from tillroll.functions.text import fold_key
    from tillroll.plans.load import read_loaded, write_table

    product = read_loaded(spark, tables_dir, "product")
    customer = read_loaded(spark, tables_dir, "customer")
    orders = read_loaded(spark, tables_dir, "order")
    lines = read_loaded(spark, tables_dir, "order_line")
    city = read_loaded(spark, tables_dir, "city")
    pairs = workspace.materialise(reports.buyer_pairs(lines, orders))
    buyers = write_table(reports.product_buyers(product, lines, orders, customer, pairs=pairs), tables_dir, "product_buyers")
    purchases = write_table(reports.customer_purchases(customer, orders, lines, product, pairs=pairs), tables_dir,
                            "customer_purchases")
    write_table(customer.withColumn("_email_key", fold_key(F.col("email")))
                .repartitionByRange("_email_key").sortWithinPartitions("_email_key"),
                tables_dir, "customer_by_email")
    write_table(product.withColumn("_name_key", fold_key(F.col("name")))
                .repartitionByRange("_name_key").sortWithinPartitions("_name_key"),
                tables_dir, "product_by_name")
    names = reports.customer_names(customer)
    addresses = reports.customer_addresses(customer, city)
    figures = [("customer_names", names, False), ("customer_addresses", addresses, False),
               ("product_buyers", buyers, True), ("customer_purchases", purchases, True)]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("report_name"), F.col("rows").cast("long"), F.lit(stored).alias("stored"))
        for name, df, stored in figures]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feeds into a fresh work folder and build the reports there."""
    from tillroll.plans.load import run_load

    out = workspace.new_folder(spark, "reports")
    run_load(spark, folder, out)
    return run_reports(spark, out)


def find_stored_customers(spark: SparkSession, tables_dir: str, email: str) -> DataFrame:
    """Customers with this email, from the copy that :func:`run_reports` stored in email order."""
    from tillroll.plans.load import read_loaded

    return reports.find_by_key(read_loaded(spark, tables_dir, "customer_by_email"), "_email_key", email)


def find_stored_products(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Products with this name, from the copy that :func:`run_reports` stored in name order."""
    from tillroll.plans.load import read_loaded

    return reports.find_by_key(read_loaded(spark, tables_dir, "product_by_name"), "_name_key", name)


def lookup_stored_purchases(spark: SparkSession, tables_dir: str, ids) -> DataFrame:
    """Rows of the stored customer-purchase report for the given customer ids, without building it again."""
    from tillroll.plans.load import read_loaded

    return reports.filter_by_key(read_loaded(spark, tables_dir, "customer_purchases"), "ID", sorted(set(ids)))


DEFAULT_LOOKUP_IDS = (0, 1, 2, 3)


def lookup_customer_purchases(spark: SparkSession, folder: str, ids=DEFAULT_LOOKUP_IDS) -> DataFrame:
    """Rows of the stored customer-purchase report for the given customer ids."""
    from tillroll.plans.load import run_load

    out = workspace.new_folder(spark, "lookup")
    run_load(spark, folder, out)
    run_reports(spark, out)
    return lookup_stored_purchases(spark, out, ids)


# DuckDB SQL stating what each report returns, over the raw feeds.
PRODUCT_BUYERS_SQL = with_loaded("""
SELECT p.product_id AS productID, p.name AS productName,
       (SELECT string_agg(label, ',' ORDER BY cid) FROM (
          SELECT DISTINCT c.customer_id AS cid,
                 CAST(c.customer_id AS VARCHAR) || ' ' || c.first_name || ' ' || c.last_name AS label
          FROM line_t l JOIN order_t o USING (order_id) JOIN customer_t c ON c.customer_id = o.customer_id
          WHERE l.product_id = p.product_id) WHERE label IS NOT NULL) AS customers
FROM product_t p""")
CUSTOMER_PURCHASES_SQL = with_loaded("""
SELECT c.customer_id AS ID, c.first_name AS firstName, c.last_name AS lastName,
       (SELECT string_agg(label, '|' ORDER BY pid) FROM (
          SELECT DISTINCT p.product_id AS pid, CAST(p.product_id AS VARCHAR) || ' ' || p.name AS label
          FROM order_t o JOIN line_t l USING (order_id) JOIN product_t p ON p.product_id = l.product_id
          WHERE o.customer_id = c.customer_id) WHERE label IS NOT NULL) AS products
FROM customer_t c""")
CUSTOMER_NAMES_SQL = with_loaded("""
SELECT last_name AS LN, first_name AS FN FROM customer_t
ORDER BY lower(rtrim(last_name)) NULLS FIRST, lower(rtrim(first_name)) NULLS FIRST""")
CUSTOMER_ADDRESSES_SQL = with_loaded("""
SELECT c.customer_id AS customer_number, c.first_name, c.last_name, c.address1 AS street1, c.address2 AS street2,
       t.city, t.state, t.zip AS zip_code, c.email
FROM customer_t c LEFT JOIN city_t t ON t.zip = c.zip""")
CUSTOMER_COUNT_SQL = with_loaded("SELECT count(*) AS customers FROM customer_t")
CUSTOMERS_WITHOUT_ORDERS_SQL = with_loaded("""
SELECT customer_id, first_name, last_name FROM customer_t
WHERE customer_id NOT IN (SELECT customer_id FROM order_t WHERE customer_id IS NOT NULL)""")
FIND_CUSTOMERS_BY_EMAIL_SQL = with_loaded("""
SELECT * FROM customer_t WHERE email IS NOT NULL
  AND lower(rtrim(email)) = (SELECT lower(rtrim(email)) FROM customer_t WHERE customer_id = 1)""")
FIND_PRODUCTS_BY_NAME_SQL = with_loaded("""
SELECT * FROM product_t WHERE name IS NOT NULL
  AND lower(rtrim(name)) = (SELECT lower(rtrim(name)) FROM product_t WHERE product_id = 2)""")
