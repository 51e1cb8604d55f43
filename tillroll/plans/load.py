"""First-stage queries and the whole load job.

``load_store_feeds`` reads the four raw feeds of an input folder and writes
product, customer, city, order and order_line tables plus one reject table.
Each written table is read back before the next step uses it, so later steps
start from stored files rather than re-running the cleaning plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import ingest, quality
from tillroll.plans.tables import Loaded, with_loaded
from tillroll.sources import workspace
from tillroll.sources.feeds import read_feed
from tillroll.sources.versions import TableVersions

LOADED_TABLES = ["product", "customer", "city", "order", "order_line"]


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return Loaded(spark, folder).product


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return Loaded(spark, folder).customer


def extract_cities(spark: SparkSession, folder: str) -> DataFrame:
    return Loaded(spark, folder).city


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    return Loaded(spark, folder).order


def rollup_order_units(spark: SparkSession, folder: str) -> DataFrame:
    return Loaded(spark, folder).order_line


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.union_all([
        quality.check_primary_key(read_feed(spark, folder, "product_feed"), "product_feed", "product_id"),
        quality.check_primary_key(read_feed(spark, folder, "customer_feed"), "customer_feed", "customer_id"),
        quality.check_primary_key(read_feed(spark, folder, "order_feed"), "order_feed", "order_id"),
    ])


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_feed(spark, folder, "order_feed")
    units = read_feed(spark, folder, "order_units")
    return quality.union_all([
        quality.check_foreign_key(orders, "customer_id", read_feed(spark, folder, "customer_feed"),
                                  "customer_id", "order_feed.customer_id"),
        quality.check_foreign_key(units, "order_id", orders, "order_id", "order_units.order_id"),
        quality.check_foreign_key(units, "product_id", read_feed(spark, folder, "product_feed"),
                                  "product_id", "order_units.product_id"),
    ])


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_domains(read_feed(spark, folder, "product_feed"), read_feed(spark, folder, "customer_feed"))


def zip_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.zip_city_conflicts(read_feed(spark, folder, "customer_feed"))


def table_location(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def read_loaded(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A stored table: its latest version if the folder keeps versions of it, else the plain table."""
    versions = TableVersions(spark, out)
    return versions.read(name) if name in versions.tables else spark.read.parquet(table_location(out, name))


def write_table(df: DataFrame, out: str, name: str) -> DataFrame:
    """Replace a plain stored table and return a DataFrame reading it back."""
    df.write.mode("overwrite").parquet(table_location(out, name), compression=workspace.COMPRESSION)
    return df.sparkSession.read.parquet(table_location(out, name))


def another_folder(tables_dir: str, output_dir: str) -> None:
    """A job that writes tables under the names it reads needs a folder of its own for them."""
    if tables_dir.rstrip("/") == output_dir.rstrip("/"):
        raise ValueError("the output folder must differ from the folder of the tables read")


def run_load(spark: SparkSession, input_dir: str, output_dir: str, csv: bool = False) -> DataFrame:
    """Load the four raw feeds, Parquet or headed CSV, into five clean tables and a reject table.

    Returns one row per written table with its row count and reject count.
    Rerunning with the same locations replaces every table.
    """
    raw = Loaded(spark, input_dir, csv)
    product_df, product_rej = ingest.load_products(raw.raw("product_feed"))
    product = write_table(product_df, output_dir, "product")
    customer_feed = workspace.materialise(ingest.rank_customers(raw.raw("customer_feed")))
    customer_df, customer_rej = ingest.load_customers(customer_feed)
    customer = write_table(customer_df, output_dir, "customer")
    city = write_table(ingest.extract_cities(customer_feed), output_dir, "city")
    order_df, order_rej = ingest.load_orders(raw.raw("order_feed"), customer)
    order = write_table(order_df, output_dir, "order")
    line_df, line_rej = ingest.rollup_order_units(raw.raw("order_units"), order, product, stored=True)
    order_line = write_table(line_df, output_dir, "order_line")
    rejects = write_table(quality.union_all([product_rej, customer_rej, order_rej, line_rej]),
                          output_dir, "rejects")
    reject_counts = rejects.groupBy("table_name").agg(F.count(F.lit(1)).alias("rejects"))
    written = {"product": product, "customer": customer, "city": city, "order": order, "order_line": order_line}
    counts = quality.union_all([df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows") for name, df in written.items()])
    return (counts.join(reject_counts, "table_name", "left")
            .select("table_name", F.col("rows").cast("long"),
                    F.coalesce(F.col("rejects"), F.lit(0)).cast("long").alias("rejects")))


def run_csv_load(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load the four feeds from CSV files; also returns how many records each table's file had, null for city."""
    raw, loaded = Loaded(spark, input_dir, csv=True), run_load(spark, input_dir, output_dir, csv=True)
    feeds = {"product": "product_feed", "customer": "customer_feed", "order": "order_feed", "order_line": "order_units"}
    records = quality.union_all([raw.raw(feed).agg(F.count("*").alias("records")).select(F.lit(table).alias("table_name"), "records")
                                 for table, feed in feeds.items()])
    return loaded.join(records, "table_name", "left").select("table_name", "records", "rows", "rejects")


def load_store_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole load into a fresh folder below the shared work directory."""
    return run_load(spark, folder, workspace.new_folder(spark, "load"))


# DuckDB SQL stating what each first-stage query returns, over the raw feeds.
LOAD_PRODUCTS_SQL = with_loaded("SELECT * FROM product_t")
LOAD_CUSTOMERS_SQL = with_loaded("SELECT * FROM customer_t")
EXTRACT_CITIES_SQL = with_loaded("SELECT * FROM city_t")
LOAD_ORDERS_SQL = with_loaded("SELECT * FROM order_t")
ROLLUP_ORDER_UNITS_SQL = with_loaded("SELECT * FROM line_t")
CHECK_PRIMARY_KEYS_SQL = """
SELECT 'product_feed' AS table_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS rows,
       count(DISTINCT (product_id, name, price_text, qty_on_hand)) AS distinct_rows
FROM product_feed GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'customer_feed', CAST(customer_id AS VARCHAR), count(*),
       count(DISTINCT (customer_id, first_name, last_name, city, st, zip, address1, address2, email, dob))
FROM customer_feed GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_feed', CAST(order_id AS VARCHAR), count(*),
       count(DISTINCT (order_id, customer_id, date_placed, date_shipped))
FROM order_feed GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
"""
CHECK_FOREIGN_KEYS_SQL = """
SELECT 'order_feed.customer_id' AS reference, customer_id AS missing_id, count(*) AS child_rows
FROM order_feed WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'order_units.order_id', order_id, count(*) FROM order_units WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM order_feed WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_units.product_id', product_id, count(*) FROM order_units WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL) GROUP BY product_id
"""
CHECK_DOMAINS_SQL = r"""
WITH p AS (SELECT *, regexp_replace(replace(replace(price_text, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS core
           FROM product_feed),
c AS (SELECT *, regexp_replace(zip, '^\s+|\s+$', '', 'g') AS zcore FROM customer_feed),
counts AS (
  SELECT 'product_feed' AS table_name, 'name' AS column_name, 'too_long' AS rule,
         count(*) FILTER (WHERE length(name) > 128) AS violations FROM p
  UNION ALL SELECT 'product_feed', 'price_text', 'bad_price',
         count(*) FILTER (WHERE price_text IS NOT NULL AND core <> ''
                          AND NOT regexp_matches(core, '^[+-]?([0-9]{1,4}(\.[0-9]{0,2})?|\.[0-9]{1,2})$')) FROM p
  UNION ALL SELECT 'customer_feed', 'first_name', 'too_long', count(*) FILTER (WHERE length(first_name) > 64) FROM c
  UNION ALL SELECT 'customer_feed', 'last_name', 'too_long', count(*) FILTER (WHERE length(last_name) > 32) FROM c
  UNION ALL SELECT 'customer_feed', 'email', 'too_long', count(*) FILTER (WHERE length(email) > 128) FROM c
  UNION ALL SELECT 'customer_feed', 'address1', 'too_long', count(*) FILTER (WHERE length(address1) > 128) FROM c
  UNION ALL SELECT 'customer_feed', 'address2', 'too_long', count(*) FILTER (WHERE length(address2) > 128) FROM c
  UNION ALL SELECT 'customer_feed', 'city', 'too_long', count(*) FILTER (WHERE length(city) > 32) FROM c
  UNION ALL SELECT 'customer_feed', 'st', 'too_long', count(*) FILTER (WHERE length(st) > 4) FROM c
  UNION ALL SELECT 'customer_feed', 'zip', 'bad_zip',
         count(*) FILTER (WHERE zip IS NOT NULL AND NOT regexp_matches(zcore, '^[0-9]{1,5}$')) FROM c
  UNION ALL SELECT 'customer_feed', 'dob', 'bad_date',
         count(*) FILTER (WHERE dob IS NOT NULL AND dob <> '' AND dob <> '00/00/0000'
                          AND (NOT regexp_matches(dob, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                               OR try_strptime(dob, '%m/%d/%Y') IS NULL)) FROM c)
SELECT * FROM counts WHERE violations > 0
"""
ZIP_CITY_CONFLICTS_SQL = r"""
WITH z AS (SELECT CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[0-9]{1,5}$')
                       THEN lpad(regexp_replace(zip, '^\s+|\s+$', '', 'g'), 5, '0') END AS zip, city, st
           FROM customer_feed)
SELECT zip, count(DISTINCT (city, st)) AS variants, count(*) AS rows FROM z WHERE zip IS NOT NULL
GROUP BY zip HAVING count(DISTINCT (city, st)) > 1
"""
