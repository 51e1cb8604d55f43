"""Third-stage queries and the pricing job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import pricing, reports
from tillroll.plans.load import another_folder, read_loaded, run_load
from tillroll.plans.report import run_reports
from tillroll.plans.tables import Loaded, with_loaded
from tillroll.sources import workspace
from tillroll.sources.versions import ROWS_PER_BUCKET, TableVersions


def fill_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return pricing.fill_unit_prices(t.order_line, t.product)


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return Loaded(spark, folder).priced_lines


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.order_totals(Loaded(spark, folder).priced_lines)


def fill_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return Loaded(spark, folder).priced_orders


def order_line_details(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return pricing.order_line_details(t.priced_lines, t.product).orderBy("orderID", "productID")


PRICE_LOG = "log_id bigint, old_price decimal(6,2), new_price decimal(6,2), change_ts timestamp, product_id bigint"
OUTCOMES = "seq bigint, source string, status string, reason string"


def run_pricing(spark: SparkSession, tables_dir: str, output_dir: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Price the loaded lines and orders of ``tables_dir`` and refresh the stored purchase report.

    Writes a complete set of tables to ``output_dir`` as one version, in
    buckets of about ``rows_per_bucket`` rows, on which the apply job builds:
    order_line with unit_price and line_total, order with order_total,
    customer_purchases, and the others as they are.  The price log and the
    outcomes of changes start empty there.
    """
    another_folder(tables_dir, output_dir)
    out = TableVersions(spark, output_dir).next()
    loaded = lambda name: read_loaded(spark, tables_dir, name)
    write = lambda name, rows, key=None, sized_by=None: out.replace(name, rows, key, rows_per_bucket, sized_by)
    product, customer = (write(n, loaded(n), f"{n}_id") for n in ("product", "customer"))
    write("city", loaded("city"), "zip")
    write("product_buyers", loaded("product_buyers"), "productID")
    lines = write("order_line", pricing.line_totals(pricing.fill_unit_prices(loaded("order_line"), product)),
                  "order_id", loaded("order_line"))
    orders = write("order", pricing.fill_order_totals(loaded("order"), pricing.order_totals(lines)), "order_id", loaded("order"))
    write("customer_purchases", reports.customer_purchases(customer, orders, lines, product), "ID", loaded("customer_purchases"))
    write("price_log", spark.createDataFrame([], PRICE_LOG))
    write("change_outcomes", spark.createDataFrame([], OUTCOMES))
    out.publish()
    return orders


def prepare_priced(spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> str:
    """Load, report on and price raw feeds below a fresh work folder; return the folder of the priced tables."""
    out = workspace.new_folder(spark, "priced")
    run_load(spark, folder, f"{out}/loaded")
    run_reports(spark, f"{out}/loaded")
    run_pricing(spark, f"{out}/loaded", f"{out}/priced", rows_per_bucket)
    return f"{out}/priced"


def price_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feeds into a fresh work folder, then price lines and orders there."""
    return read_loaded(spark, prepare_priced(spark, folder), "order")


# DuckDB SQL stating what each pricing query returns, over the raw feeds.
FILL_UNIT_PRICES_SQL = with_loaded("SELECT order_id, product_id, quantity, unit_price FROM priced_t")
LINE_TOTALS_SQL = with_loaded("SELECT * FROM priced_t")
ORDER_TOTALS_SQL = with_loaded("SELECT * FROM totals_t")
FILL_ORDER_TOTALS_SQL = with_loaded("SELECT * FROM porder_t")
ORDER_LINE_DETAILS_SQL = with_loaded("""
SELECT l.order_id AS orderID, l.product_id AS productID, l.line_total AS lineTotal, l.quantity,
       l.unit_price AS unitPrice, p.name AS productname
FROM priced_t l JOIN product_t p USING (product_id) ORDER BY orderID, productID""")
