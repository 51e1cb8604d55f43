"""Sales analytics queries over the priced tables of an input folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import forecast, history, recommend, reports, sales
from tillroll.plans.load import read_loaded, run_load, write_table
from tillroll.plans.tables import Loaded, with_loaded
from tillroll.sources import workspace


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_revenue(Loaded(spark, folder).priced_lines)


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = Loaded(spark, folder)
    return sales.top_products_by_revenue(sales.product_revenue(t.priced_lines), t.product, k)


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return sales.customer_spend(t.customer, t.priced_orders)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return sales.monthly_sales(t.priced_orders, t.order_line)


def sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return sales.sales_by_state(t.priced_orders, reports.customer_addresses(t.customer, t.city))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_retention(Loaded(spark, folder).order)


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return sales.orders_without_lines(t.order, t.order_line)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return sales.unsold_products(t.product, t.order_line)


def product_buyer_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return sales.product_buyer_counts(t.order_line, t.order)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return sales.approx_distinct_buyers(t.order_line, t.order)


def order_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_total_quantiles(Loaded(spark, folder).priced_orders)


def frequently_bought_together(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    return sales.frequently_bought_together(Loaded(spark, folder).order_line, min_orders)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return sales.basket_size_distribution(t.order, t.order_line)


def recommend_products(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    t = Loaded(spark, folder)
    return recommend.recommend_products(t.order_line, t.order, k)


def price_change_effect(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    t = Loaded(spark, folder)
    return history.price_change_effect(t.raw("product_changes"), t.order_line, t.order, days)


def forecast_demand(spark: SparkSession, folder: str, month: date | None = None) -> DataFrame:
    t = Loaded(spark, folder)
    return forecast.forecast_demand(t.product, t.order_line, t.order, month)


def run_sales_history(spark: SparkSession, tables_dir: str, input_dir: str, output_dir: str) -> DataFrame:
    """Write ``sales_history`` from the loaded tables and the product changes of ``input_dir``; a rerun replaces it."""
    product, customer, city, orders, lines = (read_loaded(spark, tables_dir, name)
                                              for name in ("product", "customer", "city", "order", "order_line"))
    return write_table(history.sales_history(lines, orders, product, reports.customer_addresses(customer, city),
                                             Loaded(spark, input_dir).raw("product_changes")), output_dir, "sales_history")


def build_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    out = workspace.new_folder(spark, "history")
    run_load(spark, folder, f"{out}/loaded")
    return run_sales_history(spark, f"{out}/loaded", folder, out)


# DuckDB SQL stating what each sales query returns, over the raw feeds.
PRODUCT_REVENUE_SQL = with_loaded("""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS orders,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue
FROM priced_t GROUP BY product_id""")
TOP_PRODUCTS_BY_REVENUE_SQL = with_loaded("""
, rev AS (SELECT product_id, CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue FROM priced_t GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, r.product_id, p.name,
       r.revenue
FROM rev r LEFT JOIN product_t p USING (product_id) WHERE revenue IS NOT NULL
ORDER BY revenue DESC, product_id LIMIT 10""")
CUSTOMER_SPEND_SQL = with_loaded("""
SELECT c.customer_id, count(o.order_id) AS orders, CAST(sum(o.order_total) AS DECIMAL(18,2)) AS spent,
       min(o.date_placed) AS first_order, max(o.date_placed) AS last_order
FROM customer_t c LEFT JOIN porder_t o ON o.customer_id = c.customer_id GROUP BY c.customer_id""")
MONTHLY_SALES_SQL = with_loaded("""
, u AS (SELECT order_id, sum(quantity) AS units FROM line_t GROUP BY order_id)
SELECT CAST(date_trunc('month', o.date_placed) AS DATE) AS month, count(*) AS orders,
       CAST(coalesce(sum(u.units), 0) AS BIGINT) AS units, CAST(sum(o.order_total) AS DECIMAL(18,2)) AS revenue
FROM porder_t o LEFT JOIN u USING (order_id) WHERE o.date_placed IS NOT NULL GROUP BY 1""")
SALES_BY_STATE_SQL = with_loaded("""
, st AS (SELECT c.customer_id, t.state FROM customer_t c LEFT JOIN city_t t ON t.zip = c.zip)
SELECT st.state, count(DISTINCT o.customer_id) AS customers, count(*) AS orders,
       CAST(sum(o.order_total) AS DECIMAL(18,2)) AS revenue
FROM porder_t o LEFT JOIN st ON st.customer_id = o.customer_id GROUP BY st.state""")
ORDERS_WITHOUT_LINES_SQL = with_loaded("""
SELECT order_id, customer_id, date_placed FROM order_t WHERE order_id NOT IN (SELECT order_id FROM line_t)""")
UNSOLD_PRODUCTS_SQL = with_loaded("""
SELECT * FROM product_t WHERE product_id NOT IN (SELECT product_id FROM line_t)""")
PRODUCT_BUYER_COUNTS_SQL = with_loaded("""
SELECT l.product_id, count(DISTINCT o.customer_id) AS buyers, count(*) AS orders
FROM line_t l JOIN order_t o USING (order_id) GROUP BY l.product_id""")
FREQUENTLY_BOUGHT_TOGETHER_SQL = with_loaded("""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM line_t a JOIN line_t b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5""")
BASKET_SIZE_DISTRIBUTION_SQL = with_loaded("""
, b AS (SELECT o.order_id, CAST(count(l.product_id) AS INTEGER) AS lines, coalesce(sum(l.quantity), 0) AS units
        FROM order_t o LEFT JOIN line_t l USING (order_id) GROUP BY o.order_id)
SELECT lines, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units FROM b GROUP BY lines""")
CUSTOMER_RETENTION_SQL = with_loaded("""
, months AS (SELECT DISTINCT customer_id, date_trunc('month', date_placed) AS month FROM order_t
             WHERE customer_id IS NOT NULL AND date_placed IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       (SELECT count(*) FROM cohorts c WHERE c.cohort = k.cohort) AS cohort_size, count(*) AS customers
FROM months JOIN cohorts k USING (customer_id) GROUP BY cohort, month""")
SALES_HISTORY_SQL = with_loaded("""
, sold AS (SELECT l.order_id, l.product_id, o.date_placed, o.customer_id, l.quantity FROM line_t l JOIN order_t o USING (order_id)),
versions AS (SELECT s.order_id, s.product_id, arg_max(c.after, c.seq) AS version
             FROM sold s JOIN product_changes c ON c.after.product_id = s.product_id
              AND CAST(c.ts AT TIME ZONE 'UTC' AS TIMESTAMP) < s.date_placed + INTERVAL 1 DAY GROUP BY ALL),
priced AS (SELECT s.*, t.state, CASE WHEN v.order_id IS NULL THEN p.name ELSE v.version.name END AS product_name,
                  CASE WHEN v.order_id IS NULL THEN p.current_price ELSE v.version.current_price END AS unit_price
           FROM sold s JOIN product_t p USING (product_id) LEFT JOIN versions v USING (order_id, product_id)
           LEFT JOIN customer_t c ON c.customer_id = s.customer_id LEFT JOIN city_t t ON t.zip = c.zip)
SELECT order_id, product_id, date_placed, customer_id, state, product_name, quantity, unit_price,
       CAST(unit_price * quantity AS DECIMAL(18,2)) AS revenue FROM priced""")
PRICE_CHANGE_EFFECT_SQL = with_loaded("""
, changes AS (SELECT DISTINCT seq AS log_id, after.product_id AS product_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS change_day,
                     before.current_price AS old_price, after.current_price AS new_price FROM product_changes
              WHERE op = 'update' AND before.current_price <> after.current_price),
sold AS (SELECT l.product_id, o.date_placed AS day, sum(l.quantity) AS units FROM line_t l JOIN order_t o USING (order_id) GROUP BY ALL)
SELECT log_id, c.product_id, change_day, old_price, new_price,
       CAST(coalesce(sum(units) FILTER (day < change_day), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(units) FILTER (day > change_day), 0) AS BIGINT) AS units_after
FROM changes c LEFT JOIN sold s ON s.product_id = c.product_id AND abs(day - change_day) <= 28 GROUP BY ALL""")
