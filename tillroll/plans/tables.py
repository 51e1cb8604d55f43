"""Loaded tables derived lazily from the raw feeds of one input folder.

Every attribute is a DataFrame plan, built on first use and shared by the
queries of one session, so a report that needs products, orders and lines
reads each feed once per action and lets Catalyst prune unused columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import ingest, pricing
from tillroll.sources.feeds import read_csv_feed, read_feed


class Loaded:
    """The first-stage tables of one input folder, as lazy DataFrames.

    With ``csv`` the folder holds headed CSV files (``product_feed.csv`` and so on) in place of Parquet tables.
    """

    def __init__(self, spark: SparkSession, folder: str, csv: bool = False):
        self.spark = spark
        self.folder = folder
        self.csv = csv

    def raw(self, name: str) -> DataFrame:
        if self.csv:
            return read_csv_feed(self.spark, f"{self.folder.rstrip('/')}/{name}.csv", name)
        return read_feed(self.spark, self.folder, name)

    @cached_property
    def _products(self):
        return ingest.load_products(self.raw("product_feed"))

    @cached_property
    def _customers(self):
        return ingest.load_customers(self.raw("customer_feed"))

    @cached_property
    def customer_ids(self) -> DataFrame:
        """Ids of the loaded customers: every distinct id of the feed keeps exactly one row."""
        return self.raw("customer_feed").select("customer_id").distinct()

    @cached_property
    def product_ids(self) -> DataFrame:
        """Ids of the loaded products: every distinct id of the feed keeps exactly one row."""
        return self.raw("product_feed").select("product_id").distinct()

    @cached_property
    def _orders(self):
        return ingest.load_orders(self.raw("order_feed"), self.customer_ids)

    @cached_property
    def _lines(self):
        return ingest.rollup_order_units(self.raw("order_units"), self.order, self.product_ids)

    @property
    def product(self) -> DataFrame:
        return self._products[0]

    @property
    def customer(self) -> DataFrame:
        return self._customers[0]

    @cached_property
    def city(self) -> DataFrame:
        return ingest.extract_cities(self.raw("customer_feed"))

    @property
    def order(self) -> DataFrame:
        return self._orders[0]

    @property
    def order_line(self) -> DataFrame:
        return self._lines[0]

    @property
    def rejects(self) -> dict[str, DataFrame]:
        return {"product": self._products[1], "customer": self._customers[1],
                "order": self._orders[1], "order_line": self._lines[1]}

    @cached_property
    def priced_lines(self) -> DataFrame:
        """Order lines with unit_price filled from current prices and line_total."""
        return pricing.line_totals(pricing.fill_unit_prices(self.order_line, self.product))

    @cached_property
    def priced_orders(self) -> DataFrame:
        """Orders with order_total from their priced lines."""
        return pricing.fill_order_totals(self.order, pricing.order_totals(self.priced_lines))


# DuckDB SQL of the loaded tables over the raw feeds registered as views under
# their own names; query SQL in the plan modules builds on these common tables.
LOADED_TABLES_SQL = r"""
product_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price_text ASC NULLS FIRST,
         name ASC NULLS FIRST, qty_on_hand ASC NULLS FIRST) AS rn
  FROM product_feed),
product_t AS (
  SELECT product_id, name,
         CASE WHEN regexp_matches(regexp_replace(replace(replace(price_text, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]{1,4}(\.[0-9]{0,2})?|\.[0-9]{1,2})$')
              THEN TRY_CAST(regexp_replace(replace(replace(price_text, '$', ''), ',', ''), '^\s+|\s+$', '', 'g')
                            AS DECIMAL(6,2)) END AS current_price,
         qty_on_hand
  FROM product_ranked WHERE rn = 1),
customer_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_name ASC NULLS FIRST,
         last_name ASC NULLS FIRST, city ASC NULLS FIRST, st ASC NULLS FIRST, zip ASC NULLS FIRST,
         address1 ASC NULLS FIRST, address2 ASC NULLS FIRST, email ASC NULLS FIRST, dob ASC NULLS FIRST) AS rn
  FROM customer_feed),
customer_kept AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '^[0-9]{1,5}$')
                 THEN lpad(regexp_replace(zip, '^\s+|\s+$', '', 'g'), 5, '0') END AS zip5
  FROM customer_ranked WHERE rn = 1),
customer_t AS (
  SELECT customer_id, first_name, last_name, email, address1,
         CASE WHEN NOT regexp_matches(address2, '^\s*$') THEN address2 END AS address2,
         CASE WHEN regexp_matches(dob, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dob, '%m/%d/%Y') AS DATE) END AS birth_date,
         zip5 AS zip
  FROM customer_kept),
city_t AS (
  SELECT zip5 AS zip, arg_min({'c': city, 's': st}, customer_id)['c'] AS city,
         arg_min({'c': city, 's': st}, customer_id)['s'] AS state
  FROM customer_kept WHERE zip5 IS NOT NULL GROUP BY zip5),
order_t AS (
  SELECT DISTINCT order_id, customer_id, date_placed, date_shipped FROM order_feed
  WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customer_t)),
line_t AS (
  SELECT order_id, product_id, CAST(count(*) AS INTEGER) AS quantity FROM order_units
  WHERE order_id IN (SELECT order_id FROM order_t) AND product_id IN (SELECT product_id FROM product_t)
  GROUP BY order_id, product_id),
priced_t AS (
  SELECT l.order_id, l.product_id, l.quantity, p.current_price AS unit_price,
         CAST(p.current_price * l.quantity AS DECIMAL(7,2)) AS line_total
  FROM line_t l LEFT JOIN product_t p USING (product_id)),
totals_t AS (
  SELECT order_id, CAST(sum(line_total) AS DECIMAL(8,2)) AS order_total FROM priced_t GROUP BY order_id),
porder_t AS (
  SELECT o.order_id, o.customer_id, o.date_placed, o.date_shipped, t.order_total
  FROM order_t o LEFT JOIN totals_t t USING (order_id))
"""


def with_loaded(select_sql: str) -> str:
    """Prefix a query over the loaded tables with their common table expressions."""
    return f"WITH {LOADED_TABLES_SQL.strip()}\n{select_sql.strip()}"
