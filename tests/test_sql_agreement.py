"""Queries that plain SQL can state, compared row for row with DuckDB on the same feeds."""

import pytest

from tests.sql_oracle import normal_rows, run_sql
from tillroll.plans import change, load, price, report, sales

CASES = {
    "load_products": (load.load_products, load.LOAD_PRODUCTS_SQL),
    "load_customers": (load.load_customers, load.LOAD_CUSTOMERS_SQL),
    "extract_cities": (load.extract_cities, load.EXTRACT_CITIES_SQL),
    "load_orders": (load.load_orders, load.LOAD_ORDERS_SQL),
    "rollup_order_units": (load.rollup_order_units, load.ROLLUP_ORDER_UNITS_SQL),
    "check_primary_keys": (load.check_primary_keys, load.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (load.check_foreign_keys, load.CHECK_FOREIGN_KEYS_SQL),
    "check_domains": (load.check_domains, load.CHECK_DOMAINS_SQL),
    "zip_city_conflicts": (load.zip_city_conflicts, load.ZIP_CITY_CONFLICTS_SQL),
    "product_buyers": (report.product_buyers, report.PRODUCT_BUYERS_SQL),
    "customer_purchases": (report.customer_purchases, report.CUSTOMER_PURCHASES_SQL),
    "customer_names": (report.customer_names, report.CUSTOMER_NAMES_SQL),
    "customer_addresses": (report.customer_addresses, report.CUSTOMER_ADDRESSES_SQL),
    "customer_count": (report.customer_count, report.CUSTOMER_COUNT_SQL),
    "customers_without_orders": (report.customers_without_orders, report.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "find_customers_by_email": (report.find_customers_by_email, report.FIND_CUSTOMERS_BY_EMAIL_SQL),
    "find_products_by_name": (report.find_products_by_name, report.FIND_PRODUCTS_BY_NAME_SQL),
    "fill_unit_prices": (price.fill_unit_prices, price.FILL_UNIT_PRICES_SQL),
    "line_totals": (price.line_totals, price.LINE_TOTALS_SQL),
    "order_totals": (price.order_totals, price.ORDER_TOTALS_SQL),
    "fill_order_totals": (price.fill_order_totals, price.FILL_ORDER_TOTALS_SQL),
    "order_line_details": (price.order_line_details, price.ORDER_LINE_DETAILS_SQL),
    "product_revenue": (sales.product_revenue, sales.PRODUCT_REVENUE_SQL),
    "top_products_by_revenue": (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    "customer_spend": (sales.customer_spend, sales.CUSTOMER_SPEND_SQL),
    "monthly_sales": (sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    "sales_by_state": (sales.sales_by_state, sales.SALES_BY_STATE_SQL),
    "customer_retention": (sales.customer_retention, sales.CUSTOMER_RETENTION_SQL),
    "stock_shortfall": (change.stock_shortfall, change.STOCK_SHORTFALL_SQL),
    "orders_without_lines": (sales.orders_without_lines, sales.ORDERS_WITHOUT_LINES_SQL),
    "unsold_products": (sales.unsold_products, sales.UNSOLD_PRODUCTS_SQL),
    "product_buyer_counts": (sales.product_buyer_counts, sales.PRODUCT_BUYER_COUNTS_SQL),
    "frequently_bought_together": (sales.frequently_bought_together, sales.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    "basket_size_distribution": (sales.basket_size_distribution, sales.BASKET_SIZE_DISTRIBUTION_SQL),
    "merge_change_log": (change.merge_change_log, change.MERGE_CHANGE_LOG_SQL),
    "price_change_log": (change.price_change_log, change.PRICE_CHANGE_LOG_SQL),
    "price_inserted_lines": (change.price_inserted_lines, change.PRICE_INSERTED_LINES_SQL),
    "reprice_updated_lines": (change.reprice_updated_lines, change.REPRICE_UPDATED_LINES_SQL),
    "affected_keys": (change.affected_keys, change.AFFECTED_KEYS_SQL),
    "stock_delta": (change.stock_delta, change.STOCK_DELTA_SQL),
    "as_of_line_prices": (change.as_of_line_prices, change.AS_OF_LINE_PRICES_SQL),
    "stale_line_images": (change.stale_line_images, change.STALE_LINE_IMAGES_SQL),
    "late_changes": (change.late_changes, change.LATE_CHANGES_SQL),
    "price_history": (change.price_history, change.PRICE_HISTORY_SQL),
    "restock": (change.restock, change.RESTOCK_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder_name, name):
    import os

    folder = os.path.join(data_root, folder_name)
    fn, sql = CASES[name]
    got = normal_rows(tuple(r) for r in fn(spark, folder).collect())
    want = normal_rows(run_sql(folder, sql))
    assert len(got) == len(want)
    assert got == want
