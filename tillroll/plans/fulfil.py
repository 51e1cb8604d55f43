"""The fulfilment job: which open orders can be shipped from the stock on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import fulfilment
from tillroll.plans.load import read_loaded, run_load, write_table
from tillroll.sources import workspace


def run_allocation(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Decide all open orders of the loaded tables, oldest first.

    Writes ``allocation`` (a row per open order), ``pick_list`` (the lines of
    ready orders) and ``stock_left`` (every product); a rerun replaces them.
    """
    product, orders, lines = (read_loaded(spark, tables_dir, name) for name in ("product", "order", "order_line"))
    allocation = write_table(fulfilment.allocate_orders(orders, lines, product), output_dir, "allocation")
    picked = write_table(fulfilment.picked_lines(allocation, lines), output_dir, "pick_list")
    write_table(fulfilment.stock_left(product, picked), output_dir, "stock_left")
    return allocation


def allocate_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    out = workspace.new_folder(spark, "fulfil")
    run_load(spark, folder, f"{out}/loaded")
    return run_allocation(spark, f"{out}/loaded", out)
