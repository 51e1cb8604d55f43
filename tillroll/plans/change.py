"""Fourth-stage queries: change streams applied to the loaded tables, and the apply job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import changes, inventory, maintenance, pricing
from tillroll.operators.maintenance import Applied, ChangeSet
from tillroll.plans.load import read_loaded, write_table
from tillroll.plans.price import prepare_priced
from tillroll.plans.tables import Loaded, with_loaded
from tillroll.sources import workspace
from tillroll.sources.versions import TableVersions

STREAMS = (changes.PRODUCT_CHANGES, changes.LINE_CHANGES, changes.STOCK_REQUESTS)


def _changes(t: Loaded, *names: str) -> ChangeSet:
    return ChangeSet(**{n: t.raw(n) for n in names})


def merge_change_log(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return changes.merge_change_log(*(t.raw(n) for n in STREAMS))


def validate_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return changes.validate_line_changes(t.raw("line_changes"), t.order, t.product, t.raw("product_changes"))


def run_validation(spark: SparkSession, tables_dir: str, input_dir: str, output_dir: str) -> DataFrame:
    """Store the order-line changes that are malformed or name unknown keys as ``quarantined_line_changes``.

    Each failing change is kept whole, with the first check that it fails.
    """
    t = Loaded(spark, input_dir)
    failing = changes.validate_line_changes(t.raw("line_changes"), read_loaded(spark, tables_dir, "order"),
                                            read_loaded(spark, tables_dir, "product"), t.raw("product_changes"))
    whole = changes.once_per_seq(t.raw("line_changes")).join(failing.select("seq", "reason"), "seq")
    return write_table(whole, output_dir, "quarantined_line_changes")


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return changes.price_change_log(Loaded(spark, folder).raw("product_changes"))


def price_inserted_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return changes.price_inserted_lines(t.raw("line_changes"), t.product)


def reprice_updated_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return changes.reprice_updated_lines(t.raw("line_changes"), t.product)


def affected_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return changes.affected_keys(t.raw("line_changes"), t.order)


def stock_delta(spark: SparkSession, folder: str) -> DataFrame:
    return changes.stock_delta(Loaded(spark, folder).raw("line_changes"))


def as_of_line_prices(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return changes.as_of_line_prices(t.raw("line_changes"), t.raw("product_changes"), t.product)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return changes.price_history(t.raw("product_changes"), t.product)


def stale_line_images(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return changes.stale_line_images(t.raw("line_changes"), t.order_line)


def late_changes(spark: SparkSession, folder: str, threshold_seconds: int = changes.ONE_HOUR_SECONDS) -> DataFrame:
    t = Loaded(spark, folder)
    return changes.late_changes({n: t.raw(n) for n in STREAMS}, threshold_seconds)


# -- stock -------------------------------------------------------------------------------------

def reserve_stock_per_request(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return maintenance.decide_stock_requests(t.raw("stock_requests"), t.product)


def run_stock_decisions(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Decide every stock request per product in seq order; store the decisions and the final stock.

    The final stock of a product is its opening stock if it had no accepted
    request, else the balance after its last request.
    """
    t = Loaded(spark, input_dir)
    decisions = write_table(maintenance.decide_stock_requests(t.raw("stock_requests"), t.product), output_dir,
                            "stock_decisions")
    last = decisions.groupBy("product_id").agg(F.max_by("balance", "seq").alias("_balance"),
                                               F.lit(True).alias("_decided"))
    final = (t.product.join(last, "product_id", "left")
             .select("product_id", "name", "current_price",
                     F.when(F.col("_decided"), F.col("_balance")).otherwise(F.col("qty_on_hand")).alias("qty_on_hand")))
    write_table(final, output_dir, "product_stock")
    return decisions


def run_strict_batch(spark: SparkSession, input_dir: str, output_dir: str, headroom: int = 0) -> DataFrame:
    """Apply all stock requests and store the final stock as ``product_stock``, or fail and write nothing."""
    t = Loaded(spark, input_dir)
    return write_table(inventory.reserve_stock_strict(t.product, t.raw("stock_requests"), headroom), output_dir, "product_stock")


def reserve_stock_strict(spark: SparkSession, folder: str, headroom: int = 0) -> DataFrame:
    return run_strict_batch(spark, folder, workspace.new_folder(spark, "strict"), headroom)


def stock_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return inventory.stock_shortfall(t.product, t.raw("stock_requests"))


def restock(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    return inventory.restock(t.product, t.raw("stock_requests"))


# -- applying changes to the tables ----------------------------------------------------------------

def _apply(t: Loaded, change_set: ChangeSet) -> tuple[Applied, DataFrame, DataFrame, DataFrame]:
    """Apply changes to the product, priced line and order tables, each stored once; return these tables too."""
    tables = (maintenance.materialise(t.product), maintenance.materialise(t.priced_lines), maintenance.materialise(t.order))
    return maintenance.apply_change_set(change_set, *tables), *tables


def final_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    applied, _, lines, _ = _apply(t, _changes(t, *STREAMS))
    return maintenance.final_lines(lines, applied)


def refresh_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    applied, _, lines, orders = _apply(t, _changes(t, *STREAMS))
    priced = pricing.fill_order_totals(orders, pricing.order_totals(lines))
    return maintenance.refresh_order_totals(priced, maintenance.final_lines(lines, applied), applied)


def product_stock_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    applied, product, _, _ = _apply(t, _changes(t, *STREAMS))
    return maintenance.final_products(product, applied)


def stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    t = Loaded(spark, folder)
    applied, product, _, _ = _apply(t, _changes(t, *STREAMS))
    seqs = [t.raw(n).select("seq", "ts") for n in STREAMS]
    return maintenance.stock_movements(applied, product, seqs[0].unionByName(seqs[1]).unionByName(seqs[2]))


def median_seq(t: Loaded):
    """The lower middle of the distinct seq values of the three change streams.

    Distinct positions are range-partitioned; counting each partition gives
    the partition and offset of the wanted rank, so only that partition is
    ranked and no value passes through the driver except the answer.
    """
    seqs = None
    for n in STREAMS:
        s = t.raw(n).select("seq")
        seqs = s if seqs is None else seqs.unionByName(s)
    parts = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (seqs.distinct().repartitionByRange(parts, "seq")
              .withColumn("_part", F.spark_partition_id()))
    placed = maintenance.materialise(placed)
    counts = sorted((r["_part"], r["n"]) for r in placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in counts)
    if total == 0:
        return None
    rank = (total - 1) // 2
    for part, n in counts:
        if rank < n:
            ordered = placed.where(F.col("_part") == part).orderBy("seq").select("seq")
            return ordered.offset(rank).limit(1).first()[0]
        rank -= n
    return None


def order_lines_as_of(spark: SparkSession, folder: str, as_of_seq=None) -> DataFrame:
    t = Loaded(spark, folder)
    if as_of_seq is None:
        as_of_seq = median_seq(t)
    change_set = _changes(t, *STREAMS).up_to(as_of_seq)
    applied, _, lines, _ = _apply(t, change_set)
    return maintenance.final_lines(lines, applied)


def run_apply(spark: SparkSession, tables_dir: str, input_dir: str, streams=STREAMS, line_ops: tuple[str, ...] | None = None,
              up_to: int | None = None, version: int | None = None) -> DataFrame:
    """Apply the change streams of ``input_dir`` to the priced tables of ``tables_dir``, as their next version.

    Rewrites the buckets that hold changed lines, orders and products and the
    report rows of the keys touched, and adds to the price log and to the
    outcomes, which give a reason for every refused change.  A change whose seq
    has an outcome already is skipped, so a run that stopped is simply started
    again.  ``line_ops`` limits the order-line changes to these operations and
    ``up_to`` all changes to those up to a seq; ``version`` starts from an
    earlier version of the tables.  Returns the outcomes of all changes applied
    so far.
    """
    tables, t = TableVersions(spark, tables_dir, version), Loaded(spark, input_dir)
    decided = tables.read("change_outcomes").select("seq")
    fresh = {n: t.raw(n).join(decided, "seq", "left_anti") for n in streams}
    if up_to is not None:
        fresh = {n: changed.where(F.col("seq") <= F.lit(up_to)) for n, changed in fresh.items()}
    if line_ops is not None:
        fresh["line_changes"] = fresh["line_changes"].where(F.col("op").isin(*line_ops))
    applied = maintenance.apply_change_set(ChangeSet(**fresh), tables.read("product"), tables.read("order_line").drop("line_total"),
                                           tables.read("order"))
    out = tables.next()
    maintenance.write_applied(out, applied)
    if applied.price_log is not None:
        out.append("price_log", maintenance.materialise(applied.price_log))
    outcomes = out.append("change_outcomes", maintenance.materialise(applied.outcomes))
    out.publish()
    return outcomes.select("seq", "source", "status")


def _applied(spark: SparkSession, folder: str, table: str, **only) -> DataFrame:
    """A table as the apply job leaves it, with everything from the load on done in a fresh work folder."""
    tables = prepare_priced(spark, folder)
    run_apply(spark, tables, folder, **only)
    return read_loaded(spark, tables, table)


def insert_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines after the inserts alone; totals, stock and reports follow in the same work folder."""
    return _applied(spark, folder, "order_line", streams=("line_changes",), line_ops=("insert",))


def update_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines after the updates alone; totals, stock and reports follow in the same work folder."""
    return _applied(spark, folder, "order_line", streams=("line_changes",), line_ops=("update",))


def delete_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines after the deletes alone; totals, stock and reports follow in the same work folder."""
    return _applied(spark, folder, "order_line", streams=("line_changes",), line_ops=("delete",))


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of every change of all three streams, applied to freshly priced tables."""
    return _applied(spark, folder, "change_outcomes").select("seq", "source", "status")


def refresh_product_buyers_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _applied(spark, folder, "product_buyers")


def refresh_customer_purchases_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _applied(spark, folder, "customer_purchases")


# DuckDB SQL stating what each change query returns, over the raw tables.
MERGE_CHANGE_LOG_SQL = """
SELECT DISTINCT ON (seq) seq, ts, source, action, product_id FROM (
  SELECT seq, ts, 'product_changes' AS source, op AS action,
         CASE WHEN after IS NOT NULL THEN after.product_id ELSE before.product_id END AS product_id
  FROM product_changes
  UNION ALL
  SELECT seq, ts, 'line_changes', op, CASE WHEN after IS NOT NULL THEN after.product_id ELSE before.product_id END
  FROM line_changes
  UNION ALL
  SELECT seq, ts, 'stock_requests', kind, product_id FROM stock_requests)
ORDER BY seq"""
PRICE_CHANGE_LOG_SQL = """
SELECT DISTINCT seq AS log_id, before.current_price AS old_price, after.current_price AS new_price,
       ts AS change_ts, before.product_id AS product_id
FROM product_changes
WHERE op = 'update' AND before.current_price IS NOT NULL AND after.current_price IS NOT NULL
  AND before.current_price <> after.current_price"""
PRICE_INSERTED_LINES_SQL = with_loaded("""
, lc AS (SELECT DISTINCT ON (seq) * FROM line_changes)
SELECT lc.seq, lc.after.order_id AS order_id, lc.after.product_id AS product_id,
       coalesce(lc.after.quantity, 1) AS quantity, p.current_price AS unit_price,
       CAST(p.current_price * coalesce(lc.after.quantity, 1) AS DECIMAL(7,2)) AS line_total
FROM lc LEFT JOIN product_t p ON p.product_id = lc.after.product_id WHERE lc.op = 'insert'""")
REPRICE_UPDATED_LINES_SQL = PRICE_INSERTED_LINES_SQL.replace("lc.op = 'insert'", "lc.op = 'update'")
AFFECTED_KEYS_SQL = with_loaded("""
, imgs AS (SELECT before AS img FROM line_changes WHERE before IS NOT NULL
           UNION ALL SELECT after FROM line_changes WHERE after IS NOT NULL),
ords AS (SELECT DISTINCT img.order_id AS id FROM imgs WHERE img.order_id IS NOT NULL)
SELECT 'order' AS kind, id FROM ords
UNION SELECT 'product', img.product_id FROM imgs WHERE img.product_id IS NOT NULL
UNION SELECT 'customer', o.customer_id FROM ords JOIN order_t o ON o.order_id = ords.id
      WHERE o.customer_id IS NOT NULL""")
STOCK_DELTA_SQL = """
WITH lc AS (SELECT DISTINCT ON (seq) * FROM line_changes),
d AS (
  SELECT seq, after.product_id AS product_id, -coalesce(after.quantity, 1) AS delta FROM lc WHERE op = 'insert'
  UNION ALL SELECT seq, before.product_id, coalesce(before.quantity, 1) FROM lc WHERE op = 'delete'
  UNION ALL SELECT seq, after.product_id, coalesce(before.quantity, 1) - coalesce(after.quantity, 1) FROM lc
    WHERE op = 'update' AND before.product_id IS NOT DISTINCT FROM after.product_id
  UNION ALL SELECT seq, before.product_id, coalesce(before.quantity, 1) FROM lc
    WHERE op = 'update' AND before.product_id IS DISTINCT FROM after.product_id
  UNION ALL SELECT seq, after.product_id, -coalesce(after.quantity, 1) FROM lc
    WHERE op = 'update' AND before.product_id IS DISTINCT FROM after.product_id)
SELECT seq, product_id, CAST(delta AS INTEGER) AS delta FROM d WHERE product_id IS NOT NULL"""
AS_OF_LINE_PRICES_SQL = with_loaded("""
, lc AS (SELECT DISTINCT ON (seq) * FROM line_changes),
pc AS (SELECT DISTINCT ON (seq) * FROM product_changes)
SELECT lc.seq, lc.after.product_id AS product_id,
       CASE WHEN (SELECT count(*) FROM pc WHERE pc.after.product_id = lc.after.product_id AND pc.seq < lc.seq) > 0
            THEN (SELECT arg_max({'p': pc.after.current_price}, pc.seq)['p'] FROM pc
                  WHERE pc.after.product_id = lc.after.product_id AND pc.seq < lc.seq)
            ELSE (SELECT current_price FROM product_t p WHERE p.product_id = lc.after.product_id) END AS unit_price
FROM lc WHERE lc.op IN ('insert', 'update') AND lc.after.product_id IS NOT NULL""")
STALE_LINE_IMAGES_SQL = with_loaded("""
, lc AS (SELECT DISTINCT ON (seq) * FROM line_changes)
SELECT lc.seq, lc.before.order_id AS order_id, lc.before.product_id AS product_id,
       CASE WHEN l.order_id IS NULL THEN 'missing_line' ELSE 'quantity_mismatch' END AS issue,
       l.quantity AS loaded_quantity, lc.before.quantity AS image_quantity
FROM lc LEFT JOIN line_t l ON l.order_id = lc.before.order_id AND l.product_id = lc.before.product_id
WHERE lc.op IN ('update', 'delete') AND lc.before.order_id IS NOT NULL AND lc.before.product_id IS NOT NULL
  AND (l.order_id IS NULL OR l.quantity IS DISTINCT FROM lc.before.quantity)""")
LATE_CHANGES_SQL = """
WITH r AS (
  SELECT DISTINCT 'product_changes' AS source, seq, ts FROM product_changes
  UNION ALL SELECT DISTINCT 'line_changes', seq, ts FROM line_changes
  UNION ALL SELECT DISTINCT 'stock_requests', seq, ts FROM stock_requests),
p AS (SELECT *, max(ts) OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS prior_ts FROM r)
SELECT source, seq, ts, prior_ts,
       CAST(floor((epoch_us(prior_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM p WHERE prior_ts IS NOT NULL AND epoch_us(prior_ts) - epoch_us(ts) > CAST(3600 AS BIGINT) * 1000000"""
STOCK_SHORTFALL_SQL = with_loaded("""
, moves AS (SELECT DISTINCT seq, product_id, CASE kind WHEN 'reserve' THEN -quantity ELSE quantity END AS delta
            FROM stock_requests WHERE quantity IS NOT NULL AND kind IN ('reserve', 'return')),
walk AS (SELECT product_id, CAST(NULL AS BIGINT) AS seq, CAST(qty_on_hand AS BIGINT) AS balance FROM product_t
         UNION ALL
         SELECT m.product_id, m.seq, p.qty_on_hand + sum(m.delta) OVER (PARTITION BY m.product_id ORDER BY m.seq)
         FROM moves m JOIN product_t p USING (product_id))
SELECT product_id, CAST(-min(balance) AS BIGINT) AS shortfall,
       CASE WHEN bool_or(seq IS NULL) THEN NULL ELSE min(seq) END AS first_short_seq
FROM walk WHERE balance < 0 GROUP BY product_id""")
RESTOCK_SQL = with_loaded("""
, back AS (SELECT product_id, sum(quantity) AS q FROM (SELECT DISTINCT ON (seq) * FROM stock_requests)
           WHERE kind = 'return' AND quantity IS NOT NULL GROUP BY product_id)
SELECT p.product_id, CAST(p.qty_on_hand + coalesce(b.q, 0) AS INTEGER) AS qty_on_hand
FROM product_t p LEFT JOIN back b USING (product_id)""")
PRICE_HISTORY_SQL = with_loaded("""
, pc AS (SELECT DISTINCT ON (seq) * FROM product_changes),
price_rows AS (
  SELECT product_id, CAST(0 AS BIGINT) AS seq, CAST(NULL AS TIMESTAMPTZ) AS ts, 'load' AS op, current_price AS price
  FROM product_t
  UNION ALL SELECT after.product_id, seq, ts, op, after.current_price FROM pc WHERE after IS NOT NULL),
marked AS (
  SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn FROM price_rows
  WINDOW w AS (PARTITION BY product_id ORDER BY seq)),
starts AS (
  SELECT product_id, seq AS from_seq, ts AS from_ts, price FROM marked
  WHERE op <> 'update' OR rn = 1 OR price IS DISTINCT FROM prev)
SELECT product_id, from_seq, from_ts, lead(from_seq) OVER (PARTITION BY product_id ORDER BY from_seq) AS to_seq, price
FROM starts""")
