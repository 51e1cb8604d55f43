"""Fourth stage: apply product, order-line and stock changes in commit order.

Changes are checked in two layers:

* Static checks that need no history run as joins: malformed images, null
  keys, unknown orders (orders never change) and unknown request kinds.
* Everything that depends on earlier changes (stock levels, whether a line
  exists, whether a product was inserted, the price at that moment) runs in
  the per-product ledger fold (:mod:`tillroll.operators.ledger`).

A line update that moves a line to another product touches two ledgers.
Its two halves are folded with an assumed outcome; each half reports whether
its checks pass, and the move is applied when both pass.  If any decision
differs from the assumption, the fold reruns with the decisions as the new
assumptions.  A move's checks depend only on earlier changes, so every rerun
fixes at least the earliest wrong move and the loop ends with the outcome of
applying the changes one at a time; in practice one rerun at most.

The result keeps only what changed: closing product rows and the touched
lines, which are merged into the unchanged tables with anti-joins and unions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import money
from tillroll.operators import inventory, ledger, reports, shortage
from tillroll.operators.changes import (
    LINE_CHANGES,
    PRODUCT_CHANGES,
    STOCK_REQUESTS,
    as_price,
    once_per_seq,
    price_change_log,
)
from tillroll.functions.scans import prior_value
from tillroll.sources.versions import NextVersion
from tillroll.sources.workspace import materialise

OPENING_SEQ = -(2**63)
WHOLE = ledger.WHOLE
EVENT_COLUMNS = ["product_id", "lane", "seq", "etype", "order_a", "order_b", "qty", "name", "price_cents", "stock",
                 "assume", "known_at"]


def _cents(price: F.Column) -> F.Column:
    return (price * F.lit(100)).cast("long")


def _event(df: DataFrame, **cols) -> DataFrame:
    defaults = {"lane": F.lit(WHOLE).cast("long"), "order_a": F.lit(None).cast("long"),
                "order_b": F.lit(None).cast("long"), "qty": F.lit(None).cast("int"), "name": F.lit(None).cast("string"),
                "price_cents": F.lit(None).cast("long"), "stock": F.lit(None).cast("int"),
                "assume": F.lit(None).cast("boolean"), "known_at": F.lit(None).cast("boolean")}
    defaults.update(cols)
    return df.select(*[defaults[c].alias(c) if c in defaults else F.col(c) for c in EVENT_COLUMNS])


def event_table(spark: SparkSession) -> DataFrame:
    """An empty table of ledger events."""
    return _event(spark.range(0).select(F.col("id").alias("product_id"), F.col("id").alias("seq"), F.lit("").alias("etype")))


@dataclass
class ChangeSet:
    """The deduplicated changes of one batch, split by stream."""

    product_changes: DataFrame | None = None
    line_changes: DataFrame | None = None
    stock_requests: DataFrame | None = None

    def up_to(self, last_seq) -> "ChangeSet":
        keep = (lambda d: None if d is None else d.where(F.col("seq") <= F.lit(last_seq)))
        return ChangeSet(keep(self.product_changes), keep(self.line_changes), keep(self.stock_requests))


def _static_line_checks(line_changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Line changes with the reason a history-free check refuses them, or null."""
    known = orders.select(F.col("order_id").alias("_known_order")).withColumn("_order_ok", F.lit(True))
    lc = line_changes.join(known, F.col("after.order_id") == F.col("_known_order"), "left").drop("_known_order")
    b, a = F.col("before"), F.col("after")
    needs_before = F.col("op").isin("update", "delete")
    needs_after = F.col("op").isin("insert", "update")
    reason = (F.when(~F.col("op").isin("insert", "update", "delete"), "bad_op")
              .when(needs_before & b.isNull(), "bad_shape")
              .when(needs_after & a.isNull(), "bad_shape")
              .when(needs_before & (F.col("before.order_id").isNull() | F.col("before.product_id").isNull()),
                    "missing_line")
              .when(needs_after & (F.col("after.order_id").isNull() | F.col("after.product_id").isNull()), "null_key")
              .when(needs_after & F.col("_order_ok").isNull(), "unknown_order"))
    return lc.withColumn("_static", reason).drop("_order_ok")


def _stock_free_products(product: DataFrame, product_events: DataFrame | None, touched: DataFrame) -> DataFrame:
    """Touched products whose stock is null from the start and that no product change gives a stock.

    Their stock stays null whatever happens, so every take passes: requests
    need no ledger and each order line can be followed on its own.
    """
    opening = product.select("product_id", F.col("qty_on_hand").alias("_open"), F.lit(True).alias("_loaded"))
    free = touched.distinct().join(opening, "product_id", "left").where(F.col("_open").isNull())
    if product_events is not None:
        stocked = product_events.where(F.col("stock").isNotNull()).select("product_id").distinct()
        free = free.join(stocked, "product_id", "left_anti")
    return free.select("product_id", F.lit(True).alias("_free"))


def _with_free(df: DataFrame, free: DataFrame, product_col: str = "product_id") -> DataFrame:
    f = free.withColumnRenamed("product_id", "_fp").withColumnRenamed("_free", "_free_flag")
    return (df.join(f, F.col(product_col) == F.col("_fp"), "left")
            .withColumn("_free", F.coalesce(F.col("_free_flag"), F.lit(False))).drop("_fp", "_free_flag"))


def _line_events(checked: DataFrame, free: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger events of statically valid line changes, and the moves between ledgers.

    A move is an update whose old and new line live in different ledgers: a
    different product, or another order of a product followed line by line.
    """
    ok = checked.where(F.col("_static").isNull())
    qty = money.default_quantity(F.col("after.quantity"))
    ins = _with_free(ok.where(F.col("op") == "insert").withColumn("product_id", F.col("after.product_id")), free)
    inserts = _event(ins, etype=F.lit("I"), order_b=F.col("after.order_id"), qty=qty,
                     lane=F.when(F.col("_free"), F.col("after.order_id")).otherwise(F.lit(WHOLE)).cast("long"))
    dels = _with_free(ok.where(F.col("op") == "delete").withColumn("product_id", F.col("before.product_id")), free)
    deletes = _event(dels, etype=F.lit("D"), order_a=F.col("before.order_id"),
                     lane=F.when(F.col("_free"), F.col("before.order_id")).otherwise(F.lit(WHOLE)).cast("long"))
    upd = _with_free(ok.where(F.col("op") == "update").withColumn("product_id", F.col("after.product_id")), free)
    one_ledger = ((F.col("before.product_id") == F.col("after.product_id"))
                  & (~F.col("_free") | (F.col("before.order_id") == F.col("after.order_id"))))
    same = _event(upd.where(one_ledger), etype=F.lit("U"), order_a=F.col("before.order_id"),
                  order_b=F.col("after.order_id"), qty=qty,
                  lane=F.when(F.col("_free"), F.col("after.order_id")).otherwise(F.lit(WHOLE)).cast("long"))
    moves = (upd.where(~one_ledger)
             .select("seq", F.col("before.product_id").alias("from_product"), F.col("before.order_id").alias("from_order"),
                     F.col("after.product_id").alias("to_product"), F.col("after.order_id").alias("to_order"),
                     qty.alias("qty")))
    moves = _with_free(moves, free, "from_product").withColumn(
        "from_lane", F.when(F.col("_free"), F.col("from_order")).otherwise(F.lit(WHOLE)).cast("long")).drop("_free")
    moves = _with_free(moves, free, "to_product").withColumn(
        "to_lane", F.when(F.col("_free"), F.col("to_order")).otherwise(F.lit(WHOLE)).cast("long")).drop("_free")
    return inserts.unionByName(deletes).unionByName(same), moves


def _move_events(moves: DataFrame, assumed: DataFrame) -> DataFrame:
    m = moves.join(assumed, "seq", "left").withColumn("assume", F.coalesce(F.col("assume"), F.lit(True)))
    out_half = _event(m, product_id=F.col("from_product"), lane=F.col("from_lane"), etype=F.lit("X"),
                      order_a=F.col("from_order"), assume=F.col("assume"))
    in_half = _event(m, product_id=F.col("to_product"), lane=F.col("to_lane"), etype=F.lit("Y"),
                     order_b=F.col("to_order"), qty=F.col("qty"), assume=F.col("assume"))
    return out_half.unionByName(in_half)


def _pin(events: DataFrame, product: DataFrame, product_events: DataFrame | None) -> DataFrame:
    """Give line-lane writes the product's existence and price in effect at their position.

    The price is that of the latest product change before the event, or the
    loaded price; the product exists if it was loaded or changed before.  The
    scan is split by position ranges, so a hot product spreads over many tasks.
    """
    lane_writes = events.where((F.col("lane") != F.lit(WHOLE)) & F.col("etype").isin("I", "U", "Y"))
    rest = events.where(~((F.col("lane") != F.lit(WHOLE)) & F.col("etype").isin("I", "U", "Y")))
    rows = lane_writes.withColumn("_p", F.lit(None).cast("struct<c:bigint>"))
    if product_events is None:
        scanned = rows.withColumnRenamed("_p", "_prior")
    else:
        touched = lane_writes.select("product_id").distinct()
        changes_of = (product_events.join(touched, "product_id", "left_semi")
                      .select(*[F.col(c) for c in EVENT_COLUMNS])
                      .withColumn("_p", F.struct(F.col("price_cents").alias("c"))))
        rows = rows.unionByName(changes_of.withColumn("etype", F.lit("_change")))
        scanned = prior_value(rows, ["product_id"], "seq", F.col("_p"), "_prior", "last")
    loaded = product.select(F.col("product_id").alias("_lp"), F.struct(_cents(F.col("current_price")).alias("c"))
                            .alias("_loaded"))
    pinned = (scanned.where(F.col("etype") != "_change")
              .join(loaded, F.col("product_id") == F.col("_lp"), "left")
              .withColumn("price_cents", F.coalesce(F.col("_prior"), F.col("_loaded"))["c"])
              .withColumn("known_at", F.col("_prior").isNotNull() | F.col("_loaded").isNotNull())
              .select(*EVENT_COLUMNS))
    return rest.unionByName(pinned)


def _openings(events: DataFrame, product: DataFrame, lines: DataFrame) -> DataFrame:
    """Opening rows of the whole-product ledgers and of the lines that the events touch."""
    whole = events.where(F.col("lane") == F.lit(WHOLE)).select(F.col("product_id").alias("_pid")).distinct()
    opening = _event(product.join(whole, F.col("product_id") == F.col("_pid"), "left_semi"),
                     product_id=F.col("product_id"), seq=F.lit(OPENING_SEQ), etype=F.lit("B"), name=F.col("name"),
                     price_cents=_cents(F.col("current_price")), stock=F.col("qty_on_hand"))
    line_keys = (events.select("product_id", "lane", F.col("order_a").alias("order_id"))
                 .unionByName(events.select("product_id", "lane", F.col("order_b").alias("order_id")))
                 .where(F.col("order_id").isNotNull()).distinct())
    open_lines = _event(lines.join(line_keys, ["order_id", "product_id"], "inner"),
                        product_id=F.col("product_id"), lane=F.col("lane"), seq=F.lit(OPENING_SEQ), etype=F.lit("L"),
                        order_b=F.col("order_id"), qty=F.col("quantity"), price_cents=_cents(F.col("unit_price")))
    return opening.unionByName(open_lines)


def _fold_events(everything: DataFrame) -> DataFrame:
    """Fold events and opening rows per (product, lane), in commit order, one streaming pass per partition."""
    parts = int(everything.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (everything.repartition(parts, "product_id", "lane")
               .sortWithinPartitions("product_id", "lane", "seq"))
    return ordered.mapInArrow(ledger.fold_partition, ledger.OUT_SCHEMA)


@dataclass
class Applied:
    """Result of applying a change set: outcomes and the changed parts of the tables."""

    outcomes: DataFrame          # seq, source, status, reason
    product_rows: DataFrame      # closing rows of every product an event touched
    line_rows: DataFrame         # touched lines: order_id, product_id, quantity, unit_price, present
    price_log: DataFrame | None  # price change log of the product changes
    balances: DataFrame | None = None  # seq, product_id, source, balance: stock after each event of a product that carries stock


def apply_change_set(changes: ChangeSet, product: DataFrame, lines: DataFrame, orders: DataFrame) -> Applied:
    """Apply the changes one at a time by ascending seq, as one distributed job.

    ``product`` is the loaded product table, ``lines`` the priced order lines
    (order_id, product_id, quantity, unit_price) and ``orders`` the loaded
    orders.  Copies of a seq count once.

    Products whose stock is null throughout need no stock ledger: their
    requests are decided by a column expression, their product changes set
    the row, and their order lines are followed one line per ledger.  Only
    products that carry stock are folded whole.
    """
    static_refusals = []
    decided = []
    events = []
    product_events = None
    checked = None
    touched = []
    if changes.product_changes is not None:
        pc = once_per_seq(changes.product_changes)
        bad = pc.where(F.col("after").isNull() | F.col("after.product_id").isNull())
        static_refusals.append(bad.select("seq", F.lit(PRODUCT_CHANGES).alias("source"),
                                          F.lit("null_key").alias("reason")))
        product_events = _event(pc.where(F.col("after.product_id").isNotNull()), product_id=F.col("after.product_id"),
                                etype=F.lit("P"), name=F.col("after.name"),
                                price_cents=_cents(F.col("after.current_price")), stock=F.col("after.qty_on_hand"))
        touched.append(product_events.select("product_id"))
    if changes.stock_requests is not None:
        sr = once_per_seq(changes.stock_requests)
        static_refusals.append(sr.where(~F.col("kind").isin("reserve", "return") | F.col("product_id").isNull())
                               .select("seq", F.lit(STOCK_REQUESTS).alias("source"), F.lit("bad_request").alias("reason")))
        valid = sr.where(F.col("kind").isin("reserve", "return") & F.col("product_id").isNotNull())
        request_events = _event(valid, product_id=F.col("product_id"),
                                etype=F.when(F.col("kind") == "reserve", "R").otherwise("T"), qty=F.col("quantity"))
        touched.append(request_events.select("product_id"))
    if changes.line_changes is not None:
        checked = materialise(_static_line_checks(once_per_seq(changes.line_changes), orders))
        static_refusals.append(checked.where(F.col("_static").isNotNull())
                               .select("seq", F.lit(LINE_CHANGES).alias("source"), F.col("_static").alias("reason")))
        images = checked.where(F.col("_static").isNull())
        touched.append(images.select(F.col("before.product_id").alias("product_id")).where(F.col("product_id").isNotNull()))
        touched.append(images.select(F.col("after.product_id").alias("product_id")).where(F.col("product_id").isNotNull()))
    all_touched = touched[0]
    for t in touched[1:]:
        all_touched = all_touched.unionByName(t)
    free = materialise(_stock_free_products(product, product_events, all_touched))

    free_products = None
    if product_events is not None:
        flagged = _with_free(product_events, free)
        events.append(flagged.where(~F.col("_free")).select(*EVENT_COLUMNS))
        free_changes = flagged.where(F.col("_free"))
        decided.append(free_changes.select("seq", F.lit(PRODUCT_CHANGES).alias("source"), F.lit(True).alias("ok"),
                                           F.lit(None).cast("string").alias("reason")))
        free_products = (free_changes.groupBy("product_id")
                         .agg(F.max_by(F.struct("name", "price_cents"), "seq").alias("_last"))
                         .select("product_id", F.col("_last.name").alias("name"),
                                 as_price(F.col("_last.price_cents")).alias("current_price"),
                                 F.lit(None).cast("int").alias("qty_on_hand")))
    if changes.stock_requests is not None:
        flagged = _with_free(request_events, free)
        events.append(flagged.where(~F.col("_free")).select(*EVENT_COLUMNS))
        decided.append(flagged.where(F.col("_free")).select(
            "seq", F.lit(STOCK_REQUESTS).alias("source"), F.col("qty").isNotNull().alias("ok"),
            F.when(F.col("qty").isNull(), "null_quantity").alias("reason")))
    moves = None
    if checked is not None:
        line_events, moves = _line_events(checked, free)
        events.append(line_events)

    base = events[0]
    for e in events[1:]:
        base = base.unionByName(e)
    if moves is not None:
        moves = materialise(moves)
        base = base.unionByName(_move_events(moves, base.sparkSession.createDataFrame([], "seq bigint, assume boolean")))
    pinned = _pin(materialise(base), product, product_events)
    prepared = materialise(pinned.unionByName(_openings(pinned, product, lines)))
    folded = materialise(_fold_events(prepared)) if moves is None else _settle_moves(prepared, moves)

    outcomes = _outcomes(folded, static_refusals, decided)
    product_rows = (folded.where(F.col("rec") == "product")
                    .select("product_id", "name", as_price(F.col("price_cents")).alias("current_price"),
                            F.col("stock").alias("qty_on_hand")))
    if free_products is not None:
        product_rows = product_rows.unionByName(free_products)
    line_rows = (folded.where(F.col("rec") == "line")
                 .select("order_id", "product_id", "quantity", as_price(F.col("unit_cents")).alias("unit_price"),
                         "present"))
    log = price_change_log(changes.product_changes) if changes.product_changes is not None else None
    balances = folded.where((F.col("rec") == "outcome") & (F.col("lane") == F.lit(WHOLE))).select(
        "seq", "product_id", _source_of(F.col("etype")).alias("source"), "balance")
    return Applied(outcomes, product_rows, line_rows, log, balances)


def _source_of(etype: F.Column) -> F.Column:
    return (F.when(etype == "P", PRODUCT_CHANGES).when(etype.isin("R", "T"), STOCK_REQUESTS)
            .otherwise(LINE_CHANGES))


def _settle_moves(prepared: DataFrame, moves: DataFrame) -> DataFrame:
    """Fold with moved lines assumed applied, then refold until every move's verdict matches its assumption.

    ``prepared`` holds every event, both halves of each move (assumed
    applied) and the opening rows.  From the second round on only the ledgers
    holding a half of some move are folded again: all other ledgers never see
    an assumption, so their first results stand.  A verdict depends only on
    events before it, so each round settles at least the earliest open move.
    """
    is_half = F.col("etype").isin("X", "Y")
    halves = prepared.where(is_half)
    ledgers = materialise(halves.select("product_id", "lane").distinct())
    first = materialise(_fold_events(prepared))
    steady = first.join(ledgers, ["product_id", "lane"], "left_anti")
    involved = materialise(prepared.where(~is_half).join(ledgers, ["product_id", "lane"], "left_semi"))
    folded_moving = first.join(ledgers, ["product_id", "lane"], "left_semi")
    assumed = None
    while True:
        verdicts = (folded_moving.where((F.col("rec") == "outcome") & F.col("etype").isin("X", "Y"))
                    .groupBy("seq").agg(F.min(F.col("ok").cast("int")).cast("boolean").alias("decided")))
        previous = (moves.select("seq", F.lit(True).alias("assume")) if assumed is None else assumed)
        if previous.join(verdicts, "seq").where(F.col("assume") != F.col("decided")).limit(1).count() == 0:
            return steady.unionByName(folded_moving)
        assumed = materialise(verdicts.select("seq", F.col("decided").alias("assume")))
        refreshed = (halves.drop("assume").join(assumed, "seq", "left")
                     .withColumn("assume", F.coalesce(F.col("assume"), F.lit(True))).select(*EVENT_COLUMNS))
        folded_moving = materialise(_fold_events(involved.unionByName(refreshed)))


def _outcomes(folded: DataFrame, static_refusals: list[DataFrame], decided_rows: list[DataFrame]) -> DataFrame:
    rows = folded.where(F.col("rec") == "outcome")
    single = rows.where(~F.col("etype").isin("X", "Y")).select("seq", _source_of(F.col("etype")).alias("source"), "ok", "reason")
    moved = (rows.where(F.col("etype").isin("X", "Y")).groupBy("seq")
             .agg(F.min(F.col("ok").cast("int")).cast("boolean").alias("ok"),
                  F.min(F.when(~F.col("ok"), F.col("reason"))).alias("reason"))
             .select("seq", F.lit(LINE_CHANGES).alias("source"), "ok", "reason"))
    decided = single.unionByName(moved)
    for r in decided_rows:
        decided = decided.unionByName(r.select("seq", "source", "ok", "reason"))
    for r in static_refusals:
        decided = decided.unionByName(r.select("seq", "source", F.lit(False).alias("ok"), "reason"))
    return decided.select("seq", "source", F.when(F.col("ok"), "applied").otherwise("refused").alias("status"),
                          F.when(~F.col("ok"), F.col("reason")).alias("reason"))


def stock_movements(applied: Applied, product: DataFrame, times: DataFrame) -> DataFrame:
    """Every change that altered a product's stock, with the balance it left; ``times`` holds each change's ``seq`` and ``ts``.

    The balance before a row is that of the product's row before it, for the
    first one the loaded stock.  Products whose stock stays null have no rows.
    """
    known = F.struct("balance")
    walked = prior_value(applied.balances, ["product_id"], "seq", known, "_prior", "last")
    loaded = product.select("product_id", F.struct(F.col("qty_on_hand").alias("balance")).alias("_loaded"))
    before = F.coalesce("_prior", "_loaded")["balance"]
    moved = walked.join(loaded, "product_id", "left").where(~F.col("balance").eqNullSafe(before))
    return moved.join(times.distinct(), "seq").select("seq", "product_id", "source", "ts", (F.col("balance") - before).alias("delta"), "balance")


# -- merging the changed rows into the tables ---------------------------------------------------

def final_lines(lines: DataFrame, applied: Applied) -> DataFrame:
    """Order lines after the changes, with line totals."""
    touched = applied.line_rows.select("order_id", "product_id")
    kept = lines.select("order_id", "product_id", "quantity", "unit_price").join(
        touched, ["order_id", "product_id"], "left_anti")
    written = applied.line_rows.where(F.col("present")).select("order_id", "product_id", "quantity", "unit_price")
    merged = kept.unionByName(written)
    return merged.select("order_id", "product_id", "quantity", "unit_price",
                         money.line_total(F.col("unit_price"), F.col("quantity")).alias("line_total"))


def final_products(product: DataFrame, applied: Applied) -> DataFrame:
    """Product table after the changes: touched products take their closing rows."""
    changed = applied.product_rows
    kept = product.select("product_id", "name", "current_price", "qty_on_hand").join(
        changed.select("product_id"), "product_id", "left_anti")
    return kept.unionByName(changed.select("product_id", "name", "current_price", "qty_on_hand"))


def touched_orders(applied: Applied) -> DataFrame:
    return applied.line_rows.select("order_id").distinct()


def refresh_order_totals(orders: DataFrame, new_lines: DataFrame, applied: Applied) -> DataFrame:
    """Recompute totals of touched orders from their final lines; others keep theirs.

    An order whose last line was removed gets a null total.
    """
    touched = touched_orders(applied).withColumnRenamed("order_id", "_oid")
    recomputed = (new_lines.join(touched, F.col("order_id") == F.col("_oid"), "left_semi")
                  .groupBy(F.col("order_id").alias("_rid"))
                  .agg(money.order_total_sum(F.col("line_total")).alias("_total")))
    o = orders.join(touched.withColumn("_touched", F.lit(True)), F.col("order_id") == F.col("_oid"), "left")
    o = o.join(recomputed, F.col("order_id") == F.col("_rid"), "left")
    return o.select("order_id", "customer_id", "date_placed", "date_shipped",
                    F.when(F.col("_touched"), F.col("_total")).otherwise(F.col("order_total"))
                    .cast(schemas.ORDER_TOTAL).alias("order_total"))


def touched_report_keys(applied: Applied, product: DataFrame, orders: DataFrame,
                        new_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products and customers whose report rows an applied change may have altered."""
    line_products = applied.line_rows.select("product_id")
    # A buyer row depends on the product's name and lines only: stock and price
    # movements leave it as it is, so only new or renamed products join the keys.
    before = product.select("product_id", F.col("name").alias("_old_name"), F.lit(True).alias("_existed"))
    named = (applied.product_rows.select("product_id", "name").join(before, "product_id", "left")
             .where(F.col("_existed").isNull() | ~F.col("name").eqNullSafe(F.col("_old_name")))
             .select("product_id"))
    products = line_products.unionByName(named).distinct()
    line_customers = (touched_orders(applied).join(orders.select("order_id", "customer_id"), "order_id")
                      .select("customer_id"))
    buyers_of_renamed = (new_lines.join(named, "product_id", "left_semi").select("order_id").distinct()
                         .join(orders.select("order_id", "customer_id"), "order_id").select("customer_id"))
    customers = line_customers.unionByName(buyers_of_renamed).where(F.col("customer_id").isNotNull()).distinct()
    return products, customers


def product_buyer_rows(keys: DataFrame, products: DataFrame, lines: DataFrame, orders: DataFrame,
                       customer: DataFrame) -> DataFrame:
    """Buyer rows of the given products, computed from the current tables."""
    scoped_products = products.join(keys.select("product_id").distinct(), "product_id", "left_semi")
    scoped_lines = lines.join(keys.select("product_id").distinct(), "product_id", "left_semi")
    return reports.product_buyers(scoped_products, scoped_lines, orders, customer)


def customer_purchase_rows(keys: DataFrame, customer: DataFrame, orders: DataFrame, lines: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Purchase rows of the given customers, computed from the current tables."""
    scoped_customers = customer.join(keys.select("customer_id").distinct(), "customer_id", "left_semi")
    scoped_orders = orders.join(keys.select("customer_id").distinct(), "customer_id", "left_semi")
    scoped_lines = lines.join(scoped_orders.select("order_id"), "order_id", "left_semi")
    return reports.customer_purchases(scoped_customers, scoped_orders, scoped_lines, products)


def write_applied(out: NextVersion, applied: Applied) -> None:
    """Bring the stored tables and both stored reports up to date with applied changes.

    Only rows that differ from the stored ones are written, and with them the
    totals of their orders and the report rows of their products and customers.
    """
    product, lines, customer = out.read("product"), out.read("order_line"), out.read("customer")
    changed_lines = materialise(_differing(applied.line_rows, lines, ["order_id", "product_id"], ["quantity", "unit_price"]))
    changed_products = materialise(_differing(applied.product_rows.withColumn("present", F.lit(True)), product, ["product_id"],
                                        ["name", "current_price", "qty_on_hand"]).drop("present"))
    applied = replace(applied, line_rows=changed_lines, product_rows=changed_products)
    total = money.line_total(F.col("unit_price"), F.col("quantity")).alias("line_total")
    new_lines = out.change("order_line", changed_lines.select("order_id", "product_id"),
                           changed_lines.where("present").drop("present").select("*", total))
    touched = touched_orders(applied)
    new_orders = out.change("order", touched, refresh_order_totals(out.read("order").join(touched, "order_id", "left_semi"), new_lines, applied))
    new_products = out.change("product", changed_products.select("product_id"), changed_products)
    product_keys, customer_keys = map(materialise, touched_report_keys(applied, product, new_orders, new_lines))
    out.change("product_buyers", product_keys.select(F.col("product_id").alias("productID")),
               product_buyer_rows(product_keys, new_products, new_lines, new_orders, customer))
    out.change("customer_purchases", customer_keys.select(F.col("customer_id").alias("ID")),
               customer_purchase_rows(customer_keys, customer, new_orders, new_lines, new_products))


def _differing(rows: DataFrame, stored: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Rows whose presence or values differ from those stored under the same keys."""
    old = stored.select(*keys, F.struct(*values).alias("_old"))
    same = F.when(F.col("present"), F.struct(*values).eqNullSafe(F.col("_old"))).otherwise(F.col("_old").isNull())
    return rows.join(old, keys, "left").where(~same).select(*keys, *values, "present")


def decide_stock_requests(requests: DataFrame, product: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per-request stock decisions in seq order per product, with the balance after each.

    Requests of products with a null or no opening stock are all accepted and
    their balance stays null.  So are those of products whose stock never falls
    below zero when everything is accepted: their balance is a running sum.
    Requests of products that run short are decided in ``ranges`` of seq at the
    same time (:mod:`tillroll.operators.shortage`), so that one product with most
    of the requests still spreads over many tasks.
    """
    sr = once_per_seq(requests).where(F.col("kind").isin("reserve", "return"))
    stocked = product.where(F.col("qty_on_hand").isNotNull()).select(F.col("product_id").alias("_sp"),
                                                                    F.col("qty_on_hand").alias("_open"))
    # Stored once, since every step below reads it.
    flagged = materialise(sr.join(stocked, F.col("product_id") == F.col("_sp"), "left").select("seq", "product_id", "kind", "quantity", "_open"))
    status = F.when(F.col("quantity").isNull(), "refused").otherwise("accepted").alias("status")
    free = (flagged.where(F.col("_open").isNull())
            .select("seq", "product_id", status, F.lit(None).cast("int").alias("balance")))
    signed = F.when(F.col("kind") == "reserve", -F.col("quantity")).otherwise(F.col("quantity")).cast("long")
    moves = flagged.where(F.col("_open").isNotNull()).select(
        "seq", "product_id", "kind", "quantity", "_open", F.coalesce(signed, F.lit(0)).alias("delta"))
    walked = materialise(inventory.running_stock(moves, ranges).withColumn("balance", F.col("_open") + F.col("moved")))
    short = walked.where(F.col("balance") < 0).select("product_id").distinct()
    free = free.unionByName(walked.join(short, "product_id", "left_anti").select(
        "seq", "product_id", status, F.col("balance").cast("int").alias("balance")))
    decided = shortage.decide_short_products(walked.join(short, "product_id", "left_semi"), ranges)
    return decided.unionByName(free)
