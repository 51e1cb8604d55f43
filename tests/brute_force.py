"""Plain-Python sequential applier of changes, used only by tests as an independent check.

It walks every change of all three streams in one loop by ascending seq and
keeps the whole state in dictionaries, the way one statement per change
would, with no partitioning at all.
"""

from __future__ import annotations

from decimal import Decimal


def apply_sequentially(products, lines, orders, product_changes, line_changes, stock_requests):
    """products: {pid: [name, price, stock]}; lines: {(oid, pid): [qty, price]}; orders: set of ids.

    Change rows are dicts shaped like the stream tables.  Returns
    (outcomes {seq: (source, status)}, products, lines).
    """
    products = {k: list(v) for k, v in products.items()}
    lines = {k: list(v) for k, v in lines.items()}
    events = {}
    for r in product_changes:
        events[r["seq"]] = ("product_changes", r)
    for r in line_changes:
        events[r["seq"]] = ("line_changes", r)
    for r in stock_requests:
        events[r["seq"]] = ("stock_requests", r)
    outcomes = {}

    def take(pid, q):
        stock = products[pid][2]
        if stock is None:
            return True
        if stock - q < 0:
            return False
        products[pid][2] = stock - q
        return True

    def give(pid, q):
        if products[pid][2] is not None:
            products[pid][2] += q

    for seq in sorted(events):
        source, r = events[seq]
        ok = True
        if source == "product_changes":
            a = r["after"]
            products[a["product_id"]] = [a["name"], a["current_price"], a["qty_on_hand"]]
        elif source == "stock_requests":
            pid, q = r["product_id"], r["quantity"]
            if q is None:
                ok = False
            elif pid in products:
                if r["kind"] == "reserve":
                    ok = take(pid, q)
                else:
                    give(pid, q)
        else:
            op, b, a = r["op"], r["before"], r["after"]
            old = (b["order_id"], b["product_id"]) if b is not None else None
            new = (a["order_id"], a["product_id"]) if a is not None else None
            qty = (a["quantity"] if a["quantity"] is not None else 1) if a is not None else None
            if op in ("update", "delete") and (old is None or old not in lines):
                ok = False
            elif op in ("insert", "update") and (new is None or new[0] not in orders or new[1] not in products):
                ok = False
            elif op in ("insert", "update") and new in lines and new != old:
                ok = False
            else:
                stored = lines.get(old) if old is not None else None
                if op == "delete":
                    del lines[old]
                    give(old[1], stored[0])
                elif op == "insert":
                    ok = take(new[1], qty)
                    if ok:
                        lines[new] = [qty, products[new[1]][1]]
                else:
                    if old[1] == new[1]:
                        net = qty - stored[0]
                        if net > 0:
                            ok = take(new[1], net)
                        else:
                            give(new[1], -net)
                    else:
                        ok = take(new[1], qty)
                        if ok:
                            give(old[1], stored[0])
                    if ok:
                        del lines[old]
                        lines[new] = [qty, products[new[1]][1]]
        outcomes[seq] = (source, "applied" if ok else "refused")
    return outcomes, products, lines


def line_total(price, qty):
    if price is None or qty is None:
        return None
    return (Decimal(price) * qty).quantize(Decimal("0.01"))
