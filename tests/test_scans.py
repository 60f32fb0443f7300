"""Scan admission and cart folding against a sequential model of the till."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from stockflow.operators import ledger, scans
from stockflow.operators.ledger import INVENTORY_LEDGER_SQL
from stockflow.sources.tables import StoreTables
from tests.compare import data_dir, duck


def quantity(text):
    m = re.match(r"^[ \t\n\r\x0b\x0c]*([+-]?[0-9]+)", text or "")
    q = int(m.group(1)) if m else 0
    return 1 if q == 0 else q


def model_carts(folder):
    con = duck(folder)
    stock = {}
    for barcode, price, cost, s in con.execute(
            f"SELECT barcode, selling_price, unit_cost, current_stock FROM ({INVENTORY_LEDGER_SQL}) ORDER BY barcode").fetchall():
        stock.setdefault(barcode.rstrip(" ").lower(), (barcode, price, cost, s))
    seen, events = set(), []
    for r in pq.read_table(f"{folder}/scan_log.parquet").to_pylist():
        if r["scan_id"] not in seen:
            seen.add(r["scan_id"])
            events.append(r)
    events.sort(key=lambda r: (r["ts"], r["scan_id"]))
    carts = {}
    for e in events:
        lines = carts.setdefault(e["cart_id"], {})
        code = e["barcode"].strip(" \t\r\n") if e["barcode"] is not None else None
        key = code.rstrip(" ").lower() if code is not None else None
        if e["action"] == "clear":
            lines.clear()
        elif e["action"] == "add":
            if code is None or len(code) < 4 or key not in stock or stock[key][3] <= 0:
                continue
            if key in lines:
                lines[key][1] += quantity(e["qty"])
            else:
                lines[key] = [stock[key], quantity(e["qty"])]
        elif e["action"] == "set_qty" and key in lines:
            lines[key][1] = quantity(e["qty"])
        elif e["action"] == "remove" and key in lines:
            del lines[key]
    out = set()
    for cart, lines in carts.items():
        for pos, (product, qty) in enumerate(lines.values(), start=1):
            out.add((cart, product[0], pos, qty, product[1], product[2]))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_carts_match_sequential_model(spark, scale):
    folder = data_dir(scale)
    tables = StoreTables(spark, folder)
    book = ledger.inventory_ledger(tables.products, tables.receipt_lines, tables.invoice_lines)
    got = {tuple(r) for r in scans.build_carts(tables.scan_log, book).collect()}
    assert got == model_carts(folder)


def test_cart_edits_in_order(spark):
    # Made-up till session: add A×2, add B×1, add A×3, set B to 0, remove A, set A to 9, add A×1.
    book = spark.createDataFrame(
        [("AAAA1", "A", 5, 3, 10), ("BBBB2", "B", 7, 4, 10)],
        "barcode string, item_name string, selling_price int, unit_cost int, current_stock long",
    ).selectExpr("barcode", "item_name", "cast(selling_price as decimal(12,2)) selling_price",
                 "cast(unit_cost as decimal(12,2)) unit_cost", "current_stock")
    rows = [("add", "AAAA1", "2"), ("add", "BBBB2", "1"), ("add", "aaaa1 ", "3"), ("set_qty", "BBBB2", "0"),
            ("remove", "AAAA1", None), ("set_qty", "AAAA1", "9"), ("add", "AAAA1", "1")]
    log = spark.createDataFrame(
        [(i, f"2024-01-01 10:00:{i:02d}", "c1", b, a, q) for i, (a, b, q) in enumerate(rows, start=1)],
        "scan_id long, ts string, cart_id string, barcode string, action string, qty string",
    ).selectExpr("scan_id", "cast(ts as timestamp) ts", "cart_id", "barcode", "action", "qty")
    lines = sorted((r.position, r.barcode, r.qty) for r in scans.build_carts(log, book).collect())
    assert lines == [(1, "BBBB2", 1), (2, "AAAA1", 1)]
    (total,) = scans.cart_totals(scans.build_carts(log, book)).collect()
    assert (str(total.subtotal), str(total.profit), total.units, total.lines) == ("12.00", "5.00", 2, 2)
