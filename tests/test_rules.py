"""Store rules on small made-up tables, one case per rule that is easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockflow.functions.numbers import margin_pct
from stockflow.operators import catalog, dashboard, ledger, maintenance, reports
from stockflow.sources.schemas import INVOICE_LINES, PRODUCTS, RECEIPT_LINES, STAFF, SUPPLIERS

D = Decimal
DAY = dt.date(2025, 3, 7)


def products(spark, rows):
    """Made-up catalogue rows: (id, barcode, name, category, cost, price, level, active)."""
    full = [(i, b, None, n, c, "pcs", None, D(cost), D(price), lvl, act, None, None)
            for i, b, n, c, cost, price, lvl, act in rows]
    return spark.createDataFrame(full, PRODUCTS)


def sales(spark, rows):
    """Made-up sale lines: (id, invoice, date, barcode, name, category, qty, price, cost)."""
    full = []
    for i, inv, d, b, n, c, q, price, cost in rows:
        price, cost = D(price), D(cost)
        full.append((i, inv, d, b, n, c, q, price, cost, q * price, q * cost, q * (price - cost), None, None))
    return spark.createDataFrame(full, INVOICE_LINES)


def receipts(spark, rows):
    """Made-up receipt lines: (id, reference, date, barcode, qty, cost)."""
    full = [(i, ref, d, b, "x", None, q, D(c), q * D(c), None, None, None) for i, ref, d, b, q, c in rows]
    return spark.createDataFrame(full, RECEIPT_LINES)


def test_negative_stock_is_out_and_lowers_value(spark):
    p = products(spark, [(1, "A1", "Nails", "Hardware", "10.00", "12.00", 5, True)])
    r = receipts(spark, [(1, "PO-1", DAY, "A1", 2, "4.00")])
    s = sales(spark, [(1, "INV-1", DAY, "a1 ", "Nails", "Hardware", 5, "12.00", "10.00")])
    (row,) = ledger.inventory_ledger(p, r, s).collect()
    assert (row.current_stock, row.inventory_value, row.status) == (-3, D("-30.00"), "out")


def test_stock_at_level_is_low_and_null_level_never_alerts(spark):
    p = products(spark, [(1, "A", "a", "c", "1", "2", 5, True), (2, "B", "b", "c", "1", "2", None, True),
                         (3, "C", "c", "c", "1", "2", None, True)])
    r = receipts(spark, [(1, "PO", DAY, "A", 5, "1"), (2, "PO", DAY, "B", 5, "1")])
    s = sales(spark, [])
    book = ledger.inventory_ledger(p, r, s)
    assert {r.barcode: r.status for r in book.collect()} == {"A": "low", "B": "ok", "C": "out"}
    assert [r.barcode for r in dashboard.stock_alerts(book).collect()] == ["A"]
    (summary,) = dashboard.inventory_summary(book).collect()
    assert (summary.low_stock, summary.out_of_stock) == (1, 1)


def test_recent_days_include_the_boundary_and_the_future(spark):
    s = sales(spark, [(i, f"INV-{i}", DAY + dt.timedelta(days=d), "A", "a", "c", 1, "2", "1")
                      for i, d in enumerate([-8, -7, 0, 1])])
    days = sorted(r.date for r in dashboard.recent_daily_sales(s, DAY, 7).collect())
    assert days == [DAY - dt.timedelta(days=7), DAY, DAY + dt.timedelta(days=1)]
    assert [r.day for r in dashboard.recent_daily_sales(s, DAY, 7).orderBy("date").collect()][1] == "Mar 07"


def test_supplier_with_only_inactive_items_disappears(spark):
    sup = spark.createDataFrame([(1, "None Co", None, None, None, None), (2, "Old Co", None, None, None, None),
                                 (3, "Mixed Co", None, None, None, None), (4, "mixed co ", None, None, None, None)],
                                SUPPLIERS)
    rows = [(1, "A", "a", "c", "1", "2", 0, False), (2, "B", "b", "c", "1", "2", 0, True),
            (3, "C", "c", "c", "1", "2", 0, None)]
    p = products(spark, rows).withColumn(
        "supplier", F.when(F.col("id") == 1, "Old Co").when(F.col("id") == 2, "MIXED CO").otherwise("Mixed Co"))
    counts = {r.id: r.item_count for r in catalog.supplier_item_counts(sup, p).collect()}
    assert counts == {1: 0, 3: 1, 4: 1}


def test_reports_use_the_line_name_and_category(spark):
    s = sales(spark, [(1, "I1", DAY, "A", "Old name", "Tools", 1, "10", "5"),
                      (2, "I2", DAY, "a", "New name", "tools ", 1, "10", "5"),
                      (3, "I2", DAY, "B", "Other", None, 1, "3", "1")])
    top = [(r.barcode, r.item_name) for r in reports.top_sellers(s, DAY, DAY).collect()]
    assert top == [("A", "New name"), ("A", "Old name"), ("B", "Other")]
    cats = {r.category: r.transactions for r in dashboard.category_report(s).collect()}
    assert cats == {"Tools": 2, None: 1}


def test_item_search_wildcards_but_row_search_is_literal(spark):
    p = products(spark, [(1, "X1", "abc", "c", "1", "2", 0, True), (2, "X2", "a_c", "c", "1", "2", 0, True)])
    assert {r.id for r in catalog.search_items(p, "a_c").collect()} == {1, 2}
    assert {r.id for r in catalog.search_items(p, "0").collect()} == {1, 2}
    book = ledger.inventory_ledger(p, receipts(spark, []), sales(spark, []))
    assert [r.barcode for r in catalog.search_rows(book, "a_c").collect()] == ["X2"]


def test_margin_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("49.00"), D("400.00")), (D("-49.00"), D("400.00")), (D("5.00"), D("0.00"))],
                               "profit decimal(22,2), sales decimal(22,2)")
    got = [r.m for r in df.select(margin_pct("profit", "sales").alias("m")).collect()]
    assert got == [D("12.3"), D("-12.3"), D("0.0")]


def test_roles_sort_in_declared_order(spark):
    staff = spark.createDataFrame([(1, "zed", "z", "cashier", True, None, None), (2, "amy", "a", "staff", None, None, None),
                                   (3, "bob", "b", "admin", False, None, None)], STAFF)
    rows = sorted(catalog.staff_directory(staff).collect(), key=lambda r: r.position)
    assert [(r.role_label, r.status, r.initial) for r in rows] == [
        ("Admin", "Inactive", "B"), ("Staff", "Inactive", "A"), ("Cashier", "Active", "Z")]


def test_ties_at_the_limit_take_the_lowest_barcodes(spark):
    s = sales(spark, [(i, f"I{i}", DAY, f"B{i:02d}", "x", "c", 1, "5", "1") for i in range(11, 0, -1)])
    assert [r.barcode for r in reports.top_sellers(s, DAY, DAY, 10).collect()] == [f"B{i:02d}" for i in range(1, 11)]


def test_filters_apply_together(spark):
    p = products(spark, [(1, "A", "a", "Tools", "1", "2", 10, True), (2, "B", "b", "Tools", "1", "2", 0, True),
                         (3, "C", "c", "Food", "1", "2", 10, True)])
    r = receipts(spark, [(1, "P", DAY, "A", 5, "1"), (2, "P", DAY, "B", 5, "1"), (3, "P", DAY, "C", 5, "1")])
    book = ledger.inventory_ledger(p, r, sales(spark, []))
    assert [x.barcode for x in catalog.filter_ledger(book, "Tools", "low").collect()] == ["A"]
    assert catalog.filter_ledger(book, "tools").count() == 0


def test_purchases_count_lines_and_invoices_count_per_category(spark):
    r = receipts(spark, [(1, "PO-1", DAY, "A", 1, "2"), (2, "PO-1", DAY, "B", 1, "2"), (3, "PO-1", DAY, "C", -1, "2")])
    (row,) = reports.purchase_summary(r, DAY, DAY).collect()
    assert (row.total_purchased, row.transactions) == (D("2.00"), 3)
    s = sales(spark, [(1, "I1", DAY, "A", "a", "Tools", 1, "2", "1"), (2, "I1", DAY, "B", "b", "Food", 1, "2", "1")])
    assert {x.category: x.transactions for x in dashboard.category_report(s).collect()} == {"Tools": 1, "Food": 1}
    assert [x.txns for x in reports.daily_sales(s, DAY, DAY).collect()] == [1]


def test_adding_the_barcode_of_an_inactive_item_is_refused(spark):
    p = products(spark, [(1, "KEEP1", "old", "c", "1", "2", 0, False)])
    staff = spark.createDataFrame([(9, "Ann", "ann", "admin", True, None, None)], STAFF)
    changes = spark.createDataFrame(
        [(1, 9, dt.datetime(2025, 1, 1), "add", None, "keep1 ", None, "new", "c", "pcs", None, "1", "2", "0")],
        "seq long, actor_id long, changed_at timestamp, action string, id long, barcode string, item_id string,"
        " item_name string, category string, unit string, supplier string, unit_cost string,"
        " selling_price string, reorder_level string")
    nxt, refused, _ = maintenance.apply_item_changes(changes, p, staff)
    assert nxt.count() == 1
    assert [r.reason for r in refused.collect()] == ["duplicate_barcode"]


def test_staff_username_clashes_are_refused_without_trace(spark):
    staff = spark.createDataFrame([(1, "Ann", "ann", "admin", True, None, None), (2, "Bob", "bob", "staff", None, None, None)],
                                  STAFF)
    # Made-up batch: a harmless edit, a clash with another member, a clash with an earlier batch row.
    batch = spark.createDataFrame([
        (1, "edit", 1, "ANN", "ann", "cashier"), (2, "edit", 2, "Bob", "Ann", "staff"),
        (3, "add", 12, "Zed", "zed", "cashier"), (5, "add", 10, "New", "new", "staff"),
        (6, "add", 11, "New2", "NEW", "staff"), (7, "edit", 1, "Ann", "zed", "admin"),
    ], "seq long, action string, id long, name string, username string, role string")
    out = {r.id: (r.name, r.username, r.role, r.is_active) for r in maintenance.apply_staff_changes(staff, batch).collect()}
    assert out == {1: ("ANN", "ann", "cashier", True), 2: ("Bob", "bob", "staff", None),
                   10: ("New", "new", "staff", True), 12: ("Zed", "zed", "cashier", True)}
