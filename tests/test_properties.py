"""Laws that tie the jobs together: posting then voiding restores stock, renames keep it."""

from __future__ import annotations

from stockflow.operators import ledger, maintenance
from stockflow.sources.tables import StoreTables
from tests.compare import data_dir


def stock_by_id(products, receipts, sales):
    book = ledger.inventory_ledger(products, receipts, sales)
    ids = products.select("id", "barcode")
    return {r.id: r.current_stock for r in book.join(ids, "barcode").collect()}


def test_a_cascaded_rename_keeps_each_products_stock(spark):
    t = StoreTables(spark, data_dir("sf0.01"))
    products, _, renames = maintenance.apply_item_changes(t.item_changes, t.products, t.staff)
    assert renames.count() > 0
    sales = maintenance.cascade_barcodes(t.invoice_lines, renames)
    receipts = maintenance.cascade_barcodes(t.receipt_lines, renames)
    before = stock_by_id(t.products, t.receipt_lines, t.invoice_lines)
    after = stock_by_id(products, receipts, sales)
    still_active = {r.id for r in products.filter("is_active").collect()}
    assert {i: s for i, s in before.items() if i in still_active} == {i: after[i] for i in before if i in still_active}
