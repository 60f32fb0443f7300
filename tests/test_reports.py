"""Batch views against the SQL that states what each computes, on two table sets."""

from __future__ import annotations

import datetime as dt

import pytest

from stockflow.operators import  ledger
from stockflow.operators import exports as export_ops
from stockflow.plans import exports
from stockflow.plans import params, reporting
from tests.compare import data_dir, duck


def fmt(sql, **extra):
    return sql.format(**{**params.SQL_PARAMS, **extra})


LEDGER = ledger.INVENTORY_LEDGER_SQL
YEAR = params.AS_OF.year


def test_laws_hold(spark):
    folder = data_dir("sf0.001")
    summary = reporting.period_summary(spark, folder).first()
    assert summary.sales - summary.cost == summary.profit
    daily = reporting.daily_sales(spark, folder)
    assert sum(r.sales for r in daily.collect()) == summary.sales
    running = reporting.running_sales(spark, folder).orderBy("date").collect()
    assert running[-1].running_sales == summary.sales
    categories = reporting.category_performance(spark, folder).collect()
    assert sum(r.sales for r in categories) == summary.sales


def test_repartitioning_changes_nothing(spark):
    from stockflow.sources.tables import StoreTables
    t = StoreTables(spark, data_dir("odd"))
    a = ledger.inventory_ledger(t.products, t.receipt_lines, t.invoice_lines)
    b = ledger.inventory_ledger(t.products.repartition(7), t.receipt_lines.repartition(3, "barcode"),
                                t.invoice_lines.repartition(11))
    assert sorted(a.collect()) == sorted(b.collect())


def test_slips_have_contiguous_lines_per_invoice(spark):
    from pyspark.sql import functions as F
    folder = data_dir("odd")
    slips = exports.export_invoice_slips(spark, folder)
    per_invoice = slips.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("lo"), F.max("line_no").alias("hi"),
        F.countDistinct("line_no").alias("d"))
    lines = duck(folder).execute("SELECT invoice_no, count(*) FROM invoice_lines GROUP BY 1").fetchall()
    expected = {inv: 4 + n for inv, n in lines}
    got = {r.invoice_no: (r.n, r.lo, r.hi, r.d) for r in per_invoice.collect()}
    assert got == {inv: (n, 1, n, n) for inv, n in expected.items()}


def test_a_slip_as_it_is_printed(spark):
    # Made-up sale of two items by a known cashier, and one line of which little is known.
    at = dt.datetime(2025, 3, 2, 14, 5)
    rows = [(7, "INV-1", "Rice 5 kg", 2, "250.00", "500.00", 1, at), (9, "INV-1", "Carry bag", -1, "1.50", "-1.50", 1, at),
            (8, "INV-2", None, 1, "3.00", "3.00", None, None)]
    lines = spark.createDataFrame(rows, "id long, invoice_no string, item_name string, qty_sold int, price string, sum string, cashier_id long, created_at timestamp")
    lines = lines.selectExpr("*", "CAST(price AS DECIMAL(12,2)) AS selling_price", "CAST(sum AS DECIMAL(12,2)) AS total_sales")
    staff = spark.createDataFrame([(1, "Ana")], "id long, name string")
    settings = spark.createDataFrame([("store_name", "Corner")], "setting_key string, setting_value string")
    slips = export_ops.render_slips(lines, staff, settings, dt.date(2025, 12, 31), "$").orderBy("invoice_no", "line_no").collect()
    assert "\n".join(r.text for r in slips) == """\
INV-1  2025-03-02 14:05
   Qty          Each        Amount  Item
     2       $250.00       $500.00  Rice 5 kg
    -1         $1.50        $-1.50  Carry bag
     1                     $498.50  Sum
Ana, Corner, 2025
INV-2
   Qty          Each        Amount  Item
     1         $3.00         $3.00  
     1                       $3.00  Sum
Corner, 2025"""
