"""Master-data and void jobs over a folder of store tables.

Jobs that change several tables commit them together under their target
folder and never write over their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import maintenance
from stockflow.session import work_root
from stockflow.sources.published import Batch
from stockflow.sources.tables import StoreTables


def process_void_requests(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Decide every void request and publish the next line tables and the decision log."""
    tables = StoreTables(spark, tables_dir)
    target = target or work_root(spark, "voids")
    decisions = maintenance.void_decisions(tables.void_requests, tables.staff, tables.invoice_lines, tables.receipt_lines)
    batch = Batch(spark, target)
    decided = batch.write("decisions", decisions)
    batch.write("invoice_lines", maintenance.without_voided(tables.invoice_lines, decided, "sale"))
    batch.write("receipt_lines", maintenance.without_voided(tables.receipt_lines, decided, "receipt"))
    batch.commit()
    return decided


def void_lines_restock(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return maintenance.void_lines_restock(
        tables.void_requests, tables.staff, tables.invoice_lines, tables.receipt_lines, tables.products
    )


def apply_item_changes(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Apply the item change log; publish the next products, the refusals and both
    line tables with renamed barcodes carried over."""
    tables = StoreTables(spark, tables_dir)
    target = target or work_root(spark, "item_changes")
    products, refused, renames = maintenance.apply_item_changes(tables.item_changes, tables.products, tables.staff)
    batch = Batch(spark, target)
    changed = batch.write("products", products)
    batch.write("refused", refused)
    batch.write("invoice_lines", maintenance.cascade_barcodes(tables.invoice_lines, renames))
    batch.write("receipt_lines", maintenance.cascade_barcodes(tables.receipt_lines, renames))
    batch.commit()
    return changed


def authorize_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return maintenance.authorize_changes(tables.item_changes, tables.void_requests, tables.staff)
