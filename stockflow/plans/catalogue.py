"""Catalogue, staff and document views over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import catalog, documents, ledger
from stockflow.plans import params
from stockflow.sources.tables import StoreTables


def _ledger(tables: StoreTables) -> DataFrame:
    return ledger.inventory_ledger(tables.products, tables.receipt_lines, tables.invoice_lines)


def item_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.item_margins(StoreTables(spark, tables_dir).products)


def active_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.active_categories(StoreTables(spark, tables_dir).products)


def search_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.search_items(StoreTables(spark, tables_dir).products, params.SEARCH_TEXT)


def filter_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = catalog.filter_ledger(
        _ledger(StoreTables(spark, tables_dir)), params.LEDGER_CATEGORY, params.LEDGER_STATUS
    )
    return rows.select("barcode", "category", "current_stock", "status")


def search_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.search_rows(_ledger(StoreTables(spark, tables_dir)), params.ROW_SEARCH_TEXT)


def fetch_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    rows = catalog.fetch_by_id(tables.products, tables.item_changes)
    return rows.select("id", "barcode", "item_name", "is_active")


def supplier_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return catalog.supplier_item_counts(tables.suppliers, tables.products)


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.clean_products(StoreTables(spark, tables_dir).item_changes)


def staff_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.staff_directory(StoreTables(spark, tables_dir).staff)


def reorder_alerts_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.reorder_alerts_by_supplier(_ledger(StoreTables(spark, tables_dir)))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return documents.invoice_totals(tables.invoice_lines, tables.staff)


def purchase_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.purchase_order_totals(StoreTables(spark, tables_dir).receipt_lines)


def invoice_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return documents.invoice_detail(tables.invoice_lines, tables.staff)


def sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return documents.sales_history(tables.invoice_lines, tables.staff, params.HISTORY_K)


def receipt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return documents.receipt_history(tables.receipt_lines, tables.staff, params.HISTORY_K)


def attach_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    totals = documents.invoice_totals(tables.invoice_lines, tables.staff)
    return documents.attach_settings(totals.select("invoice_no"), tables.store_settings)


def invoice_number_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.invoice_number_audit(StoreTables(spark, tables_dir).invoice_lines)
