"""Till jobs over the scan log: lookups, admissions and carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import ledger, scans
from stockflow.sources.tables import StoreTables


def _ledger(tables: StoreTables) -> DataFrame:
    return ledger.inventory_ledger(tables.products, tables.receipt_lines, tables.invoice_lines)


def admit_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return scans.admit_scans(tables.scan_log, _ledger(tables))


def lookup_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return scans.lookup_barcodes(tables.scan_log, _ledger(tables))


def build_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return scans.build_carts(tables.scan_log, _ledger(tables))


def cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return scans.cart_totals(scans.build_carts(tables.scan_log, _ledger(tables)))
