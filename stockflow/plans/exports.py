"""Export and audit jobs: formatted ledger files, invoice slips, data quality, typed scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import exports, ledger, quality
from stockflow.plans import params
from stockflow.session import work_root
from stockflow.sources.tables import StoreTables, load_table


def export_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Format the full ledger for display and write CSV and JSON copies under target."""
    tables = StoreTables(spark, tables_dir)
    target = target or work_root(spark, "ledger_export")
    report = exports.export_report(
        ledger.inventory_ledger(tables.products, tables.receipt_lines, tables.invoice_lines)
    )
    paths = exports.write_report(report, target)
    return spark.read.schema(report.schema).json(paths["json"])


def export_invoice_slips(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return exports.render_slips(tables.invoice_lines, tables.staff, tables.store_settings, params.AS_OF)


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = StoreTables(spark, tables_dir)
    return quality.audit_constraints(t.products, t.receipt_lines, t.invoice_lines, t.staff, t.suppliers, t.store_settings)


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products files read with their declared schema."""
    return load_table(spark, "products", StoreTables(spark, tables_dir).path("products"))
