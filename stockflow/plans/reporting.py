"""Dashboard, ledger and report jobs over a folder of store tables.

Each function takes (spark, tables_dir), reads the tables it needs with their
declared schemas and returns the result DataFrame, unevaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import dashboard, ledger, reports, stock_review
from stockflow.plans import params
from stockflow.session import work_root
from stockflow.sources.published import publish, read_current
from stockflow.sources.tables import StoreTables


def _ledger(tables: StoreTables) -> DataFrame:
    return ledger.inventory_ledger(tables.products, tables.receipt_lines, tables.invoice_lines)


def inventory_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ledger(StoreTables(spark, tables_dir))


def publish_inventory_ledger(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Derive the ledger and publish it as the next version of the ledger table.

    The new version becomes current only after its write has committed; the
    result is read back from the published table.
    """
    target = target or work_root(spark, "inventory_ledger")
    publish(_ledger(StoreTables(spark, tables_dir)), target)
    return read_current(spark, target)


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.sales_totals(StoreTables(spark, tables_dir).invoice_lines)


def today_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.today_sales(StoreTables(spark, tables_dir).invoice_lines, params.AS_OF)


def inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.inventory_summary(_ledger(StoreTables(spark, tables_dir)))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return dashboard.dashboard_kpis(_ledger(tables), tables.invoice_lines, params.AS_OF)


def recent_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.recent_daily_sales(
        StoreTables(spark, tables_dir).invoice_lines, params.AS_OF, params.TREND_DAYS
    )


def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.category_report(StoreTables(spark, tables_dir).invoice_lines)


def stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.stock_alerts(_ledger(StoreTables(spark, tables_dir)), params.ALERT_K)


def recent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.recent_sales(StoreTables(spark, tables_dir).invoice_lines, params.RECENT_K)


def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = reports.filter_period(
        StoreTables(spark, tables_dir).invoice_lines, params.AS_OF, preset=params.PERIOD_PRESET
    )
    return lines.select("id", "invoice_no", "date", "barcode", "qty_sold", "total_sales", "profit")


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.period_summary(
        StoreTables(spark, tables_dir).invoice_lines, params.START, params.END
    )


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_sales(StoreTables(spark, tables_dir).invoice_lines, params.START, params.END)


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_performance(
        StoreTables(spark, tables_dir).invoice_lines, params.START, params.END
    )


def purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.purchase_summary(
        StoreTables(spark, tables_dir).receipt_lines, params.START, params.END
    )


def top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_sellers(
        StoreTables(spark, tables_dir).invoice_lines, params.START, params.END, params.TOP_K
    )


def running_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = reports.daily_sales(StoreTables(spark, tables_dir).invoice_lines, params.START, params.END)
    return reports.running_sales(daily)


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return reports.monthly_summary(tables.invoice_lines, tables.receipt_lines)


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = StoreTables(spark, tables_dir).invoice_lines
    return reports.chart_series(
        reports.daily_sales(lines, params.START, params.END),
        reports.category_performance(lines, params.START, params.END),
    )


def stock_value_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_review.stock_value_by_category(_ledger(StoreTables(spark, tables_dir)))


def dead_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return stock_review.dead_stock(_ledger(tables), tables.invoice_lines, params.AS_OF, params.DEAD_STOCK_DAYS)
