"""Dashboard figures: all-time and daily sales, inventory summary, alerts, recent lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import day_label
from stockflow.functions.text import match_key
from stockflow.operators.common import money_sum, name_groups, rank_rows, stack_rows, top_k
from stockflow.operators.ledger import INVENTORY_LEDGER_SQL


def sales_totals(invoice_lines: DataFrame) -> DataFrame:
    """One row: total_sales and total_profit over every sale line; zeros when empty."""
    return invoice_lines.agg(
        money_sum("total_sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
    )


def today_sales(invoice_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: sales and profit on one business date; zeros when none."""
    day = invoice_lines.filter(F.col("date") == F.lit(as_of))
    return day.agg(
        money_sum("total_sales").alias("today_sales"),
        money_sum("profit").alias("today_profit"),
    )


def inventory_summary(ledger: DataFrame) -> DataFrame:
    """One row: inventory_value, total_items, low_stock, out_of_stock.

    Low means 0 < stock ≤ a non-null reorder level; out means stock ≤ 0. The
    store's low-stock threshold setting plays no part.
    """
    stock, level = F.col("current_stock"), F.col("reorder_level")
    return ledger.agg(
        money_sum("inventory_value").alias("inventory_value"),
        F.count(F.lit(1)).alias("total_items"),
        F.count_if((stock > 0) & level.isNotNull() & (stock <= level)).alias("low_stock"),
        F.count_if(stock <= 0).alias("out_of_stock"),
    )


def dashboard_kpis(ledger: DataFrame, invoice_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """The eight headline figures as one row.

    Sales figures come from one scan of the sale lines with conditional sums;
    the inventory figures from one pass over the ledger. The two one-row
    results are stacked and collapsed, so no join is needed.
    """
    on_day = F.col("date") == F.lit(as_of)
    sales = invoice_lines.agg(
        money_sum("total_sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
        money_sum(F.when(on_day, F.col("total_sales"))).alias("today_sales"),
        money_sum(F.when(on_day, F.col("profit"))).alias("today_profit"),
    )
    kpis = stack_rows(sales, inventory_summary(ledger))
    return kpis.select(
        "total_sales", "total_profit", "inventory_value", "total_items", "low_stock",
        "out_of_stock", "today_sales", "today_profit",
    )


def recent_daily_sales(invoice_lines: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Sales and profit per business date from as_of − days onward, with no upper bound.

    Future-dated lines appear; days without sales have no row.
    """
    since = as_of - dt.timedelta(days=days)
    return (
        invoice_lines.filter(F.col("date") >= F.lit(since))
        .groupBy("date")
        .agg(money_sum("total_sales").alias("sales"), money_sum("profit").alias("profit"))
        .select("date", day_label("date").alias("day"), "sales", "profit")
    )


def category_report(invoice_lines: DataFrame) -> DataFrame:
    """All-time sales, cost, profit and distinct invoices per sale-line category.

    Categories group under the shared text key; a null category is its own
    group. An invoice spanning two categories counts in both.
    """
    per_invoice = invoice_lines.groupBy(match_key("category").alias("key"), "invoice_no").agg(
        money_sum("total_sales").alias("total_sales"),
        money_sum("total_cost").alias("total_cost"),
        money_sum("profit").alias("total_profit"),
    )
    sums = per_invoice.groupBy("key").agg(
        money_sum("total_sales").alias("total_sales"),
        money_sum("total_cost").alias("total_cost"),
        money_sum("total_profit").alias("total_profit"),
        F.count(F.lit(1)).alias("transactions"),
    )
    grouped = name_groups(sums, invoice_lines, "category")
    return rank_rows(grouped, [F.desc("total_sales"), F.asc_nulls_first("category")])


def stock_alerts(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k products at or below reorder level with the lowest stock, barcode breaking ties.

    A null reorder level is never an alert, even when stock is at or below 0.
    """
    stock, level = F.col("current_stock"), F.col("reorder_level")
    candidates = ledger.filter(level.isNotNull() & (stock <= level)).select(
        "barcode", "item_name", "category", "current_stock", "reorder_level",
        F.when(stock <= 0, F.lit("out")).otherwise(F.lit("low")).alias("status"),
    )
    ranked = top_k(candidates, [F.asc("current_stock"), F.asc("barcode")], k)
    return ranked.select(
        "rank", "barcode", "item_name", "category", "current_stock", "reorder_level", "status"
    )


def recent_sales(invoice_lines: DataFrame, k: int = 5) -> DataFrame:
    """The k most recently posted sale lines, by created_at (nulls last), then id."""
    lines = invoice_lines.select(
        "id", "invoice_no", "date", "item_name", "qty_sold", "total_sales", "created_at"
    )
    ranked = top_k(lines, [F.desc_nulls_last("created_at"), F.desc("id")], k)
    return ranked.select(
        "rank", "id", "invoice_no", "date", "item_name", "qty_sold", "total_sales", "created_at"
    )


SALES_TOTALS_SQL = """
SELECT CAST(coalesce(sum(total_sales), 0) AS DECIMAL(22,2)) AS total_sales,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(22,2)) AS total_profit
FROM invoice_lines
"""

TODAY_SALES_SQL = """
SELECT CAST(coalesce(sum(total_sales), 0) AS DECIMAL(22,2)) AS today_sales,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(22,2)) AS today_profit
FROM invoice_lines WHERE date = DATE '{as_of}'
"""

INVENTORY_SUMMARY_SQL = f"""
WITH ledger AS ({INVENTORY_LEDGER_SQL})
SELECT CAST(coalesce(sum(inventory_value), 0) AS DECIMAL(22,2)) AS inventory_value,
       CAST(count(*) AS BIGINT) AS total_items,
       CAST(count(*) FILTER (WHERE current_stock > 0 AND reorder_level IS NOT NULL
                                AND current_stock <= reorder_level) AS BIGINT) AS low_stock,
       CAST(count(*) FILTER (WHERE current_stock <= 0) AS BIGINT) AS out_of_stock
FROM ledger
"""

DASHBOARD_KPIS_SQL = f"""
WITH s AS ({SALES_TOTALS_SQL}), t AS ({TODAY_SALES_SQL}), i AS ({INVENTORY_SUMMARY_SQL})
SELECT s.total_sales, s.total_profit, i.inventory_value, i.total_items, i.low_stock,
       i.out_of_stock, t.today_sales, t.today_profit
FROM s, t, i
"""

RECENT_DAILY_SALES_SQL = """
SELECT date, strftime(date, '%b %d') AS day,
       CAST(sum(total_sales) AS DECIMAL(22,2)) AS sales,
       CAST(sum(profit) AS DECIMAL(22,2)) AS profit
FROM invoice_lines WHERE date >= DATE '{as_of}' - INTERVAL {days} DAY
GROUP BY date
"""

CATEGORY_REPORT_SQL = """
WITH g AS (
  SELECT min(category) AS category,
         CAST(sum(total_sales) AS DECIMAL(22,2)) AS total_sales,
         CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost,
         CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS transactions
  FROM invoice_lines GROUP BY lower(rtrim(category))
)
SELECT *, CAST(row_number() OVER (ORDER BY total_sales DESC, category ASC NULLS FIRST) AS INTEGER) AS rank
FROM g
"""

STOCK_ALERTS_SQL = f"""
WITH ledger AS ({INVENTORY_LEDGER_SQL}), c AS (
  SELECT barcode, item_name, category, current_stock, reorder_level,
         CASE WHEN current_stock <= 0 THEN 'out' ELSE 'low' END AS status,
         row_number() OVER (ORDER BY current_stock ASC, barcode ASC) AS rn
  FROM ledger WHERE reorder_level IS NOT NULL AND current_stock <= reorder_level
)
SELECT CAST(rn AS INTEGER) AS rank, barcode, item_name, category, current_stock, reorder_level, status
FROM c WHERE rn <= {{k}}
"""

RECENT_SALES_SQL = """
WITH c AS (
  SELECT id, invoice_no, date, item_name, qty_sold, total_sales, created_at,
         row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
  FROM invoice_lines
)
SELECT CAST(rn AS INTEGER) AS rank, id, invoice_no, date, item_name, qty_sold, total_sales, created_at
FROM c WHERE rn <= {k}
"""
