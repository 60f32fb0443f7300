"""Display-ready exports: the formatted ledger and printable invoice slips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.numbers import count_text, money_text
from stockflow.functions.text import html_escape, strip_form
from stockflow.operators.documents import staff_names, store_profile


def display_text(c: str) -> Column:
    """Trimmed, HTML-escaped text; null becomes ''."""
    return F.coalesce(html_escape(strip_form(c)), F.lit(""))


def export_report(ledger: DataFrame, symbol: str = "₱") -> DataFrame:
    """A display copy of the ledger: escaped text, '₱1,234.50' money, '1,234' counts."""
    return ledger.select(
        "barcode",
        display_text("item_name").alias("item_name"),
        display_text("category").alias("category"),
        display_text("supplier").alias("supplier"),
        money_text("unit_cost", symbol).alias("unit_cost_text"),
        count_text("current_stock").alias("stock_text"),
        money_text("inventory_value", symbol).alias("value_text"),
        "status",
    )


def write_report(report: DataFrame, folder: str) -> dict[str, str]:
    """Write CSV (with a header) and JSON-lines copies of a report under folder.

    The CSV copy is made from the JSON one, so the report is worked out once.
    """
    paths = {"csv": f"{folder}/csv", "json": f"{folder}/json"}
    report.write.mode("errorifexists").json(paths["json"])
    written = report.sparkSession.read.schema(report.schema).json(paths["json"])
    written.write.mode("errorifexists").option("header", True).csv(paths["csv"])
    return paths


def _columns(qty: Column, each: Column, amount: Column, text: Column) -> Column:
    """One printed row: three right-aligned columns, then text of any length."""
    return F.concat(F.lpad(qty, 6, " "), F.lpad(each, 14, " "), F.lpad(amount, 14, " "), F.lit("  "), text)


def render_slips(invoice_lines: DataFrame, staff: DataFrame, settings: DataFrame,
                 as_of: dt.date, symbol: str = "₱") -> DataFrame:
    """Printable slips as a table of prices, one row per printed line: (invoice_no, line_no, text).

    Under the number and time of the sale stand column heads and one row per
    sale line in id order. The sums of units and amounts follow in the same columns. The
    last row says who sold it, where and in which year. The time and cashier are those of the
    first line; what is unknown is left out.
    """
    store = store_profile(settings).first()["store_name"]

    def money(c: str) -> Column:
        return money_text(c, symbol)

    per_invoice = invoice_lines.groupBy("invoice_no").agg(
        F.min_by("created_at", "id").alias("at"),
        F.min_by("cashier_id", "id").alias("cashier_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("qty_sold").cast("long")).alias("units"),
        F.sum("total_sales").cast("decimal(22,2)").alias("total"),
    )
    named = per_invoice.join(staff_names(staff, "cashier_id", "cashier"), "cashier_id", "left")
    empty = F.lit("")

    def printed(line_no: Column, text: Column) -> Column:
        return F.struct(line_no.cast("long").alias("line_no"), text.alias("text"))

    around = F.array(
        printed(F.lit(1), F.concat_ws("  ", "invoice_no", F.date_format("at", "yyyy-MM-dd HH:mm"))),
        printed(F.lit(2), _columns(F.lit("Qty"), F.lit("Each"), F.lit("Amount"), F.lit("Item"))),
        printed(F.col("lines") + 3, _columns(F.col("units").cast("string"), empty, money("total"), F.lit("Sum"))),
        printed(F.col("lines") + 4, F.concat_ws(", ", "cashier", F.lit(store), F.lit(str(as_of.year)))),
    )
    place = F.row_number().over(Window.partitionBy("invoice_no").orderBy("id"))  # an invoice has few lines
    items = invoice_lines.select("invoice_no", (place + 2).cast("long").alias("line_no"), _columns(
        F.col("qty_sold").cast("string"), money("selling_price"), money("total_sales"), F.coalesce("item_name", empty)).alias("text"))
    return named.select("invoice_no", F.inline(around)).unionByName(items)


EXPORT_REPORT_SQL_TEMPLATE = r"""
WITH ledger AS ({ledger}), t AS (
  SELECT barcode,
    coalesce(replace(replace(replace(replace(replace(trim(item_name, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
      '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;'), '') AS item_name,
    coalesce(replace(replace(replace(replace(replace(trim(category, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
      '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;'), '') AS category,
    coalesce(replace(replace(replace(replace(replace(trim(supplier, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
      '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;'), '') AS supplier,
    '₱' || format('{{:,.2f}}', unit_cost) AS unit_cost_text,
    format('{{:,d}}', current_stock) AS stock_text,
    '₱' || format('{{:,.2f}}', inventory_value) AS value_text,
    status
  FROM ledger
)
SELECT * FROM t
"""


RENDER_SLIPS_SQL = r"""
WITH store AS (
  SELECT coalesce(nullif(max(setting_value) FILTER (WHERE setting_key = 'store_name'), ''), 'My Store') AS name
  FROM store_settings
), inv AS (
  SELECT invoice_no, arg_min(struct_pack(c := created_at, k := cashier_id), id) AS f, count(*) AS n,
         sum(qty_sold) AS units, CAST(sum(total_sales) AS DECIMAL(22,2)) AS total
  FROM invoice_lines GROUP BY invoice_no
), named AS (
  SELECT inv.*, s.name AS cashier FROM inv LEFT JOIN staff s ON s.id = inv.f.k
), printed AS (
  SELECT invoice_no, 1 AS line_no, concat_ws('  ', invoice_no, strftime(f.c, '%Y-%m-%d %H:%M')) AS text FROM named
  UNION ALL SELECT invoice_no, 2, '   Qty          Each        Amount  Item' FROM named
  UNION ALL SELECT invoice_no, 2 + row_number() OVER (PARTITION BY invoice_no ORDER BY id),
                   lpad(CAST(qty_sold AS VARCHAR), 6, ' ') || lpad('₱' || format('{{:,.2f}}', selling_price), 14, ' ')
                   || lpad('₱' || format('{{:,.2f}}', total_sales), 14, ' ') || '  ' || coalesce(item_name, '') FROM invoice_lines
  UNION ALL SELECT invoice_no, 3 + n, lpad(CAST(units AS VARCHAR), 6, ' ') || repeat(' ', 14)
                   || lpad('₱' || format('{{:,.2f}}', total), 14, ' ') || '  Sum' FROM named
  UNION ALL SELECT invoice_no, 4 + n, concat_ws(', ', cashier, (SELECT name FROM store), '{year}') FROM named
)
SELECT invoice_no, CAST(line_no AS BIGINT) AS line_no, text FROM printed
"""
