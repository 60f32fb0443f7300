"""Stock on hand: receipts minus sales per barcode, valued at catalogue cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import match_key
from stockflow.sources.schemas import MONEY_SUM

LEDGER_COLUMNS = [
    "barcode", "item_id", "item_name", "category", "unit", "supplier", "unit_cost",
    "selling_price", "reorder_level", "total_in", "total_out", "current_stock",
    "inventory_value", "status",
]


def is_active(products: DataFrame) -> Column:
    """True only for products flagged active; a null flag is not active."""
    return F.coalesce(products["is_active"], F.lit(False))


def stock_movements(receipt_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Signed quantity per line under the shared barcode key: (key, qty_in, qty_out)."""
    received = receipt_lines.select(
        match_key("barcode").alias("key"),
        F.col("qty_in").cast("long").alias("qty_in"),
        F.lit(0).cast("long").alias("qty_out"),
    )
    sold = invoice_lines.select(
        match_key("barcode").alias("key"),
        F.lit(0).cast("long").alias("qty_in"),
        F.col("qty_sold").cast("long").alias("qty_out"),
    )
    return received.unionByName(sold)


def stock_totals(receipt_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """All-time total_in and total_out per barcode key.

    One aggregation over both fact tables. Partial aggregation runs before the
    shuffle, so a barcode carrying a tenth of all lines costs one row per
    input partition, not one row per line.
    """
    return (
        stock_movements(receipt_lines, invoice_lines)
        .groupBy("key")
        .agg(
            F.sum("qty_in").alias("total_in"),
            F.sum("qty_out").alias("total_out"),
        )
    )


def stock_status(current_stock: Column, reorder_level: Column) -> Column:
    """'out' if stock ≤ 0, else 'low' if stock ≤ a non-null reorder level, else 'ok'."""
    return (
        F.when(current_stock <= 0, F.lit("out"))
        .when(reorder_level.isNotNull() & (current_stock <= reorder_level), F.lit("low"))
        .otherwise(F.lit("ok"))
    )


def stock_value(current_stock: Column, unit_cost: Column) -> Column:
    """current_stock × catalogue cost as decimal(22,2); negative stock lowers it."""
    return (current_stock.cast("decimal(20,0)") * unit_cost).cast(MONEY_SUM)


def ledger_from_totals(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Join active products to per-key totals; unmoved products get zeros."""
    active = products.filter(is_active(products)).withColumn("key", match_key("barcode"))
    joined = active.join(totals, "key", "left")
    total_in = F.coalesce(F.col("total_in"), F.lit(0).cast("long"))
    total_out = F.coalesce(F.col("total_out"), F.lit(0).cast("long"))
    return (
        joined
        .withColumn("total_in", total_in)
        .withColumn("total_out", total_out)
        .withColumn("current_stock", F.col("total_in") - F.col("total_out"))
        .withColumn("inventory_value", stock_value(F.col("current_stock"), F.col("unit_cost")))
        .withColumn("status", stock_status(F.col("current_stock"), F.col("reorder_level")))
        .select(*LEDGER_COLUMNS)
    )


def inventory_ledger(
    products: DataFrame,
    receipt_lines: DataFrame,
    invoice_lines: DataFrame,
    barcode: str | None = None,
) -> DataFrame:
    """Per active product: catalogue fields, total_in, total_out, current_stock,
    inventory_value and status.

    Stock has no date cut-off and no floor; every line counts, whatever its
    date or quantity. Lines of inactive or unknown barcodes affect no row.
    Given a barcode, the facts are filtered to its key before aggregating.
    """
    if barcode is not None:
        key = barcode.rstrip(" ").lower()
        products = products.filter(match_key("barcode") == F.lit(key))
        receipt_lines = receipt_lines.filter(match_key("barcode") == F.lit(key))
        invoice_lines = invoice_lines.filter(match_key("barcode") == F.lit(key))
    return ledger_from_totals(products, stock_totals(receipt_lines, invoice_lines))


def ordered_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger in display order: category, then name, then barcode."""
    return ledger.orderBy(match_key("category"), match_key("item_name"), "barcode")


INVENTORY_LEDGER_SQL = """
WITH movements AS (
  SELECT lower(rtrim(barcode)) AS key, CAST(qty_in AS BIGINT) AS qty_in, CAST(0 AS BIGINT) AS qty_out
  FROM receipt_lines
  UNION ALL
  SELECT lower(rtrim(barcode)), CAST(0 AS BIGINT), CAST(qty_sold AS BIGINT) FROM invoice_lines
), totals AS (
  SELECT key, sum(qty_in) AS total_in, sum(qty_out) AS total_out FROM movements GROUP BY key
), ledger AS (
  SELECT p.barcode, p.item_id, p.item_name, p.category, p.unit, p.supplier, p.unit_cost,
         p.selling_price, p.reorder_level,
         CAST(coalesce(t.total_in, 0) AS BIGINT) AS total_in,
         CAST(coalesce(t.total_out, 0) AS BIGINT) AS total_out,
         CAST(coalesce(t.total_in, 0) - coalesce(t.total_out, 0) AS BIGINT) AS current_stock
  FROM products p LEFT JOIN totals t ON lower(rtrim(p.barcode)) = t.key
  WHERE p.is_active
)
SELECT barcode, item_id, item_name, category, unit, supplier, unit_cost, selling_price,
       reorder_level, total_in, total_out, current_stock,
       CAST(current_stock * unit_cost AS DECIMAL(22,2)) AS inventory_value,
       CASE WHEN current_stock <= 0 THEN 'out'
            WHEN reorder_level IS NOT NULL AND current_stock <= reorder_level THEN 'low'
            ELSE 'ok' END AS status
FROM ledger
"""
