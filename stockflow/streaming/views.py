"""Live twins of the batch views.

Each aggregate runs in update mode with checkpointed state and no watermark:
a line of any business date, however late, still counts, and the state is
bounded by the number of barcodes, dates or invoices, not by the lines. The
sink appends each batch's changed keys once per batch id and now and then a
snapshot of all keys; reading a view takes each key's latest row since the last
snapshot, and joins the static catalogue only then, so products without movement
still appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.operators.common import money_sum, stack_rows
from stockflow.operators.dashboard import inventory_summary
from stockflow.operators.ledger import ledger_from_totals, stock_totals
from stockflow.operators.scans import fold_carts, lookup_scans
from stockflow.session import materialize
from stockflow.streaming.io import BATCH_COL, latest_by_key, read_batches

STOCK_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("total_in", T.LongType()),
    T.StructField("total_out", T.LongType()),
    T.StructField(BATCH_COL, T.LongType()),
])


def stock_stream(receipts: DataFrame, sales: DataFrame) -> DataFrame:
    """Running total_in and total_out per barcode key over both line streams."""
    return stock_totals(receipts, sales)


def ledger_view(spark: SparkSession, root: str, products: DataFrame) -> DataFrame:
    """The ledger from the latest stock totals, joined to the static catalogue."""
    return ledger_from_totals(products, latest_by_key(spark, root, STOCK_SCHEMA, ["key"]))


def daily_sales_stream(sales: DataFrame) -> DataFrame:
    """Running sales and profit per business date."""
    return sales.groupBy("date").agg(money_sum("total_sales").alias("sales"), money_sum("profit").alias("profit"))


DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("sales", T.DecimalType(22, 2)),
    T.StructField("profit", T.DecimalType(22, 2)),
    T.StructField(BATCH_COL, T.LongType()),
])


def daily_sales_view(spark: SparkSession, root: str) -> DataFrame:
    return latest_by_key(spark, root, DAILY_SCHEMA, ["date"])


def invoice_totals_stream(sales: DataFrame) -> DataFrame:
    """Running total, profit, units and line count per invoice number."""
    return sales.groupBy("invoice_no").agg(
        money_sum("total_sales").alias("total"),
        money_sum("profit").alias("profit"),
        F.sum(F.col("qty_sold").cast("long")).alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


INVOICE_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("total", T.DecimalType(22, 2)),
    T.StructField("profit", T.DecimalType(22, 2)),
    T.StructField("units", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField(BATCH_COL, T.LongType()),
])


def invoice_totals_view(spark: SparkSession, root: str) -> DataFrame:
    return latest_by_key(spark, root, INVOICE_SCHEMA, ["invoice_no"])


def dashboard_view(spark: SparkSession, stock_root: str, daily_root: str, products: DataFrame) -> DataFrame:
    """All-time sales and inventory figures from the stock and daily-sales views."""
    sales = daily_sales_view(spark, daily_root).agg(
        money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit")
    )
    kpis = stack_rows(sales, inventory_summary(ledger_view(spark, stock_root, products)))
    return kpis.select("total_sales", "total_profit", "inventory_value", "total_items", "low_stock", "out_of_stock")


def stock_alerts_view(spark: SparkSession, root: str, products: DataFrame) -> DataFrame:
    """Every active product at or below a non-null reorder level, from the live ledger."""
    book = ledger_view(spark, root, products)
    stock, level = F.col("current_stock"), F.col("reorder_level")
    return book.filter(level.isNotNull() & (stock <= level)).select(
        "barcode", "item_name", "current_stock", "reorder_level",
        F.when(stock <= 0, F.lit("out")).otherwise(F.lit("low")).alias("status"),
    )


def scan_stream(scans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every scan event resolved against a static stock snapshot as it arrives.

    No event is too late to count, and none is held back: copies are left to the
    views, which keep one row per scan.
    """
    return lookup_scans(scans, ledger)


def _scan_events(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """One row per scan, as it was resolved when it first arrived."""
    rows = read_batches(spark, root, "changes", schema)
    values = [c for c in schema.fieldNames() if c not in ("scan_id", BATCH_COL)]
    return rows.groupBy("scan_id").agg(F.min_by(F.struct(*values), BATCH_COL).alias("_v")).select(
        "scan_id", *[F.col(f"_v.{c}").alias(c) for c in values]
    )


def scan_lookup_view(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Outcome and effective quantity of every add scan so far."""
    return _scan_events(spark, root, schema).filter(F.col("action") == "add").select(
        "scan_id", "cart_id", "code", F.col("product_barcode").alias("barcode"), F.col("q").alias("qty"), "outcome"
    )


def cart_view(spark: SparkSession, root: str, schema: T.StructType, idle: str = "2 hours") -> DataFrame:
    """Current lines of every cart with their status.

    A cart is expired once the newest scan of all is `idle` or more after its own
    last one, else open. Events count in the order of their time, whenever they arrived.
    """
    events = materialize(_scan_events(spark, root, schema))
    newest = events.agg(F.max("ts").alias("newest"))
    carts = events.groupBy("cart_id").agg(F.max("ts").alias("_last")).join(F.broadcast(newest))
    expired = F.col("_last") + F.expr(f"INTERVAL {idle}") <= F.col("newest")
    status = carts.select("cart_id", F.when(expired, "expired").otherwise("open").alias("status"))
    return fold_carts(events).join(status, "cart_id")
