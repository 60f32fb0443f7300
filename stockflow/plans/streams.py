"""Streaming jobs: each keeps a live view current from the line tables read as streams.

Called as (spark, tables_dir), a job drains the files present now, stops,
and starts again from its checkpoint (a restart that must neither lose nor
double anything), then returns the view it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.operators import intake, ledger
from stockflow.operators.sequencing import max_id, prefix_counts
from stockflow.plans.intake import RECEIPT_POSTED
from stockflow.session import materialize, work_root
from stockflow.sources.published import append_batch, is_committed, latest_batch, read_batches
from stockflow.sources.tables import StoreTables
from stockflow.streaming import views
from stockflow.streaming.io import change_log_sink, change_schema, drain, latest_rows_sink, stream_table

RESTARTS = 1


def _lines(spark: SparkSession, tables: StoreTables, files_per_batch: int | None):
    return (
        stream_table(spark, "receipt_lines", tables.path("receipt_lines"), files_per_batch),
        stream_table(spark, "invoice_lines", tables.path("invoice_lines"), files_per_batch),
    )


def run_stock(spark: SparkSession, tables: StoreTables, root: str, files_per_batch: int | None = None) -> None:
    receipts, sales = _lines(spark, tables, files_per_batch)
    drain(views.stock_stream(receipts, sales), latest_rows_sink(f"{root}/stock", ["key"]), f"{root}/stock/_checkpoint")


def run_daily(spark: SparkSession, tables: StoreTables, root: str, files_per_batch: int | None = None) -> None:
    _, sales = _lines(spark, tables, files_per_batch)
    drain(views.daily_sales_stream(sales), latest_rows_sink(f"{root}/daily", ["date"]), f"{root}/daily/_checkpoint")


def run_invoices(spark: SparkSession, tables: StoreTables, root: str, files_per_batch: int | None = None) -> None:
    _, sales = _lines(spark, tables, files_per_batch)
    drain(views.invoice_totals_stream(sales), latest_rows_sink(f"{root}/invoices", ["invoice_no"]), f"{root}/invoices/_checkpoint")


def _snapshot(tables: StoreTables) -> DataFrame:
    """The stock snapshot scans resolve against, materialised once per run.

    A stream-static join re-evaluates its static side in every micro-batch;
    checkpointing the one-row-per-product lookup keeps the aggregate over all
    lines from being recomputed per batch.
    """
    book = ledger.inventory_ledger(tables.products, tables.receipt_lines, tables.invoice_lines)
    return materialize(book.select("barcode", "item_name", "selling_price", "unit_cost", "current_stock"))


def run_scans(spark: SparkSession, tables: StoreTables, root: str, files_per_batch: int | None = None) -> DataFrame:
    scans = stream_table(spark, "scan_log", tables.path("scan_log"), files_per_batch)
    stream = views.scan_stream(scans, _snapshot(tables))
    drain(stream, change_log_sink(f"{root}/scans"), f"{root}/scans/_checkpoint", output_mode="append")
    return stream


COUNTERS = T.StructType([T.StructField("_prefix", T.StringType()), T.StructField("_used", T.LongType())])
HIGH_WATER = T.StructType([T.StructField("high_water", T.LongType())])


def _intake_counters(spark: SparkSession, target: str, receipt_lines: DataFrame) -> tuple[DataFrame, int]:
    """Lines per number prefix and the id high-water mark as of the last committed batch.

    Before the first batch they are derived once from receipt_lines; after it,
    each batch commits the next counters with its lines, so no batch rescans
    the line table.
    """
    used = latest_batch(spark, target, "counters", COUNTERS)
    high = latest_batch(spark, target, "high_water", HIGH_WATER)
    if used is None or high is None:
        return prefix_counts(receipt_lines, "reference_no"), max_id(receipt_lines).first()["high_water"]
    return used, high.first()["high_water"]


def run_intake(spark: SparkSession, tables: StoreTables, root: str, files_per_batch: int | None = None) -> None:
    """Continuous intake: copies of a payload are dropped by stream state keyed on
    payload_id, and each micro-batch commits its lines, quarantine rows and the
    next counters together, once per batch id."""
    payloads = stream_table(spark, "receipt_payloads", tables.path("receipt_payloads"), files_per_batch)
    payloads = payloads.dropDuplicates(["payload_id"])
    products, receipt_lines = tables.products, tables.receipt_lines
    target = f"{root}/intake"

    def post(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        if is_committed(spark, target, name):
            return
        used, high = _intake_counters(spark, target, receipt_lines)
        posted, refused = intake.ingest_receipt_payloads(batch, products, receipt_lines, used=used, high_water=high)
        posted = materialize(posted)
        next_used = (
            used.unionByName(prefix_counts(posted, "reference_no"))
            .groupBy("_prefix").agg(F.sum("_used").cast("long").alias("_used"))
        )
        next_high = posted.agg(F.greatest(F.coalesce(F.max("id"), F.lit(high)), F.lit(high)).cast("long").alias("high_water"))
        append_batch({"posted": posted, "quarantine": refused, "counters": next_used, "high_water": next_high},
                     target, batch=name)

    drain(payloads, post, f"{target}/_checkpoint", output_mode="append")


def _repeat(run, spark: SparkSession, tables: StoreTables, root: str) -> None:
    for _ in range(1 + RESTARTS):
        run(spark, tables, root)


def stream_inventory_ledger(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    root = target or work_root(spark, "live")
    _repeat(run_stock, spark, tables, root)
    return views.ledger_view(spark, f"{root}/stock", tables.products).select(
        "barcode", "total_in", "total_out", "current_stock", "inventory_value", "status"
    )


def stream_daily_sales(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    root = target or work_root(spark, "live")
    _repeat(run_daily, spark, tables, root)
    return views.daily_sales_view(spark, f"{root}/daily")


def stream_invoice_totals(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    root = target or work_root(spark, "live")
    _repeat(run_invoices, spark, tables, root)
    return views.invoice_totals_view(spark, f"{root}/invoices")


def stream_dashboard_kpis(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    root = target or work_root(spark, "live")
    _repeat(run_stock, spark, tables, root)
    _repeat(run_daily, spark, tables, root)
    return views.dashboard_view(spark, f"{root}/stock", f"{root}/daily", tables.products)


def stream_stock_alerts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    root = target or work_root(spark, "live")
    _repeat(run_stock, spark, tables, root)
    return views.stock_alerts_view(spark, f"{root}/stock", tables.products)


def stream_scan_lookup(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    root = target or work_root(spark, "live")
    stream = None
    for _ in range(1 + RESTARTS):
        stream = run_scans(spark, tables, root)
    return views.scan_lookup_view(spark, f"{root}/scans", change_schema(stream))


def stream_carts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    root = target or work_root(spark, "live")
    stream = None
    for _ in range(1 + RESTARTS):
        stream = run_scans(spark, tables, root)
    return views.cart_view(spark, f"{root}/scans", change_schema(stream))


def stream_receipt_intake(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    root = target or work_root(spark, "live")
    _repeat(run_intake, spark, tables, root)
    posted = read_batches(spark, f"{root}/intake", "posted", RECEIPT_POSTED)
    return posted.select(
        "payload_id", "date", "barcode", "item_name", "category", "qty_in", "unit_cost", "total_cost",
        "supplier_notes", "created_by", "created_at",
    )
