"""Streams equal their batch twins after several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from stockflow.operators import ledger, scans
from stockflow.plans import streams
from stockflow.sources.published import Batch
from stockflow.sources.tables import StoreTables
from stockflow.streaming import io, views
from tests.compare import data_dir


def landing(source: str, parts: dict[str, int]) -> str:
    """A fresh folder with static tables copied and streamed tables split into files."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("products", "staff", "store_settings", "receipt_lines", "invoice_lines",
                 "receipt_payloads", "scan_log"):
        src = os.path.join(source, f"{name}.parquet")
        if name in parts:
            os.makedirs(os.path.join(root, f"{name}.parquet"))
        else:
            shutil.copy(src, os.path.join(root, f"{name}.parquet"))
    return root


def drop_files(root: str, source: str, name: str, pieces: int, take: slice) -> None:
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    step = -(-table.num_rows // pieces)
    for i in list(range(pieces))[take]:
        pq.write_table(table.slice(i * step, step), os.path.join(root, f"{name}.parquet", f"part-{i:03d}.parquet"))


def test_ledger_stream_survives_restart_and_late_lines(spark):
    source = data_dir("sf0.001")
    root = landing(source, {"receipt_lines": 4, "invoice_lines": 4})
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = StoreTables(spark, root)
    for name in ("receipt_lines", "invoice_lines"):
        drop_files(root, source, name, 4, slice(0, 2))
    streams.run_stock(spark, tables, out)
    for name in ("receipt_lines", "invoice_lines"):
        drop_files(root, source, name, 4, slice(2, 4))
    # A made-up sale line dated years back arrives last; it must still count.
    late = pq.read_table(os.path.join(source, "invoice_lines.parquet")).slice(0, 1).to_pylist()[0]
    late.update(id=10**12, date=dt.date(2019, 1, 1), qty_sold=7)
    schema = pq.read_schema(os.path.join(source, "invoice_lines.parquet"))
    pq.write_table(pa.Table.from_pylist([late], schema), os.path.join(root, "invoice_lines.parquet", "part-late.parquet"))
    streams.run_stock(spark, tables, out)
    streams.run_stock(spark, tables, out)
    live = views.ledger_view(spark, f"{out}/stock", tables.products)
    batch = ledger.inventory_ledger(tables.products, tables.receipt_lines, tables.invoice_lines)
    assert sorted(live.collect()) == sorted(batch.collect())


def test_views_read_one_snapshot_and_the_changes_after_it(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink = io.latest_rows_sink(out, ["key"], every=3)
    schema = io.change_schema(spark.createDataFrame([], "key string, total long"))
    assert io.latest_by_key(spark, out, schema, ["key"]).count() == 0
    expected = {}
    for batch_id in range(11):
        rows = [(f"k{batch_id % 4}", batch_id), (f"only{batch_id}", -batch_id), (None, 10 * batch_id)]
        sink(spark.createDataFrame(rows, "key string, total long"), batch_id)
        expected.update(rows)
        # The same batch again, as after a restart; its other rows must not count.
        sink(spark.createDataFrame([("k0", 999)], "key string, total long"), batch_id)
        if batch_id in (0, 2, 3, 8, 10):
            live = io.latest_by_key(spark, out, schema, ["key"])
            assert {r.key: r.total for r in live.collect()} == expected
            assert live.count() == len(expected)
            assert io.newest_generation(spark, out) == batch_id // 3
            assert all(f"generation={batch_id // 3:08d}/" in path for path in live.inputFiles())


def test_a_snapshot_that_was_not_committed_is_written_again(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink = io.latest_rows_sink(out, ["key"], every=1)
    schema = io.change_schema(spark.createDataFrame([], "key string, total long"))
    sink(spark.createDataFrame([("a", 1), ("b", 1)], "key string, total long"), 0)
    # A run that stopped before its commit has left rows in the next generation.
    Batch(spark, f"{out}/generation=00000001", "000000000001").write("snapshot", spark.createDataFrame([("c", 7, 0)], schema))
    assert {tuple(r) for r in io.latest_by_key(spark, out, schema, ["key"]).collect()} == {("a", 1), ("b", 1)}
    sink(spark.createDataFrame([("b", 2)], "key string, total long"), 1)
    assert {tuple(r) for r in io.latest_by_key(spark, out, schema, ["key"]).collect()} == {("a", 1), ("b", 2)}


def test_daily_and_invoice_streams_equal_batch(spark):
    source = data_dir("sf0.001")
    root = landing(source, {"invoice_lines": 3, "receipt_lines": 1})
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = StoreTables(spark, root)
    drop_files(root, source, "invoice_lines", 3, slice(0, 3))
    drop_files(root, source, "receipt_lines", 1, slice(0, 1))
    streams.run_daily(spark, tables, out)
    streams.run_invoices(spark, tables, out)
    streams.run_daily(spark, tables, out)
    daily = {r.date: (r.sales, r.profit) for r in views.daily_sales_view(spark, f"{out}/daily").collect()}
    lines = pq.read_table(os.path.join(source, "invoice_lines.parquet")).to_pylist()
    expected = {}
    for r in lines:
        s, p = expected.get(r["date"], (0, 0))
        expected[r["date"]] = (s + r["total_sales"], p + r["profit"])
    assert daily == expected
    invoices = {r.invoice_no: r.lines for r in views.invoice_totals_view(spark, f"{out}/invoices").collect()}
    counts = {}
    for r in lines:
        counts[r["invoice_no"]] = counts.get(r["invoice_no"], 0) + 1
    assert invoices == counts


def test_no_scan_is_too_late_for_the_streams(spark):
    """Files that each span the whole log, the newest arriving first and one batch per file."""
    source = data_dir("sf0.001")
    root = landing(source, {"scan_log": 3})
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = StoreTables(spark, root)
    log = pq.read_table(os.path.join(source, "scan_log.parquet"))
    order = log.sort_by([("ts", "descending")])
    parts = [order.slice(0, 400), order.slice(400).take(list(range(0, order.num_rows - 400, 2))),
             order.slice(400).take(list(range(1, order.num_rows - 400, 2)))]
    for k, part in enumerate(parts):
        pq.write_table(part, os.path.join(root, "scan_log.parquet", f"part-{k}.parquet"))
        stream = streams.run_scans(spark, tables, out, files_per_batch=1)
    schema = streams.change_schema(stream)
    book = ledger.inventory_ledger(tables.products, tables.receipt_lines, tables.invoice_lines)
    full = StoreTables(spark, source).scan_log
    live = views.scan_lookup_view(spark, f"{out}/scans", schema)
    assert sorted(live.collect()) == sorted(scans.admit_scans(full, book).collect())
    carts = views.cart_view(spark, f"{out}/scans", schema)
    assert sorted(carts.drop("status").collect()) == sorted(scans.build_carts(full, book).collect())
    assert {r.status for r in carts.collect()} == {"open", "expired"}


def test_scan_lookup_stream_counts_a_redelivered_scan_once(spark):
    source = data_dir("sf0.001")
    root = landing(source, {"scan_log": 2})
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = StoreTables(spark, root)
    drop_files(root, source, "scan_log", 2, slice(0, 1))
    stream = streams.run_scans(spark, tables, out)
    drop_files(root, source, "scan_log", 2, slice(1, 2))
    # The first file arrives a second time under another name.
    shutil.copy(os.path.join(root, "scan_log.parquet", "part-000.parquet"),
                os.path.join(root, "scan_log.parquet", "part-000-again.parquet"))
    streams.run_scans(spark, tables, out)
    live = views.scan_lookup_view(spark, f"{out}/scans", streams.change_schema(stream))
    book = ledger.inventory_ledger(tables.products, tables.receipt_lines, tables.invoice_lines)
    batch = scans.admit_scans(StoreTables(spark, source).scan_log, book)
    assert live.count() == live.select("scan_id").distinct().count()
    assert sorted(live.select(*batch.columns).collect()) == sorted(batch.collect())
