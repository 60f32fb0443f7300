"""Typed scans and versioned publishing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockflow.operators import exports
from stockflow.sources.published import append_batch, publish, read_batches, read_current
from stockflow.sources.schemas import PRODUCTS
from stockflow.sources.tables import SchemaMismatch, load_table


def test_absent_columns_take_defaults_and_values_stay_exact(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up product file that lacks cost, price, level and flag columns.
    pq.write_table(pa.table({"id": pa.array([1, 2], pa.int64()), "barcode": [" A1", "b2 "],
                             "item_name": ["  Nails", None]}), os.path.join(folder, "p.parquet"))
    rows = load_table(spark, "products", os.path.join(folder, "p.parquet")).orderBy("id").collect()
    assert [(r.barcode, r.item_name, r.unit_cost, r.reorder_level, r.is_active, r.created_at) for r in rows] == [
        (" A1", "  Nails", Decimal("0.00"), 0, True, None), ("b2 ", None, Decimal("0.00"), 0, True, None)]
    schema = load_table(spark, "products", os.path.join(folder, "p.parquet")).schema
    assert [(f.name, f.dataType) for f in schema.fields] == [(f.name, f.dataType) for f in PRODUCTS.fields]


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_each_file_takes_its_own_defaults(spark, names):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up product files, only one of which knows levels and flags.
    pq.write_table(pa.table({"id": pa.array([1], pa.int64())}), os.path.join(folder, f"{names[0]}.parquet"))
    known = {"id": pa.array([2, 3], pa.int64()), "reorder_level": pa.array([None, 7], pa.int32()), "is_active": pa.array([None, False])}
    pq.write_table(pa.table(known), os.path.join(folder, f"{names[1]}.parquet"))
    rows = load_table(spark, "products", folder).orderBy("id").select("id", "reorder_level", "is_active", "unit_cost").collect()
    assert [tuple(r) for r in rows] == [(1, 0, True, 0), (2, None, None, 0), (3, 7, False, 0)]
    assert [r.id for r in load_table(spark, "products", folder).filter("is_active AND reorder_level = 0").collect()] == [1]
    staff = {"id": pa.array([1], pa.int64()), "name": ["A"]}
    pq.write_table(pa.table(staff), os.path.join(folder, "staff"))
    assert load_table(spark, "staff", os.path.join(folder, "staff")).first().role == "cashier"


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_a_wrong_type_in_any_file_is_an_error(spark, names):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pa.table({"id": pa.array([1], pa.int64())}), os.path.join(folder, f"{names[0]}.parquet"))
    pq.write_table(pa.table({"id": pa.array([1], pa.int32())}), os.path.join(folder, f"{names[1]}.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, "products", folder)


def test_a_column_of_another_type_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pa.table({"id": pa.array([1], pa.int64()), "unit_cost": pa.array([1.5], pa.float64())}),
                   os.path.join(folder, "p.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, "products", os.path.join(folder, "p.parquet"))


def test_readers_see_only_complete_versions(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ledger")
    publish(spark.createDataFrame([(1,)], "v long"), root)
    publish(spark.createDataFrame([(2,), (3,)], "v long"), root)
    # A made-up unfinished version: files written, never listed.
    os.makedirs(os.path.join(root, "v=99999999T000000000000-unfinished"))
    pq.write_table(pa.table({"v": pa.array([9], pa.int64())}),
                   os.path.join(root, "v=99999999T000000000000-unfinished", "part-0.parquet"))
    assert sorted(r.v for r in read_current(spark, root).collect()) == [2, 3]


def test_named_batches_append_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 1))], "id long, d date")
    append_batch({"posted": rows}, root, batch="000000000007")
    append_batch({"posted": rows}, root, batch="000000000007")
    append_batch({"posted": rows}, root)
    assert read_batches(spark, root, "posted", rows.schema).count() == 2


def test_both_copies_of_a_report_hold_the_same_rows(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("1", 'Tea, "green"', "₱1,234.50"), ("2", "two words", "₱0.00"), ("3", "", "₱-1.00")]
    report = spark.createDataFrame(rows, "barcode string, item_name string, value_text string")
    paths = exports.write_report(report, out)
    assert sorted(map(tuple, spark.read.schema(report.schema).json(paths["json"]).collect())) == rows
    csv = spark.read.schema(report.schema).option("header", True).option("emptyValue", "").csv(paths["csv"])
    assert sorted((r.barcode, r.item_name or "", r.value_text) for r in csv.collect()) == rows
