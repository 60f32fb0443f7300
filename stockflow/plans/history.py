"""Stock history, basket, cash-up and purchasing jobs over a folder of store tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import baskets, cash_up, purchasing, stock_card
from stockflow.plans import params
from stockflow.session import work_root
from stockflow.sources.published import publish, read_current
from stockflow.sources.tables import StoreTables


def stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock card of every product."""
    tables = StoreTables(spark, tables_dir)
    return stock_card.stock_card(tables.receipt_lines, tables.invoice_lines)


def fifo_profit(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Profit of every sale line at the prices paid, first in, first out; what is still in stock is published as stock_layers."""
    tables = StoreTables(spark, tables_dir)
    target = target or work_root(spark, "fifo")
    publish(stock_card.matched_units(tables.receipt_lines, tables.invoice_lines), f"{target}/matched_units")
    matched = read_current(spark, f"{target}/matched_units")
    publish(stock_card.stock_layers(matched), f"{target}/stock_layers")
    return stock_card.fifo_profit(matched)


def month_end_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return stock_card.month_end_stock(tables.products, tables.receipt_lines, tables.invoice_lines)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.bought_together(StoreTables(spark, tables_dir).invoice_lines)


def till_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cash_up.till_shifts(StoreTables(spark, tables_dir).invoice_lines, params.SHIFT_GAP_HOURS)


def supplier_purchases(spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return purchasing.supplier_purchases(tables.receipt_lines, tables.receipt_suppliers, tables.suppliers, start, end)


def purchase_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = params.PLAN_AS_OF) -> DataFrame:
    tables = StoreTables(spark, tables_dir)
    return purchasing.purchase_plan(tables.products, tables.receipt_lines, tables.invoice_lines, as_of)
