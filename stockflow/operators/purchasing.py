"""What was bought from whom, and what to order next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import match_key
from stockflow.operators.common import money_sum
from stockflow.operators.ledger import is_active, stock_value

PLAN_DAYS = 28
PAST_PERIODS = 6     # periods of PLAN_DAYS whose mean is a product's usual demand
YEAR_PERIODS = 13    # the period about to begin, a year ago, lies this many back


def supplier_purchases(
    receipt_lines: DataFrame,
    receipt_suppliers: DataFrame,
    suppliers: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Purchase cost and receipt lines per supplier; the dates are inclusive, and each may be left out.

    Lines without a known delivery or supplier share the row whose supplier_id is null.
    A supplier deleted since keeps its id and has no name. Line tables that
    `sources.bucketed` stored by id are joined without a shuffle.
    """
    lines = receipt_lines
    if start is not None:
        lines = lines.filter(F.col("date") >= F.lit(start))
    if end is not None:
        lines = lines.filter(F.col("date") <= F.lit(end))
    matched = lines.select("id", "total_cost").join(
        receipt_suppliers.select("line_id", "supplier_id"), F.col("id") == F.col("line_id"), "left")
    bought = matched.groupBy("supplier_id").agg(money_sum("total_cost").alias("total_purchased"), F.count(F.lit(1)).alias("lines"))
    names = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier"))
    return bought.join(names, "supplier_id", "left").select("supplier_id", "supplier", "total_purchased", "lines")


def purchase_plan(products: DataFrame, receipt_lines: DataFrame, invoice_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """What to order of every active product for the PLAN_DAYS after as_of, from the lines up to then.

    A product is expected to sell its mean of the last PAST_PERIODS periods times
    the season: what the whole store sold in the coming period a year ago over
    its mean in the PAST_PERIODS before that. Without sales that old the season is 1. The order brings stock above the
    reorder level at the period's end. Returns barcode, supplier, stock, expected_units, order_qty and order_cost.
    """
    past = F.col("date") <= F.lit(as_of)
    back = F.floor(F.datediff(F.lit(as_of), "date") / PLAN_DAYS)
    received = receipt_lines.filter(past).select(match_key("barcode").alias("key"), F.col("qty_in").cast("long").alias("change"),
                                                 F.lit(None).cast("long").alias("back"))
    sold = invoice_lines.filter(past).select(match_key("barcode").alias("key"), (-F.col("qty_sold").cast("long")).alias("change"), back.alias("back"))
    moved = received.unionByName(sold).groupBy("key").agg(
        F.sum("change").alias("stock"), F.sum(F.when(F.col("back") < PAST_PERIODS, -F.col("change"))).alias("recent"))
    before = F.col("back").between(YEAR_PERIODS, YEAR_PERIODS + PAST_PERIODS - 1)
    season = sold.agg(  # one row
        F.sum(F.when(F.col("back") == YEAR_PERIODS - 1, -F.col("change"))).alias("then"),
        F.sum(F.when(before, -F.col("change"))).alias("usual"), F.max("back").alias("oldest"))
    known = (F.col("then") > 0) & (F.col("usual") > 0) & (F.col("oldest") >= YEAR_PERIODS + PAST_PERIODS - 1)
    season = season.select(F.when(known, F.col("then") * PAST_PERIODS / F.col("usual")).otherwise(1.0).alias("season"))
    active = products.filter(is_active(products)).withColumn("key", match_key("barcode"))
    rows = active.join(moved, "key", "left").crossJoin(F.broadcast(season)).withColumn("stock", F.coalesce("stock", F.lit(0)))
    expected = F.greatest(F.coalesce(F.col("recent") / PAST_PERIODS * F.col("season"), F.lit(0.0)), F.lit(0.0))
    # Sixteenths are exact in binary, so the order keeps its rule to the unit.
    rows = rows.withColumn("expected_units", F.round(expected * 16) / 16)
    short = F.coalesce("reorder_level", F.lit(0)) + F.col("expected_units") - F.col("stock")
    rows = rows.withColumn("order_qty", F.greatest(F.floor(short) + 1, F.lit(0).cast("long")))
    return rows.select("barcode", "supplier", "stock", "expected_units", "order_qty",
                       stock_value(F.col("order_qty"), F.col("unit_cost")).alias("order_cost"))


SUPPLIER_PURCHASES_SQL = """
SELECT r.supplier_id, any_value(s.name) AS supplier, CAST(sum(l.total_cost) AS DECIMAL(22,2)) AS total_purchased, count(*) AS lines
FROM receipt_lines l LEFT JOIN receipt_suppliers r ON r.line_id = l.id LEFT JOIN suppliers s ON s.id = r.supplier_id
GROUP BY r.supplier_id
"""
