"""Which products are sold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import match_key

BLOCK_PRODUCTS = 500


def bought_together(invoice_lines: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that share an invoice number: how often, and how much more than by chance.

    A basket is the products with a positive quantity under one number, each once. A basket
    of more than `block_products` is dealt into blocks, and every pair of blocks is paired
    by itself, so a number that many invoices share is spread over tasks and loses no pair.
    Returns barcode_a < barcode_b (lower case), baskets, baskets_a, baskets_b and lift.
    """
    items = invoice_lines.filter("qty_sold > 0").select("invoice_no", match_key("barcode").alias("key")).distinct()
    sizes = items.groupBy("invoice_no").agg(F.ceil(F.count(F.lit(1)) / block_products).alias("blocks"))
    dealt = items.join(sizes, "invoice_no").withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = dealt.withColumn("other", other).select(
        "invoice_no", "key", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    first, second = (F.collect_list(F.when(F.col("own") == F.col(side), F.col("key"))).alias(side + "_keys") for side in ("low", "high"))
    cells = dealt.groupBy("invoice_no", "low", "high").agg(first, second)
    # Both sides of a block with itself hold the same products: keep each pair once there.
    pairs = cells.select("low", "high", F.explode("low_keys").alias("x"), "high_keys").select(
        "low", "high", "x", F.explode("high_keys").alias("y")).filter("x != y AND (low != high OR x < y)")
    together = pairs.groupBy(F.least("x", "y").alias("barcode_a"), F.greatest("x", "y").alias("barcode_b")).agg(
        F.count(F.lit(1)).alias("baskets"))
    alone = items.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    every = sizes.agg(F.count(F.lit(1)).alias("every"))  # one row
    for side in ("a", "b"):
        together = together.join(alone.select(F.col("key").alias(f"barcode_{side}"), F.col("n").alias(f"baskets_{side}")), f"barcode_{side}")
    lift = F.col("baskets") * F.col("every") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return together.crossJoin(F.broadcast(every)).select("barcode_a", "barcode_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT invoice_no, lower(rtrim(barcode)) AS key FROM invoice_lines WHERE qty_sold > 0),
n AS (SELECT key, count(*) AS n FROM i GROUP BY key),
t AS (SELECT a.key AS barcode_a, b.key AS barcode_b, count(*) AS baskets
      FROM i a JOIN i b ON a.invoice_no = b.invoice_no AND a.key < b.key GROUP BY ALL)
SELECT barcode_a, barcode_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       CAST(baskets * (SELECT count(DISTINCT invoice_no) FROM i) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM t JOIN n a ON a.key = barcode_a JOIN n b ON b.key = barcode_b
"""
