"""Stock reviews for purchasing: value by category and stock that no longer sells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import group_label, match_key
from stockflow.operators.common import count_sum, money_sum
from stockflow.operators.ledger import INVENTORY_LEDGER_SQL


def stock_value_by_category(ledger: DataFrame) -> DataFrame:
    """Per category of active products: items, units on hand, value, low and out counts.

    Categories group under the shared text key and are labelled by their
    first spelling in code-point order. Negative stock lowers units and value.
    """
    stock, level = F.col("current_stock"), F.col("reorder_level")
    return (
        ledger.groupBy(match_key("category").alias("_key"))
        .agg(
            group_label("category").alias("category"),
            F.count(F.lit(1)).alias("items"),
            count_sum("current_stock").alias("units"),
            money_sum("inventory_value").alias("inventory_value"),
            F.count_if((stock > 0) & level.isNotNull() & (stock <= level)).alias("low_stock"),
            F.count_if(stock <= 0).alias("out_of_stock"),
        )
        .drop("_key")
    )


def dead_stock(ledger: DataFrame, invoice_lines: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Active products with stock on hand and no sale dated in the `days` before as_of.

    last_sale is the latest business date up to as_of of any sale line of the
    barcode (null if it never sold). Sales are reduced to one date per barcode
    key before meeting the ledger.
    """
    since = as_of - dt.timedelta(days=days)
    last = (
        invoice_lines.filter(F.col("date") <= F.lit(as_of))
        .groupBy(match_key("barcode").alias("_key"))
        .agg(F.max("date").alias("last_sale"))
    )
    on_hand = ledger.filter(F.col("current_stock") > 0).withColumn("_key", match_key("barcode"))
    return (
        on_hand.join(last, "_key", "left")
        .filter(F.col("last_sale").isNull() | (F.col("last_sale") < F.lit(since)))
        .select("barcode", "item_name", "category", "current_stock", "inventory_value", "last_sale")
    )


STOCK_VALUE_BY_CATEGORY_SQL = f"""
WITH ledger AS ({INVENTORY_LEDGER_SQL})
SELECT min(category) AS category, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(current_stock) AS BIGINT) AS units,
       CAST(sum(inventory_value) AS DECIMAL(22,2)) AS inventory_value,
       CAST(count(*) FILTER (WHERE current_stock > 0 AND reorder_level IS NOT NULL
                                AND current_stock <= reorder_level) AS BIGINT) AS low_stock,
       CAST(count(*) FILTER (WHERE current_stock <= 0) AS BIGINT) AS out_of_stock
FROM ledger GROUP BY lower(rtrim(category))
"""

DEAD_STOCK_SQL = f"""
WITH ledger AS ({INVENTORY_LEDGER_SQL}), last AS (
  SELECT lower(rtrim(barcode)) AS key, max(date) AS last_sale FROM invoice_lines
  WHERE date <= DATE '{{as_of}}' GROUP BY 1
)
SELECT l.barcode, l.item_name, l.category, l.current_stock, l.inventory_value, s.last_sale
FROM ledger l LEFT JOIN last s ON s.key = lower(rtrim(l.barcode))
WHERE l.current_stock > 0 AND (s.last_sale IS NULL OR s.last_sale < DATE '{{as_of}}' - INTERVAL {{dead_days}} DAY)
"""
