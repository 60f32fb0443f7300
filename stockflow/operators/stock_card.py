"""How each product's stock arose: its movements, month ends and what the units sold had cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.text import match_key
from stockflow.operators.ledger import stock_value
from stockflow.operators.running import HOT_ROWS, running_totals
from stockflow.sources.schemas import MONEY_SUM

ID_RANGE = 1 << 20    # lines of one day and kind that a slice of a very busy product holds at most
UNIT_RANGE = 1 << 18  # units of one product that are matched in one task


def _movements(receipt_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """All lines of both tables with the change they make to stock, under the shared barcode key."""
    received = receipt_lines.select(
        F.lit("in").alias("kind"), F.col("id").alias("line_id"), "barcode", "date", F.col("reference_no").alias("document"),
        F.col("qty_in").cast("long").alias("change"), "unit_cost", F.lit(None).cast("decimal(12,2)").alias("total_sales"))
    sold = invoice_lines.select(
        F.lit("out").alias("kind"), F.col("id").alias("line_id"), "barcode", "date", F.col("invoice_no").alias("document"),
        (-F.col("qty_sold").cast("long")).alias("change"), "unit_cost", "total_sales")
    return received.unionByName(sold).withColumn("key", match_key("barcode"))


def _so_far(lines: DataFrame, totals: dict[str, Column], hot_rows: int) -> DataFrame:
    """Running totals per product by date, receipts before sales, then id."""
    order = [F.col("date"), F.col("kind"), F.col("line_id")]
    return running_totals(lines, "key", order, [*order[:2], F.floor(F.col("line_id") / ID_RANGE)], totals, hot_rows)


def stock_card(receipt_lines: DataFrame, invoice_lines: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every receipt and sale line with its product's balance after it.

    Lines follow by date, receipts before sales, then id. Returns kind ('in' or 'out'),
    line_id, barcode, date, document, change and balance, which has no floor.
    """
    lines = _movements(receipt_lines, invoice_lines).drop("unit_cost", "total_sales")
    card = _so_far(lines, {"balance": F.col("change")}, hot_rows)
    return card.select("kind", "line_id", "barcode", "date", "document", "change", "balance")


def matched_units(receipt_lines: DataFrame, invoice_lines: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Runs of units that came in on one line and left on one line, first in, first out.

    A product's units are numbered as they enter and as they leave; equal numbers are the
    same unit. Each line covers a run of numbers, so between two neighbouring
    ends of runs lie units of one entering and one leaving line. Numbers are cut into ranges, which are matched
    apart from each other. Returns key, units, and `entered` and `left`: the two
    lines (kind, line_id, barcode, unit_cost, total_sales), null where units never
    entered or haven't left.
    """
    lines = _movements(receipt_lines, invoice_lines).filter("change != 0").drop("document")
    counted = _so_far(lines, {
        "n_entered": F.greatest("change", F.lit(0)), "n_left": F.greatest(-F.col("change"), F.lit(0))}, hot_rows)
    enters = F.col("change") > 0
    line = F.struct("kind", "line_id", "barcode", "unit_cost", "total_sales")
    stop = F.when(enters, F.col("n_entered")).otherwise(F.col("n_left"))
    runs = counted.select(
        "key", F.when(enters, line).alias("entered"), F.when(~enters, line).alias("left"),
        (stop - F.abs("change")).alias("start"), stop.alias("stop"))
    number = F.sequence(F.floor(F.col("start") / UNIT_RANGE), F.floor((F.col("stop") - 1) / UNIT_RANGE))
    runs = runs.withColumn("range", F.explode(number)).withColumn("stop", F.least("stop", (F.col("range") + 1) * UNIT_RANGE))
    # From the highest number down, the line last seen on either side is the one whose run holds the units below.
    down = Window.partitionBy("key", "range").orderBy(F.desc("stop"), F.col("entered").isNull())
    seen = down.rowsBetween(Window.unboundedPreceding, 0)
    below = F.coalesce(F.lead("stop").over(down), F.col("range") * UNIT_RANGE)
    return runs.select(
        "key", (F.col("stop") - below).alias("units"), F.last("entered", ignorenulls=True).over(seen).alias("entered"),
        F.last("left", ignorenulls=True).over(seen).alias("left")).filter("units > 0")


def fifo_profit(matched: DataFrame) -> DataFrame:
    """Per sale line with units sold: their cost first in, first out, and the profit over it.

    Units that never entered cost the line's own unit_cost and are counted as uncovered.
    """
    sold = matched.filter("left.kind = 'out'")
    cost = F.coalesce("entered.unit_cost", "left.unit_cost") * F.col("units").cast("decimal(20,0)")
    runs = sold.select(
        F.col("left.line_id").alias("id"), "left.barcode", "left.total_sales", cost.alias("cost"),
        F.when(F.col("entered").isNull(), F.col("units")).otherwise(0).alias("uncovered"))
    # Most lines have one run, so summing before the exchange would only hold a whole file's lines in memory.
    lines = runs.repartition("id").groupBy("id").agg(
        F.first("barcode").alias("barcode"), F.first("total_sales").alias("total_sales"),
        F.sum("cost").cast(MONEY_SUM).alias("fifo_cost"), F.sum("uncovered").alias("uncovered"))
    return lines.select("id", "barcode", "fifo_cost", "uncovered",
                        (F.col("total_sales") - F.col("fifo_cost")).cast(MONEY_SUM).alias("fifo_profit"))


def stock_layers(matched: DataFrame) -> DataFrame:
    """Units still in stock per line that brought them in, with what they cost."""
    runs = matched.filter("left IS NULL").select("entered.kind", "entered.line_id", "entered.barcode", "entered.unit_cost", "units")
    kept = runs.repartition("kind", "line_id").groupBy("kind", "line_id").agg(
        F.first("barcode").alias("barcode"), F.sum("units").alias("units"), F.first("unit_cost").alias("unit_cost"))
    return kept.select("kind", "line_id", "barcode", "units", "unit_cost",
                       stock_value(F.col("units"), F.col("unit_cost")).alias("cost"))


def month_end_stock(products: DataFrame, receipt_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Every product's stock at the start and end of each month in which the store had any line.

    Lines are summed per product and month before anything is joined, so what follows
    grows with products and months, not with lines.
    """
    month = F.trunc("date", "month").alias("month")
    lines = _movements(receipt_lines, invoice_lines)
    moved = lines.groupBy("key", month).agg(
        F.sum(F.when(F.col("kind") == "in", F.col("change")).otherwise(0)).alias("received"),
        F.sum(F.when(F.col("kind") == "out", -F.col("change")).otherwise(0)).alias("sold"))
    months = lines.agg(F.collect_set(month).alias("months"))  # one row
    grid = products.select("id", "barcode", "unit_cost", match_key("barcode").alias("key")).crossJoin(F.broadcast(months))
    grid = grid.withColumn("month", F.explode("months")).join(moved, ["key", "month"], "left").fillna(0, ["received", "sold"])
    so_far = Window.partitionBy("id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("received") - F.col("sold")).over(so_far)
    return grid.withColumn("closing", closing).select(
        "id", "barcode", "month", (F.col("closing") - F.col("received") + F.col("sold")).alias("opening"), "received", "sold",
        "closing", stock_value(F.col("closing"), F.col("unit_cost")).alias("value"))


_MOVEMENTS_SQL = """
  SELECT 'in' AS kind, id AS line_id, barcode, date, reference_no AS document, CAST(qty_in AS BIGINT) AS change, unit_cost,
         NULL AS total_sales, lower(rtrim(barcode)) AS key FROM receipt_lines
  UNION ALL
  SELECT 'out', id, barcode, date, invoice_no, -CAST(qty_sold AS BIGINT), unit_cost, total_sales, lower(rtrim(barcode)) FROM invoice_lines
"""

STOCK_CARD_SQL = f"""
SELECT kind, line_id, barcode, date, document, change,
       CAST(sum(change) OVER (PARTITION BY key ORDER BY date, kind, line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM ({_MOVEMENTS_SQL})
"""

FIFO_PROFIT_SQL = f"""
WITH m AS ({_MOVEMENTS_SQL}), c AS (
  SELECT *, sum(greatest(change, 0)) OVER w AS n_in, sum(greatest(-change, 0)) OVER w AS n_out FROM m
  WINDOW w AS (PARTITION BY key ORDER BY date, kind, line_id ROWS UNBOUNDED PRECEDING)
), covered AS (
  SELECT o.line_id, sum((least(o.n_out, i.n_in) - greatest(o.n_out + o.change, i.n_in - i.change)) * i.unit_cost) AS cost,
         sum(least(o.n_out, i.n_in) - greatest(o.n_out + o.change, i.n_in - i.change)) AS units
  FROM c o JOIN c i ON o.key = i.key AND i.change > 0 AND i.n_in > o.n_out + o.change AND i.n_in - i.change < o.n_out
  WHERE o.kind = 'out' AND o.change < 0 GROUP BY o.line_id
), costed AS (
  SELECT o.line_id AS id, o.barcode, o.total_sales, CAST(-o.change - coalesce(v.units, 0) AS BIGINT) AS uncovered,
         CAST(coalesce(v.cost, 0) + (-o.change - coalesce(v.units, 0)) * o.unit_cost AS DECIMAL(22,2)) AS fifo_cost
  FROM m o LEFT JOIN covered v ON v.line_id = o.line_id WHERE o.kind = 'out' AND o.change < 0
)
SELECT id, barcode, fifo_cost, uncovered, CAST(total_sales - fifo_cost AS DECIMAL(22,2)) AS fifo_profit FROM costed
"""

MONTH_END_STOCK_SQL = f"""
WITH m AS ({_MOVEMENTS_SQL}), s AS (
  SELECT key, CAST(date_trunc('month', date) AS DATE) AS month, sum(CASE WHEN kind = 'in' THEN change ELSE 0 END) AS received,
         sum(CASE WHEN kind = 'out' THEN -change ELSE 0 END) AS sold FROM m GROUP BY ALL
), g AS (
  SELECT p.id, p.barcode, p.unit_cost, t.month, coalesce(s.received, 0) AS received, coalesce(s.sold, 0) AS sold
  FROM products p CROSS JOIN (SELECT DISTINCT month FROM s) t LEFT JOIN s ON s.key = lower(rtrim(p.barcode)) AND s.month = t.month
), c AS (
  SELECT *, sum(received - sold) OVER (PARTITION BY id ORDER BY month ROWS UNBOUNDED PRECEDING) AS closing FROM g
)
SELECT id, barcode, month, CAST(closing - received + sold AS BIGINT) AS opening, CAST(received AS BIGINT) AS received,
       CAST(sold AS BIGINT) AS sold, CAST(closing AS BIGINT) AS closing, CAST(closing * unit_cost AS DECIMAL(22,2)) AS value FROM c
"""
