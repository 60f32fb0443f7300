"""What each cashier took in each shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.common import money_sum


def till_shifts(invoice_lines: DataFrame, gap_hours: int = 6) -> DataFrame:
    """One row per cashier and shift; a pause of more than `gap_hours` between lines ends a shift.

    Lines less than a gap apart share a shift, so lines are first summed over
    stretches of that length. Only these sums are put in order, however busy the cashier.
    Lines without a cashier count as one cashier's; a cashier's lines without a
    posting time form one row with null times.
    """
    gap = gap_hours * 3_600_000_000
    at = F.unix_micros("created_at")
    lines = invoice_lines.withColumn("stretch", at - F.pmod(at, F.lit(gap)))
    sums = lines.groupBy("cashier_id", "stretch").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("lines"),
        money_sum("total_sales").alias("takings"), money_sum(F.when(F.col("qty_sold") < 0, F.col("total_sales"))).alias("refunds"))
    order = Window.partitionBy("cashier_id").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begins = F.when(F.col("stretch").isNotNull() & (pause.isNull() | (pause > gap)), F.col("first"))
    shifts = sums.withColumn("begins", begins).withColumn("started_at", F.last("begins", ignorenulls=True).over(order))
    invoices = lines.select("cashier_id", "stretch", "invoice_no").distinct().join(
        shifts.select(F.col("cashier_id").alias("_c"), F.col("stretch").alias("_s"), "started_at"),
        F.col("cashier_id").eqNullSafe(F.col("_c")) & F.col("stretch").eqNullSafe(F.col("_s")))
    invoices = invoices.select("cashier_id", "started_at", "invoice_no").distinct().groupBy("cashier_id", "started_at").agg(
        F.count(F.lit(1)).alias("invoices")).select(F.col("cashier_id").alias("_c"), F.col("started_at").alias("_s"), "invoices")
    whole = shifts.groupBy("cashier_id", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("lines").alias("lines"), money_sum("takings").alias("takings"), money_sum("refunds").alias("refunds"))
    return whole.join(invoices, F.col("cashier_id").eqNullSafe(F.col("_c")) & F.col("started_at").eqNullSafe(F.col("_s"))).select(
        "cashier_id", "started_at", "ended_at", "invoices", "lines", "takings", "refunds")


TILL_SHIFTS_SQL = """
WITH l AS (
  SELECT *, created_at - lag(created_at) OVER w > INTERVAL 6 HOUR AS pause FROM invoice_lines
  WINDOW w AS (PARTITION BY cashier_id, created_at IS NULL ORDER BY created_at, id)
), s AS (
  SELECT *, sum(CASE WHEN pause THEN 1 ELSE 0 END) OVER (PARTITION BY cashier_id, created_at IS NULL ORDER BY created_at, id
                                                         ROWS UNBOUNDED PRECEDING) AS shift FROM l
)
SELECT cashier_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(DISTINCT invoice_no) AS invoices, count(*) AS lines,
       CAST(sum(total_sales) AS DECIMAL(22,2)) AS takings,
       CAST(coalesce(sum(total_sales) FILTER (WHERE qty_sold < 0), 0) AS DECIMAL(22,2)) AS refunds
FROM s GROUP BY cashier_id, created_at IS NULL, shift
"""
