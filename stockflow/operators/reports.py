"""Date-range sales and purchase reports over the posted lines.

Reports use the name, category, price and cost written on each sale line and
never join the catalogue, so a renamed or deactivated item keeps its history.
Date predicates are literals, so they reach the file scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import day_label, in_period, period_bounds
from stockflow.functions.numbers import margin_pct
from stockflow.functions.text import match_key
from stockflow.operators.common import count_sum, money_sum, name_groups, rank_rows, top_k
from stockflow.sources.schemas import MONEY_SUM


def filter_period(
    facts: DataFrame,
    as_of: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Lines whose business date lies in the period, all columns unchanged."""
    lo, hi = period_bounds(as_of, start, end, preset)
    return facts.filter(in_period("date", lo, hi))


def period_summary(invoice_lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row: sales, cost, profit and margin over a date range; zeros when none."""
    return (
        invoice_lines.filter(in_period("date", start, end))
        .agg(
            money_sum("total_sales").alias("sales"),
            money_sum("total_cost").alias("cost"),
            money_sum("profit").alias("profit"),
        )
        .withColumn("margin", margin_pct("profit", "sales"))
    )


def daily_sales(invoice_lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per date with sales in the range: sales, profit, distinct invoices and margin."""
    return (
        invoice_lines.filter(in_period("date", start, end))
        .groupBy("date")
        .agg(
            money_sum("total_sales").alias("sales"),
            money_sum("profit").alias("profit"),
            F.count_distinct("invoice_no").alias("txns"),
        )
        .withColumn("margin", margin_pct("profit", "sales"))
    )


def category_performance(invoice_lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per line category in a range: sales, cost, profit, units, margin, ranked by sales."""
    lines = invoice_lines.filter(in_period("date", start, end))
    sums = lines.groupBy(match_key("category").alias("key")).agg(
        money_sum("total_sales").alias("sales"),
        money_sum("total_cost").alias("cost"),
        money_sum("profit").alias("profit"),
        count_sum("qty_sold").alias("qty"),
    )
    grouped = name_groups(sums, lines, "category").withColumn("margin", margin_pct("profit", "sales"))
    return rank_rows(grouped, [F.desc("sales"), F.asc_nulls_first("category")])


def purchase_summary(receipt_lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row: total purchase cost and number of receipt lines (not orders) in a range."""
    return receipt_lines.filter(in_period("date", start, end)).agg(
        money_sum("total_cost").alias("total_purchased"),
        F.count(F.lit(1)).alias("transactions"),
    )


def top_sellers(invoice_lines: DataFrame, start: dt.date, end: dt.date, k: int = 10) -> DataFrame:
    """The k best (barcode, name) pairs by revenue in a range.

    Barcodes group under the shared key and names exactly, so a renamed item
    gives two rows. Ties break on barcode, then name.
    """
    grouped = (
        invoice_lines.filter(in_period("date", start, end))
        .groupBy(match_key("barcode").alias("key"), F.col("item_name"))
        .agg(
            count_sum("qty_sold").alias("qty"),
            money_sum("total_sales").alias("sales"),
            money_sum("profit").alias("profit"),
        )
        .withColumn("barcode", F.upper(F.col("key")))
    )
    ranked = top_k(grouped, [F.desc("sales"), F.asc("barcode"), F.asc("item_name")], k)
    return ranked.select("rank", "barcode", "item_name", "qty", "sales", "profit")


def running_sales(daily: DataFrame) -> DataFrame:
    """Cumulative sales over a daily report in date order.

    The input has one row per date, so the single ordered window is bounded by
    the number of days in the report, not by the number of lines.
    """
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date", "sales", F.sum("sales").over(w).cast(MONEY_SUM).alias("running_sales")
    )


def monthly_summary(invoice_lines: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Per calendar month with any line: sales, cost, profit, margin, invoices,
    purchase cost and receipt lines; missing sides are 0."""
    sales = (
        invoice_lines.groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            money_sum("total_sales").alias("sales"),
            money_sum("total_cost").alias("cost"),
            money_sum("profit").alias("profit"),
            F.count_distinct("invoice_no").alias("invoices"),
        )
    )
    purchases = (
        receipt_lines.groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            money_sum("total_cost").alias("purchased"),
            F.count(F.lit(1)).alias("receipt_lines"),
        )
    )
    zero_money = F.lit(0).cast(MONEY_SUM)
    return (
        sales.join(purchases, "month", "full_outer")
        .select(
            "month",
            F.coalesce("sales", zero_money).alias("sales"),
            F.coalesce("cost", zero_money).alias("cost"),
            F.coalesce("profit", zero_money).alias("profit"),
            F.coalesce("invoices", F.lit(0).cast("long")).alias("invoices"),
            F.coalesce("purchased", zero_money).alias("purchased"),
            F.coalesce("receipt_lines", F.lit(0).cast("long")).alias("receipt_lines"),
        )
        .withColumn("margin", margin_pct("profit", "sales"))
        .select("month", "sales", "cost", "profit", "margin", "invoices", "purchased", "receipt_lines")
    )


def chart_series(daily: DataFrame, categories: DataFrame) -> DataFrame:
    """Two rows of aligned label and value arrays: 'daily' in date order and
    'category' in rank order. Both inputs are aggregated reports, bounded by
    the number of days and categories, so each array is built in one group."""
    day_points = daily.select(
        F.lit("daily").alias("series"),
        F.struct(
            F.datediff("date", F.lit(dt.date(1970, 1, 1))).cast("long").alias("pos"),
            day_label("date").alias("label"),
            F.col("sales").alias("sales"),
            F.col("profit").alias("profit"),
        ).alias("point"),
    )
    cat_points = categories.select(
        F.lit("category").alias("series"),
        F.struct(
            F.col("rank").cast("long").alias("pos"),
            F.coalesce(F.col("category"), F.lit("null")).alias("label"),
            F.col("sales").alias("sales"),
            F.col("profit").alias("profit"),
        ).alias("point"),
    )
    series = F.array_sort(F.collect_list("point"))
    grouped = (
        day_points.unionByName(cat_points)
        .groupBy("series")
        .agg(series.alias("points"))
    )
    names = daily.sparkSession.createDataFrame([("daily",), ("category",)], "series string")
    empty = F.array().cast("array<struct<pos:bigint,label:string,sales:decimal(22,2),profit:decimal(22,2)>>")
    return names.join(grouped, "series", "left").select(
        "series",
        F.transform(F.coalesce("points", empty), lambda p: p["label"]).alias("labels"),
        F.transform(F.coalesce("points", empty), lambda p: p["sales"]).alias("sales"),
        F.transform(F.coalesce("points", empty), lambda p: p["profit"]).alias("profit"),
    )


_MARGIN_SQL = """CASE WHEN {s} > 0 THEN CAST(
  sign({p}) * ((2000 * abs(CAST({p} * 100 AS HUGEINT)) + CAST({s} * 100 AS HUGEINT))
               // (2 * CAST({s} * 100 AS HUGEINT))) * 0.1 AS DECIMAL(10,1))
  ELSE CAST(0 AS DECIMAL(10,1)) END"""


def margin_sql(profit: str, sales: str) -> str:
    """DuckDB expression for the margin rule, exact in integer cents."""
    return _MARGIN_SQL.format(p=profit, s=sales)


FILTER_PERIOD_SQL = """
SELECT id, invoice_no, date, barcode, qty_sold, total_sales, profit
FROM invoice_lines WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
"""

PERIOD_SUMMARY_SQL = f"""
WITH s AS (
  SELECT CAST(coalesce(sum(total_sales), 0) AS DECIMAL(22,2)) AS sales,
         CAST(coalesce(sum(total_cost), 0) AS DECIMAL(22,2)) AS cost,
         CAST(coalesce(sum(profit), 0) AS DECIMAL(22,2)) AS profit
  FROM invoice_lines WHERE date BETWEEN DATE '{{start}}' AND DATE '{{end}}'
)
SELECT sales, cost, profit, {margin_sql('profit', 'sales')} AS margin FROM s
"""

DAILY_SALES_SQL = f"""
WITH d AS (
  SELECT date, CAST(sum(total_sales) AS DECIMAL(22,2)) AS sales,
         CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS txns
  FROM invoice_lines WHERE date BETWEEN DATE '{{start}}' AND DATE '{{end}}' GROUP BY date
)
SELECT date, sales, profit, txns, {margin_sql('profit', 'sales')} AS margin FROM d
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT min(category) AS category,
         CAST(sum(total_sales) AS DECIMAL(22,2)) AS sales,
         CAST(sum(total_cost) AS DECIMAL(22,2)) AS cost,
         CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
         CAST(sum(qty_sold) AS BIGINT) AS qty
  FROM invoice_lines WHERE date BETWEEN DATE '{{start}}' AND DATE '{{end}}'
  GROUP BY lower(rtrim(category))
)
SELECT category, sales, cost, profit, qty, {margin_sql('profit', 'sales')} AS margin,
       CAST(row_number() OVER (ORDER BY sales DESC, category ASC NULLS FIRST) AS INTEGER) AS rank
FROM g
"""

PURCHASE_SUMMARY_SQL = """
SELECT CAST(coalesce(sum(total_cost), 0) AS DECIMAL(22,2)) AS total_purchased,
       CAST(count(*) AS BIGINT) AS transactions
FROM receipt_lines WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
"""

TOP_SELLERS_SQL = """
WITH g AS (
  SELECT upper(lower(rtrim(barcode))) AS barcode, item_name,
         CAST(sum(qty_sold) AS BIGINT) AS qty,
         CAST(sum(total_sales) AS DECIMAL(22,2)) AS sales,
         CAST(sum(profit) AS DECIMAL(22,2)) AS profit
  FROM invoice_lines WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY lower(rtrim(barcode)), item_name
), r AS (
  SELECT *, row_number() OVER (ORDER BY sales DESC, barcode ASC, item_name ASC) AS rn FROM g
)
SELECT CAST(rn AS INTEGER) AS rank, barcode, item_name, qty, sales, profit FROM r WHERE rn <= {k}
"""

RUNNING_SALES_SQL = """
WITH d AS (
  SELECT date, CAST(sum(total_sales) AS DECIMAL(22,2)) AS sales
  FROM invoice_lines WHERE date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY date
)
SELECT date, sales,
       CAST(sum(sales) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(22,2)) AS running_sales
FROM d
"""

MONTHLY_SUMMARY_SQL = f"""
WITH s AS (
  SELECT date_trunc('month', date)::DATE AS month,
         CAST(sum(total_sales) AS DECIMAL(22,2)) AS sales,
         CAST(sum(total_cost) AS DECIMAL(22,2)) AS cost,
         CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices
  FROM invoice_lines GROUP BY 1
), r AS (
  SELECT date_trunc('month', date)::DATE AS month,
         CAST(sum(total_cost) AS DECIMAL(22,2)) AS purchased,
         CAST(count(*) AS BIGINT) AS receipt_lines
  FROM receipt_lines GROUP BY 1
), m AS (
  SELECT coalesce(s.month, r.month) AS month,
         CAST(coalesce(s.sales, 0) AS DECIMAL(22,2)) AS sales,
         CAST(coalesce(s.cost, 0) AS DECIMAL(22,2)) AS cost,
         CAST(coalesce(s.profit, 0) AS DECIMAL(22,2)) AS profit,
         CAST(coalesce(s.invoices, 0) AS BIGINT) AS invoices,
         CAST(coalesce(r.purchased, 0) AS DECIMAL(22,2)) AS purchased,
         CAST(coalesce(r.receipt_lines, 0) AS BIGINT) AS receipt_lines
  FROM s FULL OUTER JOIN r ON s.month = r.month
)
SELECT month, sales, cost, profit, {margin_sql('profit', 'sales')} AS margin, invoices,
       purchased, receipt_lines
FROM m
"""

CHART_SERIES_SQL = f"""
WITH d AS ({DAILY_SALES_SQL}), c AS ({CATEGORY_PERFORMANCE_SQL})
SELECT 'daily' AS series,
       coalesce((SELECT list(strftime(date, '%b %d') ORDER BY date) FROM d), []) AS labels,
       coalesce((SELECT list(sales ORDER BY date) FROM d), []) AS sales,
       coalesce((SELECT list(profit ORDER BY date) FROM d), []) AS profit
UNION ALL
SELECT 'category',
       coalesce((SELECT list(coalesce(category, 'null') ORDER BY rank) FROM c), []),
       coalesce((SELECT list(sales ORDER BY rank) FROM c), []),
       coalesce((SELECT list(profit ORDER BY rank) FROM c), [])
"""
