"""Invoice and purchase-order views: totals, detail lines, histories, settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.common import count_sum, money_sum, top_k
from stockflow.session import materialize
from stockflow.sources.schemas import SETTING_DEFAULTS, SETTING_KEYS


def staff_names(staff: DataFrame, key: str, name: str) -> DataFrame:
    """(key, name) pairs of the staff table, for naming cashiers and authors."""
    return staff.select(F.col("id").alias(key), F.col("name").alias(name))


def invoice_totals(invoice_lines: DataFrame, staff: DataFrame) -> DataFrame:
    """Per invoice number: total, profit, units, lines, and the posting time and
    cashier of its lowest-id line ('N/A' when there is no such staff member).

    A reused number merges both invoices. Lines are aggregated first (every
    aggregate has a fixed-width buffer, so it plans as a hash aggregate with a
    map-side partial step), and the staff lookup joins one row per invoice;
    adaptive execution broadcasts the staff side when its measured size allows.
    """
    per_invoice = invoice_lines.groupBy("invoice_no").agg(
        money_sum("total_sales").alias("total"),
        money_sum("profit").alias("profit"),
        count_sum("qty_sold").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.min_by("created_at", "id").alias("created_at"),
        F.min_by("cashier_id", "id").alias("cashier_id"),
    )
    named = per_invoice.select(
        "invoice_no", "total", "profit", "units", "lines", "created_at", "cashier_id",
    ).join(staff_names(staff, "cashier_id", "_name"), "cashier_id", "left")
    return named.select(
        "invoice_no", "total", "profit", "units", "lines", "created_at", "cashier_id",
        F.coalesce(F.col("_name"), F.lit("N/A")).alias("cashier"),
    )


def purchase_order_totals(receipt_lines: DataFrame) -> DataFrame:
    """Per reference number: summed line cost, line count and units; repeated numbers merge."""
    return receipt_lines.groupBy("reference_no").agg(
        money_sum("total_cost").alias("total_cost"),
        F.count(F.lit(1)).alias("lines"),
        count_sum("qty_in").alias("units"),
    )


def invoice_detail(invoice_lines: DataFrame, staff: DataFrame, invoice_no: str | None = None) -> DataFrame:
    """Every line of every invoice (or of one), numbered by id within its invoice,
    with the cashier's name or null."""
    lines = invoice_lines
    if invoice_no is not None:
        lines = lines.filter(F.col("invoice_no") == F.lit(invoice_no))
    place = F.row_number().over(Window.partitionBy("invoice_no").orderBy("id"))  # an invoice has few lines
    numbered = lines.withColumn("line_no", place)
    named = numbered.join(staff_names(staff, "cashier_id", "cashier_name"), "cashier_id", "left")
    return named.select(
        "id", "invoice_no", "line_no", "barcode", "item_name",
        "qty_sold", "selling_price", "total_sales", "profit", "cashier_name",
    )


def sales_history(invoice_lines: DataFrame, staff: DataFrame, k: int = 100) -> DataFrame:
    """The latest k sale lines by business date, then id, with the cashier's name or '-'."""
    latest = top_k(
        invoice_lines.select("id", "invoice_no", "date", "barcode", "item_name", "qty_sold",
                             "total_sales", "cashier_id"),
        [F.desc("date"), F.desc("id")], k,
    )
    named = latest.join(staff_names(staff, "cashier_id", "_name"), "cashier_id", "left")
    return named.select(
        "rank", "id", "invoice_no", "date", "barcode", "item_name", "qty_sold", "total_sales",
        F.coalesce(F.col("_name"), F.lit("-")).alias("cashier_name"),
    )


def receipt_history(receipt_lines: DataFrame, staff: DataFrame, k: int = 100) -> DataFrame:
    """The latest k receipt lines by business date, then id, with the author's name or '-'."""
    latest = top_k(
        receipt_lines.select("id", "reference_no", "date", "barcode", "item_name", "qty_in",
                             "total_cost", "created_by"),
        [F.desc("date"), F.desc("id")], k,
    )
    named = latest.join(staff_names(staff, "created_by", "_name"), "created_by", "left")
    return named.select(
        "rank", "id", "reference_no", "date", "barcode", "item_name", "qty_in", "total_cost",
        F.coalesce(F.col("_name"), F.lit("-")).alias("created_by_name"),
    )


def store_profile(settings: DataFrame) -> DataFrame:
    """The five known settings pivoted into one row, with defaults.

    A missing key or null value takes its default; an empty store name too.
    Values are otherwise kept as stored. Other keys are ignored.
    """
    known = settings.filter(F.col("setting_key").isin(SETTING_KEYS))
    row = known.agg(*[
        F.max(F.when(F.col("setting_key") == k, F.col("setting_value"))).alias(k) for k in SETTING_KEYS
    ])
    cols = []
    for k in SETTING_KEYS:
        value = F.col(k)
        if k == "store_name":
            value = F.when(value != "", value)
        cols.append(F.coalesce(value, F.lit(SETTING_DEFAULTS[k])).alias(k))
    return row.select(*cols)


def attach_settings(report: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the five store settings as constant columns to every row of a report.

    The pivot is one row of five strings by construction; it is read once and
    attached as literals, so the report itself is never joined or shuffled.
    """
    profile = store_profile(settings).first().asDict()
    return report.withColumns({k: F.lit(profile[k]).cast("string") for k in SETTING_KEYS})


def invoice_number_audit(invoice_lines: DataFrame) -> DataFrame:
    """Invoice numbers shared by more than one document (lines sharing invoice_no
    and created_at), with document, line, cashier and duplicate-line counts.

    Duplicates are lines beyond the first among lines equal in every field but
    id and created_at; they are counted per (number, content) and summed. Only the
    lines of numbers with two posting times are looked at in full.
    """
    content = ["date", "barcode", "item_name", "category", "qty_sold", "selling_price",
               "unit_cost", "cashier_id"]
    times = invoice_lines.groupBy("invoice_no").agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
    reused = times.filter("_first < _last").select("invoice_no")
    lines = materialize(invoice_lines.join(reused, "invoice_no", "left_semi").select("invoice_no", "created_at", *content))
    per_number = lines.groupBy("invoice_no").agg(
        F.count_distinct("created_at").alias("documents"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("cashier_id").alias("cashiers"),
    )
    dupes = (
        lines.groupBy("invoice_no", *content)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("invoice_no")
        .agg(F.sum(F.col("_n") - 1).cast("long").alias("duplicate_lines"))
    )
    return per_number.join(dupes, "invoice_no", "left").select(
        "invoice_no", "documents", "lines", "cashiers",
        F.coalesce("duplicate_lines", F.lit(0).cast("long")).alias("duplicate_lines"),
    )


INVOICE_TOTALS_SQL = """
WITH g AS (
  SELECT invoice_no, CAST(sum(total_sales) AS DECIMAL(22,2)) AS total,
         CAST(sum(profit) AS DECIMAL(22,2)) AS profit, CAST(sum(qty_sold) AS BIGINT) AS units,
         CAST(count(*) AS BIGINT) AS lines,
         arg_min(struct_pack(c := created_at, k := cashier_id), id) AS f
  FROM invoice_lines GROUP BY invoice_no
)
SELECT g.invoice_no, g.total, g.profit, g.units, g.lines, g.f.c AS created_at, g.f.k AS cashier_id,
       coalesce(s.name, 'N/A') AS cashier
FROM g LEFT JOIN staff s ON s.id = g.f.k
"""

PURCHASE_ORDER_TOTALS_SQL = """
SELECT reference_no, CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(qty_in) AS BIGINT) AS units
FROM receipt_lines GROUP BY reference_no
"""

INVOICE_DETAIL_SQL = """
SELECT l.id, l.invoice_no,
       CAST(row_number() OVER (PARTITION BY l.invoice_no ORDER BY l.id) AS INTEGER) AS line_no,
       l.barcode, l.item_name, l.qty_sold, l.selling_price, l.total_sales, l.profit, s.name AS cashier_name
FROM invoice_lines l LEFT JOIN staff s ON s.id = l.cashier_id
"""

SALES_HISTORY_SQL = """
WITH r AS (
  SELECT l.*, row_number() OVER (ORDER BY date DESC, id DESC) AS rn FROM invoice_lines l
)
SELECT CAST(rn AS INTEGER) AS rank, r.id, invoice_no, date, barcode, item_name, qty_sold, total_sales,
       coalesce(s.name, '-') AS cashier_name
FROM r LEFT JOIN staff s ON s.id = r.cashier_id WHERE rn <= {k}
"""

RECEIPT_HISTORY_SQL = """
WITH r AS (
  SELECT l.*, row_number() OVER (ORDER BY date DESC, id DESC) AS rn FROM receipt_lines l
)
SELECT CAST(rn AS INTEGER) AS rank, r.id, reference_no, date, barcode, item_name, qty_in, total_cost,
       coalesce(s.name, '-') AS created_by_name
FROM r LEFT JOIN staff s ON s.id = r.created_by WHERE rn <= {k}
"""

ATTACH_SETTINGS_SQL = """
WITH p AS (
  SELECT
    coalesce(nullif(max(setting_value) FILTER (WHERE setting_key = 'store_name'), ''), 'My Store') AS store_name,
    coalesce(max(setting_value) FILTER (WHERE setting_key = 'currency_symbol'), '₱') AS currency_symbol,
    coalesce(max(setting_value) FILTER (WHERE setting_key = 'low_stock_threshold'), '10') AS low_stock_threshold,
    coalesce(max(setting_value) FILTER (WHERE setting_key = 'store_address'), '') AS store_address,
    coalesce(max(setting_value) FILTER (WHERE setting_key = 'store_contact'), '') AS store_contact
  FROM store_settings
)
SELECT i.invoice_no, p.* FROM (SELECT DISTINCT invoice_no FROM invoice_lines) i, p
"""

INVOICE_NUMBER_AUDIT_SQL = """
WITH n AS (
  SELECT invoice_no, CAST(count(DISTINCT created_at) AS BIGINT) AS documents,
         CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT cashier_id) AS BIGINT) AS cashiers
  FROM invoice_lines GROUP BY invoice_no HAVING count(DISTINCT created_at) > 1
), d AS (
  SELECT invoice_no, sum(c - 1) AS duplicate_lines FROM (
    SELECT invoice_no, count(*) AS c FROM invoice_lines
    GROUP BY invoice_no, date, barcode, item_name, category, qty_sold, selling_price, unit_cost, cashier_id
  ) GROUP BY invoice_no
)
SELECT n.*, CAST(coalesce(d.duplicate_lines, 0) AS BIGINT) AS duplicate_lines
FROM n LEFT JOIN d USING (invoice_no)
"""
