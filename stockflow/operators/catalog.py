"""Catalogue views: margins, categories, searches, suppliers, staff, reorder lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.numbers import leading_decimal, leading_int, margin_pct, to_money
from stockflow.functions.text import group_label, match_key, strip_form
from stockflow.operators.common import rank_rows
from stockflow.operators.ledger import INVENTORY_LEDGER_SQL, is_active
from stockflow.operators.sequencing import number_within
from stockflow.sources.schemas import ROLES


def item_margins(products: DataFrame) -> DataFrame:
    """Catalogue margin % of every active product; 0 unless the price is positive."""
    return products.filter(is_active(products)).select(
        "id", "barcode", "item_name", "unit_cost", "selling_price",
        margin_pct(F.col("selling_price") - F.col("unit_cost"), F.col("selling_price")).alias("margin"),
    )


def active_categories(products: DataFrame) -> DataFrame:
    """Distinct categories of active products, grouped under the text key, in key order.

    The numbering runs over the category groups, a set bounded by the
    catalogue's vocabulary rather than by its rows.
    """
    groups = (
        products.filter(is_active(products))
        .groupBy(match_key("category").alias("key"))
        .agg(group_label("category").alias("category"))
    )
    ranked = rank_rows(groups, [F.asc_nulls_first("key")], "position")
    return ranked.select("category", F.col("position").cast("int").alias("position"))


def like_literal(q: str) -> str:
    """A LIKE pattern matching q anywhere; % and _ in q stay wildcards, backslashes are literal."""
    return "%" + q.replace("\\", "\\\\") + "%"


def search_items(products: DataFrame, q: str | None = None, category: str | None = None) -> DataFrame:
    """Active products whose name, barcode or item id matches %q%, ignoring case.

    q of None, '' or '0' means no text filter. % and _ inside q are wildcards.
    A category, when given, matches under the shared text key. position orders
    by lower-cased category, then lower-cased name, then id.
    """
    rows = products.filter(is_active(products))
    if q not in (None, "", "0"):
        pattern = like_literal(q)
        rows = rows.filter(
            F.coalesce(F.col("item_name").ilike(pattern), F.lit(False))
            | F.coalesce(F.col("barcode").ilike(pattern), F.lit(False))
            | F.coalesce(F.col("item_id").ilike(pattern), F.lit(False))
        )
    if category is not None:
        rows = rows.filter(match_key("category") == F.lit(category.rstrip(" ").lower()))
    rows = rows.select("id", "barcode", "item_name", "category")
    order = [F.lower("category").asc_nulls_first(), F.lower("item_name").asc_nulls_first(), F.asc("id")]
    ranked = number_within(rows, [], order, "position")
    return ranked.select("id", "barcode", "item_name", "category", F.col("position").cast("int").alias("position"))


def filter_ledger(ledger: DataFrame, category: str | None = None, status: str | None = None) -> DataFrame:
    """Ledger rows whose category and status equal the given values exactly; both apply."""
    rows = ledger
    if category is not None:
        rows = rows.filter(F.col("category") == F.lit(category))
    if status is not None:
        rows = rows.filter(F.col("status") == F.lit(status))
    return rows


def search_rows(ledger: DataFrame, q: str) -> DataFrame:
    """Ledger rows whose text (six fields joined by a space) contains q, ignoring case.

    The match is a literal substring test: % and _ are ordinary characters.
    """
    text = F.lower(F.concat_ws(" ", "barcode", "item_id", "item_name", "category", "unit", "supplier"))
    rows = ledger if q == "" else ledger.filter(text.contains(F.lit(q.lower())))
    return rows.select("barcode", "item_name")


def fetch_by_id(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Rows of a table whose key is among the requested ids, active or not.

    A semi join: a repeated request gives one row, an unknown id none.
    """
    wanted = ids.select(F.col(key)).filter(F.col(key).isNotNull())
    return table.join(wanted, key, "left_semi")


def supplier_item_counts(suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Each supplier row with its number of active products, matched by name.

    Products are first counted per supplier key, so the join is one row per
    key and suppliers sharing a name each get the full count. A supplier with
    no product has 0; one whose products are all inactive has no row.
    """
    per_key = (
        products.filter(F.col("supplier").isNotNull())
        .groupBy(match_key("supplier").alias("key"))
        .agg(
            F.count_if(is_active(products)).alias("active_items"),
            F.count(F.lit(1)).alias("all_items"),
        )
    )
    joined = suppliers.withColumn("key", match_key("name")).join(per_key, "key", "left")
    return joined.filter(F.col("all_items").isNull() | (F.col("active_items") > 0)).select(
        "id", "name", F.coalesce(F.col("active_items"), F.lit(0)).cast("long").alias("item_count")
    )


TEXT_FIELDS = ["barcode", "item_id", "item_name", "category", "unit", "supplier"]


def clean_items(raw: DataFrame) -> DataFrame:
    """Catalogue cleansing of raw form text.

    Text fields are trimmed of spaces, tabs, CR, LF, NUL and vertical tabs.
    Cost and price become the leading decimal number, rounded half away from
    zero to cents (none gives 0); the reorder level the leading integer (none
    gives 0).
    """
    cleaned = raw
    for c in TEXT_FIELDS:
        cleaned = cleaned.withColumn(c, strip_form(c))
    for c in ("unit_cost", "selling_price"):
        number = leading_decimal(strip_form(c))
        cleaned = cleaned.withColumn(c, F.coalesce(to_money(number), F.lit(0).cast("decimal(12,2)")))
    level = leading_int(strip_form("reorder_level"))
    return cleaned.withColumn("reorder_level", F.coalesce(level, F.lit(0)))


def clean_products(item_changes: DataFrame) -> DataFrame:
    """The add and update rows of the item change log, cleaned."""
    rows = item_changes.filter(F.col("action").isin("add", "update"))
    return clean_items(rows).select("seq", *TEXT_FIELDS, "unit_cost", "selling_price", "reorder_level")


def role_rank(role):
    """Position of a role in declared order (admin 1, staff 2, cashier 3); others last."""
    pos = F.array_position(F.array(*[F.lit(r) for r in ROLES]), role)
    return F.when(pos > 0, pos).otherwise(F.lit(len(ROLES) + 1))


def staff_directory(staff: DataFrame) -> DataFrame:
    """All staff by role rank, then name ignoring case, then id, with display labels."""
    rows = staff.select(
        "id", "name", "username",
        F.upper(F.substring("name", 1, 1)).alias("initial"),
        F.concat(F.upper(F.substring("role", 1, 1)), F.substring("role", 2, 1 << 30)).alias("role_label"),
        F.when(F.coalesce("is_active", F.lit(False)), F.lit("Active")).otherwise(F.lit("Inactive")).alias("status"),
        role_rank(F.col("role")).alias("_rank"),
    )
    order = [F.asc("_rank"), F.lower("name").asc_nulls_first(), F.asc("id")]
    ranked = number_within(rows, [], order, "position")
    return ranked.select(
        "id", "name", "username", F.col("position").cast("int").alias("position"),
        "initial", "role_label", "status",
    )


def reorder_alerts_by_supplier(ledger: DataFrame) -> DataFrame:
    """Every product at or below a non-null reorder level, with its supplier's alert count.

    The count per supplier (ignoring case, null with null) is an aggregate
    joined back on the key, so a supplier with many alerts is not one task.
    """
    stock, level = F.col("current_stock"), F.col("reorder_level")
    alerts = ledger.filter(level.isNotNull() & (stock <= level)).select(
        "barcode",
        F.trim("supplier").alias("supplier"),
        "item_name", "current_stock", "reorder_level",
        (level.cast("long") - stock).alias("shortfall"),
        F.when(stock <= 0, F.lit("out")).otherwise(F.lit("low")).alias("status"),
    ).withColumn("_skey", F.lower("supplier"))
    counts = alerts.groupBy(F.col("_skey").alias("_ckey")).agg(F.count(F.lit(1)).alias("supplier_items"))
    joined = alerts.join(counts, F.col("_skey").eqNullSafe(F.col("_ckey")), "inner")
    return joined.select(
        "barcode", "supplier", "item_name", "current_stock", "reorder_level", "shortfall",
        "status", "supplier_items",
    )


ITEM_MARGINS_SQL = """
SELECT id, barcode, item_name, unit_cost, selling_price,
  CASE WHEN selling_price > 0 THEN CAST(
    sign(selling_price - unit_cost) * ((2000 * abs(CAST((selling_price - unit_cost) * 100 AS HUGEINT))
      + CAST(selling_price * 100 AS HUGEINT)) // (2 * CAST(selling_price * 100 AS HUGEINT))) * 0.1
    AS DECIMAL(10,1)) ELSE CAST(0 AS DECIMAL(10,1)) END AS margin
FROM products WHERE is_active
"""

ACTIVE_CATEGORIES_SQL = """
WITH g AS (SELECT lower(rtrim(category)) AS key, min(category) AS category
           FROM products WHERE is_active GROUP BY 1)
SELECT category, CAST(row_number() OVER (ORDER BY key) AS INTEGER) AS position FROM g
"""

SEARCH_ITEMS_SQL = """
WITH m AS (
  SELECT id, barcode, item_name, category FROM products
  WHERE is_active AND (item_name ILIKE '%{q}%' OR barcode ILIKE '%{q}%' OR item_id ILIKE '%{q}%')
)
SELECT id, barcode, item_name, category,
       CAST(row_number() OVER (ORDER BY lower(category) NULLS FIRST, lower(item_name) NULLS FIRST, id) AS INTEGER) AS position
FROM m
"""

FILTER_LEDGER_SQL = f"""
WITH ledger AS ({INVENTORY_LEDGER_SQL})
SELECT barcode, category, current_stock, status FROM ledger
WHERE category = '{{category}}' AND status = '{{status}}'
"""

SEARCH_ROWS_SQL = f"""
WITH ledger AS ({INVENTORY_LEDGER_SQL})
SELECT barcode, item_name FROM ledger
WHERE contains(lower(concat_ws(' ', barcode, item_id, item_name, category, unit, supplier)), lower('{{q}}'))
"""

FETCH_BY_ID_SQL = """
SELECT id, barcode, item_name, is_active FROM products
WHERE id IN (SELECT id FROM item_changes WHERE id IS NOT NULL)
"""

SUPPLIER_ITEM_COUNTS_SQL = """
WITH k AS (
  SELECT lower(rtrim(supplier)) AS key, count(*) FILTER (WHERE is_active) AS active_items,
         count(*) AS all_items
  FROM products WHERE supplier IS NOT NULL GROUP BY 1
)
SELECT s.id, s.name, CAST(coalesce(k.active_items, 0) AS BIGINT) AS item_count
FROM suppliers s LEFT JOIN k ON lower(rtrim(s.name)) = k.key
WHERE k.all_items IS NULL OR k.active_items > 0
"""

CLEAN_PRODUCTS_SQL = r"""
WITH t AS (
  SELECT seq,
    trim(barcode, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS barcode,
    trim(item_id, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS item_id,
    trim(item_name, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS item_name,
    trim(category, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS category,
    trim(unit, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS unit,
    trim(supplier, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS supplier,
    trim(unit_cost, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS c,
    trim(selling_price, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS p,
    trim(reorder_level, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS r
  FROM item_changes WHERE action IN ('add', 'update')
)
SELECT seq, barcode, item_id, item_name, category, unit, supplier,
  CAST(coalesce(round(TRY_CAST(nullif(regexp_extract(c, '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))', 1), '') AS DECIMAL(38,10)), 2), 0) AS DECIMAL(12,2)) AS unit_cost,
  CAST(coalesce(round(TRY_CAST(nullif(regexp_extract(p, '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))', 1), '') AS DECIMAL(38,10)), 2), 0) AS DECIMAL(12,2)) AS selling_price,
  CAST(coalesce(TRY_CAST(nullif(regexp_extract(r, '^([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS INTEGER) AS reorder_level
FROM t
"""

STAFF_DIRECTORY_SQL = """
SELECT id, name, username,
  CAST(row_number() OVER (ORDER BY CASE role WHEN 'admin' THEN 1 WHEN 'staff' THEN 2
                                            WHEN 'cashier' THEN 3 ELSE 4 END,
                          lower(name) NULLS FIRST, id) AS INTEGER) AS position,
  upper(substr(name, 1, 1)) AS initial,
  upper(substr(role, 1, 1)) || substr(role, 2) AS role_label,
  CASE WHEN is_active THEN 'Active' ELSE 'Inactive' END AS status
FROM staff
"""

REORDER_ALERTS_BY_SUPPLIER_SQL = f"""
WITH ledger AS ({INVENTORY_LEDGER_SQL}), a AS (
  SELECT barcode, trim(supplier) AS supplier, item_name, current_stock, reorder_level,
         CAST(reorder_level - current_stock AS BIGINT) AS shortfall,
         CASE WHEN current_stock <= 0 THEN 'out' ELSE 'low' END AS status
  FROM ledger WHERE reorder_level IS NOT NULL AND current_stock <= reorder_level
)
SELECT a.*, CAST(count(*) OVER (PARTITION BY lower(supplier)) AS BIGINT) AS supplier_items FROM a
"""
