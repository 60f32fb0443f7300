"""Till scans: barcode lookup, scan admission and cart folding over the scan log.

A scan is admitted against a stock snapshot (the ledger); nothing is
reserved, so overselling stays possible, as at the till. Carts are folded
from their events with grouped aggregates joined back on (cart, product),
never by a window over a cart's raw events, so a busy cart or product is
spread over many tasks by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.numbers import scan_quantity
from stockflow.functions.text import match_key, strip_scan
from stockflow.operators.common import count_sum, money_sum
from stockflow.session import materialize
from stockflow.sources.schemas import MONEY, MONEY_SUM


def stock_lookup(ledger: DataFrame) -> DataFrame:
    """One row per barcode key of the active ledger: catalogue barcode, name, price, cost, stock."""
    return ledger.groupBy(match_key("barcode").alias("_lkey")).agg(
        F.min_by(
            F.struct(
                F.col("barcode").alias("_barcode"), F.col("item_name").alias("_name"),
                F.col("selling_price").alias("_price"), F.col("unit_cost").alias("_cost"),
                F.col("current_stock").alias("_stock"),
            ),
            "barcode",
        ).alias("_p")
    ).select("_lkey", "_p.*")


def resolve_scans(scan_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every distinct scan, resolved by lookup_scans.

    Rows sharing a scan_id are identical copies, so a plain distinct removes
    them with a hash aggregate on the row itself.
    """
    return lookup_scans(scan_log.distinct(), ledger)


def lookup_scans(scans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each scan with its trimmed code, quantity, outcome and product.

    outcome (for every action): ignored (code null or under 4 characters),
    not_found, out_of_stock (stock ≤ 0) or accepted. The ledger is a static
    snapshot, so this also runs on a stream as a stream-static join.
    """
    scans = scans.withColumn("code", strip_scan("barcode"))
    joined = scans.join(stock_lookup(ledger), match_key("code") == F.col("_lkey"), "left")
    outcome = (
        F.when(F.col("code").isNull() | (F.length("code") < 4), F.lit("ignored"))
        .when(F.col("_lkey").isNull(), F.lit("not_found"))
        .when(F.col("_stock") <= 0, F.lit("out_of_stock"))
        .otherwise(F.lit("accepted"))
    )
    found = outcome.isin("out_of_stock", "accepted")
    return joined.select(
        "scan_id", "ts", "cart_id", "action", "code",
        F.when(found, F.col("_barcode")).alias("product_barcode"),
        scan_quantity("qty").alias("q"),
        outcome.alias("outcome"),
        F.when(found, F.col("_price")).alias("selling_price"),
        F.when(found, F.col("_cost")).alias("unit_cost"),
    )


def admit_scans(scan_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Outcome and effective quantity of every distinct add scan."""
    return resolve_scans(scan_log, ledger).filter(F.col("action") == "add").select(
        "scan_id", "cart_id", "code", F.col("product_barcode").alias("barcode"),
        F.col("q").alias("qty"), "outcome",
    )


def lookup_barcodes(scan_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every distinct trimmed code of the log resolved to its active product and stock.

    Codes are made distinct before the lookup, so a code scanned a million
    times is looked up once.
    """
    codes = scan_log.filter(F.col("barcode").isNotNull()).select(strip_scan("barcode").alias("code")).distinct()
    joined = codes.join(stock_lookup(ledger), match_key("code") == F.col("_lkey"), "left")
    found = F.col("_lkey").isNotNull()
    return joined.select(
        "code", found.alias("found"),
        F.col("_barcode").alias("barcode"), F.col("_name").alias("item_name"),
        F.col("_price").alias("selling_price"), F.col("_cost").alias("unit_cost"),
        F.col("_stock").alias("current_stock"),
    )


def build_carts(scan_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Final lines of every cart, folded from its distinct scans by fold_carts."""
    # The resolved events feed several aggregates; materialising them once
    # keeps the stock snapshot (an aggregate over all lines) from being
    # derived once per branch.
    return fold_carts(materialize(resolve_scans(scan_log, ledger)))


def fold_carts(events: DataFrame) -> DataFrame:
    """Final lines of every cart from its resolved scans in (ts, scan_id) order.

    add (accepted only) creates a line at the end or adds to an existing one;
    set_qty overwrites an existing line's quantity (0 becomes 1); remove drops
    the line; clear drops every line. As aggregates: only events after the
    cart's last clear and after the product's last remove matter; the line
    exists if an accepted add follows, created by the first such add; its
    quantity is the last later set_qty plus the adds after that set (or all
    the adds when there is none).
    """
    events = events.withColumn("o", F.struct("ts", "scan_id"))
    clears = events.filter(F.col("action") == "clear").groupBy("cart_id").agg(F.max("o").alias("_clear"))
    live = (
        events.filter(
            ((F.col("action") == "add") & (F.col("outcome") == "accepted"))
            | (F.col("action").isin("set_qty", "remove") & F.col("code").isNotNull())
        )
        .withColumn("key", F.when(F.col("action") == "add", match_key("product_barcode")).otherwise(match_key("code")))
        .join(clears, "cart_id", "left")
        .filter(F.col("_clear").isNull() | (F.col("o") > F.col("_clear")))
        .drop("_clear")
    )
    removes = live.filter(F.col("action") == "remove").groupBy("cart_id", "key").agg(F.max("o").alias("_removed"))
    epoch = (
        live.join(removes, ["cart_id", "key"], "left")
        .filter(F.col("_removed").isNull() | (F.col("o") > F.col("_removed")))
        .filter(F.col("action") != "remove")
        .drop("_removed")
    )
    created = epoch.filter(F.col("action") == "add").groupBy("cart_id", "key").agg(
        F.min("o").alias("_created"),
        F.min_by(F.struct("product_barcode", "selling_price", "unit_cost"), "o").alias("_product"),
    )
    after = epoch.join(created, ["cart_id", "key"], "inner").filter(F.col("o") >= F.col("_created"))
    sets = after.filter(F.col("action") == "set_qty").groupBy("cart_id", "key").agg(
        F.max("o").alias("_set"), F.max_by("q", "o").alias("_set_q")
    )
    lines = (
        after.filter(F.col("action") == "add")
        .join(sets, ["cart_id", "key"], "left")
        .groupBy("cart_id", "key")
        .agg(
            F.first("_created").alias("_created"),
            F.first("_product").alias("_product"),
            F.first("_set_q").alias("_set_q"),
            F.sum(F.when(F.col("_set").isNull() | (F.col("o") > F.col("_set")), F.col("q")).otherwise(F.lit(0))).alias("_adds"),
        )
    )
    place = F.row_number().over(Window.partitionBy("cart_id").orderBy("_created"))  # a cart has few lines
    return lines.select(
        "cart_id",
        F.col("_product.product_barcode").alias("barcode"),
        place.alias("position"),
        (F.coalesce(F.col("_set_q"), F.lit(0)) + F.col("_adds")).cast("int").alias("qty"),
        F.col("_product.selling_price").cast(MONEY).alias("selling_price"),
        F.col("_product.unit_cost").cast(MONEY).alias("unit_cost"),
    )


def cart_totals(cart_lines: DataFrame) -> DataFrame:
    """Subtotal, profit, units and lines per cart; the total equals the subtotal."""
    qty = F.col("qty").cast("decimal(10,0)")
    return cart_lines.groupBy("cart_id").agg(
        money_sum(qty * F.col("selling_price")).alias("subtotal"),
        money_sum(qty * (F.col("selling_price") - F.col("unit_cost"))).alias("profit"),
        count_sum("qty").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    ).withColumn("total", F.col("subtotal").cast(MONEY_SUM))


_LOOKUP_SQL = """
WITH lookup AS (
  SELECT lower(rtrim(barcode)) AS lkey, min(barcode) AS barcode, arg_min(item_name, barcode) AS item_name,
         arg_min(selling_price, barcode) AS selling_price, arg_min(unit_cost, barcode) AS unit_cost,
         arg_min(current_stock, barcode) AS current_stock
  FROM ledger GROUP BY 1
)"""


def _scan_sql(ledger_sql: str) -> str:
    return f"WITH ledger AS ({ledger_sql}), " + _LOOKUP_SQL.strip()[len("WITH "):]


def admit_scans_sql(ledger_sql: str) -> str:
    return _scan_sql(ledger_sql) + r""", s AS (
  SELECT scan_id, any_value(cart_id) AS cart_id, any_value(action) AS action,
         trim(any_value(barcode), ' ' || chr(9) || chr(13) || chr(10)) AS code, any_value(qty) AS qty
  FROM scan_log GROUP BY scan_id
), q AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(qty, '^[ \t\n\r\x0b\x0c]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS lead
  FROM s WHERE action = 'add'
)
SELECT q.scan_id, q.cart_id, q.code,
       CASE WHEN q.code IS NULL OR length(q.code) < 4 THEN NULL ELSE l.barcode END AS barcode,
       CAST(CASE WHEN q.lead IS NULL OR q.lead = 0 THEN 1 ELSE q.lead END AS INTEGER) AS qty,
       CASE WHEN q.code IS NULL OR length(q.code) < 4 THEN 'ignored'
            WHEN l.lkey IS NULL THEN 'not_found'
            WHEN l.current_stock <= 0 THEN 'out_of_stock' ELSE 'accepted' END AS outcome
FROM q LEFT JOIN lookup l ON l.lkey = lower(rtrim(q.code))
"""


def lookup_barcodes_sql(ledger_sql: str) -> str:
    return _scan_sql(ledger_sql) + r""", c AS (
  SELECT DISTINCT trim(barcode, ' ' || chr(9) || chr(13) || chr(10)) AS code FROM scan_log WHERE barcode IS NOT NULL
)
SELECT c.code, l.lkey IS NOT NULL AS found, l.barcode, l.item_name, l.selling_price, l.unit_cost, l.current_stock
FROM c LEFT JOIN lookup l ON l.lkey = lower(rtrim(c.code))
"""


def build_carts_sql(ledger_sql: str) -> str:
    """DuckDB statement of the cart fold, for cross-checks."""
    return _scan_sql(ledger_sql) + r""", s AS (
  SELECT DISTINCT scan_id, ts, cart_id, barcode, action, qty FROM scan_log
), e AS (
  SELECT s.scan_id, s.ts, s.cart_id, s.action,
         trim(s.barcode, ' ' || chr(9) || chr(13) || chr(10)) AS code,
         TRY_CAST(nullif(regexp_extract(s.qty, '^[ \t\n\r\x0b\x0c]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS lead
  FROM s
), r AS (
  SELECT e.*, l.lkey, l.barcode AS product_barcode, l.selling_price, l.unit_cost, l.current_stock,
         CASE WHEN e.lead IS NULL OR e.lead = 0 THEN 1 ELSE e.lead END AS q
  FROM e LEFT JOIN lookup l ON l.lkey = lower(rtrim(e.code))
), clears AS (
  SELECT cart_id, max((ts, scan_id)) AS o FROM r WHERE action = 'clear' GROUP BY cart_id
), live AS (
  SELECT r.*, (r.ts, r.scan_id) AS o,
         CASE WHEN r.action = 'add' THEN lower(rtrim(r.product_barcode)) ELSE lower(rtrim(r.code)) END AS key
  FROM r LEFT JOIN clears c ON c.cart_id = r.cart_id
  WHERE (c.o IS NULL OR (r.ts, r.scan_id) > c.o)
    AND ((r.action = 'add' AND r.code IS NOT NULL AND length(r.code) >= 4 AND r.lkey IS NOT NULL AND r.current_stock > 0)
         OR (r.action IN ('set_qty', 'remove') AND r.code IS NOT NULL))
), removes AS (
  SELECT cart_id, key, max(o) AS o FROM live WHERE action = 'remove' GROUP BY cart_id, key
), epoch AS (
  SELECT v.* FROM live v LEFT JOIN removes m ON m.cart_id = v.cart_id AND m.key = v.key
  WHERE v.action <> 'remove' AND (m.o IS NULL OR v.o > m.o)
), created AS (
  SELECT cart_id, key, min(o) AS o, arg_min(product_barcode, o) AS barcode,
         arg_min(selling_price, o) AS selling_price, arg_min(unit_cost, o) AS unit_cost
  FROM epoch WHERE action = 'add' GROUP BY cart_id, key
), sets AS (
  SELECT p.cart_id, p.key, max(p.o) AS o, arg_max(p.q, p.o) AS q
  FROM epoch p JOIN created c ON c.cart_id = p.cart_id AND c.key = p.key
  WHERE p.action = 'set_qty' AND p.o > c.o GROUP BY p.cart_id, p.key
), qty AS (
  SELECT c.cart_id, c.key, c.o, c.barcode, c.selling_price, c.unit_cost,
         coalesce(any_value(t.q), 0) + sum(CASE WHEN t.o IS NULL OR p.o > t.o THEN p.q ELSE 0 END) AS qty
  FROM created c JOIN epoch p ON p.cart_id = c.cart_id AND p.key = c.key AND p.action = 'add' AND p.o >= c.o
  LEFT JOIN sets t ON t.cart_id = c.cart_id AND t.key = c.key
  GROUP BY c.cart_id, c.key, c.o, c.barcode, c.selling_price, c.unit_cost
)
SELECT cart_id, barcode, CAST(row_number() OVER (PARTITION BY cart_id ORDER BY o) AS INTEGER) AS position,
       CAST(qty AS INTEGER) AS qty, CAST(selling_price AS DECIMAL(12,2)) AS selling_price,
       CAST(unit_cost AS DECIMAL(12,2)) AS unit_cost
FROM qty
"""


def cart_totals_sql(ledger_sql: str) -> str:
    return f"""
WITH lines AS ({build_carts_sql(ledger_sql)})
SELECT cart_id, CAST(sum(qty * selling_price) AS DECIMAL(22,2)) AS subtotal,
       CAST(sum(qty * (selling_price - unit_cost)) AS DECIMAL(22,2)) AS profit,
       CAST(sum(qty) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(qty * selling_price) AS DECIMAL(22,2)) AS total
FROM lines GROUP BY cart_id
"""
