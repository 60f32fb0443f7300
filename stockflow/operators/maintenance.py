"""Master-data maintenance and voids as set-based jobs.

Each function takes the current table and a DataFrame of requested changes
and returns the next table (plus a decision log where requests can be
refused). Nothing is updated in place: callers write the result to a new
location, never over its own input.
"""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.text import SCAN_WHITESPACE, match_key
from stockflow.operators.catalog import TEXT_FIELDS, clean_items
from stockflow.operators.components import connected_components
from stockflow.operators.ledger import inventory_ledger, is_active, stock_movements
from stockflow.operators.sequencing import assign_ids
from stockflow.session import materialize, ship_package
from stockflow.sources.schemas import SETTING_KEYS

ITEM_FIELDS = TEXT_FIELDS + ["unit_cost", "selling_price", "reorder_level"]
PRODUCT_COLUMNS = [
    "id", "barcode", "item_id", "item_name", "category", "unit", "supplier", "unit_cost",
    "selling_price", "reorder_level", "is_active", "created_at", "updated_at",
]


def active_admins(staff: DataFrame) -> DataFrame:
    """(actor_id) of staff allowed to edit master data and void lines."""
    return staff.filter(F.coalesce(F.col("is_active"), F.lit(False)) & (F.col("role") == "admin")).select(
        F.col("id").alias("actor_id")
    )


def authorize(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Add `role`, `allowed` and `reason` (no_actor, inactive, role) for each request's actor."""
    actors = staff.select(
        F.col("id").alias("_actor"), F.col("role").alias("role"), F.col("is_active").alias("_active")
    )
    joined = requests.join(actors, F.col("actor_id") == F.col("_actor"), "left")
    reason = (
        F.when(F.col("_actor").isNull(), F.lit("no_actor"))
        .when(~F.coalesce(F.col("_active"), F.lit(False)), F.lit("inactive"))
        .when(F.col("role") != "admin", F.lit("role"))
    )
    return joined.withColumn("reason", reason).withColumn("allowed", F.col("reason").isNull()).drop("_actor", "_active")


def authorize_changes(item_changes: DataFrame, void_requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Audit item edits and void requests against the role matrix: both are admin only."""
    requests = item_changes.select(F.lit("item").alias("kind"), F.col("seq").alias("ref"), "actor_id").unionByName(
        void_requests.select(F.lit("void").alias("kind"), F.col("seq").alias("ref"), "actor_id")
    )
    return authorize(requests, staff).select("kind", "ref", "actor_id", "role", "allowed", "reason")


# ---------------------------------------------------------------- voids


def void_decisions(void_requests: DataFrame, staff: DataFrame, invoice_lines: DataFrame,
                   receipt_lines: DataFrame) -> DataFrame:
    """Decision per void request: refused, not_found or deleted.

    Refused unless the actor is an active admin. An allowed request for a line
    that does not exist, or that an earlier allowed request already deleted,
    is not_found. The first allowed request per line is found by a grouped
    minimum, not a window.
    """
    checked = authorize(void_requests, staff)
    allowed = checked.filter("allowed")

    def found(lines: DataFrame, target: str) -> DataFrame:
        # The requested ids are the small side of the semi join: adaptive
        # execution can broadcast them and stream the line table's id column
        # past them instead of shuffling it.
        wanted = allowed.filter(F.col("target") == target).select(F.col("line_id").alias("id")).distinct()
        return lines.select("id").join(wanted, "id", "left_semi").select(
            F.lit(target).alias("_t"), F.col("id").alias("_id")
        )

    targets = found(invoice_lines, "sale").unionByName(found(receipt_lines, "receipt"))
    existing = allowed.join(
        targets, (F.col("target") == F.col("_t")) & (F.col("line_id") == F.col("_id")), "left_semi"
    )
    first = existing.groupBy("target", "line_id").agg(F.min("seq").alias("_first"))
    decided = checked.join(first, ["target", "line_id"], "left")
    decision = (
        F.when(~F.col("allowed"), F.lit("refused"))
        .when(F.col("_first") == F.col("seq"), F.lit("deleted"))
        .otherwise(F.lit("not_found"))
    )
    return decided.select("seq", "target", "line_id", decision.alias("decision"))


def deleted_ids(decisions: DataFrame, target: str) -> DataFrame:
    return decisions.filter((F.col("decision") == "deleted") & (F.col("target") == target)).select(
        F.col("line_id").alias("id")
    )


def without_voided(lines: DataFrame, decisions: DataFrame, target: str) -> DataFrame:
    """The lines of one table that no decision deletes."""
    return lines.join(deleted_ids(decisions, target), "id", "left_anti")


def process_void_requests(void_requests: DataFrame, staff: DataFrame, invoice_lines: DataFrame,
                          receipt_lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (decisions, next invoice_lines, next receipt_lines).

    Single lines go, never whole invoices; the other lines of a document stay.
    """
    decisions = void_decisions(void_requests, staff, invoice_lines, receipt_lines)
    return decisions, without_voided(invoice_lines, decisions, "sale"), without_voided(receipt_lines, decisions, "receipt")


def void_lines_restock(void_requests: DataFrame, staff: DataFrame, invoice_lines: DataFrame,
                       receipt_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per active product whose stock the voids change: stock before, after and the delta.

    Only the deleted lines are aggregated: stock_after = stock_before − (their
    receipts − their sales), so the ledger is derived once, not twice.
    """
    decisions = void_decisions(void_requests, staff, invoice_lines, receipt_lines)
    gone_sales = invoice_lines.join(deleted_ids(decisions, "sale"), "id", "left_semi")
    gone_receipts = receipt_lines.join(deleted_ids(decisions, "receipt"), "id", "left_semi")
    delta = (
        stock_movements(gone_receipts, gone_sales)
        .groupBy("key")
        .agg((F.sum("qty_out") - F.sum("qty_in")).alias("delta"))
        .filter(F.col("delta") != 0)
    )
    before = inventory_ledger(products, receipt_lines, invoice_lines).select(
        "barcode", F.col("current_stock").alias("stock_before")
    )
    return before.join(delta, match_key("barcode") == F.col("key"), "inner").select(
        "barcode", "stock_before",
        (F.col("stock_before") + F.col("delta")).alias("stock_after"),
        F.col("delta").cast("long").alias("delta"),
    )


# ---------------------------------------------------------------- item master


def _settle(batches):
    """Go through each group's holdings and changes in order and say what becomes of every change."""
    rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    decided = []
    for _, group in itertools.groupby(rows, key=lambda row: row["root"]):
        holder: dict[str, int] = {}
        holds: dict[int, str] = {}
        for row in group:
            product, key, reason = row["product"], row["key"], None
            if row["action"] == "hold":
                holder[key], holds[product] = product, key
                continue
            if row["action"] != "add" and product not in holds:
                reason = "unknown_id"
            elif row["action"] != "deactivate" and holder.get(key, product) != product:
                reason = "duplicate_barcode"
            elif row["action"] != "deactivate":
                if holder.get(holds.get(product)) == product:
                    del holder[holds[product]]
                holder[key], holds[product] = product, key
            decided.append((row["seq"], reason))
        if len(decided) > 10_000:
            yield _decisions(decided)
            decided = []
    yield _decisions(decided)


def _decisions(decided: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([seq for seq, _ in decided], pa.int64()), pa.array([why for _, why in decided], pa.string())],
                                      names=["seq", "found_reason"])


def _settled(changes: DataFrame, products: DataFrame) -> DataFrame:
    """(seq, found_reason) for changes (seq, action, product, key); null means that a change applies.

    Whether a barcode is free and an id exists depends on earlier changes, but only on
    those linked through shared products and barcodes. Each set of linked changes
    is gone through in order by one task, whatever the number of sets.
    """
    holdings = products.select(F.lit(None).cast("long").alias("seq"), F.lit("hold").alias("action"), F.col("id").alias("product"), match_key("barcode").alias("key"))
    touched = holdings.join(changes.select("product").distinct(), "product", "left_semi").unionByName(
        holdings.join(changes.filter("key IS NOT NULL").select("key").distinct(), "key", "left_semi").select(*holdings.columns)).distinct()
    rows = materialize(touched.unionByName(changes))
    item, code = F.concat(F.lit("item "), "product"), F.concat(F.lit("code "), "key")
    links = rows.filter("key IS NOT NULL").select(item.alias("a"), code.alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "_item")
    grouped = rows.withColumn("_item", item).join(roots, "_item", "left").withColumn("root", F.coalesce("root", "_item")).drop("_item")
    ship_package(changes.sparkSession)
    in_order = grouped.repartition("root").sortWithinPartitions("root", F.asc_nulls_first("seq"), "product")
    return in_order.mapInArrow(_settle, "seq long, found_reason string")


def apply_item_changes(item_changes: DataFrame, products: DataFrame, staff: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the item change log in seq order.

    Returns (next products, refusal log (seq, action, id, reason), barcode
    renames (old_key, new_barcode)).

    Only active admins' changes count. Fields are cleaned as in clean_items.
    An add needs a non-empty barcode, name, category and unit, and a barcode
    no product holds (inactive ones included). An update overwrites the nine
    fields of an existing id and is refused if another product holds its
    barcode at that moment. A deactivation clears is_active. Later changes
    may name the id of an item that was added earlier in the log.
    """
    admins = active_admins(staff).withColumn("_admin", F.lit(True))
    empty = F.lit(False)
    for c in ("barcode", "item_name", "category", "unit"):
        empty = empty | F.coalesce(F.col(c) == "", F.lit(True))
    static = (
        F.when(F.col("_admin").isNull(), F.lit("not_admin"))
        .when((F.col("action") == "add") & empty, F.lit("empty_field"))
        .when(~F.col("action").isin("add", "update", "deactivate"), F.lit("unknown_action"))
        .when((F.col("action") != "add") & F.col("id").isNull(), F.lit("unknown_id"))
    )
    changes = materialize(clean_items(item_changes).join(admins, "actor_id", "left").withColumn("static_reason", static).drop("_admin"))

    # New products get ids in seq order, whether or not their add succeeds;
    # refused adds simply never appear, as an auto-increment skips values.
    adds = assign_ids(products, changes.filter(F.col("action") == "add").select("seq"), [F.col("seq")], "new_id")
    changes = changes.join(adds, "seq", "left").withColumn("product", F.when(F.col("action") == "add", F.col("new_id")).otherwise(F.col("id")))
    key = F.when(F.col("action") != "deactivate", F.coalesce(match_key("barcode"), F.lit("")))
    found = _settled(changes.filter("static_reason IS NULL").select("seq", "action", "product", key.alias("key")), products)
    outcome = materialize(changes.join(found, "seq", "left").withColumn("reason", F.coalesce("static_reason", "found_reason")))
    refused = outcome.filter("reason IS NOT NULL").select("seq", "action", "id", "reason")
    done = outcome.filter("reason IS NULL")

    added = done.filter("action = 'add'").select(
        F.col("product").alias("id"), *ITEM_FIELDS, F.lit(True).alias("is_active"),
        F.col("changed_at").alias("created_at"), F.col("changed_at").alias("updated_at"))
    start = products.select(*PRODUCT_COLUMNS).unionByName(added.select(*PRODUCT_COLUMNS))
    # The last update sets the fields; the time is that of the last change that altered a value.
    fields, when = F.struct(*ITEM_FIELDS), F.struct("seq", "changed_at")
    updates = done.filter("action = 'update'").select("id", "seq", "changed_at", fields.alias("new"))
    before = F.lag("new").over(Window.partitionBy("id").orderBy("seq"))
    updates = updates.withColumn("before", before).join(start.select("id", fields.alias("first")), "id")
    last = updates.groupBy("id").agg(
        F.max_by("new", "seq").alias("new"), F.max(F.when(F.col("new") != F.coalesce("before", "first"), when)).alias("touched"))
    offs = done.filter("action = 'deactivate'").groupBy("id").agg(F.min(when).alias("off"))
    rows = start.join(last, "id", "left").join(offs, "id", "left")
    off = F.when(F.coalesce("is_active", F.lit(True)), F.col("off"))
    next_products = rows.select(
        "id", *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in ITEM_FIELDS],
        F.when(F.col("off").isNotNull(), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        "created_at", F.coalesce(F.greatest("touched", off)["changed_at"], F.col("updated_at")).alias("updated_at"),
    ).select(*PRODUCT_COLUMNS)

    renames = (
        products.select("id", match_key("barcode").alias("old_key"), F.col("barcode").alias("_old"))
        .join(last.select("id", F.col("new.barcode").alias("new_barcode")), "id")
        .filter(~F.col("_old").eqNullSafe(F.col("new_barcode")))
        .select("old_key", "new_barcode")
    )
    return next_products, refused, renames


def cascade_barcodes(facts: DataFrame, renames: DataFrame) -> DataFrame:
    """Carry changed barcodes into a fact table; other columns stay as they are.

    Lines match the old barcode under the shared key, as every link from a
    line to the catalogue does. Only renamed products' lines change.
    """
    joined = facts.join(renames, match_key("barcode") == F.col("old_key"), "left")
    return joined.withColumn("barcode", F.coalesce(F.col("new_barcode"), F.col("barcode"))).select(*facts.columns)


# ---------------------------------------------------------------- suppliers and staff


def apply_supplier_changes(suppliers: DataFrame, changes: DataFrame) -> DataFrame:
    """Adds, edits and deletes by supplier id; text fields trimmed of spaces, tabs, CR and LF.

    `changes` has (seq, action, id, name, contact, address, email). The last
    change per id wins; edits of unknown or deleted ids are ignored. Renames do not reach the products' supplier names.
    """
    fields = ["name", "contact", "address", "email"]
    last = changes.groupBy("id").agg(
        F.max_by(F.struct("action", *fields), "seq").alias("c"),
        F.max(F.when(F.col("action") == "add", F.col("seq"))).alias("_added"),
        F.max(F.when(F.col("action") == "delete", F.col("seq"))).alias("_deleted"),
    ).join(suppliers.select("id", F.lit(True).alias("_stored")), "id", "left")
    # An edit reaches a supplier that was there when it came: stored or added, and not deleted since.
    there = F.when(F.col("_deleted").isNull(), F.col("_stored").isNotNull() | F.col("_added").isNotNull()).otherwise(
        F.coalesce(F.col("_added") > F.col("_deleted"), F.lit(False)))
    last = last.filter((F.col("c.action") != "edit") | there | F.col("_deleted").isNotNull()).select(
        "id", "c.*", ((F.col("c.action") == "add") | ((F.col("c.action") == "edit") & there)).alias("_written"))
    trimmed = last.select("id", "_written", *[F.btrim(F.col(c), F.lit(SCAN_WHITESPACE)).alias(c) for c in fields])
    kept = suppliers.join(trimmed.select("id"), "id", "left_anti").select("id", *fields)
    written = trimmed.filter("_written").select("id", *fields)
    return kept.unionByName(written)


def apply_staff_changes(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Adds and edits of name, username and role by id.

    `changes` has (seq, action, id, name, username, role). A row whose username
    (ignoring case) belongs to another existing staff member, or to an earlier
    batch row for another id, is refused and leaves no trace. Edits keep
    is_active and created_at; adds are active; edits of unknown ids are ignored.
    """
    key = F.lower(F.col("username"))
    holders = staff.groupBy(F.lower("username").alias("_ukey")).agg(
        F.min("id").alias("_hmin"), F.max("id").alias("_hmax")
    )
    # An earlier batch row for another id: per username, the first row's id and,
    # among rows for other ids, the first seq; both are grouped minimums.
    keyed = changes.withColumn("_bkey", key)
    first = keyed.groupBy("_bkey").agg(F.min_by("id", "seq").alias("_fid"), F.min("seq").alias("_fseq"))
    other = (
        keyed.join(first, "_bkey").filter(~F.col("id").eqNullSafe(F.col("_fid")))
        .groupBy("_bkey").agg(F.min("seq").alias("_oseq"))
    )
    batch = keyed.join(first, "_bkey", "left").join(other, "_bkey", "left").join(
        holders, F.col("_bkey") == F.col("_ukey"), "left"
    )
    earlier_other = F.when(F.col("id").eqNullSafe(F.col("_fid")), F.col("_oseq")).otherwise(F.col("_fseq"))
    clash = (
        (F.col("_hmin").isNotNull() & ((F.col("_hmin") != F.col("id")) | (F.col("_hmax") != F.col("id"))))
        | (earlier_other.isNotNull() & (earlier_other < F.col("seq")))
    )
    accepted = batch.filter(~clash)
    last = accepted.groupBy("id").agg(
        F.max_by(F.struct("action", "name", "username", "role"), "seq").alias("c"),
        F.bool_or(F.col("action") == "add").alias("_added"),
    ).select("id", "_added", "c.*")
    edits = last.filter(F.col("action") == "edit").select(
        "id", F.lit(True).alias("_edit"), F.col("name").alias("_name"),
        F.col("username").alias("_username"), F.col("role").alias("_role"),
    )
    edited = F.coalesce(F.col("_edit"), F.lit(False))
    current = staff.join(edits, "id", "left").select(
        "id",
        *[F.when(edited, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("name", "username", "role")],
        "is_active",
    )
    added = last.filter("_added").join(staff.select("id"), "id", "left_anti").select(
        "id", "name", "username", "role", F.lit(True).alias("is_active")
    )
    return current.unionByName(added)


def upsert_staff(staff: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert by username ignoring case: matched rows take the batch name and role
    and keep id, username and is_active; new usernames are inserted active.

    `rows` has (seq, id, name, username, role); the first row per username
    wins. Applying the same batch twice gives the same table.
    """
    batch = rows.groupBy(F.lower("username").alias("_ukey")).agg(
        F.min_by(F.struct("id", "name", "username", "role"), "seq").alias("b")
    ).select("_ukey", "b.*")
    batch = batch.select("_ukey", *[F.col(c).alias(f"_b_{c}") for c in ("id", "name", "username", "role")])
    current = staff.withColumn("_skey", F.lower("username"))
    joined = current.join(batch, F.col("_skey") == F.col("_ukey"), "full_outer")
    matched = F.col("id").isNotNull()
    return joined.select(
        F.when(matched, F.col("id")).otherwise(F.col("_b_id")).alias("id"),
        F.when(F.col("_ukey").isNotNull(), F.col("_b_name")).otherwise(F.col("name")).alias("name"),
        F.when(matched, F.col("username")).otherwise(F.col("_b_username")).alias("username"),
        F.when(F.col("_ukey").isNotNull(), F.col("_b_role")).otherwise(F.col("role")).alias("role"),
        F.when(matched, F.col("is_active")).otherwise(F.lit(True)).alias("is_active"),
    )


def toggle_staff(staff: DataFrame, requests: DataFrame) -> DataFrame:
    """Flip is_active once per request (actor_id, target_id), except self-requests.

    An even count leaves the flag as it is; a null flag counts as not active.
    """
    counts = requests.filter(~F.col("actor_id").eqNullSafe(F.col("target_id"))).groupBy(
        F.col("target_id").alias("id")
    ).agg(F.count(F.lit(1)).alias("_n"))
    joined = staff.join(counts, "id", "left")
    odd = F.coalesce(F.col("_n"), F.lit(0)) % 2 == 1
    return joined.select(
        "id", F.when(odd, ~F.coalesce(F.col("is_active"), F.lit(False))).otherwise(F.col("is_active")).alias("is_active")
    )


def delete_staff(staff: DataFrame, invoice_lines: DataFrame, receipt_lines: DataFrame,
                 requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete staff by (actor_id, target_id) requests; an actor never deletes themself.

    Returns (decisions, next staff, next invoice_lines, next receipt_lines):
    the lines of a deleted member keep everything but their cashier or
    creator id, which becomes null.
    """
    decided = requests.join(staff.select(F.col("id").alias("target_id")), "target_id", "left_semi").withColumn(
        "decision", F.when(F.col("actor_id").eqNullSafe(F.col("target_id")), F.lit("refused_self")).otherwise(F.lit("deleted"))
    )
    gone = decided.filter(F.col("decision") == "deleted").select(F.col("target_id").alias("_gone")).distinct()
    next_staff = staff.join(gone, F.col("id") == F.col("_gone"), "left_anti")

    def null_out(lines: DataFrame, col: str) -> DataFrame:
        joined = lines.join(gone, F.col(col) == F.col("_gone"), "left")
        return joined.withColumn(col, F.when(F.col("_gone").isNull(), F.col(col))).select(*lines.columns)

    unknown = requests.join(staff.select(F.col("id").alias("target_id")), "target_id", "left_anti").withColumn(
        "decision", F.lit("not_found")
    )
    return (
        decided.unionByName(unknown),
        next_staff,
        null_out(invoice_lines, "cashier_id"),
        null_out(receipt_lines, "created_by"),
    )


def upsert_settings(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Write changes (seq, setting_key, setting_value) for the five known keys; last seq wins.

    Other keys in the changes are ignored; existing rows with other keys stay.
    """
    latest = changes.filter(F.col("setting_key").isin(SETTING_KEYS)).groupBy("setting_key").agg(
        F.max_by("setting_value", "seq").alias("_value"), F.lit(True).alias("_written")
    )
    joined = settings.select("setting_key", "setting_value").join(latest, "setting_key", "full_outer")
    return joined.select(
        "setting_key",
        F.when(F.coalesce(F.col("_written"), F.lit(False)), F.col("_value"))
        .otherwise(F.col("setting_value")).alias("setting_value"),
    )


def insert_missing(table: DataFrame, rows: DataFrame, key: Column, order: str) -> DataFrame:
    """Insert batch rows whose unique key is new; existing rows win, then the first in batch order.

    `key` is an expression over the table's columns (the barcode key, say);
    `order` names the batch's position column. Rows are never deduplicated by
    content, and inserting the same batch again changes nothing.
    """
    keyed = rows.withColumn("_key", key)
    first = keyed.groupBy("_key").agg(F.min_by(F.struct(*table.columns), order).alias("r"))
    existing = table.select(key.alias("_key"))
    new = first.join(existing, "_key", "left_anti").select("r.*")
    return table.unionByName(new)


AUTHORIZE_CHANGES_SQL = """
WITH r AS (
  SELECT 'item' AS kind, seq AS ref, actor_id FROM item_changes
  UNION ALL SELECT 'void', seq, actor_id FROM void_requests
)
SELECT r.kind, r.ref, r.actor_id, s.role,
       s.id IS NOT NULL AND coalesce(s.is_active, false) AND s.role = 'admin' AS allowed,
       CASE WHEN s.id IS NULL THEN 'no_actor' WHEN NOT coalesce(s.is_active, false) THEN 'inactive'
            WHEN s.role <> 'admin' THEN 'role' END AS reason
FROM r LEFT JOIN staff s ON s.id = r.actor_id
"""

VOID_DECISIONS_SQL = """
WITH a AS (
  SELECT v.seq, v.target, v.line_id,
         s.id IS NOT NULL AND coalesce(s.is_active, false) AND s.role = 'admin' AS allowed
  FROM void_requests v LEFT JOIN staff s ON s.id = v.actor_id
), e AS (
  SELECT target, line_id, min(seq) AS first FROM a
  WHERE allowed AND ((target = 'sale' AND line_id IN (SELECT id FROM invoice_lines))
                  OR (target = 'receipt' AND line_id IN (SELECT id FROM receipt_lines)))
  GROUP BY target, line_id
)
SELECT a.seq, a.target, a.line_id,
       CASE WHEN NOT a.allowed THEN 'refused' WHEN e.first = a.seq THEN 'deleted' ELSE 'not_found' END AS decision
FROM a LEFT JOIN e ON e.target = a.target AND e.line_id = a.line_id
"""

VOID_LINES_RESTOCK_SQL = f"""
WITH d AS ({VOID_DECISIONS_SQL}),
mv AS (
  SELECT lower(rtrim(barcode)) AS key, qty_in AS q, id, 'receipt' AS t FROM receipt_lines
  UNION ALL SELECT lower(rtrim(barcode)), -qty_sold, id, 'sale' FROM invoice_lines
), before AS (SELECT key, sum(q) AS s FROM mv GROUP BY key),
after AS (
  SELECT key, sum(q) AS s FROM mv
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.decision = 'deleted' AND d.target = mv.t AND d.line_id = mv.id)
  GROUP BY key
), p AS (
  SELECT barcode, CAST(coalesce(b.s, 0) AS BIGINT) AS stock_before, CAST(coalesce(a.s, 0) AS BIGINT) AS stock_after
  FROM products LEFT JOIN before b ON b.key = lower(rtrim(barcode)) LEFT JOIN after a ON a.key = lower(rtrim(barcode))
  WHERE is_active
)
SELECT barcode, stock_before, stock_after, stock_after - stock_before AS delta FROM p WHERE stock_after <> stock_before
"""
