"""Item change log and void jobs against sequential models, plus SQL cross-checks."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from stockflow.operators import maintenance
from stockflow.operators.components import connected_components
from stockflow.sources.schemas import ITEM_CHANGES, PRODUCTS, STAFF
from stockflow.sources.tables import StoreTables
from tests.compare import assert_same, data_dir, duck

FORM_WS = " \t\n\r\x00\x0b"
TEXT = ["barcode", "item_id", "item_name", "category", "unit", "supplier"]


def clean(change):
    out = {c: (change[c].strip(FORM_WS) if change[c] is not None else None) for c in TEXT}
    for c in ("unit_cost", "selling_price"):
        m = re.match(r"^[ \t\n\r\x0b\x0c]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))", (change[c] or "").strip(FORM_WS))
        out[c] = Decimal(m.group(1)).quantize(Decimal("0.01"), ROUND_HALF_UP) if m else Decimal("0.00")
    m = re.match(r"^[ \t\n\r\x0b\x0c]*([+-]?[0-9]+)", (change["reorder_level"] or "").strip(FORM_WS))
    out["reorder_level"] = int(m.group(1)) if m else 0
    return out


def key(s):
    return None if s is None else s.rstrip(" ").lower()


def model_item_changes(folder):
    products, staff, changes = (pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in ("products", "staff", "item_changes"))
    return apply_in_order(products, staff, changes)


def apply_in_order(products, staff, changes):
    products = {r["id"]: dict(r) for r in products}
    staff = {r["id"]: r for r in staff}
    changes = sorted(changes, key=lambda r: r["seq"])
    holder = {key(p["barcode"]): i for i, p in products.items()}
    next_id = max(products)
    fields = TEXT + ["unit_cost", "selling_price", "reorder_level"]
    for c in changes:
        new_id = None
        if c["action"] == "add":
            next_id += 1
            new_id = next_id
        actor = staff.get(c["actor_id"])
        if actor is None or not actor["is_active"] or actor["role"] != "admin":
            continue
        if c["action"] == "add":
            f = clean(c)
            if any(not f[x] for x in ("barcode", "item_name", "category", "unit")) or key(f["barcode"]) in holder:
                continue
            products[new_id] = dict(id=new_id, **f, is_active=True, created_at=c["changed_at"], updated_at=c["changed_at"])
            holder[key(f["barcode"])] = new_id
        elif c["action"] == "update":
            p = products.get(c["id"])
            if p is None:
                continue
            f = clean(c)
            k = key(f["barcode"])
            if holder.get(k, c["id"]) != c["id"]:
                continue
            old = key(p["barcode"])
            if holder.get(old) == c["id"]:
                del holder[old]
            holder[k] = c["id"]
            if any(p[x] != f[x] for x in fields):
                p["updated_at"] = c["changed_at"]
            p.update(f)
        elif c["action"] == "deactivate":
            p = products.get(c["id"])
            if p is None:
                continue
            if p["is_active"] is not False:
                p["updated_at"] = c["changed_at"]
            p["is_active"] = False
    return products


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_item_changes_match_sequential_model(spark, scale):
    folder = data_dir(scale)
    tables = StoreTables(spark, folder)
    nxt, refused, renames = maintenance.apply_item_changes(tables.item_changes, tables.products, tables.staff)
    got = {r["id"]: r.asDict() for r in nxt.collect()}
    expected = model_item_changes(folder)
    assert set(got) == set(expected)
    for i, e in expected.items():
        g = got[i]
        for c, v in e.items():
            if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            assert g[c] == v, (i, c, g[c], v)
    assert refused.count() > 0


def test_changes_follow_each_other_in_long_chains(spark):
    # Made-up catalogue and change log: renames that each need the one before, many adds of one barcode,
    # and an item that is added, edited, deactivated and edited again.
    at = dt.datetime(2025, 1, 1)
    columns = [f.name for f in PRODUCTS.fields]
    cost = Decimal("1.00")
    products = [dict(zip(columns, (i, f"B{i}", None, "n", "c", "u", None, cost, cost, 0, True, at, at), strict=True)) for i in range(1, 102)]
    staff = [dict(id=1, name="A", username="a", role="admin", is_active=True, created_at=at, updated_at=at)]
    log = []

    def change(action, item=None, barcode=None, name="n"):
        text = {} if action == "deactivate" else dict(barcode=barcode, item_name=name, category="c", unit="u", unit_cost="1", selling_price="1", reorder_level="0")
        row = dict.fromkeys(f.name for f in ITEM_CHANGES.fields)
        log.append(row | dict(seq=len(log) + 1, actor_id=1, changed_at=at + dt.timedelta(minutes=len(log)), action=action, id=item) | text)

    change("update", 101, "free")
    for i in range(100, 0, -1):
        change("update", i, f"b{i + 1} ")
    change("update", 50, "B10")
    change("add", barcode="new", name="first")          # gets id 102
    change("update", 102, "newer", "second")
    change("deactivate", 102)
    change("update", 102, "newer", "third")
    change("update", 103, "early")                       # before it is added
    for _ in range(3000):
        change("add", barcode="Same")
    change("update", 103, "other")
    change("add", barcode="same")
    frames = [spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
              for rows, schema in ((log, ITEM_CHANGES), (products, PRODUCTS), (staff, STAFF))]
    nxt, refused, _ = maintenance.apply_item_changes(*frames)
    assert {r.id: r.asDict() for r in nxt.collect()} == apply_in_order(products, staff, log)
    reasons = Counter(r.reason for r in refused.collect())
    assert reasons == {"duplicate_barcode": 3000, "unknown_id": 1}


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(0, 400)] + [(1000, k) for k in range(1001, 1300)] + [(5000, 5000)]
    random.Random(3).shuffle(chain)
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect():
        found[r.root].add(r.node)
    assert sorted(map(len, found.values())) == [1, 300, 401]


def test_renamed_barcodes_carry_into_lines(spark):
    # Made-up catalogue and lines: product 1 is renamed, a line spelled in another case follows it.
    products = spark.createDataFrame([(1, "AB1"), (2, "CD2")], "id long, barcode string")
    lines = spark.createDataFrame([(10, "ab1 "), (11, "CD2"), (12, "zz")], "id long, barcode string")
    renames = spark.createDataFrame([("ab1", "NEW1")], "old_key string, new_barcode string")
    out = dict(maintenance.cascade_barcodes(lines, renames).collect())
    assert out == {10: "NEW1", 11: "CD2", 12: "zz"}
    assert products.count() == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_void_decisions_match_sql(spark, scale):
    folder = data_dir(scale)
    tables = StoreTables(spark, folder)
    decisions, sales, receipts = maintenance.process_void_requests(
        tables.void_requests, tables.staff, tables.invoice_lines, tables.receipt_lines)
    assert_same(decisions, duck(folder), maintenance.VOID_DECISIONS_SQL)
    deleted = decisions.filter("decision = 'deleted'").count()
    assert tables.invoice_lines.count() + tables.receipt_lines.count() - sales.count() - receipts.count() == deleted
    restock = maintenance.void_lines_restock(
        tables.void_requests, tables.staff, tables.invoice_lines, tables.receipt_lines, tables.products)
    assert_same(restock, duck(folder), maintenance.VOID_LINES_RESTOCK_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_authorize_changes_matches_sql(spark, scale):
    folder = data_dir(scale)
    tables = StoreTables(spark, folder)
    out = maintenance.authorize_changes(tables.item_changes, tables.void_requests, tables.staff)
    assert_same(out, duck(folder), maintenance.AUTHORIZE_CHANGES_SQL)


def test_toggle_and_settings_rules(spark):
    # Made-up staff and requests: a self-request, one flip, two flips, and a null flag.
    staff = spark.createDataFrame([(1, True), (2, True), (3, None), (4, False)], "id long, is_active boolean")
    requests = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 4), (1, 4)], "actor_id long, target_id long")
    assert dict(maintenance.toggle_staff(staff, requests).collect()) == {1: True, 2: False, 3: True, 4: False}
    settings = spark.createDataFrame([("store_name", "A"), ("tax_mode", "x")], "setting_key string, setting_value string")
    changes = spark.createDataFrame(
        [(1, "store_name", "B"), (2, "store_name", None), (3, "tax_mode", "y"), (4, "store_contact", "c")],
        "seq long, setting_key string, setting_value string")
    out = dict(maintenance.upsert_settings(settings, changes).collect())
    assert out == {"store_name": None, "tax_mode": "x", "store_contact": "c"}


def test_supplier_edits_need_a_supplier(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (5, "e")], "id long, name string")
    stored = stored.selectExpr("*", "'' AS contact", "'' AS address", "'' AS email")
    rows = [(1, "edit", 9, "unknown"), (2, "delete", 1, None), (3, "edit", 1, "late"), (4, "edit", 2, "B"),
            (5, "add", 7, "new"), (6, "edit", 7, "newer")]
    changes = spark.createDataFrame(rows, "seq long, action string, id long, name string")
    changes = changes.selectExpr("*", "'' AS contact", "'' AS address", "'' AS email")
    out = maintenance.apply_supplier_changes(stored, changes)
    assert sorted((r.id, r.name) for r in out.collect()) == [(2, "B"), (5, "e"), (7, "newer")]


def test_staff_added_then_edited_stays(spark):
    staff = spark.createDataFrame([(1, "A", "a", "admin", True)], "id long, name string, username string, role string, is_active boolean")
    rows = [(1, "add", 2, "B", "b", "cashier"), (2, "edit", 2, "Bea", "b", "staff"), (3, "edit", 3, "C", "c", "staff")]
    changes = spark.createDataFrame(rows, "seq long, action string, id long, name string, username string, role string")
    out = maintenance.apply_staff_changes(staff, changes)
    assert sorted((r.id, r.name, r.role) for r in out.collect()) == [(1, "A", "admin"), (2, "Bea", "staff")]
