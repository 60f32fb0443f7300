"""Declared schemas of the store tables and their defaults.

Money is decimal(12,2); sums of money widen to decimal(22,2) and are never
narrowed again. Barcodes are strings. Ids are longs, not dense.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)
MARGIN = T.DecimalType(10, 1)

# Roles in declared order; the staff directory sorts by this position.
ROLES = ["admin", "staff", "cashier"]

# The five settings the store screens read and write.
SETTING_KEYS = [
    "store_name",
    "currency_symbol",
    "low_stock_threshold",
    "store_address",
    "store_contact",
]

# Defaults for a missing or null setting, in the order of SETTING_KEYS.
SETTING_DEFAULTS = {
    "store_name": "My Store",
    "currency_symbol": "₱",
    "low_stock_threshold": "10",
    "store_address": "",
    "store_contact": "",
}


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


PRODUCTS = T.StructType([
    _f("id", T.LongType()),
    _f("barcode", T.StringType()),
    _f("item_id", T.StringType()),
    _f("item_name", T.StringType()),
    _f("category", T.StringType()),
    _f("unit", T.StringType()),
    _f("supplier", T.StringType()),
    _f("unit_cost", MONEY),
    _f("selling_price", MONEY),
    _f("reorder_level", T.IntegerType()),
    _f("is_active", T.BooleanType()),
    _f("created_at", T.TimestampType()),
    _f("updated_at", T.TimestampType()),
])

SUPPLIERS = T.StructType([
    _f("id", T.LongType()),
    _f("name", T.StringType()),
    _f("contact", T.StringType()),
    _f("address", T.StringType()),
    _f("email", T.StringType()),
    _f("created_at", T.TimestampType()),
])

STAFF = T.StructType([
    _f("id", T.LongType()),
    _f("name", T.StringType()),
    _f("username", T.StringType()),
    _f("role", T.StringType()),
    _f("is_active", T.BooleanType()),
    _f("created_at", T.TimestampType()),
    _f("updated_at", T.TimestampType()),
])

STORE_SETTINGS = T.StructType([
    _f("id", T.LongType()),
    _f("setting_key", T.StringType()),
    _f("setting_value", T.StringType()),
    _f("updated_at", T.TimestampType()),
])

INVOICE_LINES = T.StructType([
    _f("id", T.LongType()),
    _f("invoice_no", T.StringType()),
    _f("date", T.DateType()),
    _f("barcode", T.StringType()),
    _f("item_name", T.StringType()),
    _f("category", T.StringType()),
    _f("qty_sold", T.IntegerType()),
    _f("selling_price", MONEY),
    _f("unit_cost", MONEY),
    _f("total_sales", MONEY),
    _f("total_cost", MONEY),
    _f("profit", MONEY),
    _f("cashier_id", T.LongType()),
    _f("created_at", T.TimestampType()),
])

RECEIPT_LINES = T.StructType([
    _f("id", T.LongType()),
    _f("reference_no", T.StringType()),
    _f("date", T.DateType()),
    _f("barcode", T.StringType()),
    _f("item_name", T.StringType()),
    _f("category", T.StringType()),
    _f("qty_in", T.IntegerType()),
    _f("unit_cost", MONEY),
    _f("total_cost", MONEY),
    _f("supplier_notes", T.StringType()),
    _f("created_by", T.LongType()),
    _f("created_at", T.TimestampType()),
])

RECEIPT_SUPPLIERS = T.StructType([
    _f("line_id", T.LongType()),
    _f("supplier_id", T.LongType()),
])

RECEIPT_PAYLOADS = T.StructType([
    _f("payload_id", T.LongType()),
    _f("received_at", T.TimestampType()),
    _f("actor_id", T.LongType()),
    _f("body", T.StringType()),
])

SALE_FORM_LINE = T.StructType([
    _f("barcode", T.StringType()),
    _f("item_name", T.StringType()),
    _f("category", T.StringType()),
    _f("qty", T.StringType()),
    _f("selling_price", T.StringType()),
    _f("unit_cost", T.StringType()),
])

SALE_FORMS = T.StructType([
    _f("form_id", T.LongType()),
    _f("submitted_at", T.TimestampType()),
    _f("cashier_id", T.LongType()),
    _f("invoice_no", T.StringType()),
    _f("date", T.StringType()),
    _f("items", T.ArrayType(SALE_FORM_LINE, True)),
])

SCAN_LOG = T.StructType([
    _f("scan_id", T.LongType()),
    _f("ts", T.TimestampType()),
    _f("cart_id", T.StringType()),
    _f("barcode", T.StringType()),
    _f("action", T.StringType()),
    _f("qty", T.StringType()),
])

ITEM_CHANGES = T.StructType([
    _f("seq", T.LongType()),
    _f("actor_id", T.LongType()),
    _f("changed_at", T.TimestampType()),
    _f("action", T.StringType()),
    _f("id", T.LongType()),
    _f("barcode", T.StringType()),
    _f("item_id", T.StringType()),
    _f("item_name", T.StringType()),
    _f("category", T.StringType()),
    _f("unit", T.StringType()),
    _f("supplier", T.StringType()),
    _f("unit_cost", T.StringType()),
    _f("selling_price", T.StringType()),
    _f("reorder_level", T.StringType()),
])

VOID_REQUESTS = T.StructType([
    _f("seq", T.LongType()),
    _f("actor_id", T.LongType()),
    _f("requested_at", T.TimestampType()),
    _f("target", T.StringType()),
    _f("line_id", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "suppliers": SUPPLIERS,
    "staff": STAFF,
    "store_settings": STORE_SETTINGS,
    "invoice_lines": INVOICE_LINES,
    "receipt_lines": RECEIPT_LINES,
    "receipt_suppliers": RECEIPT_SUPPLIERS,
    "receipt_payloads": RECEIPT_PAYLOADS,
    "sale_forms": SALE_FORMS,
    "scan_log": SCAN_LOG,
    "item_changes": ITEM_CHANGES,
    "void_requests": VOID_REQUESTS,
}

# Values a column takes when a file lacks it entirely (not when a value is
# null): numbers 0, active true, role cashier. Unlisted columns become null.
DEFAULTS: dict[str, dict[str, object]] = {
    "products": {"unit_cost": 0, "selling_price": 0, "reorder_level": 0, "is_active": True},
    "staff": {"role": "cashier", "is_active": True},
    "invoice_lines": {"qty_sold": 0, "selling_price": 0, "unit_cost": 0},
    "receipt_lines": {"qty_in": 0, "unit_cost": 0},
}
