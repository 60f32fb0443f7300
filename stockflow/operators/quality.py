"""Data-quality audit of the store tables against their declared rules.

One row per breach: (table, id, rule, severity). Errors are what the store
schema forbids (missing required values, duplicate unique keys, over-long
text, values outside a domain or a numeric range, dangling references,
derived amounts that disagree with their parts or leave decimal(12,2)).
Warnings are the form minimums the screens ask for but the schema does not
enforce: quantity at least 1, cost, price and reorder level at least 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import match_key
from stockflow.sources.schemas import ROLES

# Maximum lengths of text columns, per table, as the store schema declares them.
LENGTHS = {
    "products": {"barcode": 50, "item_id": 20, "item_name": 150, "category": 100, "unit": 30, "supplier": 100},
    "receipt_lines": {"reference_no": 30, "barcode": 50, "item_name": 150, "category": 100, "supplier_notes": 255},
    "invoice_lines": {"invoice_no": 30, "barcode": 50, "item_name": 150, "category": 100},
    "staff": {"name": 100, "username": 50},
    "suppliers": {"name": 100, "contact": 100, "email": 100},
    "store_settings": {"setting_key": 50},
}

# Columns that must hold a value, per table.
REQUIRED = {
    "products": ["barcode", "item_name", "category", "unit", "unit_cost", "selling_price"],
    "receipt_lines": ["reference_no", "date", "barcode", "item_name", "qty_in", "unit_cost"],
    "invoice_lines": ["invoice_no", "date", "barcode", "item_name", "qty_sold", "selling_price", "unit_cost"],
    "staff": ["name", "username", "role"],
    "suppliers": ["name"],
    "store_settings": ["setting_key"],
}


def _rule(cond: Column, rule: str, severity: str = "error") -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(severity).alias("severity")))


def _row_rules(df: DataFrame, table: str, id_col: str, rules: list[Column]) -> DataFrame:
    """Evaluate per-row rules in one pass: an array of matches, exploded."""
    hits = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return df.select(F.lit(table).alias("table"), F.col(id_col).alias("id"), F.explode(hits).alias("h")).select(
        "table", "id", "h.rule", "h.severity"
    )


def _common_rules(table: str) -> list[Column]:
    rules = [_rule(F.col(c).isNull(), f"not_null:{c}") for c in REQUIRED[table]]
    rules += [_rule(F.length(c) > n, f"length:{c}") for c, n in LENGTHS[table].items()]
    return rules


def _duplicates(df: DataFrame, table: str, id_col: str, key: Column, rule: str) -> DataFrame:
    """Every row whose key another row shares: counted per key, joined back on the key."""
    keyed = df.select(F.col(id_col).alias("id"), key.alias("_k")).filter(F.col("_k").isNotNull())
    dup_keys = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return keyed.join(dup_keys, "_k", "left_semi").select(
        F.lit(table).alias("table"), "id", F.lit(rule).alias("rule"), F.lit("error").alias("severity")
    )


def _orphans(facts: DataFrame, table: str, column: str, keys: DataFrame, rule: str) -> DataFrame:
    """Lines whose reference names no row of the key table.

    The distinct referenced keys are anti-joined first, so only the few
    dangling keys meet the lines again; a barcode on a tenth of all lines is
    never a dangling one.
    """
    referenced = facts.select(match_key(column).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    dangling = referenced.join(keys, "_k", "left_anti")
    return facts.join(dangling, match_key(column) == F.col("_k"), "left_semi").select(
        F.lit(table).alias("table"), F.col("id"), F.lit(rule).alias("rule"), F.lit("error").alias("severity")
    )


def _staff_orphans(facts: DataFrame, table: str, column: str, staff: DataFrame) -> DataFrame:
    ids = staff.select(F.col("id").alias("_sid"))
    return facts.filter(F.col(column).isNotNull()).join(ids, F.col(column) == F.col("_sid"), "left_anti").select(
        F.lit(table).alias("table"), "id", F.lit(f"reference:{column}").alias("rule"), F.lit("error").alias("severity")
    )


def audit_constraints(products: DataFrame, receipt_lines: DataFrame, invoice_lines: DataFrame,
                      staff: DataFrame, suppliers: DataFrame, store_settings: DataFrame) -> DataFrame:
    out = []
    out.append(_row_rules(products, "products", "id", _common_rules("products") + [
        _rule(F.col("unit_cost") < 0, "minimum:unit_cost", "warning"),
        _rule(F.col("selling_price") < 0, "minimum:selling_price", "warning"),
        _rule(F.col("reorder_level") < 0, "minimum:reorder_level", "warning"),
        _rule(F.col("is_active").isNull(), "not_null:is_active", "warning"),
    ]))
    out.append(_duplicates(products, "products", "id", match_key("barcode"), "unique:barcode"))
    supplier_names = suppliers.select(match_key("name").alias("_k")).distinct()
    out.append(_orphans(products.filter(F.col("supplier").isNotNull()), "products", "supplier", supplier_names,
                        "reference:supplier").withColumn("severity", F.lit("warning")))

    barcodes = products.select(match_key("barcode").alias("_k")).distinct()
    for lines, table, qty, amounts in (
        (receipt_lines, "receipt_lines", "qty_in", [("total_cost", F.col("qty_in") * F.col("unit_cost"))]),
        (invoice_lines, "invoice_lines", "qty_sold", [
            ("total_sales", F.col("qty_sold") * F.col("selling_price")),
            ("total_cost", F.col("qty_sold") * F.col("unit_cost")),
            ("profit", F.col("total_sales") - F.col("total_cost")),
        ]),
    ):
        rules = _common_rules(table) + [
            _rule(F.col(qty) < 1, f"minimum:{qty}", "warning"),
            _rule(F.col("unit_cost") < 0, "minimum:unit_cost", "warning"),
        ]
        rules += [_rule(~F.col(c).eqNullSafe(e.try_cast("decimal(12,2)")), f"derived:{c}") for c, e in amounts]
        if table == "invoice_lines":
            rules.append(_rule(F.col("selling_price") < 0, "minimum:selling_price", "warning"))
        out.append(_row_rules(lines, table, "id", rules))
        out.append(_orphans(lines, table, "barcode", barcodes, "reference:barcode"))
        out.append(_staff_orphans(lines, table, "created_by" if table == "receipt_lines" else "cashier_id", staff))

    out.append(_row_rules(staff, "staff", "id", _common_rules("staff") + [
        _rule(~F.col("role").isin(ROLES), "domain:role"),
    ]))
    out.append(_duplicates(staff, "staff", "id", F.lower("username"), "unique:username"))
    out.append(_row_rules(suppliers, "suppliers", "id", _common_rules("suppliers")))
    out.append(_row_rules(store_settings, "store_settings", "id", _common_rules("store_settings")))
    out.append(_duplicates(store_settings, "store_settings", "id", F.col("setting_key"), "unique:setting_key"))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def audit_constraints_sql() -> str:
    """DuckDB statement of the audit, built from the same rule declarations, for cross-checks."""
    parts = []

    def rule(table, cond, name, severity="error"):
        parts.append(f"SELECT '{table}' AS \"table\", id, '{name}' AS rule, '{severity}' AS severity "
                     f"FROM {table} WHERE {cond}")

    for table in REQUIRED:
        for c in REQUIRED[table]:
            rule(table, f"{c} IS NULL", f"not_null:{c}")
        for c, n in LENGTHS[table].items():
            rule(table, f"length({c}) > {n}", f"length:{c}")
    for c in ("unit_cost", "selling_price", "reorder_level"):
        rule("products", f"{c} < 0", f"minimum:{c}", "warning")
    rule("products", "is_active IS NULL", "not_null:is_active", "warning")
    rule("products", "supplier IS NOT NULL AND lower(rtrim(supplier)) NOT IN "
         "(SELECT lower(rtrim(name)) FROM suppliers WHERE name IS NOT NULL)", "reference:supplier", "warning")
    for table, qty, derived, person in (
        ("receipt_lines", "qty_in", {"total_cost": "qty_in * unit_cost"}, "created_by"),
        ("invoice_lines", "qty_sold", {"total_sales": "qty_sold * selling_price", "total_cost": "qty_sold * unit_cost",
                                       "profit": "total_sales - total_cost"}, "cashier_id"),
    ):
        rule(table, f"{qty} < 1", f"minimum:{qty}", "warning")
        rule(table, "unit_cost < 0", "minimum:unit_cost", "warning")
        if table == "invoice_lines":
            rule(table, "selling_price < 0", "minimum:selling_price", "warning")
        for c, e in derived.items():
            rule(table, f"{c} IS DISTINCT FROM TRY_CAST({e} AS DECIMAL(12,2))", f"derived:{c}")
        rule(table, "barcode IS NOT NULL AND lower(rtrim(barcode)) NOT IN "
             "(SELECT lower(rtrim(barcode)) FROM products WHERE barcode IS NOT NULL)", "reference:barcode")
        rule(table, f"{person} IS NOT NULL AND {person} NOT IN (SELECT id FROM staff WHERE id IS NOT NULL)",
             f"reference:{person}")
    rule("staff", "role NOT IN ('" + "', '".join(ROLES) + "')", "domain:role")
    for table, key, name in (("products", "lower(rtrim(barcode))", "barcode"), ("staff", "lower(username)", "username"),
                             ("store_settings", "setting_key", "setting_key")):
        rule(table, f"{key} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
             f"unique:{name}")
    return "\nUNION ALL\n".join(parts)
