"""Stock cards, costs first in first out, baskets, shifts and purchasing against plain models."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import uuid
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockflow.operators import baskets, cash_up, purchasing, reports, stock_card
from stockflow.sources.bucketed import store_buckets
from stockflow.sources.tables import StoreTables
from tests.compare import assert_same, data_dir, duck

RECEIPTS = "id long, reference_no string, date date, barcode string, qty_in int, unit_cost decimal(12,2)"
SALES = "id long, invoice_no string, date date, barcode string, qty_sold int, unit_cost decimal(12,2), total_sales decimal(12,2)"


def random_lines(spark, seed: int, n: int = 300):
    rng = random.Random(seed)

    def line(k, prefix):
        barcode = rng.choice(["A1", "a1", "A1 ", "A1", "b2", "C3"])
        return [k, f"{prefix}-{rng.randint(1, 40)}", dt.date(2025, 1, rng.randint(1, 9)), barcode, rng.choice([-3, 0, 1, 1, 2, 5, 40]),
                Decimal(rng.randint(0, 900)) / 100]

    receipts = [line(k, "PO") for k in range(n)]
    sales = [[*line(k, "INV"), Decimal(k)] for k in range(n)]
    return spark.createDataFrame(receipts, RECEIPTS), spark.createDataFrame(sales, SALES), receipts, sales


def fifo_model(receipts, sales):
    """Cost and uncovered units per sale line, and units left per entering line, one unit at a time."""
    lines = sorted([(r[2], "in", r[0], r[3].strip().lower(), r[4], r[5]) for r in receipts]
                   + [(s[2], "out", s[0], s[3].strip().lower(), -s[4], s[5]) for s in sales])
    entered = defaultdict(list)
    for _, kind, line_id, key, change, cost in lines:
        entered[key] += [(kind, line_id, cost)] * max(change, 0)
    taken, costs = Counter(), {}
    for _, kind, line_id, key, change, cost in lines:
        if change < 0:
            units = entered[key][taken[key]:taken[key] - change]
            taken[key] -= change
            if kind == "out":
                missing = -change - len(units)
                costs[line_id] = (sum(c for *_, c in units) + missing * cost, missing)
    left = Counter(unit[:2] for key, units in entered.items() for unit in units[taken[key]:])
    return costs, left


@pytest.mark.parametrize("hot_rows", [10**6, 20])
def test_units_are_matched_first_in_first_out(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(stock_card, "UNIT_RANGE", 64 if hot_rows == 20 else 1 << 20)
    receipts, sales, receipt_rows, sale_rows = random_lines(spark, hot_rows)
    matched = stock_card.matched_units(receipts, sales, hot_rows).cache()
    costs, left = fifo_model(receipt_rows, sale_rows)
    found = {r.id: r for r in stock_card.fifo_profit(matched).collect()}
    sold = {s[0] for s in sale_rows if s[4] > 0}
    assert set(found) == sold
    assert {k: (r.fifo_cost, r.uncovered) for k, r in found.items()} == {k: costs[k] for k in sold}
    assert all(r.fifo_profit == k - r.fifo_cost for k, r in found.items())
    assert {(r.kind, r.line_id): r.units for r in stock_card.stock_layers(matched).collect()} == dict(left)
    card = stock_card.stock_card(receipts, sales, hot_rows)
    last = {r.key: r.balance for r in card.groupBy(F.lower(F.rtrim("barcode")).alias("key")).agg(
        F.max_by("balance", F.struct("date", "kind", "line_id")).alias("balance")).collect()}
    total = Counter()
    for r in receipt_rows:
        total[r[3].strip().lower()] += r[4]
    for s in sale_rows:
        total[s[3].strip().lower()] -= s[4]
    assert last == dict(total)


def test_lines_of_a_busy_product_are_spread_over_tasks(spark):
    day = F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 50).cast("int")).alias("date")
    price = F.lit(2).cast("decimal(12,2)")

    def lines(n, number, units):
        return spark.range(n).select("id", F.lit("n").alias(number), day, F.lit("A1").alias("barcode"), F.lit(20).alias(units),
                                     price.alias("unit_cost"), price.alias("total_sales"))

    receipts, sales = lines(200_000, "reference_no", "qty_in"), lines(200_000, "invoice_no", "qty_sold")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for found in (stock_card.stock_card(receipts, sales), stock_card.matched_units(receipts, sales)):
            rows = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(rows) >= 200_000 and max(rows) <= 0.8 * sum(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)


@pytest.mark.parametrize("block", [500, 2])
def test_pairs_of_large_baskets(spark, block):
    rng = random.Random(block)
    rows = [(rng.choice(["i1", "i2", "i2", "I2", "i3"]), f"P{rng.randint(0, 30)}{rng.choice(['', ' '])}", rng.choice([1, 2, 0, -1])) for _ in range(200)]
    rows += [("alone", "P1", 1)]
    found = baskets.bought_together(spark.createDataFrame(rows, "invoice_no string, barcode string, qty_sold int"), block).collect()
    holds = defaultdict(set)
    for number, barcode, qty in rows:
        if qty > 0:
            holds[number].add(barcode.strip().lower())
    alone = Counter(itertools.chain.from_iterable(holds.values()))
    pairs = Counter(p for keys in holds.values() for p in itertools.combinations(sorted(keys), 2))
    assert {(r.barcode_a, r.barcode_b): (r.baskets, r.baskets_a, r.baskets_b) for r in found} == {
        (a, b): (n, alone[a], alone[b]) for (a, b), n in pairs.items()}
    assert len(found) == len(pairs)
    assert all(r.lift == pytest.approx(r.baskets * len(holds) / r.baskets_a / r.baskets_b) for r in found)


def test_shifts_end_after_a_pause(spark):
    day = dt.datetime(2025, 3, 1, 20)
    rows = [(1, day, "a", 1, 5), (1, day + dt.timedelta(hours=6), "a", -1, -2), (1, day + dt.timedelta(hours=12, microseconds=1), "a", 1, 1),
            (None, day, "b", 1, 1), (None, None, "c", 1, 7), (None, None, "d", -1, -7), (2, None, "e", 1, 3)]
    lines = spark.createDataFrame(rows, "cashier_id long, created_at timestamp, invoice_no string, qty_sold int, total_sales int")
    found = sorted(((r.cashier_id or 0, str(r.started_at), r.invoices, r.lines, int(r.takings), int(r.refunds)) for r in cash_up.till_shifts(lines).collect()))
    assert found == [(0, "2025-03-01 20:00:00", 1, 1, 1, 0), (0, "None", 2, 2, 0, -7), (1, "2025-03-01 20:00:00", 1, 2, 3, -2),
                     (1, "2025-03-02 08:00:00.000001", 1, 1, 1, 0), (2, "None", 1, 1, 3, 0)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_of_the_store_tables(spark, folder):
    t, con = StoreTables(spark, data_dir(folder)), duck(data_dir(folder))
    assert_same(stock_card.stock_card(t.receipt_lines, t.invoice_lines, 1000), con, stock_card.STOCK_CARD_SQL)
    assert_same(stock_card.fifo_profit(stock_card.matched_units(t.receipt_lines, t.invoice_lines)), con, stock_card.FIFO_PROFIT_SQL)
    assert_same(stock_card.month_end_stock(t.products, t.receipt_lines, t.invoice_lines), con, stock_card.MONTH_END_STOCK_SQL)
    assert_same(baskets.bought_together(t.invoice_lines), con, baskets.BOUGHT_TOGETHER_SQL)
    assert_same(cash_up.till_shifts(t.invoice_lines), con, cash_up.TILL_SHIFTS_SQL)
    assert_same(purchasing.supplier_purchases(t.receipt_lines, t.receipt_suppliers, t.suppliers), con, purchasing.SUPPLIER_PURCHASES_SQL)


def test_supplier_purchases_add_up_and_bucketed_lines_stay_in_place(spark, scratch_dir):
    t = StoreTables(spark, data_dir("sf0.01"))
    start, end = dt.date(2025, 2, 1), dt.date(2025, 6, 30)
    names = [f"lines_{uuid.uuid4().hex}", f"suppliers_{uuid.uuid4().hex}"]
    lines = store_buckets(t.receipt_lines, names[0], f"{scratch_dir}/{names[0]}", "id", 4)
    links = store_buckets(t.receipt_suppliers, names[1], f"{scratch_dir}/{names[1]}", "line_id", 4)
    rows = purchasing.supplier_purchases(lines, links, t.suppliers, start, end).collect()
    whole = reports.purchase_summary(t.receipt_lines, start, end).first()
    assert (sum(r.total_purchased for r in rows), sum(r.lines for r in rows)) == (whole.total_purchased, whole.transactions)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lines.join(links, lines.id == links.line_id, "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_purchase_plan_beats_the_last_four_weeks(spark):
    t = StoreTables(spark, data_dir("sf0.01"))
    as_of = dt.date(2025, 11, 30)

    def sold(first, last):
        lines = t.invoice_lines.filter(F.col("date").between(as_of + dt.timedelta(first), as_of + dt.timedelta(last)))
        return Counter({r.key: r.n for r in lines.groupBy(F.lower(F.rtrim("barcode")).alias("key")).agg(F.sum("qty_sold").alias("n")).collect()})

    plan = purchasing.purchase_plan(t.products, t.receipt_lines, t.invoice_lines, as_of).collect()
    before, after = sold(-27, 0), sold(1, 28)
    keys = {r.barcode: r.barcode.rstrip(" ").lower() for r in plan}
    error = sum(abs(r.expected_units - after[keys[r.barcode]]) for r in plan)
    assert error <= 0.9 * sum(abs(before[key] - after[key]) for key in keys.values())
    levels = {r.barcode: r.reorder_level or 0 for r in t.products.collect()}
    for r in plan:
        rest = r.stock - r.expected_units - levels[r.barcode]
        assert rest + r.order_qty > 0 and (r.order_qty == 0 or rest + r.order_qty <= 1)
    known = t.invoice_lines.filter(F.col("date") <= as_of)
    assert purchasing.purchase_plan(t.products, t.receipt_lines, known, as_of).exceptAll(spark.createDataFrame(plan)).count() == 0
