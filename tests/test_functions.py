"""Column expressions against plain Python on many generated values at once."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from stockflow.functions.dates import period_bounds
from stockflow.functions.numbers import leading_decimal, leading_int, margin_pct, money_text, scan_quantity
from stockflow.functions.text import html_escape, match_key, strip_form, strip_scan


def test_margin_is_exact_half_away_from_zero(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        sales = Decimal(rng.randint(-50, 10**7)) / 100
        profit = Decimal(rng.randint(-10**7, 10**7)) / 100
        rows.append((profit, sales))
    rows += [(Decimal("49.00"), Decimal("400.00")), (Decimal("-1.00"), Decimal("8.00")), (Decimal("1.00"), Decimal("0.00"))]
    df = spark.createDataFrame(rows, "profit decimal(22,2), sales decimal(22,2)")
    got = [r.m for r in df.select(margin_pct("profit", "sales").alias("m")).collect()]
    for (p, s), m in zip(rows, got):
        want = Decimal("0.0")
        if s > 0:
            # Exact integer arithmetic in cents: round(1000·|p|/s) half away from zero.
            pc, sc = int(abs(p) * 100), int(s * 100)
            tenths = (2000 * pc + sc) // (2 * sc)
            want = Decimal(tenths if p >= 0 else -tenths) / 10
        assert m == want, (p, s, m, want)


def test_form_text_coercion_matches_a_regex_model(spark):
    # Made-up form inputs in the shapes the screens receive, plus random junk.
    samples = ["3x", "0.5", "abc", "", " 4", "-2", "+7", "1,250.00", "n/a", " 12 pcs", "2.5", ".5", "-.25", "007",
               "\t9", "99999999999999999999", "1e3", None]
    rng = random.Random(5)
    alphabet = "0123456789.-+ ,xe\t"
    samples += ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(500)]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = df.select(leading_int("t").alias("i"), leading_decimal("t").alias("d"), scan_quantity("t").alias("q")).collect()
    for s, r in zip(samples, got):
        m = re.match(r"^[ \t\n\r\x0b\x0c]*([+-]?[0-9]+)", s or "")
        i = int(m.group(1)) if m and -2**31 <= int(m.group(1)) < 2**31 else None
        assert r.i == i, (s, r.i, i)
        assert r.q == (1 if not i else i), (s, r.q)
        m = re.match(r"^[ \t\n\r\x0b\x0c]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))", s or "")
        d = Decimal(m.group(1)) if m and len(m.group(1).split(".")[0].lstrip("+-")) <= 28 else None
        assert (r.d is None and d is None) or r.d == d, (s, r.d, d)


def test_text_keys_trims_and_escapes(spark):
    rows = [(" Ab \t", "x&<y>\"'", "\x00 a\x0b", "ABC  ")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    (r,) = df.select(strip_scan("a").alias("a"), html_escape("b").alias("b"), strip_form("c").alias("c"),
                     match_key("d").alias("d")).collect()
    assert (r.a, r.b, r.c, r.d) == ("Ab", "x&amp;&lt;y&gt;&quot;&#039;", "a", "abc")
    money = spark.createDataFrame([(Decimal("-5.00"),), (Decimal("1234.505"),), (Decimal("0.004"),)], "v decimal(12,3)")
    assert [x.m for x in money.select(money_text("v").alias("m")).collect()] == ["₱-5.00", "₱1,234.51", "₱0.00"]


def test_one_period_date_leaves_the_other_at_its_default():
    as_of = dt.date(2025, 6, 15)
    assert period_bounds(as_of, start=dt.date(2025, 1, 1)) == (dt.date(2025, 1, 1), as_of)
    assert period_bounds(as_of, end=dt.date(2025, 6, 3)) == (dt.date(2025, 6, 1), dt.date(2025, 6, 3))
