"""Numeric coercion, margins and money formatting, all as JVM-side expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.sources.schemas import MARGIN, MONEY

# Whitespace skipped before a number, as form handlers do.
_LEAD_WS = r"^[ \t\n\r\x0b\x0c]*"
_INT_RE = _LEAD_WS + r"([+-]?[0-9]+)"
_DEC_RE = _LEAD_WS + r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_int(c: Column | str) -> Column:
    """The leading integer of a text ('3x'→3, '2.5'→2, ' 4'→4); null if there is none."""
    digits = F.regexp_extract(_col(c).cast("string"), _INT_RE, 1)
    return F.when(digits != "", digits.try_cast("int"))


def leading_decimal(c: Column | str) -> Column:
    """The leading decimal number of a text ('1,250.00'→1); null if there is none."""
    number = F.regexp_extract(_col(c).cast("string"), _DEC_RE, 1)
    return F.when(number != "", number.try_cast("decimal(38,10)"))


def to_money(c: Column) -> Column:
    """Round half away from zero to cents, as decimal(12,2)."""
    return F.round(c, 2).try_cast(MONEY)


def typed_int(c: Column | str) -> Column:
    """The leading integer of a text, 0 if there is none; null if it doesn't fit an int."""
    digits = F.regexp_extract(F.coalesce(_col(c), F.lit("")), _INT_RE, 1)
    return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))


def typed_money(c: Column | str) -> Column:
    """The leading decimal number of a text in cents, 0 if there is none; null if it doesn't fit money."""
    number = F.regexp_extract(F.coalesce(_col(c), F.lit("")), _DEC_RE, 1)
    return F.when(number == "", F.lit(0).cast(MONEY)).otherwise(to_money(number.try_cast("decimal(38,10)")))


def scan_quantity(c: Column | str) -> Column:
    """Quantity of a scan or cart edit: the leading integer, 1 when 0, absent or unreadable."""
    q = leading_int(c)
    return F.when(q.isNull() | (q == 0), F.lit(1)).otherwise(q)


def margin_pct(profit: Column | str, sales: Column | str) -> Column:
    """profit / sales × 100 rounded half away from zero to one decimal; 0 unless sales > 0.

    Computed exactly: the tenths are an integer quotient of decimals, so no
    intermediate rounding can move a value across a half.
    """
    p, s = _col(profit), _col(sales)
    # round(1000·|p|/s) = floor((2000·|p| + s) / (2·s)); the decimal quotient is
    # rounded, so the floor is corrected by one where it overshoots or falls short.
    num = F.abs(p) * F.lit(2000) + s
    den = s * F.lit(2)
    t0 = F.floor(F.try_divide(num, den))
    tenths = (
        F.when(t0 * den > num, t0 - 1)
        .when((t0 + 1) * den <= num, t0 + 1)
        .otherwise(t0)
    )
    signed = F.when(p < 0, -tenths).otherwise(tenths)
    value = signed.cast("decimal(20,0)") * F.lit(Decimal("0.1"))
    return F.when(s > 0, value.try_cast(MARGIN)).otherwise(F.lit(0).cast(MARGIN))


def money_text(amount: Column | str, symbol: str = "₱") -> Column:
    """'₱1,234.50': rounded half away from zero, comma-grouped, minus after the symbol."""
    a = _col(amount)
    return F.concat(F.lit(symbol), F.format_number(F.round(a, 2), 2))


def count_text(c: Column | str) -> Column:
    """An integer with comma thousands separators."""
    return F.format_number(_col(c).cast("long"), 0)
