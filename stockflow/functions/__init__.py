"""Column expressions used inside the operators: keys, trimming, coercion, formatting."""

from stockflow.functions.dates import day_label, in_period, period_bounds
from stockflow.functions.numbers import (
    count_text,
    leading_decimal,
    leading_int,
    margin_pct,
    money_text,
    scan_quantity,
    to_money,
)
from stockflow.functions.text import html_escape, match_key, strip_form, strip_scan

__all__ = [
    "count_text", "day_label", "html_escape", "in_period", "leading_decimal", "leading_int",
    "margin_pct", "match_key", "money_text", "period_bounds", "scan_quantity", "strip_form",
    "strip_scan", "to_money",
]
