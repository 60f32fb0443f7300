"""Text expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from scanner input and JSON fields: space, tab, CR, LF.
SCAN_WHITESPACE = " \t\r\n"
# Characters stripped from form fields: space, tab, LF, CR, NUL and vertical tab.
FORM_WHITESPACE = " \t\n\r\x00\x0b"

# HTML escapes for display text, ampersand first so later escapes stay intact.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Key under which the store compares text: case and trailing spaces ignored.

    Every join, grouping and comparison of barcodes, categories and supplier
    names goes through this one expression, so they all agree.
    """
    return F.lower(F.rtrim(_col(c)))


def strip_scan(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(_col(c), F.lit(SCAN_WHITESPACE))


def strip_form(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CR, LF, NUL and vertical tabs."""
    return F.btrim(_col(c), F.lit(FORM_WHITESPACE))


def html_escape(c: Column | str) -> Column:
    """Escape & < > " ' for display in a page."""
    out = _col(c)
    for raw, escaped in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def group_label(c: Column | str) -> Column:
    """Aggregate that labels a text group by the member spelling first in code-point order."""
    return F.min(_col(c))
