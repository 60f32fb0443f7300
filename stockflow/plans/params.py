"""Parameters the packaged jobs run with when called as (spark, tables_dir).

The business calendar of the store tables runs through 2025, with a few lines
dated up to a week later. The default business date sits a few days before
the end, so the dashboard trend also shows the future-dated lines, and the
default report range spans the whole calendar.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2025, 12, 28)
START = dt.date(2024, 1, 1)
END = dt.date(2025, 12, 31)
TREND_DAYS = 7
TOP_K = 10
ALERT_K = 10
RECENT_K = 5
HISTORY_K = 100
PERIOD_PRESET = "this_year"
SEARCH_TEXT = "ca"
LEDGER_CATEGORY = "Beverages"
LEDGER_STATUS = "low"
ROW_SEARCH_TEXT = "wa"
DEAD_STOCK_DAYS = 30
SHIFT_GAP_HOURS = 6
PLAN_AS_OF = dt.date(2025, 11, 30)  # leaves four weeks of sales to compare the forecast with

# Values substituted into the reference SQL of the parameterised queries.
SQL_PARAMS = {
    "as_of": AS_OF.isoformat(),
    "start": START.isoformat(),
    "end": END.isoformat(),
    "days": TREND_DAYS,
    "k": TOP_K,
    "dead_days": DEAD_STOCK_DAYS,
}
