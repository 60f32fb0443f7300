"""Plan checks: predicates and column pruning reach the scan, no Python or global windows on facts."""

from __future__ import annotations

import contextlib
import io

from stockflow.plans import catalogue, reporting
from tests.compare import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_range_reaches_the_scan_with_pruned_columns(spark):
    plan = plan_of(reporting.daily_sales(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date,2024-01-01)" in plan and "LessThanOrEqual(date,2025-12-31)" in plan
    assert "ReadSchema: struct<invoice_no:string,date:date,total_sales:decimal(12,2),profit:decimal(12,2)>" in plan


def test_batch_views_over_lines_run_in_the_jvm_without_windows(spark):
    folder = data_dir("sf0.001")
    for job in (reporting.inventory_ledger, reporting.dashboard_kpis, reporting.monthly_summary,
                catalogue.invoice_totals, catalogue.invoice_number_audit):
        plan = plan_of(job(spark, folder))
        for banned in ("Window", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert banned not in plan, (job.__name__, banned)


def test_stock_totals_aggregate_before_the_join(spark):
    plan = plan_of(reporting.inventory_ledger(spark, data_dir("sf0.001")))
    assert plan.index("Union") > plan.index("HashAggregate")
    invoice = plan_of(catalogue.invoice_totals(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in invoice
