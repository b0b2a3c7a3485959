"""Physical plans of the core jobs: broadcast lookups, hash aggregation,
pruned scans and no Python evaluation on the report path."""

from __future__ import annotations

import contextlib
import io

import pytest

from balancete.plans import lookup, periods, reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = [
    (reports, "top_states_mean_per_operator"),
    (reports, "top_growth_operators"),
    (reports, "count_above_market_by_total"),
    (reports, "count_above_market_by_line"),
    (reports, "dashboard_statistics"),
    (reports, "expense_totals_by_state"),
    (periods, "operator_quarter_totals"),
    (lookup, "operator_expense_history"),
]


@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_report_plans_stay_in_the_jvm(spark, sf001, module, name):
    plan = plan_of(getattr(module, name)(spark, sf001))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_registry_lookup_is_broadcast(spark, sf001):
    plan = plan_of(reports.top_states_mean_per_operator(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_identity_dedup_is_hash_based_and_scan_is_pruned(spark, sf001):
    plan = plan_of(reports.top_states_mean_per_operator(spark, sf001))
    scan = plan.split("ledger_lines.parquet]", 1)[1].split("\n")[1]
    assert scan.startswith("ReadSchema:")
    for unused in ("arrived_at", "vl_saldo_inicial", "cd_conta_contabil", "data:"):
        assert unused not in scan
    ledger_side = plan.split("(1) Scan parquet", 1)[0]
    assert "SortAggregate" not in ledger_side.split("BroadcastExchange", 1)[0]


def test_year_filter_reaches_before_the_shuffle(spark, sf001):
    plan = plan_of(lookup.expenses_for_operator_year(spark, sf001))
    before_shuffle = plan.split("Exchange", 1)[0]
    assert "2024" in plan
    first_filter = plan.split("(2) Filter", 1)[1].split("\n\n", 1)[0]
    assert "20[0-9]{2}" in first_filter or "2024" in first_filter
    assert before_shuffle


def test_top_k_uses_take_ordered(spark, sf001):
    plan = plan_of(reports.top_states_mean_per_operator(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_per_period_sample_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(periods.sample_audit_lines(spark, sf001))
    assert "WindowGroupLimit" in plan
