"""Physical plans: broadcast lookups, pruning, pushdown, no Python in the
hot path and the top-k operators Spark provides."""

from __future__ import annotations

import pytest

from portolan.plans import dashboard, economics, quality


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [dashboard.enrich_product, dashboard.top_by_dimension, dashboard.flow_kpis,
                                 dashboard.border_top_products, dashboard.dimension_options,
                                 quality.reconcile_totals, economics.partner_concentration_hhi])
def test_no_python_in_plans(spark, sf001, job):
    text = formatted(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_lookups_are_broadcast_and_fact_is_not_shuffled(spark, sf001):
    text = formatted(dashboard.enrich_product(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 6
    assert "SortMergeJoin" not in text


def test_unused_lookups_are_removed(spark, sf001):
    text = formatted(dashboard.product_options(spark, sf001))
    for table in ("country_codes", "state_codes", "border_posts"):
        assert f"{table}.parquet" not in text


def test_columns_are_pruned(spark, sf001):
    text = formatted(dashboard.monthly_series(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "fob" in line]
    assert scans and all("product_code" not in line and "insurance" not in line for line in scans)


def test_period_range_pushes_year_bound(spark, sf001):
    text = formatted(dashboard.filter_period_range(spark, sf001))
    assert any("PushedFilters" in line and "year" in line for line in text.splitlines())


def test_rankings_use_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in formatted(dashboard.top_by_dimension(spark, sf001))
    assert "TakeOrderedAndProject" in formatted(dashboard.top_operations(spark, sf001))


def test_group_top_k_uses_group_limit(spark, sf001):
    assert "WindowGroupLimit" in formatted(dashboard.border_top_products(spark, sf001))


def test_aggregates_are_partial(spark, sf001):
    text = formatted(quality.duplicate_line_audit(spark, sf001))
    assert "partial_count" in text
