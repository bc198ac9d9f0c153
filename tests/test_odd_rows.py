"""The jobs on the copy of the tables with NULLs, repeated rows and
repeated keys: they run, and enrichment neither adds nor loses records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import data_root
from portolan.plans import dashboard, economics, files, quality
from portolan.plans.context import TradeData
from portolan.plans.reference_sql import sql

ODD = data_root() / "odd"

JOBS = [dashboard.top_by_dimension, dashboard.flow_kpis, dashboard.trade_balance, dashboard.border_options,
        dashboard.dimension_options, dashboard.border_top_products, dashboard.kpi_report,
        quality.reconcile_totals, quality.duplicate_line_audit, quality.orphan_code_audit,
        economics.partner_concentration_hhi, economics.hs_hierarchy_rollup, economics.bloc_trade_totals]


@pytest.mark.skipif(not ODD.exists(), reason="no odd-rows copy of the tables")
@pytest.mark.parametrize("job", JOBS)
def test_runs_on_odd_rows(spark, job):
    rows = job(spark, str(ODD)).collect()
    assert rows and len(set(map(str, rows))) == len(rows)  # results have no repeated rows, though the tables do


@pytest.mark.skipif(not ODD.exists(), reason="no odd-rows copy of the tables")
def test_enrichment_preserves_rows_and_fob(spark):
    data = TradeData(spark, str(ODD))
    base = data.current.agg(F.count(F.lit(1)), F.sum("fob")).first()
    enriched = dashboard.enrich_product(spark, str(ODD)).agg(F.count(F.lit(1)), F.sum("fob")).first()
    assert tuple(base) == tuple(enriched)
    mun = data.current_municipal.count()
    assert dashboard.enrich_municipality(spark, str(ODD)).count() == mun
