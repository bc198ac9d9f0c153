"""The stored summary and the questions it answers; questions over a release store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from helpers import normalise
from portolan.operators.filters import Filters
from portolan.plans import dashboard, summary
from portolan.sources.tables import TradeTables


@pytest.fixture(scope="module")
def stored(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("summary"))
    summary.refresh_summary(TradeTables(spark, sf0001), root)
    return root


def same(a, b):
    assert a.columns == b.columns and normalise(map(tuple, a.collect())) == normalise(map(tuple, b.collect()))


CHOICES = [Filters(), Filters(flows=("imp",), years=(2026,)), Filters(ym_start=202511, ym_end=202602), Filters(years=(2026,), mode_codes=("07", "01"))]


@pytest.mark.parametrize("filters", CHOICES)
def test_answers_equal_the_records(spark, sf0001, stored, filters):
    same(summary.flow_kpis(spark, stored, filters), dashboard.flow_kpis(spark, sf0001, filters=filters))
    same(summary.monthly_series(spark, stored, filters), dashboard.monthly_series(spark, sf0001, filters=filters))


@pytest.mark.parametrize("dimension", ["country", "hs4", "factor", "product"])
def test_rankings_equal_the_records(spark, sf0001, stored, dimension):
    filters = Filters(years=(2025,))
    same(summary.top_by_dimension(spark, sf0001, stored, dimension, 7, filters),
         dashboard.top_by_dimension(spark, sf0001, dimension, 7, filters=filters))


def test_distinct_products_over_months(spark, sf0001, stored):
    filters = Filters(years=(2025,), country_codes=())
    exact = dashboard.TradeData(spark, sf0001).current.where("year = 2025").groupBy("flow").agg(F.count_distinct("product_code")).collect()
    found = {r["flow"]: r["products"] for r in summary.distinct_products(spark, stored, filters=filters).collect()}
    assert set(found) == {flow for flow, _ in exact}
    assert all(abs(found[flow] - number) <= 0.05 * number for flow, number in exact)


def test_two_restricted_dimensions_need_the_records(spark, stored):
    with pytest.raises(ValueError, match="one dimension"):
        summary.summary_rows(spark, stored, Filters(country_codes=("249",)), "product")
