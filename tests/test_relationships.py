"""Spells, diversion and growth on small made-up records."""

from __future__ import annotations

import pytest

from builders import trade_lines
from helpers import data_root
from portolan.operators import relationships
from portolan.plans import dashboard


def test_spells_go_on_over_the_turn_of_the_year(spark):
    months = [(2025, 11, 1.0), (2025, 12, None), (2025, 12, 2.0), (2026, 1, 4.0), (2026, 3, None)]
    lines = trade_lines(spark, [dict(year=y, month=m, fob=fob) for y, m, fob in months]
                        + [dict(country_code="002", year=2025, month=12), dict(month=0), dict(product_code=None, year=2027)])
    found = relationships.trade_spells(lines.where("country_code = '001' or year = 2025")).select(
        "country_code", "first_period", "last_period", "months", "fob", "ongoing").collect()
    assert sorted(map(tuple, found)) == [("001", 202511, 202601, 3, 7.0, False), ("001", 202603, 202603, 1, 0.0, True),
                                         ("002", 202512, 202512, 1, 1.0, False)]


def diverted(spark, before, after, **more):
    lines = [dict(border_code=post, year=year, kg=kg, **more) for year, posts in ((2025, before), (2026, after)) for post, kg in posts.items()]
    return [tuple(r) for r in relationships.border_diversion(trade_lines(spark, lines), 2025, 2026).collect()]


def test_freight_moves_from_falling_to_rising_posts(spark):
    ((flow, source, target, kg),) = diverted(spark, {"A": 80.0, "B": 20.0}, {"A": 500.0, "B": 500.0})
    assert (flow, source, target, round(kg, 6)) == ("exp", "A", "B", 300.0)
    assert diverted(spark, {"A": 3.0, "B": 7.0}, {"A": 33.0, "B": 77.0}) == []
    shared = {(s, t): round(kg, 6) for _, s, t, kg in diverted(spark, {"A": 100.0}, {"A": 40.0, "B": 40.0, "C": 20.0})}
    assert shared == {("A", "B"): 40.0, ("A", "C"): 20.0}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_contributions_add_up_to_the_change(spark, folder):
    folder = str(data_root() / folder)
    change = {r["flow"]: r["change_pct"] for r in dashboard.yoy_like_for_like(spark, folder).collect()}
    parts = dashboard.growth_contributions(spark, folder).groupBy("flow", "dimension").sum("contribution").collect()
    assert len(parts) == 5 * len(change)
    assert all(total == pytest.approx(change[flow]) for flow, _, total in parts)
