"""Edge-case semantics of the operators, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from builders import T0, T1, municipal_lines, table, trade_lines
from portolan.operators import audits, metrics, rankings, releases
from portolan.operators.catalog import product_search
from portolan.operators.dimensions import conform, first_bloc
from portolan.operators.enrich import with_cif
from portolan.operators.filters import Filters, filter_municipal_grain, filter_product_grain, selected_flows


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_current_rows_keep_only_latest_release(spark):
    lines = trade_lines(spark, [
        dict(source_file="EXP_2026_000.csv", release_at=T0, fob=1.0),
        dict(source_file="EXP_2026_000.csv", release_at=T0, fob=2.0),
        dict(source_file="EXP_2026_000.csv", release_at=T1, fob=3.0),
        dict(source_file="EXP_2025_000.csv", release_at=T0, fob=4.0),
        dict(source_file="EXP_2025_000.csv", release_at=T0, fob=4.0),  # a repeated line stays
    ])
    assert rows(releases.current_rows(lines), "source_file", "fob") == [
        ("EXP_2025_000.csv", 4.0), ("EXP_2025_000.csv", 4.0), ("EXP_2026_000.csv", 3.0)]


def test_conform_rejects_conflicting_keys(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), ("b", "z"), ("c", None)], "k string, v string")
    assert rows(conform(df, "k"), "k", "v") == [("a", "x"), ("c", None)]


def test_first_bloc_is_lowest_line(spark):
    blocs = table(spark, "country_blocs", [("001", 5, "A"), ("001", 2, "Z"), ("002", 9, "B")])
    assert rows(first_bloc(blocs), "country_code", "bloc_name") == [("001", "Z"), ("002", "B")]


def test_flows_default_and_dedupe():
    assert selected_flows([]) == ["exp"]
    assert selected_flows(["imp", "imp", "exp"]) == ["exp", "imp"]
    with pytest.raises(ValueError):
        selected_flows(["xyz"])


def test_period_range_replaces_lists(spark):
    lines = trade_lines(spark, [dict(year=2025, month=m) for m in (11, 12)] + [dict(year=2026, month=m) for m in (1, 2, 3)])
    ranged = filter_product_grain(lines, Filters(years=(2025,), ym_start=202512, ym_end=202602))
    assert rows(ranged, "year", "month") == [(2025, 12), (2026, 1), (2026, 2)]
    half = filter_product_grain(lines, Filters(years=(2025,), ym_start=202512, ym_end=None))
    assert rows(half, "year", "month") == [(2025, 11), (2025, 12)]


def test_empty_list_is_no_filter_and_null_never_matches(spark):
    lines = trade_lines(spark, [dict(country_code=None), dict(country_code="001")])
    assert filter_product_grain(lines, Filters()).count() == 2
    assert filter_product_grain(lines, Filters(country_codes=("001",))).count() == 1


def test_municipal_grain_ignores_and_warns(spark, caplog):
    lines = municipal_lines(spark, [dict(hs4_code="0101"), dict(hs4_code="0202")])
    with caplog.at_level(logging.WARNING):
        kept = filter_municipal_grain(lines, Filters(hs4_codes=("0101",), border_codes=("x",)))
    assert kept.count() == 2
    assert [f"filter {name} does" in text for name, text in zip(("hs4_codes", "border_codes"), caplog.messages)] == [True, True]
    assert Filters(hs4_codes=("0101",), border_codes=("x",)).ignored_at_municipal_grain() == ["hs4_codes", "border_codes"]


def test_cif_skips_rows_with_missing_parts(spark):
    lines = trade_lines(spark, [dict(flow="imp", fob=100.0, freight=10.0, insurance=1.0, kg=2.0),
                                dict(flow="imp", fob=50.0, freight=5.0, insurance=None, kg=3.0)])
    k = {r["flow"]: r for r in metrics.flow_kpis(with_cif(lines), ["exp", "imp"]).collect()}
    assert (k["imp"]["fob"], k["imp"]["cif"], k["imp"]["cif_minus_fob"]) == (150.0, 111.0, -39.0)
    assert k["exp"]["rows"] == 0 and k["exp"]["fob"] == 0.0 and k["exp"]["cif"] is None


def test_price_is_zero_when_kg_is_zero(spark):
    lines = trade_lines(spark, [dict(kg=0.0, fob=10.0)])
    k = metrics.flow_kpis(with_cif(lines), ["exp"]).first()
    assert k["avg_price"] == 0.0


def test_trade_balance_nulls(spark):
    lines = trade_lines(spark, [dict(month=1, fob=10.0), dict(month=1, flow="imp", fob=4.0), dict(month=2, fob=7.0)])
    got = rows(metrics.trade_balance(lines), "month", "exp", "imp", "balance")
    assert got == [(1, 10.0, 4.0, 6.0), (2, 7.0, None, None)]
    only_exp = trade_lines(spark, [dict(month=1, fob=10.0), dict(month=2, fob=7.0)])
    assert rows(metrics.trade_balance(only_exp), "month", "exp", "imp", "balance") == [
        (1, 10.0, 0.0, 10.0), (2, 7.0, 0.0, 7.0)]


def test_yoy_like_for_like(spark):
    base = [dict(year=2025, month=m, fob=100.0) for m in (1, 2, 3)]
    later = [dict(year=2026, month=1, fob=110.0), dict(year=2026, month=2, fob=130.0)]
    out = metrics.yoy_like_for_like(trade_lines(spark, base + later)).first()
    assert (out["months"], out["fob_from"], out["fob_to"], out["change_pct"]) == ([1, 2], 200.0, 240.0, 20.0)
    three_years = trade_lines(spark, base + later + [dict(year=2024, month=1, fob=5.0)])
    assert metrics.yoy_like_for_like(three_years).count() == 0


def test_trailing_window_crosses_year_end(spark):
    months = [(2025, m) for m in range(1, 13)] + [(2026, m) for m in range(1, 6)]
    lines = trade_lines(spark, [dict(year=y, month=m) for y, m in months])
    for back, first in ((1, (2026, 5)), (3, (2026, 3)), (6, (2025, 12)), (12, (2025, 6))):
        kept = rows(metrics.trailing_window(lines, lines, back), "year", "month")
        assert kept[0] == first and kept[-1] == (2026, 5) and len(kept) == back


def test_top_counts_codes_not_rows(spark):
    lines = trade_lines(spark, [dict(country_code="A", fob=6.0), dict(country_code="A", flow="imp", fob=6.0),
                                dict(country_code="B", fob=10.0), dict(country_code=None, fob=99.0)])
    names = spark.createDataFrame([("A", "Alpha")], "code string, name string")
    out = rankings.top_by_dimension(lines, "country", 1, names)
    assert rows(out, "code", "name", "flow", "total_fob") == [("A", "Alpha", "exp", 12.0), ("A", "Alpha", "imp", 12.0)]


def test_truck_rounding(spark):
    lines = trade_lines(spark, [dict(product_code="P1", kg=2500.0), dict(product_code="P2", kg=22499.0),
                                dict(product_code="P3", kg=22500.0)])
    names = spark.createDataFrame([], "code string, name string")
    got = rows(rankings.truckloads(lines, 10, names), "product_code", "tonnes", "trucks")
    assert got == [("P1", 3.0, 0.0), ("P2", 22.0, 1.0), ("P3", 23.0, 2.0)]


def test_border_period_summary_uses_top_ten(spark):
    lines = trade_lines(spark, [dict(product_code=f"P{i:02d}", kg=1400.0) for i in range(11)])
    names = spark.createDataFrame([], "code string, name string")
    top = rankings.border_top_products(lines, 10, names, names)
    out = rankings.border_period_summary(top).first()
    assert (out["products"], out["tonnes"]) == (10, 10.0)


def test_border_options_disambiguates(spark):
    lines = trade_lines(spark, [dict(border_code="1017503"), dict(border_code="1017500"), dict(border_code="9")])
    border = spark.createDataFrame([("1017503", "SÃO BORJA"), ("1017500", "SÃO BORJA")], "border_code string, clean_name string")
    assert rows(rankings.border_options(lines, border), "border_code", "label") == [
        ("1017500", "SÃO BORJA (7500)"), ("1017503", "SÃO BORJA (7503)"), ("9", "9")]


def test_validation_rules_in_order(spark):
    lines = trade_lines(spark, [
        dict(flow="imp", source_file="EXP_2025_000.csv"), dict(year=2024), dict(month=0),
        dict(product_code="1010101"), dict(country_code="01"), dict(kg=-1.0), dict(country_code=None),
        dict(product_code=None), dict(),
    ])
    got = [r[0] for r in lines.select(audits.first_failed_rule(lines)).collect()]
    assert got == ["flow_file", "year_file", "month_range", "product_code_format", "country_code_format",
                   "negative_measure", None, "product_code_format", None]


def test_duplicate_audit_counts_repeats(spark):
    lines = trade_lines(spark, [dict(fob=5.0), dict(fob=5.0), dict(fob=5.0), dict(fob=1.0)])
    r = audits.duplicate_line_audit(lines).first()
    assert (r["rows"], r["distinct_rows"], r["repeated_rows"], r["repeated_fob"]) == (4, 2, 2, 10.0)


def test_late_rows_count_multisets(spark):
    prev = [dict(source_file="EXP_2026_000.csv", year=2026, release_at=T0, month=1, fob=f) for f in (1.0, 2.0)]
    curr = [dict(source_file="EXP_2026_000.csv", year=2026, release_at=T1, month=1, fob=f) for f in (1.0, 3.0, 4.0)]
    curr.append(dict(source_file="EXP_2026_000.csv", year=2026, release_at=T1, month=2, fob=9.0))
    out = audits.late_row_audit(trade_lines(spark, prev + curr))
    assert rows(out, "month", "late_rows", "withdrawn_rows") == [(1, 2, 1)]


def test_revision_impact_by_month(spark):
    f, g = "EXP_2026_000.csv", "EXP_2026_001.csv"
    old = [dict(source_file=f, year=2026, release_at=T0, month=1, fob=10.0, kg=2.0),
           dict(source_file=f, year=2026, release_at=T0, month=2, fob=None, kg=1.0)]
    new = [dict(source_file=f, year=2026, release_at=T1, month=1, fob=15.0, kg=2.0),
           dict(source_file=f, year=2026, release_at=T1, month=1, fob=5.0, kg=1.0)]
    single = [dict(source_file=g, year=2026, release_at=T0, month=1, fob=99.0)]  # one release: not revised
    out = audits.revision_impact(trade_lines(spark, old + new + single))
    got = rows(out, "month", "revised_files", "rows_prev", "rows_curr", "fob_prev", "fob_curr",
               "fob_change", "fob_change_pct", "kg_change")
    assert got == [(1, 1, 1, 2, 10.0, 20.0, 10.0, 100.0, 1.0), (2, 1, 1, 0, 0.0, 0.0, 0.0, None, -1.0)]


def test_product_search_rules(spark):
    opts = spark.createDataFrame([("0001", "Soja em grão"), ("0002", "Milho"), ("0003", "SOJAS")],
                                 "product_code string, product_name string")
    assert product_search(opts, "s").count() == 0
    assert rows(product_search(opts, " SOJ "), "product_code") == [("0001",), ("0003",)]
    assert product_search(opts, "soj").first()["label"] == "0001 — Soja em grão"


def test_latest_period_ignores_imports(spark):
    lines = trade_lines(spark, [dict(year=2026, month=5), dict(flow="imp", year=2026, month=9)])
    assert metrics.latest_period(lines).first()[0] == 202605


def test_year_to_date(spark):
    lines = trade_lines(spark, [dict(year=2026, month=1, fob=30.0), dict(year=2026, month=2, fob=30.0),
                                dict(year=2025, month=2, fob=50.0), dict(year=2025, month=3, fob=99.0),
                                dict(year=2025, month=0, fob=7.0)])
    r = metrics.year_to_date(lines).first()
    assert (r["through_month"], r["fob_this"], r["fob_last"], r["change_pct"]) == (2, 60.0, 50.0, 20.0)


def test_timestamps_round_trip(spark):
    df = trade_lines(spark, [dict(release_at=dt.datetime(2026, 12, 4, 17, 0, 13))])
    assert df.select(F.col("release_at")).first()[0] == dt.datetime(2026, 12, 4, 17, 0, 13)


def test_trailing_window_compares_periods(spark):
    """Month 0 of a year lies between the December before and January."""
    lines = trade_lines(spark, [dict(year=2025, month=m) for m in (9, 10, 12)] + [dict(year=2026, month=0, flow="imp")])
    assert rows(metrics.trailing_window(lines, lines, 3), "year", "month") == [(2025, 10), (2025, 12)]
    later = lines.unionByName(trade_lines(spark, [dict(year=2026, month=2)]))
    assert rows(metrics.trailing_window(later, later, 3), "year", "month") == [(2025, 12), (2026, 0), (2026, 2)]


def test_a_heading_takes_the_last_of_its_traded_names(spark):
    lines = trade_lines(spark, [dict(product_code="P1", fob=1.0), dict(product_code="P2", fob=2.0, flow="imp")])
    names = spark.createDataFrame([("P1", "0101", "Alpha"), ("P2", "0101", "Beta"), ("P3", "0101", "Zeta"), ("P4", None, "Lost")],
                                  "product_code string, code string, name string")
    assert rows(rankings.top_by_dimension(lines, "hs4", 5, names), "code", "name", "flow", "total_fob") == [
        ("0101", "Beta", "exp", 3.0), ("0101", "Beta", "imp", 3.0)]
    headings = rankings.border_leading_heading(lines.where("flow = 'exp'"), names)
    assert rows(headings, "hs4_code", "hs4_label", "fob") == [("0101", "Alpha", 1.0)]
