"""Dashboard questions as jobs over a data folder.

Each job takes ``(spark, folder)`` plus the question's parameters and returns a
lazy DataFrame over the folder's current rows. Defaults are the dashboard's.
Most take the page's whole filter state as ``filters``, which replaces the
shorter parameters, and read the records from the release store at ``store``
where one is given, so that flows and years prune what is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import breakdown, catalog, metrics, rankings, relationships, reports
from portolan.operators.enrich import ENRICHED_MUNICIPAL_COLUMNS, ENRICHED_PRODUCT_COLUMNS
from portolan.operators.enrich import enrich_product as enrich_product_records
from portolan.operators.enrich import with_cif
from portolan.operators.filters import (
    FLOWS, Filters, filter_municipal_grain, filter_product_grain, selected_flows)
from portolan.plans.context import TradeData
from portolan.session import work_folder
from portolan.sources.csv_files import export_csv

BOTH = FLOWS


# --- decoded records and filters -------------------------------------------------

def enrich_product(spark: SparkSession, folder: str) -> DataFrame:
    """Every current product-grain record with its decoded names and CIF."""
    return TradeData(spark, folder).enriched.select(*ENRICHED_PRODUCT_COLUMNS)


def enrich_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Every current municipality-grain record with municipality, country
    and declared-state names."""
    return TradeData(spark, folder).enriched_municipal.select(*ENRICHED_MUNICIPAL_COLUMNS)


def flow_union(spark: SparkSession, folder: str, flows: Sequence[str] = BOTH) -> DataFrame:
    """Current records of the selected flows over the columns both flows share."""
    cur = TradeData(spark, folder).current
    return cur.where(F.col("flow").isin(selected_flows(flows))).select(
        "source_file", "line_no", "flow", "year", "month", "product_code", "unit_code",
        "country_code", "state_code", "mode_code", "border_code", "quantity", "kg", "fob")


def import_cif(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level CIF of every current import record."""
    cur = TradeData(spark, folder).current.where(F.col("flow") == "imp")
    return cur.select("source_file", "line_no", "fob", "freight", "insurance",
                      (F.col("fob") + F.col("freight") + F.col("insurance")).alias("cif"))


def filter_dimensions(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Current product-grain records matching the filter lists."""
    f = filters or Filters(years=(2026,), months=(1, 2, 3), mode_codes=("01", "04"))
    data = TradeData(spark, folder)
    records = data.enriched if f.needs_lookup() else data.current
    return filter_product_grain(records, f).select(
        "source_file", "line_no", "flow", "year", "month", "product_code", "country_code",
        "mode_code", "border_code", "kg", "fob")


def filter_period_range(spark: SparkSession, folder: str, years: Sequence[int] = (2025,),
                        months: Sequence[int] = (), ym_start: int | None = 202511,
                        ym_end: int | None = 202602) -> DataFrame:
    """Current records of both flows in an inclusive year-month range, which
    replaces the year and month lists when both bounds are set."""
    f = Filters(years=tuple(years), months=tuple(months), ym_start=ym_start, ym_end=ym_end)
    return filter_product_grain(TradeData(spark, folder).current, f).select(
        "source_file", "line_no", "flow", "year", "month", "fob")


def filter_municipality_grain(spark: SparkSession, folder: str,
                              filters: Filters | None = None) -> DataFrame:
    """Current municipality-grain records; only flow, period, country and
    state filters apply, and each other filter set is reported as ignored."""
    f = filters or Filters(years=(2026,), hs4_codes=("0101",))
    return filter_municipal_grain(TradeData(spark, folder).current_municipal, f).select(
        "source_file", "line_no", "flow", "year", "month", "hs4_code", "country_code",
        "state_code", "kg", "fob")


# --- headline figures and series -------------------------------------------------

def _selected(data: TradeData, flows: Sequence[str] = BOTH, years: Sequence[int] = (), border_codes: Sequence[str] = (),
              filters: Filters | None = None) -> tuple[DataFrame, Filters]:
    """The records that ``filters`` select, or else the single lists."""
    f = filters or Filters(flows=tuple(flows), years=tuple(years), border_codes=tuple(border_codes))
    records = data.coded if f.needs_lookup() else data.current
    return filter_product_grain(records, f).select(*data.current.columns), f


def flow_kpis(spark: SparkSession, folder: str, flows: Sequence[str] = BOTH, years: Sequence[int] = (),
              filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """Per requested flow: FOB, kg, rows, quantity, average price, CIF."""
    recs, f = _selected(TradeData(spark, folder, store), flows, years, filters=filters)
    return metrics.flow_kpis(with_cif(recs), f.flow_list)


def balance_totals(spark: SparkSession, folder: str, flows: Sequence[str] = BOTH, years: Sequence[int] = (),
                   filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """Export and import FOB, balance, turnover and position, one row."""
    recs, f = _selected(TradeData(spark, folder, store), flows, years, filters=filters)
    return metrics.balance_totals(recs, f.flow_list)


def monthly_series(spark: SparkSession, folder: str, flows: Sequence[str] = BOTH,
                   filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """FOB and kg per flow and month of the selected records."""
    return metrics.monthly_series(_selected(TradeData(spark, folder, store), flows, filters=filters)[0])


def trade_balance(spark: SparkSession, folder: str, country_codes: Sequence[str] = (), flows: Sequence[str] = BOTH,
                  filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """Monthly exports, imports and balance, always over both flows: a
    balance needs both, so the flows a page has selected are ignored."""
    f = replace(filters or Filters(country_codes=tuple(country_codes)), flows=BOTH)
    return metrics.trade_balance(_selected(TradeData(spark, folder, store), filters=f)[0])


def yoy_like_for_like(spark: SparkSession, folder: str, years: Sequence[int] = (2025, 2026),
                      filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """Per flow, FOB change between two years over their shared months."""
    return metrics.yoy_like_for_like(_selected(TradeData(spark, folder, store), BOTH, years, filters=filters)[0])


def latest_period(spark: SparkSession, folder: str) -> DataFrame:
    """The latest year-month with export records, ignoring every filter."""
    return metrics.latest_period(TradeData(spark, folder).current)


def trailing_period(spark: SparkSession, folder: str, months_back: int = 3) -> DataFrame:
    """Rows and FOB per flow and month over the trailing months."""
    cur = TradeData(spark, folder).current
    return metrics.trailing_totals(metrics.trailing_window(cur, cur, months_back))


def year_to_date_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per flow, year-to-date FOB against the same months a year earlier."""
    return metrics.year_to_date(TradeData(spark, folder).current)


def country_trade_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly exports, imports, balance and turnover per partner country."""
    return metrics.country_trade_balance(TradeData(spark, folder).current)


def mode_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each transport mode in each month's FOB per flow."""
    data = TradeData(spark, folder)
    return metrics.mode_share_monthly(data.current, data.dims.mode)


# --- rankings and border posts ----------------------------------------------------

def top_by_dimension(spark: SparkSession, folder: str, dimension: str = "country", n: int = 10, flows: Sequence[str] = BOTH,
                     filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """The n codes of a dimension with most FOB over the selected records."""
    data = TradeData(spark, folder, store)
    recs, _ = _selected(data, flows, filters=filters)
    return rankings.top_by_dimension(recs, dimension, n, data.dims.names(dimension))


def top_municipalities(spark: SparkSession, folder: str, n: int = 15, flows: Sequence[str] = BOTH,
                       years: Sequence[int] = (), country_codes: Sequence[str] = (),
                       state_codes: Sequence[str] = ()) -> DataFrame:
    """The n municipalities with most FOB, split by declared state and flow."""
    f = Filters(flows=tuple(flows), years=tuple(years), country_codes=tuple(country_codes),
                state_codes=tuple(state_codes))
    data = TradeData(spark, folder)
    recs = filter_municipal_grain(data.current_municipal, f)
    municipalities = data.dims.municipality.select(
        F.col("municipality_code").alias("code"), F.col("municipality_name").alias("name"))
    return rankings.top_municipalities(recs, n, municipalities, data.dims.names("state"))


def top_operations(spark: SparkSession, folder: str, limit: int = 500, flows: Sequence[str] = BOTH,
                   filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """The largest decoded records by FOB."""
    data = TradeData(spark, folder, store)
    recs, _ = _selected(data, flows, filters=filters)
    return rankings.top_operations(recs, limit, lambda rows: enrich_product_records(rows, data.dims))


def truckloads(spark: SparkSession, folder: str, n: int = 200, flows: Sequence[str] = BOTH,
               filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """Tonnes and 15-tonne truckloads per flow and product, top n."""
    data = TradeData(spark, folder, store)
    recs, _ = _selected(data, flows, filters=filters)
    return rankings.truckloads(recs, n, data.dims.names("product"))


def border_leading_heading(spark: SparkSession, folder: str, border_codes: Sequence[str] = (),
                           filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """Per border post and flow, the HS4 heading with most FOB (both flows)."""
    data = TradeData(spark, folder, store)
    f = replace(filters or Filters(border_codes=tuple(border_codes)), flows=BOTH)
    return rankings.border_leading_heading(_selected(data, filters=f)[0], data.dims.names("hs4"))


def border_top_products(spark: SparkSession, folder: str, n: int = 10, flows: Sequence[str] = BOTH,
                        filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """Per border post and flow, the n products with most kg."""
    data = TradeData(spark, folder, store)
    recs, _ = _selected(data, flows, filters=filters)
    return rankings.border_top_products(recs, n, data.dims.names("border"), data.dims.names("product"))


def border_comparison(spark: SparkSession, folder: str, border_codes: Sequence[str] = (),
                      filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """FOB, kg and rows per border post and flow, both flows."""
    data = TradeData(spark, folder, store)
    f = replace(filters or Filters(border_codes=tuple(border_codes)), flows=BOTH)
    return rankings.border_comparison(_selected(data, filters=f)[0], data.dims.border)


def factor_composition(spark: SparkSession, folder: str, flows: Sequence[str] = BOTH,
                       filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """Share of each of the top ten aggregate factors in their combined FOB."""
    return rankings.factor_composition(top_by_dimension(spark, folder, "factor", 10, flows, filters, store))


def _recent_border_products(spark: SparkSession, folder: str, months_back: int, border_codes: Sequence[str]) -> DataFrame:
    data = TradeData(spark, folder)
    recent = filter_product_grain(metrics.trailing_window(data.current, data.current, months_back),
                                  Filters(border_codes=tuple(border_codes)))
    return rankings.border_top_products(recent, 10, data.dims.names("border"), data.dims.names("product"))


def border_period_summary(spark: SparkSession, folder: str, months_back: int = 12,
                          border_codes: Sequence[str] = ()) -> DataFrame:
    """Per-post top-ten products over the trailing months, rolled up by label."""
    return rankings.border_period_summary(_recent_border_products(spark, folder, months_back, border_codes))


def border_options(spark: SparkSession, folder: str) -> DataFrame:
    """Traded border posts with distinct display labels."""
    data = TradeData(spark, folder)
    return rankings.border_options(data.current, data.dims.border)


# --- filter choices ---------------------------------------------------------------

def dimension_options(spark: SparkSession, folder: str) -> DataFrame:
    """Years and named codes found in export records."""
    data = TradeData(spark, folder)
    return catalog.dimension_options(data.current.where(F.col("flow") == "exp"), data.dims.product_lookup,
                                     data.dims.all_names(catalog.OWN_OPTIONS))


def selection_profile(spark: SparkSession, folder: str, filters: Filters | None = None, store: str | None = None) -> DataFrame:
    """The selected trade broken down by every dimension at once, with each code's share of its flow."""
    data = TradeData(spark, folder, store)
    recs, _ = _selected(data, filters=filters or Filters(years=(2026,), mode_codes=("07",)))
    dimensions = tuple(rankings.RANKING_DIMENSIONS)
    own = [d for d in dimensions if d not in rankings.LOOKUP_DIMENSIONS]
    return breakdown.selection_profile(recs, data.dims.product_lookup, data.dims.all_names(own), dimensions)


# --- changes between years ----------------------------------------------------------

def growth_contributions(spark: SparkSession, folder: str, year_from: int = 2025, year_to: int = 2026,
                         store: str | None = None) -> DataFrame:
    """What every partner, state, section, heading and border post added to its flow's yearly change."""
    data = TradeData(spark, folder, store)
    return breakdown.growth_contributions(data.current, data.dims.product_lookup, year_from, year_to)


def trade_spells(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every unbroken run of months in which a product was traded with a partner."""
    return relationships.trade_spells(TradeData(spark, folder, store).current)


def border_diversion(spark: SparkSession, folder: str, year_from: int = 2025, year_to: int = 2026,
                     store: str | None = None) -> DataFrame:
    """Freight that moved from one border post to another between two years."""
    return relationships.border_diversion(TradeData(spark, folder, store).current, year_from, year_to)


def product_options(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct traded products with a description, both flows."""
    return catalog.product_options(TradeData(spark, folder).enriched)


def product_search(spark: SparkSession, folder: str, q: str = " ba ") -> DataFrame:
    """Traded products whose code or description contains ``q``."""
    return catalog.product_search(catalog.product_options(TradeData(spark, folder).enriched), q)


# --- report tables ----------------------------------------------------------------

def kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of both flows with display labels, one row per metric."""
    return reports.kpi_report(TradeData(spark, folder).current)


def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly FOB series with month, series and period labels."""
    return reports.monthly_report(metrics.monthly_series(TradeData(spark, folder).current))


def ranking_report(spark: SparkSession, folder: str, dimension: str = "country", n: int = 10) -> DataFrame:
    """A dimension ranking in billions with flow labels."""
    return reports.ranking_report(top_by_dimension(spark, folder, dimension, n))


def operations_report(spark: SparkSession, folder: str, limit: int = 500, out: str | None = None) -> DataFrame:
    """The largest records, export-ready; also written as CSV to ``out``.
    The report (at most ``limit`` rows) is computed once into the checkpoint
    folder; the CSV and the returned rows both read that copy."""
    report = reports.operations_report(top_operations(spark, folder, limit)).checkpoint(eager=True)
    export_csv(report, out or f"{work_folder(spark, 'reports')}/operations")
    return report


def border_report(spark: SparkSession, folder: str, months_back: int = 12, border_codes: Sequence[str] = (),
                  out: str | None = None) -> DataFrame:
    """Labelled figures per border post and flow; the product rows behind them are written as CSV to ``out``."""
    top = _recent_border_products(spark, folder, months_back, border_codes).checkpoint()
    export_csv(top, out or f"{work_folder(spark, 'reports')}/border_products")
    return reports.border_report(rankings.border_period_summary(top))


def truck_report(spark: SparkSession, folder: str, n: int = 200, out: str | None = None) -> DataFrame:
    """Labelled truckloads of the n leading products; the plain figures are written as CSV to ``out``."""
    loads = truckloads(spark, folder, n).checkpoint()
    export_csv(loads, out or f"{work_folder(spark, 'reports')}/truckloads")
    return reports.truck_report(loads)


def municipality_report(spark: SparkSession, folder: str, n: int = 15, out: str | None = None) -> DataFrame:
    """The n leading municipalities in billions per flow; also written as CSV to ``out``."""
    report = reports.municipality_report(top_municipalities(spark, folder, n)).checkpoint()
    export_csv(report, out or f"{work_folder(spark, 'reports')}/municipalities")
    return report
