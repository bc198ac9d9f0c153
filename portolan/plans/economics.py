"""Trade-economics and price-distribution jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import clusters, distribution, economics, metrics, seasonal
from portolan.plans.context import TradeData


def bloc_trade_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exports and imports per economic bloc (each partner's first) and year."""
    data = TradeData(spark, folder)
    return economics.bloc_trade_totals(data.current, data.dims.country)


def hs_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """FOB and kg per flow at section, chapter and heading level, plus totals."""
    return economics.hs_hierarchy_rollup(TradeData(spark, folder).coded)


def state_partner_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trade of each declaring state with each partner per flow and year."""
    return economics.state_partner_flows(TradeData(spark, folder).current)


def freight_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Import freight, insurance and CIF per origin and year; freight share."""
    cur = TradeData(spark, folder).current
    return economics.freight_share_by_country(cur.where(F.col("flow") == "imp"))


def partner_concentration_hhi(spark: SparkSession, folder: str) -> DataFrame:
    """Partner concentration of each product per flow and year."""
    return economics.partner_concentration_hhi(TradeData(spark, folder).current)


def new_markets(spark: SparkSession, folder: str, base_year: int = 2025, target_year: int = 2026) -> DataFrame:
    """Export product-partner pairs new in the target year."""
    cur = TradeData(spark, folder).current
    return economics.new_markets(cur.where(F.col("flow") == "exp"), base_year, target_year)


def _rca(data: TradeData, year: int) -> DataFrame:
    exports = data.coded.where((F.col("flow") == "exp") & (F.col("year") == year))
    return economics.revealed_comparative_advantage(exports)


def revealed_comparative_advantage(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Balassa RCA of each exporting state in each HS4 heading."""
    return _rca(TradeData(spark, folder), year)


def state_diversification_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and year: HS4 headings exported and headings with revealed
    comparative advantage (RCA within that year), to follow diversification."""
    exports = TradeData(spark, folder).coded.where(F.col("flow") == "exp")
    return economics.diversification_trend(economics.advantage_by_year(exports))


def unit_value_index_by_section(spark: SparkSession, folder: str, base_year: int = 2025) -> DataFrame:
    """Monthly Laspeyres unit-value and volume indices per flow and HS
    section against the base year's prices and quantities, separating price
    from quantity changes."""
    return economics.unit_value_index(TradeData(spark, folder).coded, base_year)


def product_proximity(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Product-space proximity between HS4 headings."""
    return economics.product_proximity(_rca(TradeData(spark, folder), year))


def state_complexity_index(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Economic complexity index of each exporting state. The states x states
    similarity matrix is aggregated in Spark; only its entries (at most the
    square of the number of states) reach the driver for the eigenvector."""
    rca = _rca(TradeData(spark, folder), year)
    diversity, w = economics.state_similarity(rca)
    # One action for both small tables, so the advantage matrix is computed once.
    entries = diversity.select(F.lit("d").alias("kind"), F.col("state_code").alias("s"),
                               F.lit(None).cast("string").alias("t"), F.col("diversity").cast("double").alias("v")) \
        .unionByName(w.select(F.lit("w").alias("kind"), "s", "t", F.col("w").alias("v"))).collect()
    diversity_rows = [{"state_code": r["s"], "diversity": int(r["v"])} for r in entries if r["kind"] == "d"]
    w_rows = [{"s": r["s"], "t": r["t"], "w": r["v"]} for r in entries if r["kind"] == "w"]
    return economics.economic_complexity(spark, diversity_rows, w_rows)


def unit_value_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly FOB per kg of every product and flow."""
    return economics.unit_value_by_product(TradeData(spark, folder).current)


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Records priced far from their product and flow's median."""
    return distribution.unit_price_outliers(TradeData(spark, folder).current)


def municipality_leader_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Leading municipality of each state per flow and year."""
    return economics.municipality_leader_by_state(TradeData(spark, folder).enriched_municipal)


def approx_distinct_products_by_border(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct products per border post and flow."""
    return distribution.approx_distinct_products_by_border(TradeData(spark, folder).current)


def approx_unit_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price percentiles per HS4 heading and flow."""
    return distribution.approx_unit_price_quantiles(TradeData(spark, folder).coded)


def approx_heavy_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Partners holding at least one percent of a flow's FOB in a year."""
    return distribution.heavy_partners(TradeData(spark, folder).current)


def monthly_fob_forecast(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Forecast FOB per flow and HS section for the months after the latest
    export period: same month a year earlier times trailing growth."""
    data = TradeData(spark, folder)
    latest = metrics.latest_period(data.current).scalar()
    return seasonal.forecast(seasonal.monthly_history(data.coded), latest, horizon)


def product_trade_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Products grouped by seasonal, partner and border-post profile."""
    return clusters.trade_clusters(TradeData(spark, folder).current, k)
