"""A stored monthly summary of all trade, and the questions it answers.

The summary has one row per flow, month, dimension and code, so headline,
monthly and ranking questions read a small table and only the flows and years
they ask for. A refresh writes only the flow-year partitions whose files changed,
or all of them when a code table changed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import metrics, rankings
from portolan.operators.breakdown import by_dimension
from portolan.operators.dimensions import Dimensions
from portolan.operators.enrich import with_cif
from portolan.operators.filters import PRODUCT_GRAIN_COLUMNS, Filters
from portolan.operators.releases import current_rows
from portolan.plans.context import TradeData
from portolan.plans.stores import STORE_KEYS, code_table_fingerprint
from portolan.session import work_folder
from portolan.sources.store import Commit, ReleaseStore
from portolan.sources.tables import TradeTables

SUMMARY_DIMENSIONS = ("total", "country", "state", "section", "hs4", "mode", "factor", "product", "border")
SUMMARY_SCHEMA = ("flow string, year int, month int, dimension string, code string, fob double, kg double, quantity double, "
                  "rows bigint, cif double, products bigint, product_sketch binary")
SUMMARY_COLUMNS = ("flow", "year", "month", "dimension", "code", "fob", "kg", "quantity", "rows", "cif", "products")


def monthly_summary(current: DataFrame, products: DataFrame) -> DataFrame:
    """The summary of some current records. ``product_sketch`` holds their distinct
    products in a form that adds up over months, which the count ``products`` doesn't."""
    measures = {name: F.col(name) for name in ("fob", "kg", "quantity", "cif")} | {"rows": F.lit(1)}
    parts = by_dimension(with_cif(current), ["flow", "year", "month"], measures, products, SUMMARY_DIMENSIONS, per_product=True)
    sums = [F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in ("fob", "kg", "quantity")]
    cif = F.when(F.col("flow") == "imp", F.coalesce(F.sum("cif"), F.lit(0.0)))
    return parts.groupBy("flow", "year", "month", "dimension", "code").agg(
        *sums, F.sum("rows").alias("rows"), cif.alias("cif"), F.count("product").alias("products"),
        F.hll_sketch_agg("product").alias("product_sketch"))


def _store(spark: SparkSession, root: str) -> ReleaseStore:
    return ReleaseStore(spark, root, STORE_KEYS, spark.createDataFrame([], SUMMARY_SCHEMA).schema)


def refresh_summary(tables: TradeTables, root: str) -> Commit:
    """Make the summary at ``root`` equal one made afresh from all current records."""
    lines, store = tables.trade_lines(), _store(tables.spark, root)
    summary = monthly_summary(current_rows(lines), Dimensions(tables).product_lookup)
    note = code_table_fingerprint(tables)
    return store.apply(lines, lambda new, affected, touched: summary, drop_missing=True,
                       force_all=store.committed()[0] > 0 and store.state_note() != note, note=note)


def summary_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The stored summary after a refresh."""
    root = store or work_folder(spark, "summary-store")
    refresh_summary(TradeTables(spark, folder), root)
    return _store(spark, root).read().select(*SUMMARY_COLUMNS)


# --- questions ---------------------------------------------------------------------

def summary_rows(spark: SparkSession, root: str, filters: Filters, dimension: str | None = None) -> DataFrame:
    """Summary rows that hold each selected record once: those of the one
    dimension that ``filters`` restrict, or the totals.

    Flows and years prune the partitions that are read. Restrictions in two
    dimensions at once need the records themselves."""
    restricted = {name: column for name, column in PRODUCT_GRAIN_COLUMNS.items()
                  if name not in ("years", "months") and getattr(filters, name)}
    wanted = {name.removesuffix("_codes") for name in restricted} | ({dimension} if dimension else set())
    if len(wanted) > 1:
        raise ValueError(f"the summary holds one dimension at a time, not {sorted(wanted)}")
    own, = wanted or {"total"}
    codes = [code for name in restricted for code in getattr(filters, name)]
    rows = _store(spark, root).read().where(replace(filters, **{name: () for name in restricted}).condition())
    rows = rows.where(F.col("dimension") == own)
    return rows.where(F.col("code").isin(codes)) if codes else rows


def flow_kpis(spark: SparkSession, root: str, filters: Filters | None = None) -> DataFrame:
    """Headline figures per flow, from the summary."""
    filters = filters or Filters()
    return metrics.flow_kpis(summary_rows(spark, root, filters), filters.flow_list, "rows")


def monthly_series(spark: SparkSession, root: str, filters: Filters | None = None) -> DataFrame:
    """FOB and kg per flow and month, from the summary."""
    return metrics.monthly_series(summary_rows(spark, root, filters or Filters()))


def top_by_dimension(spark: SparkSession, folder: str, root: str, dimension: str = "country", n: int = 10,
                     filters: Filters | None = None) -> DataFrame:
    """The n codes of a dimension with most FOB, from the summary; ``folder`` has the code tables that name them."""
    filters = filters or Filters()
    rows = summary_rows(spark, root, filters, dimension).withColumnRenamed("code", rankings.RANKING_DIMENSIONS[dimension])
    names = TradeData(spark, folder).dims.names(dimension)
    if dimension in rankings.LOOKUP_DIMENSIONS:
        traded = summary_rows(spark, root, replace(filters, **{f"{dimension}_codes": ()}), "product")
        names = names.join(traded.select(F.col("code").alias("product_code")).distinct(), "product_code", "left_semi")
        names = names.groupBy("code").agg(F.max("name").alias("name"))
    return rankings.top_by_dimension(rows, dimension, n, names, counted="rows")


def distinct_products(spark: SparkSession, root: str, dimension: str = "total", filters: Filters | None = None) -> DataFrame:
    """flow, code and about how many distinct products the selected months have together (within some 2 %)."""
    rows = summary_rows(spark, root, filters or Filters(), None if dimension == "total" else dimension)
    return rows.groupBy("flow", "code").agg(F.hll_sketch_estimate(F.hll_union_agg("product_sketch")).alias("products"))
