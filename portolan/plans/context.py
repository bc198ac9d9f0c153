"""Shared inputs of the end-to-end jobs: the folder's tables, its conformed
dimensions and the current rows of each fact table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from portolan.operators.dimensions import Dimensions
from portolan.operators.enrich import enrich_municipal, enrich_product
from portolan.operators.releases import current_rows
from portolan.sources.store import ReleaseStore
from portolan.sources.tables import TradeTables

#: What the release stores of both grains are partitioned by.
STORE_KEYS = ("flow", "year")


@dataclass
class TradeData:
    """One data folder, read lazily. Current product-grain rows come from the
    release store at ``store`` if there is one, else from all releases."""

    spark: SparkSession
    folder: str
    store: str | None = None

    @cached_property
    def tables(self) -> TradeTables:
        return TradeTables(self.spark, self.folder)

    @cached_property
    def dims(self) -> Dimensions:
        return Dimensions(self.tables)

    @cached_property
    def current(self) -> DataFrame:
        """Current product-grain rows (each file's latest release)."""
        lines = self.tables.trade_lines()
        if self.store:
            return ReleaseStore(self.spark, self.store, STORE_KEYS, lines.schema).read()
        return current_rows(lines)

    @cached_property
    def current_municipal(self) -> DataFrame:
        return current_rows(self.tables.municipal_lines())

    @cached_property
    def coded(self) -> DataFrame:
        """Current product-grain rows with the codes reached through the
        product (HS4, HS2, section, factor); no names."""
        return self.current.join(self.dims.lookup_codes, "product_code", "left")

    @cached_property
    def enriched(self) -> DataFrame:
        """Current product-grain rows decoded with every dimension. Joins whose
        columns a job does not use are removed by the optimizer."""
        return enrich_product(self.current, self.dims)

    @cached_property
    def enriched_municipal(self) -> DataFrame:
        return enrich_municipal(self.current_municipal, self.dims)
