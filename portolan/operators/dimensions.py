"""Dimensions conformed from the published code tables.

A code table may repeat a key. Identical repeats count once; a key published
with differing rows is ambiguous, so it is rejected and its codes decode as
unknown. Conforming by ``groupBy(key)`` also tells Catalyst that every
dimension is unique on its key, which lets it drop a lookup join whose columns a
query never uses. Code tables do not grow with the facts; their joins with
the facts are broadcast when their measured size is under Spark's
``autoBroadcastJoinThreshold`` and shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.labels import clean_border_name
from portolan.sources.tables import TradeTables


def conform(df: DataFrame, key: str) -> DataFrame:
    """One row per key whose published rows are all identical: a single
    aggregate keeps the smallest and largest row of each key, which agree
    exactly when every repeat is identical (NULLs compare equal)."""
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    row = F.struct(*others)
    grouped = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(key, *[F.col(f"_lo.{c}").alias(c) for c in others])


def rejected_rows(df: DataFrame, key: str) -> DataFrame:
    """The distinct published rows of every key that appears with differing
    rows, for a quarantine table."""
    d = df.distinct()
    bad = d.groupBy(key).agg(F.count(F.lit(1)).alias("_versions")).where("_versions > 1")
    return d.join(bad.select(key), key, "left_semi")


def conform_summary(name: str, df: DataFrame, key: str) -> DataFrame:
    """rows_in, rows_out and keys_rejected of conforming ``df`` by ``key``."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies"))
    return per_key.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_in"),
        F.count_if(F.col("versions") == 1).cast("long").alias("rows_out"),
        F.count_if(F.col("versions") > 1).cast("long").alias("keys_rejected"),
    ).select(F.lit(name).alias("dimension"), "rows_in", "rows_out", "keys_rejected")


def first_bloc(country_blocs: DataFrame) -> DataFrame:
    """The bloc on the lowest line of the bloc table for each country."""
    return country_blocs.groupBy("country_code").agg(
        F.min_by("bloc_name", "line_no").alias("bloc_name"))


def code_list(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Rows of one small code list, keyed by code."""
    return code_lists.where(F.col("list_name") == list_name).drop("list_name")


@dataclass(frozen=True)
class Dimensions:
    """Conformed dimensions of a data folder, each unique on its key."""

    tables: TradeTables

    @cached_property
    def product(self) -> DataFrame:
        return conform(self.tables.product_codes().select(
            "product_code", "product_name", "hs6_code", "factor_code", "unit_code"), "product_code")

    @cached_property
    def hs(self) -> DataFrame:
        return conform(self.tables.hs_codes(), "hs6_code")

    @cached_property
    def country(self) -> DataFrame:
        codes = conform(self.tables.country_codes().select(
            "country_code", "country_iso3", "country_name"), "country_code")
        return codes.join(first_bloc(self.tables.country_blocs()), "country_code", "left")

    @cached_property
    def state(self) -> DataFrame:
        return conform(self.tables.state_codes(), "state_code")

    @cached_property
    def municipality(self) -> DataFrame:
        return conform(self.tables.municipality_codes(), "municipality_code")

    @cached_property
    def border(self) -> DataFrame:
        posts = conform(self.tables.border_posts().select("border_code", "border_name"), "border_code")
        return posts.withColumn("clean_name", clean_border_name(F.col("border_name")))

    def _list(self, list_name: str, prefix: str) -> DataFrame:
        rows = conform(code_list(self.tables.code_lists(), list_name), "code")
        return rows.select(
            F.col("code").alias(f"{prefix}_code"),
            F.col("name").alias(f"{prefix}_name"),
            F.col("group_name").alias(f"{prefix}_group"),
        )

    @cached_property
    def mode(self) -> DataFrame:
        return self._list("mode", "mode")

    @cached_property
    def factor(self) -> DataFrame:
        return self._list("factor", "factor")

    @cached_property
    def unit(self) -> DataFrame:
        return self._list("unit", "unit")

    @cached_property
    def product_lookup(self) -> DataFrame:
        """Product with its HS hierarchy and aggregate factor, one row per
        product code. The hierarchy comes through the product's HS6 code,
        never from code prefixes."""
        p = self.product.select(
            "product_code", "product_name", "hs6_code", "factor_code",
            F.col("unit_code").alias("product_unit_code"))
        hs = self.hs.select("hs6_code", "hs4_code", "hs4_name", "hs2_code", "hs2_name",
                            "section_code", "section_name")
        f = self.factor.select("factor_code", "factor_name", "factor_group")
        return p.join(hs, "hs6_code", "left").join(f, "factor_code", "left")

    def names(self, dimension: str) -> DataFrame:
        """(code, name) of a ranking dimension, one row per code. Section,
        heading and factor come through the product: (product_code, code,
        name), one row per product, since a code may be named in several ways
        and only traded products count."""
        if dimension in ("hs4", "section", "hs2", "factor"):
            return self.product_lookup.select("product_code", F.col(f"{dimension}_code").alias("code"),
                                              F.col(f"{dimension}_name").alias("name"))
        attribute, code, name = {"country": ("country", "country_code", "country_name"),
                                 "state": ("state", "state_code", "state_name"),
                                 "mode": ("mode", "mode_code", "mode_name"),
                                 "product": ("product", "product_code", "product_name"),
                                 "border": ("border", "border_code", "border_name")}[dimension]
        return getattr(self, attribute).select(F.col(code).alias("code"), F.col(name).alias("name"))

    def all_names(self, dimensions: Iterable[str]) -> DataFrame:
        """(dimension, code, name) of dimensions whose code the records carry."""
        return reduce(DataFrame.unionByName, (self.names(d).select(F.lit(d).alias("dimension"), "code", "name") for d in dimensions))

    @cached_property
    def lookup_codes(self) -> DataFrame:
        """Codes reached through the product: HS levels and factor."""
        return self.product_lookup.select("product_code", "hs4_code", "hs2_code", "section_code", "factor_code")

    def sources(self) -> list[tuple[str, DataFrame, str]]:
        """(dimension, source rows, key) of every conformed dimension."""
        t = self.tables
        lists = t.code_lists()
        return [
            ("product", t.product_codes(), "product_code"),
            ("hs", t.hs_codes(), "hs6_code"),
            ("country", t.country_codes(), "country_code"),
            ("state", t.state_codes(), "state_code"),
            ("municipality", t.municipality_codes(), "municipality_code"),
            ("border_post", t.border_posts(), "border_code"),
            ("mode", code_list(lists, "mode"), "code"),
            ("factor", code_list(lists, "factor"), "code"),
            ("unit", code_list(lists, "unit"), "code"),
        ]

    def conformed(self, name: str) -> DataFrame:
        return getattr(self, "border" if name == "border_post" else name)
