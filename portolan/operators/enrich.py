"""Decoding fact records with their dimensions.

Every lookup is a left join on the exact code, so records with unknown codes
survive with NULL names and no record is added, since each dimension is unique
on its key. The fact side is never shuffled: each dimension is a
size-checked broadcast (Spark's ``autoBroadcastJoinThreshold``), and a query
that uses no column of a dimension loses that join in optimisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.operators.dimensions import Dimensions

ENRICHED_PRODUCT_COLUMNS = (
    "source_file", "line_no", "flow", "year", "month", "product_code", "product_name",
    "hs4_code", "hs4_name", "section_code", "section_name", "factor_code", "factor_name",
    "country_code", "country_name", "state_code", "state_name", "mode_code", "mode_name",
    "border_code", "border_name", "quantity", "kg", "fob", "freight", "insurance", "cif",
)

ENRICHED_MUNICIPAL_COLUMNS = (
    "source_file", "line_no", "flow", "year", "month", "hs4_code", "country_code",
    "country_name", "state_code", "state_name", "municipality_code", "municipality_name",
    "kg", "fob",
)


def cif(flow: Column, fob: Column, freight: Column, insurance: Column) -> Column:
    """Row-level CIF: FOB + freight + insurance for imports (NULL when any
    part is NULL), NULL for exports."""
    return F.when(flow == "imp", fob + freight + insurance)


def with_cif(lines: DataFrame) -> DataFrame:
    return lines.withColumn("cif", cif(F.col("flow"), F.col("fob"), F.col("freight"), F.col("insurance")))


def enrich_product(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Product-grain records with product, HS hierarchy, factor, country,
    state, mode and border-post names. All record columns are kept."""
    country = dims.country.select("country_code", "country_name", "country_iso3",
                                  F.col("bloc_name").alias("country_bloc"))
    state = dims.state.select("state_code", "state_name", "region_name")
    mode = dims.mode.select("mode_code", "mode_name")
    border = dims.border.select("border_code", "border_name", F.col("clean_name").alias("border_clean_name"))
    out = (
        lines.join(dims.product_lookup, "product_code", "left")
        .join(country, "country_code", "left")
        .join(state, "state_code", "left")
        .join(mode, "mode_code", "left")
        .join(border, "border_code", "left")
    )
    return with_cif(out)


def enrich_municipal(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Municipality-grain records with municipality, country and state
    names. The state is the record's declared one, not the municipality's."""
    mun = dims.municipality.select("municipality_code", "municipality_name",
                                   F.col("state_code").alias("municipality_state_code"))
    country = dims.country.select("country_code", "country_name")
    state = dims.state.select("state_code", "state_name")
    return (
        lines.join(mun, "municipality_code", "left")
        .join(country, "country_code", "left")
        .join(state, "state_code", "left")
    )
