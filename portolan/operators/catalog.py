"""Filter choices and product search over the traded codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions offered as filter choices whose code the records carry themselves.
OWN_OPTIONS = {"country": "country_code", "state": "state_code", "mode": "mode_code"}
# Those that come through the product.
PRODUCT_OPTIONS = ("section", "factor", "hs4")

SEARCH_LIMIT = 100
LABEL_NAME_CHARS = 60


def dimension_options(exports: DataFrame, products: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct years and distinct named codes per dimension.

    One scan yields a (dimension, code) pair per record for the year, the
    product and every code it carries; a map-side distinct collapses them before
    the shuffle. Sections, factors and headings are read off the few distinct
    products, with the last of their names. ``names`` (dimension, code, name)
    names the other codes; a year is named by itself."""
    pairs = {"year": F.col("year").cast("string"), "product": F.col("product_code")} | {d: F.col(c) for d, c in OWN_OPTIONS.items()}
    codes = exports.select(F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), c.alias("code")) for d, c in pairs.items()])))
    codes = codes.distinct().join(names, ["dimension", "code"], "left").join(
        products.withColumnRenamed("product_code", "code").withColumn("dimension", F.lit("product")), ["dimension", "code"], "left")

    def option(dimension: Column, code: Column, name: Column) -> Column:
        return F.struct(dimension.alias("dimension"), code.alias("code"), name.alias("name"))

    through = F.array(*[option(F.lit(d), F.col(f"{d}_code"), F.col(f"{d}_name")) for d in PRODUCT_OPTIONS])
    own = F.array(option(F.col("dimension"), F.col("code"), F.when(F.col("dimension") == "year", F.col("code")).otherwise(F.col("name"))))
    options = codes.select(F.inline(F.when(F.col("dimension") == "product", through).otherwise(own)))
    is_year = F.col("dimension") == "year"
    return options.where(is_year | (F.col("code").isNotNull() & F.col("name").isNotNull())).groupBy("dimension", "code").agg(
        F.max("name").alias("name")).orderBy("dimension", "name", F.col("code").asc_nulls_last())


def product_options(enriched: DataFrame) -> DataFrame:
    """Distinct (product_code, product_name) of traded products with a name."""
    return (enriched.where(F.col("product_name").isNotNull())
            .select("product_code", "product_name").distinct())


def product_search(options: DataFrame, q: str) -> DataFrame:
    """Options whose code or name contains ``q`` (trimmed, any case,
    literally), the first hundred by code, labelled ``code — name[:60]``."""
    text = (q or "").strip()
    if len(text) < 2:
        return options.limit(0).select("product_code", "product_name",
                                       F.lit(None).cast("string").alias("label"))
    needle = F.lit(text.lower())
    hit = F.contains(F.lower(F.col("product_code")), needle) | F.contains(F.lower(F.col("product_name")), needle)
    found = options.where(hit).orderBy("product_code").limit(SEARCH_LIMIT)
    label = F.concat(F.col("product_code"), F.lit(" — "), F.substring(F.col("product_name"), 1, LABEL_NAME_CHARS))
    return found.select("product_code", "product_name", label.alias("label")).orderBy("product_code")
