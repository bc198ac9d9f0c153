"""Figures of the same records in several dimensions at once.

Records are read and shuffled once: each gives one row per dimension that it
carries itself, which the scan's partial aggregate collapses at once. Section,
heading and factor come through the product, so they are added up from the
products' rows, of which there are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OWN_DIMENSIONS = {"country": "country_code", "state": "state_code", "mode": "mode_code", "border": "border_code"}
PRODUCT_DIMENSIONS = ("section", "hs4", "factor")


def by_dimension(records: DataFrame, keys: Sequence[str], measures: dict[str, Column], products: DataFrame,
                 dimensions: Sequence[str], per_product: bool = False) -> DataFrame:
    """The sums of ``measures`` per ``keys``, dimension and code, with the code's ``name`` where it comes through the product.

    ``products`` is the product lookup. Besides the dimensions of the rankings
    there is ``total``, which has no code. NULL codes form a group. Of several
    names the last in code-point order counts. ``per_product`` keeps one row for
    each product too, in ``product``.
    """
    product = F.col("product_code")
    own = [F.struct(F.lit(d).alias("dimension"), F.col(OWN_DIMENSIONS[d]).alias("code"),
                    (product if per_product else F.lit(None).cast("string")).alias("product")) for d in dimensions if d in OWN_DIMENSIONS]
    through = [d for d in dimensions if d not in OWN_DIMENSIONS]
    if through:
        own.append(F.struct(F.lit("product").alias("dimension"), product.alias("code"), product.alias("product")))
    spread = records.select(*keys, *[m.alias(name) for name, m in measures.items()], F.inline(F.array(*own)))
    sums = [F.sum(name).alias(name) for name in measures]
    summed = spread.groupBy(*keys, "dimension", "code", "product").agg(*sums)

    lookup = products.select(F.col("product_code").alias("product"), *[c for d in PRODUCT_DIMENSIONS for c in (f"{d}_code", f"{d}_name")])
    nothing = F.lit(None).cast("string")

    def place(dimension: str, code: Column, name: Column = nothing) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), code.alias("code"), name.alias("name"))

    places = {"product": place("product", F.col("code")), "total": place("total", nothing)}
    places |= {d: place(d, F.col(f"{d}_code"), F.col(f"{d}_name")) for d in PRODUCT_DIMENSIONS}
    itself = F.array(F.struct("dimension", "code", nothing.alias("name")))
    at = F.when(F.col("dimension") == "product", F.array(*[places[d] for d in through])).otherwise(itself) if through else itself
    spread = summed.join(lookup, "product", "left").select(*keys, "product", *measures, F.explode(at).alias("at"))
    kept = ["product"] if per_product else []
    return spread.groupBy(*keys, F.col("at.dimension").alias("dimension"), F.col("at.code").alias("code"), *kept).agg(
        F.max("at.name").alias("name"), *sums)


def selection_profile(selected: DataFrame, products: DataFrame, names: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """FOB, kg, records and share of every code of every dimension, per flow of the selected records.

    ``names`` (dimension, code, name) names the codes that records carry
    themselves. A code without a name shows itself; records with a NULL code
    count in the flow's total only."""
    parts = by_dimension(selected, ["flow"], {"fob": F.col("fob"), "kg": F.col("kg"), "rows": F.lit(1)}, products, dimensions)
    # One row per flow; every record counts once in each dimension.
    totals = parts.where(F.col("dimension") == dimensions[0]).groupBy("flow").agg(F.sum("fob").alias("flow_fob"))
    shown = parts.where(F.col("code").isNotNull()).join(totals, "flow").join(
        names.withColumnRenamed("name", "own_name"), ["dimension", "code"], "left")
    # The name is that of the whole selection; here a code's rows are one per flow.
    through = parts.groupBy("dimension", "code").agg(F.max("name").alias("through_name"))
    shown = shown.join(through, ["dimension", "code"])
    return shown.select(
        "dimension", "code", F.coalesce("own_name", "through_name", "code").alias("name"), "flow",
        F.coalesce("fob", F.lit(0.0)).alias("fob"), F.coalesce("kg", F.lit(0.0)).alias("kg"), F.col("rows").cast("long"),
        F.when(F.col("flow_fob") != 0, F.coalesce("fob", F.lit(0.0)) / F.col("flow_fob")).alias("share"))


CONTRIBUTING = ("country", "state", "section", "hs4", "border")


def growth_contributions(current: DataFrame, products: DataFrame, year_from: int, year_to: int) -> DataFrame:
    """Percentage points that every code adds to its flow's change of FOB between two years, over the months both have.

    Within a flow and dimension they add up to the like-for-like change. A flow
    without shared months or without FOB in the first year has no rows."""
    records = current.where(F.col("year").isin(year_from, year_to))
    parts = by_dimension(records, ["flow", "year", "month"], {"fob": F.col("fob")}, products, CONTRIBUTING).checkpoint()
    per_month = parts.where(F.col("dimension") == CONTRIBUTING[0]).groupBy("flow", "month").agg(
        F.count_distinct("year").alias("years"), F.sum(F.when(F.col("year") == year_from, F.col("fob"))).alias("fob"))
    shared = per_month.where("years = 2").select("flow", "month", "fob")
    base = shared.groupBy("flow").agg(F.sum("fob").alias("base")).where("base != 0")

    def fob_of(year: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col("fob"))), F.lit(0.0))

    sums = parts.join(shared.drop("fob"), ["flow", "month"], "left_semi").groupBy("flow", "dimension", "code").agg(
        fob_of(year_from).alias("fob_from"), fob_of(year_to).alias("fob_to"))
    return sums.join(base, "flow").select("flow", "dimension", "code", "fob_from", "fob_to",
                                          ((F.col("fob_to") - F.col("fob_from")) / F.col("base") * 100).alias("contribution"))
