"""Rankings, top-k lists and border-post views.

Every ranking aggregates on codes only (fixed-width hash aggregation, combined
map-side), keeps its winners, and decodes names afterwards with a join of the
few winning rows against a dimension. Top-n of codes keeps the n best totals
with ``orderBy().limit(n)`` (a take-ordered, not a full sort); the winners table
has at most n rows, so broadcasting it is bounded by the parameter. Top-n
within groups uses ``row_number`` over the aggregated rows, which Spark runs as
a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.labels import clean_border_name
from portolan.operators.filters import FLOWS

# Dimension -> code column on records (hs4, section and factor come through
# the product lookup).
RANKING_DIMENSIONS = {
    "country": "country_code", "state": "state_code", "hs4": "hs4_code",
    "section": "section_code", "mode": "mode_code", "factor": "factor_code",
    "product": "product_code", "border": "border_code",
}
LOOKUP_DIMENSIONS = ("hs4", "section", "factor")


def _sums(with_rows: bool = True) -> list[Column]:
    out = [F.sum("fob").alias("fob"), F.sum("kg").alias("kg")]
    if with_rows:
        out.append(F.count(F.lit(1)).alias("rows"))
    return out


def top_codes(per_code_flow: DataFrame, code: str, n: int) -> DataFrame:
    """The n codes with the largest FOB summed over flows, ties by smaller code."""
    totals = per_code_flow.groupBy(code).agg(F.sum("fob").alias("total_fob"))
    return totals.orderBy(F.col("total_fob").desc_nulls_last(), F.col(code).asc_nulls_last()).limit(n)


def _decode(df: DataFrame, code: str, names: DataFrame, name: str) -> DataFrame:
    return df.join(names.select(F.col("code").alias(code), F.col("name").alias(name)), code, "left")


def _per_heading(per_product: DataFrame, keys: Sequence[str], code: str, names: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Sums per product as sums per ``keys`` and ``code``, which comes through the product, with the last of the
    names that the products decode to."""
    lookup = names.select("product_code", F.col("code").alias(code), "name")
    return per_product.join(lookup, "product_code", "left").groupBy(*keys, code).agg(
        *[F.sum(c).alias(c) for c in sums], F.max("name").alias("name"))


def top_by_dimension(records: DataFrame, dimension: str, n: int, names: DataFrame,
                     flows: Sequence[str] = FLOWS, counted: str | None = None) -> DataFrame:
    """The n codes of ``dimension`` with most FOB over ``flows``, one row per
    (code, flow) with records, with name, FOB, kg, rows and the code's total.

    One aggregate carries the total and every flow's sums, so the records are
    scanned and shuffled once; the n winners are taken from it with a
    take-ordered and only then split back into one row per flow. ``names`` of a
    dimension that comes through the product have a row per product
    (product_code, code, name): the records are then added up per product
    first. ``counted`` names the column with the number of records that a row
    stands for, if not one."""
    if dimension not in RANKING_DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}")
    code = RANKING_DIMENSIONS[dimension]
    through_product = dimension in LOOKUP_DIMENSIONS and "product_code" in names.columns
    key = "product_code" if through_product else code

    sums = [F.sum(F.when(F.col("flow").isin(*flows), F.col("fob"))).alias("total_fob")]
    for flow in flows:
        def of_flow(value: Column) -> Column:
            return F.sum(F.when(F.col("flow") == flow, value))
        sums += [of_flow(F.col("fob")).alias(f"{flow}_fob"), of_flow(F.col("kg")).alias(f"{flow}_kg"),
                 F.coalesce(of_flow(F.col(counted) if counted else F.lit(1)), F.lit(0)).cast("long").alias(f"{flow}_rows")]
    per_code = records.where(F.col(key).isNotNull()).groupBy(key).agg(*sums)
    if through_product:
        per_code = _per_heading(per_code, [], code, names, [c for c in per_code.columns if c != key]).where(F.col(code).isNotNull())
    winners = per_code.orderBy(F.col("total_fob").desc_nulls_last(), F.col(code).asc_nulls_last()).limit(n)
    by_flow = F.array(*[F.struct(F.lit(f).alias("flow"), *[F.col(f"{f}_{c}").alias(c) for c in ("fob", "kg", "rows")]) for f in flows])
    if not through_product:
        winners = _decode(winners, code, names, "name")
    return winners.select(
        F.col(code).alias("code"), F.coalesce(F.col("name"), F.col(code)).alias("name"), F.inline(by_flow), "total_fob",
    ).where(F.col("rows") > 0).select("code", "name", "flow", "fob", "kg", "rows", "total_fob").orderBy(
        F.col("total_fob").desc_nulls_last(), F.col("code").asc_nulls_last(), "flow")


def top_municipalities(records: DataFrame, n: int, municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """The n municipalities with most FOB over the records, split by declared
    state and flow."""
    recs = records.where(F.col("municipality_code").isNotNull())
    per = recs.groupBy("municipality_code", "state_code", "flow").agg(*_sums(False))
    winners = top_codes(per, "municipality_code", n)
    out = per.join(F.broadcast(winners), "municipality_code")
    out = _decode(out, "municipality_code", municipalities, "municipality_name")
    out = _decode(out, "state_code", states, "state_name")
    return out.select(
        "municipality_code",
        F.coalesce(F.col("municipality_name"), F.col("municipality_code")).alias("municipality_name"),
        "state_code", "state_name", "flow", "fob", "kg", "total_fob",
    ).orderBy(F.col("total_fob").desc_nulls_last(), "municipality_code", "flow",
              F.col("state_code").asc_nulls_last())


TOP_OPERATION_COLUMNS = ("flow", "year", "month", "country_name", "state_name", "border_code",
                         "border_name", "product_code", "product_name", "hs4_name", "mode_name",
                         "kg", "fob")


def fob_threshold(records: DataFrame, limit: int) -> Column:
    """The ``limit``-th largest non-NULL FOB as a scalar, NULL when there are
    fewer such records. Every record of a top-``limit`` list by FOB has at
    least this FOB, so the list can be cut to these before decoding."""
    top = records.where(F.col("fob").isNotNull()).select("fob").orderBy(F.col("fob").desc()).limit(limit)
    return top.agg(F.when(F.count(F.lit(1)) >= limit, F.min("fob")).alias("t")).scalar()


def top_operations(records: DataFrame, limit: int, decode) -> DataFrame:
    """The ``limit`` largest records by FOB, ties broken by every other output
    column ascending with NULLs last. Only the candidates (FOB at or above
    the ``limit``-th largest) are decoded with ``decode``."""
    threshold = fob_threshold(records, limit)
    candidates = records.where(threshold.isNull() | (F.col("fob") >= threshold))
    order = [F.col("fob").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in TOP_OPERATION_COLUMNS if c != "fob"]
    return decode(candidates).select(*TOP_OPERATION_COLUMNS).orderBy(*order).limit(limit)


def truckloads(records: DataFrame, n: int, products: DataFrame) -> DataFrame:
    """Per flow and product: tonnes and 15-tonne truckloads (both rounded
    half away from zero from the kg sum), FOB and rows; the n groups with most
    trucks, then FOB."""
    per = records.groupBy("flow", "product_code").agg(*_sums())
    top = per.select(
        "flow", "product_code",
        F.round(F.col("kg") / 1000.0).alias("tonnes"),
        F.round(F.col("kg") / 15000.0).alias("trucks"),
        "fob", "rows",
    ).orderBy(F.col("trucks").desc_nulls_last(), F.col("fob").desc_nulls_last(),
              F.col("product_code").asc_nulls_last(), "flow").limit(n)
    out = _decode(top, "product_code", products, "product_name")
    return out.select("flow", "product_code", "product_name", "tonnes", "trucks", "fob", "rows").orderBy(
        F.col("trucks").desc_nulls_last(), F.col("fob").desc_nulls_last(),
        F.col("product_code").asc_nulls_last(), "flow")


def border_label(border_code: Column, border_name: Column) -> Column:
    """The display name of a post: its cleaned name, or its code."""
    return clean_border_name(F.coalesce(border_name, border_code))


def border_top_products(records: DataFrame, n: int, borders: DataFrame, products: DataFrame) -> DataFrame:
    """Per (border post, flow) the n products with the most unrounded kg."""
    per = records.groupBy("border_code", "flow", "product_code").agg(*_sums())
    w = Window.partitionBy("border_code", "flow").orderBy(
        F.col("kg").desc_nulls_last(), F.col("product_code").asc_nulls_last())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    ranked = _decode(ranked, "border_code", borders, "border_name")
    ranked = _decode(ranked, "product_code", products, "product_name")
    return ranked.select(
        "border_code", border_label(F.col("border_code"), F.col("border_name")).alias("border_label"),
        "flow", F.col("rank").cast("int"), "product_code", "product_name",
        F.round(F.col("kg") / 1000.0).alias("tonnes"), "fob", "rows",
    ).orderBy(F.col("border_code").asc_nulls_last(), "flow", "rank")


def border_leading_heading(records: DataFrame, headings: DataFrame) -> DataFrame:
    """Per (border post, flow) the HS4 heading with the most FOB. ``headings``
    has the heading and its name for each product; a NULL heading has no label."""
    per_product = records.groupBy("border_code", "flow", "product_code").agg(F.sum("fob").alias("fob"))
    per = _per_heading(per_product, ["border_code", "flow"], "hs4_code", headings, ["fob"])
    w = Window.partitionBy("border_code", "flow").orderBy(
        F.col("fob").desc_nulls_last(), F.col("hs4_code").asc_nulls_last())
    best = per.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    label = F.when(F.col("hs4_code").isNotNull(), F.coalesce("name", "hs4_code"))
    return best.select("border_code", "flow", "hs4_code", label.alias("hs4_label"), "fob")


def border_comparison(records: DataFrame, border_dim: DataFrame) -> DataFrame:
    """FOB, kg and rows per (border post, flow), named by the cleaned name."""
    per = records.groupBy("border_code", "flow").agg(*_sums())
    named = per.join(border_dim.select("border_code", "clean_name"), "border_code", "left")
    return named.select(
        "border_code", F.coalesce(F.col("clean_name"), F.col("border_code")).alias("name"),
        "flow", "fob", "kg", "rows",
    ).orderBy(F.col("border_code").asc_nulls_last(), "flow")


def factor_composition(top_factors: DataFrame) -> DataFrame:
    """The ranking of aggregate factors merged by name, with each name's share of their combined FOB."""
    by_name = top_factors.groupBy("name").agg(F.sum("fob").alias("fob"))
    # As many rows as the ranking at most: a window over all of them is a bounded single task.
    return by_name.withColumn("share", F.try_divide(F.col("fob"), F.sum("fob").over(Window.partitionBy())))


def border_period_summary(top_products: DataFrame) -> DataFrame:
    """Rolls per-post top products up by cleaned label and flow."""
    return top_products.groupBy("border_label", "flow").agg(
        F.sum("tonnes").alias("tonnes"), F.sum("fob").alias("fob"),
        F.count_distinct("product_code").alias("products"))


def border_options(current: DataFrame, border_dim: DataFrame) -> DataFrame:
    """Traded posts with a display label; names shared by several codes gain
    the code's last four characters."""
    codes = current.where(F.col("border_code").isNotNull()).select("border_code").distinct()
    named = codes.join(border_dim.select("border_code", "clean_name"), "border_code", "left")
    name = F.when(F.col("clean_name").isNull() | (F.col("clean_name") == ""), F.col("border_code")) \
        .otherwise(F.col("clean_name"))
    named = named.withColumn("name", name)
    # Posts are bounded by the border-post table plus unknown codes.
    shared = F.count(F.lit(1)).over(Window.partitionBy("name"))
    suffix = F.concat(F.col("name"), F.lit(" ("), F.right(F.col("border_code"), F.lit(4)), F.lit(")"))
    label = F.when(shared > 1, suffix).otherwise(F.col("name"))
    return named.select("border_code", label.alias("label")).orderBy("label", "border_code")
