"""How trade relationships last and where their freight crosses the border."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.filters import period
from portolan.operators.metrics import month_index

RELATIONSHIP = ("flow", "product_code", "country_code")

#: Pairs of posts with less freight than this many kg are left out.
LEAST_KG = 0.001


def trade_spells(current: DataFrame) -> DataFrame:
    """Every unbroken run of months in which a product was traded with a partner.

    Months in a row keep the same distance to their rank, so that distance names
    the run. A relationship has at most one row per month when it is ranked.
    ``ongoing`` runs reach the latest month with such records of the flow."""
    records = current.where(F.col("month").between(1, 12) & F.col("product_code").isNotNull() & F.col("country_code").isNotNull())
    records = records.withColumn("at", month_index(F.col("year"), F.col("month")) - 1)
    latest = records.groupBy("flow").agg(F.max("at").alias("latest"))  # one row per flow
    active = records.groupBy(*RELATIONSHIP, "at").agg(F.sum("fob").alias("fob"))
    rank = F.row_number().over(Window.partitionBy(*RELATIONSHIP).orderBy("at"))
    spells = active.withColumn("run", F.col("at") - rank).groupBy(*RELATIONSHIP, "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("months"), F.sum("fob").alias("fob"))

    def as_period(at: str) -> Column:
        return period(F.floor(F.col(at) / 12), F.col(at) % 12 + 1).cast("int")

    return spells.join(latest, "flow").select(
        *RELATIONSHIP, as_period("first").alias("first_period"), as_period("last").alias("last_period"), "months",
        F.coalesce("fob", F.lit(0.0)).alias("fob"), (F.col("last") == F.col("latest")).alias("ongoing"))


def border_diversion(current: DataFrame, year_from: int, year_to: int) -> DataFrame:
    """Kilograms that moved from one border post to another between two years.

    For each product and partner, posts whose share of the freight fell lose the
    fall to those whose share rose, in proportion to the rises. Shares count the
    months that the flow has in both years. Growth at unchanged shares moves
    nothing. A relationship has no more posts than there are border posts."""
    records = current.where(F.col("year").isin(year_from, year_to) & (F.col("kg") > 0) & F.col("product_code").isNotNull()
                            & F.col("country_code").isNotNull() & F.col("border_code").isNotNull())
    shared = records.groupBy("flow", "month").agg(F.count_distinct("year").alias("years")).where("years = 2").drop("years")

    def kg_of(year: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col("kg"))), F.lit(0.0))

    per_post = records.join(shared, ["flow", "month"], "left_semi").groupBy(*RELATIONSHIP, "border_code").agg(
        kg_of(year_from).alias("before"), kg_of(year_to).alias("after"))
    related = per_post.groupBy(*RELATIONSHIP).agg(
        F.collect_list(F.struct("border_code", "before", "after")).alias("posts"),
        F.sum("before").alias("all_before"), F.sum("after").alias("all_after")).where("all_before > 0 and all_after > 0")
    rises = F.transform("posts", lambda post: F.struct(
        post["border_code"].alias("post"), (post["after"] / F.col("all_after") - post["before"] / F.col("all_before")).alias("rise")))
    moved = related.select("flow", "all_after", rises.alias("posts"))
    gains = F.filter("posts", lambda post: post["rise"] > 0)
    moved = moved.withColumns({"gains": gains, "gained": F.aggregate(gains, F.lit(0.0), lambda total, post: total + post["rise"])})
    losing = moved.select("flow", "all_after", "gains", "gained", F.inline("posts").alias("from_border", "fall")).where("fall < 0")
    pairs = losing.select("flow", "all_after", "gained", "from_border", "fall", F.inline("gains").alias("to_border", "rise"))
    kg = F.sum(-F.col("fall") * F.col("rise") / F.col("gained") * F.col("all_after"))
    return pairs.groupBy("flow", "from_border", "to_border").agg(kg.alias("kg")).where(F.col("kg") >= LEAST_KG)
