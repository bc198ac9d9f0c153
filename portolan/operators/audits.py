"""Data-quality audits of landed releases and current records.

Content comparisons group by every value column. Repeated lines are the hot
groups here (a group of copies may hold a large share of a file), and each is
combined map-side before the shuffle, so its size never reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.operators.filters import period
from portolan.operators.releases import broadcast_within, compared_releases, latest_and_previous

# Columns that identify a line rather than carry its content.
LINE_IDENTITY = ("source_file", "release_at", "line_no")


def content_columns(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c not in LINE_IDENTITY]


def duplicate_line_audit(current: DataFrame) -> DataFrame:
    """Per file: records, distinct contents, repeats and the FOB of repeats."""
    content = content_columns(current)
    per_content = current.groupBy("source_file", *content).agg(F.count(F.lit(1)).alias("copies"))
    return per_content.groupBy("source_file").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum((F.col("copies") - 1) * F.col("fob")), F.lit(0.0)).alias("repeated_fob"),
    )


def release_revision_diff(lines: DataFrame) -> DataFrame:
    """Per revised file and month: records and FOB in the previous and the
    latest release."""
    both = latest_and_previous(lines)
    prev, curr = F.col("which") == "prev", F.col("which") == "curr"
    out = both.groupBy("source_file", "year", "month").agg(
        F.count_if(prev).cast("long").alias("rows_prev"),
        F.count_if(curr).cast("long").alias("rows_curr"),
        F.coalesce(F.sum(F.when(prev, F.col("fob"))), F.lit(0.0)).alias("fob_prev"),
        F.coalesce(F.sum(F.when(curr, F.col("fob"))), F.lit(0.0)).alias("fob_curr"),
    )
    return out.withColumn("fob_change", F.col("fob_curr") - F.col("fob_prev"))


def revision_impact(lines: DataFrame) -> DataFrame:
    """Per flow and month: how the latest release of the revised files
    changed records, FOB and kg against their previous release."""
    both = latest_and_previous(lines)
    prev, curr = F.col("which") == "prev", F.col("which") == "curr"

    def side(cond: Column, c: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0.0))

    out = both.groupBy("flow", "year", "month").agg(
        F.count_distinct("source_file").cast("long").alias("revised_files"),
        F.count_if(prev).cast("long").alias("rows_prev"),
        F.count_if(curr).cast("long").alias("rows_curr"),
        side(prev, "fob").alias("fob_prev"), side(curr, "fob").alias("fob_curr"),
        side(prev, "kg").alias("kg_prev"), side(curr, "kg").alias("kg_curr"),
    )
    fob_change = F.col("fob_curr") - F.col("fob_prev")
    return out.select(
        "flow", "year", "month", "revised_files", "rows_prev", "rows_curr",
        (F.col("rows_curr") - F.col("rows_prev")).alias("rows_change"),
        "fob_prev", "fob_curr", fob_change.alias("fob_change"),
        F.when(F.col("fob_prev") != 0, fob_change * 100.0 / F.col("fob_prev")).alias("fob_change_pct"),
        "kg_prev", "kg_curr", (F.col("kg_curr") - F.col("kg_prev")).alias("kg_change"),
    )


def late_row_audit(lines: DataFrame) -> DataFrame:
    """Records the latest release added or withdrew, as multisets of
    content, for months its previous release already covered."""
    both = latest_and_previous(lines)
    content = content_columns(lines)
    prev, curr = F.col("which") == "prev", F.col("which") == "curr"
    covered = (both.where(prev).groupBy("source_file")
               .agg(F.max(period(F.col("year"), F.col("month"))).alias("covered_to")))
    counts = both.groupBy("source_file", *content).agg(
        F.count_if(curr).alias("c"), F.count_if(prev).alias("p"))
    # One row per revised file: never more rows than the compared releases,
    # whose size was checked when they were joined to the records.
    counts = counts.join(broadcast_within(covered, compared_releases(lines)), "source_file") \
        .where(period(F.col("year"), F.col("month")) <= F.col("covered_to"))
    out = counts.groupBy("source_file", "year", "month").agg(
        F.sum(F.greatest(F.col("c") - F.col("p"), F.lit(0))).cast("long").alias("late_rows"),
        F.sum(F.greatest(F.col("p") - F.col("c"), F.lit(0))).cast("long").alias("withdrawn_rows"),
    )
    return out.where((F.col("late_rows") > 0) | (F.col("withdrawn_rows") > 0))


# Checked code columns and the table each must be found in.
ORPHAN_CHECKS = (
    ("product", "product_code"), ("country", "country_code"), ("state", "state_code"),
    ("mode", "mode_code"), ("unit", "unit_code"), ("border", "border_code"),
)


def known_codes(product_codes: DataFrame, country_codes: DataFrame, state_codes: DataFrame,
                code_lists: DataFrame, border_posts: DataFrame) -> DataFrame:
    """(dimension, code) of every code any row of its table holds."""
    parts = [
        product_codes.select(F.lit("product").alias("dimension"), F.col("product_code").alias("code")),
        country_codes.select(F.lit("country").alias("dimension"), F.col("country_code").alias("code")),
        state_codes.select(F.lit("state").alias("dimension"), F.col("state_code").alias("code")),
        code_lists.where(F.col("list_name").isin("mode", "unit"))
        .select(F.col("list_name").alias("dimension"), F.col("code")),
        border_posts.select(F.lit("border").alias("dimension"), F.col("border_code").alias("code")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def orphan_code_audit(current: DataFrame, known: DataFrame) -> DataFrame:
    """Codes of current records absent from their code table, with the
    records and FOB they carry. One scan yields every checked code."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("code"), F.col("fob").alias("fob"))
                      for d, c in ORPHAN_CHECKS])
    codes = current.select(F.inline(pairs)).where(F.col("code").isNotNull())
    per = codes.groupBy("dimension", "code").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum("fob").alias("fob"))
    return per.join(known, ["dimension", "code"], "left_anti")


# Validation rules in the order they are checked.
VALIDATION_RULES = ("flow_file", "year_file", "month_range", "product_code_format",
                    "country_code_format", "negative_measure")


def first_failed_rule(lines: DataFrame) -> Column:
    """The first rule a record breaks, or NULL. NULL values pass every rule
    but month_range and product_code_format."""
    sf = F.col("source_file")
    expected_flow = F.when(sf.startswith("EXP_"), "exp").when(sf.startswith("IMP_"), "imp")
    file_year = F.regexp_extract(sf, r"^(?:EXP|IMP)_([0-9]{4})", 1)
    measures = ["kg", "fob", "quantity", "freight", "insurance"]
    negative = F.lit(False)
    for m in measures:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    year_ok = F.col("year").isNull() | (F.col("year").cast("string") == file_year)
    flow_ok = F.col("flow").isNull() | F.coalesce(F.col("flow") == expected_flow, F.lit(False))
    return (
        F.when(~flow_ok, "flow_file")
        .when(~year_ok, "year_file")
        .when(~F.coalesce(F.col("month").between(1, 12), F.lit(False)), "month_range")
        .when(~F.coalesce(F.col("product_code").rlike(r"^[0-9]{8}$"), F.lit(False)), "product_code_format")
        .when(~F.coalesce(F.col("country_code").rlike(r"^[0-9]{3}$"), F.lit(True)), "country_code_format")
        .when(negative, "negative_measure")
    )


def grain_consistency(current_product: DataFrame, current_municipal: DataFrame) -> DataFrame:
    """Product-grain against municipality-grain FOB per flow, month and
    declared state. A union and one aggregate: no join."""
    keys = ["flow", "year", "month", "state_code"]
    p = current_product.select(*keys, F.col("fob").alias("fp"), F.lit(None).cast("double").alias("fm"))
    m = current_municipal.select(*keys, F.lit(None).cast("double").alias("fp"), F.col("fob").alias("fm"))
    out = p.unionByName(m).groupBy(*keys).agg(
        F.coalesce(F.sum("fp"), F.lit(0.0)).alias("fob_product"),
        F.coalesce(F.sum("fm"), F.lit(0.0)).alias("fob_municipal"))
    return out.select(*keys, "fob_product", "fob_municipal",
                      (F.col("fob_product") - F.col("fob_municipal")).alias("diff"),
                      F.try_divide(F.col("fob_municipal"), F.col("fob_product")).alias("ratio"))
