"""Column expressions for display labels and number formats.

All labels are native Spark expressions, so report jobs stay inside whole-stage
code generation and need no Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("Ene", "Feb", "Mar", "Abr", "May", "Jun",
                       "Jul", "Ago", "Sep", "Oct", "Nov", "Dic")

# Administrative prefixes dropped from border-post names, compared without case.
BORDER_PREFIXES = ("ALF - ", "IRF - ", "ALF/", "IRF/")

# Display names of the two flows.
FLOW_LABELS = {"exp": "Exportación", "imp": "Importación"}

EMPTY_MARK = "—"

_LEADING_CODE = r"^\s*[0-9]+\s*-\s*"
_PREFIX = "(?i)^(" + "|".join(re.escape(p) for p in BORDER_PREFIXES) + ")"
_EDGE_SPACE = r"^\s+|\s+$"


def clean_border_name(name: Column) -> Column:
    """Drop a leading ``digits -`` part, then at most one administrative
    prefix, then surrounding white space. NULL stays NULL; the rest of the text
    keeps its case and accents."""
    no_code = F.regexp_replace(name, _LEADING_CODE, "")
    no_prefix = F.regexp_replace(no_code, _PREFIX, "")
    return F.regexp_replace(no_prefix, _EDGE_SPACE, "")


def month_abbreviation(month: Column) -> Column:
    """Abbreviation of months 1-12, NULL otherwise."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.when(month.between(1, 12), F.element_at(names, month.cast("int")))


def flow_label(flow: Column) -> Column:
    return F.when(flow == "exp", F.lit(FLOW_LABELS["exp"])).when(flow == "imp", F.lit(FLOW_LABELS["imp"]))


def _local_number(value: Column, decimals: int) -> Column:
    """``value`` with ``decimals`` places, '.' grouping thousands and ','
    as decimal mark; rounding is to nearest, ties to even."""
    return F.translate(F.format_number(value, decimals), ",.", ".,")


def money_label(value: Column) -> Column:
    """Money scaled on its absolute value to B, M or k with one decimal."""
    a = F.abs(value)
    return (
        F.when(value.isNull(), F.lit(EMPTY_MARK))
        .when(a >= 1e9, F.concat(_local_number(value / 1e9, 1), F.lit(" B US$")))
        .when(a >= 1e6, F.concat(_local_number(value / 1e6, 1), F.lit(" M US$")))
        .when(a >= 1e3, F.concat(_local_number(value / 1e3, 1), F.lit(" k US$")))
        .otherwise(F.concat(_local_number(value, 0), F.lit(" US$")))
    )


def weight_label(kg: Column) -> Column:
    """Net weight in tonnes, scaled on the signed value to M t or k t."""
    t = kg / 1000.0
    return (
        F.when(kg.isNull(), F.lit(EMPTY_MARK))
        .when(t >= 1e6, F.concat(_local_number(t / 1e6, 1), F.lit(" M t")))
        .when(t >= 1e3, F.concat(_local_number(t / 1e3, 1), F.lit(" k t")))
        .otherwise(F.concat(_local_number(t, 0), F.lit(" t")))
    )


def price_label(price: Column) -> Column:
    """US$ per kg with two decimals; zero and NULL show the empty mark."""
    return (
        F.when(price.isNull() | (price == 0), F.lit(EMPTY_MARK))
        .otherwise(F.concat(_local_number(price, 2), F.lit(" US$/kg")))
    )


def count_label(value: Column) -> Column:
    """A count as a truncated integer with grouped thousands."""
    return F.when(value.isNull(), F.lit(EMPTY_MARK)).otherwise(
        _local_number(value.cast("long"), 0))
