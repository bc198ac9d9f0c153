"""The dashboard's filter state as Spark predicates.

An empty list is no filter. An empty flow selection means exports, and a flow
listed twice counts once. A year-month range applies only when both bounds are
set, and then replaces the year and month lists; it also adds a plain year
bound so that a store partitioned by year is pruned.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

FLOWS = ("exp", "imp")

# Filters that exist at product grain, with the column each applies to.
PRODUCT_GRAIN_COLUMNS = {
    "years": "year", "months": "month", "country_codes": "country_code",
    "state_codes": "state_code", "section_codes": "section_code", "hs4_codes": "hs4_code",
    "mode_codes": "mode_code", "factor_codes": "factor_code", "border_codes": "border_code",
    "product_codes": "product_code",
}

# The only filters the municipality grain honours besides flows and period.
MUNICIPAL_GRAIN_COLUMNS = {
    "years": "year", "months": "month", "country_codes": "country_code",
    "state_codes": "state_code",
}

# Filters that need the product lookup (section, HS4 and factor come through it).
LOOKUP_FILTERS = ("section_codes", "hs4_codes", "factor_codes")


def selected_flows(flows) -> list[str]:
    """Distinct requested flows in a stable order; empty means exports."""
    chosen = [f for f in FLOWS if flows and f in set(flows)]
    unknown = set(flows or ()) - set(FLOWS)
    if unknown:
        raise ValueError(f"unknown flows: {sorted(unknown)}")
    return chosen or ["exp"]


def period(year: Column, month: Column) -> Column:
    """The YYYYMM integer of a year and month."""
    return year * 100 + month


@dataclass(frozen=True)
class Filters:
    """Filter state: flow selection, value lists and an optional year-month
    range (YYYYMM, both bounds inclusive)."""

    flows: tuple[str, ...] = FLOWS
    years: tuple[int, ...] = ()
    months: tuple[int, ...] = ()
    ym_start: int | None = None
    ym_end: int | None = None
    country_codes: tuple[str, ...] = ()
    state_codes: tuple[str, ...] = ()
    section_codes: tuple[str, ...] = ()
    hs4_codes: tuple[str, ...] = ()
    mode_codes: tuple[str, ...] = ()
    factor_codes: tuple[str, ...] = ()
    border_codes: tuple[str, ...] = ()
    product_codes: tuple[str, ...] = field(default=())

    @property
    def flow_list(self) -> list[str]:
        return selected_flows(self.flows)

    @property
    def has_range(self) -> bool:
        return self.ym_start is not None and self.ym_end is not None

    def needs_lookup(self) -> bool:
        return any(getattr(self, name) for name in LOOKUP_FILTERS)

    def period_condition(self) -> Column | None:
        if not self.has_range:
            return None
        lo, hi = int(self.ym_start), int(self.ym_end)
        return (F.col("year").between(lo // 100, hi // 100)
                & period(F.col("year"), F.col("month")).between(lo, hi))

    def condition(self, columns: dict[str, str] = PRODUCT_GRAIN_COLUMNS,
                  with_flows: bool = True) -> Column:
        """AND of every non-empty filter that exists at the given grain."""
        parts: list[Column] = []
        if with_flows:
            parts.append(F.col("flow").isin(self.flow_list))
        ranged = self.period_condition()
        if ranged is not None:
            parts.append(ranged)
        for name, column in columns.items():
            if ranged is not None and name in ("years", "months"):
                continue
            values = getattr(self, name)
            if values:
                parts.append(F.col(column).isin(list(values)))
        out = F.lit(True)
        for p in parts:
            out = out & p
        return out

    def ignored_at_municipal_grain(self) -> list[str]:
        """Non-empty filters that the municipality grain cannot honour."""
        return [f.name for f in fields(self)
                if f.name not in MUNICIPAL_GRAIN_COLUMNS
                and f.name not in ("flows", "ym_start", "ym_end")
                and getattr(self, f.name)]


def filter_product_grain(records: DataFrame, filters: Filters, with_flows: bool = True) -> DataFrame:
    """Product-grain records kept by ``filters``. Section, HS4 and factor
    lists need the columns of the product lookup on ``records``."""
    return records.where(filters.condition(PRODUCT_GRAIN_COLUMNS, with_flows))


def filter_municipal_grain(records: DataFrame, filters: Filters) -> DataFrame:
    """Municipality-grain records kept by the flow, period, country and state
    filters. Every other non-empty filter is ignored with one warning each."""
    for name in filters.ignored_at_municipal_grain():
        log.warning("filter %s does not apply at municipality grain and is ignored", name)
    return records.where(filters.condition(MUNICIPAL_GRAIN_COLUMNS))
