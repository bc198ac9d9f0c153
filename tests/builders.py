"""Small hand-built tables in the stored layouts, for edge-case tests."""

from __future__ import annotations

import datetime as dt

from portolan.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 9, 17, 0)
T1 = dt.datetime(2026, 12, 4, 17, 0)

TRADE_DEFAULTS = dict(
    source_file="EXP_2025_000.csv", release_at=T0, line_no=2, flow="exp", year=2025, month=1,
    product_code="01010101", unit_code="10", country_code="001", state_code="AA", mode_code="01",
    border_code="0100001", quantity=1.0, kg=1.0, fob=1.0, freight=None, insurance=None,
)


def _columns(table: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in SCHEMAS[table].split(",")]


def trade_lines(spark, rows: list[dict]):
    """trade_lines rows; each dict overrides the defaults. Line numbers
    count up unless given."""
    cols = _columns("trade_lines")
    out = []
    for i, r in enumerate(rows):
        full = {**TRADE_DEFAULTS, "line_no": i + 2, **r}
        if full["flow"] == "imp" and "source_file" not in r:
            full["source_file"] = f"IMP_{full['year']}_000.csv"
        out.append(tuple(full[c] for c in cols))
    return spark.createDataFrame(out, SCHEMAS["trade_lines"])


MUNICIPAL_DEFAULTS = dict(
    source_file="EXP_2025_MUN_000.csv", release_at=T0, line_no=2, flow="exp", year=2025, month=1,
    hs4_code="0101", country_code="001", state_code="AA", municipality_code="0000001", kg=1.0, fob=1.0,
)


def municipal_lines(spark, rows: list[dict]):
    cols = _columns("municipal_lines")
    out = [tuple({**MUNICIPAL_DEFAULTS, "line_no": i + 2, **r}[c] for c in cols) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, SCHEMAS["municipal_lines"])


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[name])
