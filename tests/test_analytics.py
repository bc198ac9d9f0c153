"""Distributions and trade economics against straightforward restatements."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import trade_lines
from portolan.operators import  seasonal


def rca_input(spark):
    rows = []
    fob = {("S1", "H1"): 50, ("S1", "H2"): 10, ("S2", "H1"): 5, ("S2", "H2"): 40, ("S2", "H3"): 30,
           ("S3", "H3"): 20, ("S3", "H1"): 10, ("S4", "H2"): 15, ("S4", "H3"): 5, ("S4", "H4"): 25,
           ("S3", "H4"): 12}
    for (s, h), v in fob.items():
        rows.append(dict(state_code=s, fob=float(v), product_code=h))
    return trade_lines(spark, rows).withColumn("hs4_code", F.col("product_code")), fob


def test_forecast_is_exact_on_a_seasonal_series(spark):
    # Made-up series: every month grows 10% on the same month a year before.
    rows = []
    for year in (2024, 2025):
        for month in range(1, 13):
            rows.append(("exp", "I", year, month, 100.0 * month * (1.1 if year == 2025 else 1.0)))
    history = spark.createDataFrame(rows, "flow string, section_code string, year int, month int, fob double")
    out = seasonal.forecast(history, F.lit(202512), 3).orderBy("horizon").collect()
    assert [(r["year"], r["month"]) for r in out] == [(2026, 1), (2026, 2), (2026, 3)]
    for r in out:
        assert r["method"] == "seasonal_growth"
        assert r["fob_forecast"] == pytest.approx(100.0 * r["month"] * 1.1 * 1.1)


def test_forecast_growth_compares_the_same_months(spark):
    # Made-up series without its first January: equal months grow by half, whatever the missing month was.
    rows = [("exp", "I", year, month, 10.0 * month * (1.5 if year == 2025 else 1.0))
            for year in (2024, 2025) for month in range(1, 13) if (year, month) != (2024, 1)]
    history = spark.createDataFrame(rows, "flow string, section_code string, year int, month int, fob double")
    assert seasonal.forecast(history, F.lit(202512), 1).first()["fob_forecast"] == pytest.approx(15.0 * 1.5)


def test_forecast_keeps_a_null_section_as_its_own_series(spark):
    # Made-up series for records whose product has no HS section.
    rows = [("exp", sec, year, month, 10.0 * month * (2.0 if year == 2025 else 1.0))
            for sec in ("I", None) for year in (2024, 2025) for month in range(1, 13)]
    history = spark.createDataFrame(rows, "flow string, section_code string, year int, month int, fob double")
    out = seasonal.forecast(history, F.lit(202512), 1).collect()
    assert len(out) == 2
    for r in out:
        assert (r["year"], r["month"], r["method"]) == (2026, 1, "seasonal_growth")
        assert r["fob_forecast"] == pytest.approx(10.0 * 2.0 * 2.0)
