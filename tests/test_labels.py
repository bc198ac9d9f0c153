"""Display labels: border names, number formats and month names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan.functions import labels


BORDER_NAMES = {
    "1017503 - IRF - SÃO BORJA": "SÃO BORJA", "1017500 - ALF/SÃO BORJA": "SÃO BORJA", "ALF - IRF - Y": "IRF - Y",
    "0123552 - alf - SANU": "SANU", "IRF/DÍBALHARI CARARI": "DÍBALHARI CARARI", "  12 -  irf/  Ponta  ": "Ponta",
    "0418800 - MAXORA CARÉBA": "MAXORA CARÉBA", "": "", None: None, "ALF/": "", "99-x": "x",
}
MONEY = {3.4e9: "3,4 B US$", 2.1e6: "2,1 M US$", -1500.0: "-1,5 k US$", 999.0: "999 US$", None: "—", 0.0: "0 US$",
         1.25e6: "1,2 M US$", 999_999.0: "1.000,0 k US$", 1e12: "1.000,0 B US$"}
WEIGHT = {2.5e6: "2,5 k t", 2.5e9: "2,5 M t", 1234.0: "1 t", 0.0: "0 t", None: "—", -5e6: "-5.000 t", 1.5e12: "1.500,0 M t"}


@pytest.mark.parametrize("label, kind, expected", [
    (labels.clean_border_name, "string", BORDER_NAMES), (labels.money_label, "double", MONEY), (labels.weight_label, "double", WEIGHT)])
def test_labels(spark, label, kind, expected):
    rows = spark.createDataFrame([(v,) for v in expected], f"v {kind}").select("v", label(F.col("v")).alias("label")).collect()
    assert {r.v: r.label for r in rows} == expected


@pytest.mark.parametrize("price,expected", [(0.0, "—"), (None, "—"), (3.14159, "3,14 US$/kg"),
                                            (1234.5, "1.234,50 US$/kg")])
def test_price_labels(spark, price, expected):
    df = spark.createDataFrame([(price,)], "v double")
    assert df.select(labels.price_label(F.col("v"))).first()[0] == expected


def test_count_label_truncates(spark):
    df = spark.createDataFrame([(1234567.9,)], "v double")
    assert df.select(labels.count_label(F.col("v"))).first()[0] == "1.234.567"


def test_month_abbreviations(spark):
    df = spark.createDataFrame([(m,) for m in range(0, 14)], "m int")
    got = [r[0] for r in df.select(labels.month_abbreviation(F.col("m"))).collect()]
    assert got[0] is None and got[13] is None
    assert got[1:13] == list(labels.MONTH_ABBREVIATIONS)
