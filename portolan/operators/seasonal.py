"""Short-horizon forecasts of monthly FOB per flow and HS section.

The rule is the seasonal naive forecast scaled by the year-on-year growth of
the last twelve months: a target month's forecast is the same month a year
earlier times (FOB of the last 12 months / FOB of the 12 months before). When
either window has no positive FOB, or the month a year earlier is missing, the
forecast is the mean of the last three months. The history is aggregated to
one row per series and month first, so every later step works on a table of
series x months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 3


def monthly_history(coded: DataFrame) -> DataFrame:
    """FOB per (flow, section, year, month) over valid months."""
    valid = coded.where(F.col("month").between(1, 12))
    return valid.groupBy("flow", "section_code", "year", "month").agg(F.sum("fob").alias("fob"))


def forecast(history: DataFrame, latest_period: Column, horizon: int = HORIZON) -> DataFrame:
    """``horizon`` months of forecasts after ``latest_period`` (YYYYMM)."""
    end = F.floor(latest_period / 100) * 12 + latest_period % 100 - 1
    t = F.col("year") * 12 + F.col("month") - 1
    h = history.withColumn("t", t).withColumn("end", end)

    def window_sum(lo: int, hi: int) -> Column:
        return F.sum(F.when((F.col("t") > F.col("end") - lo) & (F.col("t") <= F.col("end") - hi), F.col("fob")))

    def month_sum(back: int) -> Column:
        return F.sum(F.when(F.col("t") == F.col("end") - back, F.col("fob")))

    # Like for like: only months that both years have count towards the growth.
    pairs = F.filter(F.array(*[F.struct(month_sum(k).alias("now"), month_sum(k + 12).alias("before")) for k in range(12)]),
                     lambda m: m["now"].isNotNull() & m["before"].isNotNull())
    aggs = [pairs.alias("pairs"), window_sum(3, 0).alias("last3"), F.first("end").alias("end")]
    aggs += [F.sum(F.when(F.col("t") == F.col("end") + k - 12, F.col("fob"))).alias(f"lag_{k}")
             for k in range(1, horizon + 1)]
    per = h.groupBy("flow", "section_code").agg(*aggs)
    now = F.aggregate("pairs", F.lit(0.0), lambda total, m: total + m["now"])
    before = F.aggregate("pairs", F.lit(0.0), lambda total, m: total + m["before"])
    growth = F.when((now > 0) & (before > 0), now / before)
    rows = []
    for k in range(1, horizon + 1):
        target = F.col("end") + k
        seasonal = F.col(f"lag_{k}") * growth
        rows.append(F.struct(
            F.lit(k).alias("horizon"),
            (F.floor(target / 12)).cast("int").alias("year"),
            (target % 12 + 1).cast("int").alias("month"),
            F.coalesce(seasonal, F.coalesce(F.col("last3"), F.lit(0.0)) / 3).alias("fob_forecast"),
            F.when(seasonal.isNotNull(), "seasonal_growth").otherwise("recent_mean").alias("method")))
    return per.select("flow", "section_code", F.inline(F.array(*rows)))
