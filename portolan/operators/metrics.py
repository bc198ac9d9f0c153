"""Headline figures, monthly series, balances and period comparisons.

Each function takes records (current rows, already filtered and, where a
lookup column is needed, enriched) and returns a small aggregate. Every
aggregate is hash-partial on the map side, so only one row per group and task
crosses the shuffle whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.filters import period


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def flow_kpis(records: DataFrame, flows: list[str], counted: str | None = None) -> DataFrame:
    """One row per requested flow, zeros when it has no rows. Import CIF sums
    the row-level CIF, so rows with a NULL part are skipped. One global
    aggregate of per-flow sums, turned into one row per flow. ``counted`` names
    the column with the number of records that a row stands for, if not one."""
    def s(flow: str, c: str) -> Column:
        return _zero_if_null(F.sum(F.when(F.col("flow") == flow, F.col(c))))
    aggs = []
    for f in flows:
        aggs += [s(f, "fob").alias(f"{f}_fob"), s(f, "kg").alias(f"{f}_kg"),
                 F.coalesce(F.sum(F.when(F.col("flow") == f, F.col(counted) if counted else F.lit(1))), F.lit(0)).cast("long").alias(f"{f}_rows"),
                 s(f, "quantity").alias(f"{f}_quantity"), s(f, "cif").alias(f"{f}_cif")]
    totals = records.where(F.col("flow").isin(flows)).agg(*aggs)
    rows = []
    for f in flows:
        fob, kg = F.col(f"{f}_fob"), F.col(f"{f}_kg")
        cif = F.col(f"{f}_cif") if f == "imp" else F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(f).alias("flow"), fob.alias("fob"), kg.alias("kg"), F.col(f"{f}_rows").alias("rows"),
            F.col(f"{f}_quantity").alias("quantity"),
            F.when(kg == 0, F.lit(0.0)).otherwise(F.try_divide(fob, kg)).alias("avg_price"),
            cif.alias("cif"), (cif - fob).alias("cif_minus_fob")))
    return totals.select(F.inline(F.array(*rows)))


def balance_totals(records: DataFrame, flows: list[str]) -> DataFrame:
    """Exactly one row: FOB of each flow (0 when unselected or empty),
    balance, turnover and the surplus/deficit position."""
    sel = records.where(F.col("flow").isin(flows))
    exp_fob = _zero_if_null(F.sum(F.when(F.col("flow") == "exp", F.col("fob"))))
    imp_fob = _zero_if_null(F.sum(F.when(F.col("flow") == "imp", F.col("fob"))))
    out = sel.agg(exp_fob.alias("exp_fob"), imp_fob.alias("imp_fob"))
    bal = F.col("exp_fob") - F.col("imp_fob")
    return out.select(
        "exp_fob", "imp_fob", bal.alias("balance"),
        (F.col("exp_fob") + F.col("imp_fob")).alias("turnover"),
        F.when(bal >= 0, "surplus").otherwise("deficit").alias("position"))


def monthly_series(records: DataFrame) -> DataFrame:
    """FOB and kg per (flow, year, month) with records; gaps stay gaps."""
    return (records.groupBy("flow", "year", "month")
            .agg(_zero_if_null(F.sum("fob")).alias("fob"), _zero_if_null(F.sum("kg")).alias("kg"))
            .orderBy("flow", "year", "month"))


def trade_balance(records: DataFrame) -> DataFrame:
    """Monthly exports, imports and balance over both flows. A flow absent
    from the whole result is 0; absent from only some months it is NULL
    there, and so is the balance."""
    m = records.groupBy("year", "month").agg(
        F.count_if(F.col("flow") == "exp").alias("n_exp"),
        F.count_if(F.col("flow") == "imp").alias("n_imp"),
        _zero_if_null(F.sum(F.when(F.col("flow") == "exp", F.col("fob")))).alias("s_exp"),
        _zero_if_null(F.sum(F.when(F.col("flow") == "imp", F.col("fob")))).alias("s_imp"),
    )
    # The months of the result are few; one window over them finds whether
    # each flow appears at all.
    everywhere = Window.partitionBy()
    def flow_value(n: str, s: str) -> Column:
        return F.when(F.col(n) > 0, F.col(s)).when(F.sum(n).over(everywhere) == 0, F.lit(0.0))
    out = m.select("year", "month", flow_value("n_exp", "s_exp").alias("exp"),
                   flow_value("n_imp", "s_imp").alias("imp"))
    return out.withColumn("balance", F.col("exp") - F.col("imp")).orderBy("year", "month")


def yoy_like_for_like(records: DataFrame) -> DataFrame:
    """Per flow covering exactly two years: the FOB change between them over
    the months both years have."""
    ym = records.groupBy("flow", "year", "month").agg(_zero_if_null(F.sum("fob")).alias("fob"))
    span = ym.groupBy("flow").agg(
        F.min("year").alias("year_from"), F.max("year").alias("year_to"),
        F.count_distinct("year").alias("n_years")).where("n_years = 2").drop("n_years")
    per_month = ym.join(F.broadcast(span), "flow").groupBy("flow", "year_from", "year_to", "month").agg(
        F.count_distinct("year").alias("n_years"),
        F.sum(F.when(F.col("year") == F.col("year_from"), F.col("fob"))).alias("f0"),
        F.sum(F.when(F.col("year") == F.col("year_to"), F.col("fob"))).alias("f1"),
    ).where("n_years = 2")
    out = per_month.groupBy("flow", "year_from", "year_to").agg(
        F.sort_array(F.collect_list(F.col("month").cast("int"))).alias("months"),
        F.sum("f0").alias("fob_from"), F.sum("f1").alias("fob_to"),
    ).where(F.col("fob_from") != 0)
    return out.select(
        "flow", F.col("year_from").cast("int"), F.col("year_to").cast("int"), "months",
        "fob_from", "fob_to",
        ((F.col("fob_to") - F.col("fob_from")) / F.col("fob_from") * 100).alias("change_pct"))


def latest_period(current: DataFrame) -> DataFrame:
    """One row: the greatest YYYYMM among export records, NULL without any."""
    exp = current.where(F.col("flow") == "exp")
    return exp.agg(F.max(period(F.col("year"), F.col("month"))).cast("int").alias("latest_period"))


def month_index(year: Column, month: Column) -> Column:
    return year * 12 + month


def trailing_window(current: DataFrame, records: DataFrame, months_back: int) -> DataFrame:
    """``records`` within the ``months_back`` calendar months ending at the
    latest export period of ``current``, inclusive. Both ends are compared
    as YYYYMM, so month 0 lies before a year's January."""
    if months_back not in (1, 3, 6, 12):
        raise ValueError("months_back must be 1, 3, 6 or 12")
    last = latest_period(current).scalar()
    before = month_index(F.floor(last / 100), last % 100) - months_back
    first = period(F.floor(before / 12), before % 12 + 1)
    # The plain year bound lets a scan skip files and partitions of other years.
    return records.where(F.col("year").between(F.floor(first / 100), F.floor(last / 100))
                         & period(F.col("year"), F.col("month")).between(first, last))


def trailing_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("flow", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("fob").alias("fob"))


def year_to_date(current: DataFrame) -> DataFrame:
    """Per flow, FOB of January to the latest export month this year against
    the same months last year."""
    latest = latest_period(current).scalar()
    y, m = F.floor(latest / 100).cast("int"), (latest % 100).cast("int")
    in_months = F.col("month").between(1, 12) & (F.col("month") <= m)
    this = F.sum(F.when((F.col("year") == y) & in_months, F.col("fob")))
    last = F.sum(F.when((F.col("year") == y - 1) & in_months, F.col("fob")))
    out = current.groupBy("flow").agg(
        _zero_if_null(this).alias("fob_this"), _zero_if_null(last).alias("fob_last"))
    return out.select(
        "flow", m.alias("through_month"), "fob_this", "fob_last",
        F.when(F.col("fob_last") != 0,
               (F.col("fob_this") - F.col("fob_last")) / F.col("fob_last") * 100).alias("change_pct"))


def country_trade_balance(current: DataFrame) -> DataFrame:
    exp = _zero_if_null(F.sum(F.when(F.col("flow") == "exp", F.col("fob"))))
    imp = _zero_if_null(F.sum(F.when(F.col("flow") == "imp", F.col("fob"))))
    out = current.groupBy("country_code", "year", "month").agg(exp.alias("exp"), imp.alias("imp"))
    return out.withColumns({"balance": F.col("exp") - F.col("imp"),
                            "turnover": F.col("exp") + F.col("imp")})


def mode_share_monthly(current: DataFrame, modes: DataFrame) -> DataFrame:
    """Each transport mode's share of its month's FOB per flow."""
    agg = current.groupBy("flow", "year", "month", "mode_code").agg(F.sum("fob").alias("fob"))
    month_total = F.sum("fob").over(Window.partitionBy("flow", "year", "month"))
    out = agg.join(modes.select("mode_code", "mode_name"), "mode_code", "left")
    return out.select("flow", "year", "month", "mode_code", "mode_name", "fob",
                      F.try_divide(F.col("fob"), month_total).alias("share"))
