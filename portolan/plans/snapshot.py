"""Whole-dashboard jobs: every table of one filter at once, and the monthly
refresh that keeps the stores, dimensions and checks current."""

from __future__ import annotations

import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import metrics, rankings, reports
from portolan.operators.enrich import enrich_product, with_cif
from portolan.operators.filters import FLOWS, Filters, filter_municipal_grain, filter_product_grain
from portolan.plans import dimensions as dimension_jobs
from portolan.plans import quality, stores
from portolan.plans.context import TradeData
from portolan.session import local_session, work_folder
from portolan.sources.store import ReleaseStore
from portolan.sources import landing


def snapshot_tables(data: TradeData, filters: Filters) -> dict[str, DataFrame]:
    """Every dashboard table for ``filters``. The filtered records of both flows are
    checkpointed once to the shared checkpoint folder, so each table reads
    that small cut instead of re-running the scan and the release
    selection; a lost executor costs no recomputation of the lineage."""
    base = data.coded if filters.needs_lookup() else data.current
    columns = data.current.columns
    both = filter_product_grain(base, replace(filters, flows=FLOWS)).select(*columns).checkpoint(eager=True)
    selected = both.where(F.col("flow").isin(filters.flow_list))
    # Recent border figures follow every filter but the period.
    any_time = replace(filters, flows=FLOWS, years=(), months=(), ym_start=None, ym_end=None)
    recent = filter_product_grain(metrics.trailing_window(data.current, base, 12), any_time)
    municipal = filter_municipal_grain(data.current_municipal, filters)
    dims = data.dims
    municipalities = dims.municipality.select(F.col("municipality_code").alias("code"), F.col("municipality_name").alias("name"))
    kpi_input = with_cif(selected)
    return {
        "flow_kpis": metrics.flow_kpis(kpi_input, filters.flow_list),
        "balance_totals": metrics.balance_totals(selected, filters.flow_list),
        "kpi_report": reports.kpi_report(selected),
        "monthly_series": metrics.monthly_series(selected),
        "trade_balance": metrics.trade_balance(both),
        "top_countries": rankings.top_by_dimension(selected, "country", 15, dims.names("country")),
        "top_products": rankings.top_by_dimension(selected, "product", 10, dims.names("product")),
        "top_headings": rankings.top_by_dimension(selected, "hs4", 10, dims.names("hs4")),
        "top_sections": rankings.top_by_dimension(selected, "section", 10, dims.names("section")),
        "top_states": rankings.top_by_dimension(selected, "state", 10, dims.names("state")),
        "top_municipalities": rankings.top_municipalities(municipal, 15, municipalities, dims.names("state")),
        "border_period_summary": rankings.border_period_summary(
            rankings.border_top_products(recent, 10, dims.names("border"), dims.names("product"))),
        "factor_composition": rankings.factor_composition(
            rankings.top_by_dimension(selected, "factor", 10, dims.names("factor"))),
        "border_comparison": rankings.border_comparison(both, dims.border),
        "border_top_products": rankings.border_top_products(selected, 10, dims.names("border"),
                                                            dims.names("product")),
        "truckloads": rankings.truckloads(selected, 200, dims.names("product")),
        "top_operations": rankings.top_operations(selected, 500, lambda rows: enrich_product(rows, dims)),
    }


def dashboard_snapshot(spark: SparkSession, folder: str, filters: Filters | None = None,
                       out: str | None = None) -> DataFrame:
    """Write every dashboard table of one filter (default: both flows, all
    periods) under ``out`` and return one row per table: name, rows, path."""
    f = filters or Filters()
    target = out or work_folder(spark, "snapshot")
    index = []
    for name, table in snapshot_tables(TradeData(spark, folder), f).items():
        path = f"{target}/{name}"
        table.write.mode("errorifexists").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "table string, rows bigint, path string")


def monthly_refresh(spark: SparkSession, folder: str, out: str | None = None, force: bool = False) -> DataFrame:
    """The monthly run: class the expected files, refresh both release
    stores, rebuild the dimensions and the enriched store, reconcile with the
    control totals and end with a pass or fail row. One row per step."""
    root = out or work_folder(spark, "monthly")
    data = TradeData(spark, folder)
    steps = []
    changes = landing.source_changes(data.tables.file_heads(), force)
    tally = {r["status"]: r["n"] for r in changes.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    steps.append(("check_files", "ok", ", ".join(f"{k}={v}" for k, v in sorted(tally.items()))))
    for name, lines in (("trade_store", data.tables.trade_lines()),
                        ("municipal_store", data.tables.municipal_lines())):
        c = stores.refresh_release_store(lines, f"{root}/{name}")
        steps.append((name, "ok", f"version={c.version} files_changed={c.changed_files} "
                                  f"files_removed={c.removed_files} partitions={c.rewritten_partitions} "
                                  f"rows={c.rows_written}"))
    summary = dimension_jobs.build_dimensions(data, f"{root}/dimensions").collect()
    rejected = sum(r["keys_rejected"] for r in summary)
    steps.append(("dimensions", "ok", f"dimensions={len(summary)} keys_rejected={rejected}"))
    c = stores.refresh_enriched_store(data.tables, f"{root}/enriched")
    steps.append(("enriched_store", "ok", f"version={c.version} partitions={c.rewritten_partitions}"))
    product, municipal = (ReleaseStore(spark, f"{root}/{name}", stores.STORE_KEYS, lines.schema).read()
                          for name, lines in (("trade_store", data.tables.trade_lines()),
                                              ("municipal_store", data.tables.municipal_lines())))
    years = sorted({r["year"] for r in product.select("year").union(municipal.select("year")).distinct().collect()})
    checks = quality.reconcile_rows(data.tables.control_totals(), product, municipal, years)
    passed = quality.written_verdict(checks, f"{root}/reconciliation").first()["passed"]
    steps.append(("reconcile", "pass" if passed else "fail", f"report={root}/reconciliation"))
    steps.append(("verdict", "pass" if passed else "fail", ""))
    return spark.createDataFrame(steps, "step string, status string, detail string")


def main(argv: list[str] | None = None) -> int:
    """``python -m portolan.plans.snapshot FOLDER OUT``: run the monthly
    refresh; exit status 1 when the load fails reconciliation."""
    args = argv if argv is not None else sys.argv[1:]
    if len(args) != 2:
        print("usage: python -m portolan.plans.snapshot FOLDER OUT", file=sys.stderr)
        return 2
    spark = local_session()
    steps = monthly_refresh(spark, args[0], args[1]).collect()
    for s in steps:
        print(f"{s['step']:16s} {s['status']:5s} {s['detail']}")
    return 0 if steps[-1]["status"] == "pass" else 1


if __name__ == "__main__":
    raise SystemExit(main())
