"""The whole-dashboard snapshot and the monthly refresh run end to end."""

from __future__ import annotations

import pytest

from portolan.operators.filters import Filters
from portolan.plans import dimensions, snapshot
from portolan.plans.context import TradeData


def test_snapshot_writes_every_table(spark, sf0001, tmp_path):
    index = {r["table"]: r for r in snapshot.dashboard_snapshot(spark, sf0001, Filters(years=(2025,)),
                                                                str(tmp_path / "snap")).collect()}
    assert {"flow_kpis", "trade_balance", "top_countries", "top_operations", "truckloads", "top_sections", "top_states",
            "top_municipalities", "border_period_summary"} <= set(index)
    assert index["flow_kpis"]["rows"] == 2
    assert spark.read.parquet(index["top_countries"]["path"]).count() == index["top_countries"]["rows"]


def test_monthly_refresh_ends_with_a_verdict(spark, sf0001, tmp_path):
    steps = snapshot.monthly_refresh(spark, sf0001, str(tmp_path / "run")).collect()
    names = [s["step"] for s in steps]
    assert names == ["check_files", "trade_store", "municipal_store", "dimensions", "enriched_store",
                     "reconcile", "verdict"]
    # Some published totals disagree with these records.
    assert (steps[-2]["status"], steps[-1]["status"]) == ("fail", "fail")
    rerun = snapshot.monthly_refresh(spark, sf0001, str(tmp_path / "run")).collect()
    assert "files_changed=0" in rerun[1]["detail"]


def test_stopped_dimension_run_leaves_the_last_finished_one(spark, sf0001, tmp_path, monkeypatch):
    out = str(tmp_path / "dimensions")
    assert dimensions.current_dimensions(spark, out) is None
    summary = {r["dimension"]: r for r in dimensions.build_dimensions(TradeData(spark, sf0001), out).collect()}
    first = dimensions.current_dimensions(spark, out)
    for name, row in summary.items():
        assert spark.read.parquet(f"{first}/{name}").count() == row["rows_out"]
        rejected = spark.read.parquet(f"{first}/quarantine/{name}")
        assert rejected.select("key").distinct().count() == row["keys_rejected"]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(dimensions, "conform_summary", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            dimensions.build_dimensions(TradeData(spark, sf0001), out)
    assert dimensions.current_dimensions(spark, out) == first
    dimensions.build_dimensions(TradeData(spark, sf0001), out)
    assert dimensions.current_dimensions(spark, out) > first
