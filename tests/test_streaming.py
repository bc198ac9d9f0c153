"""Streaming ingest of releases: whole releases in any order, repeats and
restarts give the store of each file's latest release."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import T0, T1, trade_lines
from portolan.operators.releases import current_rows
from portolan.sources.tables import SCHEMAS
from portolan.streaming import totals


def land(spark, df, path):
    pdf = df.toPandas()
    pdf["release_at"] = pdf["release_at"].dt.tz_localize("UTC")
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us",
                   allow_truncated_timestamps=True)


def key(df):
    return sorted(tuple(r) for r in df.select("source_file", "release_at", "line_no", "fob").collect())


def test_stream_monthly_totals_replace_contributions(spark, tmp_path):
    lines = trade_lines(spark, [
        dict(source_file="EXP_2026_000.csv", release_at=T0, month=1, fob=1.0),
        dict(source_file="EXP_2026_000.csv", release_at=T1, month=1, fob=5.0),
        dict(source_file="EXP_2025_000.csv", release_at=T0, month=1, fob=2.0),
    ])
    schema = spark.createDataFrame([], SCHEMAS["trade_lines"]).schema
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, (f, t) in enumerate([("EXP_2026_000.csv", T0), ("EXP_2025_000.csv", T0), ("EXP_2026_000.csv", T1),
                                ("EXP_2026_000.csv", T0)]):
        land(spark, lines.where((F.col("source_file") == f) & (F.col("release_at") == t)), str(landing / f"{i}.parquet"))
    root = tmp_path / "work"
    root_of_totals = totals.maintain_monthly_totals(spark, str(landing), str(root / "state"), str(root / "cp"), schema)
    r = totals.latest_totals(spark, root_of_totals).first()
    assert (r["fob"], r["rows"], r["files"]) == (7.0, 2, 2)


def test_ranges_of_lines():
    seen = totals.with_lines(totals.with_lines([], np.array([2, 3, 4, 9])), np.array([5, 7]))
    assert seen == [[2, 5], [7, 7], [9, 9]]
    assert totals.unseen(np.array([1, 2, 5, 6, 7, 8, 10]), seen).tolist() == [True, False, False, True, False, True, True]
    assert totals.with_lines(seen, np.array([6, 8])) == [[2, 9]]


def test_a_batch_runs_few_tasks_whatever_the_shuffles(spark, tmp_path):
    lines = trade_lines(spark, [dict(source_file="EXP_2026_000.csv", release_at=T0, fob=1.0)])
    (tmp_path / "landing").mkdir()
    land(spark, lines, str(tmp_path / "landing" / "1.parquet"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        totals.maintain_monthly_totals(spark, *[str(tmp_path / name) for name in ("landing", "state", "cp")], lines.schema)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in (tmp_path / "cp" / "state" / "0").iterdir() if p.name.isdigit()]) == totals.STATE_PARTITIONS
