"""Monthly totals that follow a stream of file releases.

What a file contributes lives in Spark's state store under the file's name: the
newest release seen, its monthly sums and the line numbers they hold. An arrival
touches only that state and gives out what the totals change by: the new
release's sums less those of the release it replaces. Each micro-batch adds
these changes to the totals of the batch before and writes a new, small table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from portolan.sources import fs
from portolan.streaming.releases import drain, release_stream

MONTH = ["flow", "year", "month"]
#: Figures that add up. ``fob_known`` and ``kg_known`` count values, so that a sum of none is NULL and not 0.
FIGURES = ["fob", "kg", "rows", "fob_known", "kg_known", "files"]
CHANGES = "flow string, year int, month int, fob double, kg double, rows bigint, fob_known bigint, kg_known bigint, files bigint"
STATE = "release string, seen string, months string"
#: Most partitions of the state. A batch runs a task for each, which reports to the driver even if no file of it arrived.
STATE_PARTITIONS = 16


def unseen(lines: np.ndarray, seen: list[list[int]]) -> np.ndarray:
    """Which of the distinct ``lines`` lie in none of the ranges ``seen`` (first and last line, ascending)."""
    if not seen:
        return np.ones(len(lines), bool)
    first, last = np.array(seen).T
    at = np.searchsorted(first, lines, "right") - 1
    return (at < 0) | (lines > last[at])


def with_lines(seen: list[list[int]], lines: np.ndarray) -> list[list[int]]:
    """The ranges ``seen`` with further lines; ranges that touch become one."""
    merged: list[list[int]] = []
    breaks = np.flatnonzero(np.diff(lines) > 1)
    runs = zip(lines[np.r_[0, breaks + 1]].tolist(), lines[np.r_[breaks, len(lines) - 1]].tolist()) if len(lines) else ()
    for first, last in sorted([*seen, *map(list, runs)]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def monthly(lines: pd.DataFrame) -> pd.DataFrame:
    """The figures of some lines of one file per flow, year and month."""
    sums = lines.groupby(MONTH, dropna=False).agg(
        fob=("fob", "sum"), kg=("kg", "sum"), rows=("line_no", "size"), fob_known=("fob", "count"), kg_known=("kg", "count"))
    return sums.assign(files=1)


def file_changes(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in what arrived of one file; give out what the totals change by."""
    none = monthly(pd.DataFrame({name: [] for name in [*MONTH, "fob", "kg", "line_no"]}))
    release, seen, before = None, [], none
    if state.exists:
        release, ranges, months = state.get
        seen, before = json.loads(ranges), pd.DataFrame(json.loads(months), columns=[*MONTH, *FIGURES]).set_index(MONTH)
    now = before
    for frame in frames:
        newest = frame["release"].max()
        if release is None or newest > release:
            release, seen, now = newest, [], none
        lines = frame[frame["release"] == release].drop_duplicates("line_no").sort_values("line_no")
        lines = lines[unseen(lines["line_no"].to_numpy(), seen)]
        if len(lines):
            seen = with_lines(seen, lines["line_no"].to_numpy())
            now = pd.concat([now, monthly(lines)]).groupby(MONTH, dropna=False).sum().assign(files=1)
    if now is not before:
        state.update((release, json.dumps(seen), now.reset_index().to_json(orient="values", double_precision=15)))
        changed = pd.concat([now, -before]).groupby(MONTH, dropna=False).sum().reset_index()
        yield changed[[*MONTH, *FIGURES]]


def monthly_changes(lines: DataFrame) -> DataFrame:
    """The stream of changes to the monthly totals that the stream ``lines`` causes."""
    # The time as text of one length, so that it compares like the time and passes the state unchanged.
    release = F.lpad(F.unix_micros("release_at").cast("string"), 20, "0")
    arrived = lines.select("source_file", release.alias("release"), "line_no", *MONTH, "fob", "kg")
    return arrived.groupBy("source_file").applyInPandasWithState(
        file_changes, CHANGES, STATE, "update", GroupStateTimeout.NoTimeout)


def _written(spark: SparkSession, totals_root: str) -> dict[int, str]:
    """The folder of the totals after each batch."""
    done = [d for d in fs.list_dirs(spark, f"{totals_root}/v=*") if fs.exists(spark, f"{d}/_SUCCESS")]
    return {int(d.split("/v=")[-1].split("-")[0]): d for d in done}


def _stored(spark: SparkSession, folder: str | None) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(folder) if folder else spark.createDataFrame([], CHANGES)


def maintain_monthly_totals(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                            schema: StructType, files_per_batch: int = 1) -> str:
    """Keep monthly totals per flow current as releases stream in. Returns the
    folder of the totals tables, ``state_root/totals/v=<batch>-<id>``. A batch
    that is replayed after a stop starts from the same table and state as before
    and writes the same totals again, since the state is kept by running it."""
    totals_root = f"{state_root}/totals"

    def add(changes: DataFrame, batch: int) -> None:
        written = _written(spark, totals_root)
        earlier = max((n for n in written if n < batch), default=None)
        totals = _stored(spark, written.get(earlier)).unionByName(changes).groupBy(*MONTH).agg(
            *[F.sum(name).alias(name) for name in FIGURES]).where("files > 0")
        totals.coalesce(1).write.parquet(f"{totals_root}/v={batch:012d}-{uuid.uuid4().hex[:8]}")

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), STATE_PARTITIONS))
    try:
        drain(monthly_changes(release_stream(spark, landing, schema, files_per_batch)), add, checkpoint, "update")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    return totals_root


def latest_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    """The totals after the latest arrival: FOB, kg, records and contributing files per flow and month."""
    written = _written(spark, totals_root)
    totals = _stored(spark, written[max(written)] if written else None)
    return totals.select(*MONTH, F.when(F.col("fob_known") > 0, F.col("fob")).alias("fob"),
                         F.when(F.col("kg_known") > 0, F.col("kg")).alias("kg"), "rows", "files")
