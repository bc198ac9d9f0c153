"""File releases: which rows are current.

A publisher lands each fact file (``source_file``) in releases; a later release
of a file supersedes every row of the earlier ones. The current rows of a file
are those whose ``release_at`` is the latest for it.

Plan: the latest release per file is a partial-then-final aggregate (one row
per file, combined map-side, so a file holding a third of all rows costs no
more than any other). That small table is semi-joined back. It is broadcast
only after its row count has been checked; beyond the limit the join is a
shuffle join that adaptive execution can split when a file is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of (file, release) rows shipped to every executor.
BROADCAST_MAX_ROWS = 2_000_000

RELEASE_KEY = ("source_file", "release_at")


# Size checks already made in this process, by the plan's semantic hash. The
# decision only picks a join strategy, never the rows, so a stale entry can
# cost speed but not correctness.
_CHECKED: dict[tuple[str, int, int], bool] = {}


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast for ``df`` only when its counted size is within
    ``max_rows``; otherwise leave the join strategy to the planner, which
    shuffles both sides (and splits hot keys under adaptive execution). The
    count runs once per distinct plan and session."""
    return F.broadcast(df) if _fits(df, max_rows) else df


def broadcast_within(df: DataFrame, bound: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast for ``df``, which the caller knows has at most as
    many rows as ``bound``, when ``bound`` is within ``max_rows``. Reuses
    the check already made for ``bound``, so it costs no pass of its own."""
    return F.broadcast(df) if _fits(bound, max_rows) else df


def _fits(df: DataFrame, max_rows: int) -> bool:
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    if key not in _CHECKED:
        _CHECKED[key] = df.count() <= max_rows
    return _CHECKED[key]


def latest_releases(lines: DataFrame) -> DataFrame:
    """One row per source file with its latest ``release_at``."""
    return lines.groupBy("source_file").agg(F.max("release_at").alias("release_at"))


def current_rows(lines: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Rows of each file's latest release, every column kept."""
    latest = latest if latest is not None else latest_releases(lines)
    return lines.join(broadcast_if_small(latest), list(RELEASE_KEY), "left_semi")


def releases(lines: DataFrame) -> DataFrame:
    """Distinct (source_file, release_at) with the release's rank from the
    newest (1) backwards. One row per release, so the window is small."""
    rel = lines.select(*RELEASE_KEY).distinct()
    w = Window.partitionBy("source_file").orderBy(F.col("release_at").desc())
    return rel.withColumn("recency", F.row_number().over(w))


def compared_releases(lines: DataFrame) -> DataFrame:
    """The latest and the previous release of every file that has at least
    two releases: (source_file, release_at, which = 'curr' or 'prev')."""
    rel = releases(lines).where(F.col("recency") <= 2)
    revised = rel.groupBy("source_file").agg(F.count("*").alias("n")).where("n = 2")
    rel = rel.join(revised.select("source_file"), "source_file", "left_semi")
    return rel.withColumn("which", F.when(F.col("recency") == 1, "curr").otherwise("prev")).drop("recency")


def latest_and_previous(lines: DataFrame) -> DataFrame:
    """Rows of the latest and the previous release of every file that has at
    least two releases, tagged ``which`` = 'curr' or 'prev'."""
    return lines.join(broadcast_if_small(compared_releases(lines)), list(RELEASE_KEY), "inner")
