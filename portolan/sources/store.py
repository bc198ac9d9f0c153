"""A partitioned Parquet store of file releases that is refreshed in place.

Layout under the store folder:

* ``data/<key>=<value>/.../run=<id>/`` -- Parquet files written by one run,
  partitioned by the store's keys (``flow`` and ``year`` for a trade store). A
  store kept per ``source_file`` puts its files into a fixed number of hash
  buckets, so many small files share a folder.
* ``manifest/v=<n>-<id>/`` -- what a run committed: ``partitions`` (the live
  directory of every partition), ``files`` (the release applied per source
  file, with the partitions that hold its rows) and ``state`` (a note such as
  the code-table fingerprint).
* ``manifest/commit-<n>`` -- written last; names the manifest of version n. It
  can be created only once, so of two runs at the same time one fails and is
  repeated, and no committed release is lost.

A refresh writes only the partitions it changes, into directories of its own
run, then commits a new manifest. Changed files stay a table that is joined;
only partition keys reach the driver. Nothing is ever overwritten or deleted, so
a run stopped at any point leaves the last committed store intact, and a
rerun produces the same live rows. Readers see exactly the partitions the
latest committed manifest lists; a partition whose source rows all vanished is
simply no longer listed.
"""

from __future__ import annotations

import re
import time
import uuid
from urllib.parse import unquote
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Observation
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from portolan.operators.releases import RELEASE_KEY, broadcast_if_small, current_rows, latest_releases
from portolan.sources import fs

# Directory name Spark gives a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_COMMIT_FILE = re.compile(r"/commit-(\d+)$")

RELEASES_SCHEMA = StructType([StructField("source_file", StringType()),
                              StructField("release_at", TimestampType())])

#: Hash buckets of a store that is kept per source file.
BUCKETS = 256
BUCKET = "file_bucket"


class ConcurrentCommitError(RuntimeError):
    """Another run committed first; its version stands and this run can be repeated."""


@dataclass
class Commit:
    """What one refresh did."""

    version: int
    changed_files: int
    removed_files: int
    rewritten_partitions: int
    rows_written: int


@dataclass(frozen=True)
class ReleaseStore:
    """A store at ``root`` partitioned by ``keys`` holding rows of ``schema``."""

    spark: SparkSession
    root: str
    keys: tuple[str, ...]
    schema: StructType

    @property
    def data_root(self) -> str:
        return f"{self.root.rstrip('/')}/data"

    @property
    def manifest_root(self) -> str:
        return f"{self.root.rstrip('/')}/manifest"

    @property
    def per_file(self) -> bool:
        return tuple(self.keys) == ("source_file",)

    @property
    def folders(self) -> tuple[StructField, ...]:
        """The columns that partition the stored files."""
        return (StructField(BUCKET, IntegerType()),) if self.per_file else tuple(self.schema[k] for k in self.keys)

    def _foldered(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the columns that partition the stored files."""
        return rows.withColumn(BUCKET, F.pmod(F.hash("source_file"), F.lit(BUCKETS))) if self.per_file else rows

    # --- reading -----------------------------------------------------------------

    def committed(self) -> tuple[int, str | None]:
        """(version, folder) of the latest committed manifest; (0, None) if none."""
        found = [(int(m.group(1)), path) for path, _, _ in fs.list_files(self.spark, self.manifest_root)
                 if (m := _COMMIT_FILE.search(path))]
        if not found:
            return 0, None
        version, path = max(found)
        return version, f"{self.manifest_root}/{fs.read_line(self.spark, path)}"

    def _commit(self, version: int, manifest: str) -> None:
        path = f"{self.manifest_root}/commit-{version}"
        try:
            fs.write_text(self.spark, path, manifest)
        except Py4JJavaError as error:
            if fs.exists(self.spark, path):
                raise ConcurrentCommitError(f"another run committed version {version} of {self.root} first") from error
            raise

    def _manifest(self, name: str, schema: StructType) -> DataFrame:
        _, folder = self.committed()
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{folder}/{name}")

    def partitions(self) -> DataFrame:
        """Live partitions: key values and directory."""
        return self._manifest("partitions", StructType([*self.folders, StructField("path", StringType())]))

    def files(self) -> DataFrame:
        """The release applied per source file, one row for each partition with rows of it."""
        return self._manifest("files", StructType([*RELEASES_SCHEMA.fields, *self.folders]))

    def releases(self) -> DataFrame:
        """The release applied per source file."""
        return self.files().select(*RELEASE_KEY).distinct()

    def state_note(self) -> str | None:
        _, folder = self.committed()
        if folder is None:
            return None
        row = self.spark.read.parquet(f"{folder}/state").first()
        return row["note"] if row else None

    def read(self) -> DataFrame:
        """The store's live rows."""
        return self._rows(self.partitions())

    def read_files(self, files: DataFrame) -> DataFrame:
        """The live rows of ``files`` (source_file); only partitions that hold some are opened."""
        names = files.select("source_file").distinct()
        holding = self._keys(self.files().join(names, "source_file", "left_semi"))
        return self._rows(self.partitions().where(self._condition(holding))).join(
            broadcast_if_small(names), "source_file", "left_semi").select(*self.schema.names)

    def _rows(self, partitions: DataFrame) -> DataFrame:
        paths = [r["path"] for r in partitions.select("path").collect()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        own = [f for f in self.folders if f.name not in self.schema.names]
        full = StructType([*self.schema.fields, *own, StructField("run", StringType())])
        rows = self.spark.read.schema(full).option("basePath", self.data_root).parquet(*paths)
        return rows.select(*self.schema.names)

    # --- writing -----------------------------------------------------------------

    def _keys(self, rows: DataFrame) -> list[tuple]:
        """The distinct partition keys of ``rows``, in order."""
        found = {tuple(r) for r in rows.select(*[f.name for f in self.folders]).distinct().collect()}
        return sorted(found, key=lambda key: tuple((x is None, str(x)) for x in key))

    def _condition(self, values: list[tuple]) -> Column:
        """Rows whose partition keys are among ``values`` (NULL matches NULL)."""
        names = [f.name for f in self.folders]
        if len(names) == 1 and all(v[0] is not None for v in values):
            return F.col(names[0]).isin([v[0] for v in values]) if values else F.lit(False)
        cond = F.lit(False)
        for value in values:
            cond = cond | reduce(and_, (F.col(k).eqNullSafe(F.lit(x)) for k, x in zip(names, value)))
        return cond

    def apply(self, lines: DataFrame, content: Callable[[DataFrame, list[tuple], DataFrame], DataFrame],
              drop_missing: bool, force_all: bool = False, note: str | None = None,
              extend: bool = False) -> Commit:
        """Bring the store up to date with the releases in ``lines``.

        A file changes when ``lines`` holds a release of it newer than the
        stored one; with ``drop_missing`` a stored file absent from ``lines``
        is removed. Every partition holding rows of a changed or removed file
        is rewritten with ``content(new_rows, affected_keys, touched_files)``;
        ``force_all`` rewrites every partition. In a store per source file
        ``content`` gives the changed files only and the others stay. With
        ``extend`` the stored release of a file also counts as changed when
        ``lines`` holds it."""
        spark = self.spark
        version, _ = self.committed()
        stored_files, stored_rel = self.files(), self.releases()
        latest = latest_releases(lines)
        cmp = latest.join(stored_rel.withColumnRenamed("release_at", "stored_at"), "source_file", "left")
        newer = (F.col("stored_at").isNull() | (F.col("release_at") > F.col("stored_at"))
                 | (F.lit(extend) & (F.col("release_at") == F.col("stored_at"))))
        changed = cmp.where(newer).select(*RELEASE_KEY).checkpoint()
        removed = (stored_rel.join(latest.select("source_file"), "source_file", "left_anti").checkpoint()
                   if drop_missing else stored_rel.limit(0))
        changed_files, removed_files = changed.count(), removed.count() if drop_missing else 0
        if not changed_files and not removed_files and not force_all and note == self.state_note():
            return Commit(version, 0, 0, 0, 0)

        touched = changed.select("source_file").union(removed.select("source_file"))
        new_rows = self._foldered(lines.join(broadcast_if_small(changed), list(RELEASE_KEY), "left_semi"))
        placed = new_rows.select(*RELEASE_KEY, *[f.name for f in self.folders]).distinct().checkpoint()
        holding = placed.unionByName(stored_files.join(touched, "source_file", "left_semi"))
        affected = self._keys(holding)
        if force_all:
            every = self._foldered(current_rows(lines)).select(*[f.name for f in self.folders])
            affected = self._keys(every.unionByName(self.partitions().drop("path")).unionByName(holding.select(*every.columns)))

        run = f"{int(time.time() * 1000):x}{uuid.uuid4().hex[:8]}"
        rows_written = 0
        written: list[str] = []
        names = [f.name for f in self.folders]
        if affected:
            out = content(new_rows.select(*lines.columns), affected, touched).select(*self.schema.names)
            if self.per_file:
                others = self._rows(self.partitions().where(self._condition(affected)))
                out = out.unionByName(others.join(broadcast_if_small(touched), "source_file", "left_anti").select(*out.columns))
            obs = Observation(f"write-{run}")
            (self._foldered(out).where(self._condition(affected)).observe(obs, F.count(F.lit(1)).alias("rows"))
             .withColumn("run", F.lit(run)).write.mode("append").partitionBy(*names, "run").parquet(self.data_root))
            rows_written = int(obs.get.get("rows", 0))
            written = fs.list_dirs(spark, f"{self.data_root}/{'/'.join('*' for _ in names)}/run={run}")

        kept = self.partitions().where(~self._condition(affected)) if affected else self.partitions()
        manifest = f"v={version + 1}-{run}"
        folder = f"{self.manifest_root}/{manifest}"
        kept.unionByName(self._written_partitions(written)).coalesce(1).write.parquet(f"{folder}/partitions")
        stored_files.join(touched, "source_file", "left_anti").select(*placed.columns).unionByName(placed).write.parquet(
            f"{folder}/files")
        spark.createDataFrame([(note,)], "note string").coalesce(1).write.parquet(f"{folder}/state")
        self._commit(version + 1, manifest)
        return Commit(version + 1, changed_files, removed_files, len(written), rows_written)

    def _written_partitions(self, dirs: list[str]) -> DataFrame:
        """Key values of written partition directories, parsed from their
        ``key=value`` path segments (escaped the way Spark writes them)."""
        rows = []
        for d in dirs:
            segments = dict(seg.split("=", 1) for seg in d.split("/") if "=" in seg)
            values = []
            for field in self.folders:
                raw = unquote(segments[field.name])
                values.append(None if raw == NULL_PARTITION else _typed(raw, field.dataType))
            rows.append((*values, d))
        return self.spark.createDataFrame(rows, StructType([*self.folders, StructField("path", StringType())]))


def _typed(raw: str, data_type):
    if isinstance(data_type, (IntegerType, LongType)):
        return int(raw)
    return raw
