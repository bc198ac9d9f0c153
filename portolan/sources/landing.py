"""The landing folder and the log of availability checks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from portolan.sources import fs


#: Bytes of a file that a task holds while it hashes it.
CHUNK = 8 << 20


def digests(paths: DataFrame) -> DataFrame:
    """``paths`` (path, ...) with the SHA-256 of each file's bytes. A task reads one file after the other, in chunks."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                store, place = FileSystem.from_uri(path)
                digest = hashlib.sha256()
                with store.open_input_stream(place) as stream:
                    while chunk := stream.read(CHUNK):
                        digest.update(chunk)
                found.append(digest.hexdigest())
            yield batch.append_column("sha256", pa.array(found, pa.string()))

    return paths.mapInArrow(hashed, StructType([*paths.schema.fields, StructField("sha256", StringType())]))


def landing_manifest(spark: SparkSession, folder: str, file_heads: DataFrame) -> DataFrame:
    """One row per landed file: base name, length, SHA-256 of the whole
    content, modification time and whether the length is the one the source
    announced. The newest time is the data's freshness."""
    files = [(path if ":/" in path else f"file://{path}", length, modified) for path, length, modified in fs.list_files(spark, folder)]
    # Names only; as many tasks as files, so that large ones are hashed side by side.
    landed = spark.createDataFrame(files, "path string, length long, ms long").repartition(max(1, min(len(files), 10_000)), "path")
    landed = digests(landed).select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "length", "sha256",
                                    F.timestamp_millis("ms").alias("modified"))
    heads = file_heads.select("file_name", F.col("remote_length").cast("long").alias("expected_length"))
    out = landed.join(heads, "file_name", "left")
    return out.withColumn("size_ok", F.when(F.col("expected_length").isNotNull(),
                                            F.col("length") == F.col("expected_length")))


def source_changes(file_heads: DataFrame, force: bool = False) -> DataFrame:
    """Class each expected file: missing (the check failed), unchanged (same
    stored and remote last-modified text, not forced) or to_load, with the
    number of files in each class."""
    stored, remote = F.col("stored_last_modified"), F.col("remote_last_modified")
    same = stored.isNotNull() & (stored != "") & (stored == remote)
    status = (F.when(remote.isNull(), "missing")
              .when(F.lit(not force) & same, "unchanged")
              .otherwise("to_load"))
    out = file_heads.select("file_name", "file_group", status.alias("status"))
    # At most three classes: their tally is a tiny broadcast aggregate.
    tally = out.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("files_in_status"))
    return out.join(F.broadcast(tally), "status").select("file_name", "file_group", "status", "files_in_status")

