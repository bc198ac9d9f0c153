"""File-system listing through Hadoop's FileSystem API, so the same calls
work on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Directories matching a glob pattern, as full paths."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(s.getPath().toString()) for s in found if s.isDirectory())


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time in ms) of the files in ``folder``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted((str(s.getPath().toString()), int(s.getLen()), int(s.getModificationTime()))
                  for s in fs.listStatus(p) if s.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_line(spark: SparkSession, path: str) -> str:
    """The first line of a small UTF-8 file."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()
