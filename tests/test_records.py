"""Records of files that are cut into small blocks. All texts are made up."""

from __future__ import annotations

import csv
import hashlib
import io
import random

import pytest

from portolan.sources import landing


@pytest.fixture
def small_blocks(spark):
    """Files are cut every 64 bytes, so that blocks begin inside quoted fields."""
    kept = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for name, value in kept.items():
        spark.conf.set(name, value)


def test_files_above_two_gigabytes_are_hashed(spark, tmp_path):
    """A file of zeros that takes no room on disk."""
    size = 2**31 + 5
    with open(tmp_path / "zeros.csv", "wb") as file:
        file.truncate(size)
    heads = spark.createDataFrame([("zeros.csv", size)], "file_name string, remote_length bigint")
    found = landing.landing_manifest(spark, str(tmp_path), heads).first()
    digest = hashlib.sha256()
    for _ in range(2**31 >> 20):
        digest.update(bytes(1 << 20))
    digest.update(bytes(5))
    assert (found["length"], found["size_ok"], found["sha256"]) == (size, True, digest.hexdigest())
