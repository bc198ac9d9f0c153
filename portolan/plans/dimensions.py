"""Dimension jobs: conform the code tables, write them and report."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.dimensions import conform_summary, first_bloc, rejected_rows
from portolan.functions.labels import clean_border_name
from portolan.plans.context import TradeData
from portolan.session import work_folder
from portolan.sources import fs


def dim_conform(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension: one row per product code published without
    conflicting rows, values exactly as published."""
    return TradeData(spark, folder).dims.product


def dim_country(spark: SparkSession, folder: str) -> DataFrame:
    """One row per published country with its first economic bloc."""
    t = TradeData(spark, folder).tables
    countries = t.country_codes().select("country_code", "country_iso3", "country_name")
    return countries.join(first_bloc(t.country_blocs()), "country_code", "left")


def dim_border_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every border post with its clean display name."""
    posts = TradeData(spark, folder).tables.border_posts()
    return posts.select("border_code", "border_name",
                        clean_border_name(F.col("border_name")).alias("clean_name"))


def build_dimensions(data: TradeData, out: str) -> DataFrame:
    """Write every conformed dimension, and the rejected keys with their rows
    under ``quarantine``, into a new folder of this run; return the summary
    per dimension. The folder counts only once all of it is written, so a
    stopped run leaves the dimensions of the last finished one in use."""
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    summaries = []
    for name, source, key in data.dims.sources():
        data.dims.conformed(name).write.parquet(f"{out}/{run}/{name}")
        rejected = rejected_rows(source, key)
        cols = [F.to_json(F.struct(*[F.col(c) for c in source.columns])).alias("row_json")]
        rejected.select(F.col(key).cast("string").alias("key"), *cols).write.parquet(f"{out}/{run}/quarantine/{name}")
        summaries.append(conform_summary(name, source, key))
    fs.write_text(data.spark, f"{out}/finished/{run}", run)
    return reduce(DataFrame.unionByName, summaries)


def current_dimensions(spark: SparkSession, out: str) -> str | None:
    """The folder with the dimensions of the last finished run under ``out``."""
    finished = [path.rpartition("/")[2] for path, _, _ in fs.list_files(spark, f"{out}/finished")]
    return f"{out}/{max(finished)}" if finished else None


def dimension_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Conform and write all nine dimensions; one summary row per dimension."""
    target = out or work_folder(spark, "dimensions")
    return build_dimensions(TradeData(spark, folder), target)

