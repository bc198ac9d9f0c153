"""File jobs: typed scans of landed CSV, encoding-aware code tables, CSV
export, the landing manifest and the classification of expected files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.operators import catalog
from portolan.session import work_folder
from portolan.sources import csv_files, landing
from portolan.sources.tables import TradeTables


def typed_fact_scan(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Every data line of the landed fact CSV files, typed by header name."""
    return csv_files.read_typed_csv(spark, csv_files.csv_paths(spark, landing_folder)).drop("release_at")


def product_code_scan(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Product code-table lines, each file decoded as UTF-8 or, when any of
    its bytes is invalid UTF-8, wholly as Latin-1."""
    paths = csv_files.csv_paths(spark, landing_folder)
    return csv_files.read_code_table(spark, paths, ["product_code", "product_name"])


def export_table(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Write ``df`` as CSV to ``path`` and read the written files back."""
    csv_files.export_csv(df.select(*columns), path, quote_all=True)
    return csv_files.read_exported_csv(df.sparkSession, path, columns)


def csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the distinct named (product_code, product_name) pairs of the
    product table as CSV and return the rows read back from the files."""
    codes = TradeTables(spark, folder).product_codes()
    options = catalog.product_options(codes.select("product_code", "product_name"))
    target = out or f"{work_folder(spark, 'export')}/product_options"
    return export_table(options, target, ["product_code", "product_name"])


def landed_file_manifest(spark: SparkSession, landing_folder: str, folder: str) -> DataFrame:
    """Landed files with size, SHA-256 and time, checked against the sizes
    the last availability check announced."""
    return landing.landing_manifest(spark, landing_folder, TradeTables(spark, folder).file_heads())


def source_changes(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Each expected file classed unchanged, to_load or missing."""
    return landing.source_changes(TradeTables(spark, folder).file_heads(), force)
