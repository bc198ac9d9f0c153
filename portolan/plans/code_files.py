"""Landed code-table files to the dimensions that decode trade records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from portolan.operators.dimensions import conform, rejected_rows
from portolan.session import work_folder
from portolan.sources.csv_files import bound_records, csv_paths

#: Per dimension: the folder of its files, its columns (the code first) and the one that names a code.
CODE_FILES = {
    "product": ("product_codes", ("product_code", "product_name", "hs6_code", "factor_code", "unit_code"), "product_name"),
    "hs": ("hs_codes", ("hs6_code", "hs6_name", "hs4_code", "hs4_name", "hs2_code", "hs2_name", "section_code", "section_name"),
           "hs6_name"),
    "country": ("country_codes", ("country_code", "country_iso3", "country_name"), "country_name"),
    "state": ("state_codes", ("state_code", "state_id", "state_name", "region_name"), "state_name"),
    "municipality": ("municipality_codes", ("municipality_code", "municipality_name", "state_code"), "municipality_name"),
    "border_post": ("border_posts", ("border_code", "border_name"), "border_name"),
    "mode": ("mode", ("code", "name", "group_name"), "name"),
    "factor": ("factor", ("code", "name", "group_name"), "name"),
    "unit": ("unit", ("code", "name", "group_name"), "name"),
}
BLOC_FILES, BLOC_COLUMNS = "country_blocs", ("country_code", "bloc_name")

#: Ending of the columns with names in the language that counts, where a file has several.
LANGUAGE = "_esp"


def code_rows(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """The rows of a code table's files, with file_name, block and line, which put them in order."""
    return bound_records(spark, csv_paths(spark, folder), dict.fromkeys(columns, StringType()), LANGUAGE)


def listed_first(blocs: DataFrame) -> DataFrame:
    """The bloc that the files list first for each country."""
    return blocs.groupBy("country_code").agg(F.min_by("bloc_name", F.struct("file_name", "block", "line")).alias("bloc_name"))


def ingest_code_tables(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Write every dimension to ``out/<dimension>`` and codes published with
    differing rows to ``out/quarantine/<dimension>``; return (dimension, code,
    name) of all codes.

    ``landing`` has a folder of ``;`` CSV files for each code table. Their
    encoding, the order of their columns and further columns don't matter.
    Countries also get the bloc that is listed first for them."""
    target = out or work_folder(spark, "code-dimensions")
    named = []
    for dimension, (files, columns, name) in CODE_FILES.items():
        rows = code_rows(spark, f"{landing}/{files}", columns).select(*columns).checkpoint()
        table = conform(rows, columns[0])
        if dimension == "country":
            blocs = listed_first(code_rows(spark, f"{landing}/{BLOC_FILES}", BLOC_COLUMNS))
            table = table.join(blocs, "country_code", "left")
        table.write.mode("errorifexists").parquet(f"{target}/{dimension}")
        rejected_rows(rows, columns[0]).write.mode("errorifexists").parquet(f"{target}/quarantine/{dimension}")
        written = spark.read.schema(table.schema).parquet(f"{target}/{dimension}")
        named.append(written.select(F.lit(dimension).alias("dimension"), F.col(columns[0]).alias("code"), F.col(name).alias("name")))
    return reduce(DataFrame.unionByName, named)
