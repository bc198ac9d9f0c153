"""Access to the stored tables of a trade data folder.

A folder holds one Parquet table per name: the two fact tables
(``trade_lines`` at product grain, ``municipal_lines`` at municipality grain),
the publisher's ``control_totals``, the availability log ``file_heads`` and the
code tables. Reads are lazy; Catalyst prunes columns and pushes filters into
each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FACT_TABLES = ("trade_lines", "municipal_lines")
CODE_TABLES = (
    "product_codes", "hs_codes", "country_codes", "country_blocs", "state_codes",
    "municipality_codes", "border_posts", "code_lists",
)
OTHER_TABLES = ("control_totals", "file_heads")

_FACT_COMMON = "source_file string, release_at timestamp, line_no bigint, flow string, year int, month int"

# Stored schemas; reading with them skips inferring each file's footer.
SCHEMAS = {
    "trade_lines": _FACT_COMMON + ", product_code string, unit_code string, country_code string, "
                   "state_code string, mode_code string, border_code string, quantity double, kg double, "
                   "fob double, freight double, insurance double",
    "municipal_lines": _FACT_COMMON + ", hs4_code string, country_code string, state_code string, "
                       "municipality_code string, kg double, fob double",
    "control_totals": "file_name string, line_no bigint, row_count string, kg string, fob string, quantity string",
    "file_heads": "file_name string, file_group string, stored_last_modified string, stored_length bigint, "
                  "stored_sha256 string, remote_last_modified string, remote_length bigint, checked_at timestamp",
    "product_codes": "product_code string, product_name string, hs6_code string, factor_code string, "
                     "unit_code string",
    "hs_codes": "hs6_code string, hs6_name string, hs4_code string, hs4_name string, hs2_code string, "
                "hs2_name string, section_code string, section_name string",
    "country_codes": "country_code string, country_iso3 string, country_name string",
    "country_blocs": "country_code string, line_no bigint, bloc_name string",
    "state_codes": "state_code string, state_id string, state_name string, region_name string",
    "municipality_codes": "municipality_code string, municipality_name string, state_code string",
    "border_posts": "border_code string, border_name string",
    "code_lists": "list_name string, code string, name string, group_name string",
}


@dataclass(frozen=True)
class TradeTables:
    """The tables of one data folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def trade_lines(self) -> DataFrame:
        return self.table("trade_lines")

    def municipal_lines(self) -> DataFrame:
        return self.table("municipal_lines")

    def control_totals(self) -> DataFrame:
        return self.table("control_totals")

    def file_heads(self) -> DataFrame:
        return self.table("file_heads")

    def product_codes(self) -> DataFrame:
        return self.table("product_codes")

    def hs_codes(self) -> DataFrame:
        return self.table("hs_codes")

    def country_codes(self) -> DataFrame:
        return self.table("country_codes")

    def country_blocs(self) -> DataFrame:
        return self.table("country_blocs")

    def state_codes(self) -> DataFrame:
        return self.table("state_codes")

    def municipality_codes(self) -> DataFrame:
        return self.table("municipality_codes")

    def border_posts(self) -> DataFrame:
        return self.table("border_posts")

    def code_lists(self) -> DataFrame:
        return self.table("code_lists")
