"""CSV files: typed scans bound by header, encoding detection and export."""

from __future__ import annotations

import hashlib
import os

import pytest

from portolan.plans import files
from portolan.sources import landing


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_typed_scan_binds_by_header(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    write(folder / "EXP_2025_000.csv",
          "year;month;product_code;country_code;kg;fob\n2025;1;00123456;001;10.5;100\n2025;2;NA;;;\n")
    # Same columns in another order, a quoted field with ';' and '"'.
    write(folder / "EXP_2025_001.csv",
          'fob;kg;country_code;product_code;month;year\n7;1;"a ""b""; c";null;3;2025\n')
    out = files.typed_fact_scan(spark, str(folder)).orderBy("source_file", "month").collect()
    assert [(r["source_file"], r["month"], r["product_code"], r["country_code"], r["kg"], r["fob"]) for r in out] == [
        ("EXP_2025_000.csv", 1, "00123456", "001", 10.5, 100.0),
        ("EXP_2025_000.csv", 2, "NA", None, None, None),
        ("EXP_2025_001.csv", 3, "null", 'a "b"; c', 1.0, 7.0),
    ]
    assert out[0]["freight"] is None


def test_typed_scan_fails_on_bad_number(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    write(folder / "EXP_2025_000.csv", "year;month;kg\n2025;1;abc\n")
    with pytest.raises(Exception):
        files.typed_fact_scan(spark, str(folder)).collect()


def test_encoding_is_chosen_per_file(spark, tmp_path):
    folder = tmp_path / "codes"
    folder.mkdir()
    write(folder / "a.csv", "product_code;product_name\n01;SÃO  PAULO \n", "utf-8")
    write(folder / "b.csv", "product_code;product_name\n02;SÃO BORJA\n", "iso-8859-1")
    write(folder / "c.csv", "product_code;product_name\n03;PLAIN\n", "iso-8859-1")
    got = sorted(tuple(r) for r in files.product_code_scan(spark, str(folder)).collect())
    assert got == [("a.csv", "UTF-8", "01", "SÃO  PAULO "), ("b.csv", "ISO-8859-1", "02", "SÃO BORJA"),
                   ("c.csv", "UTF-8", "03", "PLAIN")]


def test_export_round_trip(spark, tmp_path):
    rows = [("1", " lead"), ("2", "trail "), ("3", "a,b"), ("4", 'q"t'), ("5", "line\nbreak"), ("6", "São  x")]
    df = spark.createDataFrame(rows, "product_code string, product_name string").repartition(2)
    back = files.export_table(df, str(tmp_path / "out"), ["product_code", "product_name"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    for name in os.listdir(tmp_path / "out"):
        if name.endswith(".csv"):
            text = (tmp_path / "out" / name).read_text(encoding="utf-8")
            assert text.count('"product_code","product_name"') == 1
            assert all(f'"{name}"' in text for code, name in rows if f'"{code}"' in text and name != name.strip())


def test_landing_manifest_hashes_bytes(spark, tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    write(folder / "A.csv", "same bytes")
    write(folder / "B.csv", "same bytes")
    write(folder / "C.csv", "other")
    heads = spark.createDataFrame([("A.csv", 10), ("C.csv", 99)], "file_name string, remote_length bigint")
    got = {r["file_name"]: r for r in landing.landing_manifest(spark, str(folder), heads).collect()}
    assert got["A.csv"]["sha256"] == got["B.csv"]["sha256"] == hashlib.sha256(b"same bytes").hexdigest()
    assert got["A.csv"]["size_ok"] is True and got["B.csv"]["size_ok"] is None and got["C.csv"]["size_ok"] is False


def test_source_changes(spark):
    heads = spark.createDataFrame([
        ("a", "product", "Mon", "Mon"), ("b", "product", "", "Mon"), ("c", "product", None, "Mon"),
        ("d", "product", "Mon", None), ("e", "product", "Mon", "Tue"),
    ], "file_name string, file_group string, stored_last_modified string, remote_last_modified string")
    got = {r["file_name"]: (r["status"], r["files_in_status"]) for r in landing.source_changes(heads).collect()}
    assert got == {"a": ("unchanged", 1), "b": ("to_load", 3), "c": ("to_load", 3), "d": ("missing", 1),
                   "e": ("to_load", 3)}
    forced = {r["file_name"]: r["status"] for r in landing.source_changes(heads, force=True).collect()}
    assert forced["a"] == "to_load" and forced["d"] == "missing"


def test_export_tells_empty_text_from_null(spark, tmp_path):
    """Made-up names: an empty one, spaces at the ends, quotes and a line break come back as they were."""
    from portolan.plans.files import export_table
    table = spark.createDataFrame([("1", ""), ("2", " a "), ("3", 'x "y", z\nw')], "code string, name string")
    back = export_table(table, str(tmp_path / "out"), ["code", "name"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))
