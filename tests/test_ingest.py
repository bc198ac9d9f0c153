"""Landed fact files to the stores, and code tables bound by header."""

from __future__ import annotations

import logging
import os

from portolan.plans import files


def write(path, text, modified=None):
    path.parent.mkdir(exist_ok=True)
    path.write_text(text, encoding="utf-8")
    if modified:
        os.utime(path, (modified, modified))


def test_code_tables_bind_by_header(spark, tmp_path):
    write(tmp_path / "codes" / "a.csv", "product_name;remark;product_code\nMATE ;x;01\n")
    write(tmp_path / "codes" / "b.csv", "product_code;product_name\n02;SAL\n")
    got = sorted((r["product_code"], r["product_name"]) for r in files.product_code_scan(spark, str(tmp_path / "codes")).collect())
    assert got == [("01", "MATE "), ("02", "SAL")]
