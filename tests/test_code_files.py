"""Landed code tables, on small made-up files."""

from __future__ import annotations

from portolan.plans import code_files


def test_code_files_become_dimensions(spark, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"

    def land(table, name, text, encoding="utf-8"):
        (landing / table).mkdir(parents=True, exist_ok=True)
        (landing / table / name).write_text(text, encoding=encoding)

    land("country_codes", "a.csv", "country_name;country_name_esp;country_code\nBrazil;Brasil ;105\nBrazil;Brasil ;105\n")
    land("country_codes", "b.csv", "country_code;country_name;remark\n063;ARGÉLIA;x\n001;One;\n001;Two;\n", "latin-1")
    land("country_blocs", "a.csv", "bloc_name;country_code\nZ first;105\nA second;105\nOnly;063\n")
    land("mode", "a.csv", 'name;code\n"by ""sea""; or\nriver";01\n;02\n')
    found = sorted(map(tuple, code_files.ingest_code_tables(spark, str(landing), str(out)).collect()))
    assert found == [("country", "063", "ARGÉLIA"), ("country", "105", "Brasil "),
                     ("mode", "01", 'by "sea"; or\nriver'), ("mode", "02", None)]
    countries = spark.read.parquet(f"{out}/country").select("country_code", "bloc_name").collect()
    assert sorted(map(tuple, countries)) == [("063", "Only"), ("105", "Z first")]
    assert spark.read.parquet(f"{out}/quarantine/country").select("country_name").distinct().count() == 2
