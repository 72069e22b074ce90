"""Readers and writers: positional binding, CSV details and export round trips.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from crashlens.sources import readers
from crashlens.sources.schemas import RAW_COLUMNS, RAW_TABLES


def _write_text(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_binds_by_position_pads_short_rows_and_keeps_accents(spark, scratch):
    path = os.path.join(scratch, "caracteristiques-2023.csv")
    header = ";".join(f"col{i}" for i in range(15))  # names differ: binding is by position
    rows = [
        "202300000001;6;5;2023;08:15;1;75;75056;2;1;1;3;\"12 rue de l'Été; bât. B\";48,85;2,35",
        "202300000002;7;5;2023;;;;",  # a short row
        "202300000003;8;5;2023;23:59;5;2A;2A004;1;1;1;1;Allée des Châtaigniers;41,9;8,7;extra",
    ]
    _write_text(path, header + "\n" + "\n".join(rows) + "\n")
    df = readers.scan_accidents(spark, path)
    assert df.columns == list(RAW_COLUMNS["caracteristiques"])
    got = {r["Num_Acc"]: r for r in df.collect()}
    assert got["202300000001"]["adr"] == "12 rue de l'Été; bât. B"
    assert got["202300000001"]["lat"] == "48,85"
    assert got["202300000002"]["hrmn"] is None and got["202300000002"]["long"] is None
    assert got["202300000003"]["dep"] == "2A" and got["202300000003"]["long"] == "8,7"


def test_load_raw_tables_from_csv_files(spark, small_dir, scratch):
    tables = readers.load_raw_tables(spark, small_dir)
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    for t in RAW_TABLES:
        pdf = tables[t].toPandas()
        pdf.to_csv(os.path.join(folder, f"{t}-2023.csv"), sep=";", index=False)
    back = readers.load_raw_tables(spark, folder, fmt="csv", suffix="-2023")
    for t in RAW_TABLES:
        original = tables[t].na.fill("")
        again = back[t].na.fill("")
        assert original.exceptAll(again).count() == 0
        assert again.exceptAll(original).count() == 0


def test_missing_table_stops_the_load(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        readers.load_raw_tables(spark, scratch)


def test_parquet_binds_renamed_columns_by_position(spark, small_dir, scratch):
    usagers = readers.load_raw_tables(spark, small_dir)["usagers"]
    renamed = usagers.toDF(*[f"c{i}" for i in range(len(usagers.columns))])
    path = os.path.join(scratch, "usagers.parquet")
    renamed.write.parquet(path)
    back = readers.read_text_table(spark, path, RAW_COLUMNS["usagers"])
    assert back.columns == list(RAW_COLUMNS["usagers"])
    assert back.exceptAll(usagers).count() == 0
