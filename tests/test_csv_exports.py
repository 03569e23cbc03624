"""CSV exports are read by column name. All rows are made up for the tests."""

from __future__ import annotations

import gzip

import pytest

from ledgerlens.sources.csv import read_exports


def write(path, text, opener=open):
    with opener(path, "wt", newline="", encoding="utf-8") as file:
        file.write(text)


def test_columns_go_by_each_files_header(spark, tmp_path):
    write(tmp_path / "a.csv", 'id,note\n1,NA\n2,\n3," x, ""y""\nz "\n')
    write(tmp_path / "b [1] %20.csv", '﻿note,extra,"id"\r\nlast,?,4\r\n')
    write(tmp_path / "c.csv.gz", "note,id\nzipped,5\n", gzip.open)
    write(tmp_path / "d.csv", "")
    write(tmp_path / "e.csv", "id,note\n")
    write(tmp_path / "_hidden.csv", "nothing\n")
    rows = read_exports(spark, str(tmp_path), ["id", "note"])
    assert sorted(map(tuple, rows.collect())) == [("1", "NA"), ("2", None), ("3", ' x, "y"\nz '), ("4", "last"), ("5", "zipped")]
    assert read_exports(spark, str(tmp_path / "d.csv"), ["id"]).collect() == []


@pytest.mark.parametrize("header", ["id,other", "id,note,note", "ID,note"])
def test_a_header_without_a_column_is_an_error(spark, tmp_path, header):
    write(tmp_path / "good.csv", "id,note\n1,a\n")
    write(tmp_path / "bad.csv", f"{header}\n1,2,3\n")
    with pytest.raises(ValueError, match="bad.csv"):
        read_exports(spark, str(tmp_path), ["id", "note"])
