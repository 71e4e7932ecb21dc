"""CSV files held whole in a table, and the jobs on their records. All files here are made up."""

from __future__ import annotations

import pytest

from recordkit.plans import complaints, deaths, index
from recordkit.operators.clean import COMPLAINT_REQUIRED
from recordkit.sources import MissingColumnsError, TableStore, read_csv_files, store_csv_files


def files(spark, *contents):
    return spark.createDataFrame(list(enumerate(contents)), "file_id long, content string")


def test_headers_quotes_and_line_ends(spark):
    first = '\ufeff Full Name ,AGE,Remarks\r\n"Lee, ""Al""\r\nJr",044,x\r\n\r\n a ,"",y'
    second = 'age,full name\n1\r2,b\n'
    rows = read_csv_files(files(spark, first, second), ["full_name", "age"]).orderBy("file_id", "record_number").collect()
    assert [tuple(r) for r in rows] == [
        (0, 1, 'Lee, "Al"\r\nJr', "044", None),
        (0, 2, " a ", None, None),
        (1, 1, "b", "1\r2", None),
    ]


def test_wrong_field_counts_are_quarantined(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    stored = store_csv_files(store, "t", files(spark, "a,b\n1\n2,3\n4,5,6\n7,8\n"), ["a", "b"])
    assert sorted(tuple(r) for r in stored.collect()) == [(0, 2, "2", "3"), (0, 4, "7", "8")]
    assert sorted(tuple(r) for r in store.read("t_quarantine").collect()) == [(0, 1, ["1"]), (0, 3, ["4", "5", "6"])]


def test_missing_columns_of_any_file_stop_the_load(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(MissingColumnsError) as error:
        store_csv_files(store, "t", files(spark, "a,b,c\n", "b\n1\n", None), ["c", "a"])
    assert error.value.missing == ["a", "c"]
    assert not store.exists("t")


def test_no_files_give_an_empty_table(spark):
    assert read_csv_files(files(spark, "a\n").where("false"), ["a"]).count() == 0


def test_death_records_keep_zeros_and_are_numbered_by_file(spark, tmp_path):
    header = ",".join(deaths.COLUMNS)
    contents = [(7, f"{header}\nX1, 2020 ,Flu, f ,A,00048,23.40,NA\n"), (3, f"{header}\nX2,20x,Flu,M,A,.,,1\nbad\nX3,99999999999999999999,,,,,,\n")]
    spark.createDataFrame(contents, "file_id long, content string").write.parquet(str(tmp_path / "death_cause_files.parquet"))
    rows = deaths.ingest_files(spark, str(tmp_path), str(tmp_path / "work")).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        ("X2", None, "Flu", "Male", "A", ".", None, "1", 0),
        ("X3", None, None, None, None, None, None, None, 1),
        ("X1", 2020, "Flu", "Female", "A", "00048", "23.40", None, 2),
    ]


def test_release_files_are_dated_by_name(spark, tmp_path):
    lines = [(1, "S", "a.csv", "DATE,CPI\n2024:01 ,1.5 \n,NA\n"), (2, "S", "unknown.csv", "DATE,CPI\n2024:01,2\n")]
    spark.createDataFrame(lines, "file_id long, series_code string, file_name string, content string").write.parquet(
        str(tmp_path / "index_release_files.parquet"))
    spark.sql("SELECT DATE'2024-02-01' release_date, 'a.csv' file_name UNION ALL SELECT DATE'2024-03-01', 'a.csv'").write.parquet(
        str(tmp_path / "index_releases.parquet"))
    rows = index.ingest_release_files(spark, str(tmp_path), str(tmp_path / "work")).orderBy("record_number").collect()
    assert [(r.file_id, str(r.release_date), r.dates, r.cpi) for r in rows] == [(1, "2024-03-01", "2024:01", 1.5), (1, "2024-03-01", None, None)]
    missing = TableStore(spark, str(tmp_path / "work")).read("index_files_not_in_catalog").collect()
    assert [r.file_id for r in missing] == [2]


def test_complaint_files_hold_the_latest_complaints(spark, sf001):
    """Apart from respelled values the files repeat rows of the complaint table."""
    rows = complaints.ingest_files(spark, sf001)
    assert rows.columns == ["file_id", "record_number", *COMPLAINT_REQUIRED]
    known = spark.read.parquet(f"{sf001}/complaint_records.parquet").select("full_complaint_id")
    stored = rows.where("full_complaint_id is not null")
    assert stored.count() > 0
    assert stored.join(known, "full_complaint_id", "left_anti").count() < stored.count() * 0.01
