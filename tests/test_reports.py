"""Hand-worked cases of the reports over releases, users and complaint months. All rows are made up."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from recordkit.operators.clean import ordinal_row_id
from recordkit.operators.vintages import catalog_check, key_check, resolve_as_of, revision_counts, yearly_change
from recordkit.plans import deaths, index
from recordkit.sources import csv_record


def test_days_find_their_release(spark):
    releases = spark.createDataFrame([(date(2024, 1, 1),), (date(2024, 4, 1),)], "release_date date")
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 3, 31), date(2024, 4, 1), date(2030, 1, 1), None, date(2024, 4, 1)]
    found = resolve_as_of(spark.createDataFrame(list(enumerate(days)), "i int, day date"), F.col("day"), releases)
    first, second = date(2024, 1, 1), date(2024, 4, 1)
    assert found.columns == ["i", "day", "release_date"]
    assert [r.release_date for r in found.orderBy("i").collect()] == [None, first, first, second, second, None, second]
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


def test_key_check_of_one_release_reads_that_release(spark, sf001):
    source = index.IndexSource.from_dir(spark, sf001)
    plan = key_check(source.release_lines(date(2025, 2, 1)))._jdf.queryExecution().toString()
    assert "EqualTo(release_date,2025-02-01)" in plan


def test_revisions_count_null_as_one_value(spark):
    rows = [("a", date(2024, 1, 1), "m", 1.0), ("a", date(2024, 2, 1), "m", None), ("a", date(2024, 3, 1), "m", 1.0), ("a", date(2024, 3, 1), "m", 0.5)]
    found = revision_counts(spark.createDataFrame(rows, "series_code string, release_date date, dates string, cpi double"))
    assert [tuple(r) for r in found.collect()] == [("a", "m", 3, 3, date(2024, 1, 1), date(2024, 3, 1), 1.0, 0.5)]
    assert "Expand" not in found._jdf.queryExecution().toString()


def test_catalogs_are_checked_each_by_itself(spark):
    one, two, three = date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)
    lines = spark.createDataFrame([("a", one), ("a", one), ("b", one), ("a", two)], "series_code string, release_date date")
    catalogs = {n: spark.createDataFrame([(d,) for d in ds], "release_date date") for n, ds in {"x": [one, three], "y": [two]}.items()}
    assert sorted(tuple(r) for r in catalog_check(lines, catalogs).collect()) == [
        ("x", one, "ok", 3, 2), ("x", two, "not_in_catalog", 1, 1), ("x", three, "no_lines", 0, 0),
        ("y", one, "not_in_catalog", 3, 2), ("y", two, "ok", 1, 1),
    ]


def test_yearly_change_looks_one_year_back(spark):
    rows = [("a", "2023:03", 100.0), ("a", "2024:03", 110.0), ("a", "2025:03", None), ("a", "2026:03", 5.0),
            ("a", "2024:04", 9.0), ("b", "2023:13", 1.0), ("b", "2024:13", 2.0), ("b", "2023:01", 0.0), ("b", "2024:01", 3.0), ("b", "9999:01", 1.0)]
    found = yearly_change(spark.createDataFrame(rows, "series_code string, dates string, cpi double"))
    got = {(r.series_code, r.dates): (r.base_cpi, r.yearly_change) for r in found.collect()}
    assert len(got) == len(rows)
    assert got.pop(("a", "2024:03")) == (100.0, 10.0)
    assert got.pop(("a", "2025:03")) == (110.0, None)
    assert got.pop(("b", "2024:01")) == (0.0, None)
    assert set(got.values()) == {(None, None)}


def test_csv_fields_are_quoted_only_where_needed(spark):
    row = spark.createDataFrame([(1, 'a,b', 'say "x"', "", None, " y ", "l\nm", "#")], "i int, a string, b string, c string, d string, e string, f string, g string")
    assert row.select(csv_record(*[F.col(c) for c in row.columns])).first()[0] == '1,"a,b","say ""x""",,, y ,"l\nm",#'


def test_csv_page_starts_with_its_header(spark, sf001, tmp_path):
    lines = deaths.query_records_csv(spark, sf001, {"sex": "Female"}, str(tmp_path / "a")).orderBy("position").collect()
    assert [r.position for r in lines] == list(range(len(lines))) and len(lines) > 1
    assert lines[0].csv_record == "area_code,year,leading_cause,sex,race_ethnicity,deaths,death_rate,age_adjusted_death_rate,id"
    assert all(r.csv_record.endswith(f",{r.id}") for r in lines[1:])
    none = deaths.query_records_csv(spark, sf001, {"sex": "nobody"}, str(tmp_path / "b"))
    assert none.count() == 1


def test_all_releases_end_where_each_method_leads(spark, sf001):
    rows = index.load_all_releases(spark, sf001)
    latest = {(r.series_code, r.dates): r.cpi for r in index.release_stream_final(spark, sf001).collect()}
    upserted = {(r.series_code, r.dates): r.cpi for r in rows.where("table_name = 'index_inc'").collect()}
    assert upserted == latest
    appended = rows.where("table_name = 'index_append'")
    assert {(r.series_code, r.dates) for r in appended.collect()} == set(latest)


def test_ids_are_dense_over_several_stretches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("recordkit.operators.clean.STRETCH_ROWS", 7)
    spark.range(50).repartition(3).write.parquet(str(tmp_path / "t"))
    read = spark.read.parquet(str(tmp_path / "t"))
    ids = [r.n for r in ordinal_row_id(read, "n").select("n").collect()]
    assert sorted(ids) == list(range(50))
