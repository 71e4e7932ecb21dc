"""Column expressions and small operators on hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordkit.functions import SCIENTIFIC_NUMBER, lenient_number, lenient_timestamp, normalize_sex, strip_ws
from recordkit.operators.clean import normalize_headers, ordinal_row_id
from recordkit.operators.profile import distinct_surplus, missing_share
from recordkit.operators.query import filter_equal_text, paginate, with_positions
from recordkit.sources import MissingColumnsError, require_columns


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_lenient_number(spark):
    values = ["07", "2021.0", " 2021", "044", "44 ", "-1e3", "+2.5E1", ".5", "2021.", "1e310", "n/a", "UNK", "", "1,000", "NaN",
              "1d", "0x1p3", None]
    got = [r[0] for r in _one_col(spark, values).select(lenient_number("v", SCIENTIFIC_NUMBER)).collect()]
    assert got == [7.0, 2021.0, 2021.0, 44.0, 44.0, -1000.0, 25.0] + [None] * 11


def test_lenient_timestamp(spark):
    values = ["2019-01-02 03:04:05", "2019-01-02", "1/5/2020", "01/05/2020", " 12/31/2020 ", "02/30/2020", "UNKNOWN",
              "", None, "2020-1-5", "2024-02-29", "2023-02-29", "0000-01-01", "1/1/0000", "2020-01-01 24:00:00"]
    got = [r[0] for r in _one_col(spark, values).select(lenient_timestamp("v")).collect()]
    assert got == [dt.datetime(2019, 1, 2, 3, 4, 5), dt.datetime(2019, 1, 2), dt.datetime(2020, 1, 5),
                   dt.datetime(2020, 1, 5), dt.datetime(2020, 12, 31), None, None, None, None, None,
                   dt.datetime(2024, 2, 29), None, None, None, None]


def test_lenient_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one_col(spark, ["2020-03-08 02:30:00"]).select(lenient_timestamp("v")).first()[0]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == dt.datetime(2020, 3, 8, 2, 30)


def test_strip_ws_unicode(spark):
    values = ["\t a b  ", "　x ", "", "  ", None, "o'neil"]
    got = [r[0] for r in _one_col(spark, values).select(strip_ws("v")).collect()]
    assert got == ["a b", "x", "", "", None, "o'neil"]


def test_normalize_sex(spark):
    values = ["M", "F", "Male", "Female", " male ", "FEMALE", "m", "f", "non-binary", "Unknown", "", None, "\tMALE"]
    got = [r[0] for r in _one_col(spark, values).select(normalize_sex("v")).collect()]
    assert got == ["Male", "Female", "Male", "Female", "Male", "Female", "Male", "Female", "Non-Binary", "Unknown",
                   "", None, "Male"]


def test_filter_equal_text_typed(spark):
    df = spark.createDataFrame([(2021, "Female", 1.5), (2020, "Female", None), (None, None, 2.0)],
                               "year bigint, sex string, rate double")
    assert filter_equal_text(df, {"year": "2021"}).count() == 1
    assert filter_equal_text(df, {"year": "02021"}).count() == 0
    assert filter_equal_text(df, {"year": "2021.0"}).count() == 0
    assert filter_equal_text(df, {"Sex": "Female", "limit": "1", "format": "csv"}).count() == 3
    assert filter_equal_text(df, {"sex": "Female", "year": "2020"}).count() == 1
    assert filter_equal_text(df, {"sex": "female"}).count() == 0


def test_paginate(spark):
    df = spark.range(0, 50, 3).withColumnRenamed("id", "k")
    page = paginate(df, ["k"], offset=2, limit=3).collect()
    assert [(r.k, r.position) for r in page] == [(6, 0), (9, 1), (12, 2)]
    assert paginate(df, ["k"], offset=0, limit=0).count() == 0
    assert paginate(df, ["k"], offset=100, limit=5).count() == 0
    assert paginate(df, ["k"], offset=15).count() == 2
    for bad in ({"offset": -1}, {"limit": -1}, {"limit": "x"}, {"limit": 1.5}):
        with pytest.raises(ValueError):
            paginate(df, ["k"], **bad)


def test_with_positions_dense_under_any_partitioning(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(13)
    got = with_positions(df, ["k"]).collect()
    assert sorted((r.position, r.k) for r in got) == [(i, i) for i in range(1000)]


def test_ordinal_row_id_follows_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5000).select((F.col("id") * 3).alias("v")).coalesce(3).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        ids = ordinal_row_id(spark.read.parquet(path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = spark.read.parquet(path).select("v", "_metadata.file_path", "_metadata.row_index").collect()
    expected = {r.v: i for i, r in enumerate(sorted(files, key=lambda r: (r.file_path, r.row_index)))}
    assert sorted(r.id for r in ids) == list(range(5000))
    assert all(expected[r.v] == r.id for r in ids)


def test_required_columns_sorted(spark):
    df = spark.createDataFrame([(1, 2)], "b int, extra int")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ["c", "b", "a"])
    assert err.value.missing == ["a", "c"]


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], "`﻿DATE ` int, `CPI` int")
    assert normalize_headers(df).columns == ["date", "cpi"]
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], "`A` int, ` a` int"))


def test_profiles_on_empty_table(spark):
    empty = spark.createDataFrame([], "id string, v string")
    assert [tuple(r) for r in distinct_surplus(empty, "id").collect()] == [(0, 0, 0)]
    assert [r.missing_pct for r in missing_share(empty).collect()] == [None, None]


def test_lineage_time_is_wall_clock_in_any_session_zone(spark):
    from recordkit.operators.clean import stamp_lineage

    at = dt.datetime(2025, 3, 9, 2, 30, 0, 123456)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = stamp_lineage(spark.range(1), "2025-02-01", at).first()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert (row.source_vintage, row.loaded_at) == ("2025-02-01", at)


def test_ordinal_row_id_on_csv_blocks(spark, tmp_path):
    # Made-up CSV files for the test; small splits make Spark read each file in several blocks.
    folder = tmp_path / "csv"
    folder.mkdir()
    expected = []
    for f in range(3):
        lines = ["name,n"] + [f"f{f}-row{i:05d},{i}" for i in range(3000)]
        (folder / f"part-{f}.csv").write_text("\n".join(lines) + "\n")
        expected += [f"f{f}-row{i:05d}" for i in range(3000)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = spark.read.option("header", "true").csv(str(folder))
        assert df.rdd.getNumPartitions() > 3
        got = ordinal_row_id(df).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted((r.id, r.name) for r in got) == list(enumerate(expected))
