"""Load methods on small hand-built tables: the per-key outcome table and repeat loads."""

from __future__ import annotations

import datetime as dt

from recordkit.operators.loads import load_append, load_truncate, load_upsert, load_upsert_changed

T0, T1 = dt.datetime(2024, 1, 15), dt.datetime(2025, 2, 15)
SCHEMA = "series_code string, dates string, cpi double, source_vintage string, loaded_at timestamp_ntz"


def _frames(spark):
    current = spark.createDataFrame(
        [("S", "2020:01", 1.0, "old", T0), ("S", "2020:02", 2.0, "old", T0), ("S", "2020:03", 3.0, "old", T0),
         ("S", "2020:04", None, "old", T0), ("F", "2020:01", 9.0, "old", T0)], SCHEMA)
    incoming = spark.createDataFrame(
        [("S", "2020:01", 1.0, "new", T1), ("S", "2020:02", None, "new", T1), ("S", "2020:04", None, "new", T1),
         ("S", "2020:05", 5.0, "new", T1)], SCHEMA)
    failing = spark.createDataFrame([("F",)], "series_code string")
    return current, incoming, failing


def _rows(df):
    return {(r.series_code, r.dates): (r.cpi, r.source_vintage) for r in df.collect()}


def test_outcome_table(spark):
    current, incoming, failing = _frames(spark)
    assert _rows(load_append(current, incoming)) == {
        ("S", "2020:01"): (1.0, "old"), ("S", "2020:02"): (2.0, "old"), ("S", "2020:03"): (3.0, "old"),
        ("S", "2020:04"): (None, "old"), ("S", "2020:05"): (5.0, "new"), ("F", "2020:01"): (9.0, "old")}
    assert _rows(load_truncate(current, incoming, failing)) == {
        ("S", "2020:01"): (1.0, "new"), ("S", "2020:02"): (None, "new"), ("S", "2020:04"): (None, "new"),
        ("S", "2020:05"): (5.0, "new"), ("F", "2020:01"): (9.0, "old")}
    assert _rows(load_upsert(current, incoming)) == {
        ("S", "2020:01"): (1.0, "new"), ("S", "2020:02"): (None, "new"), ("S", "2020:03"): (3.0, "old"),
        ("S", "2020:04"): (None, "new"), ("S", "2020:05"): (5.0, "new"), ("F", "2020:01"): (9.0, "old")}
    assert _rows(load_upsert_changed(current, incoming)) == {
        ("S", "2020:01"): (1.0, "old"), ("S", "2020:02"): (None, "new"), ("S", "2020:03"): (3.0, "old"),
        ("S", "2020:04"): (None, "old"), ("S", "2020:05"): (5.0, "new"), ("F", "2020:01"): (9.0, "old")}


def test_repeat_loads_are_stable(spark):
    current, incoming, failing = _frames(spark)
    for load in (load_append, load_upsert, load_upsert_changed):
        once = load(current, incoming)
        assert _rows(load(once, incoming)) == _rows(once)
    once = load_truncate(current, incoming, failing)
    assert _rows(load_truncate(once, incoming, failing)) == _rows(once)


def test_empty_snapshot(spark):
    current, _, _ = _frames(spark)
    empty = spark.createDataFrame([], SCHEMA)
    assert _rows(load_truncate(current, empty)) == {}
    assert _rows(load_append(current, empty)) == _rows(current)
    assert _rows(load_upsert(current, empty)) == _rows(current)
