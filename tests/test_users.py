"""Submission validation against a plain reading of the rules, and user statistics edge cases."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from recordkit.operators.aggregate import user_stats


def judge(body):
    """The rules as written, one body at a time."""
    if body is None:
        return ("bad_json", None, None, None)
    try:
        obj = json.loads(body)
    except ValueError:
        return ("bad_json", None, None, None)
    if not isinstance(obj, dict):
        return ("bad_json", None, None, None)
    name = obj.get("username")
    if not isinstance(name, str) or name == "":
        return ("missing_username", None, None, None)
    if obj.get("age") is None:
        return ("missing_age", None, None, None)
    age = obj["age"]
    if isinstance(age, bool):
        return ("bad_age", None, None, None)
    if isinstance(age, (int, float)):
        if age != age or age in (float("inf"), float("-inf")) or float(age) != int(age):
            return ("bad_age", None, None, None)
        value = int(age)
    elif isinstance(age, str) and re.fullmatch(r"[+-]?\d+", age.strip()):
        value = int(age.strip())
    else:
        return ("bad_age", None, None, None)
    if not -(2**31) <= value < 2**31:
        return ("bad_age", None, None, None)
    country = obj.get("country")
    if not isinstance(country, str) or country == "":
        return ("missing_country", None, None, None)
    return (None, name, value, country)


# Made-up request bodies for the test, covering each rule and some odd encodings.
BODIES = [
    '{"username": "ana", "age": 30, "country": "Avaria"}',
    '{"username": "  ", "age": "41", "country": "Estmark"}',
    '{"username": "b\\u00e9a", "age": 46.0, "country": "Quellin", "extra": 1}',
    '{"username": "c", "age": 46.5, "country": "X"}',
    '{"username": "d", "age": "forty", "country": "X"}',
    '{"username": "e", "age": " 7 ", "country": "X"}',
    '{"username": "f", "age": "7.0", "country": "X"}',
    '{"username": "g", "age": null, "country": "X"}',
    '{"username": "h", "country": "X"}',
    '{"username": "i", "age": 0, "country": ""}',
    '{"username": "j", "age": -1}',
    '{"username": "", "age": 3, "country": "X"}',
    '{"age": 3, "country": "X"}',
    '{"username": 5, "age": 3, "country": "X"}',
    '{"username": "k", "age": true, "country": "X"}',
    '{"username": "l", "age": 3000000000, "country": "X"}',
    '{"username": "m", "age": 1e3, "country": "X"}',
    '{"username": "n", "age": [1], "country": "X"}',
    '{"username": "o", "age": 3, "country": 7}',
    "[]",
    '{"username": "p", "age": 3,',
    "",
    "null",
    None,
]


def test_stats_empty_and_null_country(spark):
    empty = spark.createDataFrame([], "username string, age int, country string")
    assert [tuple(r) for r in user_stats(empty).collect()] == [(0, None, [])]
    df = spark.createDataFrame([("a", None, None), ("b", None, None), ("c", 5, "Z"), ("d", 7, "A")],
                               "username string, age int, country string")
    row = user_stats(df).first()
    assert row.total_users == 4 and row.average_age == 6.0
    assert [(c.country, c.user_count) for c in row.top_countries] == [(None, 2), ("A", 1), ("Z", 1)]
