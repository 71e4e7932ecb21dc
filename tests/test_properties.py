"""Property tests: generated batches of values, each batch checked in one Spark job."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordkit.functions import SCIENTIFIC_NUMBER, lenient_number, strip_ws, title_case
from recordkit.functions.text import WHITE_SPACE
from recordkit.operators.query import paginate

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
NUMBER = re.compile(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?")


def number_reference(text):
    if text is None:
        return None
    t = text.strip(WHITE_SPACE)
    if not NUMBER.fullmatch(t):
        return None
    value = float(t)
    return None if value in (float("inf"), float("-inf")) else value


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-.eE ,\tx ", max_size=8)), min_size=1, max_size=200))
def test_lenient_number_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", lenient_number("v", SCIENTIFIC_NUMBER).alias("n")).collect()}
    for i, v in enumerate(values):
        want = number_reference(v)
        assert (got[i] is None and want is None) or got[i] == want, (v, got[i], want)


@SETTINGS
@given(st.lists(st.text(alphabet="abcXYZ -'é1\t", max_size=10), min_size=1, max_size=100))
def test_title_case_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", title_case("v").alias("t")).collect()}
    assert all(got[i] == v.title() for i, v in enumerate(values))


@SETTINGS
@given(st.lists(st.text(alphabet=" \t 　ab", max_size=6), min_size=1, max_size=100))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.s for r in df.select("i", strip_ws("v").alias("s")).collect()}
    assert all(got[i] == v.strip() for i, v in enumerate(values))


@SETTINGS
@given(st.integers(0, 300), st.integers(1, 40), st.integers(1, 7))
def test_pages_tile_the_table(spark, n, size, parts):
    df = spark.range(n).select((F.col("id") * 37 % 1009).alias("k")).repartition(parts)
    expected = sorted((i * 37 % 1009) for i in range(n))
    seen = []
    offset = 0
    while offset <= n:
        page = paginate(df, ["k"], offset=offset, limit=size).collect()
        assert [r.position for r in page] == list(range(len(page)))
        seen += [r.k for r in page]
        offset += size
    assert seen == expected


def timestamp_reference(text):
    """The create-date rule read literally: first matching shape, calendar-checked."""
    import datetime as dt

    if text is None:
        return None
    t = text.strip(WHITE_SPACE)
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
            return dt.datetime.strptime(t, "%Y-%m-%d")
        if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t):
            m, d, y = (int(x) for x in t.split("/"))
            return dt.datetime(y, m, d)
    except ValueError:
        return None
    return None


_dates = st.builds(
    lambda y, m, d, hh, mm, ss, shape, pad: pad + (
        f"{y:04d}-{m:02d}-{d:02d} {hh:02d}:{mm:02d}:{ss:02d}" if shape == 0 else
        f"{y:04d}-{m:02d}-{d:02d}" if shape == 1 else
        f"{m}/{d}/{y:04d}" if shape == 2 else
        f"{m:02d}/{d:02d}/{y:04d}" if shape == 3 else
        f"{y:04d}-{m}-{d}"
    ) + pad,
    st.integers(0, 2400), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
    st.integers(0, 61), st.integers(0, 4), st.sampled_from(["", " ", "\t"]),
)


@SETTINGS
@given(st.lists(st.one_of(_dates, st.none(), st.text(alphabet="0123456789-/: ", max_size=12)), min_size=1, max_size=200))
def test_lenient_timestamp_matches_rule(spark, values):
    from recordkit.functions import lenient_timestamp

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", lenient_timestamp("v").alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == timestamp_reference(v), (v, got[i], timestamp_reference(v))


_member = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="ab 7-+.é\t", max_size=5), st.just([1]), st.just({"x": 1}),
)


def _body(values, truncate, duplicate):
    import json

    username, age, country, extra = values
    obj = {}
    for key, val in (("username", username), ("age", age), ("country", country), ("note", extra)):
        if val != "<absent>":
            obj[key] = val
    text = json.dumps(obj, ensure_ascii=False)
    if duplicate and "age" in obj:
        text = text[:-1] + (', ' if len(obj) else '') + '"age": 5}'
    return text[: len(text) // 2] if truncate else text


_bodies = st.builds(
    _body,
    st.tuples(*(st.one_of(st.just("<absent>"), _member) for _ in range(4))),
    st.booleans(),
    st.booleans(),
)
