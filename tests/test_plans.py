"""Physical plan checks: filters reach the scan, no Python UDFs, skew-safe aggregate shapes."""

from __future__ import annotations

import contextlib
import io

import pytest

from recordkit.plans import complaints, deaths, index
from recordkit.operators.query import filter_equal_text


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


_plan = _formatted


@pytest.fixture
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_listing_pushes_county_and_is_top_k(spark, sf001, no_aqe):
    text = _formatted(complaints.listing(spark, sf001))
    assert "EqualTo(county,ASHFORD)" in text
    assert "TakeOrderedAndProject" in text


def test_record_filters_are_typed_and_pushed(spark, sf001, no_aqe):
    raw = spark.read.parquet(f"{sf001}/death_causes.parquet")
    text = _formatted(filter_equal_text(raw, {"sex": "F", "year": "2021"}))
    assert "EqualTo(sex,F)" in text and "EqualTo(year,2021)" in text


def test_distinct_counts_do_not_expand_rows(spark, sf001, no_aqe):
    for job in (complaints.precinct_counts, complaints.distinct_ids_by_year, complaints.counts_by_county_year):
        text = _plan(job(spark, sf001))
        assert "Expand" not in text
        assert "partial_count" in text


def test_top_causes_limits_groups_before_shuffle(spark, sf001, no_aqe):
    assert "WindowGroupLimit" in _plan(deaths.top_causes_per_year(spark, sf001))


def test_pulls_find_their_release_by_equal_days(spark, sf001, no_aqe):
    text = _plan(index.pulls_resolve_vintage(spark, sf001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize(
    "job",
    [complaints.clean, complaints.summary_by_year, complaints.law_category_model, deaths.totals_by_year_sex,
      index.key_checks, index.vintage_diff_consecutive, index.revision_history],
)
def test_no_python_in_plans(spark, sf001, job):
    text = _plan(job(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text
