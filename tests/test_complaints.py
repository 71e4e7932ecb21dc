"""Complaint jobs that write tables: laws over their stored outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordkit.operators.aggregate import count_copies, grouping_parts
from recordkit.plans import complaints
from recordkit.sources import MissingColumnsError, TableStore


def _multiset(df):
    return sorted(tuple(repr(v) for v in r) for r in df.collect())


def test_quarantine_splits_every_row(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    invalid = complaints.quarantine_invalid(spark, odd, store=store)
    valid = store.read("complaints_clean")
    raw = spark.read.parquet(f"{odd}/complaint_records.parquet")
    assert valid.count() + invalid.count() == raw.count()
    assert invalid.where(F.size("reasons") == 0).count() == 0
    cleaned = complaints.clean(spark, odd)
    assert valid.schema == cleaned.schema
    # Valid rows are exactly the cleaned rows that pass every rule.
    ok = cleaned.where(
        F.col("full_complaint_id").isNotNull() & (F.trim("full_complaint_id") != "")
        & F.col("complaint_year_number").between(2000, 2100) & F.col("month_number").between(1, 12)
        & F.col("record_create_date").isNotNull() & F.col("complaint_precinct_code").isNotNull()
    )
    assert _multiset(valid) == _multiset(ok)


def test_ingest_fails_before_writing(spark, odd, tmp_path):
    bad = tmp_path / "bad"
    spark.read.parquet(f"{odd}/complaint_records.parquet").drop("county", "arrest_id").write.parquet(
        str(bad / "complaint_records.parquet"))
    with pytest.raises(MissingColumnsError) as err:
        complaints.ingest(spark, str(bad), work_dir=str(tmp_path / "store"))
    assert err.value.missing == ["arrest_id", "county"]
    assert not (tmp_path / "store").exists()


def test_ingest_keeps_rows_and_extra_columns(spark, odd, tmp_path):
    src = tmp_path / "src"
    spark.read.parquet(f"{odd}/complaint_records.parquet").withColumn("extra", F.lit(1)).write.parquet(
        str(src / "complaint_records.parquet"))
    stored = complaints.ingest(spark, str(src), work_dir=str(tmp_path / "store"))
    assert "extra" in stored.columns
    assert _multiset(stored.drop("extra")) == _multiset(spark.read.parquet(f"{odd}/complaint_records.parquet"))


def test_listing_arguments(spark, odd):
    with pytest.raises(ValueError):
        complaints.listing(spark, odd, year="2022.5")
    with pytest.raises(ValueError):
        complaints.listing(spark, odd, limit=-1)
    rows = complaints.listing(spark, odd, year=2022, county="ASHFORD", limit=7).collect()
    assert [r.position for r in rows] == list(range(len(rows))) and len(rows) <= 7


def test_profiles_against_python(spark, odd):
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{odd}/complaint_records.parquet").to_pylist()
    names = list(rows[0])
    n = len(rows)
    nulls = {c: sum(1 for r in rows if r[c] is None) for c in names}
    shares = sorted(((nulls[c] / n, c) for c in names), key=lambda x: (-x[0], x[1]))
    got = [(r.rank, r.column_name) for r in complaints.missing_share_raw(spark, odd).orderBy("rank").collect()]
    assert got == [(i + 1, c) for i, (_, c) in enumerate(shares)]
    pct = {r.column_name: r.missing_pct for r in complaints.missing_share_raw(spark, odd).collect()}
    assert all(abs(pct[c] - round(nulls[c] / n * 100, 2)) < 1e-9 for c in names)

    prof = {(r.stage, r.column_name): (r.position, r.data_type, r.non_null)
            for r in complaints.profile_columns_stages(spark, odd).collect()}
    for i, c in enumerate(names):
        assert prof[("raw", c)][:2] == (i, "string" if c != "extracted_at" else "timestamp_ntz")
        assert prof[("raw", c)][2] == n - nulls[c]
        assert prof[("clean", c)][2] <= prof[("raw", c)][2]
    assert prof[("clean", "month_number")][1] == "double"
    assert prof[("clean", "record_create_date")][1] == "timestamp_ntz"


def test_copies_are_counted_in_parts_that_follow_the_row_count(spark):
    rows = spark.range(1000).selectExpr("if(id % 10 = 0, null, cast(id as string)) AS a", "'x ' AS b").coalesce(1)
    found = count_copies(rows.union(rows), part_rows=100)
    # Rows are dealt before any is grouped, so no task groups all that it reads.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]
    parts = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 20 and max(r["count"] for r in parts) < 100
    got = {(r.a, r.b): r.copies for r in found.collect()}
    assert got == {(None, "x "): 200} | {(str(i), "x "): 2 for i in range(1000) if i % 10}


def test_parts_for_grouping_stay_bounded():
    assert [grouping_parts(n, 100) for n in (0, 1, 100, 101, 20_000, 60_000, 80_000, 400_000)] == [1, 1, 1, 2, 200, 200, 200, 1000]


def test_dedupe_deals_rows_before_grouping(spark, tmp_path):
    # Made-up deliveries: ids 0 to 4 twice, 5 to 9 once, one text with an outer space.
    rows = spark.range(15).selectExpr("cast(id % 10 as string) AS full_complaint_id", "if(id = 9, 'EAST ', 'EAST') AS county")
    rows.write.parquet(str(tmp_path / "complaint_records.parquet"))
    found = complaints.dedupe_exact(spark, str(tmp_path))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" not in plan[plan.index("Exchange"):]
    assert sorted(map(tuple, found.collect())) == [(str(i), "EAST " if i == 9 else "EAST", 2 if i < 5 else 1) for i in range(10)]
