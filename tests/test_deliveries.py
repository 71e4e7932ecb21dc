"""Sketched comparisons of deliveries against exact ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordkit.operators.clean import COMPLAINT_REQUIRED, clean_complaints
from recordkit.operators.sketch import KLL_SIZE, distribution_gap, id_sketches, sketch_overlap
from recordkit.plans import complaints
from recordkit.sources import read_csv_files, read_table


def _gap(a, b):
    every = np.union1d(a, b)
    share = lambda v: np.searchsorted(np.sort(v), every, side="right") / len(v)
    return np.abs(share(a) - share(b)).max()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_overlap(spark, request, tmp_path, monkeypatch, folder):
    data_dir = request.getfixturevalue(folder)
    files = read_csv_files(read_table(spark, data_dir, "complaint_files").select("file_id", "content"), COMPLAINT_REQUIRED).where("rejected is null")
    ids = []
    for df in (read_table(spark, data_dir, "complaint_records"), files):
        found = {}
        for r in clean_complaints(df).select("complaint_year_number", "full_complaint_id").distinct().collect():
            found.setdefault(r[0], set()).update({r[1]} - {None})
        ids.append(found)
    for _ in range(2):
        found = complaints.delivery_overlap(spark, data_dir, str(tmp_path)).collect()
        assert {r.complaint_year for r in found} == ids[0].keys() | ids[1].keys() and len(found) == len(ids[0].keys() | ids[1].keys())
        for r in found:
            a, b = (x.get(r.complaint_year, set()) for x in ids)
            allowed = 10 if len(a | b) < 200 else 0.03 * len(a | b)
            for got, want in zip(r[1:], (a, b, a & b, b - a)):
                assert abs(got - len(want)) <= allowed
        monkeypatch.setattr(complaints, "_raw", None)  # the second run reads no rows


def test_overlap_of_many_ids(spark):
    group = F.lit("x").alias("year")
    old, new = (id_sketches(spark.range(*r).select(group, "id"), "year", "id") for r in ((0, 300_000), (200_000, 600_000)))
    found = sketch_overlap(old, new, "year").first()
    assert all(abs(got - want) <= 0.03 * 600_000 for got, want in zip(found[1:], (300_000, 400_000, 100_000, 300_000)))


@pytest.mark.parametrize("shift", [0.0, 0.1, 5.0])
def test_gap_of_shifted_values(spark, shift):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=30_000), rng.normal(size=20_000) + shift
    b[:5000] = 0.0  # one common value
    frame = lambda v: spark.createDataFrame([(float(x),) for x in v], "value double").agg(F.kll_sketch_agg_double("value", KLL_SIZE).alias("s"))
    both = frame(a).select(F.col("s").alias("a")).join(frame(b).select(F.col("s").alias("b")), F.lit(True))
    assert both.select(distribution_gap("a", "b")).first()[0] == pytest.approx(_gap(a, b), abs=0.01)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drift(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    rows = clean_complaints(read_table(spark, data_dir, "complaint_records")).select(
        F.trunc("extracted_at", "month").alias("month"), "complaint_year_number", "complaint_precinct_code",
        F.datediff("extracted_at", "record_create_date").cast("double").alias("lag_days"),
    ).toPandas()
    months = sorted(rows["month"].unique())
    want = {}
    for measure in ("complaint_year_number", "complaint_precinct_code", "lag_days"):
        before = None
        for month in months:
            values = rows.loc[rows["month"] == month, measure].dropna().to_numpy()
            want[month, measure] = len(values), _gap(before, values) if before is not None and len(before) and len(values) else None
            before = values
    for _ in range(2):
        found = complaints.delivery_drift(spark, data_dir, str(tmp_path)).collect()
        assert len(found) == len(want)
        for r in found:
            n, gap = want[r.delivery_month, r.measure]
            assert r.value_count == n and (r.gap is None) == (gap is None)
            assert gap is None or abs(r.gap - gap) <= 0.02
