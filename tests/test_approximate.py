"""Approximate and learned results against exact brute-force values and their stated error bounds."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from recordkit.plans import complaints, deaths

NUM = re.compile(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?")


def _year(text):
    t = None if text is None else text.strip()
    return float(t) if t is not None and NUM.fullmatch(t) else None


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(lo <= r <= hi for r in ranks)


def test_death_rate_quantiles_within_rank_error(spark, odd):
    rows = pq.read_table(f"{odd}/death_causes.parquet").to_pylist()
    groups = defaultdict(list)
    for r in rows:
        cause = (r["leading_cause"] or "").strip()
        rate = (r["death_rate"] or "").strip()
        if cause and re.fullmatch(r"\d+\.?\d*|\.\d+", rate):
            groups[cause].append(float(rate))
    got = deaths.rate_quantiles(spark, odd).collect()
    assert {r.leading_cause for r in got} == set(groups)
    for r in got:
        assert r.n == len(groups[r.leading_cause])
        assert _rank_ok(groups[r.leading_cause], 0.5, r.p50) and _rank_ok(groups[r.leading_cause], 0.9, r.p90)


def test_approx_distinct_ids(spark, odd):
    rows = pq.read_table(f"{odd}/complaint_records.parquet").to_pylist()
    ids, counts = defaultdict(set), Counter()
    for r in rows:
        y = _year(r["complaint_year_number"])
        counts[y] += 1
        if r["full_complaint_id"] is not None:
            ids[y].add(r["full_complaint_id"])
    for r in complaints.approx_distinct_ids_by_year(spark, odd).collect():
        exact = len(ids[r.complaint_year])
        assert r.row_count == counts[r.complaint_year]
        assert abs(r.approx_distinct_ids - exact) <= (10 if exact < 100 else 0.1 * exact)


def test_heavy_hitters_bounds(spark, odd):
    values = [r["pd_code_description"] for r in pq.read_table(f"{odd}/complaint_records.parquet").to_pylist()
              if r["pd_code_description"] is not None]
    exact, n = Counter(values), len(values)
    got = {r.pd_code_description: r.est_count for r in complaints.approx_top_pd_codes(spark, odd).collect()}
    assert {v for v, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[v] >= 0.005 * n and abs(c - exact[v]) <= 0.001 * n for v, c in got.items())


def test_law_category_model_accuracy(spark, odd):
    rows = pq.read_table(f"{odd}/complaint_records.parquet").to_pylist()
    model = complaints.law_category_model(spark, odd).collect()
    pred = {(r.offense_description, r.pd_code_description): r.predicted_category for r in model}
    pairs = Counter((r["offense_description"], r["pd_code_description"]) for r in rows)
    assert {(r.offense_description, r.pd_code_description): r.row_count for r in model} == dict(pairs)
    labelled = [r for r in rows if r["law_code_category_description"] in complaints.LAW_CATEGORIES]
    hits = sum(pred[(r["offense_description"], r["pd_code_description"])] == r["law_code_category_description"]
               for r in labelled)
    assert hits >= 0.95 * len(labelled)
    assert set(pred.values()) <= set(complaints.LAW_CATEGORIES)
