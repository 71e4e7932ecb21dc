"""The command-line runner, run in-process."""

from __future__ import annotations

import pytest

from recordkit.cli import main


def test_job_written_as_json(spark, odd, tmp_path):
    out = tmp_path / "summary"
    main(["complaints-summary-by-year", "--data-dir", odd, "--out", str(out), "--format", "json"])
    from recordkit.plans import complaints

    written = sorted(((r.complaint_year, r.complaint_count) for r in spark.read.json(str(out)).collect()), key=repr)
    expected = sorted((tuple(r) for r in complaints.summary_by_year(spark, odd).collect()), key=repr)
    assert written == expected


def test_index_load_with_params(spark, odd, tmp_path):
    out = tmp_path / "trunc"
    main(["index-load", "--data-dir", odd, "--param", "method=trunc", "--param", "pull_date=2025-02-15",
          "--param", f"work_dir={tmp_path / 'store'}", "--out", str(out)])
    rows = spark.read.parquet(str(out)).collect()
    assert rows and {r.source_vintage for r in rows} == {"2025-02-01"}
    with pytest.raises(ValueError):
        main(["index-load", "--data-dir", odd, "--param", "method=upsert"])


def test_bad_param_is_rejected(odd):
    with pytest.raises(SystemExit):
        main(["index-load", "--data-dir", odd, "--param", "method"])
