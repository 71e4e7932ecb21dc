"""Release files in CSV form, fed to the index loader end to end."""

from __future__ import annotations

from datetime import date, datetime

from recordkit.plans.index import IndexLoader, IndexSource
from recordkit.sources import TableStore, release_catalog, release_lines


def _write(path, rows):
    # Made-up release files for the test: a byte-order mark, a padded header and trailing spaces.
    path.write_text("﻿DATE ,CPI\n" + "".join(f"{k},{v} \n" for k, v in rows), encoding="utf-8")
    return str(path)


def test_release_files_through_all_load_methods(spark, tmp_path):
    old = [("1947:01", "21.48"), ("1947:02", "21.62"), ("1947:03", "22.0")]
    new = [("1947:01", "21.48"), ("1947:02", "21.7"), ("1947:03", "22.0"), ("1947:04", "22.5")]
    files = {date(2024, 1, 1): _write(tmp_path / "V24M1.csv", old), date(2025, 2, 1): _write(tmp_path / "V25M2.csv", new)}
    lines = release_lines(spark, files, "CPI")
    assert lines.count() == 7
    source = IndexSource(spark, lines, release_catalog(spark, files))
    loader = IndexLoader(source, TableStore(spark, str(tmp_path / "store")))
    loader.initialize("2024-01-15", datetime(2024, 1, 15))
    at = datetime(2025, 2, 15)
    labels = {m: loader.load(t, m, "2025-02-15", at).vintage
              for t, m in (("index_append", "append"), ("index_trunc", "trunc"), ("index_inc", "inc"))}
    assert set(labels.values()) == {"2025-02-01"}

    def table(name):
        return {r.dates: (r.cpi, r.source_vintage) for r in loader.store.read(name).collect()}

    assert table("index_append") == {"1947:01": (21.48, "2024-01-01"), "1947:02": (21.62, "2024-01-01"),
                                     "1947:03": (22.0, "2024-01-01"), "1947:04": (22.5, "2025-02-01")}
    expected_new = {k: (float(v), "2025-02-01") for k, v in new}
    assert table("index_trunc") == expected_new
    assert table("index_inc") == expected_new
